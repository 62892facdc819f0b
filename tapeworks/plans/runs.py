"""Feature runs: families upserted into the wide daily table, incremental runs and
the daily refresh.

A run applies its families in order. Each family is a DataFrame function of the bar
tables (or, for the rolling family, of the feature table as the earlier families
left it); its rows are merged column-wise into the table, so a family overwrites
only its own columns. The query functions return the table a run produces from an
empty start; the ``run_*`` functions publish into a stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.operators import cash, futures, history
from tapeworks.operators.bars import clean_cash_bars, clean_futures_bars
from tapeworks.plans import bars as bar_jobs
from tapeworks.sinks.keyed import covered_by, evolve_schema, insert_ignore_table, merge_columns, read_stored, table_exists, upsert_table
from tapeworks.session import computed_once, scratch_path
from tapeworks.sources import universe
from tapeworks.sources.schemas import schema_of
from tapeworks.sources.tables import read_table

KEYS = ["symbol", "trade_date"]
FAMILIES = ("cash", "futures", "rolling")
SUMMARIES = {"cash": cash.cash_summary, "futures": futures.futures_summary}

# Scope modes of a run.
ALL_SYMBOLS = 0       # every symbol with bars, whole history
UNIVERSE = 1          # the flagged universe, whole history
UNIVERSE_INCREMENTAL = 2  # the flagged universe, days from insert_date only
LISTED = 3            # the listed symbols, whole history


class RunScope:
    """What a run covers: a symbol filter and the history and output date bounds."""

    def __init__(self, symbols: DataFrame | None, fetch_date: dt.date | None, insert_date: dt.date | None,
                 cash_only: bool = False):
        self.symbols = symbols
        self.cash_only = cash_only  # the symbols limit the cash family, futures cover all
        self.fetch_date = fetch_date
        self.insert_date = insert_date

    def without_symbols(self) -> RunScope:
        return RunScope(None, self.fetch_date, self.insert_date) if self.cash_only else self

    def bars(self, df: DataFrame) -> DataFrame:
        """Raw bars inside the scope; the date bound is on ``ts`` so it reaches the scan."""
        if self.fetch_date is not None:
            df = df.where(F.col("ts") >= F.lit(self.fetch_date).cast("timestamp_ntz"))
        if self.symbols is not None:
            df = df.join(self.symbols, "symbol", "left_semi")
        return df


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve_run_scope(instruments: DataFrame, mode: int = ALL_SYMBOLS, symbols: list[str] | None = None,
                      insert_date=None, history_days: int = params.HISTORY_DAYS) -> RunScope:
    """The scope of a mode.

    Incremental runs read history from ``insert_date - history_days`` and return days
    from ``insert_date`` on; the other modes read and return everything.
    """
    if mode == ALL_SYMBOLS:
        return RunScope(None, None, None)
    if mode == UNIVERSE:
        return RunScope(universe.resolve_scope(instruments, "Default"), None, None, cash_only=True)
    if mode == UNIVERSE_INCREMENTAL:
        start = as_date(insert_date)
        if start is None:
            raise ValueError("an incremental run needs insert_date")
        return RunScope(universe.resolve_scope(instruments, "Default"),
                        start - dt.timedelta(days=history_days), start, cash_only=True)
    if mode == LISTED:
        if not symbols:
            raise ValueError("a listed-symbols run needs symbols")
        return RunScope(universe.resolve_scope(instruments, ",".join(symbols)), None, None)
    raise ValueError(f"unknown run mode {mode}")


def family_rows(name: str, cash_bars: DataFrame, futures_bars: DataFrame, table: DataFrame | None,
                scope: RunScope, span: int = params.DEFAULT_SPAN,
                sd_rolling: int = params.DEFAULT_SD_ROLLING) -> DataFrame:
    """One family's rows for a scope.

    A universe scope limits the cash family only: futures features cover all symbols.
    The rolling family reads the whole feature table (it is small: one row per symbol
    and day), so its frames never come up short on an incremental run.
    """
    if name == "cash":
        return cash.cash_summary(scope.bars(cash_bars), span, insert_date=scope.insert_date)
    scope = scope.without_symbols()
    if name == "futures":
        return futures.futures_summary(scope.bars(futures_bars), span, insert_date=scope.insert_date)
    if name == "rolling":
        if table is None:
            raise ValueError("the rolling family reads the feature table")
        feats = table if scope.symbols is None else table.join(scope.symbols, "symbol", "left_semi")
        return futures.rolling_summary(feats, sd_rolling, insert_date=scope.insert_date)
    raise ValueError(f"unknown feature family {name}")


def apply_families(cash_bars: DataFrame, futures_bars: DataFrame, table: DataFrame, scope: RunScope,
                   families: tuple[str, ...] = FAMILIES, span: int = params.DEFAULT_SPAN,
                   sd_rolling: int = params.DEFAULT_SD_ROLLING) -> DataFrame:
    """The feature table after upserting each family in order (a lazy plan)."""
    for name in families:
        rows = family_rows(name, cash_bars, futures_bars, table, scope, span, sd_rolling)
        table = merge_columns(evolve_schema(table, rows.schema), rows, KEYS)
    return table


def empty_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "symbol string, trade_date date")


def materialize_features(spark: SparkSession, root: str, mode: int = ALL_SYMBOLS,
                         symbols: list[str] | None = None, insert_date=None,
                         families: tuple[str, ...] = FAMILIES, span: int = params.DEFAULT_SPAN,
                         sd_rolling: int = params.DEFAULT_SD_ROLLING,
                         history_days: int = params.HISTORY_DAYS) -> DataFrame:
    """The wide daily table a run of the listed families produces from an empty table."""
    scope = resolve_run_scope(read_table(spark, root, "instruments"), mode, symbols, insert_date,
                              history_days)
    return apply_families(read_table(spark, root, "cash_bars"), read_table(spark, root, "futures_bars"),
                          empty_table(spark), scope, families, span, sd_rolling)


def run_materialize(spark: SparkSession, cash_bars: DataFrame, futures_bars: DataFrame,
                    instruments: DataFrame, table_path: str, mode: int = ALL_SYMBOLS,
                    symbols: list[str] | None = None, insert_date=None,
                    families: tuple[str, ...] = FAMILIES, span: int = params.DEFAULT_SPAN,
                    sd_rolling: int = params.DEFAULT_SD_ROLLING,
                    history_days: int = params.HISTORY_DAYS) -> None:
    """Upsert each family in order into the stored table at ``table_path``.

    Each family is published before the next one runs, so the rolling family reads
    the table as the cash and futures families left it. New columns are added to
    the table, never dropped or retyped; other families' columns survive.
    """
    scope = resolve_run_scope(instruments, mode, symbols, insert_date, history_days)
    for name in families:
        table = read_stored(spark, table_path) if table_exists(spark, table_path) else None
        rows = family_rows(name, cash_bars, futures_bars, table, scope, span, sd_rolling)
        upsert_table(spark, table_path, rows, KEYS, "trade_date")


# ---- incremental runs -------------------------------------------------------------------------

def latest_trading_day(spark: SparkSession, root: str) -> dt.date:
    return bar_jobs.latest_day_start(spark, root).date()


def incremental_feature_run(spark: SparkSession, root: str, insert_date=None,
                            span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Cash and futures summaries for days from ``insert_date`` on (default: the latest one).

    Of each symbol's earlier days as many are read as its baselines need, however long ago
    they were, so the rows equal those of a full run on the same days.
    """
    start = as_date(insert_date) or latest_trading_day(spark, root)
    table = empty_table(spark)
    for market, summary in SUMMARIES.items():
        bars = read_table(spark, root, f"{market}_bars")
        new = bars.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
        wanted = history.own_days(new, market)
        rows = summary(history.bars_for(bars, market, wanted, span), span, insert_date=start)
        table = merge_columns(evolve_schema(table, rows.schema), rows, KEYS)
    return table


# ---- late bars --------------------------------------------------------------------------------

def day_signals(bars: DataFrame, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Each cash day's positive volume, baseline, spikes and closing volume; days without a
    baseline are left out."""
    return cash.signal_bars(bars, span).groupBy(*KEYS).agg(
        F.sum(F.when(F.col("volume") > 0, F.col("volume"))).cast("bigint").alias("day_volume"), F.max("baseline").alias("baseline"),
        F.sum("spk_t_vr").cast("bigint").alias("spk_t_vr"), F.sum("l30_volume_i").cast("bigint").alias("l30_volume"))


def refresh_late_bars(spark: SparkSession, root: str, cutoff=None, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """The daily cash signals after late bars, each row new, changed or the same.

    The stored signals are those of the bars received before ``cutoff`` (default: the start of
    the latest trading day). Only symbol-days that the bars received since can change are
    computed again; together with the others they equal a full run.
    """
    bars = read_table(spark, root, "cash_bars")
    early = F.coalesce(F.col("received_at") < F.lit(cutoff or bar_jobs.latest_day_start(spark, root)).cast("timestamp_ntz"), F.lit(False))
    stored = day_signals(bars.where(early), span)
    changed = history.changed_with_later(history.own_days(bars, "cash"), history.own_days(bars.where(~early), "cash"), span + 1)
    again = day_signals(history.bars_for(bars, "cash", changed, span), span).join(changed, KEYS, "left_semi")
    values = ["day_volume", "baseline", "spk_t_vr", "l30_volume"]
    before = stored.select(*KEYS, F.struct(*values).alias("before"))
    change = F.when(F.col("before").isNull(), "new").when(F.col("before") == F.struct(*values), "same").otherwise("changed")
    renewed = again.join(before, KEYS, "left").select(*KEYS, *values, change.alias("change"))
    return stored.join(changed, KEYS, "left_anti").withColumn("change", F.lit("same")).unionByName(renewed)


def refresh_days(spark: SparkSession, warehouse: str, changed: DataFrame, symbols: DataFrame | None = None,
                 span: int = params.DEFAULT_SPAN, sd_rolling: int = params.DEFAULT_SD_ROLLING) -> None:
    """Bring ``warehouse/daily_features`` up to date after bars were added for some days.

    ``changed`` has ``market``, ``symbol`` and ``trade_date``. The days themselves and those whose
    baselines reach back to them are computed again, in the cash family (of ``symbols`` only, if
    given), the futures family, and the rolling family, whose frames hold rows of the table. The
    table then equals one that a full run makes.
    """
    path, touched = f"{warehouse}/daily_features", []
    changed = computed_once(spark, changed.select("market", *KEYS), "changed")
    for market, summary in SUMMARIES.items():
        bars = bar_jobs.stored_bars(spark, warehouse, f"{market}_bars")
        some = changed.where(F.col("market") == market)
        if market == "cash" and symbols is not None:
            some = some.join(symbols, "symbol", "left_semi")
        days = computed_once(spark, history.own_days(bars, market), f"{market}-days")
        touched.append(computed_once(spark, history.changed_with_later(days, some, span + 1), f"{market}-touched"))
        needed = computed_once(spark, history.needed_days(days, touched[-1], span + 1), f"{market}-needed")
        bars = history.bars_of_days(covered_by(bars, needed, "trade_date"), needed)
        rows = summary(bars, span).join(touched[-1], KEYS, "left_semi")
        upsert_table(spark, path, with_lost_rows(spark, path, rows, touched[-1]), KEYS, "trade_date")
    if table_exists(spark, path):
        table = read_stored(spark, path)
        if "f_l30_volume" in table.columns:
            table = table.where("trade_date is not null").withColumn("trade_date", F.col("trade_date").cast("date"))
            later = history.changed_with_later(table.select(*KEYS), touched[0].union(touched[1]), sd_rolling)
            table = table.join(later.select("symbol").distinct(), "symbol", "left_semi")
            upsert_table(spark, path, futures.rolling_summary(table, sd_rolling).join(later, KEYS, "left_semi"), KEYS, "trade_date")


def stored_feature_refresh(spark: SparkSession, root: str, cutoff=None, span: int = params.DEFAULT_SPAN,
                           sd_rolling: int = params.DEFAULT_SD_ROLLING) -> DataFrame:
    """The stored daily feature table, all families, after late bars of both markets.

    Bars received before ``cutoff`` (default: the start of the latest trading day) are stored with
    their features; then the later ones are added, and only the days that they can change are
    computed again. The table equals that of a full run, whatever the cutoff.
    """
    early = F.coalesce(F.col("received_at") < F.lit(cutoff or bar_jobs.latest_day_start(spark, root)).cast("timestamp_ntz"), F.lit(False))
    warehouse = scratch_path(spark, "warehouse")
    for part in (early, ~early):
        changed = []
        for market, clean, keys in (("cash", clean_cash_bars, bar_jobs.CASH_KEYS), ("futures", clean_futures_bars, bar_jobs.FUTURES_KEYS)):
            name = f"{market}_bars"
            rows = clean(read_table(spark, root, name).where(part)).select(*schema_of(name).fieldNames())
            # With the day in the key, rows stay where cleaning put them: by symbol and day.
            insert_ignore_table(spark, f"{warehouse}/{name}", rows, [*keys, "trade_date"], "trade_date")
            days = history.own_days(read_table(spark, root, name).where(part), market)
            changed.append(days.select(F.lit(market).alias("market"), *KEYS))
        refresh_days(spark, warehouse, changed[0].union(changed[1]), span=span, sd_rolling=sd_rolling)
    return read_stored(spark, f"{warehouse}/daily_features").withColumn("trade_date", F.col("trade_date").cast("date"))


def with_lost_rows(spark: SparkSession, path: str, rows: DataFrame, days: DataFrame) -> DataFrame:
    """A family's new rows, and empty ones for stored days that no longer have any.

    A day loses its features if a new day without volume moves the last one with volume out of
    its baseline.
    """
    values = [c for c in rows.columns if c not in KEYS]
    if not table_exists(spark, path) or values[0] not in read_stored(spark, path).columns:
        return rows
    had = read_stored(spark, path).where(F.coalesce(*[F.col(c).cast("string") for c in values]).isNotNull()).select(
        "symbol", F.col("trade_date").cast("date").alias("trade_date")).join(days, KEYS, "left_semi")
    return had.join(rows, KEYS, "full_outer").select(*rows.columns)


# ---- daily refresh ----------------------------------------------------------------------------

def with_new_bars(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored raw bars plus newly ingested ones, in the stored table's columns."""
    return stored.unionByName(new.select(*stored.columns))


def daily_refresh(spark: SparkSession, root: str, span: int = params.DEFAULT_SPAN) -> DataFrame:
    """Ingest the landed payloads, then cash and futures features for the new days.

    The new bars join the stored ones. Features are computed for the days from the new bars'
    first one on: cash features of the flagged universe, futures features of all symbols.
    """
    path = scratch_path(spark, "new-bars")
    bar_jobs.ingest_bars(spark, root).write.parquet(path)  # a pull is parsed once for both markets
    new = spark.read.parquet(path)
    start = new.agg(F.min(F.to_date("ts"))).first()[0] or latest_trading_day(spark, root) + dt.timedelta(days=1)
    flagged = universe.resolve_scope(read_table(spark, root, "instruments"), "Default")
    table = empty_table(spark)
    for market, summary in SUMMARIES.items():
        bars = with_new_bars(read_table(spark, root, f"{market}_bars"), new.where(F.col("market") == market))
        if market == "cash":
            bars = bars.join(flagged, "symbol", "left_semi")
        wanted = history.own_days(bars.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz")), market)
        rows = summary(history.bars_for(bars, market, wanted, span), span, insert_date=start)
        table = merge_columns(evolve_schema(table, rows.schema), rows, KEYS)
    return table


def run_daily_refresh(spark: SparkSession, root: str, warehouse: str, span: int = params.DEFAULT_SPAN,
                      sd_rolling: int = params.DEFAULT_SD_ROLLING) -> dict:
    """The scheduled job: ingest into ``warehouse``, then bring the features of all days that the
    new bars can change up to date in ``warehouse/daily_features``."""
    counts = bar_jobs.run_ingest(spark, root, warehouse)
    flagged = universe.resolve_scope(read_table(spark, root, "instruments"), "Default")
    refresh_days(spark, warehouse, counts["changed"], flagged, span, sd_rolling)
    return counts
