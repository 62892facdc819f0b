"""Bar loading jobs: payload ingestion, archive backfill, keyed inserts and replication.

The query functions take ``(spark, root)`` with the tables stored under ``root`` and
return lazy DataFrames. The ``write_*`` and ``run_*`` functions run the same plans
and publish them: bar tables as Parquet partitioned by ``trade_date`` with
insert-ignore, so a job stopped mid-way is simply rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.operators import archive as arch
from tapeworks.operators import bars as bar_ops
from tapeworks.operators import ingest
from tapeworks.sinks.first_arrival import apply_first_arrival
from tapeworks.sinks.keyed import FILE_ROWS, insert_ignore_table, table_exists
from tapeworks.session import list_in_few_tasks, scratch_path
from tapeworks.sources import archives, contracts, schemas, universe
from tapeworks.sources.tables import read_table

BAR_TABLE_COLUMNS = ["market", "symbol", "ts", "fut_series", "open", "high", "low", "close", "vwap",
                     "volume", "cum_vol", "coi", "oi"]
CASH_KEYS = ["symbol", "ts"]
FUTURES_KEYS = ["symbol", "ts", "fut_series"]


def latest_day_start(spark: SparkSession, root: str, table: str = "cash_bars") -> dt.datetime:
    """Midnight starting the latest trading day of a bar table (one scalar aggregate).

    The default cutoff of the cutoff-based jobs: what was received before it is the
    state after the previous daily pull, what was received from it on is the new pull.
    """
    row = read_table(spark, root, table).agg(F.max(F.to_date("ts")).alias("d")).first()
    day = row["d"] if row and row["d"] else dt.date.today()
    return dt.datetime.combine(day, dt.time())


def _cutoff(spark: SparkSession, root: str, cutoff, table: str = "cash_bars") -> F.Column:
    value = cutoff if cutoff is not None else latest_day_start(spark, root, table)
    return F.lit(value).cast("timestamp_ntz")


# ---- payloads ---------------------------------------------------------------------------

def normalize_payload_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed broker payloads as typed, session-filtered, validated bars."""
    return ingest.normalize_payloads(read_table(spark, root, "bar_payloads"))


def rejected_payload_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed payload rows that fail a rule, with every rule they fail."""
    return ingest.rejected_payloads(read_table(spark, root, "bar_payloads"))


def payload_bars(payloads: DataFrame, instruments: DataFrame, master: DataFrame) -> DataFrame:
    """Valid payload bars with symbol and series, one row per bar key, and their ``state``.

    Rows carry ``market``, the bar table columns, ``received_at`` and ``trade_date``. A symbol's
    futures are ``held`` on days without any cash or any nearest-series record; all else is
    ``stored``. Repeats and the order of records make no difference.
    """
    return ingest.gated_bars(landed_records(payloads, instruments, master)).select(
        *BAR_TABLE_COLUMNS, "received_at", "trade_date", "state")


def landed_records(payloads: DataFrame, instruments: DataFrame, master: DataFrame) -> DataFrame:
    """Every record of a known token and readable time, typed, with the rules that it fails."""
    typed = ingest.with_failed_rules(ingest.typed_payloads(payloads)).where("ts is not null")
    return ingest.as_market_rows(ingest.resolve_symbols(typed, instruments, contracts.contract_periods(instruments, master)))


def _as_bar_rows(df: DataFrame, market: str) -> DataFrame:
    fill = {c: F.lit(None).cast(t) for c, t in (("fut_series", "string"), ("coi", "bigint"), ("oi", "bigint"))
            if c not in df.columns}
    return df.withColumns(fill).select(F.lit(market).alias("market"), *BAR_TABLE_COLUMNS[1:], "received_at")


def load_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars of landed payload files, each stored or held back, in whatever order they landed."""
    return payload_bars(read_table(spark, root, "landed_payloads"), read_table(spark, root, "instruments"),
                        read_table(spark, root, "contract_master")).drop("received_at", "trade_date")


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The daily ingestion's inserts: stored payload bars whose key the bar tables lack.

    Cash keys are ``(symbol, ts)``, futures keys ``(symbol, ts, fut_series)``; replaying a pull
    inserts nothing.
    """
    new = payload_bars(read_table(spark, root, "bar_payloads"), read_table(spark, root, "instruments"),
                       read_table(spark, root, "contract_master")).where("state = 'stored'").drop("state", "trade_date")
    cash = new.where(F.col("market") == "cash").join(
        read_table(spark, root, "cash_bars").select(*CASH_KEYS), CASH_KEYS, "left_anti")
    fut = new.where(F.col("market") == "futures").join(
        read_table(spark, root, "futures_bars").select(*FUTURES_KEYS), FUTURES_KEYS, "left_anti")
    return cash.unionByName(fut)


def run_ingest(spark: SparkSession, root: str, warehouse: str) -> dict:
    """Daily job: the payloads under ``root`` into ``warehouse``, see :func:`land_payloads`."""
    return land_payloads(spark, read_table(spark, root, "bar_payloads"), read_table(spark, root, "instruments"),
                         read_table(spark, root, "contract_master"), warehouse)


def land_payloads(spark: SparkSession, payloads: DataFrame, instruments: DataFrame, master: DataFrame, warehouse: str,
                  start: int = 0, stop: int = 0) -> dict:
    """Load landed payload records into the tables of ``warehouse``, for every symbol at once.

    Files may come in any number of runs, in any order, and more than once; the tables end up the
    same. Missing tables are created. Futures go to ``held_futures`` until ``landed_series`` has
    both cash and nearest-series records of their symbol and day; then they move on to
    ``futures_bars``. Held rows stay on record there, see :func:`held_back`.

    Also written are ``rejected_payloads`` (with their file and failed rules), the wide archives of
    the months touched, and the ``missing_data`` report for the days of the valid bars. With
    ``start`` and ``stop`` only these positions of the instrument list are loaded; the report is
    then appended to, instead of replaced. Returns the rows added to each table, the report's rows,
    and ``changed``: the markets, symbols and days that valid bars came for, as a table.
    """
    from tapeworks.plans import quality

    schemas.create_tables(spark, warehouse, ["cash_bars", "futures_bars", "held_futures", "landed_series"])
    listed = universe.list_slice(instruments, start, stop)
    staged = scratch_path(spark, "pull")
    landed_records(payloads, instruments, master).join(listed.select("symbol"), "symbol", "left_semi").write.parquet(staged)  # parsed once
    records = spark.read.parquet(staged)
    valid = records.where(F.size("failed") == 0)

    series = records.select("symbol", F.coalesce("fut_series", F.lit("cash")).alias("series"), "trade_date").where("series in ('cash', 'F1')")
    insert_ignore_table(spark, f"{warehouse}/landed_series", series, ["symbol", "series", "trade_date"], "trade_date")
    ready = complete_days(spark, warehouse).join(records.select("symbol", "trade_date").distinct(), ["symbol", "trade_date"], "left_semi")

    futures = ingest.market_columns(valid, "futures")
    released = stored_bars(spark, warehouse, "held_futures").join(ready, ["symbol", "trade_date"], "left_semi").select(*futures.columns)
    parts = {"cash_bars": (ingest.market_columns(valid, "cash"), CASH_KEYS),
             "held_futures": (futures.join(ready, ["symbol", "trade_date"], "left_anti").select(*futures.columns), FUTURES_KEYS),
             "futures_bars": (futures.join(ready, ["symbol", "trade_date"], "left_semi").select(*futures.columns).unionByName(released), FUTURES_KEYS)}
    out = {name: apply_first_arrival(spark, f"{warehouse}/{name}", rows, keys, bar_ops.delivery_order(rows.columns), "trade_date")
           for name, (rows, keys) in parts.items()}

    changed = valid.select("market", "symbol", "trade_date").where("market = 'cash'").union(
        parts["futures_bars"][0].select(F.lit("futures"), "symbol", "trade_date")).distinct()
    first, last = changed.agg(F.min("trade_date"), F.max("trade_date")).first()

    rejected = ingest.rejected_payloads(payloads)
    if "file_name" not in rejected.columns:
        rejected = rejected.withColumn("file_name", F.concat(F.lit("pull "), F.to_date("received_at").cast("string")))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name")
     .parquet(f"{warehouse}/rejected_payloads"))
    refresh_archive(spark, warehouse, records)
    within = F.col("trade_date").between(F.lit(first), F.lit(last)) if first else F.lit(True)
    stored = [stored_bars(spark, warehouse, name).where(within) for name in ("cash_bars", "futures_bars")]
    report = quality.missing_report(listed, *stored, first, last)
    out["missing_data"] = quality.export_report(report, f"{warehouse}/reports/missing_data", full_run=start == stop == 0)
    return {**out, "changed": changed}


def stored_bars(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A bar table of a warehouse with its declared columns; empty folders read as no rows."""
    list_in_few_tasks(spark)
    return spark.read.schema(schemas.schema_of(name)).parquet(f"{warehouse}/{name}").where("trade_date is not null")


def complete_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Symbols and days of which both cash and nearest-series records have landed."""
    return stored_bars(spark, warehouse, "landed_series").groupBy("symbol", "trade_date").agg(F.count_distinct("series").alias("n")).where("n = 2").drop("n")


def held_back(spark: SparkSession, warehouse: str) -> DataFrame:
    """The futures that still wait for their day's cash or nearest-series records."""
    return stored_bars(spark, warehouse, "held_futures").join(complete_days(spark, warehouse), ["symbol", "trade_date"], "left_anti")


# ---- archives -------------------------------------------------------------------------------

def archive_wide_layout(spark: SparkSession, root: str) -> DataFrame:
    """One row per cash minute with the three futures series alongside."""
    return arch.wide_layout(read_table(spark, root, "cash_bars"), read_table(spark, root, "futures_bars"))


def write_archive(archive: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One CSV archive folder per symbol, with header, rows in time order."""
    (arch.for_archive_write(archive).write.mode(mode).partitionBy("symbol")
     .option("header", True).csv(path))


def futures_series_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every futures minute with the per-series archive that it goes to."""
    return arch.series_layout(read_table(spark, root, "futures_bars"))


def write_series_archive(archive: DataFrame, path: str) -> None:
    """One CSV folder per symbol and series, with header, rows in time order.

    A series with very many rows spreads over several files that follow each other in time.
    """
    (archive.repartitionByRange("file_name", "dt").sortWithinPartitions("file_name", "dt").write.mode("overwrite")
     .partitionBy("file_name").option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def refresh_archive(spark: SparkSession, warehouse: str, pull: DataFrame) -> None:
    """Write the wide archives of the symbols and months that ``pull`` has rows of.

    They are made from the stored bars, not from the pull, so the archive is the same however
    bars arrive: cash or futures first, in one file or many. ``pull`` has ``symbol`` and
    ``trade_date``. A series that a symbol lacks in a month is filled from a nearer one.
    """
    days = pull.select(F.trunc("trade_date", "month").alias("first")).distinct().collect()  # as many as the calendar has months
    if not days or not table_exists(spark, f"{warehouse}/cash_bars"):
        return
    within = F.trunc("trade_date", "month").isin(*[r["first"] for r in days])
    first, after = min(r["first"] for r in days), F.add_months(F.lit(max(r["first"] for r in days)), 1)
    symbols = pull.select("symbol").distinct()

    def stored(name: str) -> DataFrame:
        rows = spark.read.schema(schemas.schema_of(name)).parquet(f"{warehouse}/{name}")
        return rows.where((F.col("trade_date") >= F.lit(first)) & (F.col("trade_date") < after) & within).join(symbols, "symbol", "left_semi")

    cash = stored("cash_bars")
    futures = stored("futures_bars") if table_exists(spark, f"{warehouse}/futures_bars") else spark.createDataFrame([], schemas.schema_of("futures_bars"))
    wide = arch.wide_layout(cash, futures).withColumn("month", F.date_format("dt", "yyyy-MM"))
    (arch.for_archive_write(wide).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol", "month").option("header", True).csv(f"{warehouse}/archive"))


def append_archive(spark: SparkSession, path: str, pull: DataFrame) -> int:
    """Append a wide pull to the per-symbol archives at ``path``, days after each
    symbol's latest archived day only; resumes after a stop from that day."""
    if table_exists(spark, path):
        stored = archives.read_lines(spark, path).withColumnRenamed("ts", "dt")
        new = arch.append_new_days(stored, pull, ts="dt")
    else:
        new = pull
    count = new.count()
    if count:
        write_archive(new, path, mode="append")
    return count


def archive_append_new_days(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """The rows a new pull appends: cash bars received from ``cutoff`` on, dated after
    the latest day archived (received before ``cutoff``) for their symbol."""
    bars = read_table(spark, root, "cash_bars")
    t = _cutoff(spark, root, cutoff)
    return arch.append_new_days(bars.where(F.col("received_at") < t), bars.where(F.col("received_at") >= t))


# ---- keyed inserts ---------------------------------------------------------------------------

def bars_insert_ignore(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """A futures batch (received from ``cutoff`` on) inserted into the table stored
    before it: stored rows win, each new key takes the batch's first delivery."""
    bars = read_table(spark, root, "futures_bars")
    t = _cutoff(spark, root, cutoff, "futures_bars")
    stored = arch.first_delivery(bars.where(F.col("received_at") < t), FUTURES_KEYS)
    batch = arch.first_delivery(bars.where(F.col("received_at") >= t), FUTURES_KEYS)
    new = batch.join(stored.select(*FUTURES_KEYS), FUTURES_KEYS, "left_anti")
    return (stored.withColumn("from_batch", F.lit(False))
            .unionByName(new.withColumn("from_batch", F.lit(True))))


# ---- backfill --------------------------------------------------------------------------------

def backfill_scope(instruments: DataFrame, cash: DataFrame, futures: DataFrame,
                   start_date: dt.date | str | None = None) -> tuple[DataFrame, DataFrame]:
    """The raw bars that a backfill reads: flagged symbols, from ``start_date`` on."""
    symbols = universe.flagged_universe(instruments).select("symbol")
    if start_date is not None:
        lo = F.lit(start_date).cast("date").cast("timestamp_ntz")
        cash, futures = cash.where(F.col("ts") >= lo), futures.where(F.col("ts") >= lo)
    return cash.join(symbols, "symbol", "left_semi"), futures.join(symbols, "symbol", "left_semi")


def backfill_rows(instruments: DataFrame, cash: DataFrame, futures: DataFrame,
                  start_date: dt.date | str | None = None) -> DataFrame:
    """Clean bar rows of the flagged symbols from ``start_date`` on, one per key.

    A symbol's futures load only if it keeps at least one F1 row.
    """
    cash, futures = backfill_scope(instruments, cash, futures, start_date)
    c, f = bar_ops.clean_cash_bars(cash), bar_ops.clean_futures_bars(futures)
    with_f1 = f.where(F.col("fut_series") == "F1").select("symbol").distinct()
    f = f.join(with_f1, "symbol", "left_semi")
    return _as_bar_rows(c, "cash").unionByName(_as_bar_rows(f, "futures")).drop("received_at")


def backfill_bars(spark: SparkSession, root: str, start_date: dt.date | str | None = None) -> DataFrame:
    """Archived bars of the flagged symbols as the bar tables would hold them."""
    return backfill_rows(read_table(spark, root, "instruments"), read_table(spark, root, "cash_bars"),
                         read_table(spark, root, "futures_bars"), start_date)


def backfill_from_archives(spark: SparkSession, root: str, archive_path: str,
                           start_date: dt.date | str | None = None, series_path: str | None = None) -> DataFrame:
    """As :func:`backfill_bars`, reading the bars from per-symbol CSV archives at
    ``archive_path`` (as :func:`write_archive` writes them) instead of the bar tables.
    Futures come from the per-series archives at ``series_path`` if given, which also hold
    minutes without a cash bar. Among repeated keys the row from the older archive file wins."""
    wide = archives.read_archive(spark, archive_path)
    futures = archives.read_series_archive(spark, series_path) if series_path else archives.archive_futures_bars(wide)
    return backfill_rows(read_table(spark, root, "instruments"), archives.archive_cash_bars(wide), futures, start_date)


def write_backfill(spark: SparkSession, root: str, warehouse: str,
                   start_date: dt.date | str | None = None) -> dict:
    """Backfill into ``warehouse``: bar tables partitioned by trade date
    (insert-ignore, so a rerun after a stop inserts no duplicate), rejected rows with
    their failed rules, and a load audit of rows read, valid and distinct keys."""
    from tapeworks.plans import quality

    rows = backfill_bars(spark, root, start_date).withColumn("trade_date", F.to_date("ts"))
    out = {
        "cash_bars": insert_ignore_table(
            spark, f"{warehouse}/cash_bars",
            rows.where(F.col("market") == "cash").drop("market", "fut_series", "coi", "oi"),
            CASH_KEYS, "trade_date"),
        "futures_bars": insert_ignore_table(
            spark, f"{warehouse}/futures_bars", rows.where(F.col("market") == "futures").drop("market"),
            FUTURES_KEYS, "trade_date"),
    }
    cash, futures = backfill_scope(read_table(spark, root, "instruments"), read_table(spark, root, "cash_bars"),
                                   read_table(spark, root, "futures_bars"), start_date)
    quality.rejected_rows(cash, futures).write.mode("overwrite").parquet(f"{warehouse}/rejected_bars")
    quality.audit_rows(cash, futures).withColumn("run_at", F.current_timestamp()).write.mode(
        "append").parquet(f"{warehouse}/load_audit")
    return out


# ---- replication -----------------------------------------------------------------------------

def replica_rows(bars: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None,
                 symbols: list[str] | None = None) -> DataFrame:
    """Futures bars of an inclusive date range and optional symbols, one per key,
    renamed to the second warehouse's columns."""
    if start is not None:
        bars = bars.where(F.col("ts") >= F.lit(start).cast("date").cast("timestamp_ntz"))
    if end is not None:
        bars = bars.where(F.col("ts") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    return arch.first_delivery(bars, FUTURES_KEYS).select(
        F.col("symbol").alias("nse_symbol"), F.col("ts").alias("timestamp"), "fut_series",
        *arch.FUTURES_ARCHIVE)


def replicate_bars_range(spark: SparkSession, root: str, start: dt.date | str | None = None,
                         end: dt.date | str | None = None, symbols: list[str] | None = None) -> DataFrame:
    """Futures bars to replicate for a date range, duplicates skipped."""
    return replica_rows(read_table(spark, root, "futures_bars"), start, end, symbols)


def write_replica(spark: SparkSession, root: str, target: str, start: dt.date | str | None = None,
                  end: dt.date | str | None = None, symbols: list[str] | None = None,
                  max_rows_per_file: int = FILE_ROWS) -> int:
    """Replicate into ``target`` partitioned by trade date, in files of at most
    ``max_rows_per_file`` rows; keys already there are skipped, so a rerun adds nothing."""
    rows = replicate_bars_range(spark, root, start, end, symbols).withColumn(
        "trade_date", F.to_date("timestamp"))
    return insert_ignore_table(spark, target, rows, ["nse_symbol", "timestamp", "fut_series"], "trade_date",
                               max_rows_per_file=max_rows_per_file)


# ---- late data -------------------------------------------------------------------------------

def late_scope(bars: DataFrame, cutoff: F.Column, span: int) -> DataFrame:
    """Symbol-days to recompute because bars arrived late for processed days.

    Each late date, and the next ``span + 1`` dates its symbol has after it (their
    baselines include the late day), one row per symbol and date.
    """
    processed = bars.where(F.col("received_at") < cutoff)
    last = processed.agg(F.max(F.to_date("ts")).alias("_p"))
    late = (bars.where(F.col("received_at") >= cutoff).withColumn("trade_date", F.to_date("ts"))
            .join(last, F.col("trade_date") <= F.col("_p"), "inner")
            .select("symbol", "trade_date").distinct().withColumn("_late", F.lit(True)))
    days = bars.select("symbol", F.to_date("ts").alias("trade_date")).distinct()
    days = days.join(late.select("symbol").distinct(), "symbol", "left_semi")
    flagged = days.join(late, ["symbol", "trade_date"], "left")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    flagged = flagged.withColumn("_i", F.row_number().over(w))
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = flagged.withColumn("_last_late", F.max(F.when(F.col("_late"), F.col("_i"))).over(prior))
    reason = (F.when(F.col("_late"), F.lit("late"))
              .when(F.col("_i") - F.col("_last_late") <= span + 1, F.lit("baseline")))
    return flagged.select("symbol", "trade_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def late_bar_recompute_scope(spark: SparkSession, root: str, cutoff=None, span: int = 60) -> DataFrame:
    """Cash symbol-days whose features a late arrival invalidates."""
    return late_scope(read_table(spark, root, "cash_bars"), _cutoff(spark, root, cutoff), span)
