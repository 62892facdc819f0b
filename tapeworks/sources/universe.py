"""The symbol universe: flagged symbols, positional slices and scope arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks import params
from tapeworks.functions.positions import global_positions


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column."""
    return df.na.drop(how="any")


def flagged_universe(instruments: DataFrame, flag: str = params.FEATURE_FLAG) -> DataFrame:
    """Instruments flagged for feature generation (the flag exactly, case and spaces
    matter) whose rows are complete."""
    return complete_rows(instruments.where(F.col("sum_gen") == F.lit(flag)))


def universe_slice(instruments: DataFrame, start: int = 0, stop: int = 0) -> DataFrame:
    """Half-open slice ``[start, stop)`` of the flagged universe in ordinal order.

    ``(0, 0)`` returns everything; a stop beyond the end is clipped. Positions are
    computed distributed (range partitions and per-partition counts).
    """
    if start < 0 or stop < 0:
        raise ValueError("start and stop must be >= 0")
    flagged = flagged_universe(instruments).select("symbol", "ordinal")
    pos = global_positions(flagged, ["ordinal", "symbol"])
    if not (start == 0 and stop == 0):
        pos = pos.where((F.col("position") >= start) & (F.col("position") < stop))
    return pos.select("symbol", "ordinal", "position")


def list_slice(instruments: DataFrame, start: int = 0, stop: int = 0) -> DataFrame:
    """The instruments from list position ``start`` up to ``stop``, all rows of the whole list
    counted; a ``stop`` of 0 means the end. This is how a load is split or resumed."""
    if start < 0 or stop < 0:
        raise ValueError("start and stop must be >= 0")
    if start == stop == 0:
        return instruments
    placed = global_positions(instruments, ["ordinal", "symbol"])
    return placed.where((F.col("position") >= start) & (F.lit(stop == 0) | (F.col("position") < stop))).drop("position")


def resolve_scope(instruments: DataFrame, scope: str | None) -> DataFrame:
    """Symbols a feature run covers.

    Empty or NULL: every instrument. ``'Default'``: the flagged universe. Otherwise a
    comma-separated list, items trimmed and upper-cased, empty or unknown items
    yielding nothing.
    """
    symbols = instruments.select("symbol")
    if scope is None or scope.strip() == "":
        return symbols.distinct()
    if scope == "Default":
        return flagged_universe(instruments).select("symbol").distinct()
    wanted = sorted({item.strip().upper() for item in scope.split(",") if item.strip()})
    if not wanted:
        return symbols.where(F.lit(False))
    return symbols.where(F.col("symbol").isin(wanted)).distinct()
