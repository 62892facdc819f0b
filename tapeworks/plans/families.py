"""Feature families declared in a file, run in the order of their needs.

A family is a table of some columns by symbol and day. Whoever adds one writes a few lines of
TOML and leaves this library alone::

    [price_range]
    inputs = ["cash_bars"]            # tables of the warehouse
    needs = ["cash"]                  # families that it builds on
    parameters = { days = 20 }
    sql = "SELECT symbol, trade_date, ... FROM {cash_bars} JOIN {cash} ... {days} ..."

``sql`` refers to inputs, needed families and parameters by name, and to all needed families
merged as ``features``. Instead of it, ``function`` may name Python code as
``package.module:function``; it gets the inputs in order, then ``features`` if there are needs, and
the parameters by name.
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field
from functools import reduce
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tapeworks.session import scratch_path
from tapeworks.sinks.keyed import merge_columns, upsert_table
from tapeworks.sources.tables import read_table

KEYS = ["symbol", "trade_date"]
HERE = Path(__file__).parent
#: The families of the minute bars, and those of the daily reports.
BAR_FAMILIES = HERE / "bar_families.toml"
REPORT_FAMILIES = HERE / "report_families.toml"


@dataclass(frozen=True)
class Family:
    name: str
    inputs: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()
    parameters: dict[str, Any] = field(default_factory=dict)
    sql: str | None = None
    function: str | None = None

    def rows(self, spark: SparkSession, tables: dict[str, DataFrame], done: dict[str, DataFrame]) -> DataFrame:
        """The family's columns by symbol and day, given its inputs and the families it needs."""
        inputs, needed = {n: tables[n] for n in self.inputs}, {n: done[n] for n in self.needs}
        features = {"features": merged(list(needed.values()))} if needed else {}
        if self.function:
            module, name = self.function.split(":")
            return getattr(import_module(module), name)(*inputs.values(), *features.values(), **self.parameters)
        return spark.sql(self.sql, **{n: df for n, df in (inputs | needed | features).items() if f"{{{n}}}" in self.sql}, **self.parameters)


def read_families(path: str | Path) -> list[Family]:
    """The families declared in a file, each after those that it needs.

    Families that need each other, or one that isn't declared, are an error; so is one with both
    ``sql`` and ``function``, or neither.
    """
    declared = tomllib.loads(Path(path).read_text())
    found = {name: Family(name, tuple(d.pop("inputs", ())), tuple(d.pop("needs", ())), **d) for name, d in declared.items()}
    for family in found.values():
        if missing := set(family.needs) - set(found):
            raise ValueError(f"{family.name} needs {', '.join(sorted(missing))}, which is not declared")
        if bool(family.sql) == bool(family.function):
            raise ValueError(f"{family.name} must have either sql or function")
    order = TopologicalSorter({name: sorted(found[name].needs) for name in sorted(found)})
    return [found[name] for name in order.static_order()]


def merged(families: list[DataFrame]) -> DataFrame:
    """One row for each symbol and day that any family has; the others' columns are NULL there."""
    columns = [c for df in families for c in df.columns if c not in KEYS]
    if twice := {c for c in columns if columns.count(c) > 1}:
        raise ValueError(f"several families have {', '.join(sorted(twice))}")
    return reduce(lambda a, b: merge_columns(a, b, KEYS), families)


def family_tables(spark: SparkSession, root: str, families: list[Family]) -> dict[str, DataFrame]:
    """The rows of each family over the tables under ``root``, by name."""
    tables = {n: read_table(spark, root, n) for family in families for n in family.inputs}
    done: dict[str, DataFrame] = {}
    for family in families:
        done[family.name] = family.rows(spark, tables, done)
    return done


def declared_features(spark: SparkSession, root: str, path: str | Path) -> DataFrame:
    """The table that the families declared in ``path`` make together."""
    return merged(list(family_tables(spark, root, read_families(path)).values()))


def declared_feature_families(spark: SparkSession, root: str) -> DataFrame:
    """Prices, deliveries and their trend by symbol and day, from the daily reports."""
    return declared_features(spark, root, REPORT_FAMILIES).select(
        *KEYS, "close", "tottrdqty", "deliverable_quantity", "delivered_pct", "delivery_ratio")


def write_families(spark: SparkSession, root: str, path: str | Path, target: str) -> None:
    """Run the families declared in ``path`` and merge them into the feature table at ``target``.

    New columns are added, and read NULL in older rows. A family overwrites its own columns only,
    and is computed once, also if others need it.
    """
    families = read_families(path)
    tables = {n: read_table(spark, root, n) for family in families for n in family.inputs}
    done: dict[str, DataFrame] = {}
    for family in families:
        staged = scratch_path(spark, family.name)
        family.rows(spark, tables, done).write.parquet(staged)
        done[family.name] = spark.read.parquet(staged)
    merged(list(done.values()))  # no column may have two owners
    for rows in done.values():
        upsert_table(spark, target, rows, KEYS, "trade_date")
