"""Keyed writes: insert-ignore, column-wise upsert and additive schema evolution.

The DataFrame forms (:func:`insert_ignore`, :func:`merge_columns`,
:func:`evolve_schema`) are pure plans. The table forms write Parquet folders
partitioned by a date-derived column and touch only the partitions the batch
covers: stored rows of those partitions are read, merged with the batch, staged,
and published with dynamic partition overwrite. Publishing assumes one writer per
table and is atomic per partition, not across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeworks.functions.columns import first_per_key
from tapeworks.session import list_in_few_tasks, scratch_path


#: Most tasks that write one partition, the rows that are worth another one, and most rows of a file.
WRITERS = 8
WRITER_ROWS = 500_000
FILE_ROWS = 5_000_000
#: The folder value that stands for no partition; new tables keep their columns there.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DuplicateKeyError(ValueError):
    """An upsert batch holds a key more than once."""


class SchemaConflictError(ValueError):
    """A column exists in both schemas with different types."""


def insert_ignore(stored: DataFrame, batch: DataFrame, keys: list[str],
                  order: list[Column] | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet, one per key.

    The stored row wins a conflict; within the batch the first row under ``order``
    wins. Replaying a batch adds nothing.
    """
    if order:
        batch = first_per_key(batch, keys, order)
    else:
        batch = batch.dropDuplicates(keys)
    return batch.join(stored.select(*keys), keys, "left_anti")


def merge_columns(target: DataFrame, update: DataFrame, keys: list[str]) -> DataFrame:
    """Column-wise upsert: ``update``'s columns overwrite ``target``'s for its keys.

    A NULL in the update overwrites a value (a presence marker, not ``coalesce``,
    tells an absent key from a NULL value). Columns the update lacks survive;
    update-only keys add rows whose other columns are NULL; update columns missing
    from the target are added.
    """
    upd_cols = [c for c in update.columns if c not in keys]
    tgt_cols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tgt_cols])
    u = update.select(*keys, F.lit(True).alias("_present"), *[F.col(c).alias(f"_u_{c}") for c in upd_cols])
    j = t.join(u, keys, "full_outer")
    out = [F.col(k) for k in keys]
    present = F.coalesce(F.col("_present"), F.lit(False))
    for c in tgt_cols:
        if c in upd_cols:
            out.append(F.when(present, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    out += [F.col(f"_u_{c}").alias(c) for c in upd_cols if c not in tgt_cols]
    return j.select(*out)


def missing_columns(table_schema: T.StructType, family_schema: T.StructType) -> list[T.StructField]:
    """Fields of ``family_schema`` absent from the table; a retyped field is an error."""
    have = {f.name: f.dataType for f in table_schema.fields}
    out = []
    for f in family_schema.fields:
        if f.name not in have:
            out.append(f)
        elif have[f.name] != f.dataType:
            raise SchemaConflictError(f"{f.name}: stored {have[f.name].simpleString()}, "
                                      f"new {f.dataType.simpleString()}")
    return out


def evolve_schema(table: DataFrame, family_schema: T.StructType) -> DataFrame:
    """Add the family's missing columns as typed NULLs; never drop or retype."""
    add = missing_columns(table.schema, family_schema)
    return table.withColumns({f.name: F.lit(None).cast(f.dataType) for f in add}) if add else table


# ---- tables on storage ----------------------------------------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with every file's columns (older files read NULL for new ones)."""
    list_in_few_tasks(spark)
    return spark.read.option("mergeSchema", "true").parquet(path)


def _stored_like(spark: SparkSession, path: str, rows: DataFrame, partition_col: str) -> DataFrame:
    """A stored table whose partition column has the type that it has in ``rows``; Spark guesses
    that type from folder names, and a table just created has none to guess from."""
    kind = rows.schema[partition_col].dataType
    return read_stored(spark, path).withColumn(partition_col, F.col(partition_col).cast(kind))


def covered_by(stored: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """Stored rows of the partitions that the batch covers.

    The batch's partition values come to the driver; there are as many as the calendar has
    days. As literals they prune the stored table's folders however large the batch is.
    """
    kind = stored.schema[partition_col].dataType
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    within = F.col(partition_col).isin(*[F.lit(v).cast(kind) for v in values if v is not None])
    return stored.where(within | F.col(partition_col).isNull() if None in values else within)


def _publish(rows: DataFrame, path: str, keys: list[str], partition_col: str, mode: str, max_rows_per_file: int) -> None:
    """Write staged rows to their partitions, each from one task, or from a few if they are large.

    Every later load reads the table again, and opening a file takes longer than reading a day's
    few rows. The number of tasks is set, as making many small files takes long in a single one.
    """
    largest = rows.groupBy(partition_col).count().agg(F.max("count")).first()[0] or 0
    writer = F.pmod(F.xxhash64(*keys), F.lit(min(WRITERS, 1 + largest // WRITER_ROWS)))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.sparkSession.sparkContext.defaultParallelism)
    spread = rows.repartition(tasks, F.col(partition_col), writer)
    (spread.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows_per_file).partitionBy(partition_col).parquet(path))


def check_unique(batch: DataFrame, keys: list[str]) -> None:
    """Raise when a key repeats in an upsert batch (one aggregate job)."""
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"key repeated in batch: {dup[0].asDict()}")


def insert_ignore_table(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                        partition_col: str, order: list[Column] | None = None,
                        max_rows_per_file: int = FILE_ROWS) -> int:
    """Append the batch's new keys to a stored table; stored rows win.

    Returns the number of rows appended. Rerunning the same batch appends nothing,
    so a job that stops mid-way can simply be rerun. The batch is computed once; it is
    staged if there is a table to compare it with. So are the new rows: the append never
    reads the files it is writing.
    """
    landed, staged = scratch_path(spark, "batch"), scratch_path(spark, "insert")
    try:
        if table_exists(spark, path):
            batch.write.parquet(landed)
            batch = spark.read.schema(batch.schema).parquet(landed)
            stored = covered_by(_stored_like(spark, path, batch, partition_col), batch, partition_col)
        else:
            stored = batch.where(F.lit(False))
        insert_ignore(stored, batch, keys, order).write.parquet(staged)
        rows = spark.read.schema(batch.schema).parquet(staged)
        appended = rows.count()
        if appended:
            _publish(rows, path, keys, partition_col, "append", max_rows_per_file)
    finally:
        _remove_own(spark, landed)
        _remove_own(spark, staged)
    return appended


def upsert_table(spark: SparkSession, path: str, update: DataFrame, keys: list[str],
                 partition_col: str, max_rows_per_file: int = FILE_ROWS) -> None:
    """Column-wise upsert of ``update`` into a stored table.

    Only the update's columns change, for its keys; other feature families and
    symbols in the same partitions survive. The update is computed once and staged;
    the merged partitions are staged under the checkpoint folder and then published
    with dynamic partition overwrite. An empty update changes nothing, and creates no
    table that couldn't be read.
    """
    landed, staged = scratch_path(spark, "update"), scratch_path(spark, "upsert")
    update.write.parquet(landed)
    try:
        update = spark.read.schema(update.schema).parquet(landed)
        if update.isEmpty():
            return
        check_unique(update, keys)
        merged = update
        if table_exists(spark, path):
            stored = _stored_like(spark, path, update, partition_col)
            merged = merge_columns(covered_by(stored, update, partition_col), update, keys)
            merged = evolve_schema(merged, stored.schema).select(
                *stored.columns, *[c for c in merged.columns if c not in stored.columns])
        merged.write.parquet(staged)
        _publish(spark.read.parquet(staged), path, keys, partition_col, "overwrite", max_rows_per_file)
    finally:
        _remove_own(spark, landed)
        _remove_own(spark, staged)
