"""Landed broker payload files: nested JSON, one document a line, each with a token's bars.

A document looks like ``{"exchange": "NSE", "token": "22", "bars": [{"time": …, "into": …}, …]}``.
Whatever can't be read is kept, as it stands, with the file that it came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BAR_FIELDS = ("time", "into", "inth", "intl", "intc", "intvwap", "intv", "v", "intoi", "oi", "stat", "ssboe", "received_at")
_DOCUMENT = "exchange string, token string, bars array<string>, _broken string"
_BAR = ", ".join(f"{f} string" for f in BAR_FIELDS) + ", _broken string"


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Every bar record of the JSON files below ``path``, as the payload tables have them.

    ``file_name`` is the file's path below ``path``. ``broken`` is NULL for a good record. A line that is
    no document gives one row, and so does a bar that is no object; there ``broken`` holds its
    text, and what isn't known is NULL. The other bars of such a document are read.
    """
    documents = (spark.read.schema(_DOCUMENT).option("columnNameOfCorruptRecord", "_broken").option("recursiveFileLookup", "true")
                 .json(path).select("*", F.col("_metadata.file_path").alias("file_name")))
    # an element read as text may be anything; each is then parsed on its own
    each = documents.select("file_name", "exchange", "token", "_broken", F.explode_outer("bars").alias("text")).where("text is not null or _broken is not null")
    bar = F.from_json("text", _BAR, {"columnNameOfCorruptRecord": "_broken", "mode": "PERMISSIVE"})
    root = path.rstrip("/").split(":")[-1].lstrip("/")
    return each.withColumn("bar", bar).select(
        F.element_at(F.split("file_name", F.lit(f"\\Q{root}/\\E")), -1).alias("file_name"), "exchange", "token",
        *[F.col(f"bar.{f}").alias(f) for f in BAR_FIELDS[:-1]], F.col("bar.received_at").try_cast("timestamp_ntz").alias("received_at"),
        F.coalesce("_broken", "bar._broken").alias("broken"))
