"""Reading raw CSV files as a table of numbered lines.

``scan_csv_lines`` turns a path, folder or glob of text files into
``(file, line_no, value)``, the same shape as a stored batch of raw lines, so
every loader works on either.

Line numbers are computed without sending a file through one task: each scan
split numbers its rows locally, the per-split row counts (one row per split)
are turned into offsets with a small window, and the offsets are joined back.
Row ids come from the scan itself (partition index and position), so they are
the same whenever a lost partition is recomputed from the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    blocks = raw.groupBy("file", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("n")
    )
    by_file = Window.partitionBy("file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file", "block_start", "first_row_id",
        F.coalesce(F.sum("n").over(by_file), F.lit(0)).alias("offset"),
    )
    return raw.join(offsets, ["file", "block_start"]).select(
        "file",
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "value",
    )


def read_source_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored batch of raw lines (``file, line_no, value``)."""
    return spark.read.parquet(path).select("file", "line_no", "value")
