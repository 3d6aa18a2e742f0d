"""Sinks: appending to existing operational tables, quarantine and commit records.

The operational tables are owned by the database (or a Parquet folder that
stands in for it): loads only append and never create a missing target.
Appends are not atomic across partitions, so callers validate first and write
only when nothing is rejected (fail mode) or write the rejects apart
(quarantine mode).
"""

from __future__ import annotations

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class MissingTarget(Exception):
    pass


def _sql_state(spark: SparkSession, error: Exception) -> str:
    """The SQLSTATE of the database error behind a failed read, empty if there is none."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() or ""
        cause = cause.getCause()
    return ""


def jdbc_table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    """Whether the table can be read; a refused connection or login raises its own error."""
    try:
        spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=properties).schema
        return True
    except Exception as error:
        # Class 42 covers names the database does not know.
        if _sql_state(spark, error).startswith("42"):
            return False
        raise


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict,
                batch_size: int = 1000, connections: int = 8) -> None:
    """Insert rows into an existing table; the table name may be quoted (``'"Employee"'``).

    Columns are matched by name.  ``connections`` caps concurrent JDBC
    connections, since each write partition opens one.
    """
    spark = rows.sparkSession
    if not jdbc_table_exists(spark, url, table, properties):
        raise MissingTarget(f"target table {table} does not exist; loads never create it")
    (rows.write.mode("append")
        .option("batchsize", batch_size)
        .option("numPartitions", connections)
        .jdbc(url, table, properties=properties))


def parquet_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_parquet(rows: DataFrame, path: str, create: bool = False) -> None:
    """Append to an existing Parquet table folder, by column name."""
    spark = rows.sparkSession
    if not create and not parquet_exists(spark, path):
        raise MissingTarget(f"target table {path} does not exist; loads never create it")
    if parquet_exists(spark, path):
        target_columns = spark.read.parquet(path).columns
        rows = rows.select(*[F.col(c) for c in target_columns])
    rows.write.mode("append").parquet(path)


def append(rows: DataFrame, target: str, table: str, properties: dict | None = None) -> None:
    """Append to `table` of the database at `target` if that is a ``jdbc:`` URL, else to the Parquet folder `target`."""
    if target.startswith("jdbc:"):
        append_jdbc(rows, target, table, properties or {})
    else:
        append_parquet(rows, target)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected lines apart from loaded data, one folder per file kind.

    Raw ``users.csv`` lines carry passwords, so its folder can get the same
    access rules as the users table.
    """
    (rejects.withColumn("kind", F.substring_index("file", "/", -1))
        .write.mode("append").partitionBy("kind").parquet(path))


# A commit log is an append-only Parquet table of ``(scope, item)`` records.
# Spark's file committer makes each append all-or-nothing, so an item listed
# here was written completely; a job restarted after a failure skips it.

def committed(spark: SparkSession, log_path: str, scope: str) -> set[str]:
    if not parquet_exists(spark, log_path):
        return set()
    rows = spark.read.parquet(log_path).where(F.col("scope") == scope).select("item").distinct()
    return {r["item"] for r in rows.collect()}


def commit(spark: SparkSession, log_path: str, scope: str, *items: str) -> None:
    """Record ``items`` as committed, all in one append."""
    spark.createDataFrame([(scope, item) for item in items], "scope string, item string").coalesce(1) \
        .write.mode("append").parquet(log_path)
