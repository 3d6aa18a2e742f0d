"""Reading the typed tables of a data folder.

Each table is one Parquet file or folder named ``<name>.parquet``.  Readers
return lazy DataFrames, so filters and column selections of later steps reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OPERATIONAL_TABLES = (
    "rooms", "departments", "people", "staff", "teachers", "sessions",
    "session_bookings", "room_signups", "grades", "session_ratings", "teacher_ratings",
    "source_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).grades``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def typed(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in OPERATIONAL_TABLES if name != "source_lines"}
