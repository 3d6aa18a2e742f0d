"""Integrity jobs over a data folder's typed tables and raw batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar import specs as S
from registrar.operators import cleaning, ingest, integrity
from registrar.plans.loading import batch_lines
from registrar.runtime import run_folder
from registrar.sources import Tables

log = logging.getLogger(__name__)


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per typed table and declared NOT NULL column."""
    return integrity.not_null_violations(Tables(spark, folder).typed())


def column_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values over their text limit or outside smallint, per typed table, column and rule."""
    return integrity.column_domain_violations(Tables(spark, folder).typed())


def room_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Each offending value of each rooms row."""
    return integrity.room_domain_violations(Tables(spark, folder).rooms)


def primary_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row in each keyed typed table."""
    return integrity.primary_key_duplicates(Tables(spark, folder).typed())


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row repetition per typed table."""
    return integrity.exact_duplicate_rows(Tables(spark, folder).typed())


def batch_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of parsed batch rows repeated in the batch or already in the target table.

    Keys of all tables come from one pass over the batch and meet the typed
    tables' keys in one aggregation on the table's number and the key's parts,
    so a task holds each key once, in few bytes.
    """
    t = Tables(spark, folder)
    keyed = [s for s in S.OPERATIONAL if s.key]
    names, sizes = (F.array(*[F.lit(x) for x in values]) for values in ([s.name for s in keyed], [len(s.key) for s in keyed]))
    parts = [f"part_{i}" for i in range(max(len(s.key) for s in keyed))]
    rows = ingest.accepted_keys(batch_lines(spark, folder)).select(
        F.array_position(names, F.col("table_name")).cast("int").alias("table"),
        *[F.get("key_values", F.lit(i)).alias(part) for i, part in enumerate(parts)], F.lit(1).alias("n"), F.lit(False).alias("target"))
    for number, spec in enumerate(keyed, 1):
        if spec.typed_table:
            own = [F.col(k).cast("long") for k in spec.key] + [F.lit(None).cast("long")] * (len(parts) - len(spec.key))
            rows = rows.unionByName(t[spec.typed_table].dropna(subset=list(spec.key)).select(
                F.lit(number).alias("table"), *[c.alias(part) for c, part in zip(own, parts)], F.lit(0).alias("n"),
                F.lit(True).alias("target")))
    counts = rows.groupBy("table", *parts).agg(F.sum("n").alias("n_rows"), F.max("target").alias("in_target"))
    return counts.where("n_rows > 1 OR n_rows = 1 AND in_target").select(
        F.element_at(names, F.col("table")).alias("table_name"),
        F.slice(F.array(*parts), 1, F.element_at(sizes, F.col("table"))).alias("key_values"), "n_rows", "in_target")


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows and values for each of the twelve declared references."""
    schools = ingest.parse_table(batch_lines(spark, folder), S.SCHOOL).rows.select("school_id")
    return integrity.foreign_key_orphans(Tables(spark, folder).typed(), schools)


def orphan_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups pointing at a user or room that does not exist."""
    t = Tables(spark, folder)
    return integrity.orphan_signups(t.room_signups, t.people, t.rooms)


def department_delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that would block deleting each department."""
    t = Tables(spark, folder)
    return integrity.department_delete_blockers(t.departments, t.sessions)


def user_delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that would block deleting each user."""
    t = Tables(spark, folder)
    return integrity.user_delete_blockers(t.people, t.grades, t.session_ratings, t.teacher_ratings,
                                          t.room_signups)


def merge_duplicate_people(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge people registered under several ids, write the eight tables that change, and report each id replaced.

    `out` is by default a new folder under the shared checkpoint folder.  It also gets the table ``repeated_keys``, the
    declared keys that repeat only because of the merge.
    """
    out = out or run_folder(spark, "merged-people")
    log.info("the merged tables go to %s", out)
    merged = cleaning.merge_duplicate_people(Tables(spark, folder).typed())
    for name, rows in {**merged.tables, "repeated_keys": merged.repeated_keys}.items():
        rows.write.parquet(f"{out}/{name}.parquet")
    return merged.replaced


def clean_operational_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the typed tables into rows that obey all declared rules together and others, and count them per table.

    Both go to `out`, by default a new folder under the shared checkpoint folder.
    """
    out = out or run_folder(spark, "clean-tables")
    log.info("the split tables go to %s", out)
    schools = ingest.parse_table(batch_lines(spark, folder), S.SCHOOL).rows.select("school_id")
    return cleaning.clean_tables(Tables(spark, folder).typed(), schools, out)
