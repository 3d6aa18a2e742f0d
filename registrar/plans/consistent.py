"""Consistent batch loads over a data folder: the raw batch against the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar import specs as S
from registrar.operators import consistent, ingest
from registrar.plans.loading import batch_lines
from registrar.runtime import run_folder
from registrar.sources import Tables


def _run_consistent_load(spark: SparkSession, folder: str, targets: str | None = None) -> consistent.ConsistentLoad:
    """Run the consistent load of the folder's batch into a new run folder."""
    load = consistent.ConsistentLoad(spark, batch_lines(spark, folder), Tables(spark, folder).typed(),
                                     run_folder(spark, "consistent-load"))
    load.run(targets=targets, batch_id=load.folder.rsplit("/", 1)[-1])
    return load


def load_consistent_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole batch so every key and reference holds; lines read, loaded, rejected per table.

    Surviving rows are appended to target tables in the run folder and every
    rejected line is kept with its reason.
    """
    run = run_folder(spark, "consistent-targets")
    load = _run_consistent_load(spark, folder, targets=f"{run}/targets")
    load.rejects().write.parquet(f"{run}/quarantine")
    load.report().write.parquet(f"{run}/report")
    return spark.read.parquet(f"{run}/report")


def consistent_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch line the consistent load rejects, with the first rule it breaks."""
    return _run_consistent_load(spark, folder).rejects()


def load_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the batch per table by what the consistent load did with them, telling lost parents from missing ones."""
    return consistent.loss_causes(_run_consistent_load(spark, folder))


def upsert_users_batch(spark: SparkSession, folder: str) -> DataFrame:
    """people after merging the batch's users: new ids inserted, existing ids replaced.

    The merged table is written to a new folder, so readers of the old table
    never see a partial merge; user ids with conflicting batch rows are skipped.
    """
    users = ingest.parse_table(batch_lines(spark, folder), S.USERS).rows
    merged, skipped = consistent.upsert_users(Tables(spark, folder).people, users)
    out = run_folder(spark, "people-merged")
    merged.write.parquet(f"{out}/people")
    skipped.write.parquet(f"{out}/skipped_user_ids")
    return spark.read.parquet(f"{out}/people")
