"""Structured Streaming jobs over tables that arrive as streams of files.

Each job keeps its progress in a checkpoint folder, so a restarted query
neither loses nor repeats input.  Aggregations run in update mode and write
every micro-batch's changed groups through ``foreachBatch`` into a Parquet
table partitioned by epoch; rewriting an epoch replaces that partition, so a
replayed micro-batch is idempotent.  The current value of a group is its row
from the latest epoch, read with one aggregation (:func:`latest`).

No watermark is set: counts must include every row however late it arrives,
so state is kept for every group.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """A stream of the table ``<name>.parquet`` of a folder, whether it is one file or a folder of files."""
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def epoch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(sink))
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all input, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's values from the latest epoch that updated it."""
    log = spark.read.parquet(sink)
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "update") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(epoch_writer(sink))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def teacher_rating_stream(ratings: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep each teacher's rating count and sum up to date."""
    agg = (ratings.where(F.col("teacher_id").isNotNull() & F.col("rating").isNotNull())
           .groupBy(F.col("teacher_id").cast("long").alias("teacher_id"))
           .agg(F.count("*").alias("n_ratings"), F.sum(F.col("rating").cast("long")).alias("rating_sum")))
    return _start(agg, sink, checkpoint)


def teacher_rating_averages(spark: SparkSession, sink: str) -> DataFrame:
    cur = latest(spark, sink, ["teacher_id"], ["n_ratings", "rating_sum"])
    return cur.select("teacher_id", "n_ratings",
                      (F.col("rating_sum") / F.col("n_ratings")).cast("double").alias("avg_rating"))


def signup_daily_stream(signups: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep sign-up counts per (room, day, student) up to date; no row is dropped, however late it arrives."""
    rows = signups.where(F.col("room_id").isNotNull() & F.col("datetime").isNotNull())
    agg = (rows.groupBy(F.col("room_id").cast("long").alias("room_id"), F.to_date("datetime").alias("day"),
                        F.col("user_id").cast("long").alias("user_id")).agg(F.count("*").alias("n")))
    return _start(agg, sink, checkpoint)


def signup_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Per (room, day): sign-ups and distinct students, from the per-student counts."""
    cur = latest(spark, sink, ["room_id", "day", "user_id"], ["n"])
    return cur.groupBy("room_id", "day").agg(
        F.sum("n").cast("long").alias("n_signups"), F.count("user_id").alias("n_students"))


def grade_dedupe_stream(grades: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct grades row once, however far apart its copies arrive."""
    rows = grades.select(F.col("user_id").cast("long").alias("user_id"),
                         F.col("session_id").cast("long").alias("session_id"),
                         F.col("grade").cast("int").alias("grade"))
    return (rows.dropDuplicates(["user_id", "session_id", "grade"])
            .writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def descendants(names: set[str]) -> set[str]:
    """Operational tables whose rows depend on any of ``names`` (themselves included)."""
    from registrar import specs as S

    out = set(names)
    for tier in S.LOAD_TIERS:
        for spec in tier:
            if any(r.parent in out for r in spec.references):
                out.add(spec.name)
    return out


def line_stream_load(lines: DataFrame, existing: dict[str, DataFrame], folder: str,
                     checkpoint: str) -> StreamingQuery:
    """Load raw lines continuously with the rules of the consistent batch load.

    Each micro-batch classifies only its own lines into a shared staging table
    (partitioned by file kind and epoch, rewritten whole if the epoch is
    replayed).  Only the tables whose files received lines, and the tables
    that reference them, are then reloaded from all staged lines, so header,
    byte-order, key and reference checks see every line regardless of
    arrival order, and a child whose parent arrives later is loaded once the
    parent is accepted.  Other tables keep the previous epoch's outcome.  A
    manifest per epoch records which outcome folder holds each table; each
    epoch's count report and rejected lines are kept, the latest current.
    """
    from registrar import sinks
    from registrar import specs as S
    from registrar.operators import ingest
    from registrar.operators.consistent import ConsistentLoad

    spark = lines.sparkSession
    staged, reports, manifests = f"{folder}/staged", f"{folder}/reports", f"{folder}/manifests"
    known = [s.file_name for s in S.OPERATIONAL]

    def previous_outcomes(epoch: int) -> dict[str, str]:
        if not sinks.parquet_exists(spark, manifests):
            return {}
        m = spark.read.parquet(manifests).where(F.col("epoch") < epoch)
        last = m.agg(F.max("epoch")).first()[0]
        if last is None:
            return {}
        return {r["table_name"]: r["path"] for r in m.where(F.col("epoch") == last).collect()}

    def step(batch: DataFrame, epoch: int) -> None:
        classified = ingest.classify(batch.select("file", "line_no", "value")).drop("fields")
        (classified.withColumn("epoch", F.lit(epoch).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("kind", "epoch").parquet(staged))
        arrived = {r["kind"] for r in classified.where(F.col("kind").isin(known)).select("kind").distinct().collect()}
        changed = descendants({S.BY_FILE[k].name for k in arrived})
        reuse = {t: p for t, p in previous_outcomes(epoch).items() if t not in changed}
        load = ConsistentLoad(spark, None, existing, f"{folder}/runs/epoch={epoch}",
                              staged_path=staged, reuse=reuse)
        load.run()
        epoch_writer(reports)(load.report(), epoch)
        epoch_writer(f"{folder}/quarantine")(load.rejects(), epoch)
        manifest = [(name, path) for name, path in load.outcome_paths().items()]
        epoch_writer(manifests)(spark.createDataFrame(manifest, "table_name string, path string"), epoch)

    return (lines.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_load_report(spark: SparkSession, folder: str) -> DataFrame:
    reports = spark.read.parquet(f"{folder}/reports")
    last = reports.agg(F.max("epoch")).first()[0]
    return reports.where(F.col("epoch") == last).drop("epoch")
