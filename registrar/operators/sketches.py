"""Approximate answers with stated error bounds.

* Distinct students per room use HyperLogLog++ sketches (a few kilobytes per
  room, merged across tasks), and exact counts for rooms whose estimate is
  small, where a sketch's error would show.
* Grade quantiles per department use Spark's mergeable quantile summaries
  with a rank error far below one percent.
* Heavy rooms need only one count per room, merged on each task before the
  shuffle, so their shares are exact; any threshold between the two stated
  limits separates heavy from light rooms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_students_per_room_approx(signups: DataFrame, rsd: float = 0.01,
                                      exact_below: int = 200) -> DataFrame:
    """Per room: exact sign-ups and the estimated number of distinct students."""
    rows = signups.where(F.col("room_id").isNotNull()).select(
        F.col("room_id").cast("long").alias("room_id"), F.col("user_id").cast("long").alias("user_id"))
    estimates = rows.groupBy("room_id").agg(
        F.count("*").alias("n_signups"),
        F.approx_count_distinct("user_id", rsd).alias("_approx"))
    small = estimates.where(F.col("_approx") < exact_below).select("room_id")
    exact = (rows.join(small, "room_id", "left_semi").where(F.col("user_id").isNotNull())
             .distinct().groupBy("room_id").agg(F.count("*").alias("_exact")))
    out = estimates.join(exact, "room_id", "left")
    approx = F.when(F.col("_approx") < exact_below, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(
        F.col("_approx"))
    return out.select("room_id", "n_signups", approx.cast("long").alias("approx_students"))


def grade_quantiles_approx(grades: DataFrame, sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per department: grade count, and estimated median and 90th percentile grade.

    ``accuracy`` bounds the rank error by ``n / accuracy``.
    """
    rows = (grades.where(F.col("grade").isNotNull())
            .select(F.col("session_id").cast("long").alias("session_id"), F.col("grade").cast("int").alias("grade"))
            .join(sessions.select(F.col("session_id").cast("long").alias("session_id"),
                                  F.col("department_id").cast("long").alias("department_id")), "session_id"))
    q = rows.groupBy("department_id").agg(
        F.count("*").alias("n_grades"),
        F.percentile_approx("grade", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("department_id", "n_grades",
                    F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def heavy_rooms_approx(signups: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """Rooms whose share of all sign-ups (with a room) reaches ``threshold``."""
    rows = signups.where(F.col("room_id").isNotNull())
    total = rows.count()
    if total == 0:
        return rows.sparkSession.createDataFrame([], "room_id bigint, est_share double")
    counts = rows.groupBy(F.col("room_id").cast("long").alias("room_id")).agg(F.count("*").alias("_n"))
    share = (F.col("_n") / F.lit(float(total))).alias("est_share")
    return counts.select("room_id", share).where(F.col("est_share") >= threshold)
