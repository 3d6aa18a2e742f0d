"""Streaming jobs over a data folder: each table is read as a stream of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.runtime import run_folder
from registrar.sources import Tables, read_table
from registrar.streaming import streams as ST


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = read_table(spark, folder, name).schema
    return ST.table_stream(spark, folder, name, schema)


def rating_stream_teacher_average(spark: SparkSession, folder: str) -> DataFrame:
    """Each teacher's rating count and mean, maintained as ratings stream in."""
    run = run_folder(spark, "teacher-rating-stream")
    ST.run_to_end(ST.teacher_rating_stream(_stream(spark, folder, "teacher_ratings"),
                                           f"{run}/sink", f"{run}/checkpoint"))
    return ST.teacher_rating_averages(spark, f"{run}/sink")


def signup_stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per room and day: sign-ups and distinct students, maintained as sign-ups stream in."""
    run = run_folder(spark, "signup-stream")
    ST.run_to_end(ST.signup_daily_stream(_stream(spark, folder, "room_signups"),
                                         f"{run}/sink", f"{run}/checkpoint"))
    return ST.signup_daily_counts(spark, f"{run}/sink")


def grade_stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct grades row once, passed through as grades stream in."""
    run = run_folder(spark, "grade-dedupe-stream")
    ST.run_to_end(ST.grade_dedupe_stream(_stream(spark, folder, "grades"), f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/sink")


def stream_load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The consistent load's count report, maintained as raw lines stream in."""
    run = run_folder(spark, "line-stream-load")
    existing = Tables(spark, folder).typed()
    ST.run_to_end(ST.line_stream_load(_stream(spark, folder, "source_lines"), existing, run,
                                      f"{run}/checkpoint"))
    return ST.current_load_report(spark, run)
