"""Warehouse jobs over a data folder's typed tables.

Jobs whose required columns can hold NULLs log a warning with the number of
NULLs per column.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from registrar import specs as S
from registrar.operators import ingest, warehouse as W
from registrar.operators.consistent import ConsistentLoad
from registrar.plans.loading import batch_lines
from registrar.runtime import run_folder
from registrar.sources import Tables

log = logging.getLogger(__name__)


def _reported(rows: DataFrame, name: str) -> DataFrame:
    for found in W.null_report(rows, name).collect():
        log.warning("%s.%s holds %d NULLs but is required", name, found["column_name"], found["n_null"])
    return rows


def build_warehouse(spark: SparkSession, folder: str, out: str | None = None, version: str = "1",
                    capacities: DataFrame | None = None) -> DataFrame:
    """Build all fifteen tables as a new version under `out`, by default a new folder under the shared checkpoint folder.

    Seats per room come from `capacities` or else the table ``room_capacities``.
    """
    t, out = Tables(spark, folder), out or run_folder(spark, "warehouse")
    log.info("the warehouse goes to %s", out)
    schools = ingest.parse_table(batch_lines(spark, folder), S.SCHOOL).rows
    return W.build_warehouse(t.typed(), schools, t.room_capacities if capacities is None else capacities, out, version)


def warehouse_reload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the batch consistently, rebuild the warehouse with its rows, and report how each warehouse table changed.

    Under `out`, by default a new folder under the shared checkpoint folder, version 1 holds the warehouse before the batch
    and version 2 that after it; ``required_nulls`` lists the NULLs in required columns of version 2.  Readers get version 1
    until all tables of version 2 are written.
    """
    t, out = Tables(spark, folder), (out or run_folder(spark, "warehouse")).rstrip("/")
    log.info("the warehouse goes to %s", out)
    tables = t.typed()
    load = ConsistentLoad(spark, batch_lines(spark, folder), tables, run_folder(spark, "consistent-load"))
    load.run()
    schools = load.survivors(S.SCHOOL)
    W.build_warehouse(tables, schools.limit(0), t.room_capacities, out, "1")
    before = W.current_warehouse(spark, out)
    batch = {s.typed_table: load.survivors(s).drop("file", "line_no") for s in S.OPERATIONAL if s.typed_table}
    grown = {name: tables[name].unionByName(rows) for name, rows in batch.items()}
    W.build_warehouse(grown, schools, t.room_capacities, out, "2")
    after = W.current_warehouse(spark, out)
    nulls = reduce(DataFrame.unionByName, [W.null_report(rows, name) for name, rows in after.items()])
    nulls.write.parquet(f"{out}/required_nulls")
    return W.row_changes(before, after, W.rows_by_row(batch, after["classroom"].select("room_id")))


def wh_user(spark: SparkSession, folder: str) -> DataFrame:
    """People with a status naming their subtype (worker or student)."""
    return _reported(W.wh_user(Tables(spark, folder).people), "user")


def wh_worker(spark: SparkSession, folder: str) -> DataFrame:
    """One row per staff member with phone and teacher and organizer flags."""
    return W.wh_worker(Tables(spark, folder).staff)


def wh_organizer(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of staff with an organizer role row."""
    return W.wh_organizer(Tables(spark, folder).staff)


def wh_department(spark: SparkSession, folder: str) -> DataFrame:
    """Departments with the running user as organizer."""
    return _reported(W.wh_department(Tables(spark, folder).departments), "department")


def wh_teacher(spark: SparkSession, folder: str) -> DataFrame:
    """One row per teacher with title, credentials and department."""
    t = Tables(spark, folder)
    return _reported(W.wh_teacher(t.teachers, t.staff, t.people), "teacher")


def wh_student(spark: SparkSession, folder: str) -> DataFrame:
    """People who are not employees, with their department."""
    return W.wh_student(Tables(spark, folder).people)


def wh_teacher_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Teacher ratings keyed by student and teacher, integers widened."""
    return W.wh_teacher_rating(Tables(spark, folder).teacher_ratings)


def wh_session(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions without type and times, integers widened."""
    return W.wh_session(Tables(spark, folder).sessions)


def wh_student_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades keyed by student and session, integers widened."""
    return W.wh_student_grades(Tables(spark, folder).grades)


def wh_session_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Session ratings keyed by session and student, integers widened."""
    return W.wh_session_rating(Tables(spark, folder).session_ratings)


def wh_school(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings accepted from the batch's school files."""
    return W.wh_school(ingest.parse_table(batch_lines(spark, folder), S.SCHOOL).rows)


def wh_room(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms with every integer widened."""
    return W.wh_room(Tables(spark, folder).rooms)


def classrooms(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of rooms used for teaching."""
    t = Tables(spark, folder)
    return W.classroom_ids(t.rooms, t.session_bookings, t.room_signups)


def wh_student_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups keyed by student and classroom (NULL when the room is no classroom)."""
    rows = W.wh_student_registration(Tables(spark, folder).room_signups, classrooms(spark, folder))
    return _reported(rows, "student_registration")


def wh_session_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings keyed by session and classroom (NULL when the room is no classroom)."""
    rows = W.wh_session_registration(Tables(spark, folder).session_bookings, classrooms(spark, folder))
    return _reported(rows, "session_registration")
