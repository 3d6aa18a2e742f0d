"""Load jobs over raw CSV lines.

The source of a job is a path or glob of CSV files (ending in ``.csv``) or a
folder that holds the lines as the table ``source_lines``.  Each
``load_<table>`` returns the accepted rows of its file kind with
``file, line_no`` and the target columns in target order.  Its keyword options:

* ``target``: an existing table to append the accepted rows to, either a
  Parquet folder or the ``jdbc:`` URL of its database, with the connection's
  ``properties``;
* ``on_error``: ``"quarantine"`` writes rejected lines apart, ``"fail"`` raises
  and writes nothing if any line is rejected;
* ``quarantine``: the folder for rejected lines, by default a new one under the
  shared checkpoint folder, which is logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from registrar import sinks
from registrar import specs as S
from registrar.operators import ingest
from registrar.runtime import run_folder
from registrar.sources import read_source_lines, scan_csv_lines, table_path

log = logging.getLogger(__name__)


def batch_lines(spark: SparkSession, source: str) -> DataFrame:
    if source.endswith(".csv"):
        return scan_csv_lines(spark, source)
    return read_source_lines(spark, table_path(source, "source_lines"))


def _quarantine_folder(spark: SparkSession, given: str | None) -> str:
    folder = given or run_folder(spark, "quarantine")
    log.info("rejected lines go to %s", folder)
    return folder


def _load(spark: SparkSession, source: str, spec: S.TableSpec, target: str | None = None, quarantine: str | None = None,
          on_error: str = "quarantine", properties: dict | None = None) -> DataFrame:
    lines = batch_lines(spark, source)
    if target is not None:
        folder = _quarantine_folder(spark, quarantine) if on_error == "quarantine" else None
        ingest.load_into(lines, spec, lambda rows: sinks.append(rows, target, spec.sql_name, properties), folder, on_error)
        return ingest.load_table(lines, spec).rows
    table = ingest.load_table(lines, spec, on_error)
    if on_error == "quarantine":
        sinks.write_quarantine(table.rejects, _quarantine_folder(spark, quarantine))
    return table.rows


def load_school(spark: SparkSession, source: str, **options) -> DataFrame:
    """Buildings from ``school_table.csv`` lines."""
    return _load(spark, source, S.SCHOOL, **options)


def load_department(spark: SparkSession, source: str, **options) -> DataFrame:
    """Departments from ``department.csv`` lines."""
    return _load(spark, source, S.DEPARTMENT, **options)


def load_users(spark: SparkSession, source: str, **options) -> DataFrame:
    """Students and staff from ``users.csv`` lines."""
    return _load(spark, source, S.USERS, **options)


def load_employee(spark: SparkSession, source: str, **options) -> DataFrame:
    """Staff contact and role rows from ``employees.csv`` lines; repeats are kept."""
    return _load(spark, source, S.EMPLOYEE, **options)


def load_teacher(spark: SparkSession, source: str, **options) -> DataFrame:
    """Teaching credentials from ``teacher.csv`` lines."""
    return _load(spark, source, S.TEACHER, **options)


def load_room(spark: SparkSession, source: str, **options) -> DataFrame:
    """Rooms from ``room_table.csv`` lines, integers checked against smallint."""
    return _load(spark, source, S.ROOM, **options)


def load_session(spark: SparkSession, source: str, **options) -> DataFrame:
    """Classes from ``session_table.csv`` lines, ``type`` moved after ``keywords``."""
    return _load(spark, source, S.SESSION, **options)


def load_teacher_rating(spark: SparkSession, source: str, **options) -> DataFrame:
    """Ratings of teachers from ``teacher_rating.csv`` lines, rating as smallint."""
    return _load(spark, source, S.TEACHER_RATING, **options)


def load_session_rating(spark: SparkSession, source: str, **options) -> DataFrame:
    """Ratings of sessions from ``session_rating.csv`` lines."""
    return _load(spark, source, S.SESSION_RATING, **options)


def load_session_registration(spark: SparkSession, source: str, **options) -> DataFrame:
    """Room bookings from ``session_registration.csv`` lines, ``session_id`` first."""
    return _load(spark, source, S.SESSION_REGISTRATION, **options)


def load_student_grades(spark: SparkSession, source: str, **options) -> DataFrame:
    """Grades from ``student_grades.csv`` lines, grade as smallint."""
    return _load(spark, source, S.STUDENT_GRADES, **options)


def load_student_registration(spark: SparkSession, source: str, **options) -> DataFrame:
    """Room sign-ups from ``student_registration.csv`` lines."""
    return _load(spark, source, S.STUDENT_REGISTRATION, **options)


def quarantine_bad_lines(spark: SparkSession, source: str, quarantine: str | None = None) -> DataFrame:
    """Write every rejected raw line with the reason its loader gives to a quarantine table, and return that table.

    The table has one folder per file kind, so ``users.csv`` lines can be
    protected like the users table.
    """
    rejects, folder = ingest.quarantine_bad_lines(batch_lines(spark, source)), _quarantine_folder(spark, quarantine)
    sinks.write_quarantine(rejects, folder)
    return spark.read.schema(rejects.schema).parquet(folder).select(*rejects.columns)


def scan_line_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per raw file: header, empty, blank, data, rejected and accepted line counts."""
    return ingest.scan_line_profile(batch_lines(spark, source))


def reject_reason_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rejected raw lines per file kind and reason, with the number of files they occur in."""
    return ingest.reject_reason_summary(batch_lines(spark, source))
