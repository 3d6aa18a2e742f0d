"""Warehouse model built from the operational tables.

People split into user, worker, organizer, teacher and student tables;
registrations point at classrooms; the rest rename, drop or widen columns.
Integers widen to ``bigint``.  Per-person tables reduce staff, teacher and
people rows to one row per id with aggregations, so repeated staff rows or a
teacher with two roles never duplicate output rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import sinks
from registrar import specs as S
from registrar.runtime import materialize, run_folder

CHANGES = ("n_before", "n_after", "n_added", "n_removed")


def _long(name: str, alias: str | None = None) -> Column:
    return F.col(name).cast("long").alias(alias or name)


def wh_user(people: DataFrame) -> DataFrame:
    status = F.when(F.col("is_employee"), "worker").when(~F.col("is_employee"), "student")
    return people.select(_long("user_id"), "first_name", "last_name", "email", "gender",
                         "biography", "password", status.alias("status"))


def wh_worker(staff: DataFrame) -> DataFrame:
    """One row per staff member; role codes compare exactly (``T`` is not ``t``)."""
    return (staff.where(F.col("user_id").isNotNull())
            .groupBy(_long("user_id"))
            .agg(F.min("phone_number").alias("phone_number"),
                 F.coalesce(F.bool_or(F.col("role") == "t"), F.lit(False)).alias("is_teacher"),
                 F.coalesce(F.bool_or(F.col("role") == "o"), F.lit(False)).alias("is_organizer")))


def wh_organizer(staff: DataFrame) -> DataFrame:
    return (staff.where(F.col("user_id").isNotNull() & (F.col("role") == "o"))
            .select(_long("user_id")).distinct())


def wh_department(departments: DataFrame) -> DataFrame:
    return departments.select(_long("department_id"), "name", _long("user_id", "organizer_id"))


def wh_teacher(teachers: DataFrame, staff: DataFrame, people: DataFrame) -> DataFrame:
    """One row per teacher: smallest credentials, staff title and department of its rows."""
    base = (teachers.where(F.col("user_id").isNotNull()).groupBy(_long("user_id"))
            .agg(F.min("credentials").alias("credentials")))
    titles = (staff.where(F.col("user_id").isNotNull()).groupBy(_long("user_id"))
              .agg(F.min("title").alias("title")))
    departments = (people.where(F.col("user_id").isNotNull()).groupBy(_long("user_id"))
                   .agg(F.min(F.col("department_id").cast("long")).alias("department_id")))
    out = base.join(titles, "user_id", "left").join(departments, "user_id", "left")
    return out.select("user_id", "title", "credentials", "department_id")


def wh_student(people: DataFrame) -> DataFrame:
    return people.where(F.col("is_employee") == F.lit(False)).select(
        _long("user_id"), _long("department_id"))


def wh_teacher_rating(teacher_ratings: DataFrame) -> DataFrame:
    return teacher_ratings.select(_long("user_id", "student_id"), _long("teacher_id"), _long("rating"))


def wh_session(sessions: DataFrame) -> DataFrame:
    return sessions.select(_long("session_id"), _long("department_id"), "title", "description",
                           "difficulty_level", "keywords")


def wh_student_grades(grades: DataFrame) -> DataFrame:
    return grades.select(_long("user_id", "student_id"), _long("session_id"), _long("grade"))


def wh_session_rating(session_ratings: DataFrame) -> DataFrame:
    return session_ratings.select(_long("session_id"), _long("user_id", "student_id"), _long("rating"))


def wh_school(school_rows: DataFrame) -> DataFrame:
    """Buildings (rows accepted from school files) with ``school_id`` as ``building_id``."""
    return school_rows.select(_long("school_id", "building_id"), "location", "name")


def wh_room(rooms: DataFrame) -> DataFrame:
    return rooms.select(_long("room_id"), _long("school_id"), _long("floor"), _long("door_number"), "type")


def classroom_ids(rooms: DataFrame, bookings: DataFrame, signups: DataFrame) -> DataFrame:
    """Rooms used for teaching: booked, signed up for, or typed exactly ``classroom``.

    Only ids present in ``rooms`` qualify.  Booking and sign-up ids are reduced
    to distinct values before the semi join.
    """
    used = (bookings.select(_long("room_id")).unionByName(signups.select(_long("room_id")))
            .where(F.col("room_id").isNotNull()).distinct())
    room_ids = rooms.select(_long("room_id")).where(F.col("room_id").isNotNull()).distinct()
    typed = rooms.where(F.col("type") == "classroom").select(_long("room_id"))
    return room_ids.join(used, "room_id", "left_semi").unionByName(
        room_ids.join(typed, "room_id", "left_semi")).distinct()


def wh_classroom(classrooms: DataFrame, capacities: DataFrame) -> DataFrame:
    """Classrooms with a capacity from ``capacities(room_id, capacity)``, the smallest of a room's several ones."""
    caps = capacities.groupBy(_long("room_id")).agg(F.min("capacity").cast("long").alias("capacity"))
    return classrooms.join(caps, "room_id", "left").select(
        F.col("room_id").alias("classroom_id"), "room_id", "capacity")


def _classroom_of(df: DataFrame, classrooms: DataFrame) -> DataFrame:
    flags = classrooms.select(F.col("room_id").alias("_cid"))
    return df.join(flags, F.col("room_id").cast("long") == F.col("_cid"), "left")


def wh_student_registration(signups: DataFrame, classrooms: DataFrame) -> DataFrame:
    return _classroom_of(signups, classrooms).select(
        _long("user_id", "student_id"), F.col("_cid").alias("classroom_id"), "datetime")


def wh_session_registration(bookings: DataFrame, classrooms: DataFrame) -> DataFrame:
    return _classroom_of(bookings, classrooms).select(
        _long("session_id"), F.col("_cid").alias("classroom_id"), "start_time", "end_time")


def rows_by_row(tables: dict[str, DataFrame], classrooms: DataFrame) -> dict[str, DataFrame]:
    """The large warehouse tables that hold one row per operational row, given all ``classrooms``."""
    t = tables
    return {
        "user": wh_user(t["people"]),
        "student": wh_student(t["people"]),
        "teacher_rating": wh_teacher_rating(t["teacher_ratings"]),
        "session": wh_session(t["sessions"]),
        "student_grades": wh_student_grades(t["grades"]),
        "session_rating": wh_session_rating(t["session_ratings"]),
        "student_registration": wh_student_registration(t["room_signups"], classrooms),
        "session_registration": wh_session_registration(t["session_bookings"], classrooms),
    }


def null_violations(df: DataFrame, name: str) -> Column:
    """Aggregate: NULL values in the warehouse table's NOT NULL columns, counted per value."""
    required = S.WAREHOUSE_BY_NAME[name].not_null
    return reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in required])


def null_report(df: DataFrame, name: str) -> DataFrame:
    """Per NOT NULL column of a warehouse table, the NULLs it holds (only if any)."""
    required = list(S.WAREHOUSE_BY_NAME[name].not_null)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    return (counts.unpivot([], required, "column_name", "n_null")
            .where(F.col("n_null") > 0)
            .select(F.lit(name).alias("table_name"), "column_name", "n_null"))


def warehouse_tables(tables: dict[str, DataFrame], school_rows: DataFrame,
                     capacities: DataFrame) -> dict[str, DataFrame]:
    """All fifteen warehouse tables, in schema order.

    Three of them need the classrooms, so these are found once and written: it takes a pass over all sign-ups.
    """
    t, spark = tables, school_rows.sparkSession
    classrooms = materialize(classroom_ids(t["rooms"], t["session_bookings"], t["room_signups"]),
                             run_folder(spark, "classrooms"), "ids")
    built = rows_by_row(t, classrooms) | {
        "worker": wh_worker(t["staff"]),
        "organizer": wh_organizer(t["staff"]),
        "department": wh_department(t["departments"]),
        "teacher": wh_teacher(t["teachers"], t["staff"], t["people"]),
        "school": wh_school(school_rows),
        "room": wh_room(t["rooms"]),
        "classroom": wh_classroom(classrooms, capacities),
    }
    return {w.name: built[w.name] for w in S.WAREHOUSE}


def build_warehouse(tables: dict[str, DataFrame], school_rows: DataFrame, capacities: DataFrame,
                    out_folder: str, version: str) -> DataFrame:
    """Write all fifteen tables under ``out_folder/version=<version>/`` and commit the version.

    A version folder is written once (an existing one is an error, never
    replaced).  The version is recorded in ``out_folder/_commits`` only after
    every table is written, so readers of the latest committed version never see a
    partly replaced warehouse.  Returns ``table_name, n_rows,
    n_null_violations`` read back from the written tables.
    """
    spark = school_rows.sparkSession
    base = f"{out_folder.rstrip('/')}/version={version}"
    built = warehouse_tables(tables, school_rows, capacities)
    # The fifteen writes are independent jobs; running them concurrently keeps
    # the cluster busy while small tables finish.
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        writes = [pool.submit(df.write.mode("errorifexists").parquet, f"{base}/{name}") for name, df in built.items()]
        for w in writes:
            w.result()
    sinks.commit(spark, f"{out_folder.rstrip('/')}/_commits", "warehouse", version)
    reports = []
    for w in S.WAREHOUSE:
        written = spark.read.parquet(f"{base}/{w.name}")
        reports.append(written.agg(F.count("*").alias("n_rows"),
                                   null_violations(written, w.name).alias("n_null_violations"))
                       .select(F.lit(w.name).alias("table_name"), "n_rows",
                               F.col("n_null_violations").cast("long")))
    return reduce(DataFrame.unionByName, reports)


def current_warehouse(spark, out_folder: str) -> dict[str, DataFrame]:
    """The tables of the latest committed warehouse version (never a partial build)."""
    versions = sinks.committed(spark, f"{out_folder.rstrip('/')}/_commits", "warehouse")
    if not versions:
        raise FileNotFoundError(f"no committed warehouse version under {out_folder}")
    latest = max(versions, key=lambda v: (len(v), v))
    base = f"{out_folder.rstrip('/')}/version={latest}"
    return {w.name: spark.read.parquet(f"{base}/{w.name}") for w in S.WAREHOUSE}


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``n_before, n_after, n_added, n_removed``, comparing whole rows; copies are counted on each task before the shuffle."""
    rows = (old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
            .groupBy(*old.columns).agg(F.count_if(~F.col("_new")).alias("a"), F.count_if("_new").alias("b")))
    a, b, none = F.col("a"), F.col("b"), F.lit(0)
    return rows.select(a.alias("n_before"), b.alias("n_after"), F.greatest(b - a, none).alias("n_added"),
                       F.greatest(a - b, none).alias("n_removed")).groupBy().agg(*_totals())


def _totals() -> list[Column]:
    return [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in CHANGES]


def _with_hash(rows: DataFrame, like: DataFrame) -> DataFrame:
    """``rows`` in the types of ``like``, with a hash of each whole row and the one of 4,096 parts it falls into."""
    rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema])
    # The hash passes over NULLs, so it also takes where they stand.
    rows = rows.withColumn("_hash", F.xxhash64(*rows.columns, *[F.isnull(c) for c in rows.columns]))
    return rows.withColumn("_part", F.col("_hash").bitwiseAND(F.lit(4095)))


def _compared_parts(before: dict[str, DataFrame], after: dict[str, DataFrame], added: dict[str, DataFrame]) -> DataFrame:
    """Per table of ``added`` and part: rows before, after and added, and whether the first and last make up the second.

    Every row enters the checksum of its part.
    """
    sides = [_with_hash(rows, before[name]).select(F.lit(name).alias("table_name"), "_part", "_hash", F.lit(side).alias("_side"))
             for name in added for side, rows in (("old", before[name]), ("new", after[name]), ("added", added[name]))]
    h, side = F.col("_hash"), F.col("_side")
    sign = F.when(side == "new", F.lit(-1)).otherwise(F.lit(1))
    # Two halves, so that sums stay within 64 bits.
    parts = reduce(DataFrame.unionByName, sides).groupBy("table_name", "_part").agg(
        F.count_if(side == "old").alias("n_before"), F.count_if(side == "new").alias("n_after"),
        F.count_if(side == "added").alias("n_added"), F.lit(0).cast("long").alias("n_removed"),
        F.sum(sign * F.shiftright(h, 32)).alias("high"), F.sum(sign * h.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
    explained = (F.col("n_before") + F.col("n_added") == F.col("n_after")) & (F.col("high") == 0) & (F.col("low") == 0)
    return parts.select("table_name", "_part", *CHANGES, explained.alias("explained"))


def row_changes(before: dict[str, DataFrame], after: dict[str, DataFrame],
                added: dict[str, DataFrame] | None = None) -> DataFrame:
    """How the rows of each table changed: ``table_name, n_before, n_after, n_added, n_removed``.

    Whole rows are compared, NULLs equal, and counted as often as they occur, so a changed row is one removed and one added.
    ``added`` may name the rows that some tables should have gained.  This only saves time: parts of a table whose checksum
    agrees have gained these rows and lost none, and the rows of all other parts are shuffled and compared one by one.
    """
    reports, differing = [], set()
    if added:
        spark = next(iter(before.values())).sparkSession
        parts = materialize(_compared_parts(before, after, added), run_folder(spark, "row-changes"), "parts")
        differing = {r["table_name"] for r in parts.where(~F.col("explained")).select("table_name").distinct().collect()}
    for name, old in before.items():
        new = after[name]
        if added and name in added:
            own = parts.where(F.col("table_name") == name)
            changes = own.where("explained").select(*CHANGES)
            if name in differing:
                other = F.broadcast(own.where(~F.col("explained")).select("_part"))
                changes = changes.unionByName(_changes(*[_with_hash(rows, old).join(other, "_part", "left_semi")
                                                         .drop("_part", "_hash") for rows in (old, new)]))
            changes = changes.groupBy().agg(*_totals())
        else:
            changes = _changes(old, new)
        reports.append(changes.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
