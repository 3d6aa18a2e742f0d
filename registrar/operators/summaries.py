"""Summaries of grades, ratings, sign-ups, people and staff.

Every job reduces rows on each task before it shuffles (partial aggregation),
and joins a small side only after aggregating: grades are summed per session
before they meet ``sessions``, sign-ups per (room, user) before they meet
``rooms``.  Ranking and rolling totals work on per-key histograms or daily
counts, never on a window over one hot key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _long(c: str) -> Column:
    return F.col(c).cast("long").alias(c)


# ---------------------------------------------------------------- ratings

def teacher_rating_summary(teacher_ratings: DataFrame) -> DataFrame:
    """Per teacher: ratings (repeats counted), distinct raters, mean, min and max rating."""
    rows = teacher_ratings.where(F.col("teacher_id").isNotNull() & F.col("rating").isNotNull())
    return rows.groupBy(_long("teacher_id")).agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_raters"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").cast("int").alias("min_rating"),
        F.max("rating").cast("int").alias("max_rating"),
    )


def session_rating_summary(session_ratings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per rated session: its title (NULL if the session is unknown), count and mean rating."""
    stats = (session_ratings.where(F.col("rating").isNotNull())
             .groupBy(_long("session_id"))
             .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("_sum")))
    titles = sessions.select(_long("session_id"), "title")
    out = stats.join(titles, "session_id", "left")
    return out.select("session_id", "title", "n_ratings",
                      (F.col("_sum") / F.col("n_ratings")).cast("double").alias("avg_rating"))


def top_teachers_per_department(teacher_ratings: DataFrame, people: DataFrame, top: int = 3,
                                min_ratings: int = 5) -> DataFrame:
    """The ``top`` best-rated teachers of each department, among those with enough ratings.

    A teacher's department is the smallest department of the people rows with
    the teacher's id.  Ties go to more ratings, then the smaller id.
    """
    stats = (teacher_rating_summary(teacher_ratings)
             .where(F.col("n_ratings") >= min_ratings)
             .select("teacher_id", "avg_rating", "n_ratings"))
    departments = (people.where(F.col("department_id").isNotNull())
                   .groupBy(F.col("user_id").cast("long").alias("teacher_id"))
                   .agg(F.min(F.col("department_id").cast("long")).alias("department_id")))
    ranked = stats.join(departments, "teacher_id")
    order = Window.partitionBy("department_id").orderBy(
        F.desc("avg_rating"), F.desc("n_ratings"), F.asc("teacher_id"))
    return (ranked.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= top)
            .select("department_id", "position", "teacher_id", "avg_rating", "n_ratings"))


def staff_role_summary(staff: DataFrame) -> DataFrame:
    """Per role code as stored (NULL its own group): rows and distinct users."""
    return staff.groupBy("role").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


def teacher_profile_gaps(teachers: DataFrame, staff: DataFrame) -> DataFrame:
    """Teachers with no staff row, and staff with role ``t`` and no teacher row."""
    teacher_ids = teachers.select(_long("user_id")).where(F.col("user_id").isNotNull()).distinct()
    staff_ids = staff.select(_long("user_id")).where(F.col("user_id").isNotNull()).distinct()
    role_t = (staff.where((F.col("role") == "t") & F.col("user_id").isNotNull())
              .select(_long("user_id")).distinct())
    no_staff = teacher_ids.join(staff_ids, "user_id", "left_anti").withColumn("problem", F.lit("no_staff_row"))
    no_teacher = role_t.join(teacher_ids, "user_id", "left_anti").withColumn("problem", F.lit("no_teacher_row"))
    return no_staff.unionByName(no_teacher)


# ---------------------------------------------------------------- grades

def student_grade_average(grades: DataFrame) -> DataFrame:
    """Per student: graded rows, distinct sessions and mean grade."""
    rows = grades.where(F.col("grade").isNotNull())
    return rows.groupBy(_long("user_id")).agg(
        F.count("*").alias("n_grades"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.avg("grade").alias("avg_grade"),
    )


def student_transcripts(grades: DataFrame, people: DataFrame, sessions: DataFrame, departments: DataFrame) -> DataFrame:
    """Per student of ``grades``: names, and the graded sessions in order of time with title, department and grade.

    Repeated grades count once; two grades in one session are two entries.
    A student without a known grade has no entries.
    """
    graded = grades.select(_long("user_id"), _long("session_id"), "grade").distinct()
    named = departments.select("department_id", F.col("name").alias("department"))
    held = (sessions.join(named, "department_id", "left")
            .select(_long("session_id"), "title", "department", "start_time"))
    entry = F.struct("session_id", "title", "department", "start_time", "grade")
    placed = F.struct(F.col("start_time").isNull().alias("undated"), "start_time", "session_id", "grade", entry.alias("entry"))
    listed = (graded.join(held, "session_id", "left").groupBy("user_id")
              .agg(F.avg("grade").alias("mean_grade"),
                   F.sort_array(F.collect_list(F.when(F.col("grade").isNotNull(), placed))).alias("placed"))
              .select("user_id", "mean_grade", F.col("placed.entry").alias("entries")))
    names = people.groupBy(_long("user_id")).agg(F.min("first_name").alias("first_name"), F.min("last_name").alias("last_name"))
    n_sessions = F.size(F.array_compact(F.array_distinct("entries.session_id"))).cast("long")
    return listed.join(names, "user_id", "left").select(
        "user_id", "first_name", "last_name", n_sessions.alias("n_sessions"), "mean_grade", "entries")


def _grades_per_pair(grades: DataFrame) -> DataFrame:
    """Non-NULL grades reduced to one row per (session_id, user_id)."""
    return (grades.where(F.col("grade").isNotNull())
            .groupBy(_long("session_id"), _long("user_id"))
            .agg(F.count("*").alias("_n"), F.sum("grade").alias("_sum"),
                 F.min("grade").alias("_min"), F.max("grade").alias("_max")))


def department_grade_summary(grades: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per department (through each grade's session): grades, students, sessions, mean."""
    pairs = _grades_per_pair(grades).join(
        sessions.select(_long("session_id"), _long("department_id")), "session_id")
    return pairs.groupBy("department_id").agg(
        F.sum("_n").alias("n_grades"),
        F.count_distinct("user_id").alias("n_students"),
        F.count_distinct("session_id").alias("n_sessions"),
        (F.sum("_sum") / F.sum("_n")).cast("double").alias("avg_grade"),
    )


def difficulty_grade_stats(grades: DataFrame, sessions: DataFrame) -> DataFrame:
    """Grade statistics per difficulty level, case and outer spaces ignored."""
    per_session = (grades.where(F.col("grade").isNotNull())
                   .groupBy(_long("session_id"))
                   .agg(F.count("*").alias("_n"), F.sum("grade").alias("_sum"),
                        F.min("grade").alias("_min"), F.max("grade").alias("_max")))
    levels = sessions.select(_long("session_id"),
                             F.lower(F.trim(F.col("difficulty_level"))).alias("level"))
    joined = per_session.join(levels, "session_id")
    return joined.groupBy("level").agg(
        F.sum("_n").alias("n_grades"),
        (F.sum("_sum") / F.sum("_n")).cast("double").alias("avg_grade"),
        F.min("_min").cast("int").alias("min_grade"),
        F.max("_max").cast("int").alias("max_grade"),
    )


def grade_distribution(grades: DataFrame) -> DataFrame:
    """Histogram: rows per (session_id, grade)."""
    return (grades.where(F.col("grade").isNotNull())
            .groupBy(_long("session_id"), F.col("grade").cast("int").alias("grade"))
            .agg(F.count("*").alias("n_rows")))


def session_grade_rank(grades: DataFrame) -> DataFrame:
    """Every graded row with its rank and dense rank in its session, highest grade first.

    Ranks come from the per-session grade histogram (one row per distinct
    grade), so the window sorts a few rows per session instead of every
    grade of a session that may hold a large share of the table.  The ranks
    then join back on ``(session_id, grade)``.
    """
    hist = grade_distribution(grades)
    higher = Window.partitionBy("session_id").orderBy(F.desc("grade")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(
        "session_id", "grade",
        (F.coalesce(F.sum("n_rows").over(higher), F.lit(0)) + 1).cast("long").alias("rank"),
        F.dense_rank().over(Window.partitionBy("session_id").orderBy(F.desc("grade"))).cast("long")
        .alias("dense_rank"),
    )
    rows = grades.where(F.col("grade").isNotNull()).select(
        _long("user_id"), _long("session_id"), F.col("grade").cast("int").alias("grade"))
    return rows.join(ranks, ["session_id", "grade"]).select(
        "user_id", "session_id", "grade", "rank", "dense_rank")


def rating_grade_correlation(grades: DataFrame, session_ratings: DataFrame) -> DataFrame:
    """Per session, Pearson correlation of a student's grade and the rating they gave.

    Distinct grade rows pair with distinct rating rows of the same (user,
    session).  NULL when fewer than two pairs or either side is constant.
    """
    g = (grades.where(F.col("grade").isNotNull())
         .select(_long("user_id"), _long("session_id"), F.col("grade").cast("double").alias("grade"))
         .distinct())
    r = (session_ratings.where(F.col("rating").isNotNull())
         .select(_long("user_id"), _long("session_id"), F.col("rating").cast("double").alias("rating"))
         .distinct())
    pairs = g.join(r, ["user_id", "session_id"])
    stats = pairs.groupBy("session_id").agg(
        F.count("*").alias("n_pairs"),
        F.corr("grade", "rating").alias("_corr"),
        (F.min("grade") == F.max("grade")).alias("_flat_g"),
        (F.min("rating") == F.max("rating")).alias("_flat_r"),
    )
    undefined = (F.col("n_pairs") < 2) | F.col("_flat_g") | F.col("_flat_r")
    return stats.select("session_id", "n_pairs",
                        F.when(undefined, F.lit(None).cast("double")).otherwise(F.col("_corr")).alias("corr"))


def students_without_grades(people: DataFrame, grades: DataFrame) -> DataFrame:
    """Students (a row with is_employee false) with no grades row at all."""
    students = (people.where(F.col("is_employee") == F.lit(False))
                .select(_long("user_id")).where(F.col("user_id").isNotNull()).distinct())
    graded = grades.select(_long("user_id")).where(F.col("user_id").isNotNull()).distinct()
    return students.join(graded, "user_id", "left_anti")


# ---------------------------------------------------------------- people

def normalized_email(email: Column) -> Column:
    return F.lower(F.regexp_replace(email, r"\A\s+|\s+\z", ""))


def email_domain_counts(people: DataFrame) -> DataFrame:
    """Distinct users per email domain (text after the last ``@``, case and spaces ignored)."""
    email = normalized_email(F.col("email"))
    domain = F.when(email.contains("@"), F.substring_index(email, "@", -1)).otherwise(F.lit(""))
    rows = people.where(F.col("email").isNotNull()).select(domain.alias("domain"), _long("user_id"))
    return rows.groupBy("domain").agg(F.count_distinct("user_id").alias("n_users"))


def duplicate_people_by_email(people: DataFrame) -> DataFrame:
    """Normalized emails held by two or more user ids, with the ids ascending."""
    pairs = (people.select(normalized_email(F.col("email")).alias("email"), _long("user_id"))
             .where(F.col("email").isNotNull() & (F.col("email") != "") & F.col("user_id").isNotNull())
             .distinct())
    grouped = pairs.groupBy("email").agg(
        F.count("*").alias("n_users"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
    return grouped.where(F.col("n_users") >= 2)


def keyword_counts(sessions: DataFrame) -> DataFrame:
    """Sessions per keyword; keywords split on white space and lower-cased."""
    words = F.array_distinct(F.filter(
        F.split(F.lower(F.col("keywords")), r"\s+"), lambda w: w != F.lit("")))
    exploded = sessions.where(F.col("keywords").isNotNull()).select(
        _long("session_id"), F.explode(words).alias("keyword"))
    return exploded.groupBy("keyword").agg(F.count("*").alias("n_sessions"))


# ---------------------------------------------------------------- sign-ups

def monthly_signups(signups: DataFrame) -> DataFrame:
    """Per calendar month: sign-ups, distinct students and distinct rooms."""
    rows = signups.where(F.col("datetime").isNotNull()).select(
        F.trunc(F.to_date("datetime"), "month").alias("month"), "user_id", "room_id")
    return rows.groupBy("month").agg(
        F.count("*").alias("n_signups"),
        F.count_distinct("user_id").alias("n_students"),
        F.count_distinct("room_id").alias("n_rooms"),
    )


def daily_room_signups(signups: DataFrame) -> DataFrame:
    return (signups.where(F.col("room_id").isNotNull() & F.col("datetime").isNotNull())
            .groupBy(_long("room_id"), F.to_date("datetime").alias("day"))
            .agg(F.count("*").alias("n_day")))


def rolling_room_signups(signups: DataFrame, days: int = 7) -> DataFrame:
    """Daily sign-ups per room and the total of the trailing ``days`` days.

    The window runs over daily counts (at most one row per room and day), so
    a busy room adds days, not rows.
    """
    daily = daily_room_signups(signups)
    trailing = (Window.partitionBy("room_id").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), 0))
    return daily.select("room_id", "day", "n_day", F.sum("n_day").over(trailing).alias("n_7d"))


def room_utilization(rooms: DataFrame, bookings: DataFrame, signups: DataFrame) -> DataFrame:
    """Per room: bookings, whole booked minutes, sign-ups and distinct students."""
    ids = rooms.select(_long("room_id")).where(F.col("room_id").isNotNull()).distinct()
    minutes = F.when(F.col("end_time") > F.col("start_time"),
                     F.expr("timestampdiff(MINUTE, start_time, end_time)"))
    booked = (bookings.where(F.col("room_id").isNotNull())
              .groupBy(_long("room_id"))
              .agg(F.count("*").alias("n_bookings"), F.sum(minutes).alias("booked_minutes")))
    per_student = (signups.where(F.col("room_id").isNotNull())
                   .groupBy(_long("room_id"), "user_id").agg(F.count("*").alias("_n")))
    signed = per_student.groupBy("room_id").agg(
        F.sum("_n").alias("n_signups"), F.count("user_id").alias("n_students"))
    out = ids.join(booked, "room_id", "left").join(signed, "room_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "room_id",
        F.coalesce("n_bookings", zero).alias("n_bookings"),
        F.coalesce(F.col("booked_minutes").cast("long"), zero).alias("booked_minutes"),
        F.coalesce(F.col("n_signups").cast("long"), zero).alias("n_signups"),
        F.coalesce("n_students", zero).alias("n_students"),
    )


def student_double_signups(signups: DataFrame) -> DataFrame:
    """Students signed up for two or more rooms at the same moment."""
    rows = (signups.where(F.col("room_id").isNotNull() & F.col("datetime").isNotNull())
            .select(_long("user_id"), "datetime", _long("room_id")).distinct())
    grouped = rows.groupBy("user_id", "datetime").agg(
        F.count("*").alias("n_rooms"), F.array_sort(F.collect_list("room_id")).alias("room_ids"))
    return grouped.where(F.col("n_rooms") >= 2)


def signup_cohort_retention(signups: DataFrame) -> DataFrame:
    """Monthly cohorts of students by first sign-up, and how many sign up again later.

    ``cohort_month`` is a student's first sign-up month; for every later month
    offset (0 = the first month) ``n_students`` counts the cohort's students
    with a sign-up in that month, and ``retention`` is their share of the
    cohort.  Student-months are made distinct first, so the joins and counts
    work on at most one row per student and month.
    """
    monthly = (signups.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
               .select(_long("user_id"), F.trunc(F.to_date("datetime"), "month").alias("month"))
               .distinct())
    first = monthly.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = (monthly.join(first, "user_id")
              .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
              .groupBy("cohort_month", "month_offset").agg(F.count("*").alias("n_students")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "n_students", "cohort_size",
        (F.col("n_students") / F.col("cohort_size")).alias("retention"))
