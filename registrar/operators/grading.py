"""How generously sessions grade, corrected for the students they have.

Every grade is explained as the sum of a student's and a session's number, with the
least squared error.  A student's best number follows from those of its sessions, so
only the sessions' numbers are solved for, by conjugate gradients: each step passes the
sessions' current values to their students, averages them there and returns the
differences.  The system itself, which links sessions by all students they share, is
never written down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registrar.operators.graph import connected_components
from registrar.runtime import materialize, run_folder

#: Largest error left in a session's equation, in grades.
TOLERANCE = 1e-11
MOST_STEPS = 2000
#: Up to this many sessions, every task gets all their values (some 100 MB), and grades stay where they are.
SHARED_SESSIONS = 1 << 22


class NotSolved(Exception):
    pass


def _from_student_mean(rows: DataFrame, value: str) -> DataFrame:
    """Per session, the sum over its rows of `value` less the student's mean of it."""
    mean = F.avg(value).over(Window.partitionBy("user_id"))
    return rows.withColumn("off", F.col(value) - mean).groupBy("session_id").agg(F.sum("off").alias("total"))


def session_numbers(rows: DataFrame, sessions: DataFrame, folder: str) -> DataFrame:
    """``session_id, number`` with the least squared error over ``user_id, session_id, grade``; linked sessions share one zero.

    `sessions` has ``session_id`` and ``n_grades``.  Raises `NotSolved` if `MOST_STEPS` don't reach the tolerance.
    """
    # Students with a single grade fit any number of their session.
    several = F.count("*").over(Window.partitionBy("user_id")) > 1
    # A task adds up its students' differences per session, so fewer and larger parts send fewer sums.
    parts = max(2, rows.sparkSession.sparkContext.defaultParallelism)
    rows = rows.repartition(parts, "user_id").withColumn("several", several).where("several").drop("several").persist()
    share = F.broadcast if sessions.count() <= SHARED_SESSIONS else lambda values: values
    zero = F.lit(0.0)
    state = (sessions.join(_from_student_mean(rows, "grade"), "session_id", "left")
             .select("session_id", "n_grades", zero.alias("number"), F.coalesce("total", zero).alias("rest"))
             .withColumn("way", F.col("rest") / F.col("n_grades")))
    try:
        state = materialize(state, folder, "start")
        for step in range(MOST_STEPS):
            worst = state.agg(F.max(F.abs("rest") / F.col("n_grades"))).first()[0]
            if not worst or worst <= TOLERANCE:
                return state.select("session_id", "number")
            moved = _from_student_mean(rows.join(share(state.select("session_id", "way")), "session_id"), "way")
            state = materialize(state.join(moved, "session_id", "left").withColumn("total", F.coalesce("total", zero)),
                                folder, f"step-{step}")
            scaled = {"error": "rest * rest", "cross": "rest * total", "square": "total * total"}
            sums = state.agg(F.sum(F.expr("way * total")).alias("curve"),
                             *[F.sum(F.expr(f"{e} / n_grades")).alias(name) for name, e in scaled.items()]).first()
            if not sums.curve:
                return state.select("session_id", "number")
            length = sums.error / sums.curve
            left = max(sums.error - 2 * length * sums.cross + length * length * sums.square, 0.0)
            rest = F.col("rest") - length * F.col("total")
            state = state.select("session_id", "n_grades", (F.col("number") + length * F.col("way")).alias("number"),
                                 rest.alias("rest"), (rest / F.col("n_grades") + left / sums.error * F.col("way")).alias("way"))
    finally:
        rows.unpersist()
    raise NotSolved(f"an error of {worst} is left after {MOST_STEPS} steps")


def session_grading_leniency(grades: DataFrame, lowest: int = 1, highest: int = 10) -> DataFrame:
    """``session_id, group_id, n_grades, mean_grade, adjusted_mean`` from the distinct rows with a valid grade.

    ``adjusted_mean`` is the mean grade the session would give the average student of its group.  Sessions are in one group,
    named by its smallest session, if a chain of shared students links them; others can't be compared.
    """
    folder = run_folder(grades.sparkSession, "leniency")
    rows = (grades.where(F.col("grade").between(lowest, highest) & F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
            .select(F.col("user_id").cast("long").alias("user_id"), F.col("session_id").cast("long").alias("session_id"),
                    F.col("grade").cast("double").alias("grade")).distinct())
    rows = materialize(rows, folder, "grades")
    firsts = rows.groupBy("user_id").agg(F.min("session_id").alias("b"))
    groups = connected_components(rows.join(firsts, "user_id").select(F.col("session_id").alias("a"), "b").distinct())
    sessions = rows.groupBy("session_id").agg(F.count("*").alias("n_grades"), F.avg("grade").alias("mean_grade"))
    sessions = materialize(sessions.join(groups.select(F.col("node").alias("session_id"), F.col("component").alias("group_id")),
                                         "session_id"), folder, "sessions")
    solved = sessions.join(session_numbers(rows, sessions.select("session_id", "n_grades"), folder), "session_id")
    # The students' numbers make up what the sessions' leave of the group's grades.
    students = (solved.groupBy("group_id").agg(
        (F.sum(F.col("n_grades") * (F.col("mean_grade") - F.col("number"))) / F.sum("n_grades")).alias("students")))
    return solved.join(students, "group_id").select("session_id", "group_id", "n_grades", "mean_grade",
                                                    (F.col("number") + F.col("students")).alias("adjusted_mean"))
