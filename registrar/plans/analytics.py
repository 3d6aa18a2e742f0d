"""Analytics jobs over a data folder's typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import grading, graph, intervals, learning, planning, sketches, summaries
from registrar.sources import Tables


def teacher_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per teacher: number of ratings, raters, mean, min and max."""
    return summaries.teacher_rating_summary(Tables(spark, folder).teacher_ratings)


def session_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated session: title, number of ratings and mean."""
    t = Tables(spark, folder)
    return summaries.session_rating_summary(t.session_ratings, t.sessions)


def student_grade_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: graded rows, distinct sessions and mean grade."""
    return summaries.student_grade_average(Tables(spark, folder).grades)


def student_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: names and every graded session with title, department, time and grade."""
    t = Tables(spark, folder)
    return summaries.student_transcripts(t.grades, t.people, t.sessions, t.departments)


def department_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: grades, students, sessions and mean grade."""
    t = Tables(spark, folder)
    return summaries.department_grade_summary(t.grades, t.sessions)


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of grades per session."""
    return summaries.grade_distribution(Tables(spark, folder).grades)


def session_grade_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and dense rank of every grade within its session."""
    return summaries.session_grade_rank(Tables(spark, folder).grades)


def top_teachers_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-rated teachers of each department."""
    t = Tables(spark, folder)
    return summaries.top_teachers_per_department(t.teacher_ratings, t.people)


def room_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per room: bookings, booked minutes, sign-ups and students."""
    t = Tables(spark, folder)
    return summaries.room_utilization(t.rooms, t.session_bookings, t.room_signups)


def signup_session_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each sign-up with the sessions booked in its room at its moment."""
    t = Tables(spark, folder)
    return intervals.signup_session_match(t.room_signups, t.session_bookings)


def session_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: distinct students signed up while it was booked, and its bookings."""
    t = Tables(spark, folder)
    return intervals.session_attendance(t.room_signups, t.session_bookings, t.sessions)


def booking_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of overlapping bookings of the same room."""
    return intervals.booking_overlaps(Tables(spark, folder).session_bookings)


def invalid_time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and bookings with a missing or backwards time range."""
    t = Tables(spark, folder)
    return intervals.invalid_time_ranges(t.sessions, t.session_bookings)


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per keyword."""
    return summaries.keyword_counts(Tables(spark, folder).sessions)


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per email domain."""
    return summaries.email_domain_counts(Tables(spark, folder).people)


def duplicate_people_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Emails shared by more than one user id."""
    return summaries.duplicate_people_by_email(Tables(spark, folder).people)


def staff_role_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Staff rows and people per role code."""
    return summaries.staff_role_summary(Tables(spark, folder).staff)


def teacher_profile_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Teachers without staff rows and role-t staff without teacher rows."""
    t = Tables(spark, folder)
    return summaries.teacher_profile_gaps(t.teachers, t.staff)


def monthly_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups, students and rooms per calendar month."""
    return summaries.monthly_signups(Tables(spark, folder).room_signups)


def rolling_room_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sign-ups per room with a trailing seven-day total."""
    return summaries.rolling_room_signups(Tables(spark, folder).room_signups)


def rating_grade_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, correlation of grades with the ratings the same students gave."""
    t = Tables(spark, folder)
    return summaries.rating_grade_correlation(t.grades, t.session_ratings)


def difficulty_grade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Grade statistics per difficulty level."""
    t = Tables(spark, folder)
    return summaries.difficulty_grade_stats(t.grades, t.sessions)


def students_without_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Students with no grade at all."""
    t = Tables(spark, folder)
    return summaries.students_without_grades(t.people, t.grades)


def student_double_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Students signed up for two or more rooms at the same moment."""
    return summaries.student_double_signups(Tables(spark, folder).room_signups)


def distinct_students_per_room_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct students per room."""
    return sketches.distinct_students_per_room_approx(Tables(spark, folder).room_signups)


def grade_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile grade per department."""
    t = Tables(spark, folder)
    return sketches.grade_quantiles_approx(t.grades, t.sessions)


def heavy_rooms_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms taking a large share of all sign-ups."""
    return sketches.heavy_rooms_approx(Tables(spark, folder).room_signups)


def student_room_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of students linked by signing up for the same room at the same moment."""
    return graph.student_room_components(Tables(spark, folder).room_signups)


def session_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Top unseen sessions per student from ratings and grades."""
    t = Tables(spark, folder)
    return learning.session_recommendations(t.session_ratings, t.grades, t.sessions)


def grade_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted grade for every plausible grade row, a fifth held out from training."""
    t = Tables(spark, folder)
    return learning.grade_prediction(t.grades, t.session_ratings, t.sessions, t.people)


def unmatched_signups_per_room(spark: SparkSession, folder: str) -> DataFrame:
    """Per room: sign-ups at moments no booking covers, and their share of the room's sign-ups."""
    t = Tables(spark, folder)
    return intervals.unmatched_signups_per_room(t.room_signups, t.session_bookings)


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of students by first sign-up and their later monthly activity."""
    return summaries.signup_cohort_retention(Tables(spark, folder).room_signups)


def room_assignment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """A room for every booking, so that none overlap and all students signed up have a seat."""
    t = Tables(spark, folder)
    return planning.room_assignment_plan(t.session_bookings, t.rooms, t.room_signups, t.room_capacities)


def exam_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """An exam slot for every session, so that no student has two exams at once."""
    return planning.exam_timetable(Tables(spark, folder).grades)


def session_grading_leniency(spark: SparkSession, folder: str) -> DataFrame:
    """How generously each session grades, corrected for how strong its students are."""
    return grading.session_grading_leniency(Tables(spark, folder).grades)
