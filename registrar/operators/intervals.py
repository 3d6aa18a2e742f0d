"""Time-interval joins between sign-ups and room bookings.

Spark has no interval join, and joining on ``room_id`` alone would compare
every sign-up of a busy room with every booking of that room.  Each booking
is instead listed under the time buckets it covers, and the join key becomes
``(room_id, bucket)`` with the exact interval test as a filter.  Bucket width
follows the booking's length, in three levels:

* up to two days: hour buckets (at most 50 rows per booking), so a bucket
  holds only the bookings active in that hour, however busy the room;
* up to a month: day buckets (at most 33 rows);
* longer: 365-day buckets, so even a booking spanning centuries adds a few
  hundred rows.

Every booking has exactly one level and a sign-up finds it in one bucket of
that level.  Nothing is capped.  Buckets are computed from calendar fields,
so they do not depend on the session time zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR, DAY, SPAN = 0, 1, 2
LEVELS = (HOUR, DAY, SPAN)
MAX_HOUR_BUCKETS = 48
MAX_DAY_BUCKETS = 32
SPAN_DAYS = 365


def _day(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts))


def bucket(ts: Column, level: int) -> Column:
    """The bucket of an instant at a level (hour, day or 365-day), as a long."""
    day = _day(ts).cast("long")
    if level == HOUR:
        return day * 24 + F.hour(ts)
    if level == DAY:
        return day
    return F.floor(day / SPAN_DAYS).cast("long")


def booking_level(start: Column, end: Column) -> Column:
    return (F.when(bucket(end, HOUR) - bucket(start, HOUR) <= MAX_HOUR_BUCKETS, F.lit(HOUR))
            .when(bucket(end, DAY) - bucket(start, DAY) <= MAX_DAY_BUCKETS, F.lit(DAY))
            .otherwise(F.lit(SPAN)))


def usable_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with a room and a forward interval, with ``level``."""
    b = bookings.where(F.col("room_id").isNotNull() & F.col("end_time").isNotNull()
                       & F.col("start_time").isNotNull() & (F.col("end_time") > F.col("start_time")))
    return b.select(F.col("session_id").cast("long").alias("session_id"),
                    F.col("room_id").cast("long").alias("room_id"), "start_time", "end_time",
                    booking_level(F.col("start_time"), F.col("end_time")).alias("level"))


def listed_at(bookings: DataFrame, level: int) -> DataFrame:
    """Bookings exploded into every bucket of ``level`` they cover (column ``bucket``)."""
    return bookings.select("*", F.explode(F.sequence(
        bucket(F.col("start_time"), level), bucket(F.col("end_time"), level))).alias("bucket"))


def moment_sessions(signups: DataFrame, bookings: DataFrame) -> DataFrame:
    """For each distinct sign-up moment ``(room_id, datetime)``, the booking rows covering it.

    One output row per (moment, booking row) with ``start_time <= datetime <
    end_time``.  Moments are deduplicated first, so a popular moment is
    matched once whatever its number of sign-ups.
    """
    moments = (signups.where(F.col("room_id").isNotNull() & F.col("datetime").isNotNull())
               .select(F.col("room_id").cast("long").alias("room_id"), "datetime").distinct())
    usable = usable_bookings(bookings)
    cover = (F.col("start_time") <= F.col("datetime")) & (F.col("datetime") < F.col("end_time"))
    parts = []
    for level in LEVELS:
        listed = listed_at(usable.where(F.col("level") == level), level).select(
            "room_id", "bucket", "session_id", "start_time", "end_time")
        parts.append(moments.withColumn("bucket", bucket(F.col("datetime"), level))
                     .join(listed, ["room_id", "bucket"]).where(cover)
                     .select("room_id", "datetime", "session_id"))
    return reduce(DataFrame.unionByName, parts)


def signup_session_match(signups: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each sign-up with every session booked in its room at its moment.

    One row per (sign-up row, matching booking row); a sign-up with no match,
    or with NULL room or time, keeps one row with ``session_id`` NULL.
    """
    s = signups.select(F.col("user_id").cast("long").alias("user_id"),
                       F.col("room_id").cast("long").alias("room_id"), "datetime")
    matches = moment_sessions(signups, bookings)
    return s.join(matches, ["room_id", "datetime"], "left").select(
        "user_id", "room_id", "datetime", "session_id")


def session_attendance(signups: DataFrame, bookings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session: distinct students signed up at a moment it was booked, and its bookings."""
    attendees = (signups.where(F.col("user_id").isNotNull())
                 .select(F.col("user_id").cast("long").alias("user_id"),
                         F.col("room_id").cast("long").alias("room_id"), "datetime").distinct())
    matched = (attendees.join(moment_sessions(signups, bookings).distinct(), ["room_id", "datetime"])
               .select("session_id", "user_id").distinct()
               .groupBy("session_id").agg(F.count("*").alias("n_students")))
    n_bookings = (bookings.groupBy(F.col("session_id").cast("long").alias("session_id"))
                  .agg(F.count("*").alias("n_bookings")))
    ids = sessions.select(F.col("session_id").cast("long").alias("session_id")).distinct()
    out = ids.join(matched, "session_id", "left").join(n_bookings, "session_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("session_id", F.coalesce("n_students", zero).alias("n_students"),
                      F.coalesce("n_bookings", zero).alias("n_bookings"))


def _before(a: str, b: str) -> Column:
    """Booking ``a`` sorts before ``b`` by (start_time, session_id, end_time)."""
    sa, sb = F.col(f"{a}.start_time"), F.col(f"{b}.start_time")
    ia, ib = F.col(f"{a}.session_id"), F.col(f"{b}.session_id")
    ea, eb = F.col(f"{a}.end_time"), F.col(f"{b}.end_time")
    return (sa < sb) | ((sa == sb) & ((ia < ib) | ((ia == ib) & (ea < eb))))


def _overlap(a: str, b: str) -> Column:
    return (F.col(f"{a}.start_time") < F.col(f"{b}.end_time")) & (
        F.col(f"{b}.start_time") < F.col(f"{a}.end_time"))


def booking_overlaps(bookings: DataFrame) -> DataFrame:
    """Unordered pairs of distinct bookings of one room whose intervals overlap.

    A pair is looked for at the coarser level of its two bookings: each
    booking of that level meets every booking of the same or a finer level
    listed in the same buckets.  It is kept only in the bucket holding the
    later of the two starts, an instant both bookings cover, so each pair is
    found exactly once.
    """
    distinct = usable_bookings(bookings.select("session_id", "room_id", "start_time", "end_time").distinct())
    parts = []
    for level in LEVELS:
        x = listed_at(distinct.where(F.col("level") == level), level).alias("x")
        y = listed_at(distinct.where(F.col("level") <= level), level).alias("y")
        later = bucket(F.greatest(F.col("x.start_time"), F.col("y.start_time")), level)
        found = (x.join(y, ["room_id", "bucket"])
                 .where(_overlap("x", "y") & (F.col("bucket") == later)
                        & ((F.col("y.level") < level) | _before("x", "y"))))
        x_first = _before("x", "y")

        def pick(first: str, second: str, col: str) -> Column:
            return F.when(x_first, F.col(f"{first}.{col}")).otherwise(F.col(f"{second}.{col}"))

        parts.append(found.select(
            F.col("room_id"),
            pick("x", "y", "session_id").alias("session_id_a"), pick("x", "y", "start_time").alias("start_a"),
            pick("x", "y", "end_time").alias("end_a"),
            pick("y", "x", "session_id").alias("session_id_b"), pick("y", "x", "start_time").alias("start_b"),
            pick("y", "x", "end_time").alias("end_b")))
    return reduce(DataFrame.unionByName, parts)


def invalid_time_ranges(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Session and booking rows whose time range is missing or does not move forward."""
    def flagged(df: DataFrame, source: str, room: Column) -> DataFrame:
        problem = (F.when(F.col("start_time").isNull() | F.col("end_time").isNull(), "missing_time")
                   .when(F.col("end_time") <= F.col("start_time"), "end_not_after_start"))
        return df.select(F.lit(source).alias("source"),
                         F.col("session_id").cast("long").alias("session_id"), room.alias("room_id"),
                         "start_time", "end_time", problem.alias("problem")).where(F.col("problem").isNotNull())

    return flagged(sessions, "sessions", F.lit(None).cast("long")).unionByName(
        flagged(bookings, "session_bookings", F.col("room_id").cast("long")))


def unmatched_signups_per_room(signups: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per room: sign-ups at a moment no booking of the room covers, and their share.

    A sign-up without a covering booking means a student was registered in a
    room while nothing was scheduled there, a sign of a wrong room or time.
    """
    s = (signups.where(F.col("room_id").isNotNull() & F.col("datetime").isNotNull())
         .groupBy(F.col("room_id").cast("long").alias("room_id"), "datetime")
         .agg(F.count("*").alias("_n")))
    covered = moment_sessions(signups, bookings).select("room_id", "datetime").distinct() \
        .withColumn("_covered", F.lit(True))
    flagged = s.join(covered, ["room_id", "datetime"], "left")
    out = flagged.groupBy("room_id").agg(
        F.sum("_n").alias("n_signups"),
        F.coalesce(F.sum(F.when(F.col("_covered").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_unmatched"))
    return out.select("room_id", F.col("n_signups").cast("long"), "n_unmatched",
                      (F.col("n_unmatched") / F.col("n_signups")).alias("unmatched_share"))
