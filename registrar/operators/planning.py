"""Plans that must keep rules between many rows: rooms for bookings, and exam slots.

Both are built by parallel greedy steps.  Bookings are given rooms day by day and
building by building, so no task sees more than one building's bookings of one
window.  Exam slots are picked by all sessions at once and settled between those that
share a student, without listing pairs of sessions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registrar.operators import intervals
from registrar.runtime import materialize, run_folder

# ---------------------------------------------------------------- rooms

#: Days of the windows that are planned one after the other; None is all time.  A booking belongs to the shortest one that
#: holds it, so nearly all are planned by day, beside the few longer ones that have their rooms by then.
WINDOW_DAYS = (None, 1024, 32, 1)

_BOOKING = "session_id bigint, room_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, n_students bigint"
_KEY = ["session_id", "room_id", "start_time", "end_time"]


def _window(time: Column, days: int | None) -> Column:
    return F.floor(F.unix_date(F.to_date(time)) / days).cast("long") if days else F.lit(0).cast("long")


def _last_moment() -> Column:
    """The last microsecond of a booking; one that ends at midnight does not reach into the next day."""
    return F.expr("end_time - INTERVAL '0.000001' SECOND")


def students_per_slot(signups: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct students signed up while a room is booked, per ``room_id, start_time, end_time``.

    Bookings of the same room and times are matched once, so sessions that share a slot do not multiply its sign-ups.
    """
    slots = intervals.usable_bookings(
        bookings.select(F.lit(0).alias("session_id"), "room_id", "start_time", "end_time").distinct())
    s = (signups.where("user_id IS NOT NULL AND room_id IS NOT NULL AND datetime IS NOT NULL")
         .select("user_id", F.col("room_id").cast("long").alias("room_id"), "datetime").distinct())
    parts = [s.withColumn("bucket", intervals.bucket(F.col("datetime"), level))
             .join(intervals.listed_at(slots.where(F.col("level") == level), level), ["room_id", "bucket"])
             .where("start_time <= datetime AND datetime < end_time").select("room_id", "start_time", "end_time", "user_id")
             for level in intervals.LEVELS]
    return (reduce(DataFrame.unionByName, parts).distinct()
            .groupBy("room_id", "start_time", "end_time").agg(F.count("*").alias("n_students")))


def with_overlaps(bookings: DataFrame) -> DataFrame:
    """Distinct bookings with ``overlaps``: whether another booking of the room takes place at the same time.

    A booking meets an earlier one if any of those ends after it starts, and a later one if the next starts before it ends.
    Both are looked up within the room's day and among one summary per day, so a busy room is spread over its days.
    """
    day = _window(F.col("start_time"), 1)
    rows = bookings.withColumn("day", day)
    days = Window.partitionBy("room_id").orderBy("day")
    daily = rows.groupBy("room_id", "day").agg(F.max("end_time").alias("last_end"), F.min("start_time").alias("first_start"))
    daily = daily.select("room_id", "day", F.max("last_end").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.lead("first_start").over(days).alias("after"))
    order = Window.partitionBy("room_id", "day").orderBy("start_time", "end_time", "session_id")
    near = (rows.withColumn("earlier", F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("later", F.lead("start_time").over(order)).join(daily, ["room_id", "day"]))
    meets = [F.greatest("earlier", "before") > F.col("start_time"), F.least("later", "after") < F.col("end_time")]
    meets = [F.coalesce(condition, F.lit(False)) for condition in meets]
    return near.select(*bookings.columns, (meets[0] | meets[1]).alias("overlaps"))


def _give_rooms(group: pa.Table) -> pa.Table:
    """Rooms for the open bookings of one building and window, the largest first.

    Rows with a `role` of "room" list the rooms, those with "taken" the bookings that have one.  A booking keeps its room
    if that is free and large enough, or gets the smallest such room.
    """
    rows = group.select(["role", "seats", "room_id", "new_room_id", "n_students", "session_id"]).to_pydict()
    starts, ends = (group[c].cast(pa.int64()).to_pylist() for c in ("start_time", "end_time"))
    places = range(len(group))
    seats = {rows["room_id"][i]: rows["seats"][i] for i in places if rows["role"][i] == "room"}
    by_size = sorted(seats, key=lambda room: (seats[room], room))
    sizes = [seats[room] for room in by_size]
    taken = {room: [] for room in by_size}
    for i in places:
        if rows["role"][i] == "taken" and rows["new_room_id"][i] in taken:
            insort(taken[rows["new_room_id"][i]], (starts[i], ends[i]))

    def free(room: int, i: int) -> bool:
        at = bisect_left(taken[room], (ends[i],))
        return at == 0 or taken[room][at - 1][1] <= starts[i]

    pending = sorted((i for i in places if rows["role"][i] == "open"),
                     key=lambda i: (-rows["n_students"][i], starts[i], ends[i], rows["session_id"][i], rows["room_id"][i]))
    found = []
    for i in pending:
        own, need = rows["room_id"][i], rows["n_students"][i]
        fitting = [own] if seats.get(own, -1) >= need and free(own, i) else by_size[bisect_left(sizes, need):]
        room = next((r for r in fitting if free(r, i)), None)
        if room is not None:
            insort(taken[room], (starts[i], ends[i]))
        found.append(room)
    return group.take(pa.array(pending, pa.int64())).select([*_KEY, "n_students"]).append_column(
        "new_room_id", pa.array(found, pa.int64()))


def room_assignment_plan(bookings: DataFrame, rooms: DataFrame, signups: DataFrame, capacities: DataFrame) -> DataFrame:
    """Each distinct booking with ``n_students`` and ``new_room_id``, a room of its building with enough seats.

    Bookings count if their room exists and they end after they start.  Those that fit their own room and overlap no other
    booking of it stay; the others get rooms that are free all the time, or NULL if every room with enough seats is taken
    at some moment of theirs.  Rooms without known seats are not used; of several numbers of seats the smallest counts.
    """
    folder = run_folder(bookings.sparkSession, "rooms")
    seats = capacities.groupBy(F.col("room_id").cast("long").alias("room_id")).agg(F.min("capacity").cast("long").alias("seats"))
    rooms = (rooms.where("room_id IS NOT NULL").groupBy(F.col("room_id").cast("long").alias("room_id"))
             .agg(F.min("school_id").cast("long").alias("building")).join(seats, "room_id", "left"))
    rooms = materialize(rooms, folder, "rooms")
    usable = bookings.where("end_time > start_time").select(
        F.col("session_id").cast("long").alias("session_id"), F.col("room_id").cast("long").alias("room_id"),
        "start_time", "end_time").distinct().join(rooms, "room_id")
    counts = students_per_slot(signups, bookings)
    level = F.lit(0)
    for number, days in enumerate(WINDOW_DAYS):
        fits = _window(F.col("start_time"), days) == _window(_last_moment(), days)
        level = F.when(fits, number).otherwise(level)
    stays = (F.col("seats") >= F.col("n_students")) & ~F.col("overlaps")
    planned = (with_overlaps(usable).join(counts, ["room_id", "start_time", "end_time"], "left")
               .withColumn("n_students", F.coalesce("n_students", F.lit(0)).cast("long"))
               .withColumn("stays", F.coalesce(stays, F.lit(False))).withColumn("level", level))
    planned = materialize(planned, folder, "bookings")

    placed = [planned.where("stays").select(*_KEY, "n_students", F.col("room_id").alias("new_room_id"))]
    waiting = {r["level"] for r in planned.where("NOT stays").select("level").distinct().collect()}
    for number in sorted(waiting):
        days = WINDOW_DAYS[number]
        pending = planned.where((F.col("level") == number) & ~F.col("stays")).select(
            "building", _window(F.col("start_time"), days).alias("window"), F.lit("open").alias("role"), *_KEY, "n_students")
        groups = pending.select("building", "window").distinct()
        first, last = groups.agg(F.min("window"), F.max("window")).first()
        touched = F.sequence(F.greatest(_window(F.col("start_time"), days), F.lit(first)),
                             F.least(_window(_last_moment(), days), F.lit(last)))
        within = (_window(F.col("start_time"), days) <= last) & (_window(_last_moment(), days) >= first)
        taken = (reduce(DataFrame.unionByName, placed).where(F.col("new_room_id").isNotNull() & within)
                 .join(rooms.select(F.col("room_id").alias("new_room_id"), "building"), "new_room_id")
                 .select("building", F.explode(touched).alias("window"), F.lit("taken").alias("role"), *_KEY, "n_students",
                         "new_room_id").join(groups, ["building", "window"], "left_semi"))
        free = (rooms.where("seats IS NOT NULL").join(groups, "building")
                .select("building", "window", F.lit("room").alias("role"), "room_id", "seats"))
        group = (pending.unionByName(taken, allowMissingColumns=True).unionByName(free, allowMissingColumns=True)
                 .groupBy("building", "window"))
        given = group.applyInArrow(_give_rooms, _BOOKING + ", new_room_id bigint")
        placed.append(materialize(given, folder, f"placed-{number}"))
    return reduce(DataFrame.unionByName, placed)


# ---------------------------------------------------------------- exams

#: Free slots among which a session without one picks.  More settle sooner, but have to move down more often later.
PICKS = 8
_BITS = 62


def _slot_masks(slot: str, words: int) -> list[Column]:
    """Aggregates that set one bit per slot, `_BITS` to a number."""
    at = F.col(slot)
    return [F.bit_or(F.when(F.floor(at / _BITS) == word, F.call_function("shiftleft", F.lit(1).cast("long"), (at % _BITS).cast("int"))))
            .alias(f"m{word}") for word in range(words)]


def exam_timetable(grades: DataFrame) -> DataFrame:
    """``session_id, n_students, slot`` so that no student has two exams in one slot and none could be earlier by itself.

    In each round every session picks a slot that no session of its students has: one without a slot any of the first few,
    one with a slot the first, if that is earlier.  Of sessions that share a student and pick the same slot, the one with
    the most students gets it.  It ends when no session can move down.  Students pass on the slots of their sessions as bits,
    so a round costs one row per student and session however many sessions a student takes.
    """
    folder = run_folder(grades.sparkSession, "exams")
    pairs = grades.where("session_id IS NOT NULL").select(
        F.col("user_id").cast("long").alias("user_id"), F.col("session_id").cast("long").alias("session_id")).distinct()
    state = materialize(pairs.groupBy("session_id").agg(F.count("user_id").alias("n_students"))
                        .withColumn("slot", F.lit(None).cast("int")), folder, "round-0")
    # Students of one session link nothing.
    many = F.count("*").over(Window.partitionBy("user_id")) > 1
    shared = pairs.where("user_id IS NOT NULL").withColumn("many", many).where("many").drop("many").persist()
    top, step = 0, 0
    while True:
        words = range((top + PICKS) // _BITS + 1)
        used = shared.join(state.select("session_id", "slot"), "session_id").groupBy("user_id").agg(*_slot_masks("slot", len(words)))
        blocked = shared.join(used, "user_id").groupBy("session_id").agg(*[F.bit_or(f"m{w}").alias(f"m{w}") for w in words])
        masks = F.array(*[F.coalesce(f"m{w}", F.lit(0)) for w in words])
        free = F.filter(F.sequence(F.lit(1), F.lit(top + PICKS)), lambda slot: F.call_function(
            "getbit", F.get(masks, F.floor(slot / _BITS).cast("int")), (slot % _BITS).cast("int")) == 0)
        pick = F.when(F.col("slot").isNull(), F.get(free, F.pmod(F.xxhash64("session_id", F.lit(step)), F.lit(PICKS)).cast("int")))
        pick = pick.when(F.get(free, F.lit(0)) < F.col("slot"), F.get(free, F.lit(0)))
        picked = materialize(state.join(blocked, "session_id", "left").select("session_id", "n_students", "slot", pick.alias("pick")),
                             folder, f"picks-{step}")
        open_picks, top = picked.agg(F.count("pick"), F.max(F.greatest("slot", "pick"))).first()
        if not open_picks:
            shared.unpersist()
            return state
        wants = picked.where("pick IS NOT NULL")
        rank = F.struct("n_students", F.xxhash64("session_id"), "session_id")
        asked = shared.join(wants.select("session_id", "pick", rank.alias("rank")), "session_id")
        beaten = (asked.withColumn("best", F.max("rank").over(Window.partitionBy("user_id", "pick"))).where("rank < best")
                  .select("session_id", F.lit(True).alias("beaten")).distinct())
        slot = F.when(F.col("beaten").isNull(), F.coalesce("pick", "slot")).otherwise(F.col("slot"))
        step += 1
        state = materialize(picked.join(beaten, "session_id", "left").select("session_id", "n_students", slot.alias("slot")),
                            folder, f"round-{step}")
