"""Room plans and exam timetables against the rules they must keep."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from registrar.operators import planning
from registrar.plans import analytics
from registrar.sources import Tables
from tests.conftest import data_folder

MONDAY = dt.datetime(2023, 5, 1, 8)


def overlap(a, b):
    return a[2] < b[3] and b[2] < a[3]


def check_room_plan(rows, bookings, rooms, signups, capacities):
    """Compare a plan with its rules, from plain lists of the four tables' rows."""
    building, seats = {}, {}
    for room, school in rooms:
        building[room] = min(school, building.get(room, school))
    for room, capacity in capacities:
        if capacity is not None:
            seats[room] = min(capacity, seats.get(room, capacity))
    expected = {b for b in bookings if b[1] in building and b[2] is not None and b[3] is not None and b[3] > b[2]}
    plan = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(rows) == len(plan) and set(plan) == expected
    in_room, given = defaultdict(list), defaultdict(list)
    for s in signups:
        if None not in s:
            in_room[s[1]].append(s)
    booked = defaultdict(list)
    for b in plan:
        booked[b[1]].append(b)
        if plan[b][1] is not None:
            given[plan[b][1]].append(b)
    for b, (n_students, new) in plan.items():
        assert n_students == len({s[0] for s in in_room[b[1]] if b[2] <= s[2] < b[3]})
        fits = [r for r in building if building[r] == building[b[1]] and seats.get(r, -1) >= n_students]
        if new is None:
            assert all(any(overlap(b, o) for o in given[r]) for r in fits)
        else:
            assert new in fits and not any(o != b and overlap(b, o) for o in given[new])
        if b[1] in fits and not any(o != b and overlap(b, o) for o in booked[b[1]]):
            assert new == b[1]


def plan_of(spark, bookings, rooms, signups, capacities):
    return planning.room_assignment_plan(
        spark.createDataFrame(bookings, "session_id long, room_id long, start_time timestamp_ntz, end_time timestamp_ntz"),
        spark.createDataFrame(rooms, "room_id long, school_id long"),
        spark.createDataFrame(signups, "user_id long, room_id long, datetime timestamp_ntz"),
        spark.createDataFrame(capacities, "room_id long, capacity int")).collect()


def test_busy_building(spark):
    rng = random.Random(4)
    rooms = [(r, r % 2) for r in range(14)] + [(3, 0), (3, 1)]
    capacities = [(r, rng.randint(0, 9)) for r in range(12)] + [(12, None), (3, 2), (99, 50)]
    minutes = lambda n: dt.timedelta(minutes=n)
    bookings = []
    for i in range(500):
        start = MONDAY + dt.timedelta(days=rng.randint(0, 5)) + minutes(30 * rng.randint(0, 30))
        length = rng.choice([30, 60, 60, 90, 120, 16 * 60, 3 * 24 * 60] + [40 * 24 * 60] * (i % 50 == 0) + [5000 * 24 * 60] * (i % 100 == 0))
        bookings.append((rng.randint(1, 90), rng.randint(0, 15), start, start + minutes(length)))
    bookings += bookings[:20] + [(1, 1, MONDAY, MONDAY), (1, 1, MONDAY, None), (2, None, MONDAY, MONDAY + minutes(5)),
                                 (3, 2, MONDAY - dt.timedelta(days=400), MONDAY - dt.timedelta(days=400) + minutes(960))]
    signups = [(rng.randint(1, 60), rng.randint(0, 14), MONDAY + minutes(rng.randint(0, 9000))) for _ in range(900)]
    signups += signups[:50] + [(None, 1, MONDAY), (1, None, MONDAY), (1, 1, None)]
    rows = plan_of(spark, bookings, rooms, signups, capacities)
    check_room_plan(rows, bookings, rooms, signups, capacities)
    assert {r.new_room_id is None for r in rows} == {True, False}


def test_no_bookings(spark):
    assert plan_of(spark, [], [(1, 1)], [], []) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_room_plan_of_the_tables(spark, folder):
    path = data_folder(folder)
    t = Tables(spark, path)
    tables = [[tuple(r) for r in df.collect()] for df in (
        t.session_bookings.select("session_id", "room_id", "start_time", "end_time"), t.rooms.select("room_id", "school_id"),
        t.room_signups.select("user_id", "room_id", "datetime"), t.room_capacities.select("room_id", "capacity"))]
    check_room_plan(analytics.room_assignment_plan(spark, path).collect(), *tables)


def check_timetable(rows, grades):
    """Compare a timetable with its rules, from ``(user, session)`` pairs."""
    takes = defaultdict(set)
    for user, session in grades:
        if user is not None and session is not None:
            takes[user].add(session)
    slot = {r.session_id: r.slot for r in rows}
    assert len(rows) == len(slot) and set(slot) == {s for _, s in grades if s is not None}
    students = Counter(s for sessions in takes.values() for s in sessions)
    assert all(r.n_students == students[r.session_id] for r in rows)
    near = defaultdict(set)
    for sessions in takes.values():
        slots = {slot[s] for s in sessions}
        assert len(slots) == len(sessions)
        for s in sessions:
            near[s] |= slots
    assert all(slot[s] >= 1 and near[s] >= set(range(1, slot[s])) for s in slot)


def test_timetable_of_few_and_many_sessions(spark):
    rng = random.Random(9)
    grades = [(rng.randint(1, 150), int(rng.paretovariate(0.4)) % 60) for _ in range(700)]
    grades += [(1000, s) for s in range(70)] + [(None, 500), (None, 3), (7, None), (2000, 501), (2000, 501)]
    df = spark.createDataFrame(grades, "user_id long, session_id long")
    rows = planning.exam_timetable(df).collect()
    check_timetable(rows, grades)
    assert planning.exam_timetable(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timetable_of_the_tables(spark, folder):
    path = data_folder(folder)
    check_timetable(analytics.exam_timetable(spark, path).collect(),
                    [tuple(r) for r in Tables(spark, path).grades.select("user_id", "session_id").collect()])
