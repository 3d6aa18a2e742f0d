"""Interval joins against brute-force Python over small invented rows with odd cases."""

from __future__ import annotations

import datetime as dt
import itertools

from registrar.operators import intervals

T = dt.datetime


def bookings_rows():
    return [
        (1, 7, T(2022, 1, 3, 9), T(2022, 1, 3, 10)),
        (1, 7, T(2022, 1, 3, 9), T(2022, 1, 3, 10)),        # exact repeat
        (2, 7, T(2022, 1, 3, 9, 30), T(2022, 1, 3, 11)),     # overlaps booking 1
        (3, 7, T(2022, 1, 3, 10), T(2022, 1, 3, 12)),        # touches booking 1 only
        (4, 7, T(2021, 12, 1), T(2022, 3, 1)),               # long: months
        (5, 7, T(2019, 1, 1), T(2023, 1, 1)),                # long: years
        (6, 8, T(2022, 1, 3, 23), T(2022, 1, 4, 1)),         # crosses midnight
        (7, 8, T(2022, 1, 4, 0, 30), T(2022, 1, 4, 0, 45)),
        (8, 8, T(2022, 1, 5), T(2022, 1, 4)),                # backwards
        (9, 8, T(2022, 1, 5), None),                         # missing end
        (10, None, T(2022, 1, 5), T(2022, 1, 6)),            # missing room
        (11, 9, T(2022, 1, 1), T(2022, 1, 9)),               # eight days: long
        (12, 9, T(2022, 1, 8, 12), T(2022, 1, 8, 13)),
        (12, 9, T(2022, 1, 8, 12), T(2022, 1, 8, 14)),       # same session, other end
    ]


def signups_rows():
    return [
        (100, 7, T(2022, 1, 3, 9, 45)), (100, 7, T(2022, 1, 3, 9, 45)), (101, 7, T(2022, 1, 3, 10)),
        (102, 7, T(2020, 6, 1)), (103, 8, T(2022, 1, 4, 0, 40)), (104, 8, T(2022, 1, 5, 0)),
        (105, None, T(2022, 1, 3, 9, 45)), (106, 7, None), (107, 9, T(2022, 1, 8, 12, 30)),
        (108, 9, T(2022, 1, 9)), (109, 99, T(2022, 1, 3)),
    ]


def frames(spark):
    b = spark.createDataFrame(bookings_rows(), "session_id long, room_id long, start_time timestamp_ntz, end_time timestamp_ntz")
    s = spark.createDataFrame(signups_rows(), "user_id long, room_id long, datetime timestamp_ntz")
    return s, b


def brute_match():
    out = []
    for u, r, t in signups_rows():
        hits = [sid for sid, br, st, en in bookings_rows()
                if r is not None and t is not None and br == r and st is not None and en is not None
                and st <= t < en]
        out += [(u, r, t, h) for h in hits] or [(u, r, t, None)]
    return sorted(out, key=repr)


def test_signup_session_match(spark):
    s, b = frames(spark)
    got = sorted((tuple(r) for r in intervals.signup_session_match(s, b).collect()), key=repr)
    assert got == brute_match()


def test_booking_overlaps(spark):
    _, b = frames(spark)
    distinct = sorted({r for r in bookings_rows() if r[1] is not None and r[3] is not None and r[3] > r[2]})
    expected = []
    for a, c in itertools.combinations(distinct, 2):
        if a[1] == c[1] and a[2] < c[3] and c[2] < a[3]:
            x, y = sorted([a, c], key=lambda r: (r[2], r[0], r[3]))
            expected.append((x[1], x[0], x[2], x[3], y[0], y[2], y[3]))
    got = sorted(tuple(r) for r in intervals.booking_overlaps(b).collect())
    assert got == sorted(expected)
    assert len(got) > 5


def test_session_attendance(spark):
    s, b = frames(spark)
    sessions = spark.createDataFrame([(i,) for i in range(1, 14)], "session_id long")
    got = {r["session_id"]: (r["n_students"], r["n_bookings"])
           for r in intervals.session_attendance(s, b, sessions).collect()}
    students = {}
    for u, _, _, sid in brute_match():
        if sid is not None:
            students.setdefault(sid, set()).add(u)
    for sid in range(1, 14):
        n_book = sum(1 for r in bookings_rows() if r[0] == sid)
        assert got[sid] == (len(students.get(sid, ())), n_book), sid
