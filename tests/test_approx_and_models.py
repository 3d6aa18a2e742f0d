"""Stated error bounds of the approximate jobs, and held-out checks of the models."""

from __future__ import annotations

import math

import pytest
from registrar.plans import analytics
from tests.conftest import data_folder, duck


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.1")


def test_distinct_students_within_five_percent(spark, folder):
    got = {r["room_id"]: (r["n_signups"], r["approx_students"])
           for r in analytics.distinct_students_per_room_approx(spark, folder).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(folder).execute(
        "SELECT room_id, count(*), count(DISTINCT user_id) FROM room_signups WHERE room_id IS NOT NULL GROUP BY 1"
    ).fetchall()}
    assert got.keys() == exact.keys()
    for room, (n, d) in exact.items():
        assert got[room][0] == n
        if d <= 100:
            assert got[room][1] == d
        else:
            assert abs(got[room][1] - d) <= 0.05 * d


def test_grade_quantiles_within_rank_error(spark, folder):
    rows = duck(folder).execute(
        "SELECT s.department_id, g.grade FROM grades g JOIN sessions s USING (session_id) WHERE g.grade IS NOT NULL"
    ).fetchall()
    by_dept = {}
    for d, g in rows:
        by_dept.setdefault(d, []).append(g)
    for r in analytics.grade_quantiles_approx(spark, folder).collect():
        values = sorted(by_dept[r["department_id"]])
        n = len(values)
        assert r["n_grades"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_rooms_bounds(spark, folder):
    total, = duck(folder).execute("SELECT count(*) FROM room_signups WHERE room_id IS NOT NULL").fetchone()
    shares = {r: n / total for r, n in duck(folder).execute(
        "SELECT room_id, count(*) FROM room_signups WHERE room_id IS NOT NULL GROUP BY 1").fetchall()}
    got = {r["room_id"]: r["est_share"] for r in analytics.heavy_rooms_approx(spark, folder).collect()}
    assert {r for r, s in shares.items() if s >= 0.01} <= got.keys()
    assert all(shares[r] >= 0.005 and abs(got[r] - shares[r]) <= 0.002 for r in got)


def test_grade_prediction_beats_the_mean_on_held_out_rows(spark, folder):
    out = analytics.grade_prediction(spark, folder)
    everything = out.collect()
    assert len(everything) == spark.read.parquet(f"{folder}/grades.parquet").count()
    assert all(r["predicted_grade"] is not None for r in everything)
    rows = [(r["grade"], r["predicted_grade"], r["held_out"]) for r in everything
            if r["grade"] is not None and 0 <= r["grade"] <= 10]
    train = [g for g, _, h in rows if not h]
    test = [(g, p) for g, p, h in rows if h]
    mean = sum(train) / len(train)
    rmse_model = math.sqrt(sum((g - p) ** 2 for g, p in test) / len(test))
    rmse_mean = math.sqrt(sum((g - mean) ** 2 for g, _ in test) / len(test))
    assert len(test) > 0.1 * len(rows)
    assert rmse_model < rmse_mean


def test_recommendations_are_unseen_existing_sessions(spark):
    folder = data_folder("sf0.01")
    recs = analytics.session_recommendations(spark, folder)
    con = duck(folder)
    seen = set(con.execute("SELECT user_id, session_id FROM session_ratings UNION SELECT user_id, session_id FROM grades").fetchall())
    sessions = {r[0] for r in con.execute("SELECT session_id FROM sessions").fetchall()}
    per_user = {}
    for r in recs.collect():
        assert (r["user_id"], r["session_id"]) not in seen
        assert r["session_id"] in sessions
        per_user.setdefault(r["user_id"], []).append(r["rank"])
    assert per_user and all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in per_user.values())
