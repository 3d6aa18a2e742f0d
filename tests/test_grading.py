"""Grading leniency against a dense least-squares solution."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from registrar.operators import grading


def dense(rows):
    """Each session's group, number of grades, mean and adjusted mean, group by group."""
    rows = sorted({(u, s, g) for u, s, g in rows if None not in (u, s, g) and 1 <= g <= 10})
    group = {s: s for _, s, _ in rows}
    changed = True
    while changed:
        least = defaultdict(lambda: float("inf"))
        for u, s, _ in rows:
            least[u] = min(least[u], group[s])
        new = {s: min([group[s], *(least[u] for u, t, _ in rows if t == s)]) for s in group}
        changed, group = new != group, new
    out = {}
    for g in set(group.values()):
        own = [r for r in rows if group[r[1]] == g]
        users, sessions = sorted({r[0] for r in own}), sorted({r[1] for r in own})
        a = np.zeros((len(own), len(users) + len(sessions)))
        for i, (u, s, _) in enumerate(own):
            a[i, users.index(u)] = a[i, len(users) + sessions.index(s)] = 1
        x = np.linalg.lstsq(a, np.array([r[2] for r in own], float), rcond=None)[0]
        students = np.mean([x[users.index(r[0])] for r in own])
        for i, s in enumerate(sessions):
            grades = [r[2] for r in own if r[1] == s]
            out[s] = (g, len(grades), np.mean(grades), x[len(users) + i] + students)
    return out


def test_matches_dense_solution(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 60), rng.randint(1, 25), rng.randint(-1, 12)) for _ in range(260)]
    rows += [(1000 + i, 100 + i + j, rng.randint(1, 10)) for i in range(25) for j in (0, 1)]    # a long chain of sessions
    rows += [(2000, 300, 7), (2001, 300, 9), (2001, 300, 9), (2002, 301, 4), (None, 1, 5), (1, None, 5), (1, 1, None)]
    found = grading.session_grading_leniency(spark.createDataFrame(rows, "user_id long, session_id long, grade int")).collect()
    expected = dense(rows)
    assert {r.session_id for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        assert tuple(r)[1:] == pytest.approx(expected[r.session_id], abs=1e-8)


def test_no_valid_grades(spark):
    df = spark.createDataFrame([(1, 1, 0), (1, 2, None)], "user_id long, session_id long, grade int")
    assert grading.session_grading_leniency(df).count() == 0


def test_no_step_is_taken_once_the_numbers_fit(spark, monkeypatch):
    written = []
    monkeypatch.setattr(grading, "materialize", lambda df, folder, name: written.append(name) or df)
    rows = spark.createDataFrame([(u, s, 7) for u in range(4) for s in range(3)], "user_id long, session_id long, grade int")
    assert {r.adjusted_mean for r in grading.session_grading_leniency(rows).collect()} == {7.0}
    assert not [name for name in written if name.startswith("step")]
