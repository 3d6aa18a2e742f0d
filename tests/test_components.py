"""Connected components against a union-find over small invented sign-ups."""

from __future__ import annotations

import datetime as dt
import random

from registrar.operators import graph


def union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    moments = {}
    for u, r, t in rows:
        if u is None or r is None or t is None:
            continue
        parent.setdefault(u, u)
        moments.setdefault((r, t), []).append(u)
    for users in moments.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    base = dt.datetime(2022, 1, 1)
    rows = [(rng.randint(1, 300), rng.randint(1, 40), base + dt.timedelta(hours=rng.randint(0, 60)))
            for _ in range(900)]
    rows += [(5, None, base), (None, 3, base), (6, 3, None)]       # odd rows: no link
    rows += [(i, 999, base) for i in range(1000, 1010)]             # one busy moment
    rows += [(2000 + i, 500 + i, base) for i in range(20)] + [(2000 + i + 1, 500 + i, base) for i in range(20)]  # long chain
    df = spark.createDataFrame(rows, "user_id long, room_id long, datetime timestamp")
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in graph.student_room_components(df).collect()}
    assert got == union_find(rows)


def test_long_chain_in_falling_order(spark):
    order = [1, *range(300, 1, -1)]
    base = dt.datetime(2022, 1, 1)
    rows = [(u, i, base) for i, pair in enumerate(zip(order, order[1:])) for u in pair]
    df = spark.createDataFrame(rows, "user_id long, room_id long, datetime timestamp")
    assert {tuple(r)[1:] for r in graph.student_room_components(df).collect()} == {(1, 300)}


def test_links_that_already_form_stars_need_no_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "materialize", lambda df, folder, name: written.append(name) or df.localCheckpoint())
    links = spark.createDataFrame([(2, 1), (3, 1), (1, 1), (5, 4), (6, 6), (7, None)], "a long, b long")
    assert sorted(map(tuple, graph.connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6)]
    assert written == ["links"]
