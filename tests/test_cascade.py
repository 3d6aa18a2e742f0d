"""Cascading key updates: refusals, counts and no new orphans, on small invented tables."""

from __future__ import annotations

import pytest

from registrar.operators import integrity


def tables(spark):
    people = spark.createDataFrame([(1,), (2,), (3,), (3,)], "user_id long")
    grades = spark.createDataFrame([(1, 10, 5), (3, 10, 6), (3, 11, 7), (9, 10, 1)], "user_id long, session_id long, grade int")
    return {"people": people, "grades": grades}


def test_cascade_counts_and_orphans(spark):
    t = tables(spark)
    mapping = spark.createDataFrame([(3, 300), (1, 100)], "old_key long, new_key long")
    updated, report = integrity.cascade_key_update(t, [("people", "user_id"), ("grades", "user_id")], mapping,
                                                   ("people", "user_id"))
    assert sorted(tuple(r) for r in report.collect()) == [("grades", "user_id", 4, 3), ("people", "user_id", 4, 3)]
    assert sorted(r["user_id"] for r in updated["grades"].collect()) == [9, 100, 300, 300]
    before = integrity.orphans(t["grades"], "user_id", t["people"]).first()
    after = integrity.orphans(updated["grades"], "user_id", updated["people"]).first()
    assert tuple(after) == tuple(before) == (1, 1)


@pytest.mark.parametrize("pairs", [[(1, 100), (1, 101)], [(1, 2)], [(1, 90), (2, 90)]],
                         ids=["old_twice", "new_exists", "new_twice"])
def test_cascade_refuses(spark, pairs):
    mapping = spark.createDataFrame(pairs, "old_key long, new_key long")
    with pytest.raises(integrity.MappingRefused):
        integrity.cascade_key_update(tables(spark), [("people", "user_id")], mapping, ("people", "user_id"))
