"""Causes of lost lines, and how a second batch changes the warehouse."""

from __future__ import annotations

from collections import Counter

import pytest

from registrar import specs as S
from registrar.operators import warehouse as W
from registrar.operators.consistent import ConsistentLoad, loss_causes
from registrar.plans import consistent, warehouse
from registrar.runtime import run_folder
from registrar.sources import Tables
from tests.conftest import data_folder
from tests.test_plans import plan


def test_causes_of_lost_lines(spark):
    # made-up batch: department 2 repeats, 3 is in the table, 4 is only in a bad line, 9 nowhere
    files = {
        "department.csv": ["1,Art,1", "2,Law,1", "2,Law,1", "3,Old,1", "4,x"],
        "session_table.csv": [f"{i},{d},T,D,lecture,easy,k,2022-01-01 08:00:00,2022-01-01 09:00:00"
                              for i, d in enumerate([1, 2, 3, 4, 9, 1], 10)] + ["10,1,bad"],
        "users.csv": ["5,A,B,a@x,M,,pw,1,false", "6,A,B,b@x,M,,pw,1,false", "6,A,B,b@x,M,,pw,1,false"],
        # session 11 fell with department 2, session 13 had no department; user 7 is nowhere
        "student_grades.csv": ["5,10,3", "5,11,3", "5,13,3", "7,10,3", "7,11,3", "6,10,3", "6,99,3"],
    }
    lines = spark.createDataFrame([(f"inbox/d/{f}", i, v) for f, rows in files.items() for i, v in enumerate(rows, 1)],
                                  "file string, line_no bigint, value string")
    existing = {"departments": spark.createDataFrame([(3,)], "department_id long")}
    load = ConsistentLoad(spark, lines, existing, run_folder(spark, "causes"))
    load.run()
    found = {r.table_name: tuple(r)[1:] for r in loss_causes(load).collect()}
    # read, unparsed, repeated, existing, orphaned, cascaded, loaded
    assert {name: counts for name, counts in found.items() if counts[0]} == {
        "Department": (5, 1, 2, 1, 0, 0, 1), "session": (7, 1, 0, 0, 2, 1, 3), "users": (3, 0, 2, 0, 0, 0, 1),
        "student_grades": (7, 0, 0, 0, 3, 3, 1)}
    assert set(found) == {s.name for s in S.OPERATIONAL}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_causes_add_up(spark, folder):
    path = data_folder(folder)
    report = {r.table_name: (r.n_read, r.n_loaded) for r in consistent.load_consistent_dataset(spark, path).collect()}
    for r in consistent.load_causes(spark, path).collect():
        assert (r.n_read, r.n_loaded) == report[r.table_name] and sum(r[2:]) == r.n_read
        if not S.BY_NAME[r.table_name].references:
            assert r.n_orphaned == r.n_cascaded == 0


def test_row_changes_count_copies(spark):
    before = [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "c")]
    after = [(1, "a"), (2, None), (2, None), (2, None), (3, "d"), (None, None)]
    schema = "k int, v string"
    found = W.row_changes({"t": spark.createDataFrame(before, schema), "u": spark.createDataFrame([], schema)},
                          {"t": spark.createDataFrame(after, schema), "u": spark.createDataFrame(after, schema)})
    assert {tuple(r) for r in found.collect()} == {("t", 6, 6, 3, 3), ("u", 0, 6, 6, 0)}


def test_row_changes_beyond_expected_rows(spark):
    schema = "k int, m int, v string"
    before = [(i, None, "a") for i in range(300)] + [(1, None, "a")] * 2 + [(None, 7, "b")]
    added = [(i, 1, None) for i in range(300, 400)] + [(5, None, "a")]
    # not as expected: a row changed, a copy fell away, a NULL moved to another column, an expected row is missing
    after = [(2, None, "z") if row == (2, None, "a") else row for row in before[:-2]] + [(7, None, "b")] + added[1:]
    frames = {name: spark.createDataFrame(rows, schema) for name, rows in
              (("before", before), ("added", added), ("after", after), ("grown", before + added))}
    old = {"as_expected": frames["before"], "otherwise": frames["before"], "empty": frames["before"].limit(0)}
    new = {"as_expected": frames["grown"], "otherwise": frames["after"], "empty": frames["before"].limit(0)}
    found = W.row_changes(old, new, {name: frames["added"] for name in old})
    lost, gained = Counter(before) - Counter(after), Counter(after) - Counter(before)
    assert {tuple(r) for r in found.collect()} == {
        ("as_expected", len(before), len(before) + len(added), len(added), 0),
        ("otherwise", len(before), len(after), gained.total(), lost.total()), ("empty", 0, 0, 0, 0)}
    assert lost.total() == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reload_reports_what_it_wrote(spark, tmp_path, folder):
    path, out = data_folder(folder), str(tmp_path / "warehouse")
    report = {r.table_name: tuple(r)[1:] for r in warehouse.warehouse_reload(spark, path, out).collect()}
    assert list(report) == [w.name for w in S.WAREHOUSE]
    for name, counts in report.items():
        old, new = (Counter(map(tuple, spark.read.parquet(f"{out}/version={v}/{name}").collect())) for v in (1, 2))
        assert counts == (old.total(), new.total(), (new - old).total(), (old - new).total())
    t = Tables(spark, path)
    assert report["school"][0] == 0 and report["user"][0] == t.people.count()
    loaded = {r.table_name: r.n_loaded for r in consistent.load_consistent_dataset(spark, path).collect()}
    assert report["student_grades"][1] == t.grades.count() + loaded["student_grades"]
    nulls = {(r.table_name, r.column_name) for r in spark.read.parquet(f"{out}/required_nulls").collect()}
    assert ("classroom", "capacity") in nulls


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_classrooms_are_found_once_for_all_tables(spark, folder):
    t = Tables(spark, data_folder(folder))
    schools = spark.createDataFrame([], "school_id int, location string, name string")
    built = W.warehouse_tables(t.typed(), schools, t.room_capacities)
    # Only the sign-ups themselves are read, not again for the classrooms of each table that needs them.
    assert [name for name, rows in built.items() for _ in range(plan(rows).count("/room_signups.parquet]"))] == ["student_registration"]
    classrooms = {r.room_id for r in W.classroom_ids(t.rooms, t.session_bookings, t.room_signups).collect()}
    assert Counter(r.room_id for r in built["classroom"].collect()) == Counter(classrooms)
    expected = Counter(r.room_id if r.room_id in classrooms else None for r in t.room_signups.collect())
    assert Counter(r.classroom_id for r in built["student_registration"].collect()) == expected
