"""Merging people and cleaning tables: what is written, and that a second run changes nothing."""

from __future__ import annotations

from collections import Counter

import pytest

from registrar import specs as S
from registrar.operators import cleaning, ingest, integrity
from registrar.plans import integrity as jobs
from registrar.plans.loading import batch_lines
from registrar.sources import Tables
from tests.conftest import data_folder
from tests.test_plans import plan


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def people_tables(spark, people, grades, ratings):
    """Tables with made-up people, grades and teacher ratings, the others empty."""
    made = {"people": (people, "user_id long, email string"), "grades": (grades, "user_id long, session_id long, grade int"),
            "teacher_ratings": (ratings, "user_id long, teacher_id long, rating int")}
    empty = {"staff": "user_id long", "teachers": "user_id long, credentials string", "departments": "department_id long, user_id long",
             "session_ratings": "session_id long, user_id long, rating int", "room_signups": "user_id long, room_id long"}
    return {**{n: spark.createDataFrame(r, s) for n, (r, s) in made.items()},
            **{n: spark.createDataFrame([], s) for n, s in empty.items()}}


def test_chained_people_become_one(spark):
    people = [(5, "a@x"), (3, " A@X "), (3, "b@x"), (9, "b@x"), (9, None), (9, "c@x"), (1, ""), (2, " "), (4, None), (None, "a@x")]
    grades = [(9, 1, 5), (5, 1, 6), (5, 2, 7), (9, 3, 1), (9, 3, 1), (3, 3, 2), (None, 1, 1), (4, 1, 1)]
    ratings = [(9, 5, 1), (3, 9, 2), (4, 4, 4)]
    merged = cleaning.merge_duplicate_people(people_tables(spark, people, grades, ratings))
    assert rows_of(merged.replaced) == Counter([(5, 3, 1, 3), (9, 3, 3, 5)])
    assert rows_of(merged.tables["people"]) == Counter(p for p in people if p[0] not in (5, 9))
    assert rows_of(merged.tables["grades"]) == Counter((3 if u in (5, 9) else u, s, g) for u, s, g in grades)
    assert rows_of(merged.tables["teacher_ratings"]) == Counter([(3, 3, 1), (3, 3, 2), (4, 4, 4)])
    # Two grades of one person in session 3 were there before; those in session 1 meet only now.
    assert {(r.table_name, *r.key_values, r.n_rows) for r in merged.repeated_keys.collect()} == {
        ("grades", 3, 1, 2), ("teacher_ratings", 3, 3, 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_second_merge_replaces_nothing(spark, tmp_path, folder):
    path, out = data_folder(folder), str(tmp_path / "merged")
    assert jobs.merge_duplicate_people(spark, path, out).count() > 0
    merged = {**Tables(spark, path).typed(), **{n: Tables(spark, out)[n] for n in ("people", *dict(cleaning.PERSON_COLUMNS))}}
    assert cleaning.merge_duplicate_people(merged).replaced.count() == 0
    for name, df in merged.items():
        if name != "people":
            assert df.count() == Tables(spark, path)[name].count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_tables_stay_clean(spark, tmp_path, folder):
    path, out = data_folder(folder), str(tmp_path / "clean")
    first = {r.table_name: r for r in jobs.clean_operational_tables(spark, path, out).collect()}
    tables = Tables(spark, path).typed()
    for name, df in tables.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert rows_of(written.drop("class").select(*df.columns)) == rows_of(df)
        assert written.count() == first[name].n_rows == sum(first[name][2:])
    kept = {name: spark.read.parquet(f"{out}/{name}/class=kept") for name in tables}
    assert integrity.not_null_violations(kept).isEmpty() and integrity.column_domain_violations(kept).isEmpty()
    assert integrity.primary_key_duplicates(kept).isEmpty()
    schools = ingest.parse_table(batch_lines(spark, path), S.SCHOOL).rows.select("school_id")
    for r in cleaning.clean_tables(kept, schools, str(tmp_path / "again")).collect():
        assert r.n_kept == r.n_rows == first[r.table_name].n_kept


def test_classes_of_copies_shared_keys_and_missing_parents(spark):
    ratings = {
        (1, 7, 3): ["kept", "repeated", "repeated"], (2, 7, 3): ["conflicting", "repeated"], (2, 7, 4): ["conflicting"],
        # An invalid row takes no key.
        (3, 7, None): ["invalid", "repeated"], (3, 7, 5): ["kept"], (4, 7, 40000): ["invalid"],
        (None, 7, 1): ["invalid", "repeated"], (None, 7, 2): ["invalid"], (None, None, None): ["invalid", "repeated"],
        (9, 7, 1): ["orphaned", "repeated"], (1, 8, 1): ["orphaned"], (9, 8, 1): ["conflicting"], (9, 8, 2): ["conflicting"]}
    rows = spark.createDataFrame([row for row, classes in ratings.items() for _ in classes],
                                 "user_id long, teacher_id long, rating int")
    parents = {"users": spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "user_id long"),
               "teacher": spark.createDataFrame([(7,), (7,), (None,)], "user_id long")}
    expected = Counter((*row, c) for row, classes in ratings.items() for c in classes)
    assert rows_of(cleaning._classified(rows, "teacher_ratings", parents)) == expected
    assert rows_of(cleaning._classified(rows.limit(0), "teacher_ratings", parents)) == Counter()
    # Staff have no key, so none is repeated.
    staff = spark.createDataFrame([(1, "1", "Dr", "t")] * 2 + [(1, "1", "Dr", "tt")], "user_id long, phone_number string, title string, role string")
    assert Counter(r["class"] for r in cleaning._classified(staff, "staff", {}).collect()) == Counter(kept=2, invalid=1)


def test_copies_and_shared_keys_are_found_in_one_shuffle(spark):
    people = Tables(spark, data_folder("sf0.001")).people
    assert plan(cleaning._classified(people, "people", {})).count(") Exchange") == 1
