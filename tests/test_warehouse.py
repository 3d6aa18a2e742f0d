"""Warehouse people tables on small invented rows: repeated staff rows and roles."""

from __future__ import annotations

from registrar.operators import integrity, warehouse


def test_teacher_with_a_second_organizer_row(spark):
    # made-up staff rows for the test
    staff = spark.createDataFrame(
        [(7, "(555) 010-1007", "Level 2", "t"), (7, "(555) 010-1000", "Level 1", "o"), (8, None, "Level 3", "T"),
         (9, "1", None, "a"), (None, "2", "x", "o")], "user_id long, phone_number string, title string, role string")
    teachers = spark.createDataFrame([(7, "Diploma 1"), (7, None), (10, "Diploma 2")], "user_id long, credentials string")
    people = spark.createDataFrame([(7, 4), (7, 2), (10, None)], "user_id long, department_id long")
    workers = {r["user_id"]: tuple(r)[1:] for r in warehouse.wh_worker(staff).collect()}
    assert workers == {7: ("(555) 010-1000", True, True), 8: (None, False, False), 9: ("1", False, False)}
    assert sorted(r["user_id"] for r in warehouse.wh_organizer(staff).collect()) == [7]
    got = sorted(tuple(r) for r in warehouse.wh_teacher(teachers, staff, people).collect())
    assert got == [(7, "Level 1", "Diploma 1", 2), (10, None, "Diploma 2", None)]
    report = {r["column_name"]: r["n_null"] for r in warehouse.null_report(warehouse.wh_teacher(teachers, staff, people), "teacher").collect()}
    assert report == {"title": 1, "department_id": 1}


def test_generic_key_check_on_a_non_unique_key(spark):
    from tests.conftest import data_folder
    lineitem = spark.read.parquet(f"{data_folder('sf0.01')}/lineitem.parquet")
    conflicts = integrity.key_conflicts(lineitem, ["l_orderkey", "l_linenumber"], None)
    stats = conflicts.agg({"n_rows": "sum", "*": "count"}).first()
    assert (stats["count(1)"], stats["sum(n_rows)"]) == (11785, 25953)
