"""Consistent batch load: planted faults, propagation and restart, on small invented lines."""

from __future__ import annotations

from registrar import specs as S
from registrar.operators import consistent

LONG_NAME = "D" * 51
# Made-up raw lines for the test (names, emails and passwords are invented).
FILES = {
    "school_table.csv": ["school_id,location,name", "1,Main,A", "1,Main,B", "2,Annex,C"],
    "department.csv": ["department_id,name,user_id", f"3,{LONG_NAME},5", "4,Math,1"],
    "users.csv": ["\ufeff" + S.USERS.header, "10,Ada,L,a@x.org,F,,pw,4,false", "20,Bo,K,b@x.org,M,,pw,4,false",
                  "11,Cy,M,c@x.org,M,,pw,4,TRUE"],
    "employees.csv": [S.EMPLOYEE.header, "11,555,lecturer,t", "11,555,lecturer,t"],
    "teacher.csv": ["user_id,credentials", "11,PhD"],
    "room_table.csv": [S.ROOM.header, "7,1,1,1,lab", "8,2,1,1,lab", "9,2,1,40000,lab"],
    "session_table.csv": [S.SESSION.header,
                          "50,3,T,D,Mandatory class,Beginner,k,2022-01-01 09:00:00,2022-01-01 10:00:00",
                          "51,4,T,D,Mandatory class,Beginner,k,2022-01-01 09:00:00,2022-01-01 10:00:00",
                          "52,9,T,D,Mandatory class,Beginner,k,2022-01-01 09:00:00,2022-01-01 10:00:00"],
    "teacher_rating.csv": [S.TEACHER_RATING.header, "10,11,5", "10,12,4"],
    "session_rating.csv": [S.SESSION_RATING.header, "51,10,4", "51,10,4"],
    "session_registration.csv": [S.SESSION_REGISTRATION.header,
                                 "8,51,2022-01-01 09:00:00,2022-01-01 10:00:00",
                                 "7,51,2022-01-01 09:00:00,2022-01-01 10:00:00",
                                 "7,50,2022-01-01 09:00:00,2022-01-01 10:00:00"],
    "student_grades.csv": [S.STUDENT_GRADES.header, "10,50,5", "10,51,6", "99,51,7", "20,52,8", "x,51,1"],
    "student_registration.csv": [S.STUDENT_REGISTRATION.header, "10,8,2022-01-01 09:00:00", "30,8,2022-01-01 09:00:00"],
}

EXPECTED_REJECTS = {
    ("school_table.csv", 2): ("school", "duplicate_key"),
    ("school_table.csv", 3): ("school", "duplicate_key"),
    ("department.csv", 2): ("Department", "name"),
    ("users.csv", 3): ("users", "key_exists"),
    ("room_table.csv", 2): ("room", "missing_school_id"),
    ("room_table.csv", 4): ("room", "door_number"),
    ("session_table.csv", 2): ("session", "missing_department_id"),
    ("session_table.csv", 4): ("session", "key_exists"),
    ("teacher_rating.csv", 3): ("teacher_rating", "missing_teacher_id"),
    ("session_rating.csv", 2): ("session_rating", "duplicate_key"),
    ("session_rating.csv", 3): ("session_rating", "duplicate_key"),
    ("session_registration.csv", 3): ("session_registration", "missing_room_id"),
    ("session_registration.csv", 4): ("session_registration", "missing_session_id"),
    ("student_grades.csv", 2): ("student_grades", "missing_session_id"),
    ("student_grades.csv", 4): ("student_grades", "missing_user_id"),
    ("student_grades.csv", 6): ("student_grades", "user_id"),
    ("student_registration.csv", 3): ("student_registration", "missing_user_id"),
}


def inputs(spark):
    rows = [(f"inbox/d/{name}", i, v) for name, lines in FILES.items() for i, v in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    existing = {
        "departments": spark.createDataFrame([(9, "Old", 1)], "department_id long, name string, user_id long"),
        "people": spark.createDataFrame([(20, 4), (None, 4)], "user_id long, department_id long"),
        "sessions": spark.createDataFrame([(52,)], "session_id long"),
        "rooms": spark.createDataFrame([(1,)], "room_id long"),
    }
    return lines, existing


def test_rejections_and_report(spark, tmp_path):
    lines, existing = inputs(spark)
    load = consistent.ConsistentLoad(spark, lines, existing, str(tmp_path / "run"))
    load.run()
    got = {(r["file"].split("/")[-1], r["line_no"]): (r["table_name"], r["reason"]) for r in load.rejects().collect()}
    assert got == EXPECTED_REJECTS
    report = {r["table_name"]: (r["n_read"], r["n_loaded"], r["n_rejected"]) for r in load.report().collect()}
    assert report["Employee"] == (2, 2, 0)
    assert report["student_grades"] == (5, 2, 3)
    assert report["session"] == (3, 1, 2)
    for name, (n_read, n_loaded, n_rejected) in report.items():
        assert n_read == n_loaded + n_rejected


def test_restart_ends_as_one_clean_run(spark, tmp_path):
    lines, existing = inputs(spark)
    clean = consistent.ConsistentLoad(spark, lines, existing, str(tmp_path / "clean"))
    clean.run()
    expected = {r["table_name"]: r["n_loaded"] for r in clean.report().collect()}
    targets = str(tmp_path / "targets")
    for stop in (3, 7):
        consistent.ConsistentLoad(spark, lines, existing, str(tmp_path / "work")).run(targets, "b1", stop_after=stop)
    consistent.ConsistentLoad(spark, lines, existing, str(tmp_path / "work")).run(targets, "b1")
    consistent.ConsistentLoad(spark, lines, existing, str(tmp_path / "work")).run(targets, "b1")
    got = {r["table_name"]: r["n_loaded"] for r in consistent.target_counts(spark, targets, "b1").collect()}
    assert got == expected


def test_half_written_table_is_replaced(spark, tmp_path):
    lines, existing = inputs(spark)
    targets = str(tmp_path / "targets")
    work = str(tmp_path / "work")
    consistent.ConsistentLoad(spark, lines, existing, work).run(targets, "b1", stop_after=2)
    # a crash after writing part of the next table's rows but before its commit
    spark.createDataFrame([(1, "x", "y", "b1")], "user_id int, first_name string, last_name string, batch_id string") \
        .write.mode("append").partitionBy("batch_id").parquet(f"{targets}/users")
    consistent.ConsistentLoad(spark, lines, existing, work).run(targets, "b1")
    users = spark.read.parquet(f"{targets}/users").where("batch_id = 'b1'")
    assert sorted(r["user_id"] for r in users.collect()) == [10, 11]


def test_upsert_users(spark):
    # made-up people rows for the test
    people = spark.createDataFrame(
        [(1, "A", "a", None, None, None, "p", 1, False), (1, "A", "a", None, None, None, "p", 1, False),
         (2, "B", "b", None, None, None, "p", 1, False), (None, "N", "n", None, None, None, "p", None, None)],
        ", ".join(f"{c} {'bigint' if c in ('user_id', 'department_id') else 'boolean' if c == 'is_employee' else 'string'}"
                  for c in S.USERS.target_order))
    batch = spark.createDataFrame(
        [(1, "A2", "a", "e", "F", "", "p", 2, True), (1, "A2", "a", "e", "F", "", "p", 2, True),
         (2, "B2", "b", "e", "F", "", "p", 2, True), (2, "B3", "b", "e", "F", "", "p", 2, True),
         (3, "C", "c", "e", "M", "", "p", 2, False)],
        ", ".join(f"{c} {'int' if c in ('user_id', 'department_id') else 'boolean' if c == 'is_employee' else 'string'}"
                  for c in S.USERS.target_order))
    merged, skipped = consistent.upsert_users(people, batch)
    got = sorted((r["user_id"] or 0, r["first_name"]) for r in merged.collect())
    assert got == [(0, "N"), (1, "A2"), (2, "B"), (3, "C")]
    assert [tuple(r) for r in skipped.collect()] == [(2, 2)]
    again, _ = consistent.upsert_users(merged, batch)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)
