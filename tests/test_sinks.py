"""Appending to an existing JDBC table (embedded Derby, in process) and to Parquet folders."""

from __future__ import annotations

import uuid

import pytest

from registrar import sinks
from registrar import specs as S
from registrar.operators import ingest


def derby(spark, statements):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    for sql in statements:
        conn.createStatement().execute(sql)
    return url, conn


def test_jdbc_append_to_existing_quoted_table(spark):
    # made-up staff rows for the test
    url, conn = derby(spark, ['CREATE TABLE "Employee" (user_id INT, phone_number VARCHAR(20), '
                              'title VARCHAR(255), role CHAR(1))'])
    lines = spark.createDataFrame(
        [("inbox/x/employees.csv", 1, S.EMPLOYEE.header), ("inbox/x/employees.csv", 2, "7,555,lecturer,t"),
         ("inbox/x/employees.csv", 3, "7,555,lecturer,t")], "file string, line_no bigint, value string")
    rows, rejects = ingest.parse_typed_records(lines, S.EMPLOYEE)
    assert rejects.count() == 0
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sinks.append_jdbc(ingest.project_to_target(rows, S.EMPLOYEE), url, '"Employee"', props)
    back = spark.read.jdbc(url, '"Employee"', properties=props).collect()
    assert sorted(tuple(r) for r in back) == [(7, "555", "lecturer", "t")] * 2
    conn.close()


def test_jdbc_append_never_creates(spark):
    url, conn = derby(spark, [])
    df = spark.createDataFrame([(1,)], "user_id int")
    with pytest.raises(sinks.MissingTarget):
        sinks.append_jdbc(df, url, "teacher", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    conn.close()


def test_refused_connection_is_not_a_missing_table(spark):
    df = spark.createDataFrame([(1,)], "user_id int")
    with pytest.raises(Exception) as raised:
        sinks.append_jdbc(df, "jdbc:derby:memory:absent", "teacher", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert not isinstance(raised.value, sinks.MissingTarget)


def test_load_csv_file_into_database_table(spark, tmp_path):
    from registrar.plans import loading
    # made-up staff rows for the test
    url, conn = derby(spark, ['CREATE TABLE "Employee" (user_id INT, phone_number VARCHAR(20), '
                              'title VARCHAR(255), role CHAR(1))'])
    source = tmp_path / "employees.csv"
    source.write_text(S.EMPLOYEE.header + "\n7,555,lecturer,t\nx,555,lecturer,t\n")
    options = {"target": url, "properties": {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}}
    for chosen in ({}, options):
        with pytest.raises(ingest.LoadRejected):
            loading.load_employee(spark, str(source), on_error="fail", **chosen)
    loading.load_employee(spark, str(source), quarantine=str(tmp_path / "q"), **options)
    back = spark.read.jdbc(url, '"Employee"', properties=options["properties"]).collect()
    assert [tuple(r) for r in back] == [(7, "555", "lecturer", "t")]
    assert [(r["line_no"], r["value"]) for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [(3, "x,555,lecturer,t")]
    conn.close()


def test_parquet_append_needs_existing_target(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "user_id int, credentials string")
    with pytest.raises(sinks.MissingTarget):
        sinks.append_parquet(df, str(tmp_path / "teacher"))
    sinks.append_parquet(df, str(tmp_path / "teacher"), create=True)
    sinks.append_parquet(df.select("credentials", "user_id"), str(tmp_path / "teacher"))
    assert spark.read.parquet(str(tmp_path / "teacher")).count() == 2


def test_filter_header_blank(spark):
    lines = spark.createDataFrame([("f", 1, "\ufeffa,b"), ("f", 2, ""), ("f", 3, "a,b"), ("f", 4, " "), ("f", 5, "A,B")],
                                  "file string, line_no bigint, value string")
    assert [r["line_no"] for r in ingest.filter_header_blank(lines, "a,b").orderBy("line_no").collect()] == [4, 5]


def test_load_into_parquet_fail_and_quarantine(spark, tmp_path):
    target = str(tmp_path / "teacher")
    spark.createDataFrame([], "user_id int, credentials string").write.parquet(target)
    lines = spark.createDataFrame(
        [("inbox/x/teacher.csv", 1, "user_id,credentials"), ("inbox/x/teacher.csv", 2, "5,PhD"),
         ("inbox/x/teacher.csv", 3, "x,MSc")], "file string, line_no bigint, value string")
    with pytest.raises(ingest.LoadRejected):
        ingest.load_into(lines, S.TEACHER, lambda rows: sinks.append_parquet(rows, target))
    assert spark.read.parquet(target).count() == 0
    counts = ingest.load_into(lines, S.TEACHER, lambda rows: sinks.append_parquet(rows, target),
                              quarantine=str(tmp_path / "q"), on_error="quarantine")
    assert counts == {"n_loaded": 1, "n_rejected": 1}
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(5, "PhD")]
    assert [r["reason"] for r in spark.read.parquet(str(tmp_path / "q")).collect()] == ["user_id"]


def test_warehouse_version_is_visible_only_when_committed(spark, tmp_path):
    from registrar.operators import warehouse
    from registrar.plans.loading import batch_lines
    from registrar.sources import Tables
    from tests.conftest import data_folder
    folder = data_folder("sf0.001")
    t = Tables(spark, folder)
    schools = ingest.parse_table(batch_lines(spark, folder), S.SCHOOL).rows
    caps = t.rooms.select("room_id").distinct().selectExpr("room_id", "20 AS capacity")
    out = str(tmp_path / "wh")
    with pytest.raises(FileNotFoundError):
        warehouse.current_warehouse(spark, out)
    report = warehouse.build_warehouse(t.typed(), schools, caps, out, version="1")
    assert report.count() == 15
    current = warehouse.current_warehouse(spark, out)
    assert current["user"].count() == t.people.count()
    with pytest.raises(Exception):
        warehouse.build_warehouse(t.typed(), schools, caps, out, version="1")


def test_jdbc_repeated_key_fails_in_the_database(spark):
    url, conn = derby(spark, ["CREATE TABLE teacher (user_id INT NOT NULL PRIMARY KEY, credentials VARCHAR(256))"])
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([(1, "PhD")], "user_id int, credentials string")
    sinks.append_jdbc(rows, url, "teacher", props)
    with pytest.raises(Exception):
        sinks.append_jdbc(rows, url, "teacher", props)
    assert spark.read.jdbc(url, "teacher", properties=props).count() == 1
    conn.close()


def test_load_plan_appends_to_existing_target(spark, tmp_path):
    from registrar.plans import loading
    from tests.conftest import data_folder
    folder = data_folder("sf0.01")
    target = str(tmp_path / "session")
    spark.createDataFrame([], ingest.project_to_target(
        loading.load_session(spark, folder), S.SESSION).schema).write.parquet(target)
    rows = loading.load_session(spark, folder, target=target, quarantine=str(tmp_path / "q"))
    assert spark.read.parquet(target).count() == rows.count() > 0
    assert spark.read.parquet(str(tmp_path / "q")).count() == \
        loading.quarantine_bad_lines(spark, folder).where("file LIKE '%/session_table.csv'").count()
    with pytest.raises(ingest.LoadRejected):
        loading.load_session(spark, folder, target=target, on_error="fail")
    assert spark.read.parquet(target).count() == rows.count()
