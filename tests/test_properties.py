"""Properties: render then load is the identity; results ignore partitioning and time zone."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from registrar import specs as S
from registrar.operators import graph, ingest, intervals, summaries
from tests.conftest import data_folder, normalized

TEXT = st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)), max_size=12)
ROWS = st.lists(st.tuples(
    st.integers(-2**31, 2**31 - 1), TEXT.filter(lambda s: len(s.rstrip(" ")) <= 50),
    st.integers(-2**31, 2**31 - 1),
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1))), min_size=1, max_size=20)

SPEC = S.TableSpec(
    name="t", file_name="t.csv",
    columns=(S.Column("id", S.INT), S.Column("name", S.TEXT, 50), S.Column("n", S.INT), S.Column("at", S.TIMESTAMP)),
    target_order=("id", "name", "n", "at"))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_render_then_load_is_identity(spark, rows):
    lines = [SPEC.header] + [f"{i},{name},{n},{at.isoformat(sep=' ')}" for i, name, n, at in rows]
    df = spark.createDataFrame([("in/t.csv", k + 1, v) for k, v in enumerate(lines)],
                               "file string, line_no bigint, value string")
    table = ingest.parse_table(df, SPEC)
    got = sorted(tuple(r[c] for c in SPEC.target_order) for r in table.rows.collect())
    expected = sorted((i, name if len(name) <= 50 else name[:50], n, at) for i, name, n, at in rows)
    assert got == expected and table.rejects.count() == 0


def test_results_ignore_partitioning_and_time_zone(spark):
    folder = data_folder("sf0.01")
    signups = spark.read.parquet(f"{folder}/room_signups.parquet")
    bookings = spark.read.parquet(f"{folder}/session_bookings.parquet")

    def run():
        return (normalized(intervals.signup_session_match(signups, bookings).collect()),
                normalized(summaries.rolling_room_signups(signups).collect()),
                normalized(summaries.monthly_signups(signups).collect()))

    base = run()
    old_zone, old_parts = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        signups = signups.repartition(5)
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_components_on_real_signups(spark):
    from tests.test_components import union_find
    folder = data_folder("sf0.01")
    signups = spark.read.parquet(f"{folder}/room_signups.parquet")
    rows = [tuple(r) for r in signups.select("user_id", "room_id", "datetime").collect()]
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in graph.student_room_components(signups).collect()}
    assert got == union_find(rows)
