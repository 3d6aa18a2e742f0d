"""Field and line rules of the loaders, on small invented lines."""

from __future__ import annotations

import datetime as dt

import pytest

from registrar import specs as S
from registrar.operators import ingest

CASES = S.TableSpec(
    name="cases", file_name="cases.csv",
    columns=(S.Column("id", S.INT), S.Column("name", S.TEXT, 3), S.Column("ok", S.BOOL)),
    target_order=("id", "name", "ok"),
)
TIMES = S.TableSpec(name="times", file_name="times.csv", columns=(S.Column("t", S.TIMESTAMP),),
                    target_order=("t",))
SMALL = S.TableSpec(name="small", file_name="small.csv", columns=(S.Column("n", S.SMALLINT),),
                    target_order=("n",))


def run(spark, spec, lines, file=None):
    file = file or f"inbox/x/{spec.file_name}"
    df = spark.createDataFrame([(file, i + 1, v) for i, v in enumerate(lines)],
                               "file string, line_no bigint, value string")
    parsed = ingest.parse_table(df, spec).parsed.orderBy("line_no").collect()
    return [(r["line_no"], r["reason"], tuple(r[c] for c in spec.target_order)) for r in parsed]


def test_header_empty_and_bom_lines_are_dropped(spark):
    out = run(spark, CASES, ["\ufeffid,name,ok", "1,a,true", "", "id,name,ok", "2,b,false"])
    assert [(n, reason) for n, reason, _ in out] == [(2, None), (5, None)]


def test_bom_only_counts_on_line_one(spark):
    out = run(spark, CASES, ["1,a,true", "\ufeffid,name,ok"])
    assert out[1][:2] == (2, "id")


def test_field_rules(spark):
    lines = ["1,a,TRUE", "1,,tRuE", "+7,a ,yes", "007,a,true,extra", '1,"a,b",true', "1,a", "1,a,",
             "   ", "ID,NAME,OK", "7 ,a,true", "7.0,a,true", ",a,true", "2147483648,a,true",
             "-2147483648,a,true", "1,abc   ,true", "1,abcd,true", "１２,a,true"]
    got = {n: (reason, vals) for n, reason, vals in run(spark, CASES, lines)}
    assert got[1] == (None, (1, "a", True))
    assert got[2] == (None, (1, "", True))
    assert got[3] == (None, (7, "a ", False))
    assert got[4] == (None, (7, "a", True))
    assert got[5] == (None, (1, '"a', False))
    assert got[6][0] == "too_few_fields" and got[7][0] == "too_few_fields"
    assert got[8][0] == "too_few_fields"
    for n in (9, 10, 11, 12, 13, 17):
        assert got[n][0] == "id", n
    assert got[14] == (None, (-2147483648, "a", True))
    assert got[15] == (None, (1, "abc", True))
    assert got[16][0] == "name"


@pytest.mark.parametrize("field, expected", [
    ("2022-1-5 01:02:03", dt.datetime(2022, 1, 5, 1, 2, 3)),
    ("2022-01-05 1:2:3", dt.datetime(2022, 1, 5, 1, 2, 3)),
    ("  2022-01-05 01:02:03 ", dt.datetime(2022, 1, 5, 1, 2, 3)),
    ("2022-01-05 01:02:03.123456789", dt.datetime(2022, 1, 5, 1, 2, 3, 123456)),
    ("2022-01-05", None), ("2022-01-05 01:02", None), ("2022-01-05T01:02:03", None),
    ("2022-02-30 00:00:00", None), ("2022-01-05 25:00:00", None), ("02022-01-05 01:02:03", None),
])
def test_timestamps(spark, field, expected):
    ((_, reason, (value,)),) = run(spark, TIMES, [field])
    if expected is None:
        assert reason == "t"
    else:
        assert reason is None and value == expected


def test_smallint_range(spark):
    out = run(spark, SMALL, ["32767", "-32768", "32768", "-32769", "40000"])
    assert [r for _, r, _ in out] == [None, None, "n", "n", "n"]


def test_fail_mode_reports_counts_without_raw_lines(spark):
    # made-up secret for the test: the error must not echo it
    df = spark.createDataFrame([("inbox/x/cases.csv", 1, "x,secret-pw,true")],
                               "file string, line_no bigint, value string")
    with pytest.raises(ingest.LoadRejected) as err:
        ingest.load_table(df, CASES, on_error="fail")
    assert "secret-pw" not in str(err.value) and err.value.counts == {"id": 1}


def test_loader_law_on_odd_batch(spark):
    """Accepted rows plus rejects plus dropped lines equal each file's lines."""
    from tests.conftest import data_folder
    from registrar.plans import loading
    folder = data_folder("odd")
    profile = {r["file"]: r for r in loading.scan_line_profile(spark, folder).collect()}
    rejects = loading.quarantine_bad_lines(spark, folder).groupBy("file").count().collect()
    for r in rejects:
        assert profile[r["file"]]["n_rejected"] == r["count"]
    for spec in S.OPERATIONAL:
        accepted = loading.batch_lines(spark, folder)
        rows = ingest.parse_table(accepted, spec).rows.groupBy("file").count().collect()
        for r in rows:
            assert profile[r["file"]]["n_accepted"] == r["count"]
