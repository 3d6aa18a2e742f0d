"""Reading raw CSV files into numbered lines, and the load round trip."""

from __future__ import annotations

from registrar import specs as S
from registrar.operators import ingest
from registrar.sources import scan_csv_lines


def test_line_numbers_across_splits(spark, tmp_path):
    # made-up people, emails and passwords for the test
    files = {
        "a/users.csv": ["\ufeff" + S.USERS.header] + [f"{i},F{i},L{i},e{i}@x.org,M,,pw{i},1,false" for i in range(1, 400)],
        "b/users.csv": [S.USERS.header, "", "5,Zoë,Łena,z@x.org,F,bio,pw,2,TRUE", S.USERS.header],
    }
    for name, lines in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = scan_csv_lines(spark, str(tmp_path / "*" / "users.csv"))
        got = {(r["file"].split("/")[-2], r["line_no"]): r["value"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {}
    for name, ls in files.items():
        for i, v in enumerate(ls, 1):
            expected[(name.split("/")[0], i)] = v.lstrip("\ufeff") if i == 1 else v
    assert got == expected


def test_render_then_load_is_identity(spark, tmp_path):
    # made-up people for the test
    rows = [(1, "Ada", "Lovelace", "ada@x.org", "F", "", "pw1", 3, True),
            (2, "Zoë", "Ng ", "z@x.org", "F", "about", "pw2", 4, False)]
    text = [S.USERS.header] + [",".join(str(v).lower() if isinstance(v, bool) else str(v) for v in r) for r in rows]
    (tmp_path / "users.csv").write_text("\n".join(text), encoding="utf-8")
    loaded = ingest.load_table(scan_csv_lines(spark, str(tmp_path / "users.csv")), S.USERS, on_error="fail").rows
    got = sorted(tuple(r[c] for c in S.USERS.target_order) for r in loaded.collect())
    assert got == rows
