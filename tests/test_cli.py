"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import json

from registrar.__main__ import jobs, main
from registrar.operators.warehouse import current_warehouse
from tests.conftest import data_folder


def test_list_and_run(spark, tmp_path, capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert {"load_users", "room_utilization", "load_consistent_dataset", "stream_load_lines"} <= set(listed)
    assert set(listed) == set(jobs())
    (tmp_path / "options.json").write_text(json.dumps({"out": str(tmp_path / "warehouse"), "version": "7"}))
    main(["build_warehouse", data_folder("sf0.001"), "--options", str(tmp_path / "options.json"),
          "--master", spark.sparkContext.master])
    assert current_warehouse(spark, str(tmp_path / "warehouse"))["classroom"].count() > 0
    out = str(tmp_path / "rooms")
    main(["room_utilization", data_folder("sf0.001"), "--out", out, "--master", spark.sparkContext.master])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_folder('sf0.001')}/rooms.parquet") \
        .select("room_id").distinct().count()
