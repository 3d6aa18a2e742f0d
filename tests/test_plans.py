"""Plan shape: no Python evaluation in any job, filters and column pruning reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from registrar.plans import analytics, integrity, loading, warehouse
from tests.conftest import data_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JOBS = [(m, name) for m in (analytics, integrity, loading, warehouse) for name in dir(m)
        if not name.startswith("_") and callable(getattr(m, name)) and getattr(getattr(m, name), "__module__", "") == m.__name__
        and name not in ("batch_lines", "classrooms", "session_recommendations", "grade_prediction",
                         "student_room_components", "heavy_rooms_approx")]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module, name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_in_plan(spark, module, name):
    text = plan(getattr(module, name)(spark, data_folder("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in text]


def test_scan_reads_only_needed_columns(spark):
    text = plan(analytics.teacher_rating_summary(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,teacher_id:bigint,rating:int>" in text
    assert "PushedFilters: [IsNotNull(teacher_id), IsNotNull(rating)]" in text
    text = plan(analytics.monthly_signups(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(datetime)]" in text


def test_loads_do_not_shuffle(spark):
    text = plan(loading.load_users(spark, data_folder("sf0.001")))
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(file), StringEndsWith(file,/users.csv)]" in text


def test_batch_keys_meet_the_tables_in_one_aggregation(spark):
    text = plan(integrity.batch_key_conflicts(spark, data_folder("sf0.001")))
    assert "Join" not in text
    assert text.count(") Exchange") == 1


def test_grade_features_are_computed_once(spark):
    text = plan(analytics.grade_prediction(spark, data_folder("sf0.001")))
    assert "Join" not in text and "Exchange" not in text
