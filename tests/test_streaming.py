"""Streams fed from several files, restarted from their checkpoints, equal the batch answers."""

from __future__ import annotations

from registrar.operators import summaries
from registrar.streaming import streams as ST


def write_parts(spark, rows, schema, folder, name, parts):
    for i in range(parts):
        chunk = rows[i::parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}-{i}.parquet.d")


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*.parquet.d")


def test_grade_dedupe_across_batches_and_restart(spark, tmp_path):
    schema = "user_id long, session_id long, grade int"
    rows = [(1, 1, 5), (1, 1, 5), (2, 1, None), (2, 1, None), (3, 2, 7), (1, 1, 6)] * 3
    src = str(tmp_path / "src")
    write_parts(spark, rows, schema, src, "grades", 4)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    ST.run_to_end(ST.grade_dedupe_stream(stream_of(spark, src, schema), sink, ck))
    write_parts(spark, [(3, 2, 7), (4, 4, 4)], schema, src, "late", 1)
    ST.run_to_end(ST.grade_dedupe_stream(stream_of(spark, src, schema), sink, ck))
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    expected = sorted(set(rows) | {(4, 4, 4)}, key=repr)
    assert sorted(got, key=repr) == expected


def test_teacher_average_stream_equals_batch(spark, tmp_path):
    schema = "user_id long, teacher_id long, rating int"
    rows = [(u, t, (u * t) % 7) for u in range(30) for t in range(5)] + [(1, None, 3), (2, 3, None), (1, 1, 1)]
    src = str(tmp_path / "src")
    write_parts(spark, rows, schema, src, "ratings", 3)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    ST.run_to_end(ST.teacher_rating_stream(stream_of(spark, src, schema), sink, ck))
    ST.run_to_end(ST.teacher_rating_stream(stream_of(spark, src, schema), sink, ck))
    got = {r["teacher_id"]: (r["n_ratings"], round(r["avg_rating"], 9))
           for r in ST.teacher_rating_averages(spark, sink).collect()}
    batch = summaries.teacher_rating_summary(spark.createDataFrame(rows, schema))
    assert got == {r["teacher_id"]: (r["n_ratings"], round(r["avg_rating"], 9)) for r in batch.collect()}


def test_daily_signup_stream_counts_late_rows(spark, tmp_path):
    import datetime as dt
    schema = "user_id long, room_id long, datetime timestamp_ntz"
    base = dt.datetime(2022, 3, 1, 9)
    rows = [(u % 7, u % 3, base + dt.timedelta(days=u % 4)) for u in range(60)] + [(1, None, base), (2, 1, None)]
    src = str(tmp_path / "src")
    write_parts(spark, rows[:40], schema, src, "a", 2)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    ST.run_to_end(ST.signup_daily_stream(stream_of(spark, src, schema), sink, ck))
    write_parts(spark, rows[40:], schema, src, "b", 2)       # arrives later, including old days
    ST.run_to_end(ST.signup_daily_stream(stream_of(spark, src, schema), sink, ck))
    got = {(r["room_id"], r["day"]): (r["n_signups"], r["n_students"])
           for r in ST.signup_daily_counts(spark, sink).collect()}
    expected = {}
    for u, r, t in rows:
        if r is None or t is None:
            continue
        n, users = expected.get((r, t.date()), (0, set()))
        expected[(r, t.date())] = (n + 1, users | {u})
    assert got == {k: (n, len(us)) for k, (n, us) in expected.items()}


def test_line_stream_load_in_any_order_equals_batch_load(spark, tmp_path):
    """Raw lines arriving shuffled over three micro-batches give the batch load's report."""
    from pyspark.sql import functions as F

    from registrar.operators import consistent
    from registrar.plans.loading import batch_lines
    from registrar.sources import Tables
    from tests.conftest import data_folder

    folder = data_folder("sf0.001")
    lines = batch_lines(spark, folder)
    existing = Tables(spark, folder).typed()
    src = str(tmp_path / "src")
    shuffled = lines.withColumn("_part", (F.xxhash64("file", "line_no") % 3 + 3) % 3)
    for part in range(3):
        shuffled.where(F.col("_part") == part).drop("_part").orderBy(F.desc("line_no")).coalesce(1) \
            .write.parquet(f"{src}/part-{part}.parquet.d")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*.parquet.d")
    run = str(tmp_path / "run")
    ST.run_to_end(ST.line_stream_load(stream, existing, run, f"{run}/checkpoint"))
    streamed = sorted(tuple(r) for r in ST.current_load_report(spark, run).collect())
    batch = consistent.ConsistentLoad(spark, lines, existing, str(tmp_path / "batch"))
    batch.run()
    assert streamed == sorted(tuple(r) for r in batch.report().collect())
    assert spark.read.parquet(f"{run}/reports").select("epoch").distinct().count() == 3


def test_line_stream_load_children_before_parents(spark, tmp_path):
    """Child files arrive first, parents later; unchanged tables are reused between epochs."""
    from pyspark.sql import functions as F

    from registrar import specs as S
    from registrar.operators import consistent
    from registrar.plans.loading import batch_lines
    from registrar.sources import Tables
    from tests.conftest import data_folder

    folder = data_folder("sf0.001")
    lines = batch_lines(spark, folder)
    existing = Tables(spark, folder).typed()
    src = str(tmp_path / "src")
    kind = F.substring_index("file", "/", -1)
    groups = [[s.file_name for s in tier] for tier in (S.LOAD_TIERS[2], S.LOAD_TIERS[0], S.LOAD_TIERS[1])]
    groups[1].remove("teacher.csv")
    groups.append(["teacher.csv"])
    for n, names in enumerate(groups):
        lines.where(kind.isin(names)).coalesce(1).write.parquet(f"{src}/part-{n}.parquet.d")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*.parquet.d")
    run = str(tmp_path / "run")
    ST.run_to_end(ST.line_stream_load(stream, existing, run, f"{run}/checkpoint"))
    manifests = spark.read.parquet(f"{run}/manifests")
    last = manifests.where("epoch = 3").collect()
    reused = [r["table_name"] for r in last if "epoch=3/" not in r["path"]]
    assert "users" in reused and "teacher" not in reused and "teacher_rating" not in reused
    batch = consistent.ConsistentLoad(spark, lines, existing, str(tmp_path / "batch"))
    batch.run()
    streamed = sorted(tuple(r) for r in ST.current_load_report(spark, run).collect())
    assert streamed == sorted(tuple(r) for r in batch.report().collect())


def test_daily_signup_stream_counts_wall_clock_days(spark, tmp_path):
    """The counts equal the batch counts in any session time zone."""
    import datetime as dt
    schema = "user_id long, room_id long, datetime timestamp_ntz"
    base = dt.datetime(2022, 3, 1, 23, 30)
    rows = [(u % 5, u % 2, base + dt.timedelta(hours=u)) for u in range(80)]
    src = str(tmp_path / "src")
    write_parts(spark, rows, schema, src, "a", 4)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ST.run_to_end(ST.signup_daily_stream(stream_of(spark, src, schema), sink, ck))
        got = {(r["room_id"], r["day"]): (r["n_signups"], r["n_students"])
               for r in ST.signup_daily_counts(spark, sink).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    expected = {}
    for u, r, t in rows:
        n, users = expected.get((r, t.date()), (0, set()))
        expected[(r, t.date())] = (n + 1, users | {u})
    assert got == {k: (n, len(us)) for k, (n, us) in expected.items()}


def test_table_streams_read_files_and_folders(spark, tmp_path):
    from registrar.plans import streams

    rows = spark.createDataFrame([(u, 7, u % 5) for u in range(40)], "user_id long, teacher_id long, rating int")
    rows.toPandas().to_parquet(tmp_path / "single.parquet")
    (tmp_path / "file").mkdir()
    (tmp_path / "single.parquet").rename(tmp_path / "file" / "teacher_ratings.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "folder" / "teacher_ratings.parquet"))
    found = [[tuple(r) for r in streams.rating_stream_teacher_average(spark, str(tmp_path / kind)).collect()]
             for kind in ("file", "folder")]
    assert found == [[(7, 40, 2.0)]] * 2
