"""Integrity checks over whole tables.

Spark does not enforce keys, references, NOT NULL or column limits on files,
so each declared rule becomes a job.  The jobs aggregate before they join:
child rows are first reduced to one row per referenced value (partial
aggregation on each task), so a value held by a third of all rows never
reaches a join or a single task as that many rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import specs as S
from registrar.functions import fields as FX


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _long_array(cols) -> Column:
    return F.array(*[F.col(c).cast("long") for c in cols])


# ---------------------------------------------------------------- NOT NULL

def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per typed table and declared NOT NULL column, the rows holding NULL (only if any).

    One scan per table computes every column's count in a single aggregate.
    """
    frames = []
    for name in S.TYPED_TABLES:
        required = S.BY_TYPED[name].not_null
        if not required or name not in tables:
            continue
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        frames.append(
            counts.unpivot([], list(required), "column_name", "n_null")
            .select(F.lit(name).alias("table_name"), "column_name", "n_null")
        )
    return union_all(frames).where(F.col("n_null") > 0)


# ---------------------------------------------------------------- domains

def domain_rules(name: str) -> list[tuple[str, str, Column]]:
    """Column, rule and condition of each way in which a typed table's values can break their declared types."""
    spec = S.BY_TYPED[name]
    rules = [(c, "too_long", FX.text_too_long(F.col(c), n)) for c, n in spec.limits.items()]
    rules += [(c, "out_of_smallint", FX.outside_smallint(F.col(c))) for c in spec.smallints]
    return rules


def column_domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per typed table, column and rule (``too_long``, ``out_of_smallint``), the violating rows."""
    frames = []
    for name in S.TYPED_TABLES:
        rules = domain_rules(name)
        if not rules or name not in tables:
            continue
        keys = [f"{c}|{rule}" for c, rule, _ in rules]
        counts = tables[name].agg(*[F.count_if(cond).alias(k) for (_, _, cond), k in zip(rules, keys)])
        long = counts.unpivot([], keys, "rule_key", "n_rows")
        frames.append(long.select(
            F.lit(name).alias("table_name"),
            F.split_part("rule_key", F.lit("|"), F.lit(1)).alias("column_name"),
            F.split_part("rule_key", F.lit("|"), F.lit(2)).alias("rule"),
            "n_rows",
        ))
    return union_all(frames).where(F.col("n_rows") > 0)


def room_domain_violations(rooms: DataFrame) -> DataFrame:
    """One row per offending value of a rooms row: ``room_id, column_name, value``."""
    checks = [
        F.when(FX.outside_smallint(F.col(c)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c in ("room_id", "school_id", "floor", "door_number")
    ]
    checks.append(F.when(FX.text_too_long(F.col("type"), 30),
                         F.struct(F.lit("type").alias("column_name"), F.col("type").alias("value"))))
    bad = rooms.select(F.col("room_id").cast("long").alias("room_id"),
                       F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return bad.select("room_id", "v.column_name", "v.value")


# ---------------------------------------------------------------- keys

def primary_key_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, with how many distinct whole rows hold them.

    Rows are first grouped whole (exact repeats collapse into a count), then by
    key; both aggregations combine on each task before shuffling.
    """
    frames = []
    for name in S.TYPED_TABLES:
        spec = S.BY_TYPED[name]
        if not spec.key or name not in tables:
            continue
        df = tables[name]
        whole = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        whole = whole.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key]))
        by_key = whole.groupBy(*spec.key).agg(
            F.sum("_n").alias("n_rows"), F.count("*").alias("n_distinct_rows"))
        frames.append(by_key.where(F.col("n_rows") > 1).select(
            F.lit(name).alias("table_name"), _long_array(spec.key).alias("key_values"),
            "n_rows", "n_distinct_rows"))
    return union_all(frames)


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per typed table: rows, distinct rows (NULLs equal) and the extra copies."""
    frames = []
    for name in S.TYPED_TABLES:
        if name not in tables:
            continue
        df = tables[name]
        whole = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        frames.append(whole.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows",
                 (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_extra")))
    return union_all(frames)


def distinct_keys(df: DataFrame, cols, names=None) -> DataFrame:
    """Distinct non-NULL key tuples as bigint, renamed to ``names``."""
    names = names or cols
    out = df.select(*[F.col(c).cast("long").alias(n) for c, n in zip(cols, names)])
    return out.dropna().distinct()


def key_conflicts(batch: DataFrame, key, target: DataFrame | None) -> DataFrame:
    """Keys of batch rows repeated in the batch or already in the target.

    Returns ``key_values, n_rows, in_target`` for keys with ``n_rows >= 2`` or
    present in the target.
    """
    counts = batch.groupBy(*[F.col(k).cast("long").alias(k) for k in key]).agg(
        F.count("*").alias("n_rows"))
    if target is None:
        flagged = counts.withColumn("in_target", F.lit(False))
    else:
        present = distinct_keys(target, key).withColumn("_hit", F.lit(True))
        flagged = counts.join(present, list(key), "left").withColumn(
            "in_target", F.coalesce(F.col("_hit"), F.lit(False)))
    return flagged.where((F.col("n_rows") > 1) | F.col("in_target")).select(
        _long_array(key).alias("key_values"), "n_rows", "in_target")


# ---------------------------------------------------------------- references

def orphans(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """``n_orphan_rows, n_orphan_values`` of child values with no parent.

    ``parent_keys`` has one column named like ``column``.  The child is reduced
    to one row per value before the anti join.
    """
    values = (child.select(F.col(column).cast("long").alias(column))
              .where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count("*").alias("_n")))
    missing = values.join(parent_keys.select(F.col(parent_keys.columns[0]).cast("long").alias(column)),
                          column, "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_orphan_rows"),
        F.count("*").alias("n_orphan_values"),
    )


REFERENCES = (
    ("rooms", "school_id", "school"),
    ("sessions", "department_id", "departments"),
    ("session_ratings", "session_id", "sessions"),
    ("session_ratings", "user_id", "people"),
    ("session_bookings", "room_id", "rooms"),
    ("session_bookings", "session_id", "sessions"),
    ("grades", "session_id", "sessions"),
    ("grades", "user_id", "people"),
    ("room_signups", "room_id", "rooms"),
    ("room_signups", "user_id", "people"),
    ("teacher_ratings", "teacher_id", "teachers"),
    ("teacher_ratings", "user_id", "people"),
)


def foreign_key_orphans(tables: dict[str, DataFrame], school_ids: DataFrame) -> DataFrame:
    """Orphan rows and values for each of the twelve declared references.

    ``school_ids`` holds the building ids accepted from the batch, the only
    source of buildings.  Each child table is scanned once: its referencing
    values are tagged with the parent they point to and counted per value,
    then one anti join against the union of all parent keys finds the orphans.
    """
    parents = {
        "school": school_ids.select(F.col(school_ids.columns[0]).alias("value")),
        "departments": tables["departments"].select(F.col("department_id").alias("value")),
        "people": tables["people"].select(F.col("user_id").alias("value")),
        "teachers": tables["teachers"].select(F.col("user_id").alias("value")),
        "sessions": tables["sessions"].select(F.col("session_id").alias("value")),
        "rooms": tables["rooms"].select(F.col("room_id").alias("value")),
    }
    keys = union_all([df.select(F.lit(name).alias("parent_table"), F.col("value").cast("long"))
                      for name, df in parents.items()]).dropna().distinct()
    values = []
    for child in dict.fromkeys(c for c, _, _ in REFERENCES):
        refs = [(col, parent) for c, col, parent in REFERENCES if c == child]
        tagged = tables[child].select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"),
                     F.col(col).cast("long").alias("value")) for col, parent in refs])).alias("r"))
        values.append(tagged.select(F.lit(child).alias("child_table"), "r.*"))
    counted = (union_all(values).where(F.col("value").isNotNull())
               .groupBy("child_table", "child_column", "parent_table", "value").agg(F.count("*").alias("_n")))
    missing = counted.join(keys, ["parent_table", "value"], "left_anti")
    per_ref = missing.groupBy("child_table", "child_column").agg(
        F.sum("_n").cast("long").alias("n_orphan_rows"), F.count("*").alias("n_orphan_values"))
    spark = school_ids.sparkSession
    all_refs = spark.createDataFrame(list(REFERENCES), "child_table string, child_column string, parent_table string")
    out = all_refs.join(per_ref, ["child_table", "child_column"], "left")
    zero = F.lit(0).cast("long")
    return out.select("child_table", "child_column", "parent_table",
                      F.coalesce("n_orphan_rows", zero).alias("n_orphan_rows"),
                      F.coalesce("n_orphan_values", zero).alias("n_orphan_values"))


def orphan_signups(signups: DataFrame, people: DataFrame, rooms: DataFrame) -> DataFrame:
    """Sign-up rows whose user or room does not exist: ``missing`` is user, room or both."""
    users = distinct_keys(people, ["user_id"], ["_u"]).withColumn("_user_ok", F.lit(True))
    room_ids = distinct_keys(rooms, ["room_id"], ["_r"]).withColumn("_room_ok", F.lit(True))
    s = signups.select(F.col("user_id").cast("long"), F.col("room_id").cast("long"), "datetime")
    joined = (s.join(users, s.user_id == users._u, "left")
              .join(room_ids, s.room_id == room_ids._r, "left"))
    user_missing = F.col("user_id").isNotNull() & F.col("_user_ok").isNull()
    room_missing = F.col("room_id").isNotNull() & F.col("_room_ok").isNull()
    return joined.where(user_missing | room_missing).select(
        "user_id", "room_id", "datetime",
        F.when(user_missing & room_missing, "both").when(user_missing, "user").otherwise("room")
        .alias("missing"))


def _count_by(df: DataFrame, column: str, name: str) -> DataFrame:
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("long").alias("_k")).agg(F.count("*").alias(name)))


def department_delete_blockers(departments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per department: sessions referencing it; deletable when there are none."""
    ids = distinct_keys(departments, ["department_id"], ["department_id"])
    counts = _count_by(sessions, "department_id", "n_sessions")
    out = ids.join(counts, ids.department_id == counts._k, "left")
    n = F.coalesce(F.col("n_sessions"), F.lit(0)).alias("n_sessions")
    return out.select("department_id", n, (n == 0).alias("deletable"))


def user_delete_blockers(people: DataFrame, grades: DataFrame, session_ratings: DataFrame,
                         teacher_ratings: DataFrame, signups: DataFrame) -> DataFrame:
    """Per user: referencing rows in grades, ratings given and sign-ups; deletable when none."""
    out = distinct_keys(people, ["user_id"], ["user_id"])
    names = []
    for df, name in ((grades, "n_grades"), (session_ratings, "n_session_ratings"),
                     (teacher_ratings, "n_teacher_ratings"), (signups, "n_signups")):
        counts = _count_by(df, "user_id", name)
        out = out.join(counts, out.user_id == counts._k, "left").drop("_k")
        names.append(name)
    cols = [F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names]
    out = out.select("user_id", *cols)
    return out.withColumn("deletable", reduce(lambda a, b: a & b, [F.col(n) == 0 for n in names]))


# ---------------------------------------------------------------- cascade

class MappingRefused(Exception):
    pass


def check_mapping(mapping: DataFrame, parent_keys: DataFrame) -> None:
    """Refuse a key mapping whose old or new keys repeat or whose new keys already exist."""
    repeated = mapping.groupBy("old_key").count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise MappingRefused("an old key maps more than once")
    merged = mapping.distinct().groupBy("new_key").count().where(F.col("count") > 1).limit(1).count()
    if merged:
        raise MappingRefused("two old keys map to one new key")
    existing = parent_keys.select(F.col(parent_keys.columns[0]).cast("long").alias("new_key")).distinct()
    clash = mapping.select(F.col("new_key").cast("long")).join(existing, "new_key", "left_semi")
    if clash.limit(1).count():
        raise MappingRefused("a new key already exists in the parent table")


def remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` found in ``mapping(old_key, new_key)``; others stay."""
    m = mapping.select(F.col("old_key").cast("long").alias("_old"), F.col("new_key").cast("long").alias("_new"))
    joined = df.join(m, F.col(column).cast("long") == F.col("_old"), "left")
    return joined.select(*[
        F.coalesce(F.col("_new"), F.col(c).cast("long")).alias(c) if c == column else F.col(c)
        for c in df.columns
    ])


def changed_rows(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """``n_rows, n_changed`` for remapping ``column``, from per-value counts."""
    values = df.groupBy(F.col(column).cast("long").alias("_v")).agg(F.count("*").alias("_n"))
    hits = values.join(mapping.select(F.col("old_key").cast("long").alias("_v"), F.lit(1).alias("_hit")),
                       "_v", "left")
    return hits.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_changed"),
    )


def cascade_key_update(tables: dict[str, DataFrame], columns: list[tuple[str, str]],
                       mapping: DataFrame, parent: tuple[str, str]):
    """Apply ``mapping(old_key, new_key)`` to a parent key and every column referencing it.

    All columns change at once (one hop: no referencing column is itself
    referenced).  Returns ``(updated_tables, report)`` where the report has
    ``table_name, column_name, n_rows, n_changed``.
    """
    parent_table, parent_column = parent
    check_mapping(mapping, tables[parent_table].select(parent_column))
    updated, reports = {}, []
    for table, column in columns:
        updated[table] = remap_column(tables[table], column, mapping)
        reports.append(changed_rows(tables[table], column, mapping).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n_rows", "n_changed"))
    return updated, union_all(reports)
