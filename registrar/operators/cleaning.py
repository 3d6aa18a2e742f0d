"""Repairs of the operational tables: merging people, and splitting tables into consistent rows and others."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registrar import specs as S
from registrar.operators.graph import connected_components
from registrar.operators.integrity import domain_rules, remap_column, union_all
from registrar.operators.summaries import normalized_email
from registrar.runtime import materialize, run_folder

# ---------------------------------------------------------------- people

#: Every column that names a person, apart from people.user_id itself.
PERSON_COLUMNS = (
    ("staff", "user_id"), ("teachers", "user_id"), ("departments", "user_id"), ("grades", "user_id"),
    ("session_ratings", "user_id"), ("room_signups", "user_id"), ("teacher_ratings", "user_id"),
    ("teacher_ratings", "teacher_id"),
)


@dataclass
class MergedPeople:
    """``tables`` are the eight updated tables; the other two are described at `merge_duplicate_people`."""

    tables: dict[str, DataFrame]
    replaced: DataFrame
    repeated_keys: DataFrame


def same_people(people: DataFrame) -> DataFrame:
    """``old_key, new_key`` for each user id whose person also has a smaller one.

    Ids are one person if they share an email, without outer white space and in lower case, or are linked through others.
    """
    emails = people.select(F.col("user_id").cast("long").alias("a"), normalized_email(F.col("email")).alias("email"))
    emails = emails.where("a IS NOT NULL AND email != ''").distinct()
    # Each id is linked with the smallest of its email, so a common address costs one link per id.
    firsts = emails.groupBy("email").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    linked = connected_components(emails.join(firsts, "email").select("a", "b"))
    return linked.where("node != component").select(F.col("node").alias("old_key"), F.col("component").alias("new_key"))


def _keys_repeated_by(mapping: DataFrame, table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Keys of a table that repeat once `columns` are mapped, though none of their rows repeated a key before."""
    key = S.BY_TYPED[name].key
    before = table.groupBy(*[F.col(c).cast("long").alias(c) for c in key]).agg(F.count("*").alias("n")).dropna()
    after = reduce(lambda df, c: remap_column(df, c, mapping), columns, before)
    found = after.groupBy(*key).agg(F.sum("n").alias("n_rows"), F.max("n").alias("most")).where("n_rows > 1 AND most = 1")
    return found.select(F.lit(name).alias("table_name"), F.array(*key).alias("key_values"), "n_rows")


def merge_duplicate_people(tables: dict[str, DataFrame]) -> MergedPeople:
    """Give every person one id, the smallest, in people and in every column that names a person.

    ``replaced`` has a row per id that goes: ``user_id, kept_user_id``, its rows removed from people (``n_people_rows``) and
    the values replaced elsewhere (``n_references``).  ``repeated_keys`` lists declared keys that only the merge repeats,
    such as two grades of one student in one session: ``table_name, key_values, n_rows``.
    """
    people = tables["people"]
    folder = run_folder(people.sparkSession, "people")
    mapping = materialize(same_people(people), folder, "mapping")
    gone = mapping.select("old_key")
    # NULL ids stay: an anti join keeps what equals nothing.
    updated = {"people": people.join(gone, people.user_id == gone.old_key, "left_anti")}
    columns: dict[str, list[str]] = {}
    for table, column in PERSON_COLUMNS:
        updated[table] = remap_column(updated.get(table, tables[table]), column, mapping)
        columns.setdefault(table, []).append(column)

    uses = [tables[table].groupBy(F.col(column).cast("long").alias("old_key")).agg(F.count("*").alias("n_references"))
            for table, column in PERSON_COLUMNS]
    uses = union_all(uses).groupBy("old_key").agg(F.sum("n_references").alias("n_references"))
    own = people.groupBy(F.col("user_id").cast("long").alias("old_key")).agg(F.count("*").alias("n_people_rows"))
    replaced = mapping.join(own, "old_key").join(uses, "old_key", "left").select(
        F.col("old_key").alias("user_id"), F.col("new_key").alias("kept_user_id"), "n_people_rows",
        F.coalesce("n_references", F.lit(0)).cast("long").alias("n_references"))
    repeated = union_all([_keys_repeated_by(mapping, tables[name], name, [c for c in used if c in S.BY_TYPED[name].key])
                          for name, used in columns.items() if set(used) & set(S.BY_TYPED[name].key)])
    return MergedPeople(updated, replaced, repeated)


# ---------------------------------------------------------------- clean tables

KEPT, REPEATED, INVALID, CONFLICTING, ORPHANED = "kept", "repeated", "invalid", "conflicting", "orphaned"


def _classified(rows: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows of a table with their ``class``.

    Rows are shuffled once to meet those of their key, equal ones among them, and once per parent too large to broadcast.
    """
    spec = S.BY_TYPED[name]
    columns = rows.columns
    broken = [F.col(c).isNull() for c in spec.not_null] + [condition for _, _, condition in domain_rules(name)]
    found = rows.withColumn("_invalid", reduce(lambda a, b: a | b, broken, F.lit(False)))
    lost = F.when(F.col("_invalid"), INVALID)
    if spec.key:
        # Invalid rows only have to meet their copies, so many without a key do not end in one task.
        place = [*spec.key, "_apart"]
        found = found.withColumn("_apart", F.when(F.col("_invalid"), F.xxhash64(*columns))).repartition(*place)
        equal = Window.partitionBy(*place, *[c for c in columns if c not in spec.key]).orderBy(F.lit(0))
        found = found.withColumn("_copy", F.row_number().over(equal))
        sharing = F.count_if(~F.col("_invalid") & (F.col("_copy") == 1)).over(Window.partitionBy(*place))
        found = found.withColumn("_sharing", sharing)
        lost = F.when(F.col("_copy") > 1, REPEATED).when(F.col("_invalid"), INVALID).when(F.col("_sharing") > 1, CONFLICTING)
    found, orphan = found.select(*columns, lost.alias("_lost")), F.lit(False)
    for i, reference in enumerate(spec.references):
        keys = parents[reference.parent].select(F.col(reference.parent_column).cast("long").alias("_parent"),
                                                F.lit(True).alias(f"_found{i}")).distinct()
        found = found.join(keys, F.col(reference.column).cast("long") == F.col("_parent"), "left").drop("_parent")
        orphan = orphan | (F.col(reference.column).isNotNull() & F.col(f"_found{i}").isNull())
    return found.select(*columns, F.coalesce("_lost", F.when(orphan, ORPHANED).otherwise(KEPT)).alias("class"))


def clean_tables(tables: dict[str, DataFrame], school_ids: DataFrame, out: str) -> DataFrame:
    """Write each table's rows under ``out/<table>/class=<class>`` and return the number of rows per table and class.

    The ``kept`` rows of all tables obey every declared rule together.  The others are, in this order, ``repeated`` (further
    copies of an equal row; a table without a key has none), ``invalid`` (a required value is missing or a value breaks its
    column's type), ``conflicting`` (another valid row has the key; all such rows) or ``orphaned`` (a reference finds no
    kept row).  Parents come first, so rows lose their parent's place with it.  `school_ids` lists the known buildings.
    """
    parents, counts = {"school": school_ids}, []
    for spec in S.OPERATIONAL:
        name = spec.typed_table
        if name is None:
            continue
        rows = _classified(tables[name], name, parents)
        path = f"{out.rstrip('/')}/{name}"
        rows.write.partitionBy("class").parquet(path)
        written = rows.sparkSession.read.schema(rows.schema).parquet(path)
        parents[spec.name] = written.where(F.col("class") == KEPT)
        sums = [F.count_if(F.col("class") == c).alias(f"n_{c}") for c in (REPEATED, INVALID, CONFLICTING, ORPHANED, KEPT)]
        counts.append(written.agg(F.count("*").alias("n_rows"), *sums).select(F.lit(name).alias("table_name"), "*"))
    return union_all(counts)
