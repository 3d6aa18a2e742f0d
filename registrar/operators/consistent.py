"""Loading a whole raw batch so that every declared key and reference holds.

The job runs in the load tiers of the operational schema (parents first):

1. The batch is classified once and written to the run folder partitioned by
   file kind, so each table reads only its own lines.
2. For each table, lines are parsed as its loader does; an accepted row is
   then rejected when its key repeats among accepted rows of the batch
   (``duplicate_key``), when its key already exists in the target
   (``key_exists``), or when a referenced value is found neither among the
   parent's surviving batch rows nor among existing parent keys
   (``missing_<column>``).  Rejection propagates to children.
3. Each table's outcome (every read line with its reason, NULL when loaded)
   is written to the run folder and committed in a commit log.  A parent also
   writes its key set (surviving batch keys plus existing keys) once, and
   every child joins against that; the written tables also cut the lineage.

A run that stops part way is restarted with the same run folder: committed
tables are skipped, an uncommitted table is redone, and its rows replace any
half-written output, so the result equals one uninterrupted run.

Key checks aggregate first (one row per key) and join that back; a key held
by many rows reaches the join as one row on the aggregated side, and adaptive
execution splits the skewed side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar import sinks
from registrar import specs as S
from registrar.operators import ingest

OUTCOME_COLUMNS = ("file", "line_no", "value", "reason")


def _k(name: str) -> str:
    return f"__k_{name}"


def _taken_keys(keys: DataFrame, existing: DataFrame, cols) -> DataFrame:
    """The rows of ``keys`` (distinct keys of a batch) that ``existing`` holds in its columns ``cols``.

    A batch is small next to its target, so its keys are the hashed side: the
    target's rows only pass by them, neither sorted nor made distinct.
    """
    names = keys.columns
    held = existing.select(*[F.col(c).cast("long").alias(n) for c, n in zip(cols, names)]).dropna()
    return held.join(keys.hint("shuffle_hash"), names, "left_semi").distinct()


PARENTS = {r.parent for s in S.OPERATIONAL for r in s.references}


def parent_key_set(survivors: DataFrame, spec: S.TableSpec, existing: dict[str, DataFrame]) -> DataFrame:
    """Distinct keys a child may reference: surviving batch rows plus existing target rows (column ``k``)."""
    (column,) = spec.key
    keys = survivors.select(F.col(column).cast("long").alias("k"))
    if spec.typed_table and spec.typed_table in existing:
        keys = keys.unionByName(existing[spec.typed_table].select(F.col(column).cast("long").alias("k")))
    return keys.dropna().distinct()


def check_table(parsed: DataFrame, spec: S.TableSpec, existing: dict[str, DataFrame],
                parent_keys: dict[str, DataFrame]) -> DataFrame:
    """Add the final ``reason`` to one table's parsed lines (NULL when the row is loaded).

    ``parent_keys`` maps each referenced table to its key set (column ``k``),
    as built by :func:`parent_key_set`.
    """
    join_cols = list(dict.fromkeys(list(spec.key) + [r.column for r in spec.references]))
    checked = parsed.select("*", *[F.col(c).cast("long").alias(_k(c)) for c in join_cols])
    reasons: list[Column] = [F.col("reason")]
    if spec.key:
        keys = [_k(c) for c in spec.key]
        ok = checked.where(F.col("reason").isNull())
        counts = ok.groupBy(*keys).agg(F.count("*").alias("__n_batch"))
        if spec.typed_table and spec.typed_table in existing:
            # A repeated key is rejected as such, whether or not the target holds it.
            single = counts.where(F.col("__n_batch") == 1).select(*keys)
            taken = _taken_keys(single, existing[spec.typed_table], spec.key)
            counts = counts.join(taken.withColumn("__in_target", F.lit(True)), keys, "left")
        else:
            counts = counts.withColumn("__in_target", F.lit(None).cast("boolean"))
        checked = checked.join(counts, keys, "left")
        reasons.append(F.when(F.col("__n_batch") > 1, F.lit("duplicate_key")))
        reasons.append(F.when(F.col("__in_target"), F.lit("key_exists")))
    order = {name: i for i, name in enumerate(spec.target_order)}
    for ref in sorted(spec.references, key=lambda r: order[r.column]):
        flag = f"__has_{ref.column}"
        keys = parent_keys[ref.parent].select(F.col("k").alias(_k(ref.column)), F.lit(True).alias(flag))
        checked = checked.join(keys, _k(ref.column), "left")
        reasons.append(F.when(F.col(flag).isNull(), F.lit(f"missing_{ref.column}")))
    return checked.select("file", "line_no", "value", F.coalesce(*reasons).alias("reason"),
                          *spec.target_order)


class ConsistentLoad:
    """One consistent load of a raw batch, restartable from its run folder.

    ``existing`` maps typed table names (``people``, ``sessions``, ...) to the
    rows already in the targets; their keys count as present parents and as
    conflicting keys.  ``run_folder`` is on storage every executor can reach.
    """

    def __init__(self, spark: SparkSession, lines: DataFrame | None, existing: dict[str, DataFrame],
                 run_folder: str, staged_path: str | None = None, reuse: dict[str, str] | None = None):
        """``staged_path`` names lines already classified by kind elsewhere (then
        ``lines`` is not read); ``reuse`` maps table names to outcome folders of
        an earlier load whose inputs have not changed, which are used as they are.
        """
        self.spark = spark
        self.lines = lines
        self.existing = existing
        self.folder = run_folder.rstrip("/")
        self.log = f"{self.folder}/_commits"
        self.staged_path = staged_path or f"{self.folder}/staged"
        self.stage_here = staged_path is None
        self.reuse = dict(reuse or {})

    def _outcome_path(self, spec: S.TableSpec) -> str:
        return self.reuse.get(spec.name, f"{self.folder}/outcomes/{spec.name}")

    def _keys_path(self, spec: S.TableSpec) -> str:
        return self._outcome_path(spec) + "__keys"

    def parent_keys(self, spec: S.TableSpec) -> DataFrame:
        return self.spark.read.parquet(self._keys_path(spec))

    def outcome_paths(self) -> dict[str, str]:
        return {s.name: self._outcome_path(s) for s in S.OPERATIONAL}

    def _done(self) -> set[str]:
        return sinks.committed(self.spark, self.log, "load") | set(self.reuse)

    def stage(self) -> None:
        if not self.stage_here or "staged" in self._done():
            return
        (ingest.classify(self.lines)
         .write.mode("overwrite").partitionBy("kind").parquet(f"{self.folder}/staged"))
        sinks.commit(self.spark, self.log, "load", "staged")

    def staged(self, spec: S.TableSpec) -> DataFrame:
        df = self.spark.read.parquet(self.staged_path).where(F.col("kind") == spec.file_name)
        # Spark repeats the split for every rule that reads a field, so it is stored unless the lines were staged elsewhere.
        return df if "fields" in df.columns else df.withColumn("fields", ingest.FX.split_fields(F.col("clean")))

    def outcome(self, spec: S.TableSpec) -> DataFrame:
        return self.spark.read.parquet(self._outcome_path(spec))

    def survivors(self, spec: S.TableSpec) -> DataFrame:
        return self.outcome(spec).where(F.col("reason").isNull()).select(
            "file", "line_no", *spec.target_order)

    def _load_one(self, spec: S.TableSpec, targets: str | None, batch_id: str) -> None:
        parsed = ingest.parse_table(self.staged(spec), spec, classified=True).parsed
        keys = {r.parent: self.parent_keys(S.BY_NAME[r.parent]) for r in spec.references}
        checked = check_table(parsed, spec, self.existing, keys)
        checked.write.mode("overwrite").parquet(self._outcome_path(spec))
        if spec.name in PARENTS:
            # Written once here, read by every child: a large parent such as
            # users is not rescanned for each table that references it.
            parent_key_set(self.survivors(spec), spec, self.existing).write.mode("overwrite") \
                .parquet(self._keys_path(spec))
        if targets is not None:
            (self.survivors(spec).drop("file", "line_no").withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{targets.rstrip('/')}/{spec.name}"))

    def run(self, targets: str | None = None, batch_id: str | None = None, stop_after: int | None = None,
            parallel: bool = True) -> None:
        """Load every table not yet committed; optionally append survivors to ``targets``.

        Tables of one tier depend only on earlier tiers, so they are loaded as
        concurrent Spark jobs; each is committed as soon as it is written, so a
        restart repeats only unfinished tables.  ``targets`` is a folder of Parquet tables, one per
        operational table, partitioned by ``batch_id``: a redone table replaces
        only its own batch's partition.  ``batch_id`` is required with
        ``targets``, as two batches under one id would replace each other.  ``stop_after`` ends the run after that
        many tables have been written in this call, as an interrupted run
        would.
        """
        if targets is not None and not batch_id:
            raise ValueError("a load into targets needs a batch_id of its own")
        self.stage()
        done = self._done()
        budget = stop_after
        for tier in S.LOAD_TIERS:
            todo = [s for s in tier if s.name not in done]
            if budget is not None:
                todo, stopped = todo[:budget], len(todo) > budget
                budget -= len(todo)
            else:
                stopped = False
            if parallel and len(todo) > 1:
                with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                    running = {pool.submit(self._load_one, s, targets, batch_id): s.name for s in todo}
                    for future in as_completed(running):
                        future.result()
                        sinks.commit(self.spark, self.log, "load", running[future])
            else:
                for spec in todo:
                    self._load_one(spec, targets, batch_id)
                    sinks.commit(self.spark, self.log, "load", spec.name)
            if stopped:
                return

    def outcomes(self) -> DataFrame:
        """Every read line of the twelve tables: ``table_name, file, line_no, value, reason``."""
        frames = [self.outcome(s).select(F.lit(s.name).alias("table_name"), *OUTCOME_COLUMNS)
                  for s in S.OPERATIONAL]
        return reduce(DataFrame.unionByName, frames)

    def report(self) -> DataFrame:
        """Per table: lines read (after dropping empty and header lines), loaded and rejected."""
        frames = []
        for s in S.OPERATIONAL:
            frames.append(self.outcome(s).agg(
                F.count("*").alias("n_read"), F.count_if(F.col("reason").isNull()).alias("n_loaded"))
                .select(F.lit(s.name).alias("table_name"), "n_read", "n_loaded",
                        (F.col("n_read") - F.col("n_loaded")).alias("n_rejected")))
        return reduce(DataFrame.unionByName, frames)

    def rejects(self) -> DataFrame:
        """Rejected lines with the first rule each breaks: ``file, line_no, table_name, reason``."""
        return (self.outcomes().where(F.col("reason").isNotNull())
                .select("file", "line_no", "table_name", "reason"))


def loss_causes(load: ConsistentLoad) -> DataFrame:
    """What became of each table's lines in a finished load, by cause.

    ``table_name, n_read`` and, adding up to it, ``n_unparsed`` (the line itself is bad), ``n_repeated`` and ``n_existing``
    (its key is taken), ``n_orphaned`` (a referenced row is neither in the batch nor in a table), ``n_cascaded`` (every
    referenced row exists, but one was rejected in this batch) and ``n_loaded``.  Mending the rejected parents and loading
    again can only save the cascaded lines.
    """
    reason, frames = F.col("reason"), []
    missing = reason.startswith("missing_")
    late = reason.isin("duplicate_key", "key_exists") | missing
    cause = (F.when(reason.isNull(), "n_loaded").when(reason == "duplicate_key", "n_repeated")
             .when(reason == "key_exists", "n_existing").when(missing, "n_cascaded").otherwise("n_unparsed"))
    for spec in S.OPERATIONAL:
        lines, unknown = load.outcome(spec), F.lit(False)
        for i, ref in enumerate(spec.references):
            parent = S.BY_NAME[ref.parent]
            parsed = load.outcome(parent).where(reason.isNull() | late).select(F.col(ref.parent_column).cast("long").alias("k"))
            known = load.parent_keys(parent).unionByName(parsed).distinct().select(F.col("k").alias(f"__k{i}"))
            lines = lines.join(known, F.col(ref.column).cast("long") == F.col(f"__k{i}"), "left")
            unknown = unknown | F.col(f"__k{i}").isNull()
        frames.append(lines.select(F.when(missing & unknown, "n_orphaned").otherwise(cause).alias("cause")))
    names = ["n_unparsed", "n_repeated", "n_existing", "n_orphaned", "n_cascaded", "n_loaded"]
    counts = [frame.agg(F.count("*").alias("n_read"), *[F.count_if(F.col("cause") == n).alias(n) for n in names])
              .select(F.lit(spec.name).alias("table_name"), "*") for spec, frame in zip(S.OPERATIONAL, frames)]
    return reduce(DataFrame.unionByName, counts)


def target_counts(spark: SparkSession, targets: str, batch_id: str) -> DataFrame:
    """Rows each target table holds from one batch: ``table_name, n_loaded``."""
    frames = []
    for s in S.OPERATIONAL:
        path = f"{targets.rstrip('/')}/{s.name}"
        if sinks.parquet_exists(spark, path):
            n = spark.read.parquet(path).where(F.col("batch_id") == batch_id).agg(F.count("*").alias("n_loaded"))
        else:
            n = spark.createDataFrame([(0,)], "n_loaded bigint")
        frames.append(n.select(F.lit(s.name).alias("table_name"), F.col("n_loaded").cast("long")))
    return reduce(DataFrame.unionByName, frames)


def upsert_users(people: DataFrame, batch_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge accepted ``users.csv`` rows into ``people``.

    After removing exact repeats, a user id carried by one distinct batch row
    replaces every people row of that id (or is inserted); a user id carried by
    several different rows is skipped.  Returns ``(merged, skipped)`` where
    ``skipped`` lists ``user_id, n_rows`` of conflicting ids.
    """
    cols = [c for c in S.USERS.target_order]
    distinct = batch_users.select(*cols).distinct()
    per_id = distinct.groupBy("user_id").agg(F.count("*").alias("n_rows"))
    applied_ids = per_id.where(F.col("n_rows") == 1).select(F.col("user_id").cast("long").alias("user_id"))
    skipped = per_id.where(F.col("n_rows") > 1).select(F.col("user_id").cast("long").alias("user_id"), "n_rows")
    typed = [F.col(c).cast("long").alias(c) if c in ("user_id", "department_id") else F.col(c) for c in cols]
    applied = distinct.select(*typed).join(applied_ids, "user_id", "left_semi")
    kept = people.select(*typed).join(applied_ids, "user_id", "left_anti")
    return kept.unionByName(applied), skipped
