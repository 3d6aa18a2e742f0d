"""Turning raw CSV lines into typed operational rows.

Input is a table of lines ``(file, line_no, value)``, either read from text
files by :func:`registrar.sources.lines.scan_csv_lines` or already stored as a
table.  Every step here is a narrow projection or filter: no shuffle happens
until rows are grouped for counts.

* A byte-order mark at the start of line 1 of a file is removed.
* Empty lines and lines exactly equal to the file's header are dropped,
  wherever they occur; a header in other letter case is data.
* Other lines split on every comma; a line with too few fields is rejected as
  ``too_few_fields``, otherwise the first bad column in file order names the
  rejection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import sinks
from registrar import specs as S
from registrar.functions import fields as FX

REJECT_COLUMNS = ("file", "line_no", "value", "reason")


class LoadRejected(Exception):
    """Raised in fail mode when any line is rejected; carries counts, never raw lines."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = counts
        detail = ", ".join(f"{reason}: {n}" for reason, n in sorted(counts.items()))
        super().__init__(f"{table}: rejected lines by reason ({detail}); nothing was written")


def file_kind(file: Column) -> Column:
    """The file name after the last ``/``, which selects the loader."""
    return F.substring_index(file, "/", -1)


def without_bom(line_no: Column, value: Column) -> Column:
    return F.when(
        (line_no == 1) & value.startswith(FX.BYTE_ORDER_MARK), value.substr(F.lit(2), F.length(value))
    ).otherwise(value)


def dropped(spec: S.TableSpec, clean: Column) -> Column:
    return (clean == F.lit("")) | (clean == F.lit(spec.header))


def _parser(column: S.Column):
    if column.kind in (S.INT,):
        return FX.parse_int
    if column.kind == S.SMALLINT:
        return FX.parse_smallint
    if column.kind == S.BOOL:
        return FX.parse_bool
    if column.kind == S.TIMESTAMP:
        return FX.parse_timestamp
    return lambda f: FX.parse_text(f, column.limit)


def parse_columns(spec: S.TableSpec, fields: Column) -> tuple[Column, dict[str, Column]]:
    """Reason for rejection (NULL when accepted) and the typed target columns.

    ``fields`` is the line already split (see :func:`classify`), so the split
    runs once per line however many rules read it.
    """
    reason = F.when(F.size(fields) < len(spec.columns), F.lit("too_few_fields"))
    typed: dict[str, Column] = {}
    for i, column in enumerate(spec.columns):
        value, ok = _parser(column)(F.get(fields, i))
        reason = reason.when(~ok, F.lit(column.name))
        typed[column.name] = value.cast(S.SPARK_TYPES[column.kind])
    return reason, typed


def classify(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``clean`` (the line without a leading byte-order mark) and ``fields``."""
    with_clean = lines.select(
        "file", "line_no", "value",
        file_kind(F.col("file")).alias("kind"),
        without_bom(F.col("line_no"), F.col("value")).alias("clean"),
    )
    return with_clean.withColumn("fields", FX.split_fields(F.col("clean")))


def filter_header_blank(lines: DataFrame, header: str) -> DataFrame:
    """Drop empty lines and lines equal to ``header`` (line 1 compared without a byte-order mark)."""
    clean = without_bom(F.col("line_no"), F.col("value"))
    return lines.where((clean != F.lit("")) & (clean != F.lit(header)))


def project_to_target(rows: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Target columns in target order and type, matched by name."""
    return rows.select(*[F.col(c.name).cast(S.SPARK_TYPES[c.kind]).alias(c.name) for c in spec.target_columns])


@dataclass
class ParsedTable:
    """All non-dropped lines of one table: ``reason`` is NULL for accepted rows."""

    spec: S.TableSpec
    parsed: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Accepted rows: ``file, line_no`` and the target columns in target order."""
        return self.parsed.where(F.col("reason").isNull()).select(
            "file", "line_no", *self.spec.target_order
        )

    @property
    def rejects(self) -> DataFrame:
        return self.parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_table(lines: DataFrame, spec: S.TableSpec, classified: bool = False) -> ParsedTable:
    """Parse the lines of files named ``spec.file_name`` into typed rows."""
    c = lines if classified else classify(lines.where(F.col("file").endswith("/" + spec.file_name)))
    if classified:
        c = c.where(F.col("kind") == spec.file_name)
    clean = F.col("clean")
    reason, typed = parse_columns(spec, F.col("fields"))
    parsed = c.where(~dropped(spec, clean)).select(
        "file", "line_no", "value",
        reason.alias("reason"),
        *[typed[name].alias(name) for name in spec.target_order],
    )
    return ParsedTable(spec, parsed)


def parse_typed_records(lines: DataFrame, spec: S.TableSpec, on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of one table's lines; see :func:`load_table`."""
    table = load_table(lines, spec, on_error)
    return table.rows, table.rejects


def load_table(lines: DataFrame, spec: S.TableSpec, on_error: str = "quarantine") -> ParsedTable:
    """Parse one table's lines; with ``on_error="fail"`` any rejected line raises.

    The check runs an explicit action on the rejects, so column pruning cannot
    skip it, and it reports counts per reason without the raw lines, which may
    hold passwords.
    """
    table = parse_table(lines, spec)
    if on_error == "fail":
        counts = {r["reason"]: r["n"] for r in table.rejects.groupBy("reason").agg(F.count("*").alias("n")).collect()}
        if counts:
            raise LoadRejected(spec.name, counts)
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    return table


def _by_kind(specs, per_spec, otherwise: Column) -> Column:
    kind = F.col("kind")
    expr = None
    for spec in specs:
        cond = kind == F.lit(spec.file_name)
        expr = F.when(cond, per_spec(spec)) if expr is None else expr.when(cond, per_spec(spec))
    return expr.otherwise(otherwise)


# File kinds whose rules are compiled together into one generated method.  All
# twelve in one ``CASE`` exceed the JVM's 64 KB method limit and Spark falls
# back to interpreting the plan, so the kinds are split into a few branches.
KINDS_PER_BRANCH = 6


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Every line with ``kind``, ``is_header``, ``is_empty``, ``is_blank`` and ``reason``.

    The per-kind rules are chosen with a ``CASE`` on the file name.  ``reason``
    is NULL for accepted and dropped lines; lines of an unknown file name are
    rejected as ``unknown_file`` unless empty.
    """
    c = classify(lines)
    clean = F.col("clean")
    is_empty = clean == F.lit("")
    specs = S.OPERATIONAL
    groups = [specs[i:i + KINDS_PER_BRANCH] for i in range(0, len(specs), KINDS_PER_BRANCH)]
    known = [s.file_name for s in specs]
    branches = []
    for n, group in enumerate(groups):
        names = [s.file_name for s in group]
        part = c.where(F.col("kind").isin(names))
        is_header = _by_kind(group, lambda s: clean == F.lit(s.header), F.lit(False))
        reason = _by_kind(group, lambda s: parse_columns(s, F.col("fields"))[0], F.lit(None))
        if n == 0:
            part = c.where(F.col("kind").isin(names) | ~F.col("kind").isin(known))
            reason = F.when(~F.col("kind").isin(known), F.lit("unknown_file")).otherwise(reason)
        branches.append(part.select(
            "file", "line_no", "value", "kind",
            is_header.alias("is_header"),
            is_empty.alias("is_empty"),
            clean.rlike(r"\A\s+\z").alias("is_blank"),
            F.when(~(is_header | is_empty), reason).alias("reason"),
        ))
    out = branches[0]
    for b in branches[1:]:
        out = out.unionAll(b)
    return out


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every rejected line of the batch with its reason: ``file, line_no, value, reason``."""
    return line_outcomes(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def scan_line_profile(lines: DataFrame) -> DataFrame:
    """Per file: how many lines are headers, empty, blank, data, rejected and accepted.

    One aggregation keyed by file; partial aggregation before the shuffle keeps
    a file holding most of the batch from landing whole on one task.
    """
    counts = line_outcomes(lines).groupBy("file").agg(
        F.count("*").alias("n_lines"),
        F.count_if("is_header").alias("n_header"),
        F.count_if("is_empty").alias("n_empty"),
        F.count_if("is_blank").alias("n_blank"),
        F.count("reason").alias("n_rejected"),
    )
    return counts.select(
        "file", "n_lines", "n_header", "n_empty", "n_blank",
        (F.col("n_lines") - F.col("n_header") - F.col("n_empty")).alias("n_data"),
        "n_rejected",
        (F.col("n_lines") - F.col("n_header") - F.col("n_empty") - F.col("n_rejected")).alias("n_accepted"),
    )


def load_into(lines: DataFrame, spec: S.TableSpec, append, quarantine: str | None = None,
              on_error: str = "fail") -> dict[str, int]:
    """Load one table's lines into an existing target: parse, check, quarantine, append.

    ``append`` receives the accepted rows in target order and type, for
    example ``lambda rows: sinks.append_jdbc(rows, url, '"Employee"', props)``.
    In fail mode nothing is written when any line is rejected; in quarantine
    mode the rejects go to ``quarantine`` and the accepted rows are appended.
    The parsed lines are cached for the two writes and released afterwards.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    table = parse_table(lines, spec)
    table.parsed.persist()
    try:
        counts = {r["reason"]: r["n"] for r in table.rejects.groupBy("reason").agg(F.count("*").alias("n")).collect()}
        if on_error == "fail" and counts:
            raise LoadRejected(spec.name, counts)
        if counts and quarantine is not None:
            sinks.write_quarantine(table.rejects, quarantine)
        rows = project_to_target(table.rows, spec)
        append(rows)
        return {"n_loaded": table.rows.count(), "n_rejected": sum(counts.values())}
    finally:
        table.parsed.unpersist()


def reject_reason_summary(lines: DataFrame) -> DataFrame:
    """Per file kind and rejection reason: rejected lines and the files they occur in."""
    return (quarantine_bad_lines(lines).withColumn("kind", file_kind(F.col("file")))
            .groupBy("kind", "reason")
            .agg(F.count("*").alias("n_lines"), F.count_distinct("file").alias("n_files")))


def accepted_keys(lines: DataFrame) -> DataFrame:
    """``table_name, key_values`` (bigint array, key order) of every accepted line of a keyed table.

    All file kinds are handled in the same few branches as
    :func:`line_outcomes`, so the batch is scanned once per branch rather than
    once per table.
    """
    c = classify(lines)
    clean = F.col("clean")
    keyed = [s for s in S.OPERATIONAL if s.key]
    groups = [keyed[i:i + KINDS_PER_BRANCH] for i in range(0, len(keyed), KINDS_PER_BRANCH)]
    branches = []
    for group in groups:
        part = c.where(F.col("kind").isin([s.file_name for s in group]))

        def key_of(spec):
            reason, typed = parse_columns(spec, F.col("fields"))
            ok = reason.isNull() & ~dropped(spec, clean)
            return F.when(ok, F.array(*[typed[k].cast("long") for k in spec.key]))

        name = _by_kind(group, lambda s: F.lit(s.name), F.lit(None))
        branches.append(part.select(name.alias("table_name"),
                                    _by_kind(group, key_of, F.lit(None)).alias("key_values")))
    out = branches[0]
    for b in branches[1:]:
        out = out.unionAll(b)
    return out.where(F.col("key_values").isNotNull())
