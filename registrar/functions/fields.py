"""Column expressions that type raw CSV fields.

The raw files have no quoting: a line is split on every comma, trailing empty
fields vanish, extra fields are ignored.  Each helper returns a pair
``(value, ok)`` of Spark columns: ``ok`` is false when the field breaks its
rule, and ``value`` is then meaningless.  All of them are built-in
expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, nothing else (no spaces, no decimals).
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Wall-clock time: 4-digit year, 1-2 digit parts, optional fraction.
TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?\z"
)
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
BYTE_ORDER_MARK = "\ufeff"


def split_fields(line: Column) -> Column:
    """Split on every comma and drop trailing empty fields."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def control_trim(text: Column) -> Column:
    """Trim leading and trailing characters up to U+0020, as a JVM ``trim`` does."""
    return F.regexp_replace(text, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def parse_int(field: Column) -> tuple[Column, Column]:
    value = F.when(field.rlike(INT_PATTERN), field.try_cast("int"))
    return value, value.isNotNull()


def parse_smallint(field: Column) -> tuple[Column, Column]:
    wide, ok = parse_int(field)
    ok = ok & wide.between(SMALLINT_MIN, SMALLINT_MAX)
    return F.when(ok, wide.cast("smallint")), ok


def parse_bool(field: Column) -> tuple[Column, Column]:
    """True exactly for ``true`` in any letter case; everything else is false."""
    return F.coalesce(F.lower(field) == F.lit("true"), F.lit(False)), F.lit(True)


def parse_timestamp(field: Column) -> tuple[Column, Column]:
    """A trimmed ``y-M-d H:m:s[.f]`` that names a real calendar time.

    Impossible dates such as February 30 or hour 25 are rejected; a fraction
    longer than microseconds is cut.
    """
    trimmed = control_trim(field)
    value = F.when(trimmed.rlike(TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))
    return value, value.isNotNull()


def parse_text(field: Column, limit: int | None) -> tuple[Column, Column]:
    """Text is kept as is; over its limit it fails unless only trailing spaces exceed."""
    if limit is None:
        return field, F.lit(True)
    ok = F.length(F.rtrim(field)) <= limit
    value = F.when(F.length(field) > limit, F.substring(field, 1, limit)).otherwise(field)
    return value, ok


def text_too_long(text: Column, limit: int) -> Column:
    """Length in code points, ignoring trailing spaces, exceeds ``limit``. NULL never does."""
    return F.coalesce(F.length(F.rtrim(text)) > limit, F.lit(False))


def outside_smallint(number: Column) -> Column:
    return F.coalesce(~number.between(SMALLINT_MIN, SMALLINT_MAX), F.lit(False))
