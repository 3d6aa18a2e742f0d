"""Scalar column expressions: field typing and domain rules."""

from registrar.functions.fields import (
    control_trim,
    outside_smallint,
    parse_bool,
    parse_int,
    parse_smallint,
    parse_text,
    parse_timestamp,
    split_fields,
    text_too_long,
)

__all__ = [
    "control_trim",
    "outside_smallint",
    "parse_bool",
    "parse_int",
    "parse_smallint",
    "parse_text",
    "parse_timestamp",
    "split_fields",
    "text_too_long",
]
