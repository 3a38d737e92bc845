"""Column-expression helpers; everything here stays inside the JVM."""

from folioscope.functions.exprs import (
    clean_text,
    parse_decimal,
    parse_iso_date,
    ratio,
    ratio_pct,
    region,
    signed_amount_label,
    first_non_null,
    session_label,
)

__all__ = [
    "clean_text",
    "parse_decimal",
    "parse_iso_date",
    "ratio",
    "ratio_pct",
    "region",
    "signed_amount_label",
    "first_non_null",
    "session_label",
]
