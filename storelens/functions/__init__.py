"""Column functions: take and return ``Column`` objects, evaluated JVM-side."""

from storelens.functions.columns import (
    MICROS_PER_DAY,
    BRAND_KEY_CHARS,
    BRAND_NAME_CHARS,
    MONEY_CHARS,
    PO_KEY_CHARS,
    SKU_KEY_CHARS,
    WEB_SKU_KEY_CHARS,
    as_of_date,
    shift_date,
    row_min,
    parse_timestamp,
    ceil_units,
    calendar_days,
    as_of_literal,
    clean_key,
    days_before,
    excludes_words,
    margin_on,
    not_equal_keep_null,
    parse_money,
    parse_number,
    parse_paid_percent,
    parse_plus_quantity,
    price_label,
    round_even,
    strip_markup,
    whole_days,
)

__all__ = [
    "MICROS_PER_DAY",
    "BRAND_KEY_CHARS",
    "BRAND_NAME_CHARS",
    "MONEY_CHARS",
    "PO_KEY_CHARS",
    "SKU_KEY_CHARS",
    "WEB_SKU_KEY_CHARS",
    "as_of_date",
    "shift_date",
    "row_min",
    "parse_timestamp",
    "ceil_units",
    "calendar_days",
    "as_of_literal",
    "clean_key",
    "days_before",
    "excludes_words",
    "margin_on",
    "not_equal_keep_null",
    "parse_money",
    "parse_number",
    "parse_paid_percent",
    "parse_plus_quantity",
    "price_label",
    "round_even",
    "strip_markup",
    "whole_days",
]
