"""Scalar column helpers used across the reports.

All of them compile to built-in Spark expressions, so they stay inside
whole-stage code generation.  ANSI mode is assumed: parsing uses ``try_``
functions and division uses ``try_divide`` so bad text or a zero divisor
gives ``NULL`` instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Characters removed from keys before matching.  Each preset is one cleaning
# rule of the business:
#   purchase-order references: CR, LF, tab, space and -()/$
PO_KEY_CHARS = "\r\n\t -()/$"
#   brand keys of the stock-turn sheet: byte-order mark, CR, space and -()/$
BRAND_KEY_CHARS = "\ufeff\r -()/$"
#   supplier SKUs: CR, LF, space and -()/
SKU_KEY_CHARS = "\r\n -()/"
#   SKUs typed on rival web pages, which may also hold commas
WEB_SKU_KEY_CHARS = "\r\n ,-()/"
#   brand names matched against a distributor's brand: LF, CR, space, -()/
BRAND_NAME_CHARS = "\n\r -()/"
#   money text: $, comma, space, CR, brackets and slash
MONEY_CHARS = "$, \r()/"

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from ISO text.

    Text casts to ``timestamp_ntz`` without any time zone; a Python datetime
    literal would pass through the session's zone and could shift.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_literal(as_of: dt.datetime | str) -> Column:
    """The report time as a ``timestamp_ntz`` literal."""
    return ntz_literal(to_datetime(as_of))


def as_of_date(as_of: dt.datetime | str) -> Column:
    return F.lit(to_datetime(as_of).date())


def to_datetime(as_of: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def days_before(as_of: dt.datetime | str, days: int) -> Column:
    """``as_of`` minus a whole number of days, as a literal.

    Age filters are written as bounds on the raw timestamp so they reach the
    Parquet scan: ``whole_days(ts, as_of) <= n`` is ``ts > days_before(n + 1)``.
    """
    return ntz_literal(to_datetime(as_of) - dt.timedelta(days=days))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole days from ``start`` to ``end``, floored (−12 h gives −1)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def round_even(c: Column | str, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals, as ``rint(x * 10^n) / 10^n``."""
    c = _col(c)
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clean_key(c: Column | str, chars: str) -> Column:
    """Remove ``chars``, lower-case, and turn an empty result into ``NULL``.

    Null and empty keys therefore never match in a join.
    """
    cleaned = F.lower(F.translate(_col(c), chars, ""))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def parse_number(c: Column | str) -> Column:
    """Text read as a double; ``NULL`` when it is not a plain number."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER_PATTERN), c.try_cast("double"))


def parse_money(c: Column | str) -> Column:
    """Price text such as ``$1,234.50`` as a double; ``NULL`` for ``Call``."""
    return parse_number(F.translate(_col(c), MONEY_CHARS, ""))


def parse_plus_quantity(c: Column | str) -> Column:
    """Stock text such as ``10+`` as 10; the sign is kept, ``n/a`` is ``NULL``."""
    return parse_number(F.regexp_replace(_col(c), r"\+$", ""))


def parse_paid_percent(c: Column | str) -> Column:
    """The ``n`` of the first ``PAID: n%`` in marked-up text; 0 when absent."""
    found = F.regexp_extract(_col(c), r"PAID:\s*([0-9]+(?:\.[0-9]+)?)%", 1)
    return F.coalesce(parse_number(found), F.lit(0.0))


def strip_markup(c: Column | str) -> Column:
    """Remove tags, slashes and tabs from marked-up text; trim and lower-case."""
    no_tags = F.regexp_replace(_col(c), r"<[^>]*>", "")
    return F.lower(F.trim(F.translate(no_tags, "/\t", "")))


def excludes_words(c: Column | str, words: Iterable[str]) -> Column:
    """True when the text contains none of ``words`` (case-sensitive).

    A ``NULL`` text is kept, as the reports keep products without a name.
    """
    pattern = "|".join(re.escape(w) for w in words)
    return F.coalesce(~_col(c).rlike(pattern), F.lit(True))


def not_equal_keep_null(c: Column | str, value) -> Column:
    """``c != value`` where a ``NULL`` ``c`` counts as different (kept)."""
    return ~_col(c).eqNullSafe(F.lit(value))


def margin_on(cost: Column, price: Column, tax_rate: float) -> Column:
    """``1 - cost * tax / price``; ``NULL`` when the price is 0 or ``NULL``."""
    return F.lit(1.0) - F.try_divide(cost * F.lit(tax_rate), F.when(price != 0, price))


def price_label(gap: Column) -> Column:
    """``Too High`` above a rival, ``Too Low`` below, empty when equal."""
    return (
        F.when(gap > 0, F.lit("Too High"))
        .when(gap < 0, F.lit("Too Low"))
        .when(gap == 0, F.lit(""))
    )


def parse_timestamp(c: Column | str, formats: Iterable[str]) -> Column:
    """Text as a ``timestamp_ntz`` in the first format that reads it, else ``NULL``."""
    parsed = [F.try_to_timestamp(_col(c), F.lit(f)).cast("timestamp_ntz") for f in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def shift_date(c: Column | str, days: int | Column, fmt: str | None = None) -> Column:
    """The date of ``c`` plus a constant or per-row number of days, optionally as text."""
    shifted = F.date_add(F.to_date(_col(c)), days if isinstance(days, Column) else F.lit(days))
    return F.date_format(shifted, fmt) if fmt else shifted


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("int")


def row_min(*cols: Column | str) -> Column:
    """Smallest non-null value across columns; ``NULL`` when all are null."""
    return F.least(*[_col(c) for c in cols])


def ceil_units(c: Column | str) -> Column:
    """Whole units needed to cover a quantity."""
    return F.ceil(_col(c)).cast("bigint")
