"""Column helpers against plain-Python statements of the same rules, on
generated values; and reports that do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storelens import jobs
from storelens.functions import (
    PO_KEY_CHARS, as_of_literal, clean_key, excludes_words, parse_money, parse_plus_quantity, round_even, whole_days,
)
from storelens.policy import DEFAULT_POLICY

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.sampled_from(list("aB9 -()/$\r\n\t,+.xyzZ")), max_size=12)


def py_clean(s, chars):
    if s is None:
        return None
    out = "".join(ch for ch in s if ch not in chars).lower()
    return out or None


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_clean_key(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.k for r in df.select(clean_key("s", PO_KEY_CHARS).alias("k")).collect()]
    assert got == [py_clean(v, PO_KEY_CHARS) for v in values]


def py_number(s):
    if s is None or not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", s):
        return None
    return float(s)


MONEY = st.one_of(
    st.none(), TEXT,
    st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False).map(lambda d: f"${d:,}"),
    st.sampled_from(["Call", "$ 1,234.50", "(12.00)", "10+", "-3", "n/a", "", "NaN", "Infinity", "1e3"]),
)


@SETTINGS
@given(st.lists(MONEY, min_size=1, max_size=30))
def test_parse_money_and_quantity(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(parse_money("s").alias("m"), parse_plus_quantity("s").alias("q")).collect()
    for v, r in zip(values, rows):
        money = None if v is None else py_number("".join(ch for ch in v if ch not in "$, \r()/"))
        qty = None if v is None else py_number(re.sub(r"\+$", "", v))
        assert r.m == money and r.q == qty


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_round_even_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(round_even("x", 2).alias("r2"), round_even("x", 0).alias("r0")).collect()
    for v, r in zip(values, rows):
        assert r.r0 == round(v)
        assert r.r2 == round(v * 100) / 100


@SETTINGS
@given(st.lists(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)), min_size=1, max_size=30))
def test_whole_days_floor(spark, values):
    as_of = dt.datetime(2026, 7, 1)
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = [r.d for r in df.select(whole_days("t", as_of_literal(as_of)).alias("d")).collect()]
    assert got == [math.floor((as_of - v).total_seconds() / 86400) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("DemoRntalMISCShipg xy")), max_size=14)),
                min_size=1, max_size=30))
def test_name_word_exclusion(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.k for r in df.select(excludes_words("s", DEFAULT_POLICY.excluded_name_words).alias("k")).collect()]
    assert got == [v is None or not any(w in v for w in DEFAULT_POLICY.excluded_name_words) for v in values]


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    names = ["sales_velocity", "reorder_report", "uncovered_backorders", "kit_special_pricing", "shop_price_list"]
    before = {n: sorted((tuple(r) for r in getattr(jobs, n)(spark, root).collect()), key=str) for n in names}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        after = {n: sorted((tuple(r) for r in getattr(jobs, n)(spark, root).collect()), key=str) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert after == before
