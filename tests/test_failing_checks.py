"""Checks that must fail the job do so even if no column is read. The rows are made up."""

from __future__ import annotations

import pytest

from storelens.plans.suppliers import brand_stock_report
from storelens.sources.lookups import stock_turn_by_brand


def test_conflicting_stock_turns_fail_a_count(spark):
    sheet = spark.createDataFrame([("stock_turn", "Acme", "2"), ("stock_turn", "acme", "3")], "lookup string, key string, value string")
    with pytest.raises(Exception, match="conflicting stock turn"):
        stock_turn_by_brand(sheet).count()


def test_a_sku_of_two_products_fails_a_count(spark):
    sheet = spark.createDataFrame([("brand_template", "S1", "Camera")], "lookup string, key string, value string")
    products = spark.createDataFrame([("gortrilo", "S1", 1.0, 2.0)] * 2, "brand string, supplier_code string, incoming_stock double, soh double")
    with pytest.raises(Exception, match="several catalog rows"):
        brand_stock_report(sheet, products).count()
