"""Small input tables built inside tests: every column of the declared
schema, unset columns null.  All rows the tests build with these helpers
(products, orders, pages, lookups) are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelens.sources import schemas

API_PRODUCTS = schemas.API_PRODUCTS
API_STOCK = schemas.API_STOCK
API_BOMS = schemas.API_BOMS
WEB_PAGES = schemas.WEB_PAGES

SCHEMAS = {
    "product_export": schemas.PRODUCT_EXPORT,
    "sales_lines": schemas.SALES_LINES,
    "purchase_lines": schemas.PURCHASE_LINES,
    "order_list": schemas.ORDER_LIST,
    "api_sales_orders": schemas.API_SALES_ORDERS,
    "api_purchase_orders": schemas.API_PURCHASE_ORDERS,
    "supplier_feed_rows": schemas.SUPPLIER_FEED_ROWS,
    "ref_lookups": schemas.REF_LOOKUPS,
    "api_products": API_PRODUCTS,
    "api_stock": API_STOCK,
    "api_boms": API_BOMS,
    "web_pages": WEB_PAGES,
    "second_rival_pages": WEB_PAGES,
    "second_rival_watch": schemas.SECOND_RIVAL_WATCH,
}


def _row(schema: T.StructType, values: dict):
    unknown = set(values) - set(schema.names)
    if unknown:
        raise KeyError(f"unknown columns {unknown}")
    out = []
    for f in schema.fields:
        v = values.get(f.name)
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType) and v is not None:
            v = [_row(f.dataType.elementType, e) for e in v]
        elif isinstance(f.dataType, T.StructType) and isinstance(v, dict):
            v = _row(f.dataType, v)
        out.append(v)
    return tuple(out)


def frame(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[dataset]
    return spark.createDataFrame([_row(schema, r) for r in rows], schema)


def lookups(spark: SparkSession, rows: list[tuple[str, str, str | None]]) -> DataFrame:
    return frame(spark, "ref_lookups", [{"lookup": a, "key": b, "value": c} for a, b, c in rows])
