"""Fields extracted from saved web pages.

Pages are parsed where they lie: ``mapInArrow`` hands each Spark task a
batch of pages, and the parser reads a few of them at a time and returns plain
text fields.  Prices and other typed values are then derived with built-in
Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from storelens.functions import parse_money
from storelens.operators.bits import bit_of, bit_table, is_set
from storelens.operators.relational import latest_per_key
from storelens.session import checkpoint_root, ship_package
from storelens.sources import html_tree

LISTING_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("n_columns", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("shop_price", T.StringType()),
])

FIELDS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("product_no", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("stock_message", T.StringType()),
    T.StructField("error", T.StringType()),
])

BLOCKS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("block_no", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_text", T.StringType()),
])

SHEET_SCHEMA = T.StructType([T.StructField("code", T.StringType())])

_PARSED_BYTES = 1 << 20  # of HTML that is parsed before the rows found are passed on


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The pages in frames of about ``_PARSED_BYTES`` of HTML, a larger page with at most that much before it."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("html")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _PARSED_BYTES)) + 1
        for first, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(first, end - first).to_pandas()


def _parse_pages(pages: DataFrame, parse: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                 schema: T.StructType | str) -> DataFrame:
    """What ``parse`` reads from the pages, which have a column ``html``.

    A task holds the rows of a few pages, however many pages an Arrow batch has.
    """
    found = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = to_arrow_schema(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in parse(_few_pages(batches)):
            yield pa.RecordBatch.from_pandas(rows, columns, preserve_index=False)

    return pages.mapInArrow(run, found)


def _first_table(doc: html_tree.Element):
    return doc.find("table")


def _listing_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, site, page_no, html in zip(pdf["page_id"], pdf["site"], pdf["page_no"], pdf["html"]):
            table = _first_table(html_tree.parse(html))
            if table is None:
                continue
            rows = table.rows()
            header = [html_tree.cell_text(c) for c in rows[0]] if rows else []
            n = len(header)
            # Row 0 records the page itself, so a header-only page still tells
            # how many columns its table has.
            out.append((page_id, site, page_no, 0, n, None, None))
            col_product = header.index("Product") if "Product" in header else None
            col_price = header.index("Shop price") if "Shop price" in header else None
            for i, cells in enumerate(rows[1:], start=1):
                def cell(k):
                    return html_tree.cell_text(cells[k]) if k is not None and k < len(cells) else None
                out.append((page_id, site, page_no, i, n, cell(col_product), cell(col_price)))
        yield pd.DataFrame(out, columns=[f.name for f in LISTING_SCHEMA.fields])


def parse_shop_listings(web_pages: DataFrame) -> DataFrame:
    """First-table rows of shop listing pages, plus one row 0 per page."""
    ship_package(web_pages.sparkSession)
    pages = web_pages.where(F.col("kind") == "shop_listing").select("page_id", "site", "page_no", "html")
    return _parse_pages(pages, _listing_rows, LISTING_SCHEMA)


def shop_listing_rows(web_pages: DataFrame) -> DataFrame:
    """Rows after the header of each listing page's first table, as raw text."""
    return parse_shop_listings(web_pages).where(F.col("row_no") >= 1)


def _parse_latest(web_pages: DataFrame, kinds: tuple[str, ...], parse, schema: T.StructType,
                  only: str | None = None, urls: DataFrame | None = None) -> DataFrame:
    """What ``parse`` reads from the latest saved page of each url, over all ``kinds``.

    Pages are parsed where they are read, and only if they are of kind ``only`` and
    among ``urls``, where given. The latest page of a url is picked on narrow columns
    first, and a bit table of fixed size keeps the parser off older ones, so each url
    costs one parse and no HTML is shuffled.
    """
    ship_package(web_pages.sparkSession)
    checkpoint_root(web_pages.sparkSession)
    pages = web_pages.where(F.col("kind").isin(*kinds))
    newest = latest_per_key(pages.select("url", "fetched_at", "page_id"), "url", ["fetched_at", "page_id"]).select("page_id")
    wanted = pages.where(F.col("kind") == only) if only else pages
    if urls is not None:
        wanted = wanted.join(urls.select("url").distinct(), "url", "left_semi")
    newest = newest.checkpoint()
    table = web_pages.sparkSession.sparkContext.broadcast(bit_table(newest, "page_id"))

    def parse_newest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from parse(pdf[is_set(table.value, pdf["_bit"].to_numpy())] for pdf in batches)

    bit = F.coalesce(bit_of(F.col("page_id")), F.lit(0)).alias("_bit")
    parsed = _parse_pages(wanted.select("page_id", "url", "kind", "html", bit), parse_newest, schema)
    return parsed.join(newest, "page_id", "left_semi")


def _strip_label(text: str | None, label: str) -> str | None:
    if text is None:
        return None
    text = text.strip()
    if text.startswith(label):
        text = text[len(label):]
    return text.strip()


def _page_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, url, kind, html in zip(pdf["page_id"], pdf["url"], pdf["kind"], pdf["html"]):
            doc = html_tree.parse(html)
            name_el = doc.find("div", ("h1",)) if kind == "campaign" else doc.find("h1")
            price_el = doc.find("span", ("price-with-cents",))
            nowrap = doc.find_all("span", ("text-nowrap",))
            shipping = doc.find("div", ("mt-3", "shipping-indent"))
            stock_el = shipping.find("span") if shipping is not None else None
            missing = [what for what, el in (("name", name_el), ("price", price_el)) if el is None]
            out.append((
                page_id, url, kind,
                html_tree.cell_text(name_el),
                html_tree.cell_text(price_el),
                _strip_label(html_tree.cell_text(nowrap[0]) if nowrap else None, "Product No:"),
                _strip_label(html_tree.cell_text(nowrap[1]) if len(nowrap) > 1 else None, "SKU:"),
                html_tree.cell_text(stock_el),
                ("missing " + " and ".join(missing)) if missing else None,
            ))
        yield pd.DataFrame(out, columns=[f.name for f in FIELDS_SCHEMA.fields])


def product_page_fields(web_pages: DataFrame, only: str | None = None) -> DataFrame:
    """Name, price, product number, SKU and stock message of each product page.

    ``error`` names the required parts (name, price) a page lacks, so the
    page can be fetched again.  ``only`` leaves out pages of the other kind.
    """
    fields = _parse_latest(web_pages, ("product", "campaign"), _page_fields, FIELDS_SCHEMA, only)
    return fields.select(
        "url", "kind", "name", "price_text", parse_money("price_text").alias("price"),
        "product_no", "sku", "stock_message", "error",
    )


def page_extraction_errors(web_pages: DataFrame) -> DataFrame:
    """Pages that could not be read fully, with the reason."""
    return product_page_fields(web_pages).where(F.col("error").isNotNull()).select("url", "kind", "error")


def _page_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            doc = html_tree.parse(html)
            for i, block in enumerate(doc.find_all("div", ("main-body",)), start=1):
                out.append((
                    page_id, url, i,
                    html_tree.cell_text(block.find(None, ("mb-2",))),
                    html_tree.cell_text(block.find(None, ("price-with-cents",))),
                ))
        yield pd.DataFrame(out, columns=[f.name for f in BLOCKS_SCHEMA.fields])


def product_page_blocks(web_pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Each ``div.main-body`` block of the product pages (of ``urls`` only, if given), with name and price."""
    blocks = _parse_latest(web_pages, ("product",), _page_blocks, BLOCKS_SCHEMA, urls=urls)
    return blocks.select("url", "block_no", "name", parse_money("price_text").alias("price"))


def saved_prices(pages: DataFrame) -> DataFrame:
    """The price of every saved version of every product page: that of its first block.  Versions without one are left out."""
    ship_package(pages.sparkSession)
    products = pages.where(F.col("kind") == "product")
    blocks = _parse_pages(products.select("page_id", "url", "html"), _page_blocks, BLOCKS_SCHEMA).where(F.col("block_no") == 1)
    prices = blocks.select("page_id", parse_money("price_text").alias("price")).where(F.col("price").isNotNull())
    return products.select("site", "url", "fetched_at", "page_id").join(prices, "page_id")


def _sheet_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for html in pdf["html"]:
            table = _first_table(html_tree.parse(html))
            rows = table.rows() if table is not None else []
            if len(rows) < 2:
                continue
            header = [html_tree.cell_text(c) for c in rows[1]]
            if "Code" not in header:
                continue
            k = header.index("Code")
            for cells in rows[2:]:
                if k < len(cells):
                    out.append((html_tree.cell_text(cells[k]),))
        yield pd.DataFrame(out, columns=["code"])


def exclusion_codes(web_pages: DataFrame) -> DataFrame:
    """Codes that must stay at the main store, from the saved exclusion sheet.

    The sheet has a title row, so its header is the table's second row.
    """
    ship_package(web_pages.sparkSession)
    pages = web_pages.where(F.col("kind") == "exclusion_sheet").select("html")
    codes = _parse_pages(pages, _sheet_codes, SHEET_SCHEMA)
    return codes.where(F.col("code").isNotNull() & (F.col("code") != "")).distinct()
