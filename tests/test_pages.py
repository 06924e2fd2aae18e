"""Saved-page extraction: invented pages with edge cases, and the whole test
tables against an independent regex reading of the same generated markup."""

from __future__ import annotations

import datetime as dt
import html
import os
import re

from builders import frame
from storelens.plans import price_history
from storelens.sources import pages

T0 = dt.datetime(2026, 6, 30, 8, 0)


def _page(pid, kind, site, page_no, url, body, fetched=T0):
    return {"page_id": pid, "kind": kind, "site": site, "page_no": page_no, "url": url, "fetched_at": fetched,
            "html": body}


# The pages below are made up for the test.
LISTING_1 = (
    "<html><body><div>menu</div><table><tr><th>#</th><th>Product</th><th>Shop price</th><th>Stock</th>"
    "<th>Rating</th></tr><tr><td>1</td><td><a href='/a'> Alpha &amp; Co </a></td><td>$1,234.50</td><td>x</td>"
    "<td>5</td></tr><tr><td>2</td><td>Beta</td><td>Call</td><td>x</td><td>4</td></tr>"
    "<tr><td>3</td><td>Alpha &amp; Co</td><td>$9.00</td><td>x</td><td>4</td></tr>"
    "<tr><td>4<td>Gamma<td>$(5.00)<td>x<td>1</tr></table>"
    "<table><tr><th>Product</th></tr><tr><td>Nested</td></tr></table></body></html>"
)
LISTING_2 = (
    "<table><tr><th>#</th><th>Product</th><th>Shop price</th><th>Stock</th><th>Rating</th></tr>"
    "<tr><td>1</td><td>Beta</td><td>$20</td><td></td><td></td></tr>"
    "<tr><td>2</td><td>Delta</td><td>$30</td><td></td><td></td></tr></table>"
)
LISTING_END = "<table><tr><th>Product</th><th>Note</th></tr><tr><td>-</td><td>end</td></tr></table>"
LISTING_AFTER_END = (
    "<table><tr><th>#</th><th>Product</th><th>Shop price</th><th>Stock</th><th>Rating</th></tr>"
    "<tr><td>1</td><td>Epsilon</td><td>$1</td><td></td><td></td></tr></table>"
)
PRODUCT = (
    "<main><div class='main-body x'><div class='mb-2'>Name A</div><h1> Name A </h1>"
    "<span class='price-with-cents'>$478.79</span><p><span class='text-nowrap'>Product No: 12</span>"
    "<span class='text-nowrap'>SKU: AB-12, x\n</span></p><div class='shipping-indent mt-3'><span>In stock</span>"
    "<span>ignored</span></div></div><div class='main-body'><div class='mb-2'>Related</div></div><br></main>"
)
PRODUCT_NO_PRICE = "<div class='main-body'><h1>Only name</h1></div>"
CAMPAIGN = (
    "<div class='h1 big'>Sale item</div><span class='price-with-cents'>$73.00</span>"
    "<span class='text-nowrap'>Product No: 90</span><span class='text-nowrap'>SKU: FIN, 000000090</span>"
)
SHEET = (
    "<table><tr><td>Transfer exclusions</td><td></td></tr><tr><td>Reason</td><td>Code</td></tr>"
    "<tr><td>keep</td><td> GOR-1 </td></tr><tr><td>keep</td><td>GOR-1</td></tr><tr><td>x</td><td></td></tr>"
    "<tr><td>only one cell</td></tr></table>"
)


def _web_pages(spark):
    return frame(spark, "web_pages", [
        _page(1, "shop_listing", "Lensway", 1, "u1", LISTING_1),
        _page(2, "shop_listing", "Lensway", 2, "u2", LISTING_2),
        _page(3, "shop_listing", "Lensway", 999999, "u3", LISTING_END),
        _page(4, "shop_listing", "Lensway", 1000000, "u4", LISTING_AFTER_END),
        _page(5, "shop_listing", "Camzone", 1, "u5", LISTING_2),
        _page(6, "product", "rival", 0, "p1", PRODUCT_NO_PRICE, fetched=T0 - dt.timedelta(days=1)),
        _page(7, "product", "rival", 0, "p1", PRODUCT),
        _page(8, "product", "rival", 0, "p2", PRODUCT_NO_PRICE),
        _page(9, "campaign", "rival", 1, "c1", CAMPAIGN),
        _page(10, "exclusion_sheet", "sheet", 1, "s1", SHEET),
        _page(11, "product", "rival", 0, "p3", "<html><body>gone</body></html>"),
    ])


def test_shop_listing_rows_keep_repeats_and_positions(spark):
    rows = pages.shop_listing_rows(_web_pages(spark)).where("page_id = 1").orderBy("row_no").collect()
    assert [(r.row_no, r.n_columns, r.product, r.shop_price) for r in rows] == [
        (1, 5, "Alpha & Co", "$1,234.50"), (2, 5, "Beta", "Call"), (3, 5, "Alpha & Co", "$9.00"),
        (4, 5, "Gamma", "$(5.00)"),
    ]


def test_product_page_fields_latest_fetch_and_errors(spark):
    got = {r.url: r for r in pages.product_page_fields(_web_pages(spark)).collect()}
    assert set(got) == {"p1", "p2", "p3", "c1"}
    p1 = got["p1"]
    assert (p1.name, p1.price, p1.product_no, p1.sku, p1.stock_message, p1.error) == (
        "Name A", 478.79, "12", "AB-12, x", "In stock", None)
    assert got["p2"].error == "missing price" and got["p2"].name == "Only name"
    assert got["p3"].error == "missing name and price"
    c1 = got["c1"]
    assert (c1.kind, c1.name, c1.price, c1.sku, c1.error) == ("campaign", "Sale item", 73.0, "FIN, 000000090", None)
    errors = {r.url for r in pages.page_extraction_errors(_web_pages(spark)).collect()}
    assert errors == {"p2", "p3"}


def test_product_page_blocks(spark):
    got = sorted((r.url, r.block_no, r.name, r.price) for r in pages.product_page_blocks(_web_pages(spark)).collect())
    assert got == [("p1", 1, "Name A", 478.79), ("p1", 2, "Related", None), ("p2", 1, None, None)]


def test_exclusion_codes_use_second_row_header(spark):
    assert [r.code for r in pages.exclusion_codes(_web_pages(spark)).collect()] == ["GOR-1"]


def _cells(row_html):
    return [html.unescape(re.sub(r"<[^>]*>", "", c)).strip() for c in re.findall(r"<t[dh][^>]*>(.*?)</t[dh]>", row_html, re.S)]


def test_shop_listing_rows_match_regex_reading_of_whole_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    df = spark.read.parquet(f"{root}/web_pages.parquet")
    expected = []
    for p in df.where("kind = 'shop_listing'").collect():
        table = re.search(r"<table[^>]*>(.*?)</table>", p.html, re.S)
        rows = re.findall(r"<tr[^>]*>(.*?)</tr>", table.group(1), re.S)
        header = _cells(rows[0])
        for i, r in enumerate(rows[1:], start=1):
            cells = _cells(r)
            def pick(h, cells=cells, header=header):
                return cells[header.index(h)] if h in header and header.index(h) < len(cells) else None
            expected.append((p.page_id, i, len(header), pick("Product"), pick("Shop price")))
    got = [(r.page_id, r.row_no, r.n_columns, r.product, r.shop_price) for r in pages.shop_listing_rows(df).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_product_fields_match_regex_reading_of_whole_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    df = spark.read.parquet(f"{root}/web_pages.parquet")
    got = {r.url: r for r in pages.product_page_fields(df).collect()}
    for p in df.where("kind = 'product'").collect():
        price = re.search(r"<span class='price-with-cents'>(.*?)</span>", p.html)
        assert (got[p.url].price_text is None) == (price is None)
        if price:
            assert got[p.url].price_text == html.unescape(price.group(1)).strip()


def test_old_versions_of_a_page_are_not_parsed(spark, scratch_dir):
    versions = frame(spark, "web_pages", [
        _page(10 * u + v + (1 << 40) * (u % 2), "product", "rival", 0, f"u{u}", PRODUCT, T0 + dt.timedelta(days=v)) for u in range(20) for v in range(10)])

    def noted(batches):
        for pdf in batches:
            for page_id in pdf["page_id"]:
                open(os.path.join(scratch_dir, str(page_id)), "a").close()
            yield pdf[["page_id", "url"]]

    found = pages._parse_latest(versions, ("product",), noted, "page_id long, url string").collect()
    newest = {10 * u + 9 + (1 << 40) * (u % 2) for u in range(20)}
    assert {r.page_id for r in found} == newest == {int(name) for name in os.listdir(scratch_dir)}


def test_price_history_counts_periods_and_grows(spark, scratch_dir):
    def day(number, rows):
        return frame(spark, "web_pages", [
            _page(100 * number + i, "product", site, 0, url, f"<div class='main-body'><span class='price-with-cents'>{text}</span></div>",
                  T0 + dt.timedelta(days=number)) for i, (site, url, text) in enumerate(rows)])

    def held(df):
        return sorted((r.site, r.url, r.period_no, r.price, r.first_seen.day, r.last_seen.day, r.versions, r.previous_price,
                       None if r.change is None else round(r.change, 6)) for r in df.collect())

    rival = day(1, [("a", "x", "$100"), ("a", "x", "$100"), ("a", "y", "$0")]).union(day(2, [("a", "x", "Call"), ("a", "y", "$5")]))
    other = day(1, [("b", "x", "$7")])
    first = [("a", "x", 1, 100.0, 1, 1, 2, None, None), ("a", "y", 1, 0.0, 1, 1, 1, None, None), ("a", "y", 2, 5.0, 2, 2, 1, 0.0, None),
             ("b", "x", 1, 7.0, 1, 1, 1, None, None)]
    for _ in range(2):
        assert held(price_history.rival_price_history([rival, other], scratch_dir)) == first
    later = price_history.rival_price_history([day(3, [("a", "x", "$100"), ("b", "x", "$7")]).union(day(4, [("a", "x", "$80")]))], scratch_dir)
    assert held(later) == sorted([
        ("a", "x", 1, 100.0, 1, 3, 3, None, None), ("a", "x", 2, 80.0, 4, 4, 1, 100.0, -0.2), *first[1:3], ("b", "x", 1, 7.0, 1, 3, 2, None, None)])


def test_pages_are_parsed_a_few_at_a_time(spark):
    """However many pages a task reads at once, the parser gets about a megabyte; nulls stay nulls."""
    rows = spark.range(0, 300, 1, 1).selectExpr(
        "id as page_id", "if(id % 7 = 0, null, repeat('x', 20000)) as html", "if(id % 2 = 0, null, cast(id as int)) as page_no")

    def sizes(frames):
        for frame in frames:
            yield frame[["page_id", "page_no"]].assign(together=len(frame))

    found = pages._parse_pages(rows, sizes, "page_id long, page_no int, together int").collect()
    assert [(r.page_id, r.page_no) for r in found] == [(i, None if i % 2 == 0 else i) for i in range(300)]
    assert max(r.together for r in found) <= 65
