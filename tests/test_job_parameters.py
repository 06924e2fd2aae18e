"""Parameters of the jobs change their results, and jobs go on in folders that they are given again."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from storelens import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", [jobs.kit_promo_check, jobs.kit_regular_pricing, jobs.kit_special_pricing])
def test_skipped_kits_are_left_out(spark, data_dir, job):
    folder = os.path.join(data_dir, "sf0.01")
    every = job(spark, folder).collect()
    skipped = every[0]["kit_code"]
    assert _rows(job(spark, folder, skip_kits=[skipped])) == sorted((tuple(r) for r in every if r["kit_code"] != skipped), key=str)


def test_own_shop_is_no_rival(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    prices = {(r.site, r["product"]): r.price for r in jobs.shop_price_list(spark, folder).collect()}
    names = {r.code: r.price_spy_name for r in jobs._t(spark, folder).product_export.select("code", "price_spy_name").collect()}
    least = {}
    for own in ("Pixelmart", "Lensway"):
        rows = jobs.market_position_report(spark, folder, own_shop=own).collect()
        for r in rows:
            rivals = [prices.get((shop, names[r.code])) for shop in ("Pixelmart", "Lensway", "Shutterbox", "Focal Depot", "Camzone") if shop != own]
            assert r.own_price == prices.get((own, names[r.code])) and [r.rival_1, r.rival_2, r.rival_3, r.rival_4] == rivals
        least[own] = {r.code: r.min_rival for r in rows}
        position = jobs.overstock_market_position(spark, folder, own_shop=own).collect()
        assert position and all(r.min_rival == least[own].get(r.code) for r in position)
        for r in position:
            under = [(-tier, name) for name, tier in (("t1", r.t1), ("t2", r.t2), ("t3", r.t3)) if None not in (tier, r.min_rival) and tier < r.min_rival]
            assert r.best_tier == (min(under)[1] if under else None)
    assert least["Pixelmart"] != least["Lensway"]


def test_snapshots_of_several_days_stay(spark, folder, scratch_dir):
    for day in (dt.date(2026, 6, 30), dt.date(2026, 7, 1)):
        assert {r.snapshot_date for r in jobs.ingest_product_export(spark, folder, scratch_dir, day).select("snapshot_date").distinct().collect()} == {day}
    assert spark.read.parquet(f"{scratch_dir}/catalog").select("snapshot_date").distinct().count() == 2


def test_orders_and_streams_go_on_in_their_folder(spark, folder, scratch_dir):
    first = _rows(jobs.open_orders_upsert(spark, folder, f"{scratch_dir}/orders"))
    assert _rows(jobs.open_orders_upsert(spark, folder, f"{scratch_dir}/orders")) == first
    batch = _rows(jobs.sales_velocity(spark, folder))
    for _ in range(2):  # the second run finds no new file and counts nothing again
        assert _rows(jobs.sales_velocity_stream(spark, folder, folder=f"{scratch_dir}/velocity")) == batch
