"""Sales reports and lake checks against DuckDB reference SQL, on clean and odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from stratalake.plans import sales_reports as S
from stratalake.plans.retail import sales_from_raw
from tests.conftest import data_dir


def test_quartiles_approx_rank_bound(spark):
    folder = data_dir("odd")
    sales = sales_from_raw(spark, folder)
    got = {r.product_name: r for r in S.sales_price_quartiles_approx_from_raw(spark, folder).collect()}
    prices = {}
    for r in sales.select("product_name", "price").collect():
        prices.setdefault(r.product_name, []).append(r.price)
    for product, values in prices.items():
        values.sort()
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = getattr(got[product], col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_samples_laws(spark):
    folder = data_dir("sf0.01")
    sales = sales_from_raw(spark, folder)
    n = sales.count()
    a = S.sales_sample_fraction_from_raw(spark, folder)
    b = S.sales_sample_fraction_from_raw(spark, folder)
    ca = a.count()
    assert abs(ca - 0.1 * n) <= 5 * math.sqrt(0.09 * n)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.exceptAll(sales).count() == 0
    strat = S.sales_stratified_sample_from_raw(spark, folder)
    assert set(r[0] for r in strat.select("product_name").distinct().collect()) <= {"TV", "Phone"}
    for product, f in (("TV", 0.5), ("Phone", 0.1)):
        m = sales.where(F.col("product_name") == product).count()
        k = strat.where(F.col("product_name") == product).count()
        assert abs(k - f * m) <= 5 * math.sqrt(f * (1 - f) * m)
