"""Rental store, text and food reports against DuckDB reference SQL."""

from __future__ import annotations

import math

import pytest

from stratalake.plans import foods as FD
from stratalake.plans import rentals as R
from stratalake.plans import text_reports as T
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "films_per_category": (R.films_per_category_from_raw, R.FILMS_PER_CATEGORY_SQL),
    "top_actors": (R.top_actors_by_rentals_from_raw, R.TOP_ACTORS_BY_RENTALS_SQL),
    "top_category": (R.top_category_by_revenue_from_raw, R.TOP_CATEGORY_BY_REVENUE_SQL),
    "not_stocked": (R.films_not_stocked_from_raw, R.FILMS_NOT_STOCKED_SQL),
    "actors_in_category": (R.top_actors_in_category_from_raw, R.TOP_ACTORS_IN_CATEGORY_SQL),
    "orphan_payments": (R.payment_orphan_rentals_from_raw, R.PAYMENT_ORPHAN_RENTALS_SQL),
    "url_parts": (T.page_url_parts_from_raw, T.PAGE_URL_PARTS_SQL),
    "line_stats": (T.document_line_stats_from_raw, T.DOCUMENT_LINE_STATS_SQL),
    "word_split": (T.word_count_split_from_raw, T.WORD_COUNT_SPLIT_SQL),
    "word_letters": (T.word_count_letters_from_raw, T.WORD_COUNT_LETTERS_SQL),
    "corpus_lines": (T.document_corpus_line_stats_from_raw, T.DOCUMENT_CORPUS_LINE_STATS_SQL),
    "food_rows": (FD.food_rows_from_raw, FD.FOOD_NUTRIENT_ROWS_SQL),
    "nutrient_mean": (FD.nutrient_mean_by_unit_from_raw, FD.NUTRIENT_MEAN_BY_UNIT_SQL),
    "foods_per_nutrient": (FD.foods_per_nutrient_from_raw, FD.FOODS_PER_NUTRIENT_SQL),
    "nutrient_total": (FD.nutrient_total_by_category_from_raw, FD.NUTRIENT_TOTAL_BY_CATEGORY_SQL),
    "rows_per_year": (FD.nutrient_rows_per_year_from_raw, FD.NUTRIENT_ROWS_PER_YEAR_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, duck_views, scale, name):
    fn, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(fn(spark, folder), duck_views(folder), sql)


def test_nutrient_median_rank_bound(spark):
    folder = data_dir("odd")
    rows = FD.food_rows_from_raw(spark, folder)
    values = {}
    for r in rows.select("nutrientName", "nutrientUnit", "nutrientValue").collect():
        values.setdefault((r[0], r[1]), [])
        if r[2] is not None:
            values[(r[0], r[1])].append(r[2])
    got = {(r[0], r[1]): r[2] for r in FD.nutrient_median_by_unit_from_raw(spark, folder).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        if not vals:
            assert got[key] is None
            continue
        vals.sort()
        n, target = len(vals), math.ceil(0.5 * len(vals))
        ranks = [i + 1 for i, x in enumerate(vals) if x == got[key]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_url_shapes(spark):
    from stratalake.functions.urls import url_host, url_parameter, url_path
    rows = [("host?q=1",), ("https://host/a/b/?q",), ("android-app://app.x/p#frag",),
            ("http://h/p?utm_source=&x=1",), ("http://h/p?xutm_source=a&utm_source=b#c",), (None,)]
    df = spark.createDataFrame(rows, "url string")
    got = df.select(url_host("url"), url_path("url"), url_parameter("url", "utm_source")).collect()
    assert [tuple(r) for r in got] == [("host", "", None), ("host", "a/b/", None),
                                      ("app.x", "p", None), ("h", "p", None), ("h", "p", "b"),
                                      (None, None, None)]
