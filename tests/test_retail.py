"""Retail lake layers and the TV-buyer report against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from stratalake.plans import retail
from stratalake.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_sales_and_rejects(spark, duck_views, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    con = duck_views(folder)
    raw = read_table(spark, folder, "sales_raw")
    assert_same(retail.silver_sales(raw), con, retail.SILVER_SALES_SQL)
    assert_same(retail.sales_rejects(raw), con, retail.SALES_REJECTS_SQL)
    assert retail.silver_sales(raw).count() + retail.sales_rejects(raw).count() == raw.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_profiles_gold(spark, duck_views, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    con = duck_views(folder)
    assert_same(retail.customers_from_raw(spark, folder), con, retail.SILVER_CUSTOMERS_SQL)
    assert_same(retail.profiles_from_raw(spark, folder), con, retail.SILVER_PROFILES_SQL)
    assert_same(retail.gold_from_raw(spark, folder), con, retail.GOLD_CUSTOMERS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_top_state_tv_buyers(spark, duck_views, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    assert_same(retail.top_state_tv_buyers_from_raw(spark, folder), duck_views(folder),
                retail.TOP_STATE_TV_BUYERS_SQL)


def test_clean_rules_on_made_up_rows(spark):
    rows = [("2022-09-01", " 7 ", "2022/09/02", " TV ", "$1,299.5 USD"),
            ("2022-09-01", "x1", "2022-09-02", "TV", "10"),
            ("2022-09-01", "3", "2022-13-45", "TV", "10"),
            ("2022-09-01", "3", "01.09.2022", "  ", "10"),
            ("2022-09-01", "3", "01.09.2022", "Phone", "10.123"),
            ("2022-09-01", None, None, None, None)]
    raw = spark.createDataFrame(rows, "folder_date string, CustomerId string, PurchaseDate string, "
                                      "Product string, Price string")
    good = retail.silver_sales(raw).collect()
    assert [(r.client_id, str(r.purchase_date), r.product_name, str(r.price)) for r in good] == \
        [(7, "2022-09-02", "TV", "1299.50")]
    reasons = sorted(r.reason for r in retail.sales_rejects(raw).collect())
    assert reasons == ["client_id", "client_id", "price", "product_name", "purchase_date"]


def test_profiles_from_json_lines(spark):
    import tempfile

    from tests.compare import rows_of_spark
    from tests.conftest import data_dir
    folder = data_dir("odd")
    table = read_table(spark, folder, "user_profiles")
    out = tempfile.mkdtemp(prefix="profiles-json-")
    table.write.mode("overwrite").json(out)
    from_json = retail.silver_profiles(retail.read_profiles_json(spark, out))
    assert rows_of_spark(from_json) == rows_of_spark(retail.silver_profiles(table))


def test_gold_upsert_keeps_and_replaces(spark):
    import tempfile
    out = tempfile.mkdtemp(prefix="gold-upsert-")
    cols = "client_id long, first_name string, last_name string, email string, registration_date date, " \
           "state string, birth_date date, phone_number string"
    first = spark.createDataFrame([(1, "A", "B", "a@x", None, "S1", None, None),
                                   (2, "C", "D", "c@x", None, "S2", None, None)], cols)
    retail.gold_upsert_job(spark, first, out)
    second = spark.createDataFrame([(2, "C", "D", "c@x", None, "S3", None, None),
                                    (3, "E", "F", "e@x", None, None, None, None)], cols)
    got = retail.gold_upsert_job(spark, second, out)
    assert sorted((r.client_id, r.state) for r in got.collect()) == [(1, "S1"), (2, "S3"), (3, None)]


def test_restricted_customers_and_profiles(spark):
    from pyspark.sql import functions as F

    from tests.compare import rows_of_spark
    from tests.conftest import data_dir
    folder = data_dir("odd")
    dumps = read_table(spark, folder, "customer_dumps")
    some = spark.createDataFrame([(1,), (2,), (5,), (999999,)], "client_id long")
    full = retail.silver_customers(dumps)
    part = retail.silver_customers(dumps, some)
    assert rows_of_spark(part) == rows_of_spark(full.join(some, "client_id", "left_semi"))
    profiles = read_table(spark, folder, "user_profiles")
    emails = full.where(F.col("email").isNotNull()).select("email").orderBy("email").limit(20)
    got = retail.silver_profiles(profiles, emails)
    want = retail.silver_profiles(profiles).join(emails, "email", "left_semi")
    assert rows_of_spark(got) == rows_of_spark(want)
