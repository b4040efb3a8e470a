"""How customer records changed over time, from the cumulative dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators.relational import latest_per_key
from stratalake.plans.retail import CUSTOMER_COLUMNS, SILVER_CUSTOMERS_CTE, clean_customer_rows
from stratalake.session import run_folder
from stratalake.sources.tables import read_table
from stratalake.streaming.history import SnapshotHistory


def dump_records(dumps: DataFrame) -> DataFrame:
    """One cleaned row per client and dump; of differing rows the greatest in (email, first_name,
    last_name, state, registration_date), as for the current customers."""
    rows = clean_customer_rows(dumps).withColumn("snapshot", F.col("dump_date").cast("date"))
    order = ["email", "first_name", "last_name", "state", "registration_date"]
    return latest_per_key(rows, ["snapshot", "client_id"], order, order)


def customer_history(spark: SparkSession, dumps: DataFrame, root: str) -> SnapshotHistory:
    """The history under ``root``, extended by all ``dumps``: those before the newest are loaded at
    once if there is no history yet, every other one is added on its own."""
    history = SnapshotHistory(spark, root, ["client_id"], CUSTOMER_COLUMNS[1:])
    records, dates = dump_records(dumps), dumps.select(F.col("dump_date").cast("date").alias("snapshot")).distinct()
    newest = history.current.latest_version()
    found = sorted(r.snapshot for r in dates.collect())  # one row per dump
    if newest is None and len(found) > 1:
        history.load(records.where(F.col("snapshot") < found[-1]), dates.where(F.col("snapshot") < found[-1]))
        found = found[-1:]
    for date in found:
        if newest is None or date.toordinal() > newest:
            history.add(records.where(F.col("snapshot") == date), date)
    return history


def customer_history_versions_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    history = customer_history(spark, read_table(spark, folder, "customer_dumps"), run_folder(spark, "customer-history"))
    return history.read().select(*CUSTOMER_COLUMNS, "valid_from", "valid_to", "is_current")


# The same history in DuckDB SQL over the raw dumps.
CUSTOMER_HISTORY_VERSIONS_SQL = "WITH " + SILVER_CUSTOMERS_CTE + r""",
dates AS (SELECT CAST(dump_date AS DATE) AS d, row_number() OVER (ORDER BY dump_date) AS n,
            lead(CAST(dump_date AS DATE)) OVER (ORDER BY dump_date) AS following
          FROM (SELECT DISTINCT dump_date FROM customer_dumps)),
records AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dump_date, client_id ORDER BY email DESC NULLS LAST, first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, state DESC NULLS LAST, registration_date DESC NULLS LAST) AS rn
  FROM customer_rows WHERE client_id IS NOT NULL) JOIN dates ON CAST(dump_date AS DATE) = d WHERE rn = 1),
runs AS (SELECT *, n - row_number() OVER (
  PARTITION BY client_id, first_name, last_name, email, registration_date, state ORDER BY n) AS run FROM records)
SELECT client_id, first_name, last_name, email, registration_date, state, min(d), arg_max(coalesce(following, DATE '9999-01-01'), n) AS ending,
  max(n) = (SELECT max(n) FROM dates)
FROM runs GROUP BY client_id, first_name, last_name, email, registration_date, state, run"""
CUSTOMER_HISTORY_VERSIONS_SQL = (
    "SELECT * REPLACE (nullif(ending, DATE '9999-01-01') AS ending) FROM (" + CUSTOMER_HISTORY_VERSIONS_SQL + ")")
