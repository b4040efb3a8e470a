"""Retail data lake: raw sales, customer dumps and profiles through bronze, silver and gold.

Layers
------
* bronze sales      - raw daily CSV lines, all text, source column names
* silver sales      - typed and cleaned, partitioned by purchase date; unreadable rows go
                      to a rejects table with the first failing field
* silver customers  - one current row per client from cumulative daily dumps
* silver profiles   - one row per e-mail from the JSON Lines profile export
* gold customers    - every silver customer enriched from its profile

The transforms here are lazy DataFrame functions; the ``*_job`` functions write layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.dates import parse_date, whole_years_between
from stratalake.functions.text import WHITE_SPACE, blank_to_null, parse_base10_long, strip_ws
from stratalake.operators.relational import latest_per_key
from stratalake.session import run_folder
from stratalake.sources.tables import read_table

BRONZE_SALES_COLUMNS = ["CustomerId", "PurchaseDate", "Product", "Price"]
SILVER_SALES_COLUMNS = ["client_id", "purchase_date", "product_name", "price"]
CUSTOMER_COLUMNS = ["client_id", "first_name", "last_name", "email", "registration_date", "state"]
PROFILE_COLUMNS = ["email", "first_name", "last_name", "state", "birth_date", "phone_number"]
GOLD_COLUMNS = CUSTOMER_COLUMNS + ["birth_date", "phone_number"]

# Layouts in which purchase dates arrive in the raw sales files.
PURCHASE_DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy")

# Product names sold by the shop.
PRODUCT_NAMES = ("TV", "Phone", "Laptop", "Tablet", "Monitor", "Headphones", "Coffee machine",
                 "Microwave oven", "Vacuum cleaner", "Fridge", "Washing machine", "Camera",
                 "Game console", "Speaker", "Smart watch", "Router")



# A price once white space, '$', 'USD' and thousands commas are removed: digits with at
# most two decimals.
_PRICE_SHAPE = r"^[0-9]+(\.[0-9]{1,2})?$"


# --------------------------------------------------------------------------- sales

def tag_sales(bronze: DataFrame) -> DataFrame:
    """Parse bronze sales and tag each row with ``reject_reason`` (NULL when it parses):
    the first failing field among client_id, purchase_date, product_name, price.

    Parsed values carry a leading underscore: Spark resolves names case-insensitively, so
    "price" would otherwise replace the raw "Price" the rejects must keep. The row is
    packed into one struct and unpacked with ``inline``; filters on the tag then stay
    above that step instead of being rewritten into copies of the parse expressions, so
    each row is parsed once."""
    client_id = parse_base10_long("CustomerId")
    purchase_date = parse_date(strip_ws("PurchaseDate"), PURCHASE_DATE_LAYOUTS)
    product_name = blank_to_null("Product")
    price_text = F.translate(F.replace(F.col("Price"), F.lit("USD"), F.lit("")), WHITE_SPACE + "$,", "")
    price = F.when(price_text.rlike(_PRICE_SHAPE), price_text.try_cast("decimal(18,2)"))
    parsed = bronze.withColumns({
        "_client_id": client_id, "_purchase_date": purchase_date,
        "_product_name": product_name, "_price": price})
    reason = (F.when(F.col("_client_id").isNull(), "client_id")
               .when(F.col("_purchase_date").isNull(), "purchase_date")
               .when(F.col("_product_name").isNull(), "product_name")
               .when(F.col("_price").isNull(), "price"))
    parsed = parsed.withColumn("reject_reason", reason)
    packed = F.struct(*[F.col(f"`{c}`") for c in parsed.columns])
    return parsed.select(F.inline(F.array(packed)))


def silver_sales(bronze: DataFrame, keep=()) -> DataFrame:
    """Silver sales: one typed row per readable bronze row, repeats kept. ``keep`` names
    extra bronze columns to carry along (such as a row identity)."""
    return (tag_sales(bronze).where(F.col("reject_reason").isNull())
            .select(*[F.col(f"_{c}").alias(c) for c in SILVER_SALES_COLUMNS], *keep))


def sales_rejects(bronze: DataFrame) -> DataFrame:
    """Quarantined bronze rows, raw fields unchanged, with the first failing field."""
    return (tag_sales(bronze).where(F.col("reject_reason").isNotNull())
            .select("folder_date", *BRONZE_SALES_COLUMNS, F.col("reject_reason").alias("reason")))


def csv_text_options(null_value: str | None = None) -> dict:
    """Options that read CSV fields exactly as written: no trimming, empty stays empty.
    Each row is one line, so that large files are split over many tasks.
    Files that mark NULL with a token (such as \\N) pass it as ``null_value``."""
    return dict(header=True, escape='"', mode="PERMISSIVE",
                nullValue=null_value if null_value is not None else "\u0000",
                emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_bronze_sales_csv(spark: SparkSession, raw_root: str, null_value: str | None = None) -> DataFrame:
    """Read raw daily sales folders ``<raw_root>/folder_date=YYYY-MM-DD/*.csv`` (headed CSV)
    with an all-text schema; ``folder_date`` comes from the folder name."""
    schema = "CustomerId string, PurchaseDate string, Product string, Price string, folder_date string"
    return (spark.read.schema(schema).options(**csv_text_options(null_value)).csv(raw_root)
            .select("folder_date", *BRONZE_SALES_COLUMNS))


def bronze_sales_job(spark: SparkSession, raw_root: str, bronze_path: str,
                     folders: list[str] | None = None, null_value: str | None = None) -> DataFrame:
    """Load raw daily folders into bronze Parquet partitioned by ``folder_date``.

    With dynamic partition overwrite, reloading a folder replaces only that folder's
    partition and leaves the others unchanged."""
    raw = read_bronze_sales_csv(spark, raw_root, null_value)
    if folders is not None:
        raw = raw.where(F.col("folder_date").isin(list(folders)))
    (raw.hint("rebalance", "folder_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("folder_date").parquet(bronze_path))
    schema = "CustomerId string, PurchaseDate string, Product string, Price string, folder_date string"
    return spark.read.schema(schema).parquet(bronze_path).select("folder_date", *BRONZE_SALES_COLUMNS)


def silver_sales_job(spark: SparkSession, bronze: DataFrame, silver_path: str,
                     rejects_path: str) -> DataFrame:
    """Write silver sales partitioned by purchase_date and the rejects beside them.

    Both outputs are replaced as a whole, so a rerun over the same bronze leaves silver
    unchanged."""
    # Rebalancing on the partition column lets adaptive execution write few, evenly sized
    # files per date (a hot date is split) instead of one file per task and date.
    (silver_sales(bronze).hint("rebalance", "purchase_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("purchase_date").parquet(silver_path))
    sales_rejects(bronze).write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(silver_path).select(*SILVER_SALES_COLUMNS)


def silver_partition_counts(spark: SparkSession, silver_path: str) -> DataFrame:
    """Rows stored in each purchase_date partition; no column is read for it."""
    return spark.read.parquet(silver_path).groupBy("purchase_date").agg(F.count(F.lit(1)).alias("row_count"))


def sales_silver_partition_counts_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Partition counts of silver sales once they are written. Late rows count under their purchase date."""
    root = run_folder(spark, "silver-partitions")
    silver_sales_job(spark, read_table(spark, folder, "sales_raw"), f"{root}/silver", f"{root}/rejects")
    return silver_partition_counts(spark, f"{root}/silver")


# ----------------------------------------------------------------------- customers

def clean_customer_rows(dumps: DataFrame) -> DataFrame:
    """Apply the customer field rules to every dump row (no row choice): trimmed fields,
    empty text as NULL, integer ids (unreadable ids dropped), lower-case e-mail, typed
    registration date. Keeps ``dump_date``."""
    cleaned = dumps.select(
        F.col("dump_date"),
        parse_base10_long("Id").alias("client_id"),
        blank_to_null("FirstName").alias("first_name"),
        blank_to_null("LastName").alias("last_name"),
        F.lower(blank_to_null("Email")).alias("email"),
        parse_date(blank_to_null("RegistrationDate"), ("yyyy-MM-dd",)).alias("registration_date"),
        blank_to_null("State").alias("state"))
    return cleaned.where(F.col("client_id").isNotNull())


def silver_customers(dumps: DataFrame, clients: DataFrame | None = None) -> DataFrame:
    """One current row per client: the newest dump holding it; among differing rows of
    that dump, the greatest in (email, first_name, last_name, state, registration_date).
    With ``clients`` (a frame of client_id), only those clients are built: the dump rows
    are cut down by a semi-join before the per-client aggregation."""
    order = ["dump_date", "email", "first_name", "last_name", "state", "registration_date"]
    rows = clean_customer_rows(dumps)
    if clients is not None:
        rows = rows.join(clients.select("client_id").distinct(), "client_id", "left_semi")
    return latest_per_key(rows, "client_id", order).select(*CUSTOMER_COLUMNS)


def customers_silver_job(spark: SparkSession, dumps: DataFrame, bronze_path: str,
                         silver_path: str) -> DataFrame:
    """Land every dump in bronze (all text, partitioned by dump date), then write silver
    customers unpartitioned, replacing the previous version."""
    dumps.hint("rebalance", "dump_date").write.mode("overwrite").partitionBy("dump_date") \
        .parquet(bronze_path)
    bronze = spark.read.schema(dumps.schema).parquet(bronze_path)
    silver_customers(bronze).write.mode("overwrite").parquet(silver_path)
    return spark.read.parquet(silver_path).select(*CUSTOMER_COLUMNS)


# ------------------------------------------------------------------------ profiles

def silver_profiles(profiles: DataFrame, emails: DataFrame | None = None) -> DataFrame:
    """One row per trimmed, lower-cased e-mail; the greatest row in (first_name,
    last_name, state, birth_date, phone_number) wins; rows without e-mail are dropped.
    With ``emails`` (a frame of email), only those e-mails are built."""
    typed = profiles.select(
        F.lower(blank_to_null("email")).alias("email"),
        "first_name", "last_name", "state",
        parse_date("birth_date", ("yyyy-MM-dd",)).alias("birth_date"),
        "phone_number").where(F.col("email").isNotNull())
    if emails is not None:
        typed = typed.join(emails.select("email").distinct(), "email", "left_semi")
    order = ["first_name", "last_name", "state", "birth_date", "phone_number"]
    return latest_per_key(typed, "email", order).select(*PROFILE_COLUMNS)


def read_profiles_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON Lines profile export with its declared text schema."""
    schema = ("email string, first_name string, last_name string, state string, "
              "birth_date string, phone_number string")
    return spark.read.schema(schema).json(path)


# ---------------------------------------------------------------------------- gold

def gold_customers(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every silver customer, names and state filled from the matching profile (by
    e-mail) when missing, plus the profile-only birth_date and phone_number."""
    p = profiles.select(F.col("email").alias("_p_email"),
                        *[F.col(c).alias(f"_p_{c}") for c in PROFILE_COLUMNS if c != "email"])
    joined = customers.join(p, customers["email"] == p["_p_email"], "left")
    return joined.select(
        "client_id",
        F.coalesce("first_name", "_p_first_name").alias("first_name"),
        F.coalesce("last_name", "_p_last_name").alias("last_name"),
        "email", "registration_date",
        F.coalesce("state", "_p_state").alias("state"),
        F.col("_p_birth_date").alias("birth_date"),
        F.col("_p_phone_number").alias("phone_number"))


def gold_upsert_job(spark: SparkSession, gold: DataFrame, gold_path: str) -> DataFrame:
    """Upsert ``gold`` keyed by client_id into the gold folder: existing clients are
    replaced, new ones added, clients absent from ``gold`` kept. Only the key buckets
    holding the upserted clients are rewritten into the new version; the previous
    version stays readable."""
    from stratalake.streaming.versioned import VersionedTable

    table = VersionedTable(spark, gold_path, ["client_id"])

    def merge(current):
        if current is None:
            return gold
        kept = current.join(gold.select("client_id"), "client_id", "left_anti")
        return kept.unionByName(gold.select(*current.columns))

    table.rewrite(table.next_version(), gold.select("client_id"), merge)
    return table.read().select(*GOLD_COLUMNS)


# ------------------------------------------------------------------- sources bundle

def sales_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return silver_sales(read_table(spark, folder, "sales_raw"))


def customers_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return silver_customers(read_table(spark, folder, "customer_dumps"))


def profiles_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return silver_profiles(read_table(spark, folder, "user_profiles"))


def gold_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return gold_customers(customers_from_raw(spark, folder), profiles_from_raw(spark, folder))


# ------------------------------------------------------------------------ analytics

def top_state_tv_buyers(sales: DataFrame, gold: DataFrame, product: str = "tv",
                        month: int = 9, first_day: int = 1, last_day: int = 10,
                        min_age: int = 20, max_age: int = 30) -> DataFrame:
    """The state whose buyers aged ``min_age``..``max_age`` (inclusive, completed years at
    the purchase date) bought ``product`` (any case) most often on days
    ``first_day``..``last_day`` of ``month`` in any year. Ties go to the first state in
    binary order; no row when nothing qualifies."""
    picked = sales.where(
        (F.lower("product_name") == product.lower()) & (F.month("purchase_date") == month)
        & F.dayofmonth("purchase_date").between(first_day, last_day)
    ).select("client_id", "purchase_date")
    buyers = gold.where(F.col("state").isNotNull() & F.col("birth_date").isNotNull()) \
        .select("client_id", "state", "birth_date")
    age = whole_years_between("birth_date", "purchase_date")
    counted = (picked.join(buyers, "client_id")
               .where(age.between(min_age, max_age))
               .groupBy("state").agg(F.count(F.lit(1)).alias("tv_purchases")))
    return counted.orderBy(F.col("tv_purchases").desc(), F.col("state").asc()).limit(1)


def top_state_tv_buyers_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return top_state_tv_buyers(sales_from_raw(spark, folder), gold_from_raw(spark, folder))


# --------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in DuckDB SQL, over the raw tables registered as views, what the
# matching transform above returns. Tests run both and compare.

SILVER_SALES_CTE = r"""
sales_tagged AS (
  SELECT folder_date, CustomerId, PurchaseDate, Product, Price,
    CASE WHEN regexp_matches(regexp_replace(CustomerId, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
         THEN TRY_CAST(regexp_replace(CustomerId, '^\s+|\s+$', '', 'g') AS BIGINT) END AS p_client_id,
    COALESCE(
      CASE WHEN regexp_matches(regexp_replace(PurchaseDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN CAST(try_strptime(regexp_replace(PurchaseDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_matches(regexp_replace(PurchaseDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}/[0-9]{2}/[0-9]{2}$')
           THEN CAST(try_strptime(regexp_replace(PurchaseDate, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END,
      CASE WHEN regexp_matches(regexp_replace(PurchaseDate, '^\s+|\s+$', '', 'g'), '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
           THEN CAST(try_strptime(regexp_replace(PurchaseDate, '^\s+|\s+$', '', 'g'), '%d.%m.%Y') AS DATE) END
    ) AS p_purchase_date,
    NULLIF(regexp_replace(Product, '^\s+|\s+$', '', 'g'), '') AS p_product_name,
    CASE WHEN regexp_matches(regexp_replace(Price, '\s|\$|USD|,', '', 'g'), '^[0-9]+(\.[0-9]{1,2})?$')
         THEN TRY_CAST(regexp_replace(Price, '\s|\$|USD|,', '', 'g') AS DECIMAL(18,2)) END AS p_price
  FROM sales_raw
),
silver_sales AS (
  SELECT p_client_id AS client_id, p_purchase_date AS purchase_date,
    p_product_name AS product_name, p_price AS price FROM sales_tagged
  WHERE p_client_id IS NOT NULL AND p_purchase_date IS NOT NULL
    AND p_product_name IS NOT NULL AND p_price IS NOT NULL
)"""

SILVER_PARTITION_COUNTS_SQL = "WITH " + SILVER_SALES_CTE + " SELECT purchase_date, count(*) FROM silver_sales GROUP BY purchase_date"

SILVER_CUSTOMERS_CTE = r"""
customer_rows AS (
  SELECT dump_date,
    CASE WHEN regexp_matches(regexp_replace(Id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
         THEN TRY_CAST(regexp_replace(Id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS client_id,
    NULLIF(regexp_replace(FirstName, '^\s+|\s+$', '', 'g'), '') AS first_name,
    NULLIF(regexp_replace(LastName, '^\s+|\s+$', '', 'g'), '') AS last_name,
    lower(NULLIF(regexp_replace(Email, '^\s+|\s+$', '', 'g'), '')) AS email,
    CASE WHEN regexp_matches(regexp_replace(RegistrationDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(regexp_replace(RegistrationDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END
      AS registration_date,
    NULLIF(regexp_replace(State, '^\s+|\s+$', '', 'g'), '') AS state
  FROM customer_dumps
),
silver_customers AS (
  SELECT client_id, first_name, last_name, email, registration_date, state FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY dump_date DESC,
      email DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      state DESC NULLS LAST, registration_date DESC NULLS LAST) AS rn
    FROM customer_rows WHERE client_id IS NOT NULL) WHERE rn = 1
)"""

SILVER_PROFILES_CTE = r"""
silver_profiles AS (
  SELECT email, first_name, last_name, state, birth_date, phone_number FROM (
    SELECT lower(NULLIF(regexp_replace(email, '^\s+|\s+$', '', 'g'), '')) AS email,
      first_name, last_name, state,
      CASE WHEN regexp_matches(birth_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date,
      phone_number
    FROM user_profiles)
  WHERE email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, state DESC NULLS LAST, birth_date DESC NULLS LAST,
    phone_number DESC NULLS LAST) = 1
)"""

GOLD_CUSTOMERS_CTE = SILVER_CUSTOMERS_CTE + "," + SILVER_PROFILES_CTE + r""",
gold_customers AS (
  SELECT c.client_id, COALESCE(c.first_name, p.first_name) AS first_name,
    COALESCE(c.last_name, p.last_name) AS last_name, c.email, c.registration_date,
    COALESCE(c.state, p.state) AS state, p.birth_date, p.phone_number
  FROM silver_customers c LEFT JOIN silver_profiles p ON c.email = p.email
)"""

SALES_AND_GOLD_CTE = SILVER_SALES_CTE + "," + GOLD_CUSTOMERS_CTE

SILVER_SALES_SQL = "WITH " + SILVER_SALES_CTE + " SELECT * FROM silver_sales"

SALES_REJECTS_SQL = "WITH " + SILVER_SALES_CTE + r"""
SELECT folder_date, CustomerId, PurchaseDate, Product, Price,
  CASE WHEN p_client_id IS NULL THEN 'client_id' WHEN p_purchase_date IS NULL THEN 'purchase_date'
       WHEN p_product_name IS NULL THEN 'product_name' ELSE 'price' END AS reason
FROM sales_tagged
WHERE p_client_id IS NULL OR p_purchase_date IS NULL OR p_product_name IS NULL OR p_price IS NULL"""

SILVER_CUSTOMERS_SQL = "WITH " + SILVER_CUSTOMERS_CTE + " SELECT * FROM silver_customers"

SILVER_PROFILES_SQL = "WITH " + SILVER_PROFILES_CTE + " SELECT * FROM silver_profiles"

GOLD_CUSTOMERS_SQL = "WITH " + GOLD_CUSTOMERS_CTE + " SELECT * FROM gold_customers"

BRONZE_SALES_SQL = "SELECT folder_date, CustomerId, PurchaseDate, Product, Price FROM sales_raw"

TOP_STATE_TV_BUYERS_SQL = "WITH " + SALES_AND_GOLD_CTE + r"""
SELECT g.state, count(*) AS tv_purchases
FROM silver_sales s JOIN gold_customers g ON s.client_id = g.client_id
WHERE lower(s.product_name) = 'tv' AND month(s.purchase_date) = 9
  AND day(s.purchase_date) BETWEEN 1 AND 10
  AND g.state IS NOT NULL AND g.birth_date IS NOT NULL
  AND year(s.purchase_date) - year(g.birth_date)
      - CASE WHEN month(s.purchase_date) < month(g.birth_date)
               OR (month(s.purchase_date) = month(g.birth_date) AND day(s.purchase_date) < day(g.birth_date))
             THEN 1 ELSE 0 END BETWEEN 20 AND 30
GROUP BY g.state
ORDER BY tv_purchases DESC, g.state ASC
LIMIT 1"""


# ---------------------------------------------------------------- layer jobs on tables

SILVER_SALES_READ_SCHEMA = "client_id bigint, product_name string, price decimal(18,2), purchase_date date"


def sales_silver_clean_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver sales job over the raw sales table (the bronze input) into a new
    run folder: silver partitioned by purchase_date plus rejects. Returns silver."""
    from stratalake.session import run_folder
    root = run_folder(spark, "sales_silver")
    silver_sales_job(spark, read_table(spark, folder, "sales_raw"), f"{root}/silver", f"{root}/rejects")
    return spark.read.schema(SILVER_SALES_READ_SCHEMA).parquet(f"{root}/silver").select(
        *SILVER_SALES_COLUMNS)


def sales_silver_rejects_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rejects(read_table(spark, folder, "sales_raw"))


def customers_silver_latest_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    from stratalake.session import run_folder
    root = run_folder(spark, "customers_silver")
    return customers_silver_job(spark, read_table(spark, folder, "customer_dumps"),
                                f"{root}/bronze", f"{root}/silver")


def profiles_silver_job(spark: SparkSession, profiles: DataFrame, silver_path: str) -> DataFrame:
    """Write silver profiles, replacing the previous version."""
    silver_profiles(profiles).write.mode("overwrite").parquet(silver_path)
    return spark.read.parquet(silver_path).select(*PROFILE_COLUMNS)


def user_profiles_silver_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver profiles; on success, start the gold enrichment from them."""
    from stratalake.session import run_folder
    root = run_folder(spark, "profiles")
    profiles = profiles_silver_job(spark, read_table(spark, folder, "user_profiles"),
                                   f"{root}/silver_profiles")
    gold_upsert_job(spark, gold_customers(customers_from_raw(spark, folder), profiles),
                    f"{root}/gold_customers")
    return profiles


def user_profiles_enriched_gold_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    from stratalake.session import run_folder
    root = run_folder(spark, "gold")
    return gold_upsert_job(spark, gold_from_raw(spark, folder), f"{root}/gold_customers")


def gold_table_export_from_raw(spark: SparkSession, folder: str, n_files: int = 4) -> DataFrame:
    """Export gold customers to a Parquet folder of exactly ``n_files`` files."""
    from stratalake.session import run_folder
    from stratalake.sources.files import table_to_parquet
    path = f"{run_folder(spark, 'gold_export')}/gold_customers"
    return table_to_parquet(gold_from_raw(spark, folder), path, n_files).select(*GOLD_COLUMNS)
