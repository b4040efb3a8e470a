"""stratalake: layered ETL, feature engineering and data-quality checks on Spark.

The library is a set of plain functions from DataFrames to DataFrames, grouped as

* ``functions``  - column expressions (text cleaning, dates, keys, URLs, geo, arithmetic)
* ``operators``  - DataFrame operators (relational helpers, reshaping, global ordering,
  feature transforms, data-quality checks, sampling, model training)
* ``sources``    - readers and writers (CSV, JSON, Avro, Parquet, JDBC, paginated APIs,
  layered lake folders, bulk loads with an error budget)
* ``streaming``  - Structured Streaming jobs (message decode, keyed upserts into
  versioned tables, incremental per-key totals, folder ingestion)
* ``plans``      - the end-to-end jobs of the retail lake, the ride feed, the rental
  store, the food reports, the flower feature mart and the document text reports.

Every job takes the session and the folder of its input tables as arguments.
"""

__version__ = "0.1.0"
