"""File readers and writers: CSV, JSON (lines, multi-line, arrays), Parquet, text and
Avro, plus table export and materialisation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's built-in Avro file format (the short name needs the spark-avro package to be
# registered; the class name works with the bundled Avro jars).
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def scan_csv_infer(spark: SparkSession, path: str, header: bool = True, delimiter: str = ",",
                   quote: str = '"', escape: str = "\\", date_format: str | None = None) -> DataFrame:
    """CSV with types inferred from the data (costs an extra pass over the files)."""
    opts = dict(header=header, sep=delimiter, quote=quote, escape=escape, inferSchema=True)
    if date_format:
        opts["dateFormat"] = date_format
    return spark.read.options(**opts).csv(path)


def scan_csv_schema(spark: SparkSession, path: str, schema: str, header: bool = True,
                    date_format: str = "yyyy-MM-dd") -> DataFrame:
    """CSV under a declared schema bound by position (not by header name); a field that
    does not parse as its type becomes NULL, as does an empty field. White space around
    values is ignored."""
    return (spark.read.schema(schema)
            .options(header=header, mode="PERMISSIVE", dateFormat=date_format,
                     ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True,
                     enforceSchema=True)
            .csv(path))


def scan_json_multiline(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Whole-file JSON: one row per top-level object, or per element of a top-level array."""
    reader = spark.read.option("multiLine", True)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_array_files(spark: SparkSession, folder: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """(records, skipped) of all ``*.json`` files of ``folder``.

    ``records`` holds a row per element of each file that is one JSON array, with ``file_name`` and
    ``position`` in the array. Other files are skipped whole; ``skipped`` lists them with the
    ``reason``, but for empty files, which Spark does not open. A file is read as one text. A missing
    folder is an error."""
    files = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), "value")
    length = F.json_array_length("value")
    records = files.where(length.isNotNull()).select(
        "file_name", F.posexplode(F.from_json("value", f"array<struct<{schema}>>")).alias("position", "_record")).select(
        "file_name", "position", "_record.*")
    reason = F.when(F.try_parse_json("value").isNull(), "not valid JSON").otherwise("not an array")
    return records, files.where(length.isNull()).select("file_name", reason.alias("reason"))


def scan_json_array_dir(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The records of :func:`read_json_array_files` alone."""
    return read_json_array_files(spark, folder, schema)[0].drop("file_name", "position")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``."""
    return spark.read.text(path)


def sink_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def sink_csv_reports(reports: dict[str, DataFrame], root: str) -> None:
    """One headed CSV folder per named report, each replaced on rerun."""
    for name, df in reports.items():
        df.write.mode("overwrite").option("header", True).csv(f"{root.rstrip('/')}/{name}")


def sink_json_partition(df: DataFrame, root: str, date_col: str) -> None:
    """JSON Lines under ``<root>/<date_col>=<d>``; a rerun replaces only the dates present
    in ``df`` (an empty ``df`` leaves everything in place)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col).json(root))


def json_to_avro(spark: SparkSession, raw_folder: str, stg_folder: str, schema: str) -> DataFrame:
    """Convert one folder of JSON records into Avro, every field nullable, replacing the
    target. An empty or missing input folder raises before anything is written."""
    from pyspark.errors import AnalysisException
    try:
        records = spark.read.schema(schema).json(raw_folder)
    except AnalysisException as err:
        raise FileNotFoundError(f"no raw records under {raw_folder}") from err
    if records.limit(1).count() == 0:
        raise ValueError(f"no raw records under {raw_folder}")
    records.write.mode("overwrite").format(AVRO_FORMAT).save(stg_folder)
    return spark.read.format(AVRO_FORMAT).load(stg_folder)


def table_to_parquet(df: DataFrame, path: str, n_files: int) -> DataFrame:
    """Export to Parquet in exactly ``n_files`` files (fewer only if there are fewer rows
    than files), replacing the folder. ``repartition`` spreads rows evenly."""
    df.repartition(n_files).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish ``df`` under ``name``: a temporary view (staging), or a table replaced
    from the current data (mart), stored at ``path`` when given."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        writer = df.write.mode("overwrite").format("parquet")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(name)
        spark.catalog.refreshTable(name)
        return spark.table(name)
    raise ValueError(f"unknown kind {kind!r}")


def scan_csv_typed(spark: SparkSession, path: str, schema: str, header: bool = True,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """CSV bound by position to a declared schema, typed field by field: numbers and
    dates are read after trimming white space, strings are kept as written; a field that
    does not parse as its type, or is empty, becomes NULL. One row per data line."""
    from pyspark.sql.types import DateType, StringType, StructType, TimestampNTZType

    from stratalake.functions.dates import parse_date
    from stratalake.functions.text import strip_ws

    declared = StructType.fromDDL(schema)
    as_text = ", ".join(f"`{f.name}` string" for f in declared.fields)
    raw = (spark.read.schema(as_text)
           .options(header=header, enforceSchema=True, escape='"').csv(path))
    cols = []
    for f in declared.fields:
        v = F.nullif(F.col(f"`{f.name}`"), F.lit(""))
        if isinstance(f.dataType, StringType):
            cols.append(v.alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(parse_date(strip_ws(v), (date_format,)).alias(f.name))
        elif isinstance(f.dataType, TimestampNTZType):
            cols.append(F.try_to_timestamp(strip_ws(v)).cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(strip_ws(v).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
