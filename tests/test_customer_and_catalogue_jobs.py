"""Laws of the star schema, the sign-up calendar, the notification list, the run log, the food
catalogue and species scoring, on made-up rows and on the tables."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stratalake.functions.text import is_email, recode
from stratalake.plans import flowers, foods, retail, star_schema
from stratalake.sources.files import materialize, read_json_array_files
from stratalake.sources.tables import read_table


def test_star_schema_facts_fit_their_dimensions(spark, sf001, tmp_path):
    sales, gold = retail.sales_from_raw(spark, sf001), retail.gold_from_raw(spark, sf001)
    star_schema.star_schema_job(sales.limit(10), gold, str(tmp_path))
    tables = star_schema.star_schema_job(sales, gold, str(tmp_path))  # replaces all four
    facts = tables.read("sales")
    assert facts.agg(F.count(F.lit(1)), F.sum("price")).first() == sales.agg(F.count(F.lit(1)), F.sum("price")).first()
    for name, key, fact_key in (("product", "product_key", "product_key"), ("client", "client_key", "client_key"),
                                ("date", "day", "purchase_date")):
        rows = tables.read(name)
        assert rows.count() == rows.select(key).distinct().count()
        assert facts.join(rows, facts[fact_key] == rows[key], "left_anti").isEmpty()
    assert tables.read("client").where("client_key = -1").select("email", "state").collect() == [(None, None)]
    names = [r[0] for r in tables.read("product").select("product_name").collect()]
    assert "TV" in names and "tv" not in names
    assert materialize(tables.read("date"), f"dates_{uuid.uuid4().hex[:8]}", "table", str(tmp_path / "dates")).count() > 0


def test_text_patterns_and_recoding(spark):
    good = ["a@b.c", "x.y+z@mail.example.org"]
    bad = ["a@b", "@b.c", "a@.", "a b@c.d", "a@b@c.d", "a@b.c\n", "a@b.", None, ""]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string")
    assert [r.v for r in rows.where(is_email("v")).collect()] == good
    recoded = spark.createDataFrame([("tv",), ("Tv ",), (None,), ("PHONE",)], "v string").select(
        recode("v", {"TV": "TV", "phone": "Telephone"}))
    assert [r[0] for r in recoded.collect()] == ["TV", "Tv ", None, "Telephone"]


def test_unusable_food_files_are_listed_and_change_nothing(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    apple = {"fdcId": 1, "description": "apple", "foodNutrients": [{"nutrientName": "Iron", "value": 1}]}
    files = {  # deliberately broken and odd files
        "a.json": json.dumps([apple, {"fdcId": 2}, {"description": "no id"}]), "b.json": json.dumps([apple, apple | {"foodNutrients": None}], indent=1),
        "c.json": json.dumps([apple])[:40], "d.json": json.dumps(apple), "e.json": "null", "f.json": "[]", "g.json": "", "h.txt": "[]"}
    for name, text in files.items():
        (folder / name).write_text(text)
    got = foods.load_food_catalogue(spark, str(folder), str(tmp_path / "out")).select("fdcId", "description", "nutrients", "file_name").collect()
    assert sorted(map(tuple, got)) == [(1, "apple", 0, "b.json"), (2, None, 0, "a.json")]
    skipped = {r.file_name: r.reason for r in spark.read.parquet(str(tmp_path / "out/skipped_files")).collect()}
    assert skipped == {"c.json": "not valid JSON", "d.json": "not an array", "e.json": "not an array"}
    with pytest.raises(AnalysisException):
        read_json_array_files(spark, str(tmp_path / "missing"), "fdcId long")[0].count()


def test_every_flower_gets_a_species(spark, sf001):
    df = read_table(spark, sf001, "flower_measures")
    scored = flowers.score_species(df, trees=10).cache()
    assert scored.count() == df.count() and scored.where("predicted_species IS NULL OR NOT probability > 0 OR probability > 1").isEmpty()
    known = scored.where("species IS NOT NULL")
    assert known.where("species = predicted_species").count() >= 0.9 * known.count()
    measured = df.fillna(-1.0, flowers.MEASURES).join(scored.select("id", "predicted_species"), "id")
    assert measured.groupBy(*flowers.MEASURES).agg(F.count_distinct("predicted_species").alias("n")).where("n > 1").isEmpty()
    assert flowers.score_species(df.where("species = 'marsh'")).select("predicted_species").distinct().collect() == [("marsh",)]
    assert flowers.score_species(df.limit(0)).count() == 0
