"""Sources: CSV with embedded newlines and quotes, lineage, and the SQL-callable city rule."""

from __future__ import annotations

import datetime as dt

from marketlake.functions import register_sql_functions
from marketlake.sources import csv_scan_raw, missing_sources, with_lineage


def test_multiline_csv_keeps_text_and_lineage(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    # a made-up review export: one quoted comment spans two lines and holds doubled quotes
    path.write_text('review_id,comment\nr1,"muito ""bom""\nchegou cedo"\nr2,\n', encoding="utf-8")
    df = with_lineage(csv_scan_raw(spark, str(path)), dt.datetime(2020, 1, 2))
    rows = {r.review_id: r for r in df.collect()}
    assert rows["r1"].comment == 'muito "bom"\nchegou cedo' and rows["r2"].comment is None
    assert rows["r1"]._source_file.endswith("reviews.csv") and rows["r1"]._ingest_ts == dt.datetime(2020, 1, 2)
    assert dict(df.dtypes)["comment"] == "string"


def test_missing_sources_are_named(spark, tmp_path):
    (tmp_path / "present").mkdir()
    assert missing_sources(spark, {"a": str(tmp_path / "present"), "b": str(tmp_path / "absent")}) == ["b"]


def test_city_rule_callable_from_sql(spark):
    register_sql_functions(spark)
    got = spark.sql("SELECT normalize_city('  São Paulo ') AS c, "
                    "max(normalize_city(x)) AS m FROM VALUES ('ÁGUA'), ('Itaú') AS t(x)").first()
    assert got.c == "sao paulo" and got.m == "itau"
