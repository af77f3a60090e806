"""Column rules on hand-made values, including malformed ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.functions import (
    clean_text,
    delay_band,
    haversine_km,
    normalize_city,
    pad_key,
    parse_timestamp,
    safe_decimal,
    safe_int,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_city_folding_and_zip_padding(spark):
    df = one_col(spark, ["  São Paulo ", "CONCEIÇÃO", None])
    assert [r[0] for r in df.select(normalize_city("v")).collect()] == ["sao paulo", "conceicao", None]
    z = one_col(spark, ["1037", "1234567", " 22 ", None])
    assert [r[0] for r in z.select(pad_key("v")).collect()] == ["01037", "12345", "00022", None]


def test_safe_casts_reject_junk(spark):
    df = one_col(spark, ["3", "3.0", "-", "", None, " 7 "])
    assert [r[0] for r in df.select(safe_int("v")).collect()] == [3, None, None, None, None, 7]
    money = one_col(spark, ["129.90", "12,90", "abc", "", "-1.00"])
    got = [r[0] for r in money.select(safe_decimal("v")).collect()]
    assert [None if g is None else str(g) for g in got] == ["129.90", None, None, None, "-1.00"]


def test_timestamps_need_the_full_layout(spark):
    df = one_col(spark, ["2017-02-03 10:00:00", "N/A", "0000-00-00 00:00:00", "2017-02-30 10:00:00",
                         "2017-02-03"])
    got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
    assert got[0] is not None and got[1:] == [None, None, None, None]


def test_comment_cleaning(spark):
    # made-up review comments for the test
    df = one_col(spark, ["  bom\r\n\r\nproduto  ", "   ", None, "ok"])
    got = [r[0] for r in df.select(clean_text("v", one_line=True)).collect()]
    assert got == ["bom produto", None, None, "ok"]


def test_delay_bands_are_right_closed(spark):
    df = one_col(spark, [-7, -6, -1, 0, 3, 4, 14, 15, None], "int")
    assert [r[0] for r in df.select(delay_band("v")).collect()] == [1, 2, 2, 3, 4, 5, 6, 7, None]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (None, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    assert [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()] == [111.2, None]
    assert df.select(F.lit(1)).count() == 2
