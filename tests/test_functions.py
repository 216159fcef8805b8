"""Column functions on odd inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from coinlake.functions import (
    batch_label,
    calendar_parts,
    first_or_null,
    missing_to_null,
    parse_double,
    parse_int,
    parse_timestamp,
    to_epoch_seconds,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).collect()[0].out


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2022-01-02 00:03:21.123", datetime(2022, 1, 2, 0, 3, 21, 123000)),
        ("2022-01-03 00:02:00", datetime(2022, 1, 3, 0, 2)),
        ("2022-01-03", datetime(2022, 1, 3)),
        ("not a date", None),
        ("2022-1-3", None),
        ("2022-01-03T00:00:00", None),
        ("2022-02-30", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp("v"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1.5", 1.5), ("1.50", 1.5), ("1e-05", 1e-05), ("5.4E11", 5.4e11), ("-2", -2.0), (".5", 0.5),
     ("", None), ("abc", None), ("nan", None), ("1,5", None), (None, None)],
)
def test_parse_double(spark, text, expected):
    assert one(spark, parse_double("v"), text) == expected


def test_parse_double_keeps_nan(spark):
    value = one(spark, parse_double("v"), "NaN")
    assert value != value


@pytest.mark.parametrize(
    "text, expected",
    [("55", 55), ("55.0", 55), ("57.9", 57), ("-1.5", -1), ("1e2", 100), ("", None), ("NaN", None),
     ("x", None), ("99999999999", None)],
)
def test_parse_int(spark, text, expected):
    assert one(spark, parse_int("v"), text) == expected


def test_calendar_parts_use_iso_week_beside_calendar_year(spark):
    row = spark.createDataFrame([(datetime(2022, 1, 2, 13, 5),)], "t timestamp").select(
        *[c.alias(n) for n, c in calendar_parts("t").items()]
    ).collect()[0]
    assert row.asDict() == {"hour": 13, "day": 2, "week": 52, "month": 1, "year": 2022, "weekday": 1}


def test_batch_label_has_no_zero_padding(spark):
    df = spark.createDataFrame([("alpha", "alp token", date(2021, 6, 1))], "c string, k string, d date")
    assert df.select(batch_label("c", "k", "d")).collect()[0][0] == "alpha-alptoken-2021-6-1"


def test_missing_to_null_is_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["", "nan", "NA", "NaN", "na", " nan", "x", None]], "v string")
    got = [r[0] for r in df.select(missing_to_null("v", ["", "nan", "NA"])).collect()]
    assert got == [None, None, None, "NaN", "na", " nan", "x", None]


def test_first_or_null(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(first_or_null("v")).collect()] == ["a", None, None]


def test_epoch_seconds_drop_fractions(spark):
    df = spark.createDataFrame([(datetime(2000, 1, 1, 0, 0, 1, 900000),)], "t timestamp")
    assert df.select(to_epoch_seconds("t")).collect()[0][0] == 946684801
    assert df.select(F.lit(1)).count() == 1
