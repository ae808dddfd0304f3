import datetime as dt

from pyspark.sql import functions as F

from ledgerframe.functions import (
    calendar_days,
    day_after,
    first_token,
    join_strict,
    month_first_date,
    name_key,
    parse_month_first,
    round_ratio_half_away,
    safe_divide,
    weekday_name,
)


def test_name_key_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("ABC1234",), ("abc1234 ",), (" abc1234",), (None,)], "u string")
    keys = [r[0] for r in df.select(name_key("u")).collect()]
    assert keys == ["abc1234", "abc1234", " abc1234", None]


def test_first_token(spark):
    df = spark.createDataFrame([("A,B",), ("A",), (",B",), (None,), ("A ,B,C",)], "s string")
    assert [r[0] for r in df.select(first_token("s")).collect()] == ["A", "A", "", None, "A "]


def test_join_strict_null_makes_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(join_strict("x", "y", sep=" ")).collect()] == ["a b", None]


def test_calendar_days_counts_midnights(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 0, 1)),
            (dt.datetime(2020, 1, 1, 0, 0), dt.datetime(2020, 1, 1, 23, 59)),
            (dt.datetime(2019, 12, 31, 12, 0), dt.datetime(2020, 3, 1, 12, 0)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(calendar_days("a", "b")).collect()] == [1, 0, 61]


def test_weekday_name_is_full_english(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 3, 10, 0),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(weekday_name("t")).collect()] == ["Wednesday", None]


def test_parse_month_first_and_day_after(spark):
    d = parse_month_first("1/1/2019")
    assert d == dt.date(2019, 1, 1)
    assert parse_month_first("12/31/2020") == dt.date(2020, 12, 31)
    df = spark.createDataFrame(
        [(dt.datetime(2019, 1, 1, 23, 59, 59),), (dt.datetime(2019, 1, 2, 0, 0),)], "t timestamp_ntz"
    )
    assert [r[0] for r in df.select(F.col("t") < day_after(d)).collect()] == [True, False]


def test_round_ratio_half_away_is_exact(spark):
    # 1/8 = 0.125 lands exactly on a half at two places: away from zero gives 0.13.
    df = spark.createDataFrame(
        [(1, 8), (-1, 8), (2, 3), (5, 0), (None, 3), (1005, 1000)], "n long, d long"
    )
    got = [r[0] for r in df.select(round_ratio_half_away("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 0.67, None, None, 1.01]


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [0.25, None, None]


def test_month_first_date_column(spark):
    df = spark.createDataFrame([("1/1/2019",), ("12/31/2020",), ("2019-01-01",), (None,)], "s string")
    got = [r[0] for r in df.select(month_first_date("s")).collect()]
    assert got == [dt.date(2019, 1, 1), dt.date(2020, 12, 31), None, None]
