"""Column expressions: numeric cleaning, tickers, dates, change rates and means."""

import datetime as dt
from decimal import Decimal


from marketlake.functions.columns import (clean_ratio, clean_whole, exact_mean, guarded_ratio,
                                          leading_date, ticker, to_whole)


def test_clean_numeric_cases(spark):
    cases = [
        ("500,000", Decimal("500000.00"), 500000), ("10.5", Decimal("10.50"), 10),
        ("N/A", None, None), ("0.005", Decimal("0.01"), 0), ("-5.61", Decimal("-5.61"), -5),
        ("1,2,3", Decimal("123.00"), 123), ("12.30%", None, None), ("-", None, None),
        ("1.2.3", None, None), ("∞", None, None), ("", None, None), (None, None, None),
        (" 12.30 ", Decimal("12.30"), 12), ("\t12.30　", Decimal("12.30"), 12),
        ("123456789.00", None, 123456789), ("-0.005", Decimal("-0.01"), 0),
        ("99999999.995", None, 99999999), ("0.0049999", Decimal("0.00"), 0),
        ("99999999999999999999", None, None), ("+7", Decimal("7.00"), 7), ("-0.5", Decimal("-0.50"), 0),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v STRING")
    got = df.select(clean_ratio("v").alias("r"), clean_whole("v").alias("w")).collect()
    assert [(r.r, r.w) for r in got] == [(c[1], c[2]) for c in cases]


def test_ticker_suffix(spark):
    df = spark.createDataFrame([("005930", "KOSPI"), ("247540", "KOSDAQ"), ("000000", None)],
                               "code STRING, market STRING")
    got = [r[0] for r in df.select(ticker("code", "market")).collect()]
    assert got == ["005930.KS", "247540.KQ", "000000.KQ"]


def test_leading_date_and_whole(spark):
    df = spark.createDataFrame([("2024-01-02 00:00:00+09:00", 72987.9), ("2024-01-02T00:00:00+09:00", -0.5),
                                ("2024-13-40 00:00:00", float("nan")), ("junk", None), ("2024-01-02", 1e30)],
                               "ts STRING, v DOUBLE")
    got = df.select(leading_date("ts").alias("d"), to_whole("v").alias("w")).collect()
    assert [r.d for r in got] == [dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None, dt.date(2024, 1, 2)]
    assert [r.w for r in got] == [72987, 0, None, None, None]


def test_change_rate_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(33000, 32000), (3100, 3200), (500, 0), (None, 10), (10, None), (1, -5)],
                               "c BIGINT, p BIGINT")
    got = [r[0] for r in df.select(guarded_ratio("c", "p")).collect()]
    assert got == [Decimal("0.0313"), Decimal("-0.0313"), None, None, None, None]


def test_exact_mean_rounds_once(spark):
    # 100 hundredths over 20001 values: a six-place intermediate would round to 0.01.
    rows = [(Decimal("1.00"),)] + [(Decimal("0.00"),)] * 20000
    df = spark.createDataFrame(rows, "x DECIMAL(10,2)")
    assert df.agg(exact_mean("x")).first()[0] == Decimal("0.00")
    assert spark.createDataFrame([(None,)], "x DECIMAL(10,2)").agg(exact_mean("x")).first()[0] is None
    halves = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),)], "x DECIMAL(10,2)")
    assert halves.agg(exact_mean("x")).first()[0] == Decimal("0.01")
    neg = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),)], "x DECIMAL(10,2)")
    assert neg.agg(exact_mean("x")).first()[0] == Decimal("-0.01")
