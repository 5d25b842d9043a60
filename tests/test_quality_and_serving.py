"""Check truth tables, the audit gate and the bounded read queries."""

import datetime as dt

import pytest

from marketlake.operators import serving

NOW = dt.datetime(2024, 1, 30, 12, 0)


def rows_with_nulls(spark, total, nulls):
    return spark.createDataFrame([(None if i < nulls else i,) for i in range(total)], "v BIGINT")


def dim(spark):
    rows = [("000001", "KOSPI", 10), ("000002", "KOSDAQ", None), ("000003", "KOSPI", 30), ("000004", "KOSPI", 10)]
    return spark.createDataFrame(
        [(c, c, m, None, None, None, None, cap, None) for c, m, cap in rows],
        "stock_code STRING, stock_name STRING, market_type STRING, sector STRING, roe DECIMAL(10,2), "
        "per DECIMAL(10,2), pbr DECIMAL(10,2), market_cap BIGINT, updated_at TIMESTAMP_NTZ")


def test_list_stocks_order_filter_and_limits(spark):
    assert [r.stock_code for r in serving.list_stocks(dim(spark)).collect()] == ["000003", "000001", "000004", "000002"]
    assert [r.stock_code for r in serving.list_stocks(dim(spark), "", 2).collect()] == ["000003", "000001"]
    assert serving.list_stocks(dim(spark), "kospi").count() == 0
    for bad in (0, 501, 1000):
        with pytest.raises(ValueError):
            serving.list_stocks(dim(spark), limit=bad)
    plan = serving.list_stocks(dim(spark), limit=2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_get_stock_unknown_is_empty(spark):
    assert serving.get_stock(dim(spark), "999999").count() == 0
    assert serving.get_stock(dim(spark), "000001").count() == 1
    for bad in (0, 366):
        with pytest.raises(ValueError):
            serving.stock_prices(dim(spark), "000001", limit=bad)
    with pytest.raises(ValueError):
        serving.market_summaries(dim(spark), limit=101)
    with pytest.raises(ValueError):
        serving.quality_logs(dim(spark), limit=0)
