"""Stored figures that are kept current by what changed: market summaries and activity sketches."""

import datetime as dt

import pytest

from marketlake.operators import marts, reference_sql
from marketlake.plans import daily, runs
from marketlake.sources.schemas import DIM_STOCK, PRICE_FETCHES
from helpers import data_dir, duck, spark_rows

NOW = dt.datetime(2026, 1, 2, 9)


def bars(*rows):
    """Landed bars (id, stock, day, close, volume, hour of landing), made up for the test."""
    return [(i, code, dt.date(2024, 1, day), 1, 1, 1, close, volume, "primary", dt.datetime(2024, 2, 1, hour))
            for i, code, day, close, volume, hour in rows]


def test_summary_by_difference_equals_a_rebuild(spark, tmp_path):
    dim = spark.createDataFrame([(c, c, m, None, None, None, None, cap, NOW) for c, m, cap in (
        ("a", "KOSPI", 10), ("b", "KOSPI", None), ("c", "KOSDAQ", 7), ("d", None, 1))], DIM_STOCK)
    wh = daily.Warehouse(str(tmp_path))
    batches = [bars((1, "a", 2, 5, 100, 1), (2, "b", 2, 5, None, 1), (3, "c", 3, 5, None, 1), (4, "d", 2, 5, 9, 1), (5, "x", 2, 5, 9, 1)),
               bars((6, "a", 2, 5, 40, 2), (7, "b", 2, 5, 3, 2), (8, "a", 3, 6, 1, 2)),
               bars((9, "a", 2, 5, None, 3), (10, "b", 2, 9, None, 3), (1, "a", 2, 5, 100, 1))]
    for i, batch in enumerate(batches):
        rows = spark.createDataFrame(batch, PRICE_FETCHES)
        daily.merge_changes(rows, wh, lambda c, i=i: daily.add_to_summary(c, dim, wh, NOW, f"batch-{i}"))
        so_far = spark.createDataFrame([r for b in batches[:i + 1] for r in b], PRICE_FETCHES)
        want = spark_rows(marts.build_market_summary(marts.build_fact_daily_price(so_far), dim, NOW))
        assert spark_rows(wh.summary(spark)) == want


def test_a_batch_delivered_again_after_a_stop_counts_once(spark, tmp_path):
    dim = spark.createDataFrame([("a", "a", "KOSPI", None, None, None, None, 10, NOW)], DIM_STOCK)
    wh, rows = daily.Warehouse(str(tmp_path)), spark.createDataFrame(bars((1, "a", 2, 5, 100, 1)), PRICE_FETCHES)

    def stop(changes):
        daily.add_to_summary(changes, dim, wh, NOW, "batch-0")
        raise RuntimeError("stopped before the fact was written")

    with pytest.raises(RuntimeError):
        daily.merge_changes(rows, wh, stop)
    daily.merge_changes(rows, wh, lambda c: daily.add_to_summary(c, dim, wh, NOW, "batch-0"))
    assert [(r.total_stocks, r.total_volume) for r in wh.summary(spark).collect()] == [(1, 100)]
    assert wh.fact(spark).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_activity_is_within_five_percent(spark, folder):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in runs.run_period_market_activity(spark, data_dir(folder)).collect()}
    want = {r[:3]: r[3:] for r in duck(data_dir(folder)).execute(reference_sql.PERIOD_MARKET_ACTIVITY_SQL).fetchall()}
    assert got.keys() == want.keys() and want
    for key, (stocks, days, volume) in want.items():
        assert abs(got[key][0] - stocks) <= 0.05 * stocks and got[key][1:] == (days, volume)
