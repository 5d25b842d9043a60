"""A hand-derived end-to-end case: listing, sectors and prices to dimension, fact and summary."""

import datetime as dt
from decimal import Decimal

from marketlake.operators import marts
from marketlake.sources.schemas import LISTING_SNAPSHOTS, PRICE_FETCHES, SECTOR_MEMBERSHIPS

NOW = dt.datetime(2026, 3, 24, 18, 0)


def d(day):
    return dt.date(2026, 3, day)


def ts(day):
    return dt.datetime(2026, 3, day, 16, 0)


def listing(spark):
    rows = [
        (1, "000001", "Alpha", "KOSPI", "9.00", "11.00", "1.00", "900", ts(20)),
        (2, "000001", "Alpha", "KOSPI", "10.50", "12.30", "1.50", "500,000", ts(23)),
        (3, "000002", "Beta", "KOSPI", "-5.61", "N/A", "2.01", "1,000", ts(23)),
        (4, "000003", "Gamma", "KOSDAQ", "N/A", "N/A", "N/A", "N/A", ts(23)),
        (5, "000004", "Delta", None, "1", "1", "1", "7", ts(23)),
        (6, None, "Orphan", "KOSPI", "1", "1", "1", "7", ts(23)),
        (2, "000001", "Alpha", "KOSPI", "10.50", "12.30", "1.50", "500,000", ts(23)),  # a replayed row
    ]
    full = [dict(id=r[0], stock_code=r[1], stock_name=r[2], market_type=r[3], roe=r[4], per=r[5],
                 pbr=r[6], market_cap=r[7], ingested_at=r[8]) for r in rows]
    return spark.createDataFrame([tuple(x.get(f.name) for f in LISTING_SNAPSHOTS.fields) for x in full],
                                 LISTING_SNAPSHOTS)


def sectors(spark):
    rows = [(1, "Tools", "000001", "Alpha", None, ts(23)), (2, "Chips", "000001", "Alpha", None, ts(23)),
            (3, "Games", "000003", "Gamma", None, ts(23))]
    return spark.createDataFrame(rows, SECTOR_MEMBERSHIPS)


def prices(spark):
    rows = [
        (1, "000001", d(20), 32000, 100, ts(20)), (2, "000001", d(23), 32500, 150, ts(23)),
        (3, "000001", d(23), 33000, 200, ts(24)), (4, "000002", d(20), 0, 10, ts(20)),
        (5, "000002", d(23), 500, 20, ts(23)), (6, "000003", d(20), 3200, 1, ts(20)),
        (7, "000003", d(23), 3100, 2, ts(23)), (8, "000004", d(23), 10, 5, ts(23)),
        (9, "000009", d(23), 10, 5, ts(23)), (3, "000001", d(23), 33000, 200, ts(24)),
    ]
    return spark.createDataFrame(
        [(i, c, t, None, None, None, close, vol, "primary", at) for i, c, t, close, vol, at in rows], PRICE_FETCHES)


def test_dimension(spark):
    dim = {r.stock_code: r for r in marts.build_dim_stock(listing(spark), sectors(spark), NOW).collect()}
    assert sorted(dim) == ["000001", "000002", "000003", "000004"]
    assert (dim["000001"].sector, dim["000001"].market_cap, dim["000001"].per) == ("Chips", 500000, Decimal("12.30"))
    assert (dim["000002"].sector, dim["000002"].per, dim["000002"].roe) == (None, None, Decimal("-5.61"))
    assert dim["000003"].sector == "Games" and dim["000003"].roe is None
    assert dim["000004"].market_type is None and dim["000004"].updated_at == NOW


def test_fact_change_rates(spark):
    fact = {(r.stock_code, r.trade_date): r for r in marts.build_fact_daily_price(prices(spark)).collect()}
    assert len(fact) == 8
    assert fact[("000001", d(20))].change_rate is None
    assert (fact[("000001", d(23))].close, fact[("000001", d(23))].change_rate) == (33000, Decimal("0.0313"))
    assert fact[("000002", d(23))].change_rate is None
    assert fact[("000003", d(23))].change_rate == Decimal("-0.0313")


def test_market_summary(spark):
    fact = marts.build_fact_daily_price(prices(spark))
    dim = marts.build_dim_stock(listing(spark), None, NOW)
    got = sorted((r.trade_date, r.market_type, r.total_stocks, r.avg_per, r.avg_pbr, r.avg_roe, r.total_volume,
                  r.total_market_cap) for r in marts.build_market_summary(fact, dim, NOW).collect())
    assert got == sorted([
        (d(23), "KOSPI", 2, Decimal("12.30"), Decimal("1.76"), Decimal("2.45"), 220, 501000),
        (d(23), "KOSDAQ", 1, None, None, None, 2, None),
        (d(20), "KOSPI", 2, Decimal("12.30"), Decimal("1.76"), Decimal("2.45"), 110, 501000),
        (d(20), "KOSDAQ", 1, None, None, None, 1, None),
    ])


def test_result_does_not_depend_on_partitioning(spark):
    fact = marts.build_fact_daily_price(prices(spark))
    again = marts.build_fact_daily_price(prices(spark).repartition(7).sortWithinPartitions("id"))
    assert sorted(fact.collect()) == sorted(again.collect())


def test_orphans_and_latest_bars(spark):
    fact = marts.build_fact_daily_price(prices(spark))
    dim = marts.build_dim_stock(listing(spark), None, NOW)
    orphans = {r.stock_code: (r.reason, r.bars) for r in marts.orphan_bars(fact, dim).collect()}
    assert orphans == {"000004": ("no_market", 1), "000009": ("unknown_stock", 1)}
    latest = {(r.stock_code, r.trade_date): (r.id, r.versions) for r in marts.latest_bars(prices(spark)).collect()}
    assert latest[("000001", d(23))] == (3, 2)
