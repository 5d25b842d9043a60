"""Every table-level query against its DuckDB reference SQL, on clean and on odd tables."""

import pytest

from marketlake.operators import reference_sql as R
from marketlake.plans import runs

from helpers import assert_same, data_dir, duck

CASES = [
    (runs.run_latest_snapshot, R.LATEST_SNAPSHOT_SQL),
    (runs.run_one_sector_per_stock, R.ONE_SECTOR_PER_STOCK_SQL),
    (runs.run_clean_numeric, R.CLEAN_NUMERIC_SQL),
    (runs.run_build_dim_stock, R.BUILD_DIM_STOCK_SQL),
    (runs.run_latest_bars, R.LATEST_BARS_SQL),
    (runs.run_build_fact_daily_price, R.BUILD_FACT_DAILY_PRICE_SQL),
    (runs.run_build_market_summary, R.BUILD_MARKET_SUMMARY_SQL),
    (runs.run_sector_daily_summary, R.SECTOR_DAILY_SUMMARY_SQL),
    (runs.run_fact_with_stock, R.FACT_WITH_STOCK_SQL),
    (runs.run_orphan_bars, R.ORPHAN_BARS_SQL),
    (runs.run_stale_listings, R.STALE_LISTINGS_SQL),
    (runs.run_price_revisions, R.PRICE_REVISIONS_SQL),
    (runs.run_fact_gaps, R.FACT_GAPS_SQL),
    (runs.run_weekly_monthly_bars, R.WEEKLY_MONTHLY_BARS_SQL),
    (runs.run_summaries_as_of_date, R.SUMMARIES_AS_OF_DATE_SQL),
    (runs.run_quality_gate, R.QUALITY_GATE_SQL),
    (runs.run_bars_from_flat, R.BARS_FROM_FLAT_SQL),
    (runs.run_price_rejects, R.PRICE_REJECTS_SQL),
    (runs.run_trailing_bars, R.TRAILING_BARS_SQL),
    (runs.run_target_universe, R.TARGET_UNIVERSE_SQL),
    (runs.run_target_universe_fallback, R.TARGET_UNIVERSE_FALLBACK_SQL),
    (runs.run_ingest_daily_bars, R.INGEST_DAILY_BARS_SQL),
    (runs.run_list_stocks, R.LIST_STOCKS_SQL),
    (runs.run_get_stock, R.GET_STOCK_SQL),
    (runs.run_stock_prices, R.STOCK_PRICES_SQL),
    (runs.run_market_summaries, R.MARKET_SUMMARIES_SQL),
    (runs.run_quality_logs, R.QUALITY_LOGS_SQL),
    (runs.run_contract_violations, R.CONTRACT_VIOLATIONS_SQL),
    (runs.run_listing_quality_suite, R.LISTING_QUALITY_SUITE_SQL),
    (runs.run_price_quality_suite, R.PRICE_QUALITY_SUITE_SQL),
    (runs.run_summary_quality_suite, R.SUMMARY_QUALITY_SUITE_SQL),
    (runs.run_check_row_count, R.CHECK_ROW_COUNT_SQL),
    (runs.run_check_null_ratio, R.CHECK_NULL_RATIO_SQL),
    (runs.run_check_freshness, R.CHECK_FRESHNESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql):
    base = data_dir(folder)
    assert_same(run(spark, base), duck(base), sql)
