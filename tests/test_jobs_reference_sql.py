"""The writing jobs against reference SQL: their stored results must equal what SQL states."""

import pytest

from marketlake.operators import reference_sql as R
from marketlake.plans import runs

from helpers import assert_same, data_dir, duck

CASES = [
    (runs.run_daily_summary_refresh, R.DAILY_SUMMARY_REFRESH_SQL),
    (runs.run_daily_price_refresh, R.DAILY_PRICE_REFRESH_SQL),
    (runs.run_replace_trade_dates, R.REPLACE_TRADE_DATES_SQL),
    (runs.run_refresh_fact_incremental, R.REFRESH_FACT_INCREMENTAL_SQL),
    (runs.run_apply_price_corrections, R.APPLY_PRICE_CORRECTIONS_SQL),
    (runs.run_refresh_summary_dates, R.REFRESH_SUMMARY_DATES_SQL),
    (runs.run_dimension_history, R.DIMENSION_HISTORY_SQL),
    (runs.run_quarantine_impossible_bars, R.QUARANTINE_IMPOSSIBLE_BARS_SQL),
    (runs.run_compact_landed_prices, R.COMPACT_LANDED_PRICES_SQL),
    (runs.run_sector_daily_summary_stream, R.SECTOR_DAILY_SUMMARY_SQL),
    (runs.run_append_raw_batch, R.APPEND_RAW_BATCH_SQL),
    (runs.run_landing_run_checks, R.LANDING_RUN_CHECKS_SQL),
    (runs.run_latest_snapshot_stream, R.LATEST_SNAPSHOT_SQL),
    (runs.run_market_summary_stream, R.BUILD_MARKET_SUMMARY_SQL),
    (runs.run_ingest_daily_bars_stream, R.INGEST_DAILY_BARS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_job_matches_reference_sql(spark, folder, run, sql):
    base = data_dir(folder)
    assert_same(run(spark, base), duck(base), sql)
