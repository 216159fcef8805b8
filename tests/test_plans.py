"""Physical plans: no Python evaluation, no Cartesian products, filters and pruning at the scan."""

import contextlib
import io
import re

import pytest

from coinlake.operators import cleaning
from coinlake.plans import lake_jobs, report_jobs
from coinlake.sources import landed
from helpers import data_dir

LAZY_JOBS = {
    **{n: getattr(lake_jobs, n) for n in (
        "coins_dim", "coin_metrics_fact", "google_trends_fact", "time_dim", "coin_metrics_report",
        "google_trends_report", "price_vs_interest_daily", "price_vs_interest_hourly",
        "earliest_joined_rows", "token_keyword_trends", "trends_with_calendar",
        "metrics_with_calendar", "metrics_with_coin_names", "null_price_rows", "null_trend_rows",
        "preview_coin_metrics",
    )},
    **{n: getattr(report_jobs, n) for n in (
        "orphan_fact_coins", "coins_without_facts", "duplicate_price_keys", "duplicate_trend_keys",
        "normalize_missing_values", "ingest_counts", "running_ingest_total", "shared_tickers",
        "latest_prices", "daily_price_bars", "daily_interest", "daily_price_interest",
        "daily_market_cap_rank", "daily_returns", "hourly_price_interest", "interest_lead_correlation",
        "interest_price_correlation", "coin_coverage_report", "price_gaps", "trend_gaps",
        "lake_summary", "approx_lake_profile", "approx_price_quantiles", "approx_daily_keywords",
        "watchlist_coins", "expand_keywords", "backfill_windows", "price_request_params",
        "resume_price_collection", "resume_trend_collection", "collection_status",
        "chart_samples", "align_chart_series", "response_ranges", "response_frequency",
        "usable_chart_responses", "next_windows", "parse_coin_docs", "normalize_interest",
        "usable_interest_responses",
    )},
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_plan_has_no_python_and_no_cartesian_product(spark, name):
    text = plan(LAZY_JOBS[name](spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in text]


@pytest.mark.parametrize("name", ["duplicate_price_keys", "duplicate_trend_keys"])
def test_duplicate_keys_hold_no_hash_table_of_all_rows(spark, name):
    text = plan(LAZY_JOBS[name](spark, data_dir("sf0.001")))
    tables = re.findall(r"^\(\d+\) HashAggregate", text, re.MULTILINE)
    assert len(tables) <= 2  # of the keys with several rows alone


def test_cleaning_reads_landed_prices_once(spark):
    text = plan(cleaning.clean_prices(landed.price_rows(spark, data_dir("sf0.001"))))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.MULTILINE)) == 1


def test_flagship_pushes_the_keyword_filter_and_prunes_columns(spark):
    text = plan(lake_jobs.price_vs_interest_daily(spark, data_dir("sf0.001")))
    assert "StringContains(keyword,token)" in text
    assert "source_file" not in text and "landed_at" not in text
    assert "block_time_in_minutes" not in text


def test_time_table_reads_only_the_date_columns(spark):
    text = plan(lake_jobs.time_dim(spark, data_dir("sf0.001")))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all(line == "ReadSchema: struct<date:string>" for line in scans)


def _exchanges(text: str, column: str = "") -> list[str]:
    """How the plan's exchanges divide rows; with ``column``, only exchanges of rows that have it."""
    found = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: (hashpartitioning\([^)]*\)|SinglePartition)", text)
    return [re.sub(r"#\d+L?", "", how) for rows, how in found if f"{column}#" in rows or not column]


def test_prices_are_shuffled_once_for_the_flagship_and_daily_reports(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        path = data_dir("sf0.001")
        flagship = plan(lake_jobs.price_vs_interest_daily(spark, path))
        assert _exchanges(flagship, "price") == ["hashpartitioning(coin_id, day, 8)"]
        bars = _exchanges(plan(report_jobs.daily_price_bars(spark, path)))
        assert bars == ["hashpartitioning(coin_id, day, 8)"]
        both = _exchanges(plan(report_jobs.daily_price_interest(spark, path)))
        assert both == ["hashpartitioning(coin_id, day, 8)"] * 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
