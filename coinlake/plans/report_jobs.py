"""Read-only jobs over a data folder: reports, profiles, collection plans and responses.

Each takes ``(spark, data_dir)`` and returns a lazy DataFrame. Parameters that a
scheduler would pass (cut-offs, end of the collection range) are keyword arguments with
the values the lake's daily run uses.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coinlake import schemas
from coinlake.operators import charts, collection, documents, market, model, profiles, reports
from coinlake.operators.collection import UTC
from coinlake.operators.interest_scale import rescale_interest as put_on_one_scale
from coinlake.operators.modeling import price_model_training as train_price_model
from coinlake.operators.series import BUCKET, bucket_of
from coinlake.operators.status import collection_status as status_per_coin
from coinlake.operators.walk import collection_walk as walk_history
from coinlake.plans.lake_jobs import _coins, _prices, _trends, _typed_prices, _typed_trends
from coinlake.plans.lake_jobs import time_dim
from coinlake.session import job_dir, use_lake_time_zone
from coinlake.sources import landed

# End of the collection range the planning jobs use.
COLLECTION_END = datetime(2025, 1, 1, tzinfo=UTC)
# Missing-value words of the metadata CSV that some readers treat as NULL.
MISSING_VALUE_TOKENS = ("", "nan", "NA")


def _landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    use_lake_time_zone(spark)
    return landed.read_landed(spark, data_dir, table)


# --- reports over the facts -------------------------------------------------------------


def orphan_fact_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact coins with no metadata row, and the fact rows each would lose in joins."""
    return reports.orphan_fact_coins(
        _prices(spark, data_dir), _trends(spark, data_dir), _coins(spark, data_dir)
    )


def coins_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension coins with neither price nor interest rows."""
    return reports.coins_without_facts(
        _coins(spark, data_dir), _typed_prices(spark, data_dir), _typed_trends(spark, data_dir)
    )


def _by_coin_day() -> dict:
    """Facts partitioned for a grouping by coin and UTC day (one shuffle for both steps)."""
    return model.clustered_by_bucket("day", "coin_id")


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(coin, instant) keys with several price rows, and how many prices they disagree on."""
    return reports.duplicate_price_keys(_typed_prices(spark, data_dir))


def duplicate_trend_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(coin, instant, keyword) keys with several scores, and the score spread."""
    return reports.duplicate_trend_keys(_typed_trends(spark, data_dir))


def normalize_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata rows with the words '', 'nan' and 'NA' turned into NULL."""
    return reports.normalize_missing_values(
        _landed(spark, data_dir, "coin_meta"), MISSING_VALUE_TOKENS
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed interest rows per coin and keyword, per coin, and in total."""
    return reports.ingest_counts(_landed(spark, data_dir, "trend_rows"))


def running_ingest_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative landed price rows, file by file in landing order."""
    return reports.running_ingest_total(_landed(spark, data_dir, "price_rows"))


def shared_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers held by several coins, whose search keywords collide."""
    return reports.shared_tickers(_coins(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows at each coin's latest price instant."""
    return reports.latest_prices(_typed_prices(spark, data_dir))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low, close and sample count per coin."""
    return reports.daily_price_bars(_prices(spark, data_dir, **_by_coin_day()))


def daily_market_cap_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's end-of-day market cap and its rank among the coins of that day."""
    return reports.daily_market_cap_rank(_prices(spark, data_dir, **_by_coin_day()))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close, log return and 7-return volatility per coin."""
    return reports.daily_returns(_prices(spark, data_dir, **_by_coin_day()))


def daily_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean score and scored hours per coin and keyword."""
    return reports.daily_interest(_trends(spark, data_dir, **_by_coin_day()))


def daily_price_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and UTC day: mean price beside mean 'token' interest."""
    return reports.daily_price_interest(
        _prices(spark, data_dir, **_by_coin_day()), _trends(spark, data_dir, **_by_coin_day())
    )


def hourly_price_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and UTC hour: mean price beside mean 'token' interest."""
    by_coin_hour = model.clustered_by_bucket("hour", "coin_id")
    return reports.hourly_price_interest(
        _prices(spark, data_dir, **by_coin_hour), _trends(spark, data_dir, **by_coin_hour)
    )


def interest_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin: correlation of a day's 'token' interest with the next day's price change."""
    return reports.interest_lead_correlation(
        _prices(spark, data_dir, **_by_coin_day()), _trends(spark, data_dir, **_by_coin_day())
    )


def interest_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin: correlation of daily 'token' interest with the daily mean price."""
    return reports.interest_price_correlation(
        _prices(spark, data_dir, **_by_coin_day()), _trends(spark, data_dir, **_by_coin_day())
    )


def coin_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin: rows, instants, span, days covered and largest gap."""
    fact = _prices(spark, data_dir, cluster_by=("coin_id", BUCKET), derived={BUCKET: bucket_of()})
    return reports.coin_coverage_report(fact, partitioned=True)


def price_gaps(spark: SparkSession, data_dir: str, threshold_hours: float = 2.0) -> DataFrame:
    """Holes longer than a threshold in each coin's price series."""
    return reports.price_gaps(_typed_prices(spark, data_dir), threshold_hours)


def trend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing hours in each coin-keyword interest series."""
    return reports.trend_gaps(_typed_trends(spark, data_dir))


# --- profiles -----------------------------------------------------------------------


def lake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of the three raw inputs as read and the four lake tables as built."""
    return profiles.lake_summary(
        {
            "raw_meta": _landed(spark, data_dir, "coin_meta"),
            "raw_prices": _landed(spark, data_dir, "price_rows").select(*schemas.PRICE_CSV_COLUMNS),
            "raw_trends": _landed(spark, data_dir, "trend_rows").select(*schemas.TREND_CSV_COLUMNS),
            "coins": _coins(spark, data_dir),
            "coin_metrics": _prices(spark, data_dir),
            "google_trends": _trends(spark, data_dir),
            "time": time_dim(spark, data_dir),
        }
    )


def approx_lake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every fact column."""
    return profiles.approx_lake_profile(_prices(spark, data_dir), _trends(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per coin."""
    return profiles.approx_price_quantiles(_prices(spark, data_dir))


def approx_daily_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct scored keywords and exact rows per UTC day."""
    return profiles.approx_daily_keywords(_trends(spark, data_dir))


# --- collection planning ------------------------------------------------------------


def watchlist_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coins to collect, each once, in collection order."""
    return collection.watchlist_coins(_landed(spark, data_dir, "watchlists"))


def expand_keywords(spark: SparkSession, data_dir: str, end: datetime = COLLECTION_END) -> DataFrame:
    """Two search terms per coin and ticker over the collection range."""
    return collection.expand_keywords(_coins(spark, data_dir), collection.TREND_HISTORY_START, end)


def backfill_windows(spark: SparkSession, data_dir: str, end: datetime = COLLECTION_END) -> DataFrame:
    """Consecutive 80-day price request windows per watched coin."""
    return collection.backfill_windows(
        _landed(spark, data_dir, "watchlists"), collection.PRICE_HISTORY_START, end
    )


def price_request_params(
    spark: SparkSession, data_dir: str, end: datetime = COLLECTION_END, currency: str = "USD"
) -> DataFrame:
    """Market-chart request parameters of the backfill windows."""
    return collection.price_request_params(backfill_windows(spark, data_dir, end), currency)


def resume_price_collection(
    spark: SparkSession, data_dir: str, end: datetime = COLLECTION_END
) -> DataFrame:
    """Where price collection resumes per watched coin."""
    return collection.resume_price_collection(
        _landed(spark, data_dir, "watchlists"),
        _typed_prices(spark, data_dir),
        collection.PRICE_HISTORY_START,
        end,
    )


def resume_trend_collection(
    spark: SparkSession, data_dir: str, end: datetime = COLLECTION_END
) -> DataFrame:
    """Where interest collection resumes per coin and keyword."""
    return collection.resume_trend_collection(
        expand_keywords(spark, data_dir, end), _typed_trends(spark, data_dir)
    )


def collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched coin: metadata, a good document, prices and interest collected so far."""
    return status_per_coin(
        _landed(spark, data_dir, "watchlists"),
        _landed(spark, data_dir, "coin_meta"),
        documents.parse_coin_docs(_landed(spark, data_dir, "coin_docs")),
        _prices(spark, data_dir),
        _trends(spark, data_dir),
    )


# --- landed responses ---------------------------------------------------------------


def chart_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each market-chart series."""
    return charts.chart_samples(_landed(spark, data_dir, "chart_responses"))


def align_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, market-cap and volume series aligned on (instant, occurrence)."""
    return charts.align_chart_series(_landed(spark, data_dir, "chart_responses"))


def response_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last instant and sample count per market-chart response."""
    return charts.response_ranges(_landed(spark, data_dir, "chart_responses"))


def response_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly or daily class of each market-chart response by its first gap."""
    return charts.response_frequency(_landed(spark, data_dir, "chart_responses"))


def usable_chart_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-chart responses marked usable, or the reason they are not."""
    return charts.usable_chart_responses(_landed(spark, data_dir, "chart_responses"))


def next_windows(spark: SparkSession, data_dir: str, end: datetime = COLLECTION_END) -> DataFrame:
    """The follow-up request for each answered market-chart request."""
    return charts.next_windows(_landed(spark, data_dir, "chart_responses"), end)


def parse_coin_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten metadata fields of every good coin document."""
    return documents.parse_coin_docs(_landed(spark, data_dir, "coin_docs"))


def normalize_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-interest responses as long rows of date, score and keyword."""
    return documents.normalize_interest(_landed(spark, data_dir, "interest_responses"))


def usable_interest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-interest responses marked usable, or the reason they are not."""
    return documents.usable_interest_responses(_landed(spark, data_dir, "interest_responses"))


# --- walks and models ----------------------------------------------------------------


def collection_walk(spark: SparkSession, data_dir: str, end: datetime = COLLECTION_END) -> DataFrame:
    """Each coin's price history walked request by request through the landed responses."""
    return walk_history(_landed(spark, data_dir, "chart_responses"), end)


def price_model_training(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the next-day price model; its predictions for the days after those it learned from."""
    path = model_dir or job_dir(spark, "price_model")
    return train_price_model(_prices(spark, data_dir), _trends(spark, data_dir), path)


def price_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly model inputs of the 'core' coins beside the change of the whole market, with the next close as target."""
    watchlists = _landed(spark, data_dir, "watchlists")
    return market.price_model_inputs(_typed_prices(spark, data_dir), _trends(spark, data_dir), watchlists)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily index of the 'market' coins, weighted by market cap."""
    return market.market_index(_typed_prices(spark, data_dir), _landed(spark, data_dir, "watchlists"))


def interest_surge_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average price path before and after surges of search interest."""
    return market.interest_surge_study(_landed(spark, data_dir, "model_hours"))


def rescale_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-interest scores with the weekly pulls of each file on one scale."""
    return put_on_one_scale(_landed(spark, data_dir, "trend_rows"))
