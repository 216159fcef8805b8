"""Declared schemas of the landed inputs and the lake tables. No type is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# Column order of the metadata CSV the collector writes.
META_COLUMNS = (
    "id",
    "symbol",
    "name",
    "block_time_in_minutes",
    "hashing_algorithm",
    "genesis_date",
    "twitter_screen_name",
    "subreddit_url",
    "description",
    "github_url",
)


def price_csv_columns(currency: str = "usd") -> tuple[str, ...]:
    """Columns of a price CSV, whose measures are named after their currency."""
    c = currency.lower()
    return ("date", f"price_{c}", f"mcap_{c}", f"volume_{c}", "coin_id")


PRICE_CSV_COLUMNS = price_csv_columns()
TREND_CSV_COLUMNS = ("_c0", "date", "keyword_interest", "keyword", "coin_id")

# Landed CSV content: every field a string, as a CSV reader returns it.
RAW_META = _strings(*META_COLUMNS)
RAW_PRICES_CSV = _strings(*PRICE_CSV_COLUMNS)
RAW_TRENDS_CSV = _strings(*TREND_CSV_COLUMNS)

# Landed rows as stored: the CSV fields plus where and when the file landed.
LANDING_FIELDS = [StructField("source_file", StringType()), StructField("landed_at", TimestampType())]
PRICE_ROWS = StructType(RAW_PRICES_CSV.fields + LANDING_FIELDS)
TREND_ROWS = StructType(RAW_TRENDS_CSV.fields + LANDING_FIELDS)

WATCHLISTS = StructType(
    [
        StructField("list_name", StringType()),
        StructField("position", IntegerType()),
        StructField("coin_id", StringType()),
    ]
)

COIN_DOCS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("coin_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

CHART_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("coin_id", StringType()),
        StructField("currency", StringType()),
        StructField("request_start", TimestampType()),
        StructField("request_end", TimestampType()),
        StructField("attempt", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

INTEREST_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("coin_id", StringType()),
        StructField("keyword", StringType()),
        StructField("request_start", TimestampType()),
        StructField("request_end", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# Prepared hourly inputs of the price model.
MODEL_HOURS = StructType(
    [StructField("coin_id", StringType()), StructField("hour", TimestampType())]
    + [StructField(c, DoubleType()) for c in ("close", "token_interest", "coin_interest")]
)

LANDED_TABLES = {
    "watchlists": WATCHLISTS,
    "coin_meta": RAW_META,
    "coin_docs": COIN_DOCS,
    "price_rows": PRICE_ROWS,
    "trend_rows": TREND_ROWS,
    "chart_responses": CHART_RESPONSES,
    "interest_responses": INTEREST_RESPONSES,
    "model_hours": MODEL_HOURS,
}

# JSON payloads, only the fields the lake keeps.
CHART_BODY = StructType(
    [
        StructField("prices", ArrayType(ArrayType(DoubleType()))),
        StructField("market_caps", ArrayType(ArrayType(DoubleType()))),
        StructField("total_volumes", ArrayType(ArrayType(DoubleType()))),
    ]
)

COIN_DOC_BODY = StructType(
    [
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("block_time_in_minutes", DoubleType()),
        StructField("hashing_algorithm", StringType()),
        StructField("genesis_date", StringType()),
        StructField("description", StructType([StructField("en", StringType())])),
        StructField(
            "links",
            StructType(
                [
                    StructField("twitter_screen_name", StringType()),
                    StructField("subreddit_url", StringType()),
                    StructField(
                        "repos_url",
                        StructType([StructField("github", ArrayType(StringType()))]),
                    ),
                ]
            ),
        ),
    ]
)

# Lake tables.
COINS = _strings(
    "coin_id", "ticker", "name", "description", "twitter_account", "subreddit_url", "github_url"
)
COIN_METRICS = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("recorded_at", TimestampType()),
        StructField("currency", StringType()),
        StructField("price", DoubleType()),
        StructField("market_cap", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)
GOOGLE_TRENDS = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("recorded_at", TimestampType()),
        StructField("keyword", StringType()),
        StructField("trend_value", IntegerType()),
    ]
)
TIME = StructType(
    [StructField("recorded_at", TimestampType())]
    + [StructField(n, IntegerType()) for n in ("hour", "day", "week", "month", "year", "weekday")]
)
COIN_METRICS_BY_DATE = StructType(COIN_METRICS.fields + [StructField("recorded_date", DateType())])

# Fact rows set aside by a clean build.
QUARANTINE = StructType(
    [StructField("table_name", StringType()), StructField("reason", StringType()), *COIN_METRICS.fields, *GOOGLE_TRENDS.fields[2:]]
)

LAKE_TABLES = {
    "coins": COINS,
    "coin_metrics": COIN_METRICS,
    "google_trends": GOOGLE_TRENDS,
    "time": TIME,
}
