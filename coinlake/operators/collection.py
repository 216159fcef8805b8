"""What is left to collect: watch lists, search terms, request windows and resume points.

The collectors call rate-limited APIs one request at a time; their planning is done here
as tables for all coins at once, so a scheduler can hand out requests in parallel.
All times are UTC; parameters are Python datetimes with a zone.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from coinlake.functions import to_epoch_seconds
from coinlake.operators.model import with_facts_sql

UTC = timezone.utc
PRICE_HISTORY_START = datetime(2000, 1, 1, tzinfo=UTC)
TREND_HISTORY_START = datetime(2021, 6, 1, tzinfo=UTC)
WINDOW_DAYS = 80
KEYWORD_SUFFIXES = ("token", "coin")
# Order in which the watch lists are walked.
LIST_ORDER = ("core", "market")

_MICROS_PER_DAY = 86_400 * 1_000_000


def _micros(ts: datetime) -> int:
    ts = ts if ts.tzinfo else ts.replace(tzinfo=UTC)
    delta = ts - datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def watched_coins(watchlists: DataFrame) -> DataFrame:
    return watchlists.select("coin_id").where(F.col("coin_id").isNotNull()).distinct()


def watchlist_coins(watchlists: DataFrame, list_order=LIST_ORDER) -> DataFrame:
    """One row per watched coin: its 1-based collection order and how many lists hold it.

    Lists are walked in ``list_order``, each by position; a coin's order is that of its
    first appearance. Watch lists grow with the coin universe only, so the final global
    numbering runs over one row per coin.
    """
    rank = F.lit(len(list_order))
    for i, name in reversed(list(enumerate(list_order))):
        rank = F.when(F.col("list_name") == name, F.lit(i)).otherwise(rank)
    firsts = (
        watchlists.where(F.col("coin_id").isNotNull())
        .groupBy("coin_id")
        .agg(
            F.min(F.struct(rank.alias("r"), F.col("list_name"), F.col("position"))).alias("_first"),
            F.count_distinct("list_name").cast(IntegerType()).alias("lists"),
        )
    )
    order = Window.orderBy("_first", "coin_id")
    return firsts.select(
        "coin_id",
        F.row_number().over(order).cast(IntegerType()).alias("collect_order"),
        "lists",
    )


def expand_keywords(
    coins: DataFrame, start: datetime = TREND_HISTORY_START, end: datetime | None = None
) -> DataFrame:
    """Two search terms per (coin, ticker): '<ticker> token' and '<ticker> coin'.

    The ticker is copied exactly, so 'nan token' and 'NA coin' are valid terms.
    """
    end = end or datetime.now(UTC)
    return (
        coins.select("coin_id", "ticker")
        .where(F.col("ticker").isNotNull() & F.col("coin_id").isNotNull())
        .select(
            "coin_id",
            F.explode(
                F.array(*[F.concat("ticker", F.lit(f" {s}")) for s in KEYWORD_SUFFIXES])
            ).alias("keyword"),
            F.lit(start).alias("start_date"),
            F.lit(end).alias("end_date"),
        )
        .distinct()
    )


def backfill_windows(
    watchlists: DataFrame,
    start: datetime = PRICE_HISTORY_START,
    end: datetime | None = None,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Consecutive ``days``-day request windows from ``start`` to ``end`` per watched coin.

    Window k spans [start + k*days, min(start + (k+1)*days, end)). The window count
    depends only on the parameters, so the grid is a generated sequence per coin.
    """
    end = end or datetime.now(UTC)
    start_us, end_us = _micros(start), _micros(end)
    step = days * _MICROS_PER_DAY
    count = max(0, math.ceil((end_us - start_us) / step))
    k = F.col("window_index").cast("long")
    windows = watched_coins(watchlists)
    if count == 0:
        windows = windows.where(F.lit(False))
    return windows.select(
        "coin_id", F.explode(F.sequence(F.lit(0), F.lit(max(count - 1, 0)))).alias("window_index")
    ).select(
        "coin_id",
        F.col("window_index").cast(IntegerType()).alias("window_index"),
        F.timestamp_micros(F.lit(start_us) + k * F.lit(step)).alias("window_start"),
        F.least(
            F.timestamp_micros(F.lit(start_us) + (k + 1) * F.lit(step)), F.lit(end)
        ).alias("window_end"),
    )


def price_request_params(windows: DataFrame, currency: str = "usd") -> DataFrame:
    """Market-chart request parameters: lower-cased currency and whole epoch seconds."""
    return windows.select(
        "coin_id",
        "window_index",
        F.lower(F.lit(currency)).alias("vs_currency"),
        to_epoch_seconds("window_start").alias("from_s"),
        to_epoch_seconds("window_end").alias("to_s"),
    )


def resume_price_collection(
    watchlists: DataFrame,
    coin_metrics: DataFrame,
    start: datetime = PRICE_HISTORY_START,
    end: datetime | None = None,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Where price collection resumes per watched coin: one minute after the last sample."""
    end = end or datetime.now(UTC)
    last = (
        coin_metrics.where(F.col("recorded_at").isNotNull())
        .groupBy("coin_id")
        .agg(F.max("recorded_at").alias("last_recorded_at"))
    )
    resume_start = F.coalesce(
        F.timestamp_add("MINUTE", F.lit(1), "last_recorded_at"), F.lit(start)
    )
    return (
        watched_coins(watchlists)
        .join(last, "coin_id", "left")
        .withColumn("resume_start", resume_start)
        .where(F.col("resume_start") < F.lit(end))
        .select(
            "coin_id",
            "last_recorded_at",
            "resume_start",
            F.least(F.timestamp_add("DAY", F.lit(days), "resume_start"), F.lit(end)).alias(
                "resume_end"
            ),
        )
    )


def resume_trend_collection(keywords: DataFrame, google_trends: DataFrame) -> DataFrame:
    """Where interest collection resumes per (coin, keyword): one hour after the last score."""
    last = (
        google_trends.where(F.col("recorded_at").isNotNull())
        .groupBy("coin_id", "keyword")
        .agg(F.max("recorded_at").alias("last_recorded_at"))
    )
    return (
        keywords.join(last, ["coin_id", "keyword"], "left")
        .withColumn(
            "resume_start",
            F.coalesce(F.timestamp_add("HOUR", F.lit(1), "last_recorded_at"), F.col("start_date")),
        )
        .where(F.col("resume_start") < F.col("end_date"))
        .select(
            "coin_id",
            "keyword",
            "last_recorded_at",
            "resume_start",
            F.col("end_date").alias("resume_end"),
        )
    )


def _ts_sql(ts: datetime) -> str:
    return f"TIMESTAMP '{ts.astimezone(UTC).strftime('%Y-%m-%d %H:%M:%S')}'"


def watchlist_coins_sql() -> str:
    return """
WITH w AS (SELECT coin_id, list_name, position,
                  CASE list_name WHEN 'core' THEN 0 WHEN 'market' THEN 1 ELSE 2 END AS r
           FROM watchlists WHERE coin_id IS NOT NULL),
     f AS (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY r, list_name, position) AS n,
                  count(DISTINCT list_name) OVER (PARTITION BY coin_id) AS lists
           FROM w)
SELECT coin_id,
       CAST(row_number() OVER (ORDER BY r, list_name, position, coin_id) AS INTEGER) AS collect_order,
       CAST(lists AS INTEGER) AS lists
FROM f WHERE n = 1
"""


def expand_keywords_sql(start: datetime, end: datetime) -> str:
    return with_facts_sql(
        f"""
SELECT DISTINCT coin_id, ticker || s AS keyword, {_ts_sql(start)} AS start_date,
       {_ts_sql(end)} AS end_date
FROM coins, (VALUES (' token'), (' coin')) v(s)
WHERE ticker IS NOT NULL AND coin_id IS NOT NULL
"""
    )


def backfill_windows_sql(start: datetime, end: datetime, days: int = WINDOW_DAYS) -> str:
    return f"""
SELECT coin_id, CAST(k AS INTEGER) AS window_index,
       {_ts_sql(start)} + k * INTERVAL '{days} days' AS window_start,
       least({_ts_sql(start)} + (k + 1) * INTERVAL '{days} days', {_ts_sql(end)}) AS window_end
FROM (SELECT DISTINCT coin_id FROM watchlists WHERE coin_id IS NOT NULL),
     range(0, 100000) r(k)
WHERE {_ts_sql(start)} + k * INTERVAL '{days} days' < {_ts_sql(end)}
"""


def price_request_params_sql(start: datetime, end: datetime, currency: str) -> str:
    return f"""
SELECT coin_id, window_index, lower('{currency}') AS vs_currency,
       CAST(epoch(window_start) AS BIGINT) AS from_s, CAST(epoch(window_end) AS BIGINT) AS to_s
FROM ({backfill_windows_sql(start, end)})
"""


def resume_price_collection_sql(start: datetime, end: datetime, days: int = WINDOW_DAYS) -> str:
    return with_facts_sql(
        f"""
, r AS (SELECT w.coin_id, l.last_at AS last_recorded_at,
               coalesce(l.last_at + INTERVAL 1 MINUTE, {_ts_sql(start)}) AS resume_start
        FROM (SELECT DISTINCT coin_id FROM watchlists WHERE coin_id IS NOT NULL) w
        LEFT JOIN (SELECT coin_id, max(recorded_at) AS last_at FROM coin_metrics
                   GROUP BY coin_id) l ON w.coin_id = l.coin_id)
SELECT coin_id, last_recorded_at, resume_start,
       least(resume_start + INTERVAL '{days} days', {_ts_sql(end)}) AS resume_end
FROM r WHERE resume_start < {_ts_sql(end)}
"""
    )


def resume_trend_collection_sql(start: datetime, end: datetime) -> str:
    return with_facts_sql(
        f"""
, k AS (SELECT DISTINCT coin_id, ticker || s AS keyword FROM coins, (VALUES (' token'), (' coin')) v(s)
        WHERE ticker IS NOT NULL AND coin_id IS NOT NULL),
  r AS (SELECT k.coin_id, k.keyword, l.last_at AS last_recorded_at,
               coalesce(l.last_at + INTERVAL 1 HOUR, {_ts_sql(start)}) AS resume_start
        FROM k LEFT JOIN (SELECT coin_id, keyword, max(recorded_at) AS last_at FROM google_trends
                          GROUP BY coin_id, keyword) l
          ON k.coin_id = l.coin_id AND k.keyword = l.keyword)
SELECT coin_id, keyword, last_recorded_at, resume_start, {_ts_sql(end)} AS resume_end
FROM r WHERE resume_start < {_ts_sql(end)}
"""
    )
