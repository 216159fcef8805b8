"""Reports over the lake for research users and for the people running collection.

Groupings by coin alone use partial (map-side) aggregation, so a coin with a large share
of the rows is pre-reduced in every task before any shuffle; groupings by coin and day
run on facts already partitioned on (coin_id, day). Per-day and per-coin results are
small; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions import keyword_contains, missing_to_null
from coinlake.operators.joins import TOKEN
from coinlake.operators.model import with_bucket, with_facts_sql
from coinlake.operators.series import (
    bucket_edges,
    bucketed_instants,
    consecutive_instants,
    hours_between,
    pairs_of,
)
from coinlake.session import cut_lineage


def _usable_prices(coin_metrics: DataFrame) -> DataFrame:
    return coin_metrics.where(
        F.col("coin_id").isNotNull()
        & F.col("recorded_at").isNotNull()
        & F.col("price").isNotNull()
        & ~F.isnan("price")
    )


def _token_scores(google_trends: DataFrame) -> DataFrame:
    return google_trends.where(
        F.col("coin_id").isNotNull()
        & F.col("recorded_at").isNotNull()
        & F.col("trend_value").isNotNull()
        & keyword_contains("keyword", TOKEN)
    )


def orphan_fact_coins(coin_metrics: DataFrame, google_trends: DataFrame, coins: DataFrame) -> DataFrame:
    """Fact coins with no metadata row, with the fact rows each would lose in joins."""
    prices = coin_metrics.where(F.col("coin_id").isNotNull()).groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("price_rows")
    )
    trends = google_trends.where(F.col("coin_id").isNotNull()).groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("trend_rows")
    )
    known = coins.select("coin_id").where(F.col("coin_id").isNotNull()).distinct()
    return (
        prices.join(trends, "coin_id", "full")
        .join(known, "coin_id", "left_anti")
        .select(
            "coin_id",
            F.coalesce("price_rows", F.lit(0)).alias("price_rows"),
            F.coalesce("trend_rows", F.lit(0)).alias("trend_rows"),
        )
    )


def coins_without_facts(coins: DataFrame, coin_metrics: DataFrame, google_trends: DataFrame) -> DataFrame:
    """Dimension coins with neither price nor interest rows."""
    seen = (
        coin_metrics.select("coin_id")
        .unionByName(google_trends.select("coin_id"))
        .where(F.col("coin_id").isNotNull())
        .distinct()
    )
    return (
        coins.select("coin_id", "ticker", "name")
        .where(F.col("coin_id").isNotNull())
        .distinct()
        .join(seen, "coin_id", "left_anti")
    )


def _further_rows(fact: DataFrame, keys: Sequence[str], first: str) -> DataFrame:
    """Each key's distinct rows but its first, ordered by ``first`` and the other columns, with the row ``before``.

    Most keys have a single row. One sort sets these aside, and it can spill, where counting distinct rows
    and values would hold several hash tables of nearly all rows at once.
    """
    row = F.struct(first, *[c for c in fact.columns if c not in (*keys, first)])
    in_order = Window.partitionBy(*keys).orderBy("row")
    rows = fact.select(*keys, row.alias("row")).withColumn("before", F.lag("row").over(in_order))
    return rows.where(F.col("before").isNotNull() & (F.col("row") != F.col("before")))


def duplicate_price_keys(coin_metrics: DataFrame) -> DataFrame:
    """(coin, instant) keys with more than one distinct row and how many prices they disagree on."""
    price, before = F.col("row.price"), F.col("before.price")
    another = F.count_if(price.isNotNull() & ~price.eqNullSafe(before))
    first = F.when(F.count_if(before.isNull()) == 0, 1).otherwise(0)  # a missing price comes first
    return _further_rows(coin_metrics, ("coin_id", "recorded_at"), "price").groupBy("coin_id", "recorded_at").agg(
        (F.count(F.lit(1)) + 1).alias("rows"), (another + first).alias("distinct_prices")
    )


def duplicate_trend_keys(google_trends: DataFrame) -> DataFrame:
    """(coin, instant, keyword) keys with more than one distinct score, and the score spread."""
    keys = ("coin_id", "recorded_at", "keyword")
    return _further_rows(google_trends, keys, "trend_value").groupBy(*keys).agg(
        (F.count(F.lit(1)) + 1).alias("rows"),
        F.min(F.least("before.trend_value", "row.trend_value")).alias("min_value"),
        F.max("row.trend_value").alias("max_value"),
    )


def normalize_missing_values(raw_meta: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Metadata rows with fields equal to one of ``tokens`` turned into NULL."""
    return raw_meta.select(*[missing_to_null(c, tokens).alias(c) for c in raw_meta.columns])


def ingest_counts(trend_rows: DataFrame) -> DataFrame:
    """Landed rows per (coin, keyword) (level 0), per coin (1) and in total (3)."""
    return (
        trend_rows.rollup("coin_id", "keyword")
        .agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("level"))
        .select("coin_id", "keyword", F.col("level").cast("int").alias("level"), "rows")
    )


def running_ingest_total(price_rows: DataFrame) -> DataFrame:
    """Cumulative landed rows, file by file in landing order (landed_at, then file).

    A prefix sum without a single-task window: files are bucketed by landing day; each
    day's running sum is a window over that day only, and the offset of a day is a
    running sum over the per-day totals, a table with one row per day.
    """
    files = (
        price_rows.groupBy("source_file")
        .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
        .withColumn("_day", F.date_trunc("day", "landed_at"))
    )
    day_totals = files.groupBy("_day").agg(F.sum("rows").alias("_day_rows"))
    offsets = day_totals.select(
        "_day",
        F.coalesce(
            F.sum("_day_rows").over(
                Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    in_day = Window.partitionBy("_day").orderBy("landed_at", "source_file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        files.withColumn("_run", F.sum("rows").over(in_day))
        .join(offsets, "_day")
        .select(
            "source_file",
            "landed_at",
            "rows",
            (F.col("_offset") + F.col("_run")).cast("long").alias("running_total"),
        )
    )


def shared_tickers(coins: DataFrame) -> DataFrame:
    """Tickers held by two or more coins, whose search keywords therefore collide."""
    return (
        coins.where(F.col("ticker").isNotNull() & F.col("coin_id").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count_distinct("coin_id").alias("coins"),
            F.array_sort(F.collect_set("coin_id")).alias("coin_ids"),
        )
        .where(F.col("coins") >= 2)
    )


def latest_prices(coin_metrics: DataFrame) -> DataFrame:
    """Distinct rows at each coin's latest instant; conflicting copies all returned.

    Takes typed rows, repeated or not. The latest instants are staged, one row per coin, so that
    Spark knows their size and need not shuffle the prices to join them.
    """
    latest = (
        coin_metrics.where(F.col("recorded_at").isNotNull())
        .groupBy("coin_id")
        .agg(F.max("recorded_at").alias("recorded_at"))
    )
    latest = cut_lineage(latest, "latest")
    return coin_metrics.join(latest, ["coin_id", "recorded_at"], "left_semi").distinct()


def daily_price_bars(coin_metrics: DataFrame) -> DataFrame:
    """Open, high, low, close and sample count per coin and UTC day.

    Open and close are the prices at the day's first and last instant, the smallest
    price when several rows share that instant; all five are one partial aggregation.
    """
    prices, day = with_bucket(_usable_prices(coin_metrics), "day")
    return (
        prices.groupBy("coin_id", day)
        .agg(
            F.min(F.struct("recorded_at", "price")).alias("_open"),
            F.max(F.struct(F.col("recorded_at"), (-F.col("price")).alias("neg"))).alias("_close"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.count(F.lit(1)).alias("samples"),
        )
        .select(
            "coin_id",
            "day",
            F.col("_open.price").alias("open"),
            "high",
            "low",
            (-F.col("_close.neg")).alias("close"),
            "samples",
        )
    )


def daily_market_cap_rank(coin_metrics: DataFrame) -> DataFrame:
    """Each coin's end-of-day market cap and its rank among the coins of that UTC day.

    The cap is the one at the coin's latest instant of the day (the smallest when several
    rows share it), over rows with a market cap that is neither NULL nor NaN. Rank 1 is
    the largest cap; equal caps share a rank. The ranking window runs per day over one
    row per coin, so no task holds more than a day's coins.
    """
    caps, day = with_bucket(
        coin_metrics.where(
            F.col("coin_id").isNotNull()
            & F.col("recorded_at").isNotNull()
            & F.col("market_cap").isNotNull()
            & ~F.isnan("market_cap")
        ),
        "day",
    )
    end_of_day = caps.groupBy("coin_id", day).agg(
        F.max(F.struct(F.col("recorded_at"), (-F.col("market_cap")).alias("neg"))).alias("_last")
    )
    by_day = Window.partitionBy(day)
    return end_of_day.select(
        day,
        "coin_id",
        (-F.col("_last.neg")).alias("market_cap"),
    ).select(
        day,
        "coin_id",
        "market_cap",
        F.rank().over(by_day.orderBy(F.col("market_cap").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_day).alias("coins"),
    )


def daily_returns(coin_metrics: DataFrame) -> DataFrame:
    """Per coin and UTC day: close, log return against the previous priced day, and the
    sample standard deviation of the last seven returns (NULL with fewer than two).

    Built on the daily bars; the windows run per coin over one row per day.
    """
    bars = daily_price_bars(coin_metrics).where(F.col("close") > 0)
    by_day = Window.partitionBy("coin_id").orderBy("day")
    previous = F.lag("close").over(by_day)
    returns = bars.select(
        "coin_id",
        "day",
        "close",
        F.datediff(F.col("day"), F.lag("day").over(by_day)).alias("days_since_previous"),
        (F.log("close") - F.log(previous)).alias("log_return"),
    )
    return returns.withColumn(
        "volatility_7", F.stddev_samp("log_return").over(by_day.rowsBetween(-6, 0))
    )


def daily_interest(google_trends: DataFrame) -> DataFrame:
    """Mean score and scored hours per coin, keyword and UTC day."""
    scored, day = with_bucket(
        google_trends.where(
            F.col("coin_id").isNotNull()
            & F.col("keyword").isNotNull()
            & F.col("recorded_at").isNotNull()
            & F.col("trend_value").isNotNull()
        ),
        "day",
    )
    return (
        scored.groupBy("coin_id", "keyword", day)
        .agg(F.avg("trend_value").alias("mean_value"), F.count(F.lit(1)).alias("hours"))
    )


def _daily_price_and_token(
    coin_metrics: DataFrame, google_trends: DataFrame, grain: str = "day"
) -> DataFrame:
    """Per (coin, day or hour): mean usable price and mean 'token' score, in one shuffle.

    Both facts are stacked into one table of (coin, bucket, price, score) and aggregated
    once, instead of aggregating each and joining the results.
    """
    prices, day = with_bucket(_usable_prices(coin_metrics), grain)
    prices = prices.select(
        "coin_id",
        day,
        F.col("price").alias("_price"),
        F.lit(None).cast("int").alias("_score"),
    )
    scores, _ = with_bucket(_token_scores(google_trends), grain)
    scores = scores.select(
        "coin_id",
        day,
        F.lit(None).cast("double").alias("_price"),
        F.col("trend_value").alias("_score"),
    )
    return (
        prices.unionByName(scores)
        .groupBy("coin_id", day)
        .agg(
            F.avg("_price").alias("mean_price"),
            F.count("_price").alias("price_samples"),
            F.avg("_score").alias("mean_token_interest"),
            F.count("_score").alias("interest_hours"),
        )
    )


def daily_price_interest(coin_metrics: DataFrame, google_trends: DataFrame) -> DataFrame:
    """One row per coin and day: mean price beside mean 'token' interest, no fan-out."""
    return _daily_price_and_token(coin_metrics, google_trends)


def hourly_price_interest(coin_metrics: DataFrame, google_trends: DataFrame) -> DataFrame:
    """One row per coin and UTC hour: mean price beside mean 'token' interest, no fan-out."""
    return _daily_price_and_token(coin_metrics, google_trends, "hour")


def interest_lead_correlation(coin_metrics: DataFrame, google_trends: DataFrame) -> DataFrame:
    """Per coin, how a day's mean 'token' interest relates to the next day's price change.

    Pairs each day that has both a mean price and a mean 'token' score with the log change
    of the mean price to the next calendar day. The window runs per coin over its daily
    rows, a table of one row per coin and day. NULL correlation below three pairs or
    without variation.
    """
    daily = _daily_price_and_token(coin_metrics, google_trends).where(
        F.col("mean_price").isNotNull() & (F.col("mean_price") > 0)
    )
    by_day = Window.partitionBy("coin_id").orderBy("day")
    change = F.log(F.lead("mean_price").over(by_day)) - F.log("mean_price")
    next_day = F.datediff(F.lead("day").over(by_day), F.col("day")) == 1
    pairs = daily.select(
        "coin_id",
        F.col("mean_token_interest").alias("x"),
        F.when(next_day, change).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return (
        pairs.groupBy("coin_id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.corr("x", "y").alias("_corr"),
            F.var_pop("x").alias("_vx"),
            F.var_pop("y").alias("_vy"),
        )
        .select(
            "coin_id",
            "days",
            F.when(
                (F.col("days") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_corr")
            ).alias("correlation"),
        )
    )


def interest_price_correlation(coin_metrics: DataFrame, google_trends: DataFrame) -> DataFrame:
    """Per coin, Pearson correlation of daily mean 'token' interest and daily mean price.

    NULL with fewer than three paired days or when either side does not vary.
    """
    paired = _daily_price_and_token(coin_metrics, google_trends).where(
        F.col("mean_price").isNotNull() & F.col("mean_token_interest").isNotNull()
    )
    return (
        paired.groupBy("coin_id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.corr("mean_token_interest", "mean_price").alias("_corr"),
            F.var_pop("mean_token_interest").alias("_vx"),
            F.var_pop("mean_price").alias("_vy"),
        )
        .select(
            "coin_id",
            "days",
            F.when(
                (F.col("days") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_corr")
            ).alias("correlation"),
        )
    )


def coin_coverage_report(coin_metrics: DataFrame, partitioned: bool = False) -> DataFrame:
    """Span, sample count, distinct instants, days covered and largest gap per coin.

    Built on the per-(coin, day) distinct instants: the fact is shuffled once; rows,
    instants, days and span come from the per-day edges (one row per coin and day), and
    the largest gap from consecutive instants inside and across days. ``partitioned``
    says the fact already carries ``_bucket`` (its UTC day) and is partitioned on
    (coin_id, ``_bucket``), so it is not shuffled again.
    """
    valid = coin_metrics.where(F.col("coin_id").isNotNull() & F.col("recorded_at").isNotNull())
    instants = bucketed_instants(valid, ["coin_id"], partitioned=partitioned)
    edges = bucket_edges(instants, ["coin_id"])
    stats = edges.groupBy("coin_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_instants").alias("instants"),
        F.min("_first").alias("first_recorded_at"),
        F.max("_last").alias("last_recorded_at"),
        F.count(F.lit(1)).alias("days_covered"),
    )
    gaps = (
        pairs_of(instants, edges, ["coin_id"])
        .groupBy("coin_id")
        .agg(F.max(hours_between("prev_at", "next_at")).alias("max_gap_hours"))
    )
    return stats.join(gaps, "coin_id", "left")


def price_gaps(coin_metrics: DataFrame, threshold_hours: float = 2.0) -> DataFrame:
    """Holes longer than ``threshold_hours`` in each coin's price series."""
    pairs = consecutive_instants(coin_metrics, ["coin_id"])
    return pairs.select(
        "coin_id",
        F.col("prev_at").alias("gap_start"),
        F.col("next_at").alias("gap_end"),
        hours_between("prev_at", "next_at").alias("gap_hours"),
    ).where(F.col("gap_hours") > threshold_hours)


def trend_gaps(google_trends: DataFrame) -> DataFrame:
    """Missing hours in each (coin, keyword) interest series, as ranges to recollect."""
    pairs = consecutive_instants(google_trends, ["coin_id", "keyword"])
    hours = hours_between("prev_at", "next_at")
    return pairs.where(hours > 1).select(
        "coin_id",
        "keyword",
        F.col("prev_at").alias("gap_start"),
        F.col("next_at").alias("gap_end"),
        F.greatest(F.floor(hours) - 1, F.lit(0)).cast("long").alias("missing_hours"),
    )


ORPHAN_FACT_COINS_SQL = with_facts_sql(
    """
, p AS (SELECT coin_id, count(*) AS n FROM coin_metrics WHERE coin_id IS NOT NULL GROUP BY coin_id),
  t AS (SELECT coin_id, count(*) AS n FROM google_trends WHERE coin_id IS NOT NULL GROUP BY coin_id)
SELECT coalesce(p.coin_id, t.coin_id) AS coin_id, coalesce(p.n, 0) AS price_rows,
       coalesce(t.n, 0) AS trend_rows
FROM p FULL JOIN t ON p.coin_id = t.coin_id
WHERE coalesce(p.coin_id, t.coin_id) NOT IN (SELECT coin_id FROM coins WHERE coin_id IS NOT NULL)
"""
)

COINS_WITHOUT_FACTS_SQL = with_facts_sql(
    """
SELECT DISTINCT coin_id, ticker, name FROM coins
WHERE coin_id IS NOT NULL
  AND coin_id NOT IN (SELECT coin_id FROM coin_metrics WHERE coin_id IS NOT NULL)
  AND coin_id NOT IN (SELECT coin_id FROM google_trends WHERE coin_id IS NOT NULL)
"""
)

DUPLICATE_PRICE_KEYS_SQL = with_facts_sql(
    """
SELECT coin_id, recorded_at, count(*) AS rows, count(DISTINCT price) AS distinct_prices
FROM coin_metrics GROUP BY coin_id, recorded_at HAVING count(*) > 1
"""
)

DUPLICATE_TREND_KEYS_SQL = with_facts_sql(
    """
SELECT coin_id, recorded_at, keyword, count(*) AS rows,
       min(trend_value) AS min_value, max(trend_value) AS max_value
FROM google_trends GROUP BY coin_id, recorded_at, keyword HAVING count(*) > 1
"""
)

NORMALIZE_MISSING_VALUES_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('', 'nan', 'NA') THEN NULL ELSE {c} END AS {c}"
    for c in (
        "id", "symbol", "name", "block_time_in_minutes", "hashing_algorithm", "genesis_date",
        "twitter_screen_name", "subreddit_url", "description", "github_url",
    )
) + " FROM coin_meta"

INGEST_COUNTS_SQL = """
SELECT coin_id, keyword, CAST(grouping(coin_id, keyword) AS INTEGER) AS level, count(*) AS rows
FROM trend_rows GROUP BY ROLLUP (coin_id, keyword)
"""

RUNNING_INGEST_TOTAL_SQL = """
SELECT source_file, landed_at, rows,
       CAST(sum(rows) OVER (ORDER BY landed_at, source_file
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total
FROM (SELECT source_file, timezone('UTC', min(landed_at)) AS landed_at, count(*) AS rows
      FROM price_rows GROUP BY source_file)
"""

SHARED_TICKERS_SQL = with_facts_sql(
    """
SELECT ticker, count(DISTINCT coin_id) AS coins, list_sort(list(DISTINCT coin_id)) AS coin_ids
FROM coins WHERE ticker IS NOT NULL AND coin_id IS NOT NULL
GROUP BY ticker HAVING count(DISTINCT coin_id) >= 2
"""
)

LATEST_PRICES_SQL = with_facts_sql(
    """
SELECT m.* FROM coin_metrics m
JOIN (SELECT coin_id, max(recorded_at) AS last_at FROM coin_metrics GROUP BY coin_id) l
  ON m.coin_id = l.coin_id AND m.recorded_at = l.last_at
"""
)

_USABLE_PRICES = (
    "SELECT * FROM coin_metrics WHERE coin_id IS NOT NULL AND recorded_at IS NOT NULL "
    "AND price IS NOT NULL AND NOT isnan(price)"
)
_TOKEN_SCORES = (
    "SELECT * FROM google_trends WHERE coin_id IS NOT NULL AND recorded_at IS NOT NULL "
    "AND trend_value IS NOT NULL AND contains(keyword, 'token')"
)

DAILY_PRICE_BARS_SQL = with_facts_sql(
    f"""
, u AS ({_USABLE_PRICES}),
  d AS (SELECT coin_id, CAST(recorded_at AS DATE) AS day, min(recorded_at) AS first_at,
               max(recorded_at) AS last_at, max(price) AS high, min(price) AS low,
               count(*) AS samples FROM u GROUP BY 1, 2)
SELECT d.coin_id, d.day,
       (SELECT min(price) FROM u WHERE u.coin_id = d.coin_id AND u.recorded_at = d.first_at) AS open,
       d.high, d.low,
       (SELECT min(price) FROM u WHERE u.coin_id = d.coin_id AND u.recorded_at = d.last_at) AS close,
       d.samples
FROM d
"""
)

DAILY_MARKET_CAP_RANK_SQL = with_facts_sql(
    """
, c AS (SELECT coin_id, CAST(recorded_at AS DATE) AS day, recorded_at, market_cap FROM coin_metrics
        WHERE coin_id IS NOT NULL AND recorded_at IS NOT NULL AND market_cap IS NOT NULL
          AND NOT isnan(market_cap)),
  l AS (SELECT coin_id, day, max(recorded_at) AS last_at FROM c GROUP BY 1, 2),
  e AS (SELECT c.coin_id, c.day, min(c.market_cap) AS market_cap FROM c
        JOIN l ON c.coin_id = l.coin_id AND c.day = l.day AND c.recorded_at = l.last_at
        GROUP BY 1, 2)
SELECT day, coin_id, market_cap,
       CAST(rank() OVER (PARTITION BY day ORDER BY market_cap DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY day) AS coins
FROM e
"""
)

DAILY_RETURNS_SQL = f"""
WITH bars AS ({DAILY_PRICE_BARS_SQL}),
  r AS (SELECT coin_id, day, close,
               CAST(day - lag(day) OVER (PARTITION BY coin_id ORDER BY day) AS INTEGER)
                 AS days_since_previous,
               ln(close) - ln(lag(close) OVER (PARTITION BY coin_id ORDER BY day)) AS log_return
        FROM bars WHERE close > 0)
SELECT *, stddev_samp(log_return) OVER (PARTITION BY coin_id ORDER BY day
                                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volatility_7
FROM r
"""

DAILY_INTEREST_SQL = with_facts_sql(
    """
SELECT coin_id, keyword, CAST(recorded_at AS DATE) AS day, avg(trend_value) AS mean_value,
       count(*) AS hours
FROM google_trends
WHERE coin_id IS NOT NULL AND keyword IS NOT NULL AND recorded_at IS NOT NULL
  AND trend_value IS NOT NULL
GROUP BY 1, 2, 3
"""
)

DAILY_PRICE_INTEREST_SQL = with_facts_sql(
    f"""
, p AS (SELECT coin_id, CAST(recorded_at AS DATE) AS day, avg(price) AS mp, count(*) AS np
        FROM ({_USABLE_PRICES}) GROUP BY 1, 2),
  t AS (SELECT coin_id, CAST(recorded_at AS DATE) AS day, avg(trend_value) AS mt, count(*) AS nt
        FROM ({_TOKEN_SCORES}) GROUP BY 1, 2)
SELECT coalesce(p.coin_id, t.coin_id) AS coin_id, coalesce(p.day, t.day) AS day,
       p.mp AS mean_price, coalesce(p.np, 0) AS price_samples,
       t.mt AS mean_token_interest, coalesce(t.nt, 0) AS interest_hours
FROM p FULL JOIN t ON p.coin_id = t.coin_id AND p.day = t.day
"""
)

HOURLY_PRICE_INTEREST_SQL = with_facts_sql(
    f"""
, p AS (SELECT coin_id, date_trunc('hour', recorded_at) AS hour_start, avg(price) AS mp,
               count(*) AS np FROM ({_USABLE_PRICES}) GROUP BY 1, 2),
  t AS (SELECT coin_id, date_trunc('hour', recorded_at) AS hour_start, avg(trend_value) AS mt,
               count(*) AS nt FROM ({_TOKEN_SCORES}) GROUP BY 1, 2)
SELECT coalesce(p.coin_id, t.coin_id) AS coin_id, coalesce(p.hour_start, t.hour_start) AS hour_start,
       p.mp AS mean_price, coalesce(p.np, 0) AS price_samples,
       t.mt AS mean_token_interest, coalesce(t.nt, 0) AS interest_hours
FROM p FULL JOIN t ON p.coin_id = t.coin_id AND p.hour_start = t.hour_start
"""
)

INTEREST_LEAD_CORRELATION_SQL = with_facts_sql(
    f"""
, p AS (SELECT coin_id, CAST(recorded_at AS DATE) AS day, avg(price) AS mp
        FROM ({_USABLE_PRICES}) GROUP BY 1, 2),
  t AS (SELECT coin_id, CAST(recorded_at AS DATE) AS day, avg(trend_value) AS mt
        FROM ({_TOKEN_SCORES}) GROUP BY 1, 2),
  d AS (SELECT coalesce(p.coin_id, t.coin_id) AS coin_id, coalesce(p.day, t.day) AS day,
               p.mp, t.mt
        FROM p FULL JOIN t ON p.coin_id = t.coin_id AND p.day = t.day),
  s AS (SELECT coin_id, day, mp, mt,
               lead(mp) OVER (PARTITION BY coin_id ORDER BY day) AS next_mp,
               lead(day) OVER (PARTITION BY coin_id ORDER BY day) AS next_day
        FROM d WHERE mp IS NOT NULL AND mp > 0),
  j AS (SELECT coin_id, mt AS x, ln(next_mp) - ln(mp) AS y FROM s
        WHERE mt IS NOT NULL AND next_day - day = 1)
SELECT coin_id, count(*) AS days,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
         AS correlation
FROM j GROUP BY coin_id
"""
)

INTEREST_PRICE_CORRELATION_SQL = with_facts_sql(
    f"""
, p AS (SELECT coin_id, CAST(recorded_at AS DATE) AS day, avg(price) AS y
        FROM ({_USABLE_PRICES}) GROUP BY 1, 2),
  t AS (SELECT coin_id, CAST(recorded_at AS DATE) AS day, avg(trend_value) AS x
        FROM ({_TOKEN_SCORES}) GROUP BY 1, 2),
  j AS (SELECT p.coin_id, x, y FROM p JOIN t ON p.coin_id = t.coin_id AND p.day = t.day)
SELECT coin_id, count(*) AS days,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
         AS correlation
FROM j GROUP BY coin_id
"""
)

_DISTINCT_INSTANTS = (
    "SELECT DISTINCT coin_id, recorded_at FROM coin_metrics "
    "WHERE coin_id IS NOT NULL AND recorded_at IS NOT NULL"
)
_PRICE_PAIRS = f"""
SELECT coin_id, recorded_at AS prev_at,
       lead(recorded_at) OVER (PARTITION BY coin_id ORDER BY recorded_at) AS next_at
FROM ({_DISTINCT_INSTANTS})
"""
_HOURS = "(epoch_us(next_at) - epoch_us(prev_at)) / 3600000000.0"

COIN_COVERAGE_REPORT_SQL = with_facts_sql(
    f"""
SELECT s.*, g.max_gap_hours FROM
 (SELECT coin_id, count(*) AS rows, count(DISTINCT recorded_at) AS instants,
         min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
         count(DISTINCT CAST(recorded_at AS DATE)) AS days_covered
  FROM coin_metrics WHERE coin_id IS NOT NULL AND recorded_at IS NOT NULL GROUP BY coin_id) s
LEFT JOIN (SELECT coin_id, max({_HOURS}) AS max_gap_hours FROM ({_PRICE_PAIRS})
           WHERE next_at IS NOT NULL GROUP BY coin_id) g ON s.coin_id = g.coin_id
"""
)

PRICE_GAPS_SQL = with_facts_sql(
    f"""
SELECT coin_id, prev_at AS gap_start, next_at AS gap_end, {_HOURS} AS gap_hours
FROM ({_PRICE_PAIRS}) WHERE next_at IS NOT NULL AND {_HOURS} > 2
"""
)

TREND_GAPS_SQL = with_facts_sql(
    f"""
SELECT coin_id, keyword, prev_at AS gap_start, next_at AS gap_end,
       CAST(greatest(floor({_HOURS}) - 1, 0) AS BIGINT) AS missing_hours
FROM (SELECT coin_id, keyword, recorded_at AS prev_at,
             lead(recorded_at) OVER (PARTITION BY coin_id, keyword ORDER BY recorded_at) AS next_at
      FROM (SELECT DISTINCT coin_id, keyword, recorded_at FROM google_trends
            WHERE recorded_at IS NOT NULL))
WHERE next_at IS NOT NULL AND {_HOURS} > 1
"""
)
