"""The market as a whole beside single coins: model inputs, a market index, and what surges of interest do.

Prices are first reduced to one close for each coin and hour or day. What follows runs over these small
tables, so a coin with very many samples is no task's burden.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.operators.model import with_facts_sql

SURGE_HOURS = 24  # a surge stands out from the day before it
LEAST_SCORES = 12
SURGE_FACTOR = 2
STUDY_HOURS = (-24, 48)


def _positive(c: str) -> Column:
    """Above zero and finite; false for NaN and NULL."""
    return F.coalesce((F.col(c) > 0) & (F.col(c) < float("inf")), F.lit(False))


def _closes(prices: DataFrame, by: Column, name: str, *measures: str) -> DataFrame:
    """Each coin's last values of every hour or day; of several at one instant, the least."""
    last = F.max(F.struct("recorded_at", *[(-F.col(m)).alias(m) for m in measures])).alias("last")
    closes = prices.where(F.col("recorded_at").isNotNull()).groupBy("coin_id", by.alias(name)).agg(last)
    return closes.select("coin_id", name, *[(-F.col(f"last.{m}")).alias(m) for m in measures])


def _listed(watchlists: DataFrame, list_name: str) -> DataFrame:
    return watchlists.where(F.col("list_name") == list_name).select("coin_id").distinct()


def price_model_inputs(coin_metrics: DataFrame, google_trends: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Each 'core' coin's hours with a close: coin_id, hour, close, change, token_interest, coin_interest, market_change, next_close.

    ``change`` is relative to the hour directly before, and ``market_change`` the mean change of the
    'market' coins in that hour. Interest is the hour's mean score by kind of keyword. Only ``next_close``, the
    model's target, depends on later hours; what is missing is NULL. ``coin_metrics`` may hold repeated rows.
    """
    core, market = _listed(watchlists, "core"), _listed(watchlists, "market")
    priced = coin_metrics.where(F.col("price").isNotNull() & ~F.isnan("price"))
    priced = priced.join(core.union(market).distinct(), "coin_id", "left_semi")
    in_order = Window.partitionBy("coin_id").orderBy("hour")
    closes = _closes(priced, F.date_trunc("hour", "recorded_at"), "hour", "price").withColumnRenamed("price", "close")
    before = F.when(F.lag("hour").over(in_order) == F.timestamp_add("HOUR", F.lit(-1), "hour"), F.lag("close").over(in_order))
    after = F.when(F.lead("hour").over(in_order) == F.timestamp_add("HOUR", F.lit(1), "hour"), F.lead("close").over(in_order))
    closes = closes.withColumns({"change": F.try_divide("close", before) - 1, "next_close": after})

    market_change = closes.join(market, "coin_id", "left_semi").groupBy("hour").agg(F.avg("change").alias("market_change"))
    scores = google_trends.join(core, "coin_id", "left_semi").withColumn("hour", F.date_trunc("hour", "recorded_at"))
    of_kind = {kind: F.avg(F.when(F.col("keyword").endswith(f" {kind}"), F.col("trend_value"))) for kind in ("token", "coin")}
    interest = scores.groupBy("coin_id", "hour").agg(*[mean.alias(f"{kind}_interest") for kind, mean in of_kind.items()])
    inputs = closes.join(core, "coin_id", "left_semi").join(interest, ["coin_id", "hour"], "left").join(market_change, "hour", "left")
    return inputs.select("coin_id", "hour", "close", "change", "token_interest", "coin_interest", "market_change", "next_close")


def market_index(coin_metrics: DataFrame, watchlists: DataFrame) -> DataFrame:
    """A daily index of the 'market' coins, weighted by market cap: day, coins, market_cap, top_share, change, market_index.

    ``change`` compares closes with those of the calendar day before, weighted by the caps of that day, over the
    coins that have both. So coins that come and go, and new supply, don't move the index. It starts at 100.
    ``coin_metrics`` may hold repeated rows.
    """
    priced = coin_metrics.where(_positive("price") & _positive("market_cap")).join(_listed(watchlists, "market"), "coin_id", "left_semi")
    closes = _closes(priced, F.to_date("recorded_at"), "day", "price", "market_cap")
    in_order = Window.partitionBy("coin_id").orderBy("day")
    follows = F.lag("day").over(in_order) == F.date_sub("day", 1)
    closes = closes.withColumns({f"old_{m}": F.when(follows, F.lag(m).over(in_order)) for m in ("price", "market_cap")})
    now = F.sum(F.col("old_market_cap") * F.col("price") / F.col("old_price"))
    days = closes.groupBy("day").agg(
        F.count("*").alias("coins"),
        F.sum("market_cap").alias("market_cap"),
        (F.max("market_cap") / F.sum("market_cap")).alias("top_share"),
        (now / F.sum("old_market_cap") - 1).alias("change"),
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day there ever was
    return days.withColumn("market_index", 100 * F.product(1 + F.coalesce("change", F.lit(0.0))).over(so_far))


def interest_surge_study(model_hours: DataFrame, offsets: Sequence[int] = STUDY_HOURS) -> DataFrame:
    """The average price path around surges of search interest: offset_hours, surges, mean_change, share_up, mean_interest.

    An hour is high if its 'token' score is more than twice the mean of the 24 hours before, of which at least 12
    have a score, and a surge is a high hour without another one in those 24. Changes are logarithms of the
    close at the offset to that of the surge's hour.
    """
    hours = model_hours.select(
        "coin_id",
        F.unix_seconds("hour").alias("at"),
        F.when(_positive("close"), F.col("close")).alias("close"),
        F.when(~F.isnan("token_interest"), F.col("token_interest")).alias("score"),
    ).dropDuplicates(["coin_id", "at"])
    day_before = Window.partitionBy("coin_id").orderBy("at").rangeBetween(-SURGE_HOURS * 3600, -1)
    usual = F.when(F.count("score").over(day_before) >= LEAST_SCORES, F.avg("score").over(day_before))
    marked = hours.withColumn("high", F.coalesce(F.col("score") > SURGE_FACTOR * usual, F.lit(False)))
    first = F.col("high") & ~F.coalesce(F.max("high").over(day_before), F.lit(False))
    surges = marked.withColumn("first", first).where("first").drop("score")

    steps = model_hours.sparkSession.range(offsets[0], offsets[1] + 1).select(F.col("id").cast("int").alias("offset_hours"))
    around = surges.where("close is not null").select(
        "coin_id", F.col("close").alias("start"), "at", F.explode(F.sequence(F.lit(offsets[0]), F.lit(offsets[1]))).alias("offset_hours")
    ).withColumn("at", F.col("at") + F.col("offset_hours") * 3600)
    paths = around.join(hours.where("close is not null"), ["coin_id", "at"]).withColumn("change", F.ln(F.col("close") / F.col("start")))
    found = paths.groupBy("offset_hours").agg(
        F.count("*").alias("surges"),
        F.avg("change").alias("mean_change"),
        F.avg((F.col("change") > 0).cast("int")).alias("share_up"),
        F.avg("score").alias("mean_interest"),
    )
    return steps.join(found, "offset_hours", "left").fillna(0, ["surges"])


PRICE_MODEL_INPUTS_SQL = with_facts_sql(
    """
, core AS (SELECT DISTINCT coin_id FROM watchlists WHERE list_name = 'core')
, market AS (SELECT DISTINCT coin_id FROM watchlists WHERE list_name = 'market')
, ranked AS (SELECT coin_id, date_trunc('hour', recorded_at) AS hour, price,
                    row_number() OVER (PARTITION BY coin_id, date_trunc('hour', recorded_at) ORDER BY recorded_at DESC, price) AS n
             FROM coin_metrics WHERE price IS NOT NULL AND NOT isnan(price) AND recorded_at IS NOT NULL)
, closes AS (SELECT coin_id, hour, price AS close FROM ranked WHERE n = 1)
, changes AS (SELECT c.coin_id, c.hour, c.close, c.close / nullif(b.close, 0) - 1 AS change, a.close AS next_close
              FROM closes c LEFT JOIN closes b ON b.coin_id = c.coin_id AND b.hour = c.hour - INTERVAL 1 HOUR
              LEFT JOIN closes a ON a.coin_id = c.coin_id AND a.hour = c.hour + INTERVAL 1 HOUR)
, interest AS (SELECT coin_id, date_trunc('hour', recorded_at) AS hour,
                      avg(trend_value) FILTER (keyword LIKE '% token') AS token_interest,
                      avg(trend_value) FILTER (keyword LIKE '% coin') AS coin_interest FROM google_trends GROUP BY ALL)
, moves AS (SELECT hour, avg(change) AS market_change FROM changes WHERE coin_id IN (FROM market) GROUP BY hour)
SELECT coin_id, hour, close, change, token_interest, coin_interest, market_change, next_close
FROM changes LEFT JOIN interest USING (coin_id, hour) LEFT JOIN moves USING (hour) WHERE coin_id IN (FROM core)
"""
)

MARKET_INDEX_SQL = with_facts_sql(
    """
, ranked AS (SELECT *, CAST(recorded_at AS DATE) AS day,
                    row_number() OVER (PARTITION BY coin_id, CAST(recorded_at AS DATE) ORDER BY recorded_at DESC, price, market_cap) AS n
             FROM coin_metrics WHERE recorded_at IS NOT NULL AND price > 0 AND isfinite(price) AND market_cap > 0 AND isfinite(market_cap)
               AND coin_id IN (SELECT coin_id FROM watchlists WHERE list_name = 'market'))
, closes AS (SELECT coin_id, day, price, market_cap FROM ranked WHERE n = 1)
, days AS (SELECT c.day, count(*) AS coins, sum(c.market_cap) AS market_cap, max(c.market_cap) / sum(c.market_cap) AS top_share,
                  sum(b.market_cap * c.price / b.price) / sum(b.market_cap) - 1 AS change
           FROM closes c LEFT JOIN closes b ON b.coin_id = c.coin_id AND b.day = c.day - 1 GROUP BY c.day)
SELECT *, 100 * product(1 + coalesce(change, 0)) OVER (ORDER BY day) AS market_index FROM days
"""
)

INTEREST_SURGE_STUDY_SQL = """
WITH hours AS (SELECT DISTINCT coin_id, hour, CASE WHEN close > 0 AND isfinite(close) THEN close END AS close,
                      CASE WHEN NOT isnan(token_interest) THEN token_interest END AS score FROM model_hours)
, marked AS (SELECT *, coalesce(count(score) OVER day >= 12 AND score > 2 * avg(score) OVER day, false) AS high FROM hours
             WINDOW day AS (PARTITION BY coin_id ORDER BY hour RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
, surges AS (SELECT * FROM marked m WHERE high AND NOT EXISTS (
               SELECT 1 FROM marked b WHERE b.coin_id = m.coin_id AND b.high AND b.hour < m.hour AND b.hour >= m.hour - INTERVAL 24 HOUR))
, paths AS (SELECT o.o, ln(h.close / s.close) AS change, h.score FROM surges s, range(-24, 49) o(o)
            JOIN hours h ON h.coin_id = s.coin_id AND h.hour = s.hour + to_hours(o.o) WHERE h.close IS NOT NULL AND s.close IS NOT NULL)
SELECT CAST(r.o AS INTEGER) AS offset_hours, count(change) AS surges, avg(change) AS mean_change,
       avg(CASE WHEN change > 0 THEN 1.0 WHEN change <= 0 THEN 0 END) AS share_up, avg(score) AS mean_interest
FROM range(-24, 49) r(o) LEFT JOIN paths p ON p.o = r.o GROUP BY r.o
"""
