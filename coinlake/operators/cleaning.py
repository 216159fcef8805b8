"""Facts that pass their quality gates, from rows that don't: what is set aside keeps its reason.

Incomplete rows are rejected with the reason ``null_value``. Where files give one coin and instant different
prices, the row landed last stays, as a newer file replaces an older, and the others are ``superseded``.
Different search scores for one hour all stay, as their gate allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.operators import model, quality
from coinlake.schemas import COIN_METRICS

MEASURES = ("price", "market_cap", "volume")
REJECTED = [*COIN_METRICS.names, "keyword", "trend_value"]


def clean_prices(price_rows: DataFrame, currency: str = model.DEFAULT_CURRENCY) -> DataFrame:
    """The distinct typed rows of landed prices with the ``reason`` for which a row is rejected, or NULL.

    A row landed as often as its copies, the latest time counts. Rows landed together are told apart by the
    greater price, then market cap, then volume. Incomplete rows take no part in this: their values are dealt
    over all tasks, so unparsable times, which may be many, never meet in one.
    """
    typed = model.type_prices(price_rows, currency, "landed_at")
    incomplete = quality.any_null(quality.PRICE_REQUIRED)
    apart = F.when(incomplete, F.xxhash64("recorded_at", *MEASURES))
    key = (*quality.PRICE_KEY, "_apart")
    landed = typed.withColumn("_apart", apart).repartition(*key).groupBy(*COIN_METRICS.names, "_apart").agg(F.max("landed_at").alias("landed_at"))
    latest = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in ("landed_at", *MEASURES)])
    reason = F.when(incomplete, F.lit("null_value")).when(F.row_number().over(latest) > 1, F.lit("superseded"))
    return landed.withColumn("reason", reason).select(*COIN_METRICS.names, "reason")


def clean_trends(trend_rows: DataFrame) -> DataFrame:
    """The distinct typed rows of landed scores with the ``reason`` for which a row is rejected, or NULL."""
    incomplete = quality.any_null(quality.TREND_REQUIRED)
    return model.google_trends_fact(trend_rows).withColumn("reason", F.when(incomplete, F.lit("null_value")))


def rejected_rows(prices: DataFrame, trends: DataFrame) -> DataFrame:
    """The rejected rows of both facts: table_name, reason and the columns of both."""
    parts = [
        rows.where(F.col("reason").isNotNull()).withColumn("table_name", F.lit(name))
        for name, rows in (("coin_metrics", prices), ("google_trends", trends))
    ]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select("table_name", "reason", *REJECTED)


_RANKED_PRICES_SQL = f"""
SELECT *, price IS NULL OR market_cap IS NULL OR volume IS NULL OR coin_id IS NULL OR recorded_at IS NULL AS incomplete,
       row_number() OVER (PARTITION BY coin_id, recorded_at, price IS NULL OR market_cap IS NULL OR volume IS NULL
                          ORDER BY landed DESC, price DESC, market_cap DESC, volume DESC) AS n
FROM (SELECT coin_id, recorded_at, currency, price, market_cap, volume, max(landed_at) AS landed
      FROM ({model.TYPED_PRICES_SQL.replace("SELECT coin_id", "SELECT landed_at, coin_id")}) GROUP BY ALL)
"""

REJECTED_ROWS_SQL = f"""
SELECT 'coin_metrics' AS table_name, CASE WHEN incomplete THEN 'null_value' ELSE 'superseded' END AS reason,
       coin_id, recorded_at, currency, price, market_cap, volume, NULL AS keyword, NULL AS trend_value
FROM ({_RANKED_PRICES_SQL}) WHERE incomplete OR n > 1
UNION ALL
SELECT 'google_trends', 'null_value', coin_id, recorded_at, NULL, NULL, NULL, NULL, keyword, trend_value
FROM ({model.GOOGLE_TRENDS_FACT_SQL})
WHERE coin_id IS NULL OR recorded_at IS NULL OR keyword IS NULL OR trend_value IS NULL
"""
