"""Collection status per watched coin: what has landed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.operators.collection import watched_coins
from coinlake.operators.documents import PARSE_COIN_DOCS_SQL
from coinlake.operators.model import with_facts_sql


def collection_status(
    watchlists: DataFrame,
    coin_meta: DataFrame,
    parsed_docs: DataFrame,
    coin_metrics: DataFrame,
    google_trends: DataFrame,
) -> DataFrame:
    """One row per watched coin; every input is first reduced to one row per coin."""
    meta = coin_meta.select(F.col("id").alias("coin_id")).distinct().withColumn("_meta", F.lit(True))
    docs = parsed_docs.select(F.col("id").alias("coin_id")).distinct().withColumn("_doc", F.lit(True))
    prices = coin_metrics.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("price_rows"), F.max("recorded_at").alias("last_price_at")
    )
    trends = google_trends.groupBy("coin_id").agg(
        F.count_distinct("keyword").alias("trend_keywords"), F.max("recorded_at").alias("last_trend_at")
    )
    return (
        watched_coins(watchlists)
        .join(meta, "coin_id", "left")
        .join(docs, "coin_id", "left")
        .join(prices, "coin_id", "left")
        .join(trends, "coin_id", "left")
        .select(
            "coin_id",
            F.coalesce("_meta", F.lit(False)).alias("has_metadata"),
            F.coalesce("_doc", F.lit(False)).alias("has_document"),
            F.coalesce("price_rows", F.lit(0)).alias("price_rows"),
            "last_price_at",
            F.coalesce("trend_keywords", F.lit(0)).alias("trend_keywords"),
            "last_trend_at",
        )
    )


COLLECTION_STATUS_SQL = with_facts_sql(
    f"""
SELECT w.coin_id,
       w.coin_id IN (SELECT id FROM coin_meta WHERE id IS NOT NULL) AS has_metadata,
       w.coin_id IN (SELECT id FROM ({PARSE_COIN_DOCS_SQL})) AS has_document,
       coalesce(p.n, 0) AS price_rows, p.last_at AS last_price_at,
       coalesce(t.k, 0) AS trend_keywords, t.last_at AS last_trend_at
FROM (SELECT DISTINCT coin_id FROM watchlists WHERE coin_id IS NOT NULL) w
LEFT JOIN (SELECT coin_id, count(*) AS n, max(recorded_at) AS last_at FROM coin_metrics
           GROUP BY coin_id) p ON p.coin_id = w.coin_id
LEFT JOIN (SELECT coin_id, count(DISTINCT keyword) AS k, max(recorded_at) AS last_at
           FROM google_trends GROUP BY coin_id) t ON t.coin_id = w.coin_id
"""
)
