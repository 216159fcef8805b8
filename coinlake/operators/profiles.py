"""Table profiles: shapes and schemas, column statistics and approximate quantiles.

Approximate operators use Spark's HyperLogLog++ and Greenwald-Khanna sketches: their
memory per group is fixed, whatever the data size, and they merge map-side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake import schemas
from coinlake.operators.model import (
    COIN_METRICS_FACT_SQL,
    COINS_DIM_SQL,
    GOOGLE_TRENDS_FACT_SQL,
    TIME_DIM_SQL,
)

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, rows, columns, schema as 'struct<name:type,...>'."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"),
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.lit(df.schema.simpleString()).alias("schema"),
    )


def lake_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Shapes of several tables, one row each, as a single Spark job."""
    shapes = [table_shape(name, df) for name, df in tables.items()]
    result = shapes[0]
    for shape in shapes[1:]:
        result = result.unionByName(shape)
    return result


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: exact rows and NULLs, and an approximate distinct count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
        aggs.append(F.approx_count_distinct(c, DISTINCT_RSD).alias(f"_d_{c}"))
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n_{c}").alias("nulls"),
            F.col(f"_d_{c}").cast("double").alias("distinct_approx"),
        )
        for c in df.columns
    ]
    return df.agg(*aggs).select(
        F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(F.array(*entries))
    ).select("table_name", "column_name", "rows", "nulls", "distinct_approx")


def approx_lake_profile(coin_metrics: DataFrame, google_trends: DataFrame) -> DataFrame:
    return column_profile("coin_metrics", coin_metrics).unionByName(
        column_profile("google_trends", google_trends)
    )


def approx_price_quantiles(coin_metrics: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per coin (actual sample values)."""
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        coin_metrics.where(
            F.col("coin_id").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
        )
        .groupBy("coin_id")
        .agg(F.count(F.lit(1)).alias("prices"), q.alias("_q"))
        .select(
            "coin_id",
            "prices",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def approx_daily_keywords(google_trends: DataFrame) -> DataFrame:
    """Approximate distinct keywords with a score, and exact rows, per UTC day."""
    return (
        google_trends.where(
            F.col("keyword").isNotNull()
            & F.col("recorded_at").isNotNull()
            & F.col("trend_value").isNotNull()
        )
        .groupBy(F.to_date("recorded_at").alias("day"))
        .agg(
            F.approx_count_distinct("keyword", DISTINCT_RSD).cast("double").alias("keywords_approx"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def _lake_summary_sql() -> str:
    tables = [
        ("raw_meta", "SELECT * FROM coin_meta", schemas.RAW_META),
        ("raw_prices", "SELECT * FROM price_rows", schemas.RAW_PRICES_CSV),
        ("raw_trends", "SELECT * FROM trend_rows", schemas.RAW_TRENDS_CSV),
        ("coins", COINS_DIM_SQL, schemas.COINS),
        ("coin_metrics", COIN_METRICS_FACT_SQL, schemas.COIN_METRICS),
        ("google_trends", GOOGLE_TRENDS_FACT_SQL, schemas.GOOGLE_TRENDS),
        ("time", TIME_DIM_SQL, schemas.TIME),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows, "
        f"CAST({len(schema.fields)} AS INTEGER) AS columns, '{schema.simpleString()}' AS schema"
        for name, sql, schema in tables
    )


LAKE_SUMMARY_SQL = _lake_summary_sql()
