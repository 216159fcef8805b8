"""Incremental loads: append only what is newer than the stored series, repair late rows.

A series is a coin (prices) or a coin and keyword (interest). Rows at or before the
series' last stored instant are late: an append would drop them, so they are repaired
by rewriting their whole date partitions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.operators.model import COIN_METRICS_FACT_SQL, TYPED_PRICES_SQL, TYPED_TRENDS_SQL
from coinlake.sources.lake import with_recorded_date

PRICE_SERIES = ("coin_id",)
TREND_SERIES = ("coin_id", "keyword")


def _last_stored(stored: DataFrame, series: Sequence[str]) -> DataFrame:
    """One row per stored series with its latest instant (a small, per-series table)."""
    return (
        stored.where(F.col("recorded_at").isNotNull())
        .groupBy(*series)
        .agg(F.max("recorded_at").alias("_last"))
    )


def _arriving(new: DataFrame, series: Sequence[str]) -> DataFrame:
    keys = [F.col(c).isNotNull() for c in (*series, "recorded_at")]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    return new.where(cond).distinct()


def lacking_rows(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows of ``new`` that ``stored``, with the same columns, lacks; NULL equals NULL.

    One grouping drops repeats and stored rows alike, so every row is shuffled once.
    """
    both = new.withColumn("_stored", F.lit(False)).unionByName(stored.withColumn("_stored", F.lit(True)))
    return both.groupBy(*new.columns).agg(F.bool_or("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored")


def rows_to_append(stored: DataFrame, new: DataFrame, series: Sequence[str]) -> DataFrame:
    """Distinct new rows later than their series' last stored instant, or of a new series."""
    return (
        _arriving(new, series)
        .join(_last_stored(stored, series), list(series), "left")
        .where(F.col("_last").isNull() | (F.col("recorded_at") > F.col("_last")))
        .select(*new.columns)
    )


def late_rows(stored: DataFrame, new: DataFrame, series: Sequence[str] = PRICE_SERIES) -> DataFrame:
    """Distinct new rows at or before their series' last stored instant."""
    return (
        _arriving(new, series)
        .join(_last_stored(stored, series), list(series))
        .where(F.col("recorded_at") <= F.col("_last"))
        .select(*new.columns)
    )


def dates_to_repair(late: DataFrame) -> DataFrame:
    return late.select(F.to_date("recorded_at").alias("recorded_date")).distinct()


def rows_of_dates(full_fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Every row of the fact on the given dates, with ``recorded_date``, to rewrite them whole."""
    return (
        with_recorded_date(full_fact)
        .join(dates, "recorded_date", "left_semi")
        .select(*full_fact.columns, "recorded_date")
    )


def _fact_sql_where(typed_sql: str, condition: str) -> str:
    return f"SELECT DISTINCT * FROM ({typed_sql.replace('FROM price_rows', f'FROM price_rows WHERE {condition}')})"


def _cutoff_sql(cutoff: str) -> tuple[str, str]:
    stored = _fact_sql_where(TYPED_PRICES_SQL, f"landed_at < TIMESTAMPTZ '{cutoff}+00'")
    arriving = _fact_sql_where(TYPED_PRICES_SQL, f"landed_at >= TIMESTAMPTZ '{cutoff}+00'")
    return stored, arriving


def incremental_price_load_sql(cutoff: str) -> str:
    stored, arriving = _cutoff_sql(cutoff)
    return f"""
SELECT DISTINCT a.* FROM ({arriving}) a
LEFT JOIN (SELECT coin_id, max(recorded_at) AS last_at FROM ({stored}) GROUP BY coin_id) s
  ON a.coin_id = s.coin_id
WHERE a.coin_id IS NOT NULL AND a.recorded_at IS NOT NULL
  AND (s.last_at IS NULL OR a.recorded_at > s.last_at)
"""


def late_price_rows_sql(cutoff: str) -> str:
    stored, arriving = _cutoff_sql(cutoff)
    return f"""
SELECT DISTINCT a.* FROM ({arriving}) a
JOIN (SELECT coin_id, max(recorded_at) AS last_at FROM ({stored}) GROUP BY coin_id) s
  ON a.coin_id = s.coin_id
WHERE a.recorded_at IS NOT NULL AND a.recorded_at <= s.last_at
"""


def rewrite_late_dates_sql(cutoff: str) -> str:
    return f"""
SELECT *, CAST(recorded_at AS DATE) AS recorded_date FROM ({COIN_METRICS_FACT_SQL})
WHERE CAST(recorded_at AS DATE) IN (SELECT CAST(recorded_at AS DATE) FROM ({late_price_rows_sql(cutoff)}))
"""


def incremental_trend_load_sql(cutoff: str) -> str:
    def fact(cond: str) -> str:
        return f"SELECT DISTINCT * FROM ({TYPED_TRENDS_SQL.replace('FROM trend_rows', f'FROM trend_rows WHERE {cond}')})"

    stored = fact(f"landed_at < TIMESTAMPTZ '{cutoff}+00'")
    arriving = fact(f"landed_at >= TIMESTAMPTZ '{cutoff}+00'")
    return f"""
SELECT DISTINCT a.* FROM ({arriving}) a
LEFT JOIN (SELECT coin_id, keyword, max(recorded_at) AS last_at FROM ({stored})
           GROUP BY coin_id, keyword) s
  ON a.coin_id = s.coin_id AND a.keyword = s.keyword
WHERE a.coin_id IS NOT NULL AND a.keyword IS NOT NULL AND a.recorded_at IS NOT NULL
  AND (s.last_at IS NULL OR a.recorded_at > s.last_at)
"""


DATE_PARTITIONED_PRICES_SQL = (
    f"SELECT *, CAST(recorded_at AS DATE) AS recorded_date FROM ({COIN_METRICS_FACT_SQL})"
)

EXPORT_PRICES_PER_COIN_SQL = (
    f"SELECT coin_id, count(*) AS rows FROM ({COIN_METRICS_FACT_SQL}) GROUP BY coin_id"
)

