"""The star schema: the coins and time dimensions and the price and interest facts.

Each builder is a pure ``DataFrame -> DataFrame`` function over landed rows. Typing
happens in one ``select``; de-duplication is over whole rows *after* typing, so '1.5'
and '1.50' collapse while conflicting values for one key stay (the gates report them).
Each ``*_SQL`` constant states the same result in DuckDB SQL over the landed tables;
the test suite compares the two.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.functions import calendar_parts, parse_double, parse_int, parse_timestamp
from coinlake.schemas import price_csv_columns

DEFAULT_CURRENCY = "usd"


def coins_dim(coin_meta: DataFrame) -> DataFrame:
    """Metadata rows projected to the seven coin columns; whole-row repeats removed.

    Values are copied exactly: no trimming, no case change; only NULL is missing.
    A coin listed in two watchlists lands twice and collapses to one row here.
    """
    return coin_meta.select(
        F.col("id").alias("coin_id"),
        F.col("symbol").alias("ticker"),
        "name",
        "description",
        F.col("twitter_screen_name").alias("twitter_account"),
        "subreddit_url",
        "github_url",
    ).distinct()


def type_prices(price_rows: DataFrame, currency: str = DEFAULT_CURRENCY, *carried: str | Column) -> DataFrame:
    """Landed price rows typed to the six price-fact columns (no de-duplication), with the ``carried`` ones.

    The measures are the columns named after ``currency``, so no other currency can get its label.
    """
    date, price, market_cap, volume, coin_id = price_csv_columns(currency)
    return price_rows.select(
        coin_id,
        parse_timestamp(date).alias("recorded_at"),
        F.lit(currency.lower()).alias("currency"),
        parse_double(price).alias("price"),
        parse_double(market_cap).alias("market_cap"),
        parse_double(volume).alias("volume"),
        *carried,
    )


def type_trends(trend_rows: DataFrame, *carried: str | Column) -> DataFrame:
    """Landed trend rows typed to the four interest-fact columns (no de-duplication), with the ``carried`` ones."""
    return trend_rows.select(
        "coin_id",
        parse_timestamp("date").alias("recorded_at"),
        "keyword",
        parse_int("keyword_interest").alias("trend_value"),
        *carried,
    )


def distinct_rows(
    typed: DataFrame,
    cluster_by: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per distinct typed row (NULL = NULL, NaN = NaN).

    By default the de-duplication shuffle hashes every column, instant included, so a coin
    that holds a large share of the rows is spread over every partition. ``derived`` adds
    columns that are functions of the row (such as its day); ``cluster_by`` hash-partitions
    on them before de-duplicating, so the join or aggregation that follows on those same
    columns reuses the partitioning instead of shuffling the fact a second time.
    """
    if derived:
        typed = typed.withColumns(dict(derived))
    if cluster_by:
        typed = typed.repartition(*cluster_by)
    return typed.distinct()


def coin_metrics_fact(
    price_rows: DataFrame,
    currency: str = DEFAULT_CURRENCY,
    cluster_by: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The price fact: landed price rows typed and de-duplicated as whole rows."""
    return distinct_rows(type_prices(price_rows, currency), cluster_by, derived)


def google_trends_fact(
    trend_rows: DataFrame,
    cluster_by: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The interest fact: landed trend rows typed and de-duplicated as whole rows."""
    return distinct_rows(type_trends(trend_rows), cluster_by, derived)


# Time buckets the joins and daily reports group by, as (column name, expression).
BUCKETS = {
    "day": ("day", lambda ts: F.to_date(ts)),
    "hour": ("hour_start", lambda ts: F.date_trunc("hour", ts)),
}


def bucket_column(grain: str, ts: str = "recorded_at") -> tuple[str, Column]:
    name, make = BUCKETS[grain]
    return name, make(F.col(ts))


def with_bucket(df: DataFrame, grain: str) -> tuple[DataFrame, str]:
    """``df`` with its time bucket column (kept if already there), and the column's name."""
    name, expr = bucket_column(grain)
    return (df if name in df.columns else df.withColumn(name, expr)), name


def clustered_by_bucket(grain: str, *series: str) -> dict:
    """Fact-builder arguments that cluster the fact by (series..., time bucket)."""
    name, expr = bucket_column(grain)
    return {"cluster_by": (*series, name), "derived": {name: expr}}


def with_calendar(df: DataFrame, ts: str = "recorded_at") -> DataFrame:
    return df.withColumns(calendar_parts(ts))


def time_dim(*typed_facts: DataFrame) -> DataFrame:
    """Every distinct non-NULL instant of the given facts, broken into calendar parts.

    Takes typed rows (de-duplicated or not: only the instants matter), so the time
    table needs a single shuffle on ``recorded_at`` and no fact-level de-duplication.
    """
    instants = None
    for fact in typed_facts:
        part = fact.select("recorded_at")
        instants = part if instants is None else instants.unionByName(part)
    return with_calendar(instants.where(F.col("recorded_at").isNotNull()).distinct())


def time_dim_from_landed(price_rows: DataFrame, trend_rows: DataFrame) -> DataFrame:
    """The time table straight from landed rows: only the ``date`` columns are read."""
    prices = price_rows.select(parse_timestamp("date").alias("recorded_at"))
    trends = trend_rows.select(parse_timestamp("date").alias("recorded_at"))
    return time_dim(prices, trends)


_TS = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?"
_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _sql_ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TS}') THEN try_cast({c} AS TIMESTAMP) END"


def _sql_double(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUM}') OR {c} = 'NaN' "
        f"THEN try_cast({c} AS DOUBLE) END"
    )


def _sql_int(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUM}') "
        f"THEN try_cast(trunc(try_cast({c} AS DOUBLE)) AS INTEGER) END"
    )


COINS_DIM_SQL = """
SELECT DISTINCT id AS coin_id, symbol AS ticker, name, description,
       twitter_screen_name AS twitter_account, subreddit_url, github_url
FROM coin_meta
"""

TYPED_PRICES_SQL = f"""
SELECT coin_id, {_sql_ts('date')} AS recorded_at, 'usd' AS currency,
       {_sql_double('price_usd')} AS price, {_sql_double('mcap_usd')} AS market_cap,
       {_sql_double('volume_usd')} AS volume
FROM price_rows
"""

COIN_METRICS_FACT_SQL = f"SELECT DISTINCT * FROM ({TYPED_PRICES_SQL})"

TYPED_TRENDS_SQL = f"""
SELECT coin_id, {_sql_ts('date')} AS recorded_at, keyword,
       {_sql_int('keyword_interest')} AS trend_value
FROM trend_rows
"""

GOOGLE_TRENDS_FACT_SQL = f"SELECT DISTINCT * FROM ({TYPED_TRENDS_SQL})"


def sql_calendar(c: str = "recorded_at") -> str:
    """Calendar parts in DuckDB (whose weekday counts Sunday as 0)."""
    return (
        f"CAST(hour({c}) AS INTEGER) AS hour, CAST(day({c}) AS INTEGER) AS day, "
        f"CAST(weekofyear({c}) AS INTEGER) AS week, CAST(month({c}) AS INTEGER) AS month, "
        f"CAST(year({c}) AS INTEGER) AS year, CAST(dayofweek({c}) + 1 AS INTEGER) AS weekday"
    )


TIME_DIM_SQL = f"""
SELECT recorded_at, {sql_calendar()}
FROM (SELECT recorded_at FROM ({COIN_METRICS_FACT_SQL})
      UNION SELECT recorded_at FROM ({GOOGLE_TRENDS_FACT_SQL}))
WHERE recorded_at IS NOT NULL
"""


def with_facts_sql(body: str) -> str:
    """Prefix a query with the lake tables as DuckDB CTEs over the landed tables."""
    return (
        f"WITH coins AS ({COINS_DIM_SQL}), coin_metrics AS ({COIN_METRICS_FACT_SQL}), "
        f"google_trends AS ({GOOGLE_TRENDS_FACT_SQL}), time_dim AS ({TIME_DIM_SQL}) {body}"
    )
