"""Queries over a built lake: the four tables as ``build_lake`` wrote them.

Research users open the lake rather than the landed rows: the tables are already typed,
de-duplicated and checked, so these jobs read them directly (pruned to the columns each
query needs) instead of rebuilding the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake import schemas
from coinlake.operators import joins, profiles
from coinlake.session import use_lake_time_zone
from coinlake.sources import lake, versions


def open_lake(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    """The four tables of the lake's latest version, read with their declared schemas."""
    use_lake_time_zone(spark)
    folder = versions.version_dir(spark, lake_dir)
    return {name: lake.read_table(spark, folder, name) for name in schemas.LAKE_TABLES}


def register_views(spark: SparkSession, lake_dir: str) -> None:
    """Make the tables known to ``spark.sql`` as coins, coin_metrics, google_trends and time."""
    for name, table in open_lake(spark, lake_dir).items():
        table.createOrReplaceTempView(name)


def own_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` but table names of its own."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def ask(spark: SparkSession, lake_dir: str, query: str) -> DataFrame:
    """The answer to any SQL query over coins, coin_metrics, google_trends and time of a lake.

    Each question has a session of its own, so that several lakes can be asked side by side, and tables
    of the caller's session with such names stay as they are.
    """
    session = own_session(spark)
    register_views(session, lake_dir)
    return session.sql(query)


# At which hours of the week each coin is traded and searched.
WEEKLY_HOURS_SQL = """
WITH traded AS (
  SELECT coin_id, weekday, hour, count(*) AS volumes, avg(volume) AS mean_volume
  FROM coin_metrics JOIN time USING (recorded_at) WHERE volume IS NOT NULL AND NOT isnan(volume)
  GROUP BY coin_id, weekday, hour),
searched AS (
  SELECT coin_id, weekday, hour, count(*) AS scores, avg(trend_value) AS mean_interest
  FROM google_trends JOIN time USING (recorded_at) WHERE trend_value IS NOT NULL
  GROUP BY coin_id, weekday, hour)
SELECT coin_id, ticker, name, weekday, hour, coalesce(volumes, 0) AS volumes, mean_volume,
       coalesce(scores, 0) AS scores, mean_interest
FROM coins JOIN (SELECT * FROM traded FULL JOIN searched USING (coin_id, weekday, hour)) USING (coin_id)
"""


def weekly_hours(spark: SparkSession, lake_dir: str) -> DataFrame:
    """At which hours of the week each coin is traded and searched, asked in SQL."""
    return ask(spark, lake_dir, WEEKLY_HOURS_SQL)


def price_vs_interest_daily(spark: SparkSession, lake_dir: str) -> DataFrame:
    """'token' interest beside every price sample of the same coin and UTC day."""
    t = open_lake(spark, lake_dir)
    return joins.price_vs_interest_daily(t["coin_metrics"], t["google_trends"], t["coins"])


def price_vs_interest_hourly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """'token' interest beside price samples of the same coin and UTC hour."""
    t = open_lake(spark, lake_dir)
    return joins.price_vs_interest_hourly(t["coin_metrics"], t["google_trends"], t["coins"])


def earliest_joined_rows(spark: SparkSession, lake_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` earliest rows of the daily join."""
    t = open_lake(spark, lake_dir)
    return joins.earliest_price_vs_interest(t["coin_metrics"], t["google_trends"], t["coins"], n)


def preview(spark: SparkSession, lake_dir: str, table: str, n: int = 20) -> DataFrame:
    """A fixed preview of one lake table, ordered by all of its columns."""
    df = open_lake(spark, lake_dir)[table]
    return joins.preview_rows(df, df.columns, n)


def table_shapes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows, columns and schema of each lake table."""
    return profiles.lake_summary(open_lake(spark, lake_dir))
