"""Jobs over a data folder of landed tables: the star schema, its gates and its joins.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs never collect rows;
the few that must act before returning (gates, writes) bring back only report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake.operators import joins, model, quality
from coinlake.session import use_lake_time_zone
from coinlake.sources import landed


def _prices(spark: SparkSession, data_dir: str, **clustering) -> DataFrame:
    """The price fact; ``clustering`` (see ``model.clustered_by_bucket``) partitions it
    for the join or aggregation that follows."""
    use_lake_time_zone(spark)
    return model.coin_metrics_fact(landed.price_rows(spark, data_dir), **clustering)


def _trends(spark: SparkSession, data_dir: str, **clustering) -> DataFrame:
    use_lake_time_zone(spark)
    return model.google_trends_fact(landed.trend_rows(spark, data_dir), **clustering)


def _typed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows *without* de-duplication, for jobs whose result depends only on
    instants, maxima or sets of keys, which repeated rows do not change. Skips the
    fact's full shuffle."""
    use_lake_time_zone(spark)
    return model.type_prices(landed.price_rows(spark, data_dir))


def _typed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trend rows without de-duplication (see ``_typed_prices``)."""
    use_lake_time_zone(spark)
    return model.type_trends(landed.trend_rows(spark, data_dir))


def _coins(spark: SparkSession, data_dir: str) -> DataFrame:
    use_lake_time_zone(spark)
    return model.coins_dim(landed.coin_meta(spark, data_dir))


def coins_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coins dimension from the landed metadata rows."""
    return _coins(spark, data_dir)


def coin_metrics_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price fact from the landed price rows."""
    return _prices(spark, data_dir)


def google_trends_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interest fact from the landed trend rows."""
    return _trends(spark, data_dir)


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension over the instants of both facts."""
    use_lake_time_zone(spark)
    return model.time_dim_from_landed(
        landed.price_rows(spark, data_dir), landed.trend_rows(spark, data_dir)
    )


def coin_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price gate's report, whether its rules pass or not."""
    return quality.check_coin_metrics(_prices(spark, data_dir, cluster_by=quality.PRICE_KEY))


def google_trends_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The interest gate's report, whether its rules pass or not."""
    return quality.check_google_trends(_trends(spark, data_dir, cluster_by=quality.TREND_KEY), strict)


def check_coin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price gate: raises if any rule fails, else returns the report."""
    return _enforced(coin_metrics_report(spark, data_dir), fatal_all=True)


def check_google_trends(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The interest gate: raises if a fatal rule fails, else returns the report."""
    return _enforced(google_trends_report(spark, data_dir, strict))


def _enforced(report: DataFrame, fatal_all: bool = False) -> DataFrame:
    """Bring back the few report rows, raise for the first failed fatal rule, else return them."""
    rows = report.collect()
    quality.enforce(
        [r.asDict() | {"fatal": True} for r in rows] if fatal_all else [r.asDict() for r in rows]
    )
    return report.sparkSession.createDataFrame(rows, report.schema)


def _price_vs_interest(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    by_bucket = model.clustered_by_bucket(grain, "coin_id")
    return joins.price_vs_interest(
        _prices(spark, data_dir, **by_bucket),
        _trends(spark, data_dir, **by_bucket),
        _coins(spark, data_dir),
        grain,
    )


def price_vs_interest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: 'token' interest beside every price sample of the same coin and UTC day.

    Each fact is shuffled on (coin_id, day) and de-duplicated there. The join runs on that partitioning;
    scores are shuffled again only where coin names are too many to broadcast.
    """
    return _price_vs_interest(spark, data_dir, "day")


def price_vs_interest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """'token' interest beside price samples of the same coin and UTC hour."""
    return _price_vs_interest(spark, data_dir, "hour")


def earliest_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 earliest rows of the daily flagship."""
    by_day = model.clustered_by_bucket("day", "coin_id")
    return joins.earliest_price_vs_interest(
        _prices(spark, data_dir, **by_day),
        _trends(spark, data_dir, **by_day),
        _coins(spark, data_dir),
        100,
        priced=_typed_prices(spark, data_dir),
    )


def token_keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest rows whose keyword contains 'token' (case-sensitive)."""
    return joins.token_keyword_trends(_trends(spark, data_dir))


def trends_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest rows with the calendar parts of their instant."""
    return joins.trends_with_calendar(_trends(spark, data_dir))


def metrics_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows with the calendar parts of their instant."""
    return joins.metrics_with_calendar(_prices(spark, data_dir))


def metrics_with_coin_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows with the coin's ticker and name; coins without metadata drop out."""
    return joins.metrics_with_coin_names(_prices(spark, data_dir), _coins(spark, data_dir))


def null_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-fact rows the NULL rule of the price gate rejects."""
    return quality.null_rows(_prices(spark, data_dir), quality.PRICE_REQUIRED)


def null_trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest-fact rows the NULL rule of the interest gate rejects."""
    return quality.null_rows(_trends(spark, data_dir), quality.TREND_REQUIRED)


def preview_coin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed 20-row preview of the price fact."""
    return joins.preview_rows(_prices(spark, data_dir), joins.PREVIEW_ORDER, 20)
