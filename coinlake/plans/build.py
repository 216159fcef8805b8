"""Building the lake: four tables from one read of the landed inputs, gated before writing.

1. The coins dimension and both facts are built and staged as Parquet in the shared
   folder (``spark.checkpoint.dir``), so the raw inputs are read and de-duplicated once,
   and a lost executor never forces a re-read of the raw zone.
2. The time table is built from the staged facts.
3. Both gates run over the staged facts, reading only the columns they check; only
   their report rows reach the driver.
4. Only when no fatal rule fails are the four tables published, all at once (see
   ``sources.versions``). A failed gate writes nothing, and a build that stops midway leaves
   readers with the version before.

``publish_clean_lake`` builds from rows that break the gates: it sets these aside first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from coinlake.operators import cleaning, model, quality
from coinlake.session import cut_lineage
from coinlake.sources import versions

SUMMARY = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows", LongType()),
        StructField("written", BooleanType()),
    ]
)


@dataclass
class LakeBuild:
    """The outcome of a build: one summary row per table, and the gate error if any."""

    summary: DataFrame
    error: quality.QualityGateError | None
    gate_reports: list


def build_lake(
    coin_meta: DataFrame,
    price_rows: DataFrame,
    trend_rows: DataFrame,
    lake_dir: str,
    strict: bool = False,
    raise_on_failure: bool = True,
    currency: str = model.DEFAULT_CURRENCY,
) -> LakeBuild:
    """Build, check and (if the gates pass) publish coins, coin_metrics, google_trends and time."""
    spark = price_rows.sparkSession
    tables = {
        "coins": cut_lineage(model.coins_dim(coin_meta)),
        "coin_metrics": cut_lineage(model.coin_metrics_fact(price_rows, currency)),
        "google_trends": cut_lineage(model.google_trends_fact(trend_rows)),
    }
    tables["time"] = cut_lineage(
        model.time_dim(tables["coin_metrics"], tables["google_trends"])
    )

    reports = quality.coin_metrics_report(tables["coin_metrics"]).collect()
    reports += quality.google_trends_report(tables["google_trends"], strict).collect()
    error = quality.first_failure(reports)

    if error is None:
        versions.publish(spark, tables, lake_dir)

    counts = [(name, df.count(), error is None) for name, df in tables.items()]
    build = LakeBuild(spark.createDataFrame(counts, SUMMARY), error, reports)
    if error is not None and raise_on_failure:
        raise error
    return build


def publish_clean_lake(
    coin_meta: DataFrame, price_rows: DataFrame, trend_rows: DataFrame, lake_dir: str, currency: str = model.DEFAULT_CURRENCY
) -> int:
    """Publish a lake of the rows that pass both gates; returns its version.

    The rejected rows, with their reasons, are its fifth table ``quarantine``. ``price_rows`` also need
    ``landed_at``, which settles conflicting prices.
    """
    prices = cut_lineage(cleaning.clean_prices(price_rows, currency), "prices")
    trends = cut_lineage(cleaning.clean_trends(trend_rows), "trends")
    kept = [rows.where("reason is null").drop("reason") for rows in (prices, trends)]
    quality.enforce(quality.coin_metrics_report(kept[0]).collect() + quality.google_trends_report(kept[1]).collect())
    tables = {
        "coins": model.coins_dim(coin_meta),
        "coin_metrics": kept[0],
        "google_trends": kept[1],
        "time": model.time_dim(*kept),
        "quarantine": cleaning.rejected_rows(prices, trends),
    }
    return versions.publish(price_rows.sparkSession, tables, lake_dir)


def _build_lake_sql() -> str:
    passed = (
        f"(SELECT bool_and(passed OR NOT fatal) FROM ("
        f"SELECT passed, true AS fatal FROM ({quality.CHECK_COIN_METRICS_SQL}) "
        f"UNION ALL SELECT passed, fatal FROM ({quality.CHECK_GOOGLE_TRENDS_SQL})))"
    )
    tables = [
        ("coins", model.COINS_DIM_SQL),
        ("coin_metrics", model.COIN_METRICS_FACT_SQL),
        ("google_trends", model.GOOGLE_TRENDS_FACT_SQL),
        ("time", model.TIME_DIM_SQL),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows, {passed} AS written"
        for name, sql in tables
    )


BUILD_LAKE_SQL = _build_lake_sql()
