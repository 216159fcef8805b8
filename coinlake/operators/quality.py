"""Quality gates on the facts: repeated keys and NULL values.

A gate is a report (one row per rule) computed in a single pass over the fact, plus an
``enforce`` step that raises when a fatal rule has violations. Only the few report rows
reach the driver. Duplicates are checked before NULLs, so that error wins when both fail.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coinlake.operators.model import with_facts_sql

PRICE_KEY = ("coin_id", "recorded_at")
PRICE_REQUIRED = ("coin_id", "recorded_at", "price", "market_cap", "volume")
TREND_KEY = ("coin_id", "recorded_at", "keyword")
TREND_REQUIRED = ("coin_id", "recorded_at", "keyword", "trend_value")


class QualityGateError(Exception):
    """A fatal gate rule found violations."""

    def __init__(self, table: str, rule: str, violations: int):
        self.table, self.rule, self.violations = table, rule, violations
        super().__init__(f"quality gate failed: table {table}, rule {rule}, {violations} violations")


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL (NaN is not NULL)."""
    return df.where(any_null(columns))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (NULL equal to NULL) that occur in more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def _report(table: str, rules: list[tuple[str, Column, Column]], summary: DataFrame) -> DataFrame:
    entries = [
        F.struct(F.lit(rule).alias("rule"), count.alias("violations"), fatal.alias("fatal"))
        for rule, count, fatal in rules
    ]
    return (
        summary.select(F.inline(F.array(*entries)))
        .select(
            F.lit(table).alias("table_name"),
            "rule",
            F.col("violations").cast("long").alias("violations"),
            "fatal",
            (F.col("violations") == 0).alias("passed"),
        )
    )


def coin_metrics_report(coin_metrics: DataFrame) -> DataFrame:
    """Rules 'duplicate_key' and 'null_value' of the price fact, both fatal."""
    per_key = coin_metrics.groupBy(*PRICE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_null(PRICE_REQUIRED)).alias("nulls")
    )
    summary = per_key.agg(
        F.count_if(F.col("n") > 1).alias("duplicate_key"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_value"),
    )
    rules = [
        ("duplicate_key", F.col("duplicate_key"), F.lit(True)),
        ("null_value", F.col("null_value"), F.lit(True)),
    ]
    return _report("coin_metrics", rules, summary)


def check_coin_metrics(coin_metrics: DataFrame) -> DataFrame:
    """The price gate's report: table_name, rule, violations, passed."""
    return coin_metrics_report(coin_metrics).drop("fatal")


def google_trends_report(google_trends: DataFrame, strict: bool = False) -> DataFrame:
    """Rules 'duplicate_row' (fatal), 'conflicting_key' (fatal only if strict), 'null_value'."""
    per_row = google_trends.groupBy(*TREND_REQUIRED).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_null(TREND_REQUIRED)).alias("nulls")
    )
    per_key = per_row.groupBy(*TREND_KEY).agg(
        F.sum("n").alias("n"),
        F.count_if(F.col("n") > 1).alias("repeated_rows"),
        F.sum("nulls").alias("nulls"),
    )
    summary = per_key.agg(
        F.coalesce(F.sum("repeated_rows"), F.lit(0)).alias("duplicate_row"),
        F.count_if(F.col("n") > 1).alias("conflicting_key"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_value"),
    )
    rules = [
        ("duplicate_row", F.col("duplicate_row"), F.lit(True)),
        ("conflicting_key", F.col("conflicting_key"), F.lit(strict)),
        ("null_value", F.col("null_value"), F.lit(True)),
    ]
    return _report("google_trends", rules, summary)


def check_google_trends(google_trends: DataFrame, strict: bool = False) -> DataFrame:
    """The interest gate's report: table_name, rule, violations, fatal, passed."""
    return google_trends_report(google_trends, strict)


def enforce(report_rows: Sequence[Row]) -> None:
    """Raise for the first failed fatal rule, in rule order."""
    for row in report_rows:
        if row["fatal"] and row["violations"] > 0:
            raise QualityGateError(row["table_name"], row["rule"], row["violations"])


def first_failure(report_rows: Sequence[Row]) -> QualityGateError | None:
    try:
        enforce(report_rows)
    except QualityGateError as err:
        return err
    return None


CHECK_COIN_METRICS_SQL = with_facts_sql(
    """
, k AS (SELECT coin_id, recorded_at, count(*) AS n,
              count(*) FILTER (WHERE coin_id IS NULL OR recorded_at IS NULL OR price IS NULL
                               OR market_cap IS NULL OR volume IS NULL) AS nulls
        FROM coin_metrics GROUP BY coin_id, recorded_at)
SELECT 'coin_metrics' AS table_name, rule, CAST(v AS BIGINT) AS violations, v = 0 AS passed
FROM (SELECT 'duplicate_key' AS rule, (SELECT count(*) FROM k WHERE n > 1) AS v
      UNION ALL SELECT 'null_value', (SELECT coalesce(sum(nulls), 0) FROM k))
"""
)

CHECK_GOOGLE_TRENDS_SQL = with_facts_sql(
    """
SELECT 'google_trends' AS table_name, rule, CAST(v AS BIGINT) AS violations, fatal, v = 0 AS passed
FROM (SELECT 'duplicate_row' AS rule, true AS fatal,
             (SELECT count(*) FROM (SELECT 1 FROM google_trends
                                    GROUP BY coin_id, recorded_at, keyword, trend_value
                                    HAVING count(*) > 1)) AS v
      UNION ALL SELECT 'conflicting_key', false,
             (SELECT count(*) FROM (SELECT 1 FROM google_trends
                                    GROUP BY coin_id, recorded_at, keyword HAVING count(*) > 1))
      UNION ALL SELECT 'null_value', true,
             (SELECT count(*) FROM google_trends WHERE coin_id IS NULL OR recorded_at IS NULL
                     OR keyword IS NULL OR trend_value IS NULL))
"""
)

NULL_PRICE_ROWS_SQL = with_facts_sql(
    """
SELECT * FROM coin_metrics
WHERE coin_id IS NULL OR recorded_at IS NULL OR price IS NULL OR market_cap IS NULL
   OR volume IS NULL
"""
)

NULL_TREND_ROWS_SQL = with_facts_sql(
    """
SELECT * FROM google_trends
WHERE coin_id IS NULL OR recorded_at IS NULL OR keyword IS NULL OR trend_value IS NULL
"""
)
