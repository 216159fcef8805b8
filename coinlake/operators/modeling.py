"""Price modelling, the lake's stated end use: predict a coin's next-day mean price.

Features per (coin, day) come from the two facts through one aggregation
(``reports.daily_price_interest``): the day's mean log price, its lags and 7-day mean,
and the day's mean 'token' search interest and its change. Windows run per coin over
days, a table with one row per coin and day. The model is Spark ML's distributed
linear regression, fitted on the days before one date and judged on the later ones, beside the
persistence baseline (tomorrow's price equals today's).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.operators.reports import daily_price_interest
from coinlake.session import cut_lineage

FEATURES = (
    "log_price",
    "log_price_lag1",
    "log_price_lag2",
    "log_price_mean7",
    "token_interest",
    "token_interest_change",
    "has_interest",
)
TARGET = "next_log_price"
TEST_SHARE = 0.2


def daily_features(coin_metrics: DataFrame, google_trends: DataFrame) -> DataFrame:
    """One row per coin and priced day with the features and the next day's target."""
    daily = daily_price_interest(coin_metrics, google_trends).where(
        F.col("mean_price").isNotNull() & (F.col("mean_price") > 0)
    )
    by_day = Window.partitionBy("coin_id").orderBy("day")
    week = by_day.rowsBetween(-6, 0)
    interest = F.coalesce(F.col("mean_token_interest"), F.lit(0.0))
    return (
        daily.withColumn("log_price", F.log("mean_price"))
        .withColumn("token_interest", interest)
        .select(
            "coin_id",
            "day",
            "log_price",
            F.lag("log_price", 1).over(by_day).alias("log_price_lag1"),
            F.lag("log_price", 2).over(by_day).alias("log_price_lag2"),
            F.avg("log_price").over(week).alias("log_price_mean7"),
            "token_interest",
            (F.col("token_interest") - F.lag("token_interest", 1, 0.0).over(by_day)).alias(
                "token_interest_change"
            ),
            F.col("mean_token_interest").isNotNull().cast("double").alias("has_interest"),
            F.lead("log_price", 1).over(by_day).alias(TARGET),
            F.datediff(F.lead("day", 1).over(by_day), F.col("day")).alias("_ahead"),
        )
        .where(
            F.col(TARGET).isNotNull()
            & (F.col("_ahead") == 1)
            & F.col("log_price_lag1").isNotNull()
            & F.col("log_price_lag2").isNotNull()
        )
        .drop("_ahead")
    )


def split_by_time(features: DataFrame, test_share: float = TEST_SHARE) -> tuple[DataFrame, DataFrame]:
    """Split all coins at one date: training targets lie before it, and test days from it on."""
    cut = features.agg(F.percentile_approx("day", 1 - test_share).alias("cut")).first()["cut"]
    cut = F.lit(cut).cast("date")
    return features.where(F.date_add("day", 1) < cut), features.where(F.col("day") >= cut)


def fit_price_model(features: DataFrame) -> PipelineModel:
    """A model that adds ``prediction``, the next day's log price, to ``daily_features``."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol=TARGET, regParam=1e-4)
    return Pipeline(stages=[assembler, regression]).fit(features)


def price_model_training(coin_metrics: DataFrame, google_trends: DataFrame, model_dir: str) -> DataFrame:
    """Fit the model on earlier days, save it to the new folder ``model_dir``, and predict the later days.

    One row per coin and later day: the day's mean price, the next day's, and the predicted one.
    """
    features = cut_lineage(daily_features(coin_metrics, google_trends), "features")
    train, test = split_by_time(features)
    model = fit_price_model(train)
    model.save(model_dir)
    return model.transform(test).select(
        "coin_id",
        "day",
        F.exp("log_price").alias("mean_price"),
        F.exp(TARGET).alias("next_mean_price"),
        F.exp("prediction").alias("predicted_price"),
    )
