"""Next-day direction classifier from daily bars and investor flows (Spark MLlib).

Features per stock and day: the day's return, intraday range, volume change,
distance of close from its 20-bar average, 20-bar volatility of returns and
the exchange's foreign and local net flow that day.  The label says whether
the next bar of the stock closes higher.  Training uses the bars before a
cutoff date, and every bar is scored, so held-out accuracy can be read from
the rows on or after the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.plans.bars import load_daily_bars
from exchflow.plans.flows import clean_investor_flows, daily_net_by_kind
from exchflow.session import read_table, stage

FEATURES = ["ret", "range_pct", "volume_change", "ma_gap", "vol_20", "foreign_net", "local_net"]
DEFAULT_CUTOFF = dt.date(2023, 7, 1)


def direction_features(bars: DataFrame, stocks: DataFrame, flows: DataFrame) -> DataFrame:
    """One row per bar with features and the next-day label (null on a stock's last bar)."""
    w = Window.partitionBy("stock_id").orderBy("date")
    last20 = w.rowsBetween(-19, 0)
    ret = F.when(F.col("ldcp") != 0, F.col("close") / F.col("ldcp") - 1)
    base = bars.select(
        "stock_id", "date", "close",
        ret.alias("ret"),
        F.when(F.col("close") != 0, (F.col("high") - F.col("low")) / F.col("close")).alias("range_pct"),
        F.log1p(F.col("volume")).alias("log_volume"),
        F.lead("close").over(w).alias("next_close"),
        F.avg("close").over(last20).alias("ma_20"),
    )
    base = base.withColumns(
        {
            "volume_change": F.col("log_volume") - F.lag("log_volume").over(w),
            "ma_gap": F.when(F.col("ma_20") != 0, F.col("close") / F.col("ma_20") - 1),
            "vol_20": F.stddev_samp("ret").over(last20),
            "label": F.when(F.col("next_close").isNotNull(), (F.col("next_close") > F.col("close")).cast("double")),
        }
    )
    exchange = stocks.select("stock_id", "exchange_code")
    nets = daily_net_by_kind(flows)
    joined = base.join(exchange, "stock_id", "left").join(nets, ["exchange_code", "date"], "left")
    return joined.select("stock_id", "date", "label", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES])


def train_and_score(features: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Fit logistic regression on labelled rows before ``cutoff`` and score every row."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)
    train = features.where((F.col("date") < F.lit(cutoff)) & F.col("label").isNotNull())
    fitted = Pipeline(stages=[assembler, scaler, model]).fit(train)
    scored = fitted.transform(features)
    return scored.select(
        "stock_id",
        "date",
        F.when(F.col("date") < F.lit(cutoff), "train").otherwise("test").alias("split"),
        "label",
        vector_to_array("probability")[1].alias("prob_up"),
        F.col("prediction").alias("predicted_up"),
    )


def next_day_direction_model(spark: SparkSession, root: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Scores of the next-day direction classifier for every bar."""
    features = direction_features(
        load_daily_bars(spark, root), read_table(spark, root, "listed_stocks"), clean_investor_flows(spark, root)
    )
    # Scaling, fitting and scoring each read the features.
    features = stage(features, "direction-features")
    return train_and_score(features, cutoff)


def held_out_accuracy(scores: DataFrame) -> DataFrame:
    """Accuracy and row count per split, over labelled rows."""
    labelled = scores.where(F.col("label").isNotNull())
    return labelled.groupBy("split").agg(
        F.avg((F.col("label") == F.col("predicted_up")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"),
    )
