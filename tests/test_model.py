"""Next-day direction classifier: held-out accuracy on learnable rows, and a run on the tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from exchflow.plans import model
from exchflow.plans.bars import load_daily_bars
from tests.conftest import sf_dir


def test_learns_a_predictable_direction(spark):
    # Made-up features where the next day's direction follows the sign of ``ret``.
    rng = random.Random(7)
    rows = []
    start = dt.date(2022, 1, 3)
    for stock in range(20):
        for d in range(200):
            r = rng.uniform(-0.05, 0.05)
            rows.append((stock, start + dt.timedelta(days=d), 1.0 if r > 0 else 0.0, r,
                         *[rng.uniform(-1, 1) for _ in model.FEATURES[1:]]))
    schema = "stock_id int, date date, label double, " + ", ".join(f"{c} double" for c in model.FEATURES)
    features = spark.createDataFrame(rows, schema)
    scores = model.train_and_score(features, cutoff=start + dt.timedelta(days=150))
    acc = {r["split"]: r["accuracy"] for r in model.held_out_accuracy(scores).collect()}
    assert acc["test"] > 0.9


def test_scores_every_bar_of_the_tables(spark):
    root = sf_dir("0.01")
    scores = model.next_day_direction_model(spark, root)
    assert scores.count() == load_daily_bars(spark, root).count()
    bad = scores.where((F.col("prob_up") < 0) | (F.col("prob_up") > 1) | F.col("prob_up").isNull()).count()
    assert bad == 0
    splits = {r["split"] for r in model.held_out_accuracy(scores).collect()}
    assert splits == {"train", "test"}
