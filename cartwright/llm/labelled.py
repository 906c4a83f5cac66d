"""Bounded samples of labelled documents, and logistic models fitted on them."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.storage import land


def labelled_sample(labels: DataFrame, id_column: str, label_column: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, the same at each run: columns ``id``, ``label``, ``part``.

    Rows without an id or label are left out; an id with several labels takes the
    greatest. ``part`` is a number from 0 to 3 that splits the sample at random.
    """
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
             .where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.max("label").alias("label")))
    order = F.xxhash64("id", F.lit(7))
    return land(known.orderBy(order).limit(rows).select("id", "label", F.pmod(order, F.lit(4)).alias("part")), "sample")


def fit_logistic(rows: DataFrame, features: list[str], lasso: float = 0.0) -> tuple[float, list[float]]:
    """Intercept and weights of a logistic model of ``label``.

    With rows of one class only, all weights are 0 and the intercept gives the share of
    that class, smoothed by one row of each; without any rows it gives one half.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return math.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)), [0.0] * len(features)
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    model = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=60, regParam=lasso or 1e-4,
                               elasticNetParam=1.0 if lasso else 0.0).fit(vectors.select("_features", "label"))
    return model.intercept, [float(w) for w in model.coefficients.toArray()]


def logistic(intercept: float, terms: list[Column]) -> Column:
    """The probability that a logistic model gives for the sum of its weighted terms."""
    total = F.lit(float(intercept))
    for term in terms:
        total = total + term
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
