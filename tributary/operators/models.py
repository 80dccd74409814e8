"""Lightweight models that predict expected amounts and outcome probabilities for replicated rows."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.operators.keys import join_null_safe

# Logarithms are summed as decimals, so the fit does not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(24,9)"
_BACKFITTING_SWEEPS = 2

# Shrinkage pseudo-count: each level is fitted as if it had this many extra rows with zero effect.
_PRIOR_ROWS = 1

_NUM_HASHED_FEATURES = 1 << 14
_PRIOR_PRECISION = 8.0
_MAX_ITERATIONS = 25


def with_expected_amount(
    df: DataFrame,
    amount_col: str,
    factors: Sequence[str],
    is_training: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the amount predicted by a multiplicative model of the factors.

    The effects are fitted by backfitting on log amounts. Rows are first aggregated per combination
    of factor levels, so the cost of a sweep is independent of the row count. A level without
    training rows has no effect.

    Args:
        is_training: Condition that selects the training rows; their amounts must be positive.
    """
    log_amount = F.when(is_training, F.ln(amount_col).cast(_EXACT_DECIMAL_TYPE))
    totals = materialize(
        df.groupBy(*factors).agg(
            F.count(log_amount).alias("_n"), F.sum(log_amount).alias("_sum")
        )
    )
    global_mean = totals.agg(
        F.try_divide(F.sum("_sum"), F.sum("_n")).cast("double")
    ).scalar()
    cells = totals.withColumn("_fit", F.coalesce(global_mean, F.lit(0.0)))
    fit = F.col("_fit")
    residual = (F.col("_sum") - F.col("_n") * fit).cast(_EXACT_DECIMAL_TYPE)
    for factor in [*factors] * _BACKFITTING_SWEEPS:
        level_window = Window.partitionBy(factor)
        weight = F.sum("_n").over(level_window) + _PRIOR_ROWS
        effect = F.sum(residual).over(level_window).cast("double") / weight
        cells = cells.withColumn("_fit", fit + F.coalesce(effect, F.lit(0.0)))
    predictions = materialize(cells.select(*factors, F.exp(fit).alias(output_col)))
    return join_null_safe(df, predictions, factors, "inner")


def with_probability(
    df: DataFrame,
    label_col: str,
    features_col: str,
    is_training: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the probability of ``label_col`` predicted by logistic regression.

    Feature hashing needs no vocabulary, so the model has a fixed size and handles unseen features.

    Args:
        features_col: Name of a column with an array of string features for each row.
        is_training: Condition that selects the training rows.
    """
    hasher = HashingTF(
        inputCol=features_col, outputCol="_features", numFeatures=_NUM_HASHED_FEATURES
    )
    featurized = hasher.setBinary(True).transform(df)
    training = featurized.where(is_training).select(
        F.col("_features").alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    num_examples, positive_rate = training.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    if positive_rate in (0, 1):
        return df.withColumn(output_col, F.lit(positive_rate))
    model = LogisticRegression(
        regParam=_PRIOR_PRECISION / num_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(training)

    # Scoring with a fitted model serializes its session into the tasks, which fails once that
    # session has observed any metrics. Build a plain column expression from the weights instead.
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    margin = F.aggregate(
        F.unwrap_udt("_features")["indices"],
        F.lit(model.intercept),
        lambda acc, index: acc + F.get(weights, index),
    )
    return featurized.withColumn(output_col, 1 / (1 + F.exp(-margin))).drop("_features")
