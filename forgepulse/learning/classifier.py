"""Logistic regression on a DataFrame of numeric features, with evaluation on held-out data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit, try_divide

from forgepulse.functions.numbers import total
from forgepulse.operators.marts import HEALTH_COUNTS

# Round weights and scores so that results do not depend on floating-point summation order across tasks.
WEIGHT_DECIMALS, SCORE_DECIMALS = 4, 5


def share_where(condition: Column) -> Column:
    """Return the fraction of rows in a group that satisfy ``condition``."""
    return count_if(condition) / count("*")


def event_type_shares() -> dict[str, Column]:
    """Return aggregate expressions for the five event type shares, ``push_share`` through ``fork_share``."""
    return {
        name.replace("_events", "_share"): share_where(col("event_type") == event_type)
        for name, event_type in HEALTH_COUNTS.items()
    }


def fit_logistic_scorer(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, prior_rows: float
) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label_col`` is true.

    The L2 penalty has the weight of ``prior_rows`` examples, so regularization weakens as the training
    set grows. If either class is missing, no model is fitted and every row gets the smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    assembled_df = train_df.select(
        array_to_vector(array(*feature_cols).cast("array<double>")).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=prior_rows / num_rows, tol=1e-9).fit(
        assembled_df
    )
    weights = zip(
        feature_cols,
        model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist(),
        strict=True,
    )
    log_odds = sum(col(name) * weight for name, weight in weights) + round(
        model.intercept, WEIGHT_DECIMALS
    )
    return F.round(1 / (1 + exp(-log_odds)), SCORE_DECIMALS)


def compute_auc(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute the exact ROC AUC, returning one row with ``positives``, ``negatives`` and ``auc``.

    Tied pairs count as 0.5. The unpartitioned window processes one row per rounded score, at most 100,001.
    """
    negatives = col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    num_pairs = total("positives").cast("double") * total(negatives)
    return (
        scored_df.groupBy("score")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn("wins", col("positives") * negatives_below)
        .agg(
            total("positives").alias("positives"),
            total(negatives).alias("negatives"),
            try_divide(F.sum("wins"), num_pairs).alias("auc"),
        )
    )
