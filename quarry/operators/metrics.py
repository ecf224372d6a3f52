"""Classification metrics computed as aggregations, exact at any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import prefix_sums


def confusion_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                      keys: Sequence[str] = ()) -> DataFrame:
    """Accuracy, and precision and recall of class 1; NULL where a denominator is 0."""
    y, p = F.col(label), F.col(prediction)
    agg = scored.groupBy(*keys).agg(
        F.avg((y == p).cast("double")).alias("accuracy"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if(p == 1).alias("_pp"),
        F.count_if(y == 1).alias("_ap"),
    )
    return agg.select(
        *keys,
        "accuracy",
        F.try_divide(F.col("_tp").cast("double"), F.col("_pp")).alias("precision"),
        F.try_divide(F.col("_tp").cast("double"), F.col("_ap")).alias("recall"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability",
            keys: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve: share of (positive, negative) pairs ranked right, ties one half.

    Counts positives and negatives per distinct score, then needs, for each
    score, the negatives below it: a distributed prefix sum over the
    distinct scores. NULL when a class is absent.
    """
    per_score = scored.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    below = prefix_sums(per_score, [F.col(score)], "_neg", "_neg_below", keys=keys)
    agg = below.groupBy(*keys).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return agg.select(*keys, F.try_divide(F.col("_wins"), F.col("_p") * F.col("_n")).alias("roc_auc"))


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   score: str = "probability", keys: Sequence[str] = ()) -> DataFrame:
    """Accuracy, precision, recall and ROC AUC, one row per key."""
    conf = confusion_metrics(scored, label, prediction, keys)
    auc = roc_auc(scored, label, score, keys)
    if keys:
        return conf.join(auc, list(keys), "left")
    return conf.select("accuracy", "precision", "recall", auc.select("roc_auc").scalar().alias("roc_auc"))
