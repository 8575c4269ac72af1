"""Evaluation metrics for binary classification scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from tallyhouse.operators.numbering import with_running_totals
from tallyhouse.operators.reshape import unpivot_columns


def area_under_roc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC per score column, over the ``n`` rows with a score and 0/1 label.

    AUC is the probability that a random positive row scores higher than a random negative row, with
    ties counting as 0.5. It is null unless both classes are present.
    """
    counts = (
        unpivot_columns(df, score_cols, "double", keep=[label_col])
        .dropna()
        .groupBy(col("column_name").alias("score"), "value")
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
    )
    ranked = with_running_totals(
        counts, ["score"], ["value"], {"not_above": col("negatives")}
    )
    u_statistic = "sum(positives * (not_above - negatives / 2))"
    return ranked.groupBy("score").agg(
        expr("sum(positives + negatives) AS n"),
        expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )
