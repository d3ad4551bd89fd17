"""Exact binary classification metrics, computed without binning or a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.ranking import with_summary_running_sums

# Confusion matrix cell -> (actual class, predicted class).
CONFUSION_CELLS = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}
REPORT_METRICS = ("precision", "recall", "f1_score", "support")


def compute_ranking_metrics(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ROC AUC and average precision per group, ranking by descending score and excluding null scores.

    Rows with equal scores share one threshold, and a tied positive/negative pair gets half credit in the AUC.
    """
    score_counts_df = (
        df.filter(F.col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(F.sum(label_col).alias("pos"), F.sum(1 - F.col(label_col)).alias("neg"))
    )
    curve_df = with_summary_running_sums(
        score_counts_df, group_cols, [-F.col(score_col)], ["pos", "neg"]
    )
    return curve_df.groupBy(*group_cols).agg(
        F.expr("sum(pos + neg) AS comments"),
        F.expr("sum(pos) AS positives"),
        F.expr(
            "try_divide(sum(neg * (pos_running - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
        ),
        F.expr(
            "try_divide(sum(pos * (pos_running / (pos_running + neg_running))), sum(pos)) AS average_precision"
        ),
    )


def confusion_cells(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix cells of two 0/1 columns."""
    outcome = 2 * actual + predicted
    return [
        F.count_if(outcome == 2 * label + prediction).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, their averages and accuracy for each ``confusion_cells`` row.

    Division by zero yields 0.
    """

    def safe_divide_sql(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0)"

    def build_class_metrics(tp: str, fp: str, fn: str) -> list[str]:
        return [
            safe_divide_sql(tp, f"{tp} + {fp}"),
            safe_divide_sql(tp, f"{tp} + {fn}"),
            safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    neg_support = "(true_negatives + false_positives)"
    pos_support = "(true_positives + false_negatives)"
    total = f"{neg_support} + {pos_support}"
    neg_metrics = build_class_metrics(
        "true_negatives", "false_negatives", "false_positives"
    )
    pos_metrics = build_class_metrics(
        "true_positives", "false_positives", "false_negatives"
    )
    report = {
        "0": [*neg_metrics, neg_support],
        "1": [*pos_metrics, pos_support],
        "accuracy": [
            *[safe_divide_sql("true_negatives + true_positives", total)] * 3,
            total,
        ],
        "macro avg": [
            *[f"({a} + {b}) / 2" for a, b in zip(neg_metrics, pos_metrics)],
            total,
        ],
        "weighted avg": [
            *[
                safe_divide_sql(f"{a} * {neg_support} + {b} * {pos_support}", total)
                for a, b in zip(neg_metrics, pos_metrics)
            ],
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in report.items()
    )
    return confusion_df.selectExpr(
        "*",
        f"stack({len(report)}, {stack_args}) AS (report_row, {', '.join(REPORT_METRICS)})",
    )
