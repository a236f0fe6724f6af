"""Classification metrics as grouped aggregates over scored rows.

Scored rows carry ``label`` (0/1), ``prediction`` (0/1, NULL when unscored) and
usually ``p_up``.  Every metric is one aggregate per group of ``by`` columns, so
it runs as a partial aggregate on every partition and a small final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The decision thresholds of the sweep: 0.40, 0.42, ..., 0.60 as exact hundredths.
SWEEP_THRESHOLDS = tuple(round(0.40 + 0.02 * i, 2) for i in range(11))


def _correct() -> Column:
    return F.col("prediction") == F.col("label")


def accuracy_summary(scored: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """``n_scored``, ``n_correct``, ``accuracy`` (NULL if nothing scored) and ``n_unscored``."""
    scored_row = F.col("prediction").isNotNull()
    return (
        scored.groupBy(*by)
        .agg(
            F.count_if(scored_row).alias("n_scored"),
            F.count_if(scored_row & _correct()).alias("n_correct"),
            F.count_if(~scored_row).alias("n_unscored"),
        )
        .withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n_scored")).cast("double"))
        .select(*by, "n_scored", "n_correct", "accuracy", "n_unscored")
    )


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of correct predictions among scored rows."""
    agg = F.avg(_correct().cast("int")).alias("accuracy")
    rows = scored.where(F.col("prediction").isNotNull())
    return rows.groupBy(*by).agg(agg) if by else rows.agg(agg)


def confusion_counts(scored: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """One row per group with the four cells ``tn, fp, fn, tp`` (scored rows only)."""
    y, p = F.col("label"), F.col("prediction")
    return scored.where(p.isNotNull()).groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Counts per real label and prediction; always all four cells per group, zeros included."""
    cells = F.array(
        *[
            F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(name).alias("n"))
            for y, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return confusion_counts(scored, by).select(*by, F.inline(cells))


def classification_report(scored: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted averages.

    Classes are the values 0 and 1 that occur as label or prediction in the group;
    a zero denominator gives 0.  Rows are named ``'0'``, ``'1'``, ``'accuracy'``,
    ``'macro avg'`` and ``'weighted avg'``; the averages and the accuracy row have
    the group's row count as support.
    """
    counts = confusion_counts(scored, by)

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def per_class(tp: str, fp: str, fn: str, tn: str, name: str) -> Column:
        t, f_p, f_n = F.col(tp), F.col(fp), F.col(fn)
        precision = ratio(t, t + f_p)
        recall = ratio(t, t + f_n)
        f1 = ratio(2 * precision * recall, precision + recall)
        support = t + f_n
        present = (support + t + f_p) > 0
        return F.struct(
            F.lit(name).alias("row"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1"),
            support.cast("long").alias("support"),
            present.alias("present"),
        )

    staged = counts.select(
        *by,
        per_class("tn", "fn", "fp", "tp", "0").alias("c0"),
        per_class("tp", "fp", "fn", "tn", "1").alias("c1"),
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("total"),
        (F.col("tn") + F.col("tp")).alias("correct"),
    )
    c0, c1, total = F.col("c0"), F.col("c1"), F.col("total")
    n_classes = c0["present"].cast("int") + c1["present"].cast("int")

    def macro(field: str) -> Column:
        s = F.when(c0["present"], c0[field]).otherwise(0.0) + F.when(c1["present"], c1[field]).otherwise(0.0)
        return ratio(s, n_classes)

    def weighted(field: str) -> Column:
        return ratio(c0[field] * c0["support"] + c1[field] * c1["support"], total)

    acc = ratio(F.col("correct"), total)

    def summary(name: str, p: Column, r: Column, f: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            total.cast("long").alias("support"),
            F.lit(True).alias("present"),
        )

    rows = F.array(
        c0,
        c1,
        summary("accuracy", acc, acc, acc),
        summary("macro avg", macro("precision"), macro("recall"), macro("f1")),
        summary("weighted avg", weighted("precision"), weighted("recall"), weighted("f1")),
    )
    return (
        staged.select(*by, F.inline(rows))
        .where(F.col("present"))
        .select(*by, "row", "precision", "recall", "f1", "support")
    )


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Accuracy at each decision threshold (``p_up >= t`` predicts 1), one pass over the rows.

    Every threshold is a conditional count in the same aggregate, so rows are
    read once and never multiplied; the per-threshold rows are produced after
    the aggregate.
    """
    p, y = F.col("p_up"), F.col("label")
    rows = scored.where(p.isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if((p >= F.lit(float(t))).cast("int") == y).alias(f"_c{i}"))
    counts = rows.groupBy(*by).agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_c{i}").alias("_c"))
            for i, t in enumerate(thresholds)
        ]
    )
    return counts.select(*by, "n", F.inline(cells)).select(
        *by, "threshold", "n", (F.col("_c") / F.col("n")).alias("accuracy")
    )


def hit_rate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: ``n`` scored rows, ``n_correct``, ``accuracy``, ``up_share`` and ``predicted_up_share``."""
    rows = scored.where(F.col("prediction").isNotNull())
    return (
        rows.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(_correct()).alias("n_correct"),
            F.avg(F.col("label").cast("double")).alias("up_share"),
            F.avg(F.col("prediction").cast("double")).alias("predicted_up_share"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))
    )
