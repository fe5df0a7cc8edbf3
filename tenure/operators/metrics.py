"""Binary classification metrics from a table of labels and predictions.

Everything is one aggregation over the scored rows (counts of the four
confusion cells) followed by arithmetic on that single row; a ratio whose
denominator is zero is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def cells(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with tn, fp, fn, tp and rows."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def with_scores(c: DataFrame) -> DataFrame:
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    prec1, rec1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.select(
        "*",
        _ratio(tp + tn, F.col("rows")).alias("accuracy"),
        prec1.alias("precision"),
        rec1.alias("recall"),
        _f1(prec1, rec1).alias("f1"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (label, prediction, count), empty cells included."""
    c = cells(scored, label, prediction)
    return c.select(F.inline(F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("count")),
    )))


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, accuracy, and precision, recall and F1 of class 1."""
    return with_scores(cells(scored, label, prediction)).select("rows", "accuracy", "precision", "recall", "f1")


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    tn, fp, fn, tp, n = (F.col(x) for x in ("tn", "fp", "fn", "tp", "rows"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, fn + tp
    acc = _ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, n)

    return cells(scored, label, prediction).select(F.inline(F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )))


def by_threshold(scored: DataFrame, steps: int = 100, label: str = "label", probability: str = "probability") -> DataFrame:
    """Confusion counts and scores when class 1 is predicted above i / ``steps``, for i from 0 to ``steps``.

    Rows are counted once, by how many thresholds they exceed; running totals
    over these few counts give every line.
    """
    p, near = F.col(probability), F.ceil(F.col(probability) * steps)
    # the product may be rounded across a threshold
    exceeded = near + F.when(near / F.lit(float(steps)) < p, 1).when((near - 1) / F.lit(float(steps)) >= p, -1).otherwise(0)
    counts = scored.groupBy(F.greatest(exceeded, F.lit(0)).alias("i")).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives")
    )
    lines = scored.sparkSession.range(steps + 2).toDF("i").join(counts, "i", "left").na.fill(0)
    above = Window.orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, -1)  # steps + 2 rows
    everything = Window.partitionBy()
    tp, fp = (F.coalesce(F.sum(c).over(above), F.lit(0)) for c in ("positives", "negatives"))
    out = lines.select("i", tp.alias("tp"), fp.alias("fp"), (F.sum("negatives").over(everything) - fp).alias("tn"),
                       (F.sum("positives").over(everything) - tp).alias("fn")).where(F.col("i") <= steps)
    out = with_scores(out.withColumn("rows", F.expr("tp + fp + tn + fn")))
    return out.select(
        (F.col("i") / F.lit(float(steps))).alias("threshold"), "tp", "fp", "tn", "fn", "precision", "recall", "f1",
        _ratio(F.col("tn"), F.col("tn") + F.col("fp")).alias("recall_0"),
    )
