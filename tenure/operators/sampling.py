"""Exact stratified splits, class-balanced folds and class weights.

Membership is a pseudo-random function of (seed, key): rows are ordered within
their class by ``md5("<seed>:<key>")`` and cut at exact per-class quotas. The
order does not depend on row order or partitioning. Ranking inside a class is
spread over slices of the hash (its first three hex digits), so a class with
most of the rows is not sorted by a single task.

Quotas: a holdout of ``ceil(0.2 n)`` rows, of which ``ceil(holdout / 2)`` are
test rows. Each class gets ``floor(size * class_count / n)`` retained rows and
the remaining rows go to classes by largest fractional part, ties to the
larger label. Validation is allocated from the holdout's classes the same way.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.operators.ranking import rank_in_slices


def _hash(key: str, salt: str) -> Column:
    return F.md5(F.concat(F.lit(salt + ":"), F.col(key).cast("string")))


def rank_by_hash(df: DataFrame, key: str, label: str, salt: str, rank_col: str = "__r") -> DataFrame:
    """Position of each row within its class in hash order (1-based)."""
    h = _hash(key, salt)
    return rank_in_slices(
        df.withColumn("__h", h),
        [label],
        F.substring(F.col("__h"), 1, 3),
        [F.col("__h").asc(), F.col(key).asc()],
        rank_col=rank_col,
    ).drop("__h")


def allocate(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Split ``total`` rows over classes proportionally to ``counts`` (largest remainder)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: Fraction(total * k, n) for c, k in counts.items()}
    base = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - base[c]), -c))
    for c in order[:left]:
        base[c] += 1
    return base


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class; one small row per class reaches the driver."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def split_quotas(counts: dict[int, int], holdout: float = 0.2) -> dict[str, dict[int, int]]:
    n = sum(counts.values())
    h = math.ceil(holdout * n - 1e-9)
    train = allocate(n - h, counts)
    held = {c: counts[c] - train[c] for c in counts}
    t = math.ceil(h / 2)
    val = allocate(h - t, held)
    test = {c: held[c] - val[c] for c in counts}
    return {"train": train, "validation": val, "test": test}


def stratified_split(
    df: DataFrame, key: str = "user_id", label: str = "label", seed: int = 42, holdout: float = 0.2
) -> DataFrame:
    """Add ``split`` in {train, validation, test} with exact per-class quotas."""
    quotas = split_quotas(class_counts(df, label), holdout)
    ranked = rank_by_hash(df, key, label, f"split:{seed}")
    train_upto = F.lit(0)
    val_upto = F.lit(0)
    for c in quotas["train"]:
        train_upto = F.when(F.col(label) == c, F.lit(quotas["train"][c])).otherwise(train_upto)
        val_upto = F.when(
            F.col(label) == c, F.lit(quotas["train"][c] + quotas["validation"][c])
        ).otherwise(val_upto)
    split = (
        F.when(F.col("__r") <= train_upto, F.lit("train"))
        .when(F.col("__r") <= val_upto, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("__r")


def stratified_folds(df: DataFrame, key: str = "user_id", label: str = "label", k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    ranked = rank_by_hash(df, key, label, f"fold:{seed}")
    return ranked.withColumn("fold", ((F.col("__r") - 1) % k).cast("int")).drop("__r")


def class_weight_table(df: DataFrame, label: str = "label") -> DataFrame:
    """Weights per class in both modes: ``balanced`` = n / (2 n_label); ``scale_pos``."""
    counts = class_counts(df, label)
    if set(counts) != {0, 1} or min(counts.values()) == 0:
        raise ValueError(f"both classes are needed to weight training rows, got {counts}")
    n = sum(counts.values())
    rows = [
        ("balanced", 0, counts[0], n / (2 * counts[0])),
        ("balanced", 1, counts[1], n / (2 * counts[1])),
        ("scale_pos", 0, counts[0], 1.0),
        ("scale_pos", 1, counts[1], counts[0] / counts[1]),
    ]
    return df.sparkSession.createDataFrame(rows, "mode string, label int, rows bigint, weight double")


def weight_column(df: DataFrame, label: str, mode: str, out: str = "weight") -> tuple[DataFrame, float]:
    """Add per-row training weights; returns the table and the weight sum."""
    counts = class_counts(df, label)
    if set(counts) != {0, 1} or min(counts.values()) == 0:
        raise ValueError(f"both classes are needed to weight training rows, got {counts}")
    n = sum(counts.values())
    if mode == "balanced":
        w0, w1 = n / (2 * counts[0]), n / (2 * counts[1])
    elif mode == "scale_pos":
        w0, w1 = 1.0, counts[0] / counts[1]
    else:
        raise ValueError(mode)
    weighted = df.withColumn(out, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)))
    return weighted, w0 * counts[0] + w1 * counts[1]
