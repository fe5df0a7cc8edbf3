"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all document rates that meet
the targets, entropy balancing takes those that stay closest (in relative
entropy, counted over words) to the documents' prior rates. They have the form
``prior * exp(tilt of the source)``, at most :data:`MAX_REPEATS`, and the tilts
solve a convex problem: each Newton step is one distributed aggregation that
gives, per source, the words taken and their derivative.

Rates become whole copies from the largest documents to the smallest; what
rounding adds or leaves is passed on to the next smaller size, so a source
misses its target only by what its smallest documents cannot make up: a few per
cent with ten documents, less than 0.5% with fifty. Documents with the same
source, size and prior share their copies, and a hash of the document decides
who gets the odd one. No step gathers a source's documents: they are summed up
by size first and ranked in slices of the hash.

Defined cases: a null or empty text has size 0 and is never taken; a null
source is a source of its own, the last; ids and texts decide, not row order,
so reruns agree; repeated rows are separate documents when counted and, in
:func:`mix`, all get the most copies that one of them has; a table without
words gives targets of 0. Sources are taken to be few: one row each reaches the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.tables import read, stored, whole
from tenure.operators.ranking import rank_in_slices
from tenure.session import ship_package

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
NEWTON_STEPS = 50


def targets(sizes: Sequence[int], weights: Sequence[float], limit: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``limit`` times its size."""
    out, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > limit * sizes[i]]
        for i in full or open_:
            out[i] = float(limit * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return out


def tilts(cells: DataFrame, wanted: Sequence[float], limit: float = MAX_REPEATS) -> list[float]:
    """Tilt of each source, by Newton's method on the dual problem."""
    now = [0.0] * len(wanted)
    for _ in range(NEWTON_STEPS):
        tilt = F.element_at(F.lit(np.array(now)), F.col("place") + 1)
        free = F.col("prior") * F.exp(tilt)
        words = F.col("docs") * F.col("size")
        rows = cells.groupBy("place").agg(
            F.sum(words * F.least(free, F.lit(float(limit)))).alias("taken"),
            F.sum(F.when(free < limit, words * free).otherwise(0.0)).alias("slope"),
        ).collect()
        moved = False
        for place, taken, slope in rows:
            if slope > 0 and abs(wanted[place] - taken) > 1e-9 * wanted[place] + 1e-6:
                step = (wanted[place] - taken) / slope
                now[place] += math.log1p(step) if step > 0 else max(step, -2.0)
                moved = True
        if not moved:
            break
    return now


def _round(wanted: Sequence[float], now: Sequence[float], limit: int):
    def source(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["size", "prior"], ascending=False)
        rate = np.minimum(cells["prior"] * math.exp(now[key[0]]), limit)
        owed, copies = 0.0, []
        for size, docs, share in zip(cells["size"], cells["docs"], rate * cells["docs"]):
            owed += share * size
            n = min(max(round(owed / size), 0), limit * docs) if size else 0
            owed -= n * size
            copies.append(n)
        each = np.array(copies, np.int64) // cells["docs"]
        return cells.assign(each=each, odd=np.array(copies, np.int64) - each * cells["docs"])[
            ["place", "size", "prior", "each", "odd"]
        ]

    return source


def plan_mix(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[float] = WEIGHTS, limit: int = MAX_REPEATS, prior: str | None = None,
) -> DataFrame:
    """Copies of each document in the mix.

    ``weights`` repeat over the sources in code point order. ``prior`` names a
    column of positive document rates to stay close to (default: all alike).
    Returns ``id``, ``text_hash``, ``size``, ``source_size``, ``target`` (both
    of the source) and ``copies``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = stored(
        docs.select(
            F.col(id).alias("id"), F.xxhash64(whole(text)).alias("text_hash"), F.col(source).alias("source"),
            F.regexp_count(whole(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
            (F.col(prior).cast("double") if prior else F.lit(1.0)).alias("prior"),
        ),
        "sizes",
    )
    found = sorted(
        (tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or "")
    )
    sizes = [size for _, size in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], limit)
    sources = spark.createDataFrame(
        [(name, i, size, wanted[i]) for i, (name, size) in enumerate(found)],
        "name string, place int, source_size long, target double",
    )
    placed = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    cells = stored(placed.groupBy("place", "size", "prior").agg(F.count(F.lit(1)).alias("docs")), "cells")
    rounded = stored(
        cells.groupBy("place").applyInPandas(
            _round(wanted, tilts(cells, wanted, limit), limit),
            "place int, size long, prior double, each long, odd long",
        ),
        "copies",
    )
    chance = F.xxhash64("text_hash", "id")
    ranked = rank_in_slices(
        placed.withColumn("chance", chance), ["place", "size", "prior"], F.shiftright("chance", 52),
        [F.col("chance"), F.col("id")],
    )
    return ranked.join(rounded, ["place", "size", "prior"]).select(
        "id", "text_hash", "size", "source_size", "target",
        (F.col("each") + (F.col("rank") <= F.col("odd")).cast("long")).alias("copies"),
    )


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: each document as many times as the plan says, with all its columns."""
    plan = plan_mix(docs, id, text, source, **options).where("copies > 0")
    plan = plan.groupBy("id", "text_hash").agg(F.max("copies").cast("int").alias("copies"))
    same = F.col(f"d.`{id}`").eqNullSafe(F.col("p.id")) & (F.xxhash64(whole(F.col(f"d.`{text}`"))) == F.col("p.text_hash"))
    taken = docs.alias("d").join(plan.alias("p"), same)
    return taken.select("d.*", F.explode(F.array_repeat(F.lit(True), F.col("p.copies"))).alias("__copy")).drop("__copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return plan_mix(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
