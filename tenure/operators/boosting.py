"""Gradient-boosted trees for a whole grid of settings and folds, grown together.

Boosting one model after another costs a job per tree level and model, which on
a table of contributors is nearly all waiting. Here features are binned once and
all models of a search, for each fold and setting, grow at the same time.

* Rows whose features fall into the same bins are one cell, with its number of rows
  by label and fold: no tree can tell them apart. So the work grows with the
  distinct cells, which a few binned features bound, not with the rows.
* Cells are packed into blocks of arrays, beside their scores for each model. For
  each level of the next trees, each task sums gradients by model, node and bin,
  the sums are merged by key, and only the best split of each open node returns.
  A search of any grid takes as many jobs as one model of its largest size.
* A table of one block needs no merging. Its models are dealt to the tasks, which
  grow them to the end, with the same code and the same trees.

Trees follow the second-order rule: a leaf's value is -G / (H + 1) for the sums of
gradients and curvatures of the log loss, splits maximise the gain in
G * G / (H + 1), and both sides of a split need a curvature of at least 1. Split
points are the distinct values of a feature, or its quantiles if there are more
than :data:`BINS`. They come from all rows; labels and selected features of
held-out rows stay unseen.

Scores are kept from tree to tree and written to the checkpoint folder now and
then, so a lost executor repeats a few trees. Blocks and their sums are imperative
array code, which is why they are an RDD.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.trees import Ensemble, Tree, prefix_log_odds
from tenure.session import kept, ship_package

BINS = 64
#: Cells of a block.
BLOCK_ROWS = 10_000
#: Trees between two writes of the scores to the checkpoint folder.
CHECKPOINT_TREES = 40
#: Open nodes whose sums travel as one record.
CHUNK = 1024


@dataclass(frozen=True)
class Setting:
    """One model of a search: tree depth, learning rate, features it may use, and the fold it does not see."""

    depth: int
    rate: float
    features: tuple[int, ...]
    held_out: int | None = None
    scale_pos: float = 1.0


@dataclass
class Grown:
    """Trees of all models as binary heaps: node i has children 2i + 1 and 2i + 2; ``cut`` is -1 at leaves."""

    cut: np.ndarray  # model, node: place of the split among all bins
    value: np.ndarray
    cover: np.ndarray


class Bins:
    """Split points of all features, laid out one after the other."""

    def __init__(self, cuts: list[list[float]]):
        self.cuts = [np.array(c, float) for c in cuts]
        sizes = [len(c) + 1 for c in cuts]
        self.start = np.cumsum([0, *sizes[:-1]])
        self.feature = np.repeat(np.arange(len(cuts)), sizes)
        self.total = len(self.feature)
        self.last = np.zeros(self.total, bool)
        self.last[self.start + np.array(sizes, int) - 1] = True

    def places(self, x: np.ndarray) -> np.ndarray:
        """For each row and feature, the place of its bin among all bins."""
        return np.stack([self.start[f] + np.searchsorted(c, x[:, f]) for f, c in enumerate(self.cuts)], 1).astype(np.int32)

    def threshold(self, place: int) -> float:
        f = self.feature[place]
        return float(self.cuts[f][place - self.start[f]])

    def only(self, features: list[int]) -> tuple[Bins, np.ndarray]:
        """The split points of some features, and the places of their bins among all of these."""
        return Bins([self.cuts[f] for f in features]), np.flatnonzero(np.isin(self.feature, features))


def _dealt(blocks: RDD, groups: list[list[int]]) -> RDD:
    """The only block beside each group of models, every group in a task of its own.

    They are dealt by key: repartition() moves several records at a time, which leaves most tasks without any.
    """
    return blocks.flatMap(lambda b: [(i, (b, g)) for i, g in enumerate(groups)]).partitionBy(len(groups), int).values()


def find_bins(df: DataFrame, features: str, bins: int = BINS) -> Bins:
    values = df.select(F.posexplode(vector_to_array(features)).alias("i", "x"))
    steps = [i / bins for i in range(bins + 1)]
    shapes = values.groupBy("i").agg(F.percentile_approx("x", steps, 100 * bins).alias("q"), F.count_distinct("x").alias("n"))
    points = {r["i"]: (r["n"], r["q"]) for r in shapes.collect()}  # one row per feature
    few = [i for i, (n, _) in points.items() if n <= bins]
    for r in values.where(F.col("i").isin(few)).groupBy("i").agg(F.collect_set("x").alias("x")).collect():
        points[r["i"]] = (0, r["x"])
    # a value goes left if it is at most the split point, so the largest is none
    return Bins([sorted(set(points[i][1]))[:-1] for i in sorted(points)])


def _nodes(places: np.ndarray, tree: Grown, bins: Bins, levels: int, node: np.ndarray | None = None) -> np.ndarray:
    """Nodes that cells reach in each model's tree, some levels below ``node`` or the root; they stay at leaves."""
    if node is None:
        node = np.zeros((len(places), len(tree.cut)), np.int64)
    first = np.arange(len(tree.cut)) * tree.cut.shape[1]
    row = (np.arange(len(places)) * places.shape[1])[:, None]
    for _ in range(levels):
        cut = tree.cut.ravel()[first + node]
        right = places.ravel()[row + bins.feature[cut]] > cut
        node = np.where(cut >= 0, 2 * node + 1 + right, node)
    return node


def _held_out(hits: np.ndarray, settings: list[Setting], folds: list[int]) -> np.ndarray:
    """Rows by cell, label and model that the model does not see."""
    at = np.array([0 if s.held_out is None else 1 + folds.index(s.held_out) for s in settings])
    return np.where(at > 0, hits[:, :, at], 0)


def _slopes(block: tuple, settings: list[Setting], folds: list[int]) -> tuple:
    """Weight, gradient and curvature of each cell for each model."""
    _, hits, score = block
    seen = hits[:, :, :1] - _held_out(hits, settings, folds)
    other, true = seen[:, 0], seen[:, 1] * np.array([s.scale_pos for s in settings])
    p = 1 / (1 + np.exp(-score.astype(float)))
    return other + true, other * p - true * (1 - p), (other + true) * p * (1 - p)


def _sums(places: np.ndarray, slopes: tuple, slot: np.ndarray, nodes: int, bins: Bins) -> Iterator[tuple]:
    """Weight, gradient and curvature of each of the open ``nodes`` by bin, for one block of cells."""
    order = np.flatnonzero((slot >= 0) & (slopes[0] > 0))
    if nodes > CHUNK:
        order = order[np.argsort(slot.ravel()[order], kind="stable")]
    slot, row, parts = slot.ravel()[order], order // slot.shape[1], [x.ravel()[order] for x in slopes]
    edges = np.searchsorted(slot, np.arange(0, nodes + CHUNK, CHUNK)) if nodes > CHUNK else [0, len(slot)]
    for chunk, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a < b:
            size = min(CHUNK, nodes - chunk * CHUNK)
            sums = np.empty((len(parts), size, bins.total))
            for f, (start, cuts) in enumerate(zip(bins.start, bins.cuts)):
                width = len(cuts) + 1
                at = (slot[a:b] - chunk * CHUNK) * width + (places[:, f] - start)[row[a:b]]
                for x, out in zip(parts, sums):
                    out[:, start : start + width] = np.bincount(at, x[a:b], size * width).reshape(size, width)
            yield chunk, sums


def _best_splits(sums: np.ndarray, allowed: np.ndarray, bins: Bins) -> np.ndarray:
    """Per node: sums of the whole, the best split's place (-1: none) and the sums of its left side."""
    whole = sums[:, :, : np.flatnonzero(bins.last)[0] + 1].sum(axis=2)
    running = np.cumsum(sums, axis=2)
    before = np.where(bins.start > 0, running[:, :, bins.start - 1], 0.0)
    left = running - before[:, :, bins.feature]
    right = whole[:, :, None] - left
    gain = sum(g * g / (h + 1) for _, g, h in (left, right)) - (whole[1] ** 2 / (whole[2] + 1))[:, None]
    gain[(left[2] < 1) | (right[2] < 1) | bins.last | ~allowed] = 0
    place = np.argmax(np.round(gain, 9), axis=1)
    nodes = np.arange(len(place))
    found = gain[nodes, place] > 1e-9
    return np.column_stack([whole.T, np.where(found, place, -1), left[:, nodes, place].T])


def _binned(bins: Bins):
    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.asarray(batch.column("x").flatten(), float).reshape(batch.num_rows, -1)
                places = pa.array([row.tobytes() for row in bins.places(x)], pa.binary())
                yield pa.RecordBatch.from_arrays([places, batch.column("label"), batch.column("fold")], ["cell", "label", "fold"])

    return binned


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            arrays = b"".join(batch.column("cell").to_pylist()), np.asarray(batch.column("hits").flatten(), np.int64).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([a], pa.binary()) for a in arrays], ["cells", "hits"])


def _grow(settings: list[Setting], bins: Bins, sums: Callable) -> tuple[Grown, int]:
    """The next tree of every model and its levels. ``sums`` gives the best splits of the open nodes."""
    n, depth = len(settings), np.array([s.depth for s in settings])
    allowed = np.zeros((n, len(bins.cuts)), bool)
    for m, s in enumerate(settings):
        allowed[m, list(s.features)] = True
    allowed = allowed[:, bins.feature]
    heap = 2 ** (depth.max() + 1) - 1
    tree = Grown(np.full((n, heap), -1, np.int32), np.zeros((n, heap), np.float32), np.zeros((n, heap), np.float32))
    model, node, level = np.arange(n), np.zeros(n, np.int64), 0
    while len(model):
        slots = np.full((n, heap), -1, np.int32)
        slots[model, node] = np.arange(len(model))
        found = np.zeros((len(model), 7))
        found[:, 3] = -1
        for chunk, lines in sums(tree, slots, allowed[model], level):
            found[chunk * CHUNK : chunk * CHUNK + len(lines)] = lines
        if level == 0:
            tree.value[:, 0], tree.cover[:, 0] = -found[:, 1] / (found[:, 2] + 1), found[:, 0]
        split = found[:, 3] >= 0
        model, node, found = model[split], node[split], found[split]
        tree.cut[model, node] = found[:, 3]
        for side, part in ((1, found[:, 4:]), (2, found[:, :3] - found[:, 4:])):
            tree.value[model, 2 * node + side] = -part[:, 1] / (part[:, 2] + 1)
            tree.cover[model, 2 * node + side] = part[:, 0]
        level += 1
        model, node = np.concatenate([model, model]), np.concatenate([2 * node + 1, 2 * node + 2])
        curvature = np.concatenate([found[:, 6], found[:, 2] - found[:, 6]])
        deeper = (depth[model] > level) & (curvature > 2 - 1e-6)  # both sides of a split need 1
        model, node = model[deeper], node[deeper]
    return tree, level


def _split_chunk(item: tuple, allowed: np.ndarray, bins: Bins) -> tuple:
    chunk, sums = item
    return chunk, _best_splits(sums, allowed[chunk * CHUNK : (chunk + 1) * CHUNK], bins)


def _scored(
    block: tuple, settings: list[Setting], tree: Grown, bins: Bins, levels: int, node: np.ndarray | None = None
) -> tuple:
    """A block with the tree's part added to the scores. Its leaves are at most some levels below ``node`` or the root."""
    places, hits, score = block
    part = tree.value[np.arange(len(settings)), _nodes(places, tree, bins, levels, node)]
    return places, hits, score + np.array([s.rate for s in settings], np.float32) * part


def _counts(block: tuple, settings: list[Setting], folds: list[int]) -> np.ndarray:
    """True positives, false positives and false negatives of each model on the fold that it does not see."""
    _, hits, score = block
    (other, true), said = _held_out(hits, settings, folds).transpose(1, 0, 2), score > 0
    return np.stack([(true * said).sum(0), (other * said).sum(0), (true * ~said).sum(0)])


def _groups(settings: list[Setting], n: int) -> list[list[int]]:
    """At most ``n`` groups of models that use about the same features, the deepest first."""
    order = sorted(range(len(settings)), key=lambda m: (-settings[m].depth, -len(settings[m].features), settings[m].features))
    return [group.tolist() for group in np.array_split(order, min(n, len(order)))]


def _grow_alone(block: tuple, settings: list[Setting], trees: list[int], bins: Bins, folds: list[int]) -> tuple[list, dict]:
    """All trees of models that see the whole table as one block, and their hits by number of trees.

    Only features that one of the models may use are summed, and the first one, which gives the sums of whole nodes.
    """
    used = sorted({0}.union(*(s.features for s in settings)))
    bins, place = bins.only(used)
    settings = [replace(s, features=tuple(used.index(f) for f in s.features)) for s in settings]
    places = np.searchsorted(place, block[0][:, used])
    block = places, block[1], np.zeros((len(places), len(settings)), np.float32)
    grown, counts = [], {}
    for number in range(1, max(trees) + 1):
        slopes, node = _slopes(block, settings, folds), None

        def splits(tree, slots, allowed, level) -> list:
            nonlocal node
            node = _nodes(places, tree, bins, min(level, 1), node)
            found = _sums(places, slopes, slots[np.arange(len(settings)), node], len(allowed), bins)
            return [_split_chunk(x, allowed, bins) for x in found]

        tree, _ = _grow(settings, bins, splits)
        block = _scored(block, settings, tree, bins, 1, node)
        cut = np.where(tree.cut >= 0, place[tree.cut], -1)
        grown.append([Grown(cut[[i]], tree.value[[i]], tree.cover[[i]]) for i, s in enumerate(settings) if s.held_out is None])
        if number in trees:
            counts[number] = _counts(block, settings, folds)
    return grown, counts


@dataclass
class Search:
    """What a search returns: held-out counts by number of trees, and the trees of models that see all folds."""

    counts: dict[int, np.ndarray] = field(default_factory=dict)
    trees: dict[int, list[tuple[Grown, int]]] = field(default_factory=dict)


def count_cells(
    df: DataFrame, bins: Bins, folds: list[int], features: str = "features", label: str = "label", fold: str = "fold"
) -> DataFrame:
    """Rows of each cell by label, in all and in each of the ``folds``."""
    ship_package(df.sparkSession)
    rows = df.select(vector_to_array(features).alias("x"), F.col(label).cast("int").alias("label"), F.col(fold).cast("int").alias("fold"))
    rows = rows.mapInArrow(_binned(bins), "cell binary, label int, fold int")
    hits = [F.count_if(side & part) for side in (F.col("label") != 1, F.col("label") == 1)
            for part in (F.lit(True), *[F.col("fold") == f for f in folds])]
    return kept(rows.groupBy("cell").agg(F.array(*hits).alias("hits")))


def boost(
    df: DataFrame, settings: list[Setting], trees: list[int], bins: Bins, features: str = "features",
    label: str = "label", fold: str = "fold", cells: DataFrame | None = None,
) -> Search:
    """Grow the models of all settings to the largest number of ``trees``, and count their hits at each.

    ``cells`` are those of :func:`count_cells` for all folds that some model does not see, if they are known already.
    """
    spark = df.sparkSession
    ship_package(spark)
    width, out = len(bins.cuts), Search()
    folds = sorted({s.held_out for s in settings} - {None})

    def unpack(row) -> tuple:
        hits = np.frombuffer(row["hits"], np.int64).reshape(-1, 2, 1 + len(folds))
        return np.frombuffer(row["cells"], np.int32).reshape(-1, width), hits

    if cells is None:
        cells = count_cells(df, bins, folds, features, label, fold)
    packed = cells.repartition(-(-cells.count() // BLOCK_ROWS) or 1)
    blocks = packed.mapInArrow(_pack, "cells binary, hits binary").rdd.map(unpack).persist()
    if blocks.count() == 1:
        groups = _groups(settings, 4 * spark.sparkContext.defaultParallelism)

        def finish(item: tuple) -> tuple:
            block, group = item
            return group, *_grow_alone(block, [settings[m] for m in group], trees, bins, folds)

        out.counts = {number: np.zeros((3, len(settings)), np.int64) for number in trees}
        for group, grown, counts in _dealt(blocks, groups).map(finish).collect():  # bounded by the settings and their trees
            for number, c in counts.items():
                out.counts[number][:, group] = c
            for i, m in enumerate(m for m in group if settings[m].held_out is None):
                out.trees[m] = [(each[i], 0) for each in grown]
        blocks.unpersist()
        return out

    parts = spark.sparkContext.defaultParallelism
    state = blocks.map(lambda b: (*b, np.zeros((len(b[0]), len(settings)), np.float32))).persist()
    earlier = [blocks]
    for number in range(1, max(trees) + 1):

        def merged(tree, slots, allowed, level, state=state) -> list:
            def summed(block: tuple) -> Iterator[tuple]:
                slot = slots[np.arange(len(settings)), _nodes(block[0], tree, bins, level)]
                return _sums(block[0], _slopes(block, settings, folds), slot, len(allowed), bins)

            sums = state.flatMap(summed).reduceByKey(np.add, parts)
            return sums.map(lambda x: _split_chunk(x, allowed, bins)).collect()  # one line per open node

        tree, levels = _grow(settings, bins, merged)
        earlier.append(state)
        state = state.map(lambda b, t=tree, at=levels: _scored(b, settings, t, bins, at)).persist()
        if number % CHECKPOINT_TREES == 0:
            state.checkpoint()
        for m, s in enumerate(settings):
            if s.held_out is None:
                out.trees.setdefault(m, []).append((tree, m))
        if number in trees:
            out.counts[number] = state.map(lambda b: _counts(b, settings, folds)).treeReduce(np.add)
        while len(earlier) > 2:
            earlier.pop(0).unpersist()
    for scored in [*earlier, state]:
        scored.unpersist()
    return out


class BoostedTreesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted boosted trees; adds the ``probability`` vector of labels 0 and 1."""

    trees = Param(Params._dummy(), "trees", "nodes of all trees as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, featuresCol="features", trees="[]"):
        super().__init__()
        self._setDefault(trees="[]")
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, grown: list[tuple[Grown, int]], rate: float, features: list[int], bins: Bins, column: str = "features"):
        """The model at one place of each of the grown trees, for vectors that hold only ``features``."""
        position = {f: i for i, f in enumerate(features)}
        out = []
        for tree, m in grown:
            reached, nodes = [0], []
            while len(nodes) < len(reached):
                i = reached[len(nodes)]
                place = int(tree.cut[m, i])
                line = [float(tree.value[m, i]) * rate, float(tree.cover[m, i])]
                if place >= 0:
                    line += [position[int(bins.feature[place])], bins.threshold(place), len(reached)]
                    reached += [2 * i + 1, 2 * i + 2]
                nodes.append(line)
            out.append(nodes)
        return cls(featuresCol=column, trees=json.dumps(out))

    def ensemble(self) -> Ensemble:
        trees = []
        for nodes in json.loads(self.getOrDefault("trees")):
            inner = [len(x) > 2 for x in nodes]
            trees.append(Tree(
                left=np.array([x[4] if i else -1 for x, i in zip(nodes, inner)]),
                right=np.array([x[4] + 1 if i else -1 for x, i in zip(nodes, inner)]),
                feature=np.array([x[2] if i else -1 for x, i in zip(nodes, inner)]),
                threshold=np.array([x[3] if i else 0.0 for x, i in zip(nodes, inner)]),
                categories=[None] * len(nodes), value=np.array([x[0] for x in nodes]), cover=np.array([x[1] for x in nodes]),
            ))
        return Ensemble(trees, np.ones(len(trees)), 1.0)

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        sent = df.sparkSession.sparkContext.broadcast(self.ensemble())  # bounded by tree count and depth

        @F.pandas_udf("double")
        def chance(x: pd.Series) -> pd.Series:
            model = sent.value
            rows = np.stack(x.to_list()).astype(float) if len(x) else np.zeros((0, 1))
            return pd.Series(1 / (1 + np.exp(-prefix_log_odds(model, rows, [len(model.trees)])[:, 0])))

        p = chance(vector_to_array(self.getFeaturesCol()))
        return df.withColumn("__chance", p).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("__chance"), F.col("__chance")))
        ).drop("__chance")


class BoostedTrees(Estimator, HasFeaturesCol, HasLabelCol):
    """One model of :func:`boost`, as a stage of a pipeline."""

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", trees=100, depth=6, rate=0.3):
        super().__init__()
        self.trees, self.depth, self.rate = trees, depth, rate
        self._set(featuresCol=featuresCol, labelCol=labelCol)

    def _fit(self, df: DataFrame) -> BoostedTreesModel:
        column = self.getFeaturesCol()
        bins = find_bins(df, column)
        every = tuple(range(len(bins.cuts)))
        found = boost(df.withColumn("fold", F.lit(0)), [Setting(self.depth, self.rate, every)], [self.trees], bins, column, self.getLabelCol())
        return BoostedTreesModel.of(found.trees[0], self.rate, list(every), bins, column)
