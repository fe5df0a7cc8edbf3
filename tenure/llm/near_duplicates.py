"""Near-duplicate documents by order MinHash and banded alignment.

Two texts are near duplicates when an alignment of their five-word shingles
matches at least 80% of them: matched / (all of both - matched). Matches keep
the order of both texts, so the measure follows edits, not mere vocabulary.

1. Equal texts are one node, the smallest id that has the text.
2. Each text gets :data:`SAMPLES` keys. For a key, a random order of the
   shingles (repeats are told apart by their occurrence number) picks the
   smallest :data:`LENGTH` ones, and the key hashes these in text order. Two
   texts at similarity 0.8 share a key with probability above 0.999.
3. The texts of a key are linked through representatives. First all meet the
   key's most typical text, the one that shares most keys with others. Texts
   that are still outside the key's largest group then meet a few members of that
   group and a few of each other, chosen anew for every key and step, and each
   step takes :data:`GROWTH` times as many.
4. When :data:`PATIENCE` comparisons bring less than one link, the last step takes all
   texts of keys that still hold several groups. Near duplicates share most shingles, so
   with the shingles of all texts in one order, the rare ones first, the first that two of
   them share has most of either text behind it. Only pairs with such a shingle are
   compared. Texts that merely have a long passage in common do not meet, however many
   they are, and no near duplicates are left out.
5. Connected components of the links are the groups.

Defined cases: null and empty texts equal each other, so they form one group.
Other texts without words match only their equals. Texts of fewer than five words match only texts with the
same words. Repeated rows give repeated result rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.llm.components import components
from tenure.llm.shingles import blocks, label_repeats, mix, shingle_hashes
from tenure.llm.tables import read, stored, whole
from tenure.session import ship_package

SIMILARITY = 0.8
SAMPLES = 24
LENGTH = 5
#: How many times more representatives a key has from one step to the next.
GROWTH = 4
#: Comparisons that must bring a link for another step with a few representatives.
PATIENCE = 1000
#: Marks of a text, in bits; with more of them, fewer pairs are compared in vain.
MARKS = 1024
#: Texts of a key or shingle that one task compares others with.
BLOCK_TEXTS = 1000

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def order_keys(shingles: np.ndarray) -> np.ndarray:
    """The :data:`SAMPLES` order MinHash keys of one text's shingles."""
    labelled = label_repeats(shingles)
    n = min(LENGTH, len(labelled))
    chosen = np.empty((SAMPLES, n), np.intp)
    step = 1 + 1_000_000 // len(labelled)  # orders at a time, so that a long text needs little memory
    for i in range(0, SAMPLES, step):
        ranks = labelled[None, :] * _FACTORS[i:i + step, None]
        chosen[i:i + step] = np.argpartition(ranks, n - 1, axis=1)[:, :n]
    chosen.sort(axis=1)
    key = _FACTORS.copy()
    for j in range(n):
        key = mix(key * np.uint64(31) + labelled[chosen[:, j]])
    return key.view(np.int64)


def marks(shingles: np.ndarray) -> np.ndarray:
    """:data:`MARKS` bits, of which each shingle sets one.

    Every bit that only one of two texts has stands for a shingle of it without
    a match, so too many such bits rule a pair out before its texts are read.
    """
    bits = np.zeros(MARKS, np.uint8)
    bits[(label_repeats(shingles) & np.uint64(MARKS - 1)).astype(np.intp)] = 1
    return np.packbits(bits).view(np.int64)


def _increasing(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    if (np.diff(places) > 0).all():
        return len(places)
    ends = np.empty(len(places), places.dtype)
    size = 0
    for p in places:
        at = int(np.searchsorted(ends[:size], p))
        ends[at] = p
        size = max(size, at + 1)
    return size


def alignment(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Similarity of two shingle sequences by their best alignment within a band.

    A match whose places differ by more than the number of unmatched shingles
    that ``similarity`` allows cannot be part of an accepted alignment, so only
    the band around the diagonal is searched. Returns 0 when the sequences
    cannot reach ``similarity``.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < similarity * max(len(a), len(b)) or not total:
        return 0.0
    _, at_a, at_b = np.intersect1d(label_repeats(a), label_repeats(b), assume_unique=True, return_indices=True)
    if len(at_a) < similarity * (total - len(at_a)):
        return 0.0
    near = np.abs(at_a - at_b) <= total * (1 - similarity) / (1 + similarity)
    matched = _increasing(at_b[near][np.argsort(at_a[near])])
    return matched / (total - matched)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            shingles, starts = shingle_hashes(part.column("text"))
            each = [shingles[i:j] for i, j in zip(starts[:-1], starts[1:])]
            keys = [order_keys(x) if len(x) else None for x in each]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("content"), pa.array(np.diff(starts)),
                 pa.array(keys, pa.list_(pa.int64())), pa.array([marks(x) for x in each], pa.list_(pa.int64()))],
                ["id", "content", "n", "keys", "marks"],
            )


def _compare(similarity: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text_b"):
                left, at_left = shingle_hashes(part.column("text_a"))
                right, at_right = shingle_hashes(part.column("text_b"))
                alike = [
                    alignment(left[at_left[i]:at_left[i + 1]], right[at_right[i]:at_right[i + 1]], similarity)
                    >= similarity
                    for i in range(part.num_rows)
                ]
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return links


def _shared(slots: DataFrame) -> DataFrame:
    """The slots whose key other texts have too, with the number of these texts."""
    sizes = slots.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return slots.join(sizes, "key")


def _possible(a: str, b: str, similarity: float) -> Column:
    """Whether the marks of ``a`` that ``b`` lacks leave enough shingles for a near duplicate."""
    lacking = " + ".join(f"bit_count({a}.marks[{i}] & ~{b}.marks[{i}])" for i in range(MARKS // 64))
    return F.expr(f"{lacking} <= {a}.n - {similarity / (1 + similarity)}D * ({a}.n + {b}.n) + 0.001D")


def _chosen(count: str, representatives: int, salt: int) -> Column:
    """About ``representatives`` of ``count`` texts of a key, all of them if there are no more."""
    part = F.pmod(F.xxhash64("key", "node", F.lit(salt)), F.lit(1 << 30)) / F.lit(1 << 30)
    return part * F.col(count) < representatives


def _placed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members with the ``root`` of their group so far."""
    return members.join(roots.select(F.col("id").alias("node"), "root"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _meet(early: DataFrame, later: DataFrame, possible: Column) -> DataFrame:
    """The pairs ``a`` and ``b`` of texts ``l`` and ``m`` with a common key that are in different groups and ``possible``.

    The later texts are dealt to the ``blocks`` of their key, which spreads a large key over many tasks.
    """
    early = early.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    later = later.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    pairs = (
        early.alias("l").join(later.alias("m"), ["key", "block"]).where("m.root != l.root").where(possible)
        .select(F.least("l.node", "m.node").alias("a"), F.greatest("l.node", "m.node").alias("b")).distinct()
    )
    return stored(pairs, "pairs")


def _pairs(members: DataFrame, roots: DataFrame, representatives: int, similarity: float) -> DataFrame:
    """The texts outside the largest group of their key, each with representatives of other groups.

    Texts of the largest group never need to meet.
    """
    members = _placed(members, roots)
    groups = (
        members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("texts"), F.max("typical").alias("typical"))
        .groupBy("key").agg(
            F.max_by("root", F.struct("texts", "typical", -F.col("root"))).alias("largest"),
            F.max("texts").alias("inner"), (F.sum("texts") - F.max("texts")).alias("outer"),
        )
        .where("outer > 0").withColumn("blocks", F.ceil(F.col("outer") / BLOCK_TEXTS))
    )
    members = members.join(groups, "key")
    inside = F.col("root") == F.col("largest")
    # in the first step every text is a group of its own, and the largest one is the most typical text
    others = _chosen("outer", representatives, representatives) if representatives > 1 else F.lit(False)
    early = members.where((inside & _chosen("inner", representatives, representatives)) | (~inside & others))
    alike = F.expr(f"least(l.n, m.n) >= {similarity} * greatest(l.n, m.n)")
    return _meet(early, members.where(~inside), alike & _possible("l", "m", similarity) & _possible("m", "l", similarity))


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            shingles, starts = shingle_hashes(part.column("text"))
            n = np.diff(starts)
            each = [label_repeats(shingles[i:j]) for i, j in zip(starts[:-1], starts[1:])]
            rows = pa.array(np.repeat(np.arange(len(n)), n))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(rows) for c in ("node", "root", "content")), pa.array(np.repeat(n, n)),
                 pa.array(np.concatenate(each).view(np.int64))],
                ["node", "root", "content", "n", "key"],
            )


def _last_pairs(members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs that can be near duplicates among the texts whose keys hold several groups.

    ``rest`` tells how many shingles of a text come no earlier than this one in the
    common order and are in other texts too. At the first shingle that two texts
    share, both need at least as many as near duplicates of their lengths have in common.
    """
    members = _placed(members, roots)
    several = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = members.join(several, "key", "left_semi").select("node", "root").distinct()
    shingles = stored(
        texts.withColumnRenamed("id", "node").join(left, "node").withColumn("content", F.xxhash64("text"))
        .mapInArrow(_shingled, "node long, root long, content long, n long, key long"),
        "shingles",
    )
    order = Window.partitionBy("node", "content").orderBy(F.desc("size"), F.desc("key"))
    early = _shared(shingles).withColumn("rest", F.dense_rank().over(order)).where(F.col("rest") >= similarity * F.col("n") - 0.001)
    early = _shared(early.drop("size")).withColumn("blocks", F.ceil(F.col("size") / BLOCK_TEXTS))
    common = similarity / (1 + similarity)
    return _meet(early, early, F.expr(f"least(l.rest, m.rest) >= {common}D * (l.n + m.n) - 0.001D"))


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts are near duplicates."""
    compared = (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .mapInArrow(_compare(similarity), "a long, b long")
    )
    return stored(compared, "alike")


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, exact: bool = True
) -> DataFrame:
    """One row per document: ``id`` and ``group_id``, the smallest id of its group.

    No two texts that share a key stay apart without being compared. Without
    ``exact`` the last step is left out, which can miss links of unusual texts.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id).cast("long").alias("id"), whole(text).alias("text"))
    sketched = stored(
        texts.withColumn("content", F.md5("text")).mapInArrow(
            _sketch, "id long, content string, n long, keys array<long>, marks array<long>"
        ),
        "order-keys",
    )
    nodes = sketched.groupBy("content").agg(
        F.min("id").alias("node"), F.first("n").alias("n"), F.first("keys").alias("keys"),
        F.first("marks").alias("marks"),
    )
    nodes = stored(nodes, "nodes")
    slots = nodes.select("node", F.explode("keys").alias("key"))
    typical = _shared(slots).groupBy("node").agg(F.sum("size").alias("typical"))
    members = _shared(slots).join(typical, "node").join(nodes.select("node", "n", "marks"), "node")
    members = stored(members, "members")

    roots = docs.sparkSession.createDataFrame([], "id long, root long")

    def linked(pairs: DataFrame) -> tuple[DataFrame, int, int]:
        """The groups after comparing the pairs, and how many pairs and links there were."""
        compared = pairs.count()
        links = _alike(pairs, texts, similarity) if compared else pairs
        found = links.count() if compared else 0
        return components(roots.toDF("a", "b").union(links)) if found else roots, compared, found

    representatives = 1
    while not members.isEmpty():
        roots, compared, found = linked(_pairs(members, roots, representatives, similarity))
        members = members.where(F.col("size") > representatives + 1)
        representatives *= GROWTH
        if compared > PATIENCE * (found + 1):
            if exact:
                roots, _, _ = linked(_last_pairs(members, roots, texts, similarity))
            break
    return (
        sketched.select("id", "content")
        .join(nodes.select("content", "node"), "content")
        .join(roots.withColumnRenamed("id", "node"), "node", "left")
        .select(F.col("id").alias(id), F.coalesce("root", "node").alias("group_id"))
    )


def keep_one_per_group(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    A document without an id stays only if its whole group has none. Of rows
    that repeat an id within a group, one stays.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = near_duplicate_groups(rows, row, text)
    kept = (
        groups.join(rows.select(row, F.col(id).alias("own_id")), row)
        .groupBy("group_id").agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", row)).alias("first"))
        .select(F.col("first")[row].alias(row))
    )
    return rows.join(kept, row, "left_semi").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, folder, "documents"))
