"""Removal of lines that many documents share, kept up to date as documents come and go.

A line's key is the line without white space at its ends and with A-Z in lower
case. An index of a corpus consists of two tables in one folder:

* ``counts``: for each key, in how many documents it occurs (exact);
* ``filters``: for each shard of the keys, a cuckoo filter that holds the keys
  found in enough documents to be dropped.

Adding documents to an index, or deleting them from it, changes counts and puts
keys into the filters or takes them out, and gives a new index; the old one
stays as it is, so every step can be undone. To clean documents, the filters
say which lines may have to go and the counts decide. Filters are sent to all
tasks only while their measured size is small; beyond that every line is looked
up in the counts.

Keys are hashed to 128 bits. A line found everywhere is summed up before it
moves. Defined cases: a null or empty text is one empty line; empty keys are
never dropped; each row counts as a document; a document that loses all lines
has an empty text; an empty table gives an empty index and result.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.shingles import mix
from tenure.llm.tables import SPACES, new_path, read, stored, whole
from tenure.session import ship_package

MIN_DOCS = 10
SHARDS = 64
#: Filters of this size in all are sent to every task; larger ones are not used.
MAX_FILTER_BYTES = 32_000_000

COUNTS_SCHEMA = "a long, b long, shard int, n_docs long"
FILTERS_SCHEMA = "shard int, slots binary"


class CuckooFilter:
    """Set of 128-bit keys as 16-bit marks, four to a bucket, that forgets keys on request."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots
        self.mask = np.uint64(len(slots) - 1)

    @classmethod
    def holding(cls, a: np.ndarray, b: np.ndarray) -> CuckooFilter:
        size = 1 << max(2, int(np.ceil(np.log2(max(len(a), 1) / 2))))
        while True:
            made = cls(np.zeros((size, 4), np.uint16))
            if made.insert(a, b):
                return made
            size *= 2

    def _places(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (b.view(np.uint64) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = a.view(np.uint64) & self.mask
        return marks, first, first ^ (mix(marks.astype(np.uint64)) & self.mask)

    def insert(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Add keys; false when one finds no place."""
        for mark, *places in zip(*self._places(a, b)):
            for step in range(500):
                free = next((p for p in places if (self.slots[p] == 0).any()), None)
                if free is not None:
                    self.slots[free, int(np.argmin(self.slots[free]))] = mark
                    break
                place = places[step % len(places)]
                mark, self.slots[place, step % 4] = self.slots[place, step % 4], mark
                places = [place ^ (mix(np.array([mark], np.uint64))[0] & self.mask)]
            else:
                return False
        return True

    def delete(self, a: np.ndarray, b: np.ndarray) -> None:
        """Take out keys that are in the set."""
        for mark, *places in zip(*self._places(a, b)):
            for place in places:
                found = np.flatnonzero(self.slots[place] == mark)
                if len(found):
                    self.slots[place, found[0]] = 0
                    break

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(a, b)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(axis=1)


def line_key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(SPACES))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, ascii_uppercase, ascii_lowercase)
    )


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")]


def _shard() -> Column:
    return F.pmod("b", F.lit(SHARDS)).cast("int").alias("shard")


def _key_counts(docs: DataFrame, text: str) -> DataFrame:
    keys = F.array_distinct(F.transform(F.split(whole(text), "\n"), line_key))
    lines = docs.select(F.explode(keys).alias("key")).where("key != ''").select(*_hashed(F.col("key")))
    return lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs"))


def _refilter(min_docs: int):
    def shard(key: tuple, keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        now, was = keys["n_docs"] >= min_docs, keys["before"] >= min_docs
        a, b = keys["a"].to_numpy(), keys["b"].to_numpy()
        made = None
        if len(old):
            made = CuckooFilter(np.frombuffer(old["slots"][0], np.uint16).reshape(-1, 4).copy())
            made.delete(a[was & ~now], b[was & ~now])
            if not made.insert(a[now & ~was], b[now & ~was]):
                made = None
        if made is None:
            made = CuckooFilter.holding(a[now], b[now])
        return pd.DataFrame({"shard": [key[0]], "slots": [made.slots.tobytes()]})

    return shard


def _changed(spark: SparkSession, index: str | None, delta: DataFrame, min_docs: int) -> str:
    ship_package(spark)
    path = new_path(spark, "line-index")
    before = F.lit(0).cast("long").alias("before")
    rows = delta.select("a", "b", "n_docs", before)
    filters = spark.createDataFrame([], FILTERS_SCHEMA)
    if index:
        rows = rows.union(spark.read.schema(COUNTS_SCHEMA).parquet(f"{index}/counts").selectExpr("a", "b", "n_docs", "n_docs"))
        filters = spark.read.schema(FILTERS_SCHEMA).parquet(f"{index}/filters")
    merged = stored(
        rows.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("before").alias("before"))
        .select("a", "b", _shard(), "n_docs", "before"),
        "line-counts",
    )
    merged.where("n_docs > 0").drop("before").write.parquet(f"{path}/counts")
    frequent = merged.where((F.col("n_docs") >= min_docs) | (F.col("before") >= min_docs))
    frequent.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
        _refilter(min_docs), FILTERS_SCHEMA
    ).write.parquet(f"{path}/filters")
    return path


def add_documents(docs: DataFrame, index: str | None = None, text: str = "text", min_docs: int = MIN_DOCS) -> str:
    """Folder of a new index: that of ``index`` (none: an empty one) with ``docs`` added."""
    return _changed(docs.sparkSession, index, _key_counts(docs, text), min_docs)


def delete_documents(docs: DataFrame, index: str, text: str = "text", min_docs: int = MIN_DOCS) -> str:
    """Folder of a new index: that of ``index`` without ``docs``, which must be in it."""
    delta = _key_counts(docs, text).withColumn("n_docs", -F.col("n_docs"))
    return _changed(docs.sparkSession, index, delta, min_docs)


def _sift(lines: DataFrame, index: str) -> DataFrame:
    """Lines whose key may be frequent, by the filters."""
    spark = lines.sparkSession
    filters = spark.read.schema(FILTERS_SCHEMA).parquet(f"{index}/filters")
    if (filters.agg(F.sum(F.length("slots"))).first()[0] or 0) > MAX_FILTER_BYTES:
        return lines
    # at most MAX_FILTER_BYTES
    sent = spark.sparkContext.broadcast({r["shard"]: bytes(r["slots"]) for r in filters.collect()})

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {k: CuckooFilter(np.frombuffer(v, np.uint16).reshape(-1, 4)) for k, v in sent.value.items()}
        for batch in batches:
            a, b = (np.asarray(batch.column(c)) for c in "ab")
            shards, maybe = b % SHARDS, np.zeros(len(a), bool)
            for shard, held_keys in held.items():
                own = np.flatnonzero(shards == shard)
                maybe[own] = held_keys.contains(a[own], b[own])
            yield batch.filter(pa.array(maybe))

    return lines.mapInArrow(sift, lines.schema)


def drop_frequent_lines(
    docs: DataFrame, index: str, id: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS
) -> DataFrame:
    """``docs`` without the lines that ``index`` has in ``min_docs`` documents or more.

    Adds ``n_lines`` (before) and ``n_dropped``, in place of columns of that name.
    """
    docs = docs.drop("n_lines", "n_dropped")
    row = [F.col(id).alias("__id"), F.xxhash64(whole(text)).alias("__text")]
    lines = docs.select(*row, F.posexplode(F.split(whole(text), "\n")).alias("place", "line")).select(
        "__id", "__text", "place", *_hashed(line_key(F.col("line")))
    )
    frequent = docs.sparkSession.read.schema(COUNTS_SCHEMA).parquet(f"{index}/counts").where(
        F.col("n_docs") >= min_docs
    )
    gone = (
        _sift(lines, index).join(frequent.select("a", "b"), ["a", "b"], "left_semi")
        .groupBy("__id", "__text").agg(F.collect_set("place").alias("__gone"))
    )
    held = docs.select("*", F.xxhash64(whole(text)).alias("__hash")).alias("d").join(
        gone.alias("g"), F.col(f"d.`{id}`").eqNullSafe(F.col("g.__id")) & (F.col("d.__hash") == F.col("g.__text")), "left"
    )
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), "__gone")
    return (
        held.withColumn("__lines", F.split(whole(text), "\n"))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("__gone"), F.lit(0)).cast("long"))
        .withColumn("__kept", kept)
        .withColumn(text, F.when(F.col("n_dropped") > 0, F.array_join(
            F.transform("__kept", lambda i: F.get("__lines", i)), "\n")).otherwise(whole(text)))
        .select(*docs.columns, "n_lines", "n_dropped")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of what is left of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    cleaned = drop_frequent_lines(docs, add_documents(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
