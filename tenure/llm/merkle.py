"""Merkle manifest of a dataset: one hash that stands for every row, and a proof for each row.

Each row has a leaf hash. Within a group, leaves are ordered by id; runs of
:data:`FANOUT` neighbours are hashed into parents, these again, until one node is
left, the group's subroot. The subroots, in the order of their groups, give the
root in the same way. A row's proof holds the siblings that its leaf meets on the
way to the root, so a changed row is found without reading any other.

Hashes are hexadecimal text of fixed width, and an aligned block of
:data:`BLOCK` nodes keeps each level as one string of them. The strings of a
block are cut into runs, the hashes of the runs joined are the next level, and
what flanks a node in its run are its siblings. A block ends in one node; these
nodes are blocked in turn. Every step is a projection or an aggregation over one
block, so no task holds a whole level, whatever the size of a group.

Defined cases: a null value differs from an empty text; null groups and ids come
first; rows with equal ids are ordered by their leaves; a run of one node is
hashed too; a lone node is its own root and has an empty proof; an empty table
has no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.llm.tables import new_path, stored
from tenure.operators.ordering import sort_with_positions

FANOUT = 8
#: Levels that a block of nodes climbs, and its nodes.
LEVELS = 3
BLOCK = FANOUT**LEVELS
_HEX = 64
_RUN = FANOUT * _HEX

_PATH = "array<struct<before: string, after: string>>"


def row_hash(*columns: str | Column) -> Column:
    """Hash of a row's values, each written with its length, so that no two rows read alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values
    ]), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: str | Column) -> Column:
    """All siblings of a proof as one string, level by level, each from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes by aligned block, with the runs of each level and the node that the block ends in."""
    rows = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
    out = nodes.groupBy("tree", "size", F.expr(f"place div {BLOCK}").alias("block")).agg(rows.alias("rows"))
    out = out.withColumn("top", F.array_join(F.transform("rows", lambda r: r["node"]), ""))
    for level in range(LEVELS):
        # a tree has this level's parents if more than one node is left there
        more = F.col("size") > FANOUT**level
        run = F.transform(F.sequence(F.lit(0), F.expr(f"int((length(top) - 1) div {_RUN})")),
                          lambda i: F.substring("top", i * _RUN + 1, F.lit(_RUN)))
        out = out.withColumn(f"runs{level}", F.when(more, run))
        parents = F.array_join(F.transform(f"runs{level}", lambda r: F.sha2(r, 256)), "")
        out = out.withColumn("top", F.when(more, parents).otherwise(F.col("top")))
    return out


def _steps(i: Column) -> Column:
    """What flanks node ``i`` of a block on each level."""
    steps = []
    for level in range(LEVELS):
        run = F.get(f"runs{level}", F.floor(i / FANOUT ** (level + 1)).cast("int"))
        own = F.floor(i / FANOUT**level).cast("int") % FANOUT * _HEX
        steps.append(F.when(run.isNotNull(), F.struct(
            F.substring(run, F.lit(1), own).alias("before"), F.substring(run, own + _HEX + 1, F.lit(_RUN)).alias("after")
        )))
    return F.array_compact(F.array(*steps))


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``row``, ``subroot``, ``root`` and ``path`` of all nodes.

    ``nodes`` has columns ``tree``, ``size`` (nodes of the tree), ``place``,
    ``node`` and ``row``. ``finish`` does the same for trees of one node.
    """
    if nodes.where("size > 1").isEmpty():
        return finish(nodes)
    blocks = stored(_blocks(nodes), "merkle-blocks")
    above = _climb(blocks.select(
        "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), F.col("top").alias("node"),
        F.struct("tree", "block").alias("row"),
    ), finish)
    each = F.transform("rows", lambda r, i: F.struct(r["row"].alias("row"), F.concat(_steps(i), "path").alias("path")))
    return (
        blocks.join(above.select("row.*", "subroot", "root", "path"), ["tree", "block"])
        .select("subroot", "root", F.explode(each).alias("one"))
        .select("one.row", "subroot", "root", "one.path")
    )


def _planted(leaves: DataFrame, group: str | None, order: list[str], leaf: str) -> DataFrame:
    """Leaves as nodes of one tree per group, numbered in order."""
    keys = [F.col(c).asc_nulls_first() for c in ([group] if group else []) + order]
    rows = leaves.select(*[F.col(k).alias(f"key{i}") for i, k in enumerate(([group] if group else []) + order)],
                         F.col(leaf).alias("node"), F.struct(*leaves.columns).alias("row"))
    numbered = sort_with_positions(rows, [F.col(f"key{i}").asc_nulls_first() for i in range(len(keys))] + [F.col("node")],
                                   new_path(leaves.sparkSession, "merkle-order"))
    own = F.col("key0") if group else F.lit(0)
    trees = numbered.groupBy(own.alias("name")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    return numbered.withColumn("own", own).join(trees, F.col("own").eqNullSafe(F.col("name"))).select(
        "tree", "size", (F.col("position") - F.col("tree")).alias("place"), "node", "row"
    )


def _root(subroots: DataFrame) -> DataFrame:
    """Finish trees of one node each: their nodes are the leaves of the last tree."""
    leaves = subroots.select("tree", F.col("node").alias("subroot"), "row")

    def alone(nodes: DataFrame) -> DataFrame:
        return nodes.select("row", F.col("node").alias("subroot"), F.col("node").alias("root"), F.array().cast(_PATH).alias("path"))

    done = _climb(_planted(leaves, None, ["tree"], "subroot"), alone)
    return done.select("row.row", "row.subroot", "root", "path")


def with_proofs(leaves: DataFrame, id: str = "doc_id", group: str = "lang", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with the ``subroot`` of each row's group, the ``root`` and the ``path`` between leaf and root.

    The path has one entry per level: the siblings before and after the node,
    joined. All columns of ``leaves`` are carried along, so it should have no
    long ones; columns named as the new ones are replaced.
    """
    leaves = stored(leaves.drop("subroot", "root", "path"), "merkle-leaves")
    return _climb(_planted(leaves, group, [id], leaf), _root).select("row.*", "subroot", "root", "path")
