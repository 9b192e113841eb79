"""A manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf digest. Per group (a source, say), runs of consecutive
leaves are hashed together, level after level, until one digest is left; the
groups' digests are joined in the same way to the root. A row's proof holds
the digests beside it on the way up, so anyone who has the root can check the
row without the rest of the data.

The tree is worked through as messages sorted by node. Going up, each level's
digests are sent to their parents' places, where a run is complete when its
messages have arrived. Going back down, each parent sends the upper part of
the proof to its run, which adds the digests of its own siblings. No group is
ever brought together: a hot source only has more runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapescope.llm.joins import attach

RUN = 16
#: ``monotonically_increasing_id`` counts rows in these bits and partitions above them.
ROW_BITS = 33


def digest(*parts: Column) -> Column:
    """The SHA-256 of the parts, one behind the other, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """A row's digest: every value with its length in bytes in front, a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``place``, a row's number from 0 in its group, and ``size``, the group's rows.

    Rows are sorted over all tasks together; only the counts of every task are
    added up between them, so a group may be of any size. Nulls come first;
    rows equal in ``order`` keep any order between them.
    """
    keys = [*group, "_part"]
    rows = rows.withColumn("_tie", F.monotonically_increasing_id()).checkpoint()
    by = [*group, *order, "_tie"]
    ordered = rows.repartitionByRange(*by).sortWithinPartitions(*by).drop("_tie")
    ordered = ordered.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_at", ROW_BITS))
    parts = ordered.groupBy(*keys).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group)
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    parts = parts.select(*keys, (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    return attach(ordered, parts, keys).withColumn("place", F.col("_at") + F.col("_shift")).drop(
        "_at", "_part", "_shift")


def _grow(nodes: DataFrame, most: int, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash every tree's nodes upwards until one is left.

    ``nodes`` holds ``tree``, ``place``, ``size`` (the tree's nodes) and
    ``node``, a struct with the field ``digest``; ``most`` is the largest size.
    Returns the runs of each level and every tree's last digest.
    """
    levels, tops = [], nodes.where("size = 1").select("tree", "node.digest")
    while most > 1:
        runs = nodes.where("size > 1").groupBy(
            "tree", F.expr(f"place div {fan_out}").alias("place"), F.ceil(F.col("size") / fan_out).alias("size"),
        ).agg(F.sort_array(F.collect_list(F.struct("place", "node"))).alias("run")).withColumn(
            "digest", digest(F.array_join("run.node.digest", ""))).checkpoint()
        levels.append(runs)
        tops = tops.unionByName(runs.where("size = 1").select("tree", "digest"))
        nodes = runs.select("tree", "place", "size", F.struct("digest").alias("node"))
        most = -(-most // fan_out)
    return levels, tops


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Send proofs from the trees' last digests down to the first nodes.

    ``tops`` holds for every ``tree`` the ``proof`` of its last digest and any
    columns that its nodes shall get. Returns ``tree``, ``place``, ``node``
    and those columns for all trees of two nodes or more.
    """
    extra = [c for c in tops.columns if c != "tree"]
    above = None
    for runs in reversed(levels):
        told = runs.where("size = 1").join(tops, "tree")
        if above is not None:
            told = told.unionByName(runs.where("size > 1").join(above.drop("node"), ["tree", "place"]))
        beside = F.struct(
            F.expr("array_join(slice(run.node.digest, 1, nth), '')").alias("before"),
            F.expr("array_join(slice(run.node.digest, nth + 2, size(run)), '')").alias("behind"))
        above = told.select("tree", "run", *extra, F.posexplode("run").alias("nth", "child")).select(
            "tree", "child.place", "child.node", *(c for c in extra if c != "proof"),
            F.concat(F.array(beside), "proof").alias("proof"))
    return above


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fan_out: int = RUN) -> DataFrame:
    """Build the manifest of ``rows`` and give every row its proof.

    ``leaf`` holds the rows' digests. Per ``group``, leaves ascend by
    ``order``, then by digest, so rows equal in both may trade places without
    changing a result. Groups ascend by name, null first. Runs have up to
    ``fan_out`` nodes; even a run of one is hashed, but a tree of one leaf is
    that leaf. Returns all columns with ``subroot`` (the group's digest),
    ``root`` and ``proof``: for each level up to the root the digests
    ``before`` and ``behind`` the node in its run. An empty table gives an
    empty result.
    """
    names = {c: f"_{k}" for k, c in enumerate(rows.columns)}
    own = rows.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items()))
    group, order, leaf = names[group], names[order], names[leaf]
    leaves = numbered(own, [group], [order, leaf])
    groups = numbered(leaves.groupBy(group).agg(F.max("size").alias("leaves")), [], [group]).select(
        group, F.col("place").alias("tree"), F.col("size").alias("groups"), "leaves").checkpoint()
    n_groups, most = groups.agg(F.max("groups"), F.max("leaves")).first()
    if n_groups is None:
        return rows.selectExpr("*", "'' AS subroot", "'' AS root",
                               "CAST(NULL AS array<struct<before: string, behind: string>>) AS proof")
    node = F.struct(F.col(leaf).alias("digest"), F.struct(*names.values()).alias("row")).alias("node")
    nodes = attach(leaves, groups.select(group, "tree"), [group]).select("tree", "place", "size", node).checkpoint()
    levels, subroots = _grow(nodes, most, fan_out)

    upper = subroots.join(groups.select("tree", "groups"), "tree").select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("groups").alias("size"),
        F.struct("digest", "tree").alias("node")).checkpoint()
    upper_levels, root = _grow(upper, n_groups, fan_out)
    none = F.expr("CAST(array() AS array<struct<before: string, behind: string>>)")
    top = root.select("tree", F.col("digest").alias("root"), none.alias("proof"))
    placed = _descend(upper_levels, top) if upper_levels else upper.join(top, "tree")
    tops = placed.select("node.tree", F.col("node.digest").alias("subroot"), "root", "proof").checkpoint()

    found = nodes.where("size = 1").join(tops, "tree").select("node", "subroot", "root", "proof")
    if levels:
        found = found.unionByName(_descend(levels, tops).select("node", "subroot", "root", "proof"))
    return found.select(*(F.col(f"node.row.{name}").alias(c) for c, name in names.items()), "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda below, beside: digest(beside["before"], below, beside["behind"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all the digests in a proof, level by level, left to right."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["behind"])), ""))
