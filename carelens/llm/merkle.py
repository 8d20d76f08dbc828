"""Merkle manifest of a dataset: a digest of every row, group and the whole, with a proof for each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import keep
from carelens.operators.ranking import ordered_prefix

#: Levels of the tree that one block holds; a block has at most 2 ** BLOCK_LEVELS nodes at its lowest level.
BLOCK_LEVELS = 6

Step = "array<struct<left string, right string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 size, a colon and its text; ``-`` stands for NULL."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(path: Column) -> Column:
    """All sibling digests of a path as one text, from the leaf's level upwards."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _nodes_at(level: int) -> Column:
    """How many nodes a tree of ``size`` leaves has some levels up."""
    return F.ceil(F.col("size") / F.lit(1 << level))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nests the nodes of each block into one struct, by grouping one digit of their ranks away after the other.

    ``nodes`` has ``tree``, its ``size``, the 0-based ``rank`` and ``node``, a
    struct that starts with ``digest``. All groupings follow one shuffle by
    tree and block. A level above the tree's top passes its only node on.
    """
    digits = [f"digit_{k}" for k in range(BLOCK_LEVELS)]
    rolled = nodes.select("tree", "size", F.shiftright("rank", BLOCK_LEVELS).alias("block"), "node",
                          *[F.shiftright("rank", k).bitwiseAND(1).alias(d) for k, d in enumerate(digits)]).repartition("tree", "block")
    for k, digit in enumerate(digits):
        run = F.transform(F.sort_array(F.collect_list(F.struct(digit, "node"))), lambda child: child["node"])
        rolled = rolled.groupBy("tree", "size", "block", *digits[k + 1:]).agg(run.alias("run"))
        value = F.when(_nodes_at(k) > 1, F.sha2(F.array_join(F.col("run.digest"), ""), 256)).otherwise(F.col("run")[0]["digest"])
        rolled = rolled.withColumn("node", F.struct(value.alias("digest"), "run")).drop("run")
    return rolled


def _leaves(node: Column, level: int, above: Column) -> Column:
    """All nodes at the bottom of a nested block, each with its path."""
    if not level:
        return F.array(F.struct(node.alias("node"), above.alias("path")))
    run = node["run"]

    def child(one: Column, place: Column) -> Column:
        other = F.coalesce(F.get(run, 1 - place)["digest"], F.lit(""))
        step = F.struct(F.when(place == 1, other).otherwise("").alias("left"), F.when(place == 0, other).otherwise("").alias("right"))
        return _leaves(one, level - 1, F.concat(F.when(_nodes_at(level - 1) > 1, F.array(step)).otherwise(F.array().cast(Step)), above))
    return F.flatten(F.transform(run, child))


def _rounds(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Blocks from the leaves upwards, until each tree has one; the tops of blocks are the next round's nodes."""
    rounds = [keep(_blocks(nodes), "blocks")]
    while largest > 1 << BLOCK_LEVELS:
        largest = -(-largest >> BLOCK_LEVELS)
        tops = rounds[-1].select("tree", _nodes_at(BLOCK_LEVELS).alias("size"), F.col("block").alias("rank"), F.struct("node.digest", "block").alias("node"))
        rounds.append(keep(_blocks(tops), "blocks"))
    return rounds


def _proved(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of all trees with their ``path``; ``tops`` has each tree's path ``above`` its top, and columns to hand down.

    What lies above a block is joined to it as a whole, before its nodes come out by one transform and explode.
    """
    handed = [c for c in tops.columns if c not in ("tree", "above")]
    found, key = tops, ["tree"]
    for blocks in reversed(rounds):
        nodes = F.explode(_leaves(F.col("node"), BLOCK_LEVELS, F.array().cast(Step))).alias("leaf")
        proved = blocks.join(found, key).select("tree", *handed, nodes, "above").select(
            "tree", *handed, "leaf.node", F.concat("leaf.path", "above").alias("path"))
        if blocks is not rounds[0]:
            found, key = proved.select("tree", *handed, "node.block", F.col("path").alias("above")), ["tree", "block"]
    return proved


def merkle_manifest(rows: DataFrame, columns: Sequence[str], group_col: str = "lang", id_col: str = "doc_id",
                    carry: Sequence[str] = ()) -> DataFrame:
    """Hashes every row over ``columns`` and proves that it belongs to the dataset.

    The rows of a group, in order of ``id_col`` (NULL first; ties by digest),
    are the leaves of a binary tree whose top is the group's digest; the
    groups' digests, in order of the group's text (NULL first, then by bytes),
    are the leaves of one more tree with the dataset's digest on top. An odd
    last node is hashed alone, and a single leaf is its own top.

    Returns the id column, ``carry``, ``leaf``, ``subroot``, ``root`` and
    ``path``: the siblings of the row's nodes from its leaf up to the root, so
    ``fold(leaf, path)`` is the root. Repeated rows have a leaf each. An empty
    table gives no rows. Texts are hashed where they are read and never
    shuffled, and no task holds more than a block of leaves of any group.
    """
    group = F.col(group_col).cast("string")
    leaves = keep(rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.struct(
            row_digest([F.col(c) for c in columns]).alias("digest"), F.col(id_col).alias("id"), F.struct(F.lit(0), *carry).alias("carried")).alias("node")), "leaves")
    sizes = keep(leaves.groupBy("tree").agg(F.count("*").alias("size")), "sizes")
    n_groups, largest, total = sizes.agg(F.count("*"), F.max("size"), F.sum("size")).first()
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = ordered_prefix(leaves.select("*", F.col("node.id").isNotNull().alias("known"), F.coalesce("node.id", F.lit(0)).alias("id"), "node.digest"),
                            ["known", "id", "digest"], ["tree"], n_rows=total or 0, rows_per_range=min(2_000_000, -(-(total or 1) // partitions)))
    rounds = _rounds(ranked.join(sizes, "tree").select("tree", "size", (F.col("rank") - 1).alias("rank"), "node"), largest or 0)

    groups = ordered_prefix(rounds[-1].select("tree", "node.digest"), ["tree"], n_rows=n_groups)
    whole = _rounds(groups.select(F.lit("").alias("tree"), F.lit(n_groups).alias("size"), (F.col("rank") - 1).alias("rank"), F.struct("digest", "tree").alias("node")), n_groups)
    top = whole[-1].select("tree", F.array().cast(Step).alias("above"), F.col("node.digest").alias("root"))
    subroots = _proved(whole, top).select("node.tree", F.col("path").alias("above"), F.col("node.digest").alias("subroot"), "root")
    return _proved(rounds, subroots).select(
        F.col("node.id").alias(id_col), *[F.col("node.carried")[c].alias(c) for c in carry], F.col("node.digest").alias("leaf"), "subroot", "root", "path")
