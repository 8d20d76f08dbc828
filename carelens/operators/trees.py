"""Tree ensembles as portable tables: one row per node, and scoring from such a table alone."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def forest_nodes(spark: SparkSession, saved: str, features: Sequence[str], levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per node of a binary forest that was saved under the path ``saved``.

    ``features`` names the slots of its feature vector, and ``levels`` the
    indexed values of each category, in index order. A row of data goes to
    ``left_node`` if its value is at most ``threshold`` or one of
    ``left_levels``, else to ``right_node``. Leaves only have a
    ``probability``, the share of the positive class.
    """
    raw = spark.read.parquet(f"{saved.rstrip('/')}/data").select(F.col("treeID").alias("tree"), "nodeData.*", "nodeData.split.*")
    names = F.get(F.array(*map(F.lit, features)), F.col("featureIndex"))
    values = F.get(F.array(*[F.array(*map(F.lit, levels.get(f, ()))).cast("array<string>") for f in features]), F.col("featureIndex"))
    is_leaf, is_category, limits = F.col("leftChild") < 0, F.col("numCategories") >= 0, F.col("leftCategoriesOrThreshold")
    chosen = F.array_compact(F.transform(limits, lambda i: F.get(values, i.cast("int"))))
    return raw.select(
        "tree", F.col("id").alias("node"), F.when(~is_leaf, names).alias("feature"),
        F.when(~is_leaf & ~is_category, F.get(limits, F.lit(0))).alias("threshold"), F.when(~is_leaf & is_category, chosen).alias("left_levels"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_node"), F.when(~is_leaf, F.col("rightChild")).alias("right_node"),
        F.when(is_leaf, F.get("impurityStats", F.lit(1)) / F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b)).alias("probability"))


class TreeTable:
    """A node table as arrays, through which many rows walk down all trees at once."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        row_of = {key: i for i, key in enumerate(zip(nodes["tree"], nodes["node"]))}
        if len(row_of) < len(nodes):
            raise ValueError("a node is listed twice")
        self.leaf = nodes["feature"].isna().to_numpy()
        child = lambda column: [i if leaf else row_of.get((t, c), -1) for i, (t, c, leaf) in enumerate(zip(nodes["tree"], nodes[column], self.leaf))]
        self.children = np.array([child("right_node"), child("left_node")], dtype=np.int64).reshape(2, -1)
        self.roots = np.array([row_of.get((t, 0), -1) for t in nodes["tree"].unique()], dtype=np.int64)
        self.values = nodes["probability"].to_numpy(dtype=np.float64)
        if (self.children < 0).any() or (self.roots < 0).any() or np.isnan(self.values[self.leaf]).any():
            raise ValueError("a root, a child or a leaf's probability is missing")
        self.features = sorted(set(nodes["feature"].dropna()))
        self.slot = np.array([0 if leaf else self.features.index(f) for f, leaf in zip(nodes["feature"], self.leaf)], dtype=np.int64)
        self.threshold = nodes["threshold"].to_numpy(dtype=np.float64)
        chosen = [[] if v is None else list(v) for v in nodes["left_levels"]]
        self.by_level = np.array([v is not None for v in nodes["left_levels"]], dtype=bool)
        self.levels = {v: i + 1 for i, v in enumerate(sorted({v for vs in chosen for v in vs}))}
        self.goes_left = np.zeros((len(nodes), len(self.levels) + 1), dtype=bool)
        for i, vs in enumerate(chosen):
            self.goes_left[i, [self.levels[v] for v in vs]] = True

    def scores(self, rows: pd.DataFrame) -> np.ndarray:
        """Mean over all trees of the probability at the leaf that each row reaches."""
        split_by_level = {f: self.by_level[~self.leaf & (self.slot == i)] for i, f in enumerate(self.features)}
        numbers = np.full((len(rows), len(self.features)), np.nan)
        codes = np.zeros((len(rows), len(self.features)), dtype=np.int64)
        for i, f in enumerate(self.features):
            if split_by_level[f].any():
                codes[:, i] = rows[f].astype(object).map(self.levels).fillna(0).to_numpy(dtype=np.int64)
            if not split_by_level[f].all():
                numbers[:, i] = pd.to_numeric(rows[f]).to_numpy(dtype=np.float64, na_value=np.nan)
        total = np.zeros(len(rows))
        for root in self.roots:
            at, row = np.full(len(rows), root), np.arange(len(rows))
            for _ in range(len(self.leaf)):
                row = row[~self.leaf[at[row]]]
                if not len(row):
                    break
                node = at[row]
                slot = self.slot[node]
                left = np.where(self.by_level[node], self.goes_left[node, codes[row, slot]], numbers[row, slot] <= self.threshold[node])
                at[row] = self.children[left.astype(np.int64), node]
            if not self.leaf[at].all():
                raise ValueError("the nodes of a tree form a circle")
            total += self.values[at]
        return total / len(self.roots)


def score_from_nodes(frame: DataFrame, nodes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Scores each row of ``frame`` from a node table (see ``forest_nodes``), without a model object.

    The table may hold any number of trees of any depth; like a model object it
    is sent to each task, so it must fit one. Categories are compared exactly;
    NULL, NaN and unlisted values go right. Only the columns that some node
    uses are read. A feature that isn't a column of the frame is an error.
    """
    table = TreeTable(nodes.toPandas())
    unknown = [f for f in table.features if f not in frame.columns]
    if unknown or not len(table.roots):
        raise ValueError(f"features that are no columns of the frame: {unknown}" if unknown else "the node table is empty")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[list(keep)].assign(score=table.scores(batch))

    kept = ", ".join(f"`{c}` {frame.schema[c].dataType.simpleString()}" for c in keep)
    return frame.select(*dict.fromkeys([*keep, *table.features])).mapInPandas(score, f"{kept}, score double")
