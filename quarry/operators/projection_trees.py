"""Approximate nearest neighbours by a forest of random projection trees.

Each inner node of a tree halves its rows by the line between two of them: nearer to
one or to the other. Rows close to each other mostly end in the same leaf of at least
one tree, so only rows that share a leaf are compared. The trees are built on a
bounded sample; all rows are then sent through them and searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.neighbors import knn_within
from quarry.session import ship_library, write_version

TREES = 8
#: Rows that share a leaf, about.
LEAF_ROWS = 1000
#: Rows that the trees are built on at most; of more rows, about this many are drawn by a hash of their id.
SAMPLE_ROWS = 50_000


@dataclass
class Node:
    """Two rows whose difference is the direction, the cut along it, and the sides below and above the cut."""

    vectors: np.ndarray
    codes: np.ndarray
    cut: float
    sides: tuple["Node | int", "Node | int"]

    def along(self, vectors: np.ndarray, codes: np.ndarray, penalty: float) -> np.ndarray:
        """Place of each row along the direction; a category counts as a one-hot block of that penalty."""
        same = (codes == self.codes[0]).sum(axis=1) - (codes == self.codes[1]).sum(axis=1)
        return vectors @ (self.vectors[0] - self.vectors[1]) + penalty / 2 * same


def build_tree(vectors: np.ndarray, codes: np.ndarray, leaf_rows: int, penalty: float, random: np.random.Generator) -> Node | int:
    """A tree whose leaves, numbered from 0, hold at most ``leaf_rows`` of the rows, or more equal ones."""
    leaves = 0

    def split(rows: np.ndarray) -> Node | int:
        nonlocal leaves
        for _ in range(5 if len(rows) > leaf_rows else 0):
            pair = random.choice(rows, 2, replace=False)
            node = Node(vectors[pair], codes[pair], 0.0, (0, 0))
            place = node.along(vectors[rows], codes[rows], penalty)
            node.cut = float(np.median(place))
            below = place < node.cut
            if 0.2 < below.mean() < 0.8:
                node.sides = split(rows[below]), split(rows[~below])
                return node
        leaves += 1
        return leaves - 1

    return split(np.arange(len(vectors)))


def leaf_of(tree: Node | int, vectors: np.ndarray, codes: np.ndarray, penalty: float) -> np.ndarray:
    """The leaf of each row."""
    out = np.zeros(len(vectors), np.int64)
    waiting = [(tree, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        if isinstance(node, int):
            out[rows] = node
            continue
        below = node.along(vectors[rows], codes[rows], penalty) < node.cut
        waiting += [(node.sides[0], rows[below]), (node.sides[1], rows[~below])]
    return out


def forest_neighbors(
    space: DataFrame, k: int, id_col: str, vec_col: str, codes_col: str, code_penalty: float = 2.0,
    trees: int = TREES, leaf_rows: int = LEAF_ROWS, sample_rows: int = SAMPLE_ROWS, seed: int = 17,
) -> DataFrame:
    """About the ``k`` nearest rows of every row, with exact distances: ``query_id``, ``rank``, ``neighbor_id``, ``distance``.

    ``space`` should be stored, since it is read several times.
    """
    spark = space.sparkSession
    ship_library(spark)
    n = space.count()
    drawn = space if n <= sample_rows else space.filter(F.pmod(F.xxhash64(id_col), F.lit(n)) < sample_rows)
    sample = drawn.select(id_col, vec_col, codes_col).toPandas().sort_values(id_col)
    if not len(sample):
        return knn_within(space.withColumn("leaf", F.lit(0)), space.withColumn("leaf", F.lit(0)), "leaf", k, id_col, vec_col, codes_col, code_penalty)
    vectors, codes = np.stack(sample[vec_col].to_numpy()), np.stack(sample[codes_col].to_numpy())
    share = max(k + 1, round(leaf_rows * len(sample) / max(n, 1)))
    forest = [build_tree(vectors, codes, share, code_penalty, np.random.default_rng([seed, t])) for t in range(trees if n > leaf_rows else 1)]
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch[vec_col].to_numpy()), np.stack(batch[codes_col].to_numpy())
                leaves = np.stack([leaf_of(tree, *rows, code_penalty) for tree in shared.value], axis=1)
                yield batch.assign(leaves=list(leaves))

    columns = space.select(id_col, vec_col, codes_col)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    placed = write_version(columns.mapInPandas(place, f"{fields}, leaves array<bigint>"), "tree_leaves")
    rows = placed.select(id_col, vec_col, codes_col, F.posexplode("leaves").alias("tree", "leaf")).withColumn("leaf", F.concat_ws("-", "tree", "leaf")).drop("tree")
    return knn_within(rows, rows, "leaf", k, id_col, vec_col, codes_col, code_penalty, overlapping=True)
