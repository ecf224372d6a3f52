"""Exact nearest neighbours of large tables, searched in few blocks by the triangle inequality.

A few rows of the corpus serve as pivots. Rows are sorted by their nearest pivot
and their distance to it, and cut into blocks of equal size; each block knows its
least and greatest distance to every pivot. A query first searches the block that
resembles it most. No row of a block can be nearer than the gap between the
query's distance to a pivot and the block's range, so every block whose gap
exceeds the distance of the k-th neighbour found so far is skipped.

The driver holds the pivots and the ranges, one row of numbers for each block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.neighbors import (
    DEFAULT_BLOCK_ROWS,
    SEARCH_ROWS_PER_TASK,
    _int_matrix,
    _knn_schema,
    _local_top_k,
    _matrix,
    _merge_top_k,
    pair_distances,
)
from quarry.operators.relational import global_rank, join_dimension, partition_by_size
from quarry.session import ship_library, write_version

PIVOTS = 24
#: Relative room for rounding when a block is ruled out.
SLACK = 1e-8
#: Stands for a missing category code, which equals only other missing ones.
MISSING_CODE = -(1 << 63)


def _features(rows: pd.DataFrame, vec_col: str, codes_col: str | None, width: int, code_width: int) -> tuple[np.ndarray, np.ndarray]:
    codes = _int_matrix(rows[codes_col], code_width) if codes_col else np.zeros((len(rows), 0), np.int64)
    return _matrix(rows[vec_col], width), codes


def _without_gaps(rows: DataFrame, codes_col: str | None) -> DataFrame:
    return rows.withColumn(codes_col, F.transform(codes_col, lambda c: F.coalesce(c, F.lit(MISSING_CODE)))) if codes_col else rows


class PivotIndex:
    """A corpus in blocks, with the range of distances from each block to each pivot."""

    def __init__(
        self,
        corpus: DataFrame,
        id_col: str = "id",
        vec_col: str = "vec",
        codes_col: str | None = None,
        code_penalty: float = 2.0,
        block_rows: int = DEFAULT_BLOCK_ROWS,
        pivots: int = PIVOTS,
    ):
        ship_library(corpus.sparkSession)
        corpus = _without_gaps(corpus, codes_col)
        self.id_col, self.vec_col, self.codes_col = id_col, vec_col, codes_col
        self.code_penalty, self.block_rows = code_penalty, block_rows
        features = [vec_col, *([codes_col] if codes_col else [])]
        chosen = corpus.select(id_col, *features).orderBy(F.xxhash64(id_col), id_col).limit(pivots).toPandas()
        self.width = len(chosen[vec_col][0]) if len(chosen) else 0
        self.code_width = len(chosen[codes_col][0]) if codes_col and len(chosen) else 0
        self.pivots = _features(chosen, vec_col, codes_col, self.width, self.code_width)
        self.corpus = self._in_blocks(corpus, "_block")
        ranges = [f(F.col("_to_pivots")[i]) for f in (F.min, F.max) for i in range(len(chosen))]
        found = self.corpus.groupBy("_block").agg(F.count(F.lit(1)), *ranges).orderBy("_block").collect()
        table = np.array([list(r) for r in found], dtype=np.float64).reshape(len(found), 2 + 2 * len(chosen))
        self.numbers = table[:, 0].astype(np.int64)
        self.low, self.high = table[:, 2 : 2 + len(chosen)], table[:, 2 + len(chosen) :]

    def _in_blocks(self, df: DataFrame, name: str) -> DataFrame:
        """The rows with their distances to the pivots, numbered by blocks of rows that lie close together."""
        pivots, penalty = self.pivots, self.code_penalty
        shape = self.vec_col, self.codes_col, self.width, self.code_width

        def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts:
                vec, codes = _features(rows, *shape)
                far = pair_distances(vec, pivots[0], codes, pivots[1], penalty)
                yield rows.assign(_to_pivots=list(far), _cell=far.argmin(axis=1), _near=far.min(axis=1))

        schema = T.StructType([*df.schema.fields]).add("_to_pivots", T.ArrayType(T.DoubleType())).add("_cell", "long").add("_near", "double")
        ranked = global_rank(df.mapInPandas(measure, schema), [F.col("_cell"), F.col("_near"), F.col(self.id_col)], "_place")
        block = F.floor((F.col("_place") - 1) / self.block_rows).alias(name)
        return write_version(ranked.select(*df.columns, "_to_pivots", block), "pivot_blocks")

    def _first_blocks(self, queries: DataFrame) -> DataFrame:
        """The queries with the ``_block`` whose distances to the pivots are most like their own."""
        numbers, middle = self.numbers, (self.low + self.high) / 2

        def choose(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts:
                own = _matrix(rows["_to_pivots"], middle.shape[1])
                unlike = np.stack([np.abs(own - m).max(axis=1) for m in middle], axis=1)
                yield rows.assign(_block=numbers[unlike.argmin(axis=1)])

        return queries.mapInPandas(choose, T.StructType([*queries.schema.fields]).add("_block", "long"))

    def further_blocks(self, queries: DataFrame) -> DataFrame:
        """One row per query and other block that may hold a row within the distance ``_reach``."""
        numbers, low, high = self.numbers, self.low, self.high

        def choose(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts:
                own = _matrix(rows["_to_pivots"], low.shape[1])
                reach = rows["_reach"].to_numpy()
                reach = reach + SLACK * (reach + own.max(axis=1, initial=0))
                for number, a, b in zip(numbers, low, high, strict=True):
                    gap = np.maximum(own - b, a - own).max(axis=1)
                    near = rows[(gap <= reach) & (rows["_block"].to_numpy() != number)]
                    if len(near):
                        yield near.assign(_block=number)

        return queries.mapInPandas(choose, queries.schema)

    def nearest(self, queries: DataFrame, k: int, exclude_col: str | None = None, payload: Sequence[str] = ()) -> DataFrame:
        """The ``k`` nearest corpus rows of every query, with the columns and ties of ``knn_join``."""
        schema = _knn_schema(queries, self.corpus, self.id_col, payload)
        search = _local_top_k(
            schema, k, self.id_col, self.vec_col, self.codes_col, self.code_penalty, exclude_col, payload, self.width, self.code_width
        )
        if not len(self.numbers):
            return _merge_top_k(queries.sparkSession.createDataFrame([], schema), k, payload)
        columns = [self.id_col, self.vec_col, *([self.codes_col] if self.codes_col else []), *([exclude_col] if exclude_col else [])]

        def searched(asked: DataFrame) -> DataFrame:
            # Fresh aliases keep the two sides of the cogroup apart.
            pairs = asked.select(F.col("_group").alias("_asking"), "_block").distinct()
            n_rows = pairs.count() * self.block_rows
            # Each corpus row is repeated for every group that asks for its block, so few rows may go to a task.
            corpus = partition_by_size(self.corpus.select("_block", *dict.fromkeys([*columns, *payload])), [self.id_col], n_rows)
            met = join_dimension(corpus, pairs, "_block")
            left = partition_by_size(asked.select("_group", "_block", *columns), ["_group", "_block"], n_rows, SEARCH_ROWS_PER_TASK)
            right = partition_by_size(met, ["_asking", "_block"], n_rows, SEARCH_ROWS_PER_TASK, in_small_tasks=True)
            found = left.groupBy("_group", "_block").cogroup(right.groupBy("_asking", "_block")).applyInPandas(search, schema)
            return write_version(found, "pivot_neighbours")

        asked = write_version(self._first_blocks(self._in_blocks(_without_gaps(queries.select(*columns), self.codes_col), "_group")), "pivot_queries")
        first = searched(asked)
        reach = first.groupBy(F.col("query_id").alias(self.id_col)).agg(F.count(F.lit(1)).alias("_n"), F.max("_qd").alias("_far"))
        within = F.when(F.col("_n") >= k, F.col("_far")).otherwise(F.lit(float("inf"))).alias("_reach")
        further = self.further_blocks(asked.join(reach, self.id_col, "left").select(*asked.columns, within))
        found = first.unionByName(searched(write_version(further, "pivot_queries")))
        return _merge_top_k(partition_by_size(found, ["query_id"], found.count()), k, payload)
