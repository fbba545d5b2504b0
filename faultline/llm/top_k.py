"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). A score
is the sum of partial scores over ``m`` slices of the dimensions. Each slice of each candidate block
acts as a local list of partial scores.

1. Score and merge the top entries of every list. Their k-th best score is a safe cutoff, since at
   least k candidates are known to reach it.
2. Broadcast the cutoff to every block. Any candidate that reaches it has a partial score of at
   least ``cutoff / m``, so only entries at or above that uniform threshold are needed. They also
   give an upper bound on each score, which prunes most candidates.
3. Compute exact scores for the remaining candidates.

Each pair of a query block and a candidate block forms a tile, which emits at most k rows per query.
Neither input has to fit in memory, and ties add no shuffle cost.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
)

from faultline.llm.tables import store
from faultline.operators.ranking import top_n_per_key

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_MAX_SCORE_CELLS = 1 << 20
_HIT_SCHEMA = "query long, query_id long, vec_id long, score long"


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024.0,
    slices: int = 2,
    block_components: int = 1 << 22,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and the score is the integer inner
    product. Ranks start at 1, with ties broken by ascending id. Candidates with the query's own id
    are excluded, and a query with fewer than ``k`` candidates returns all of them. Each block
    contains roughly ``block_components`` vector components.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Neither queries nor candidates are deduplicated. Scores are clamped to
    the int64 range. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column, scale)
        for df in (queries, candidates)
    )
    grid = _plan_block_grid(queries, candidates, block_components)

    def search_all_tiles(queries_df: DataFrame, mask_fn: Callable) -> DataFrame:
        def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _Tile(query_block, candidate_block, k, scale, slices).best(mask_fn)

        tiles = _replicate_to_tiles(queries_df, grid, "across").cogroup(
            _replicate_to_tiles(candidates, grid, "down")
        )
        hits_df = tiles.applyInArrow(search_tile, _HIT_SCHEMA)
        return top_n_per_key(hits_df, ["query"], [desc("score"), "vec_id"], k)

    kth_best_df = search_all_tiles(queries, _Tile.list_heads).filter(
        col("position") == k
    )
    cutoffs_df = kth_best_df.selectExpr("query AS row", "score AS cutoff")
    top_k_df = search_all_tiles(
        store(queries.join(cutoffs_df, "row", "left")), _Tile.over_threshold
    )
    return top_k_df.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    vectors_df = df.select(col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall("vector", lambda x: F.abs(x.cast("double") * scale) < math.inf)
    valid_df = vectors_df.filter(isnotnull("id") & is_finite)
    return store(valid_df.withColumn("row", monotonically_increasing_id()))


def _plan_block_grid(
    queries: DataFrame, candidates: DataFrame, block_components: int
) -> dict[str, int]:
    """Return the number of query blocks (``across``) and candidate blocks (``down``).

    The grid is sized so that each tile fits in a task and all cores are used.
    """

    def count_blocks(df: DataFrame) -> int:
        (n_components,) = df.agg(count("*") * F.max(size("vector") + 1)).first()
        return math.ceil((n_components or 1) / block_components)

    n_query_blocks = count_blocks(queries)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    return {
        "across": n_query_blocks,
        "down": max(count_blocks(candidates), math.ceil(n_cores / n_query_blocks)),
    }


def _replicate_to_tiles(
    df: DataFrame, grid: dict[str, int], partition_axis: str
) -> GroupedData:
    """Hash rows into blocks along ``partition_axis`` and replicate them along the other axis."""
    for axis, n_blocks in grid.items():
        block_id = pmod(F.hash("row"), lit(n_blocks))
        all_block_ids = sequence(lit(0), lit(n_blocks - 1))
        df = df.withColumn(
            axis, block_id if axis == partition_axis else explode(all_block_ids)
        )
    return df.groupBy(*grid)


def _quantize(table: pa.Table, scale: float) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    return np.floor(np.multiply(matrix, scale, out=matrix), out=matrix)


class _Tile:
    """Scores one query block against one candidate block, processing queries in batches."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, k: int, scale: float, slices: int
    ) -> None:
        self._queries = queries
        self._k = k
        self._slices = slices
        self._query_ids = queries["id"].to_numpy()
        self._ids = candidates["id"].to_numpy()
        matrices = [_quantize(table, scale) for table in (queries, candidates)]
        self._width = min(matrix.shape[1] for matrix in matrices)
        matrices = [matrix[:, : self._width] for matrix in matrices]
        self._reach = self._width * math.prod(
            int(np.abs(matrix).max(initial=1)) for matrix in matrices
        )
        # Doubles are fast but only exact for sums below 2 ** 53. Otherwise use Python integers.
        if 4 * self._reach >= 1 << 53:
            matrices = map(np.frompyfunc(int, 1, 1), matrices)
        self._left, self._right = matrices

    def best(self, mask_fn: Callable[["_Tile", slice], np.ndarray]) -> pa.Table:
        """Return each query's top ``k`` by exact score among the candidates ``mask_fn`` selects."""
        batch_size = max(1, _MAX_SCORE_CELLS // max(1, len(self._ids)))
        hits = [np.empty((3, 0), np.int64)]
        for start in range(0, len(self._query_ids), batch_size):
            query_slice = slice(start, start + batch_size)
            mask = mask_fn(self, query_slice) & (
                self._query_ids[query_slice, None] != self._ids
            )
            query_idx, candidate_idx = np.nonzero(mask)
            candidate_ids = self._ids[candidate_idx]
            scores = self._resolve(start + query_idx, candidate_idx)
            order = np.lexsort((candidate_ids, ~scores, query_idx))
            top_k_idx = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                < self._k
            ]
            hits.append(
                np.stack([start + query_idx, candidate_ids, scores])[:, top_k_idx]
            )
        query_idx, candidate_ids, scores = np.concatenate(hits, axis=1)
        query_columns = self._queries.select(["row", "id"]).take(query_idx).columns
        return pa.table(
            [*query_columns, candidate_ids, scores],
            ["query", "query_id", "vec_id", "score"],
        )

    def list_heads(self, query_slice: slice) -> np.ndarray:
        """Phase 1: select the top ``k + 1`` entries of each list, allowing for a self-match."""
        mask = np.zeros((len(self._query_ids[query_slice]), len(self._ids)), bool)
        if len(self._ids) <= self._k:
            return ~mask
        for partial_scores in self._lists(query_slice):
            top_idx = np.argpartition(-partial_scores, self._k, axis=1)[
                :, : self._k + 1
            ]
            np.put_along_axis(mask, top_idx, True, axis=1)
        return mask

    def over_threshold(self, query_slice: slice) -> np.ndarray:
        """Phase 2: select the candidates whose score upper bound is at least the cutoff."""
        # A query with too few candidates has no cutoff, and a cutoff clamped to the int64 minimum
        # may be too high.
        raw_cutoffs = self._queries["cutoff"][query_slice].to_pylist()
        cutoffs = [
            -self._reach if cutoff in (None, _LOWEST) else cutoff
            for cutoff in raw_cutoffs
        ]
        cutoff = np.array(cutoffs, self._left.dtype).clip(
            -self._reach, 2 * self._reach
        )[:, None]
        threshold = -(-cutoff // self._slices)
        # A partial score below the threshold contributes at most threshold - 1.
        upper_bound = sum(
            np.maximum(partial_scores, threshold - 1)
            for partial_scores in self._lists(query_slice)
        )
        return upper_bound >= cutoff

    def _lists(self, query_slice: slice) -> Iterator[np.ndarray]:
        splits = (
            np.array_split(matrix, self._slices, 1)
            for matrix in (self._left[query_slice], self._right)
        )
        return (left @ right.T for left, right in zip(*splits))

    def _resolve(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        """Phase 3: compute exact scores for the given query-candidate pairs."""
        scores = np.empty(len(query_idx), np.int64)
        batch_size = max(1, _MAX_SCORE_CELLS // self._width)
        for start in range(0, len(query_idx), batch_size):
            pair_slice = slice(start, start + batch_size)
            exact_scores = (
                self._left[query_idx[pair_slice]]
                * self._right[candidate_idx[pair_slice]]
            ).sum(axis=1)
            scores[pair_slice] = np.clip(exact_scores, _LOWEST, _HIGHEST)
        return scores
