"""Exact top-k search by inner product with a pivot-distance index.

One more coordinate makes all vectors equally long, so that the largest inner product is the smallest distance.
Vectors are keyed by their nearest pivot and their distance from it, and sorted by this key into blocks: annuli
around the pivots.  A query first searches the annulus that it would lie in.  Its k-th score then bounds how
far a better vector can be, and by the triangle inequality only annuli within that reach are searched too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairway.session import cut_lineage


@dataclass(frozen=True)
class SearchSettings:
    """``pivots`` bounds the vectors that are sent to all tasks; blocks and query slices bound a task's work."""

    top: int = 5
    pivots: int = 48
    block_rows: int = 2048
    slice_rows: int = 4096


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; shorter vectors count as padded with zeros."""
    out = np.zeros((len(vectors), width))
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each lengthened vector from each pivot, whose last coordinate is the added one."""
    squares = (vectors**2).sum(axis=1)[:, None] + (extra**2)[:, None] + (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(squares - 2 * (vectors @ pivots[:, :-1].T + extra[:, None] * pivots[:, -1]), 0))


def _search(settings: SearchSettings, width: int):
    """Best scores of one slice of queries within one block."""

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        if not len(vectors) or not len(queries):
            return empty
        vectors = vectors.sort_by("vec_id")
        ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        data, want = (_matrix(x["vector"].combine_chunks(), width) for x in (vectors, queries))
        if np.abs(data).max(initial=0) * np.abs(want).max(initial=0) * width >= 2.0**53:
            data, want = data.astype(np.int64), want.astype(np.int64)
        found = []
        for i in range(0, len(asked), 512):
            scores = (want[i : i + 512] @ data.T).astype(np.int64)
            scores[asked[i : i + 512, None] == ids] = -np.iinfo(np.int64).max
            best = np.argsort(-scores, axis=1, kind="stable")[:, : settings.top]
            rows = np.repeat(np.arange(len(best)), best.shape[1])
            found.append((asked[i + rows], ids[best.ravel()], scores[rows, best.ravel()]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        own = columns[0] != columns[1]
        return pa.table({name: column[own] for name, column in zip(empty.column_names, columns, strict=True)})

    return search


def top_matches(vectors: DataFrame, is_query, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """For each row of ``vectors`` (vec_id, vector of whole numbers) where ``is_query`` holds, its best other rows.

    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id.  Queries with fewer than ``top``
    other vectors get all of them.  Null vectors take no part, and an empty table gives an empty result.  Rows that
    share a vec_id count as one, with the smallest of their vectors.
    """
    chosen = vectors.where("vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = cut_lineage(chosen.withColumn("is_query", is_query))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.pivots).toArrow()
    pivots = _matrix(chosen["vector"].combine_chunks(), width)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest - (pivots**2).sum(axis=1), 0))])

    @F.arrow_udf("array<double>")
    def distances(column: pa.Array, is_query: pa.Array) -> pa.Array:
        data = _matrix(column, width)
        extra = np.sqrt(np.maximum(longest - (data**2).sum(axis=1), 0)) * ~is_query.to_numpy(zero_copy_only=False)
        return pa.array(list(_distances(data, extra, pivots)), pa.list_(pa.float64()))

    nearest = F.array_min("far").alias("distance")
    keyed = vectors.withColumn("far", distances("vector", F.lit(False)))
    keyed = keyed.select("vec_id", "vector", "is_query", F.array_position("far", F.array_min("far")).cast("int").alias("pivot"), nearest)
    placed = keyed.repartitionByRange(1 + count // settings.block_rows, "pivot", "distance", "vec_id")
    placed = cut_lineage(placed.withColumn("block", F.spark_partition_id()))

    queries = placed.where("is_query").select(F.col("vec_id").alias("query_id"), "vector", "block")
    slices = 1 + queries.count() // settings.slice_rows
    queries = cut_lineage(queries.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(slices)).cast("int")))

    def searched(where: DataFrame) -> DataFrame:
        """Search blocks for slices of queries; a block is sent only to the slices that ask for it."""
        schema = "query_id bigint, vec_id bigint, score bigint"
        asking = where.select(F.col("block").alias("annulus"), F.col("slice").alias("part")).distinct()
        held = placed.select(F.col("block").alias("annulus"), F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"))
        return cut_lineage(held.join(asking, "annulus").groupBy("annulus", "part").cogroup(where.groupBy("block", "slice")).applyInArrow(_search(settings, width), schema))

    # A block holds few enough queries of its own for one slice.
    near = searched(queries.withColumn("slice", F.lit(0)))
    floor = near.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("found"))
    least = F.when(F.col("found") >= settings.top, F.col("least"))
    # Squares of long vectors are rounded, which moves distances by up to about a ten-millionth of the length.
    reach = F.sqrt(F.greatest(norm + longest - 2 * least, F.lit(0.0))) * (1 + 1e-9) + 1e-3 + 1e-6 * longest**0.5
    asked = queries.join(floor, "query_id", "left").withColumn("reach", F.coalesce(reach, F.lit(float("inf"))))
    asked = asked.select("query_id", "slice", "reach", F.col("block").alias("home"), F.posexplode(distances("vector", F.lit(True))))
    annuli = placed.groupBy(F.col("block").alias("annulus"), "pivot").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"))
    within = (F.col("pos") + 1 == F.col("pivot")) & (F.col("inner") <= F.col("col") + F.col("reach")) & (F.col("outer") >= F.col("col") - F.col("reach"))
    targets = asked.join(annuli, within & (F.col("annulus") != F.col("home")))
    targets = targets.select("query_id", "slice", F.col("annulus").alias("block")).distinct()
    far = searched(targets.join(queries.select("query_id", "vector"), "query_id"))

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = near.union(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.top)
    return ranked.select("query_id", "rank", "vec_id", "score")
