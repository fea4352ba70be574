"""Pick documents by id without moving the texts of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.session import cut_lineage

#: Ids are hashed into this many buckets.  The buckets in use are at most this many small numbers, whatever
#: the number of ids, so the table that is broadcast has a fixed bound.
BUCKETS = 1 << 20


def _bucket(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS))


def _used_buckets(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids.select(_bucket(F.col("doc_id")).alias("bucket")).distinct())


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` that share a bucket with one of ``ids`` (doc_id): all that match, and few others.

    A join on doc_id that follows shuffles only these rows' texts.
    """
    used = _used_buckets(ids)
    return docs.join(used, _bucket(docs["doc_id"]) == used["bucket"], "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not among ``ids`` (doc_id); only rows in shared buckets are shuffled."""
    used = _used_buckets(ids)
    clear = docs.join(used, _bucket(docs["doc_id"]) == used["bucket"], "left_anti")
    return clear.unionByName(with_ids(docs, ids).join(ids, "doc_id", "left_anti").select(docs.columns))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with one row for each doc_id, the one with the smallest text; only repeated rows are shuffled."""
    repeated = cut_lineage(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    once = with_ids(docs, repeated).join(repeated, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    return without_ids(docs, repeated).unionByName(once)
