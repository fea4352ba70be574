"""Exact de-duplication by content-defined chunk recipes.

Each text is cut into chunks where its own content says so (after the end of a sentence), so equal passages
give equal chunks wherever they stand.  Distinct chunks get verified identifiers: a 64-bit hash, plus a number
that tells apart chunks whose hashes agree but whose SHA-256 digests do not.  Two texts are equal exactly when
their ordered lists of identifiers are.  Only identifiers are shuffled; the texts are read once and never move.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.llm.selection import with_ids, without_ids
from fairway.session import cut_lineage

#: Runs of white space that count as one space when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space; null becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def content_chunks(text: Column, least: int = 512, most: int = 4096) -> Column:
    """Cut a text after the first sentence end past ``least`` characters, or at ``most``; at least one chunk."""
    pattern = rf"(?s).{{{least},{most - 1}}}?[.!?。！？]|.{{1,{most}}}"
    chunks = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.length(text) > 0, chunks).otherwise(F.array(F.lit("")))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _verified_chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk of each text: doc_id, text_sha256, place, and the chunk's verified identifier."""
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    cut = text.select("doc_id", _digest(F.col("text")).alias("text_sha256"), F.posexplode(content_chunks(F.col("text"))))
    chunks = cut_lineage(
        cut.select("doc_id", "text_sha256", "pos", F.xxhash64("col").alias("hash"), _digest(F.col("col")).alias("digest"))
    )
    distinct = chunks.select("hash", "digest").distinct()
    clashes = distinct.groupBy("hash").agg(F.sort_array(F.collect_set("digest")).alias("digests")).where(F.size("digests") > 1)
    twin = F.coalesce(F.array_position("digests", F.col("digest")), F.lit(0)).cast("int")
    return chunks.join(clashes, "hash", "left").select("doc_id", "text_sha256", "pos", F.struct("hash", twin.alias("twin")).alias("id"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose normalised texts are equal.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id of its group), ``group_size`` and
    ``text_sha256`` (binary, of the normalised text).  Null and empty texts are equal to each other.  A row
    delivered twice counts once.  An empty table gives an empty result.
    """
    ordered = F.sort_array(F.collect_set(F.struct("pos", "id")))
    recipes = _verified_chunks(docs).groupBy("doc_id", "text_sha256").agg(F.transform(ordered, lambda chunk: chunk["id"]).alias("recipe"))
    groups = cut_lineage(recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return recipes.join(groups, "recipe").select("doc_id", "keep_id", "group_size", "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts, with the smallest doc_id; columns stay as they are.

    Ids that stand in several rows are few; only their rows are told apart by text as well.
    """
    copies = cut_lineage(exact_groups(docs).where("doc_id != keep_id").select("doc_id", "text_sha256"))
    repeated = cut_lineage(docs.groupBy("doc_id").agg(F.count("*").alias("held")).where("held > 1").select("doc_id"))
    single = without_ids(docs, copies.select("doc_id").union(repeated))
    rows = with_ids(docs, repeated).join(repeated, "doc_id", "left_semi").select(
        "doc_id", _digest(normalised(F.col("text"))).alias("text_sha256"), F.struct(*docs.columns).alias("row"))
    rows = rows.join(copies, ["doc_id", "text_sha256"], "left_anti").dropDuplicates(["doc_id", "text_sha256"])
    return single.unionByName(rows.select("row.*"))
