"""Near-duplicate groups by a chosen-path set similarity join.

A document is the set of its word shingles, summarised by minwise tokens: two documents share each token with
a probability equal to their Jaccard similarity.  Every tree sends a document down a path on which each node
chooses the token to branch by.  At its end, small nodes are compared exhaustively by their tokens; larger ones
stay together as they are.  Independent trees repeat this, so that similar documents meet in one of them almost surely.
This gives loose groups; inside each, links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.llm.components import connected_components
from fairway.llm.selection import with_ids, without_ids
from fairway.llm.words import mix, window_hashes, word_hashes
from fairway.session import cut_lineage


@dataclass(frozen=True)
class NearSettings:
    """Documents are linked when 100 * intersection >= ``percent`` * union of their ``shingle_words``-word shingles.

    Paths are ``depth`` tokens long, and there are as many trees as it takes for a pair at the threshold to meet
    in one of them with probability ``recall``.  Nodes above ``node_rows`` form one loose group each, because
    branching again would part similar documents.  Loose groups are confirmed in blocks of about ``block_rows``
    documents, or fewer where these hold more than ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    tokens: int = 64
    recall: float = 0.9999
    depth: int = 5
    node_rows: int = 512
    block_rows: int = 500
    block_shingles: int = 1_000_000
    loose_margin: float = 0.22

    @property
    def trees(self) -> int:
        """Number of trees.  All choose among the same tokens, of which a pair at the threshold shares a varying number."""
        shared, similar = np.arange(self.tokens + 1), self.percent / 100
        chances = np.array([comb(self.tokens, k) * similar**k * (1 - similar) ** (self.tokens - k) for k in shared])
        parted = 1 - (shared / self.tokens) ** self.depth
        return next(trees for trees in count(1) if chances @ parted**trees <= 1 - self.recall)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words has its whole sequence as one."""
    for part in word_hashes(texts, lower=True):
        for start, end in zip(part.bounds[:-1], part.bounds[1:], strict=True):
            words = part.hashes[start:end]
            yield np.unique(mix(window_hashes(words, min(length, len(words))))) if len(words) else words


def _sketch(settings: NearSettings):
    """Set size, a 128-bit key of the set, and its minwise tokens."""
    random = np.random.default_rng(7)
    scale, shift = (random.integers(1, 2**63, settings.tokens, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))

    def tokens(shingles: np.ndarray) -> bytes:
        low = np.full(settings.tokens, 2**64 - 1, dtype=np.uint64)
        for i in range(0, len(shingles), 1024):
            low = np.minimum(low, (shingles[i : i + 1024, None] * scale + shift).min(axis=0))
        return (low >> np.uint64(32)).astype(np.uint32).tobytes()

    @F.arrow_udf("struct<n_shingles: bigint, key: binary, tokens: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, keys, rows = [], [], []
        for shingles in shingle_sets(texts, settings.shingle_words):
            sizes.append(len(shingles))
            keys.append(np.array([shingles.sum(dtype=np.uint64), mix(shingles + np.uint64(1)).sum(dtype=np.uint64)]).tobytes())
            rows.append(tokens(shingles) if len(shingles) else b"")
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.binary())], names=["n_shingles", "key", "tokens"])

    return sketch


def _branch(settings: NearSettings):
    """Follow each path over ``depth`` tokens, each chosen by the node that the path has reached."""

    @F.arrow_udf("bigint")
    def branch(paths: pa.Array, tokens: pa.Array) -> pa.Array:
        at = paths.to_numpy(zero_copy_only=False).view(np.uint64)
        table = np.frombuffer(b"".join(tokens.to_pylist()), dtype=np.uint32).reshape(-1, settings.tokens)
        for _ in range(settings.depth):
            chosen = table[np.arange(len(at)), (mix(at) % np.uint64(settings.tokens)).astype(np.int64)]
            at = mix(at * np.uint64(3) + chosen)
        return pa.array(at.view(np.int64), pa.int64())

    return branch


def _similar_in_nodes(settings: NearSettings):
    """Links (a, b) that join the documents of each node whose tokens agree often enough."""
    least = settings.tokens * (settings.percent / 100 - settings.loose_margin)

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(nodes: pa.Array) -> pa.Array:
        out = []
        for node in nodes:
            ids = node.values.field("doc_id").to_numpy()
            table = np.frombuffer(b"".join(node.values.field("tokens").to_pylist()), dtype=np.uint32).reshape(len(ids), -1)
            groups = linked_groups(len(ids), lambda i, rest: (table[rest] == table[i]).sum(axis=1) >= least)
            out.append([{"a": a, "b": ids[group].min()} for group in groups for a in ids[group]])
        return pa.array(out, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))

    return links


def linked_groups(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[list[int]]:
    """Groups of two or more among ``count`` items that ``linked`` connects, found by breadth-first search.

    ``linked(i, rest)`` tells which of the items ``rest`` are linked to item i.  Every item is compared with
    all items not reached yet, so no connection is missed.
    """
    rest = np.arange(count)
    while len(rest):
        group, rest = [int(rest[0])], rest[1:]
        for item in group:
            near = linked(item, rest)
            group += rest[near].tolist()
            rest = rest[~near]
        if len(group) > 1:
            yield group


def _loose_links(sets: DataFrame, settings: NearSettings) -> DataFrame:
    """Links between documents of ``sets`` (doc_id, tokens) that look similar or share a large node."""
    roots = F.explode(F.array(*(F.lit(tree).cast("bigint") for tree in range(settings.trees)))).alias("path")
    rows = cut_lineage(sets.select("doc_id", "tokens", roots).select("doc_id", _branch(settings)("path", "tokens").alias("path")))
    nodes = cut_lineage(rows.groupBy("path").agg(F.count("*").alias("held"), F.min("doc_id").alias("first")).where("held > 1"))
    members = rows.join(nodes, "path")
    small = members.where(F.col("held") <= settings.node_rows).join(sets, "doc_id")
    node = small.groupBy("path").agg(F.collect_list(F.struct("doc_id", "tokens")).alias("node"))
    similar = cut_lineage(node.select(F.explode(_similar_in_nodes(settings)("node"))).select("col.*").distinct())
    return similar.union(members.where(F.col("held") > settings.node_rows).select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def _confirm(settings: NearSettings):
    """Links (a, b) among the documents of one block pair, confirmed on their full shingle sets."""

    def confirm(rows: pa.Table) -> pa.Table:
        ids, sets = rows["doc_id"].to_numpy(), list(shingle_sets(rows["text"].combine_chunks(), settings.shingle_words))
        sizes, starts = np.array([len(x) for x in sets]), np.cumsum([0, *map(len, sets)])
        _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.zeros(shingles.max() + 1, dtype=np.int64)

        def linked(item: int, rest: np.ndarray) -> np.ndarray:
            own = shingles[starts[item] : starts[item + 1]]
            held[own] = 1
            close = rest[(100 * np.minimum(sizes[rest], sizes[item]) >= settings.percent * np.maximum(sizes[rest], sizes[item]))]
            common = np.array([held[shingles[starts[i] : starts[i + 1]]].sum() for i in close], dtype=np.int64)
            held[own] = 0
            same = close[100 * common >= settings.percent * (sizes[close] + sizes[item] - common)]
            return np.isin(rest, same)

        groups = [ids[group] for group in linked_groups(len(ids), linked)]
        lows = [np.full(len(group), group.min()) for group in groups]
        empty = np.empty(0, dtype=np.int64)
        return pa.table({"a": np.concatenate([empty, *groups]), "b": np.concatenate([empty, *lows])})

    return confirm


def _confirmed_links(docs: DataFrame, members: DataFrame, settings: NearSettings) -> DataFrame:
    """Confirmed links (a, b) within each group of ``members`` (doc_id, component_id, n_shingles, open).

    The group's documents are dealt to blocks, and pairs of blocks are compared.  Every open document meets all
    others of its group; documents that are not open do not meet each other.
    """

    def blocks(some: Column) -> Column:
        rows, shingles = F.count_if(some) / settings.block_rows, F.sum(F.when(some, F.col("n_shingles"))) / settings.block_shingles
        return F.ceil(F.greatest(rows, shingles)).cast("int")

    sizes = cut_lineage(members.groupBy("component_id").agg(blocks(F.col("open")).alias("opened"), blocks(~F.col("open")).alias("closed")))
    number = F.xxhash64("doc_id")
    block = F.when(F.col("open"), F.pmod(number, F.col("opened"))).otherwise(F.col("opened") + F.pmod(number, F.col("closed")))
    met = F.when(F.col("open"), F.col("opened") + F.col("closed")).otherwise(F.col("opened"))
    other = F.explode(F.sequence(F.lit(0), met - 1)).alias("other")
    dealt = members.join(sizes.where("opened > 0"), "component_id").select("doc_id", "component_id", block.cast("int").alias("block"), other)
    dealt = dealt.select("doc_id", "component_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    texts = with_ids(docs.select("doc_id", "text"), members).join(dealt, "doc_id")
    return cut_lineage(texts.groupBy("component_id", "low", "high").applyInArrow(_confirm(settings), "a bigint, b bigint"))


def _links_in_groups(docs: DataFrame, loose: DataFrame, settings: NearSettings) -> DataFrame:
    """Links that connect whatever is linked within the groups of ``loose`` (doc_id, component_id, n_shingles).

    All documents of a group first meet a block of it, chosen by hash.  In a group made from one template this
    already connects nearly all, so that only the documents left apart from the largest part are compared with the rest.
    """
    sizes = loose.groupBy("component_id").agg(F.count("*").alias("held"))
    parts = F.ceil(F.col("held") / settings.block_rows)
    members = loose.join(sizes, "component_id").withColumn("open", F.pmod(F.xxhash64("doc_id", F.lit("first")), parts) == 0)
    members = cut_lineage(members)
    links = _confirmed_links(docs, members.drop("held"), settings)

    large = members.where(F.col("held") > settings.block_rows).drop("held", "open")
    if large.isEmpty():  # every document has met all others of its group
        return links
    reached = connected_components(links.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi"))
    large = large.join(reached.withColumnRenamed("component_id", "part"), "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    large = cut_lineage(large)
    held = large.groupBy("component_id", "part").agg(F.count("*").alias("held"))
    largest = held.groupBy("component_id").agg(F.max_by("part", F.struct("held", "part")).alias("largest"))
    apart = large.join(largest, "component_id").select("doc_id", "component_id", "n_shingles", (F.col("part") != F.col("largest")).alias("open"))
    return links.union(_confirmed_links(docs, cut_lineage(apart), settings))


def near_groups(docs: DataFrame, settings: NearSettings = NearSettings()) -> DataFrame:
    """Groups of linked documents among ``docs`` (doc_id, text).

    Returns one row per document: doc_id, n_shingles and component_id, the smallest id that links lead to.
    Documents with equal sets stand in as one, so large groups of copies cost one row each.  A document
    without words is linked with nothing, and an empty table gives an empty result.
    """
    sketches = cut_lineage(docs.select("doc_id", _sketch(settings)("text").alias("sketch")).select("doc_id", "sketch.*"))
    filled = sketches.where("n_shingles > 0")
    sets = cut_lineage(filled.groupBy("key", "n_shingles").agg(F.min("doc_id").alias("first")))
    firsts = filled.join(sets.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", "tokens")
    loose = connected_components(_loose_links(cut_lineage(firsts), settings))
    loose = cut_lineage(loose.join(sets.select(F.col("first").alias("doc_id"), "n_shingles"), "doc_id"))
    groups = connected_components(_links_in_groups(docs, loose, settings)).withColumnRenamed("doc_id", "first")

    first = sketches.join(sets, ["key", "n_shingles"], "left").join(cut_lineage(groups), "first", "left")
    return first.select("doc_id", "n_shingles", F.coalesce("component_id", "first", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, settings: NearSettings = NearSettings()) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; columns stay as they are."""
    return without_ids(docs, cut_lineage(near_groups(docs, settings).where("doc_id != component_id").select("doc_id")))
