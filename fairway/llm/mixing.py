"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Every source gets a target number of words.  The mix consists of equal blocks; sources, and then the shards of
each source, receive whole numbers of blocks by highest quotients.  Within a shard the documents stand in a
seeded order and the blocks are taken from the front, going round again where a quota exceeds the shard.
Everything is built-in DataFrame functions, and windows run over sources, shards or one shard's documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.session import cut_lineage

#: A word is a run of other characters than space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources in order; ``volume`` is the mix's size relative to the input's."""

    weights: tuple[int, ...] = (3, 1, 2)
    volume: float = 1.5
    most_repeats: int = 2
    block_words: int = 32
    shard_words: int = 500_000
    seed: int = 17


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str]) -> DataFrame:
    """Sainte-Laguë: give each group's ``seats`` to its parties by the highest quotients votes / (2 j + 1).

    Adds the column ``quota``.  At a divisor d a party holds round(votes / d) seats.  One divisor that surely
    gives too few seats and one that gives enough leave about two open quotients per party, and only these
    are ranked.  Ties go to the party with the smaller ``place``.
    """
    group = Window.partitionBy(*within)
    count, total = F.count("*").over(group), F.sum(votes).over(group)

    def held(seats_at_divisor: Column) -> Column:
        share = F.greatest(seats_at_divisor, F.lit(0)) * F.col(votes) / total
        return F.when(total > 0, F.floor(share + 0.5)).otherwise(0).cast("long")

    known = parties.withColumns({"_held": held(F.col(seats) - count / 2 - 1), "_most": held(F.col(seats) + count / 2 + 1)})
    known = known.withColumn("_left", F.col(seats) - F.sum("_held").over(group))
    seat = F.when(F.col("_most") > F.col("_held"), F.sequence("_held", F.col("_most") - 1))
    quotients = known.withColumn("_seat", F.explode_outer(seat)).withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
    order = Window.partitionBy(*within).orderBy(F.col("_quotient").desc_nulls_last(), "place")
    won = quotients.withColumn("_won", (F.col("_quotient").isNotNull() & (F.row_number().over(order) <= F.col("_left"))).cast("long"))
    return won.groupBy(*parties.columns, "_held").agg(F.sum("_won").alias("_won")).select(*parties.columns, (F.col("_held") + F.col("_won")).alias("quota"))


def source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``place``, ``target`` and ``blocks`` (of the whole mix) to a table of one row per source.

    Sources are taken in code-point order, null last, and share the mix by their repeating weights.  A target
    stops at ``most_repeats`` times the source's size; what it leaves goes to the others by weight.  In order
    of (limit / weight) the stopped sources come first, so running sums find the common level.
    """
    everything = Window.partitionBy()
    weights = F.array(*map(F.lit, settings.weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = sources.withColumn("place", place).withColumn("weight", weights[(F.col("place") - 1) % len(settings.weights)])
    ranked = ranked.withColumn("most", settings.most_repeats * F.col("source_size"))
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    spare = settings.volume * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = ranked.withColumn("level", spare / open_weight)
    stopped = F.col("most") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~stopped, F.col("level"))).over(everything)
    targets = levels.withColumn("target", F.when(stopped, F.col("most")).otherwise(level * F.col("weight")).cast("double"))
    blocks = F.round(F.sum("target").over(everything) / settings.block_words).cast("long")
    return targets.select("source", "source_size", "place", "target", blocks.alias("blocks"))


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Decide how many words of each document of ``docs`` (doc_id, source, text) the mix takes.

    Returns one row per document: doc_id, size (words; null text: 0), source, source_size, target and taken.
    ``taken`` counts repeats: whole passes over the document, then its first words.  Null is a source of its
    own.  Empty documents take part with size 0, and an empty table gives an empty result.  The same input
    and seed give the same mix.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), settings)
    sources = cut_lineage(apportion(targets, "target", "blocks", []).withColumnRenamed("quota", "source_quota"))
    shard = F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), F.ceil((F.col("source_size") + 1) / settings.shard_words))
    placed = sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    placed = placed.withColumn("shard", shard).drop("_source", "blocks")
    shards = placed.groupBy(F.col("place").alias("source_place"), F.col("shard").alias("place"), "source_quota").agg(F.sum("size").alias("shard_size"))
    quotas = cut_lineage(apportion(shards, "shard_size", "source_quota", ["source_place"]))
    quotas = quotas.select(F.col("source_place").alias("place"), F.col("place").alias("shard"), "shard_size", "quota")

    in_order = Window.partitionBy("place", "shard").orderBy(F.xxhash64(F.lit(settings.seed + 1), "doc_id"), "doc_id", "size")
    words = F.least(F.col("quota") * settings.block_words, settings.most_repeats * F.col("shard_size"))
    size, start = F.col("size"), F.col("end") - F.col("size")
    part = F.least(F.greatest(F.expr("words % shard_size") - start, F.lit(0)), size)
    taken = F.when(size > 0, F.expr("words div shard_size") * size + part).otherwise(0)
    mixed = placed.join(quotas, ["place", "shard"]).withColumns({"words": words, "end": F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))})
    return mixed.select("doc_id", "size", "source", "source_size", "target", taken.cast("long").alias("taken"))


def _row_of_id(size: Column) -> Column:
    """Number of a row among those with its doc_id; rows of equal source and size may stand for each other."""
    return F.row_number().over(Window.partitionBy("doc_id").orderBy("source", size))


def apply_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: a document taken twice is two rows, one not taken is none.

    Documents stay whole: one of which the mix takes a part (at most one per shard) is rounded to the nearest
    number of copies.  Rows that share a doc_id are told
    apart by their order, so each gets its own take.
    """
    takes = mix_sources(docs, settings).withColumn("number", _row_of_id(F.col("size"))).where("2 * taken >= size AND size > 0")
    copy = F.explode(F.expr("sequence(1, cast(round(taken / size) AS int))")).alias("copy")
    numbered = docs.select("doc_id", _row_of_id(word_count(F.col("text"))).alias("number"), F.struct(*docs.columns).alias("row"))
    return numbered.join(takes.select("doc_id", "number", copy), ["doc_id", "number"]).select("row.*")
