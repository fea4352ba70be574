"""Runnable jobs over a tables folder, each one operator applied to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm.exact_dedup import exact_groups
from fairway.llm.html_text import visible_text
from fairway.llm.importance import resample
from fairway.llm.language import predicted_language, train_language
from fairway.llm.licenses import license_notices
from fairway.llm.mixing import mix_sources
from fairway.llm.near_dedup import NearSettings, near_groups
from fairway.llm.packing import pack_documents
from fairway.llm.phrases import collocations
from fairway.llm.pii import KINDS, labelled_table, personal_data, train_crf
from fairway.llm.substring_dedup import remove_repeats
from fairway.llm.toxicity import learnable, toxicity_score, train_toxicity
from fairway.llm.vector_search import top_matches


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def hexadecimal(digest: str):
    """Lower-case text of a binary digest."""
    return F.lower(F.hex(digest))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much personal data it holds and where."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data(F.col("text"), train_crf(labelled_table())).alias("all"))
    found = found.withColumn("base", F.filter("all", lambda span: span["checked"]))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, KINDS)
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("all").alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its predicted language, from a model trained on three quarters of the ids."""
    docs = read(spark, tables_dir, "documents")
    model = train_language(docs.select("doc_id", "text", "lang"))
    found = docs.select("doc_id", predicted_language(F.col("text"), model).alias("found"))
    held_out = (~learnable(F.col("doc_id"))).alias("held_out")
    return found.select("doc_id", held_out, F.col("found.lang").alias("lang_pred"), "found.score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays among equal texts, the group's size and the text's digest."""
    groups = exact_groups(read(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return groups.select("doc_id", "keep_id", "group_size", kept, hexadecimal("text_sha256").alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of near copies by three-word shingles at a similarity of 0.85."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    groups = near_groups(docs, NearSettings(shingle_words=3, percent=85))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words that a mix of sources at target weights takes from it."""
    mix = mix_sources(read(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product, in steps of 1/256."""
    table = read(spark, tables_dir, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_matches(table.where(usable).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every web page, its visible text, laid out as a reader sees it."""
    pages = read(spark, tables_dir, "pages")
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words are left without passages that an earlier document holds."""
    rest = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_words", "n_removed", hexadecimal("digest").alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the probability that it is toxic, from a model trained on the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read(spark, tables_dir, "labels").select("doc_id", "toxic"))
    scores = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    predicted = (F.col("score") >= model.settings.threshold).cast("int").alias("predicted")
    return scores.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "score", predicted)


def phrase_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most from their parts."""
    return collocations(read(spark, tables_dir, "documents").select("lang", "text"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the licences that its phrases and notices name, and where the phrases stand."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", license_notices(F.col("text")).alias("found")).select("doc_id", "found.*")

    def listed(*labels: str):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    places = [F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word")]
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), *places,
        listed("phrases.label").alias("base_labels"), listed("phrases.label", "notices.label").alias("labels"), score.alias("score"),
    )


def benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its likeness to the benchmark texts and its place in a draw of a quarter of the documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = resample(docs, read(spark, tables_dir, "benchmark").select("text"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
