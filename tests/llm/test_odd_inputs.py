"""Extra columns with clashing names, repeated rows, extreme values and unusual pages; all texts are made up."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from fairway.llm import exact_dedup, mixing, near_dedup, packing, toxicity, vector_search
from fairway.llm.html_text import render_html

EXTRA = "bucket col _row text_sha256 row number copy hash id size words".split()


@pytest.fixture()
def clashing(spark):
    """Documents with copies and a repeated row, and columns named like those that operators add."""
    texts = ["one two three", "one  two three", "four five six seven", None, "", " ".join(f"w{i}" for i in range(90)), " ".join(f"w{i}" for i in range(91))]
    rows = [(i, "ab"[i % 2], text, *[f"{name}{i}" for name in EXTRA]) for i, text in enumerate([*texts, *["more words here"] * 3])]
    columns = ["doc_id long", "source string", "text string", *[f"{name} string" for name in EXTRA]]
    return spark.createDataFrame([*rows, rows[2]], ", ".join(columns))


def test_stages_keep_extra_columns(spark, clashing):
    model = toxicity.train_toxicity(clashing, spark.createDataFrame([], "doc_id long, toxic int"))
    for kept in (toxicity.drop_toxic(clashing, model), exact_dedup.drop_exact_copies(clashing), near_dedup.drop_near_copies(clashing), mixing.apply_mix(clashing)):
        assert kept.columns == clashing.columns
        rows = kept.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in EXTRA)
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_copies(clashing).collect()) == [0, 2, 3, 5, 6, 7]


def test_packing_ignores_extra_columns(clashing, monkeypatch):
    import os

    packed = packing.pack_documents(clashing, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert packed.count() == clashing.count()


def test_search_with_large_components_and_repeated_rows(spark):
    rows = [(i, [i * 3 % 7, i]) for i in range(60)] + [(7, [0, 7])] * 3 + [(90, [5 * 10**9, 1]), (91, [-4, 2 * 10**8])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    settings = vector_search.SearchSettings(pivots=4, block_rows=9, slice_rows=3)
    found = vector_search.top_matches(table, F.col("vec_id") % 3 == 0, settings).collect()
    vectors, expected = dict(reversed(rows)), set()
    for i in (i for i in vectors if i % 3 == 0):
        best = sorted((-(vectors[i][0] * v[0] + vectors[i][1] * v[1]), j) for j, v in vectors.items() if j != i)[:5]
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_pages_without_head_and_body_tags():
    assert render_html("<head><title>x</title><p>Hello") == "Hello"
    assert render_html("<html><head><meta charset=utf-8><title>x</title>\n Hello <b>you</b>") == "Hello you"
    assert render_html("<head><style>a{}</style><script>x()</script><div>a</div></head>b") == "a\nb"
    assert render_html("<title>x</title>only text") == "only text"


def test_hidden_parts_at_any_depth():
    deep = "<div>" * 400
    page = f"{deep}a<script>x()</script><p hidden>no<b>no</b><p>b<span style='display:none'>no<span>no</span>no</span> c</div>d" + "</div>" * 300 + "e"
    assert render_html(page).split() == ["a", "b", "c", "d", "e"]
    assert render_html(f"{deep}<div hidden>no") == ""
    start = time.monotonic()
    render_html("<div><span hidden>x" * 100_000)
    assert time.monotonic() - start < 20


def test_options_stand_apart():
    assert render_html("<select><option>Red<option>Blue</select>") == "Red\nBlue"
