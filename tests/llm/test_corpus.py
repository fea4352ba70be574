"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairway.llm import exact_dedup, language, mixing, near_dedup, packing, pii, substring_dedup, toxicity, vector_search
from fairway.llm.html_text import render_html
from fairway.llm.words import window_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT = "doc_id long, text string"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words from a small vocabulary."""
    pick = random.Random(seed)
    return ["".join(pick.choice(["ba", "du", "é", "ki", "lo"]) for _ in range(pick.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    """Texts with nulls, empty and very long ones, exact copies, near copies and shared passages."""
    base, passage = prose(1, 400), prose(2, 60)
    texts = [None, "", "  \t\n", "one", "One  two", "One\ttwo", "one two", " ".join(base), "\n".join(base), " ".join(base)]
    for i in range(12):
        changed = list(base)
        for j in range(i):
            changed[(37 * j + i) % 400] = f"x{i}"
        texts.append(" ".join(changed))
    texts += [" ".join(prose(10 + i, 90) + passage[: 45 + i] + prose(30 + i, 20)) for i in range(10)]
    texts += [" ".join(prose(50, 30_000)), "a" * 50_000, "the " * 300]
    return list(enumerate(texts))


def test_exact_groups_match_normalised_texts(spark, rows):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in rows}
    groups = {text: [i for i in normal if normal[i] == text] for text in normal.values()}
    expected = {(i, groups[t][0], len(groups[t]), hashlib.sha256(t.encode()).digest()) for i, t in normal.items()}
    found = exact_dedup.exact_groups(spark.createDataFrame(rows, TEXT)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, bytes(r.text_sha256)) for r in found} == expected
    assert len(found) == len(rows)


def test_near_groups_match_all_pairs(spark, rows):
    sets = {}
    for i, text in rows:
        words = [word.lower() for word in WORD.findall(text or "")]
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    settings = near_dedup.NearSettings(shingle_words=3, percent=85, node_rows=4, block_rows=5)
    found = near_dedup.near_groups(spark.createDataFrame(rows, TEXT), settings).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}


def test_near_groups_of_a_template_span_blocks(spark):
    # Two templates share half their words, so all texts are compared but only those of one template are linked.
    common, docs = [f"c{j}" for j in range(120)], []
    for i in range(160):
        own = [f"t{i % 4 == 0}x{j}" for j in range(90)]
        docs.append((i, " ".join([*common, *own, *(f"o{i}x{j}" for j in range(10))])))
    settings = near_dedup.NearSettings(shingle_words=1, node_rows=8, block_rows=20, block_shingles=2500, loose_margin=0.5)
    found = near_dedup.near_groups(spark.createDataFrame(docs, TEXT), settings).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: int(i % 4 != 0) for i in range(160)}


def test_near_groups_keep_single_links_in_crowds(spark):
    # Each text of the crowd has one near copy that is similar to no other text.
    docs = []
    for i in range(150):
        own = [f"own{i}x{j}" for j in range(40)]
        gone = set(random.Random(i).sample(range(360), 44))
        docs.append((i, " ".join([*(f"w{j}" for j in range(360)), *own])))
        docs.append((1000 + i, " ".join([*(f"new{i}x{j}" if j in gone else f"w{j}" for j in range(360)), *own])))
    settings = near_dedup.NearSettings(shingle_words=1, node_rows=4)
    found = near_dedup.near_groups(spark.createDataFrame(docs, TEXT), settings).collect()
    assert [r.doc_id for r in found if r.component_id != 0] == [] and len(found) == 300


def test_repeats_match_all_windows(spark, rows):
    words, first, expected = {i: WORD.findall(text or "") for i, text in rows}, {}, {}
    for i, some in words.items():
        covered = [False] * len(some)
        for j in range(len(some) - 49):
            if first.setdefault(tuple(some[j : j + 50]), i) < i:
                covered[j : j + 50] = [True] * 50
        kept = " ".join(word for word, gone in zip(some, covered, strict=True) if not gone)
        expected[i] = (len(some), sum(covered), hashlib.sha256(kept.encode()).digest())
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, TEXT)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.digest)) for r in found} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 1000


def test_repeats_of_rows_delivered_twice(spark):
    passage, own = " ".join(f"p{i}" for i in range(60)), " ".join(f"q{i}" for i in range(70))
    given = [(1, passage), (1, passage), (2, f"a {passage} b"), (2, f"a {passage} b"), (3, own), (3, f"z {own}"), (4, None), (4, None)]
    found = substring_dedup.remove_repeats(spark.createDataFrame(given, TEXT)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == [(1, 60, 0), (2, 62, 60), (3, 70, 0), (4, 0, 0)]


def test_window_hashes_do_not_depend_on_place():
    words = np.arange(1, 200, dtype=np.uint64)
    again = np.concatenate([words[5:9], words])
    for length in (1, 2, 7, 25, 50):
        assert (window_hashes(again, length)[4:] == window_hashes(words, length)).all()


def test_packing_round_trip(spark, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(spark.createDataFrame(rows, TEXT), path, capacity=512).collect()
    encoder = Tokenizer.from_file(path)
    sizes = {i: len(encoder.encode(text or "", add_special_tokens=False).ids) + 1 for i, text in rows}
    assert Counter({r.doc_id: 0 for r in found}) + Counter(x for r in found for x in [r.doc_id] * r.length) == Counter(sizes)
    for number in {r.sequence_id for r in found}:
        end = 0
        for r in sorted((r for r in found if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512
    rooms: list[int] = []
    for length in sorted((r.length for r in found), reverse=True):
        fits = next((i for i, room in enumerate(rooms) if room >= length), None)
        if fits is None:
            rooms.append(512 - length)
        else:
            rooms[fits] -= length
    assert len({r.sequence_id for r in found}) <= len(rooms)


def test_apportionment_matches_highest_quotients(spark):
    votes = [53, 24, 23, 7, 1, 0]
    seats = Counter()
    for _ in range(31):
        seats[max(range(6), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))] += 1
    parties = spark.createDataFrame([(i, v, 31) for i, v in enumerate(votes)], "place long, votes long, seats long")
    assert {r.place: r.quota for r in mixing.apportion(parties, "votes", "seats", []).collect()} == {i: seats[i] for i in range(6)}


def test_mix_meets_targets(spark, rows):
    docs = spark.createDataFrame([(i, [None, "b", "a"][i % 3], text) for i, text in rows], "doc_id long, source string, text string")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r.size for r in found)
    for source in (None, "a", "b"):
        some = [r for r in found if r.source == source]
        assert sum(r.size for r in some) == some[0].source_size
        assert abs(sum(r.taken for r in some) - some[0].target) <= 32
    mixed = Counter((r.doc_id, r.text) for r in mixing.apply_mix(docs).collect())
    copies = {r.doc_id: (2 * r.taken + r.size) // (2 * r.size) for r in found if r.size}
    assert mixed == Counter({(i, text): copies[i] for i, text in rows if copies.get(i)})
    assert any(r.taken % r.size for r in found if r.size)


def test_repeated_rows_count_once(spark):
    given = [(1, "a", "one two"), (1, "a", "one two"), (2, "a", "one  two"), (2, "a", "other"), (3, "b", "third"), (3, "b", "third"), (4, "b", None)]
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(given, "doc_id long, source string, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, "a", "one two"), (2, "a", "other"), (3, "b", "third"), (4, "b", None)]


def test_mix_of_repeated_rows_meets_targets(spark):
    docs = [(i, "ab"[i % 2], " ".join(prose(i, 64))) for i in range(20)]
    docs = spark.createDataFrame(docs + docs[:9], "doc_id long, source string, text string")
    taken = mixing.mix_sources(docs).agg(F.sum("taken")).first()[0]
    mixed = mixing.apply_mix(docs).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert abs(mixed - taken) <= 64


def test_search_matches_all_inner_products(spark):
    numbers = np.random.default_rng(3).integers(-50, 50, (300, 8))
    numbers[100:200] = numbers[0]
    table = spark.createDataFrame([*((i, row.tolist()) for i, row in enumerate(numbers)), (300, None)], "vec_id long, vector array<long>")
    settings = vector_search.SearchSettings(pivots=5, block_rows=40, slice_rows=10)
    found = vector_search.top_matches(table, F.col("vec_id") % 20 == 0, settings).collect()
    expected = set()
    for i in range(0, 300, 20):
        best = sorted((-int(numbers[i] @ numbers[j]), j) for j in range(300) if j != i)[:5]
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


def test_patterns_and_field_find_personal_data(spark):
    # All names, numbers and addresses here are made up.
    text = "Write to ann@mail.example.com or (555) 555-0134; é 4111 1111 1111 1111, 10.0.0.1, +1 (555) 555-0199. Version 3.2 of 2024"
    model = pii.train_crf(pii.labelled_table())
    docs = spark.createDataFrame([(1, text), (2, None), (3, "no data")], TEXT)
    found = {r.doc_id: r.spans for r in docs.select("doc_id", pii.personal_data(F.col("text"), model).alias("spans")).collect()}
    assert [(s.kind, text[s.start : s.end], s.checked) for s in found[1]] == [
        ("email", "ann@mail.example.com", True), ("ip", "10.0.0.1", True), ("card", "4111 1111 1111 1111", True),
        ("phone", "(555) 555-0134", False), ("phone", "+1 (555) 555-0199", True),
    ]
    assert found[2] == found[3] == []


def test_languages_of_held_out_texts(spark):
    endings = {"aa": "ski", "bb": "ção", "cc": "ung"}
    docs = [(i, " ".join(word + endings[lang] for word in prose(i, 30)), lang) for i in range(240) for lang in [("aa", "bb", "cc")[i % 3]]]
    table = spark.createDataFrame([*docs, (900, None, "aa"), (901, "12 .", "bb")], "doc_id long, text string, lang string")
    model = language.train_language(table)
    found = table.where(~toxicity.learnable(F.col("doc_id")) | (F.col("doc_id") >= 900)).select("doc_id", "lang", language.predicted_language(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang == ("und" if r.doc_id >= 900 else r.lang) for r in found) and len(found) > 40


def test_toxicity_of_held_out_texts(spark):
    docs = [(i, " ".join(prose(i, 40) + (["badword"] if i % 4 == 0 else []) + prose(i + 999, 9))) for i in range(800)]
    docs = spark.createDataFrame([*docs, (900, None), (901, "")], TEXT)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    held = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    right = [(score >= model.settings.threshold) == (i % 4 == 0) for i, score in held.items() if i < 800]
    assert sum(right) / len(right) > 0.97 and 0 <= held[900] <= 1 and len(held) == 802


def test_no_text_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, ""), (3, None)], TEXT)
    held_out = next(i for i in range(1, 99) if zlib.crc32(str(i).encode()) % 4 == 2)
    for labels in ([], [(1, None)], [(held_out, 1)], [(900, 1)]):
        model = toxicity.train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.drop_toxic(docs, model).count() == 3


def test_page_layout():
    page = "<title>t</title><p>One<p>Two <b>b</b>\n x<ul><li>a<li>b</ul><table><tr><th>Name<th>N<tr><td>long<td>1</table><p hidden>no<script>x()</script>"
    assert render_html(page) == "One\n\nTwo b x\n\n- a\n- b\n\nName  N\nlong  1"
    assert render_html("") == ""


def test_tables_keep_all_text():
    assert render_html("<table><tbody><td>a<td>b</tbody></table>") == "a  b"
    assert render_html("<table><tbody>loose<tr><td>a</tbody></table>") == "loose\na"
    for wrapper in ("form", "a", "font"):
        assert render_html(f"<table><tbody><{wrapper}><tr><td>a<td>b</tr><tr><td>c<td>d</table>") == "a  b\nc  d"
    assert render_html("<table><tr><form><td>a<td><table><td>in</table><tr><td>b</form></table>end") == "a  in\nb\n\nend"
    assert render_html("<table><tbody hidden>x<tr><td>y</tbody><tbody><tr><td>a</table>") == "a"


def test_preformatted_text_keeps_its_lines():
    assert render_html("<pre><code>if x:\n    y  = 1\n\nz</code></pre>") == "if x:\n    y  = 1\n\nz"
    assert render_html("<pre>a<br>b<span> </span>c<i hidden>no</i><script>x()</script></pre>") == "a\nb c"
    assert render_html("<pre>a<div>b  c</div><div>d</div>e</pre>") == "a\nb  c\nd\ne"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string, lang string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [exact_dedup.exact_groups(docs), near_dedup.near_groups(docs), substring_dedup.remove_repeats(docs), mixing.apply_mix(docs)]
    results += [packing.pack_documents(docs, path), toxicity.drop_toxic(docs, model)]
    results += [docs.select(language.predicted_language(F.col("text"), language.train_language(docs)))]
    results += [vector_search.top_matches(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)
