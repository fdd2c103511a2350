"""Operators over texts, on small made-up documents with odd rows among them."""

from __future__ import annotations

import math
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candleworks.llm import language_model, licenses, mixing, packing, quality, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, source string, score double, shard string"
#: Made up for the tests: null, empty and blank texts, repeats, non-ASCII letters, one long text.
TEXTS = [
    None, "", "  \n\t ", "one", "One two", "one two three four five", "one two three four five",
    "It's a naïve ÉTUDE, x́ 12.5%!!", "word " * 9000, "alpha beta gamma delta " * 30,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else f"s{i % 2}", 0.5, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labelled(spark):
    """Plain, shouted and insulting documents; the insults are made up."""
    rng, rows, labels = np.random.default_rng(1), [], []
    words = ["".join(rng.choice(list("aeiourst"), 5)) for _ in range(400)]
    for i in range(400):
        text, bad, poor = rng.choice(words, 60).tolist(), i % 5 == 0, i % 4 == 0
        if bad:
            text[10:40:10] = ["grobnik", "zwurstel", "grobnikette"]
            text[50:52] = ["blafft", "schnurk"] if i % 15 == 0 else text[50:52]
        line = " ".join(text)
        rows.append((i, line.upper().replace(" ", "!! ") if poor else line, "s", 0.0, ""))
        labels.append((i, int(not poor), int(bad)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_finds_insults_and_keeps_columns(docs, none, labelled):
    texts, labels = labelled
    model = toxicity.fit(texts, labels)
    assert len(model.thresholds) == 2 and model.thresholds[0] <= model.thresholds[1]
    found = {r["doc_id"] for r in toxicity.score(texts, model).where("toxic").collect()}
    assert found == set(range(0, 400, 5))
    assert toxicity.keep_harmless(docs, model).count() == len(TEXTS)
    assert toxicity.keep_harmless(docs, model).columns == docs.columns
    assert toxicity.score(none, model).count() == 0
    assert toxicity.score(docs, toxicity.fit(none, labels)).where("toxic").count() == 0


def test_quality_on_held_out_documents(docs, none, labelled):
    texts, labels = labelled
    model = quality.fit(texts, labels)
    rows = quality.score(texts, model).where("held_out").join(labels, "doc_id").collect()
    assert rows and np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r["score"] <= 1 for r in quality.score(docs, model).collect())
    assert quality.keep_good(docs, model, accept=0.0).count() == len(TEXTS)
    assert quality.score(none, quality.fit(none, labels)).count() == 0


def test_quality_gradient_matches_differences():
    rng = np.random.default_rng(0)
    x, first, label = rng.random((7, quality.FEATURES)), np.array([0, 3]), np.array([1.0, 0.0])
    model = quality.BagModel.fresh()
    model.parts = {k: v.astype(np.float64) for k, v in model.parts.items()}
    loss = lambda: -np.mean(np.log(np.abs(1 - label - model.run(x, first)["chance"])))
    for name, slope in model.slopes(x, first, label).items():
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        model.parts[name][at] += 1e-5
        high = loss()
        model.parts[name][at] -= 2e-5
        low = loss()
        model.parts[name][at] += 1e-5
        assert math.isclose((high - low) / 2e-5, slope[at], rel_tol=1e-3, abs_tol=1e-7), name


def test_packing_cuts_and_places_every_token(docs, none):
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    rows = packing.pack_texts(docs, sequence_tokens=64).collect()
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 64))
        assert [r["ids_crc32"] for r in own] == [
            zlib.crc32(np.array(ids[s : s + 64], "<u4").tobytes()) for s in range(0, len(ids), 64)
        ]
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1 + -(-sum(r["length"] for r in rows) // 64)
    assert packing.pack_texts(none).count() == 0


def test_crossover_keeps_solutions_whole():
    rng = np.random.default_rng(2)
    lengths = rng.integers(200, 600, 150)
    a, b = (packing.best_fit(lengths, rng.permutation(150), 1000) for _ in range(2))
    for _ in range(20):
        a = packing.crossover(lengths, a, b, 1000, rng)
        assert (a >= 0).all() and np.bincount(a, lengths).max() <= 1000


def test_likelihoods_match_a_direct_count(docs, none):
    training = docs.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
    counts = language_model.corpus_counts(training)
    model = language_model.train(training, counts)
    model.common = {}  # all counts come from the join
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(TEXTS)}
    seen = Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    size = sum(seen.values())
    rows = language_model.score(docs, model, counts).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = words[r["doc_id"]]
        base = sum(math.log10((seen[w] + 1) / (size + len(seen) + 1)) for w in own)
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), size)
        assert r["n_known"] == sum(seen[w] > 0 for w in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    empty = language_model.corpus_counts(none)
    assert language_model.score(none, language_model.train(none, empty), empty).count() == 0


def test_new_shard_takes_rows_only_into_itself(spark, docs, none):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.place(many, sharding.even_tree(16), sharding.even_tree(17), run_rows=20).collect()
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {16}
    for shard in range(16):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own))) and 200 < len(own) < 430
    assert {(r["size"], r["text_crc32"]) for r in rows} == {(3, zlib.crc32("é".encode()))}
    assert sharding.place(docs, sharding.even_tree(3), sharding.even_tree(4)).count() == len(TEXTS)
    assert sharding.place(none, sharding.even_tree(3), sharding.even_tree(4)).count() == 0


def test_weights_share_out_documents(spark):
    tree = [sharding.Shard(0, 0, 0, 3.0), sharding.Shard(1, 0, 1, 1.0), sharding.Shard(2, 1, 0, 0.0)]
    rows = spark.range(4000).select(sharding.shard_of(F.col("id"), tree).alias("s")).groupBy("s").count().collect()
    share = {r["s"]: r["count"] / 4000 for r in rows}
    assert set(share) == {0, 1} and abs(share[0] - 0.75) < 0.03


def test_mixing_repeats_small_sources_within_the_limit(spark, docs, none):
    rows = [(i, "w " * 9, "big" if i % 10 else "small", 0.0, "") for i in range(2000)]
    texts = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(texts, block_documents=20).groupBy("source").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n"), F.first("weight").alias("weight")
    )
    found = {r["source"]: r for r in mixed.collect()}
    assert found["big"]["copies"] == 1800 and 390 <= found["small"]["copies"] <= 400
    total = sum(r["copies"] for r in found.values())
    assert all(abs(r["copies"] / total - r["weight"]) < 0.01 for r in found.values())
    assert mixing.mixed(texts).count() == total or abs(mixing.mixed(texts).count() - total) <= 2
    assert mixing.mixed(docs).select("doc_id").distinct().count() == len(TEXTS)
    assert mixing.mixed(none).count() == 0


def test_entropy_target(spark):
    counted = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    weights = [r["weight"] for r in mixing.source_weights(counted, mixing.entropy_limit(0.9)).collect()]
    assert math.isclose(-sum(w * math.log(w) for w in weights), 0.9, abs_tol=1e-6)


def test_simhash_links_all_close_fingerprints(spark, docs, none):
    rng = np.random.default_rng(4)
    seeds = rng.integers(0, 1 << 62, 40)
    prints = {int(s) for s in seeds}
    for s in seeds[:20]:  # chains and clusters of close fingerprints
        for _ in range(12):
            s = int(s) ^ (1 << int(rng.integers(0, 62))) ^ (1 << int(rng.integers(0, 62)))
            prints.add(s)
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "bits long"), group_limit=4)
    root = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    want = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and want[b] < want[a]:
                    want[a], changed = want[b], True
    assert all(root.get(p, p) == want[p] for p in prints)


def test_near_duplicates_of_odd_texts(docs, none):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i]["component_id"] for i in (0, 1, 2)] == [0, 0, 0]
    assert rows[0]["fingerprint"] == "0" * 16 and rows[6]["component_id"] == 5
    kept = {r["doc_id"] for r in simhash.keep_one_each(docs).collect()}
    assert kept == {i for i, r in rows.items() if r["component_id"] == i}
    assert simhash.near_duplicates(none).count() == 0


def test_files_take_the_licence_of_the_nearest_directory(spark):
    files = [
        (1, "lib/LICENSE", "Released under the MIT License."),
        (2, "lib/sub/a.c", "int x;"),
        (3, "lib/sub/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        (4, "lib/sub/deep/b.c", None),
        (5, "lib/c.c", "code\nThis work is licensed under the GNU General Public License, version 3.\n"),
        (6, "other/d.c", "a licence is mentioned here, that is all"),
        (7, None, ""),
    ]
    rows = licenses.file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    found = {r["doc_id"]: (r["license"], r["origin"], r["licensed_by"]) for r in rows}
    assert found == {
        1: ("MIT", "stated", None), 2: ("Apache-2.0", "inherited", "lib/sub"), 3: ("Apache-2.0", "stated", None),
        4: ("Apache-2.0", "inherited", "lib/sub"), 5: ("GPL-3.0", "stated", None), 6: (None, None, None),
        7: (None, None, None),
    }


def test_whole_licence_texts_and_headers_are_recognised(spark):
    full = {k: t for k, t in licenses.templates() if len(t) > 600}
    held = "Copyright (c) 2020 The Authors\nAll rights reserved.\n\n"  # made up for the test
    gnu = "".join(licenses.GNU_HEADER).format("Affero General Public License", "3")
    comment = lambda text, mark: "\n".join(f"{mark} {line}" for line in textwrap.wrap(text, 60))
    files = {
        **{f"{k}/LICENSE": (k, held + "\n\n".join(textwrap.fill(p, 50) for p in t.split("\n\n"))) for k, t in full.items()},
        "a/tag.c": ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
        "a/later.c": ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;"),
        "a/affero.py": ("AGPL-3.0", "#!/bin/python\n" + comment(gnu, "#") + "\nx = 1\n"),
        "a/two.c": ("BSD-2-Clause", "/*\n" + held + full["BSD-2-Clause"] + "*/\nint x;"),
        "a/title.md": ("MIT", "A tool\n\nMIT License\n"),
        "MIT/deep/none.c": ("MIT", "int x;"),
    }
    rows = [(i, path, text) for i, (path, (_, text)) in enumerate(files.items())]
    found = licenses.file_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == {path: k for path, (k, _) in files.items()}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made up: one id stands on a copy and on a text of its own, and one text comes twice under one id.
    copy, own, twice = "a copied text of eight words in all", "a text that stands alone here", "this one was delivered two times"
    rows = [(1, copy, "x"), (2, copy, "y"), (2, own, "z"), (3, twice, "v"), (3, twice, "v"), (None, copy, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert sorted(text for _, text, _ in found) == sorted([copy, own, twice]) and set(found) <= set(rows)


def test_quality_uses_every_passage_of_its_sample(spark):
    # Made up: two long documents, of which the bound lets in one.
    docs = spark.createDataFrame([(i, "word " * 64 * 100) for i in range(1, 9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(1, 9)], "doc_id long, quality int")
    sample = quality.training_sample(docs, labels, documents=4, size=5 * 64 * 100)
    assert sample.count() == 1
    (bag,) = quality.training_bags(docs, sample).collect()
    assert len(bag["passages"]) == 100 * quality.FEATURES * 2
