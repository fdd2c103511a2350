"""Operators over texts against plain Python versions that take one row, word or step at a time."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from candleworks.llm import licenses, mixing, quality, sharding, toxicity
from candleworks.llm.sharding import Shard

#: Made up for the tests.
TEXTS = [
    None, "", " \n ", "one", "  Two words", "No! No! No!\nNo? yes | 12.5% yes", "é ü\x01 x́ \t\r\n naïve",
    " ".join(f"w{i % 7}" for i in range(200)), "aa bb aa bb cc\n" * 40,
]


def plain_passages(text: str | None) -> list[np.ndarray]:
    data = (text or "").lstrip("\t\n\x0b\f\r ").encode()
    words = list(re.finditer(rb"[^\t\n\x0b\f\r ]+[\t\n\x0b\f\r ]*", data))
    out = []
    for at in range(0, max(len(words), 1), quality.PASSAGE_WORDS):
        own = words[at : at + quality.PASSAGE_WORDS]
        pairs, bare = Counter(), [m.group().rstrip(b"\t\n\x0b\f\r ") for m in own]
        for m in own:
            for i in range(m.start(), m.end()):
                pairs[(quality.KINDS[data[i - 1]] if i else 1) * 10 + quality.KINDS[data[i]]] += 1
        row = np.zeros(quality.FEATURES)
        for pair, n in pairs.items():
            row[pair] = n / pairs.total()
        for k, gap in enumerate(quality.REPEAT_GAPS):
            row[quality.PAIRS + k] = sum(a == b for a, b in zip(bare, bare[gap:])) / max(len(bare), 1)
        out.append(np.sqrt(row))
    return out


def test_quality_weighs_passages_by_attention():
    model = quality.BagModel.fresh()
    p = model.parts
    x, first = quality.passages(pa.array(TEXTS, pa.string()))
    chances = model.run(x, first)["chance"]
    for i, text in enumerate(TEXTS):
        bag = plain_passages(text)
        np.testing.assert_allclose(np.split(x, first[1:])[i], bag, atol=1e-5)
        codes = [np.tanh(row @ p["encode"] + p["encode0"]) for row in bag]
        pull = [
            math.exp(sum(p["weigh"] * np.tanh(c @ p["look"]) / (1 + np.exp(-(c @ p["gate"]))))) for c in codes
        ]
        whole = sum(w * c for w, c in zip(pull, codes)) / sum(pull)
        assert math.isclose(chances[i], 1 / (1 + math.exp(-(whole @ p["score"] + p["score0"][0]))), rel_tol=1e-4)


def test_severity_adds_the_chances_of_each_threshold(spark):
    weights = np.random.default_rng(0).normal(size=toxicity.BUCKETS)
    model = toxicity.SeverityModel(weights, np.array([-0.5, 1.0, 2.5]))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        features = set()
        for word in re.findall(r"[^\t\n\x0b\f\r ]+", lower):
            bare = word.strip(toxicity.PUNCTUATION)
            features.add(zlib.crc32(bare.encode()) % toxicity.BUCKETS)
            features |= {zlib.crc32(bare[:n].encode(), n) % toxicity.BUCKETS for n in toxicity.STEMS}
        total = sum(weights[f] for f in features)
        above = [1 / (1 + math.exp(t - total)) for t in model.thresholds]
        grades = [a - b for a, b in zip([1.0, *above], [*above, 0.0])]
        assert math.isclose(rows[i]["severity"], sum(k * c for k, c in enumerate(grades)), rel_tol=1e-9)
        assert rows[i]["grade"] == grades.index(max(grades))


def test_severity_fit_has_no_better_neighbour():
    rng = np.random.default_rng(4)
    grades = np.repeat([0, 1, 2], 60)
    row, feature = np.nonzero(rng.random((180, 6)) < 0.15 + 0.3 * grades[:, None] * (np.arange(6) < 3))
    model = toxicity.fit_severity(grades, row, feature, steps=3000)
    used = np.flatnonzero(model.weights)
    assert len(used)

    def loss(weights, thresholds):
        above = toxicity.SeverityModel(weights, thresholds).above(np.bincount(row, weights[feature], minlength=180))
        fits = np.where(grades[:, None] > np.arange(2), above, 1 - above)
        return -np.log(fits).sum() / 180 + 3e-4 * np.abs(weights).sum()

    start = np.float64(model.weights)
    best = loss(start, model.thresholds)
    for step in (-0.05, 0.05):
        for k in range(2):
            assert loss(start, model.thresholds + step * (np.arange(2) == k)) > best
        for k in used:
            moved = start.copy()
            moved[k] += step
            assert loss(moved, model.thresholds) > best


def plain_shard(key: str, shards: list[Shard]) -> int:
    path, seed = "", xxhash.xxh64_intdigest(key.encode(), 42)
    for level in ("region", "rack", "number"):
        weights = Counter()
        for s in shards:
            weights[getattr(s, level)] += s.weight
        draws = {
            b: -math.log(((xxhash.xxh64_intdigest(f"{path}/{b}".encode(), seed) >> 11) + 0.5) / 2**53) / w
            for b, w in weights.items()
        }
        chosen = min(draws, key=draws.get)
        shards, path = [s for s in shards if getattr(s, level) == chosen], f"{path}/{chosen}"
    return shards[0].number


def test_shards_follow_the_draws_of_each_level(spark):
    tree = [Shard(0, 0, 0, 2.0), Shard(1, 0, 0), Shard(2, 0, 1, 0.5), Shard(3, 1, 0), Shard(4, 1, 0, 3.0), Shard(5, 2, 0)]
    rows = spark.range(3000).select("id", sharding.shard_of(F.col("id"), tree).alias("shard")).collect()
    assert [r["shard"] for r in rows] == [plain_shard(str(r["id"]), tree) for r in rows]
    # A heavier shard only moves keys out of others into itself.
    heavier = [*tree[:4], Shard(4, 1, 0, 4.0), tree[5]]
    moved = {(r["shard"], plain_shard(str(r["id"]), heavier)) for r in rows} - {(n, n) for n in range(6)}
    assert moved and all(new in (3, 4) for _, new in moved)


@pytest.mark.parametrize("tokens", [{"a": 900, "b": 90, "c": 10}, {"a": 5, "b": 5}, {"a": 7}, {"a": 1000, None: 1}])
def test_mixing_finds_the_flattest_allowed_weights(spark, tokens):
    counted = spark.createDataFrame([(s, 1) for s, n in tokens.items() for _ in range(n)], "source string, tokens long")
    spread = math.log(max(tokens.values()) / min(tokens.values()))
    exponent = max(0.0, 1 - math.log(2) / spread) if spread else 0.0
    total = sum(n**exponent for n in tokens.values())
    rows = mixing.source_weights(counted, mixing.repetition_limit(2.0)).collect()
    assert {r["source"] for r in rows} == set(tokens)
    for r in rows:
        assert math.isclose(r["weight"], tokens[r["source"]] ** exponent / total, rel_tol=1e-6)
    assert max(r["passes"] for r in rows) <= 2 + 1e-6
    assert math.isclose(min(r["passes"] for r in rows), 1, rel_tol=1e-9)


def test_mixing_meets_a_wanted_entropy(spark):
    tokens = {"a": 900, "b": 90, "c": 10}
    counted = spark.createDataFrame([(s, n) for s, n in tokens.items()], "source string, tokens long")
    weights = [r["weight"] for r in mixing.source_weights(counted, mixing.entropy_limit(0.8)).collect()]
    assert math.isclose(-sum(w * math.log(w) for w in weights), 0.8, rel_tol=1e-6)


def test_licence_similarity_is_the_cosine_of_weighed_terms(spark):
    statements = [
        "Licensed under the MIT License.", "permission is hereby granted, free of charge, to any person",
        "copyright 2024 the authors", "-- ...", licenses.HEADERS[0][1], licenses.HEADERS[-1][1] + " and more words",
    ]
    terms = lambda text: Counter(w for w in (w.strip(".-") for w in re.split(r"[^a-z0-9.-]+", text.lower())) if w)
    # A template that stands twice under one name counts its terms twice and as one text.
    known: dict[tuple[str, str], Counter] = {}
    for name, text in licenses.templates():
        known[name, text] = known.get((name, text), Counter()) + terms(text)
    texts = {s: terms(s) for s in statements}
    all_ = [t for t in [*known.values(), *texts.values()] if t]
    idf = {w: math.log((1 + len(all_)) / (1 + n)) + 1 for w, n in Counter(w for t in all_ for w in t).items()}
    norm = lambda t: math.sqrt(sum((n * idf[w]) ** 2 for w, n in t.items()))
    want = {}
    for s, own in texts.items():
        alike = {
            k: sum(n * t[w] * idf[w] ** 2 for w, n in own.items()) / norm(own) / norm(t) for k, t in known.items() if own
        }
        best = max(alike.values(), default=0)
        if best >= 0.3:
            want[s] = (min(k[0] for k, v in alike.items() if round(v, 6) == round(best, 6)), best)
    frame = spark.createDataFrame([(s,) for s in [*statements, *statements[:2]]], "statement string")
    keys = {r["key"]: r["statement"] for r in frame.select("statement", F.sha2("statement", 256).alias("key")).collect()}
    got = {keys[r["key"]]: (r["license"], r["similarity"]) for r in licenses.similar_templates(frame, 0.3).collect()}
    assert len(want) >= 3 and got.keys() == want.keys()
    for s, (name, similarity) in want.items():
        assert got[s][0] == name and math.isclose(got[s][1], similarity, abs_tol=2e-6)
