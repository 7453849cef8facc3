"""Source audit, quality scores and clustering against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudwatch.llm import clustering, divergence, jobs, quality, toxicity
from fraudwatch.llm.common import stored

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def audited(documents, least, top):
    """(lang, source, part, item, value, rank) found the plain way."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in documents:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    rows = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = {source: c for (of, source), c in counts.items() if of == lang}
        own[None] = sum(own.values(), Counter())
        shares = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept} for s, c in own.items()}
        overall = shares.pop(None)
        for source, share in shares.items():
            pairs = sorted((-sum(gap(share[t], other[t]) for t in kept), s.encode()) for s, other in shares.items() if s != source)
            more = sorted((-gap(share[t], overall[t]), t.encode()) for t in kept if own[source][t] and share[t] > overall[t])
            for part, found in (("pair", pairs), ("term", more[:top])):
                rows += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(rows)


def test_source_audit_equals_brute_force(spark):
    draw = random.Random(3)
    stems = ["a", "ab", "abcd", "abcde", "abcdefgh", "abcdefghi", "École", "écol", "名前", "x" * 40, "x" * 70]
    rows = []
    for i in range(160):
        words = [draw.choice(stems) + draw.choice(["", "", "q", "Z"]) for _ in range(draw.randrange(12))]
        rows.append((draw.choice(["en", "en", None, ""]), draw.choice(["s1", "s2", "ß", None]), draw.choice([" ", "-", "4"]).join(words)))
    rows += [("rare", "s1", "one text only"), ("rare", "s2", None), ("en", "s9", "")]
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit(1), "docs": F.lit("x")})
    found = divergence.source_divergence(table.repartition(5), least_docs=6, top_terms=4)
    assert sorted(tuple(r) for r in found.collect()) == audited(rows, least=6, top=4)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_shares_stay_exact_beyond_64_bits(spark):
    counts = [0, 5, 8_999_999_999, 9_000_000_000, 4_000_000_000_000]
    rows = spark.createDataFrame([(n, 5_000_000_000_001, 7) for n in counts], "n long, total long, terms long")
    found = [r[0] for r in rows.select(F.expr(divergence._share("n", "total", "terms"))).collect()]
    assert found == [1 + 10**9 * (n + 2) // (5_000_000_000_001 + 14) for n in counts]


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((90, 20)).round(2)
    vectors[40:50] = vectors[0]
    rows = [(i % 80, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [1.0] * 19), (202, [None] + [1.0] * 19), (203, [math.nan] * 20), (204, [math.inf] * 20)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumns({"chunk": F.lit(1), "cluster": F.lit("x")})
    whole = clustering.integer_vectors(table, dimensions=20, scale=100)
    start = clustering.first_centroids(whole, clusters=6, seed=3)
    found, centroids = clustering.cluster_vectors(whole, start, rounds=4, width=7)

    data = np.floor(100 * vectors).astype(int)
    order = sorted(range(90), key=lambda i: (hashlib.sha256(f"3:{i % 80}".encode()).hexdigest(), data[i].tolist()))
    expected = data[order[:6]]
    for _ in range(4):
        nearest = ((data[:, None] - expected) ** 2).sum(axis=2).argmin(axis=1)
        expected = np.array([data[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else expected[c] for c in range(6)])
    distances = ((data[:, None] - expected) ** 2).sum(axis=2)
    assert centroids.tolist() == expected.tolist()
    rows = clustering.with_inertia(found, 6).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in rows) == sorted(
        (i % 80, int(d.argmin()), int(d.min())) for i, d in enumerate(distances))
    assert {r["inertia"] for r in rows} == {int(distances.min(axis=1).sum())}
    none = clustering.integer_vectors(table.limit(0), dimensions=20, scale=100)
    assert clustering.cluster_vectors(none, clustering.first_centroids(none, 6, 3), rounds=2)[0].count() == 0


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up prose, and junk of three kinds, each with its label."""
    draw, words = random.Random(11), ["stone", "river", "cloud", "green", "lamp", "seven"]
    rows = []
    for i in range(600):
        text = [draw.choice(words) + draw.choice(["", "s", "ing"]) for _ in range(30)]
        kind = i % 12
        junk = {0: [w.upper() + "!!" for w in text], 1: [w + "###" for w in text], 2: [w for w in text[:5] for _ in range(6)]}
        rows.append((i, " ".join(junk.get(kind, text)), int(kind > 2)))
    return stored(spark.createDataFrame(rows, "doc_id long, text string, quality int"), "rated")


def test_quality_of_held_out_texts(spark, rated):
    seen, unseen = rated.where("doc_id % 5 > 0"), rated.where("doc_id % 5 = 0")
    model = quality.learn_quality(seen.select("doc_id", "text"), seen.select("doc_id", "quality"), corpus=rated)
    odd = spark.createDataFrame([(900, None, 1), (901, " ", 1), (902, "x" * 3_000_000, 1)], rated.schema)
    scores = quality.score_quality(unseen.union(odd), model).collect()
    assert all(0 <= r["score"] <= 1 for r in scores)
    wrong = [r for r in scores if r["doc_id"] < 900 and (r["score"] >= 0.5) != (r["quality"] == 1)]
    assert len(wrong) <= 2
    assert model.score(None) == model.score("")


def test_quality_without_two_labels_is_their_share(rated):
    good = rated.where("quality = 1")
    for labels in (good, good.limit(0)):
        model = quality.learn_quality(good.select("doc_id", "text"), labels.select("doc_id", "quality"), corpus=good)
        assert 0.4 <= model.score("stone river") <= 1


def test_temperature_softens_overconfident_scores():
    logits, labels = np.array([8.0, 8.0, 8.0, -8.0, -8.0]), np.array([1, 1, 0, 0, 0])
    assert quality.fit_temperature(logits, labels) > 4


def test_long_words_are_read_in_slices():
    text = ("word " * 300_000) + "x" * 2_000_000 + " end"
    slices = list(quality.word_slices(text))
    assert len(slices) > 1 and sum(len(words) - 1 for words in slices) == 300_002


def test_long_runs_of_letters_count_up_to_their_end():
    """Two clauses without spaces, made up, that differ only in their last letters."""
    one, two = "今天早上我们去市场买了新鲜的蔬菜水果", "今天早上我们去市场买了新鲜的蔬菜鱼肉"
    assert set(toxicity.word_stems(one)) != set(toxicity.word_stems(two))
    assert set(toxicity.word_stems(None)) == set(toxicity.word_stems("12 !"))


def test_corpus_jobs_run_on_empty_tables(spark, scratch):
    tables = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
              "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, embedding array<float>, label int"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.audit_sources, jobs.score_quality, jobs.cluster_embeddings, jobs.score_toxicity):
        assert job(spark, scratch).count() == 0
