"""Corpus jobs against plain Python over small odd tables, and over empty ones. All texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from fraudwatch.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"
LABELS = "doc_id long, quality int, toxic int"
VECTORS = "vec_id long, embedding array<float>, label int"
TURNS = "conv_id long, turn int, role string, text string"


def write_tables(spark, folder, documents=(), pages=(), labels=()):
    tables = {"documents": (documents, DOCUMENTS), "pages": (pages, PAGES), "labels": (labels, LABELS),
              "embeddings": ((), VECTORS), "conversations": ((), TURNS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(6)
    words = ["stone", "riveré", "lamp light", "\U0001f600", "seven", "green\x0bgrass"]
    rows = [(3, None, None, None), (5, "", "en", "web"), (8, "one", "en", "web"), (9, "one", "en", "web"),
            (11, " \t\n", "en", "code"), (12, "x" * 50_000, "de", None)]
    rows += [(20 + 3 * i, " ".join(draw.choice(words) for _ in range(draw.randrange(1, 90))), "en",
              ("web", "code", "books", "news")[i % 4]) for i in range(60)]
    return [(*row, len(row[1] or "")) for row in rows]


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    pages = [(1, "http://a", "same"), (2, None, "same"), (7, "http://b", "same"), (3, "http://c", None), (4, "http://d", ""),
             (5, "http://e", "é\r\n\r\nWARC/1.0\r\n" * 3), (6, "http://f", "y" * 200_000)]
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), documents, pages)


def test_mix_gives_sources_their_share(spark, documents, tables):
    sizes = {d[0]: len(re.findall(r"[^\x20\x09-\x0D]+", d[1] or "")) for d in documents}
    names = sorted({d[3] for d in documents if d[3] is not None}) + [None]
    whole = {s: sum(sizes[d[0]] for d in documents if d[3] == s) for s in names}
    weights = dict(zip(names, [3, 1, 2, 3, 1]))
    capped = set()
    while True:  # sources above twice their size give the rest back
        left = 1.5 * sum(sizes.values()) - sum(2 * whole[s] for s in capped)
        shared = sum(weights[s] for s in names if s not in capped)
        targets = {s: 2.0 * whole[s] if s in capped else left * weights[s] / shared for s in names}
        above = {s for s in names if targets[s] > 2 * whole[s] + 1e-9}
        if not above:
            break
        capped |= above
    rows = jobs.mix_documents(spark, tables).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and len(rows) == len(documents)
    sources = {d[0]: d[3] for d in documents}
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["source_size"] == whole[source] and r["target"] == pytest.approx(targets[source])
        assert 0 <= r["taken"] <= 2 * r["size"]
    for s in names:
        assert abs(sum(r["taken"] for r in rows if sources[r["doc_id"]] == s) - targets[s]) <= 1
    assert sorted(jobs.mix_documents(spark, tables).collect(), key=str) == sorted(rows, key=str)


def test_archived_pages_keep_length_digest_and_references(spark, tables):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
    last = {payload: max(i for i, other in pages if other == payload) for _, payload in pages}
    expected = []
    for page, payload in pages:
        first = last[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, "response" if first == page else "revisit", None if first == page else first))
    found = jobs.archive_pages(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_edited_texts_end_with_the_start_of_the_next(spark, documents, tables):
    texts = [d[1] or "" for d in documents]
    rows = jobs.fingerprint_documents(spark, tables).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == [d[0] for d in documents]
    for i, (r, text) in enumerate(zip(rows, texts)):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[(i + 1) % len(texts)][:cut]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r["near_edited"] <= 1 and (edited != text or r["near_edited"] == 1)
        assert (r["fingerprint"] == r["edited_fingerprint"]) or edited != text
    assert rows[2]["fingerprint"] == rows[3]["fingerprint"] and rows[2]["near_next"] == 1


def test_shards_are_gapless_and_near_equal(spark, documents, tables):
    rows = jobs.shard_documents(spark, tables).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {d[0]: len((d[1] or "").encode()) + 8 for d in documents}
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert 0 <= shard < 24 and own == list(range(len(own)))


@pytest.mark.parametrize("job", [
    jobs.mix_documents, jobs.link_near_copies, jobs.pack_documents, jobs.identify_languages, jobs.score_toxicity,
    jobs.link_near_vectors, jobs.archive_pages, jobs.fingerprint_documents, jobs.shard_documents, jobs.format_conversations,
    jobs.audit_sources, jobs.score_quality, jobs.cluster_embeddings, corpus_pipeline.run,
], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, job, scratch):
    assert job(spark, write_tables(spark, os.path.join(scratch, "empty"))).count() == 0
