"""Corpus operators against brute force and round trips. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fraudwatch.llm import (
    chat, fingerprints, langid, mixing, neardup, nearvectors, packing, sharding, toxicity, warc,
)
from fraudwatch.llm.common import stored

WORDS = ["alpha", "beta", "gamma", "delta", "stone", "river", "cloud", "lamp", "green", "seven"]


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


def odd_documents(spark):
    """Near and exact copies, nulls, blanks, a repeated row and a column named like an internal one."""
    base = prose(1, 200)
    edited = base.replace(base.split()[100], "changed", 1)
    rows = [(1, base), (2, edited), (3, base.upper()), (4, prose(2)), (5, None), (6, ""), (7, " \n"), (8, "one"),
            (9, "ONE"), (4, prose(2)), (None, prose(3)), (10, "x" * 100_000)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"source": F.when(F.col("doc_id") > 3, "b").otherwise(F.lit("a")), "n": F.lit(0), "row": F.lit(7)})


def test_near_copies_form_one_component(spark):
    found = neardup.jaccard_components(odd_documents(spark), size=3, percent=90).collect()
    parts = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == 12
    assert parts == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, None: None}
    kept = neardup.keep_one_of_each(odd_documents(spark), size=3, percent=90)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10]
    assert neardup.jaccard_components(odd_documents(spark).limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark):
    draw, texts = random.Random(5), []
    for family in range(12):
        words = prose(family, 80).split()
        for _ in range(8):
            copy = [w if draw.random() > 0.02 else "edit%d" % draw.randrange(9999) for w in words]
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in (t.split() for t in texts)]
    parent = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if 100 * len(one & two) >= 85 * len(one | two):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in neardup.jaccard_components(rows, 3, 85).collect()}
    assert found == dict(enumerate(parent))


def test_targets_share_what_full_sources_leave():
    targets = mixing.share_targets([10, 100, 100], [3, 1, 2], 150, 2)
    assert targets[0] == 20 and targets[2] == pytest.approx(2 * targets[1]) and sum(targets) == pytest.approx(150)


def test_mix_takes_each_target(spark):
    taken = mixing.taken_words(odd_documents(spark), F.coalesce(F.length("text"), F.lit(0)), (3.0, 1.0), 1.5, 2.0)
    rows = taken.collect()
    assert len(rows) == 12 and all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in ("a", "b"):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1


def test_schedule_spreads_sources_evenly(spark):
    slots = [r["source_index"] for r in mixing.slot_schedule(spark, [60, 30, 10]).orderBy("position").collect()]
    assert [slots.count(i) for i in range(3)] == [60, 30, 10]
    assert all(4 <= slots[i : i + 10].count(0) <= 8 for i in range(0, 100, 10))


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = odd_documents(spark).where("doc_id is not null")
    placed = packing.pack_documents(documents, path, window=64, keep_ids=True)
    rows = placed.collect()
    plain = Tokenizer.from_file(path)
    expected = sorted((r["doc_id"], plain.encode(r["text"] or "", add_special_tokens=False).ids + [2]) for r in documents.collect())
    cut = sorted((d, s, ids[s : s + 64]) for d, ids in expected for s in range(0, len(ids), 64))
    assert sorted((r["doc_id"], r["start"], r["ids"]) for r in rows) == cut
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    whole = packing.assemble_sequences(placed, window=64).collect()
    assert all(len(r["ids"]) == 64 for r in whole)


def test_patterns_use_each_piece_once_with_little_padding():
    draw = np.random.default_rng(3)
    counts = {int(n): int(c) for n, c in zip(*np.unique(draw.integers(1, 4097, 20_000), return_counts=True))}
    patterns = packing.solve_patterns(counts)
    used = {}
    for pattern in patterns:
        assert sum(n * m for n, m in pattern.parts) <= 4096
        for n, m in pattern.parts:
            used[n] = used.get(n, 0) + m * pattern.repeats
    assert used == counts
    assert sum(n * c for n, c in counts.items()) / sum(p.repeats for p in patterns) / 4096 > 0.97


def test_archives_round_trip_over_small_splits(spark, scratch):
    pages = [(1, "http://a/\n", "same"), (2, None, "same"), (3, "http://c", ""), (4, "http://d", prose(1, 4000)), (None, "e", "é")]
    rows = spark.createDataFrame(pages, "page_id long, url string, payload string")
    archives = warc.write_archives(warc.link_repeats(rows), f"file://{scratch}/archives")
    found = warc.read_archives(archives, split_bytes=300, payloads=True).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found) == [
        (0, "response", None), (1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None)]
    texts = {page: text for page, _, text in pages}
    assert all(r["payload"].decode() == texts[r["page_id"]] for r in found if r["record_type"] == "response")


def test_sketches_merge_and_estimate(spark):
    a, b = prose(1, 300), prose(2, 300)
    row = spark.createDataFrame([(a, b, a + " " + b, "")], "a string, b string, both string, none string").select(
        *[fingerprints.sketch(c).alias(c) for c in ("a", "b", "both", "none")]).select(
        fingerprints.resemblance("a", "both").alias("half"), fingerprints.containment("a", "both").alias("inside"),
        fingerprints.resemblance("a", "b").alias("apart"), fingerprints.resemblance("none", "none").alias("empty"),
        fingerprints.distinct_shingles("both").alias("distinct")).first()
    assert abs(row["half"] - 0.5) < 0.15 and row["inside"] > 0.8 and row["apart"] < 0.05 and row["empty"] == 1
    assert abs(row["distinct"] - 596) < 150


def test_slots_stay_when_shards_grow():
    sizes = {slot: 100 + slot % 7 for slot in range(8192)}
    first = sharding.assign_slots(sizes, 8)
    grown = sharding.rebalance_slots(first, sizes, 9)
    moved = [(a, b) for a, b in zip(first, grown) if a != b]
    assert len(moved) < 8192 / 8 and all(b == 8 for _, b in moved)


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (2, 0, None, "x")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, speaker string, text string")).collect()
    views = {r["assistant"]: r for r in rows}
    assert set(views) == {"ann", "bob"}
    said = [views["ann"]["text"][m["start"] : m["start"] + m["length"]] for m in views["ann"]["mask"]]
    assert said == ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"] and "user name=bob" in views["ann"]["text"]


def test_near_vectors_reach_the_recall(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((60, 64))
    vectors = np.repeat(centres, 4, axis=0) + 0.2 * draw.standard_normal((240, 64))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, vectors[0].tolist(), None)]
    found = nearvectors.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = {r["vec_id"]: r["n_links"] for r in found.collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (units @ units.T >= 0.93).sum() - 240
    assert 0.9 * near <= sum(links.values()) <= near and all(links[i] == 0 for i in (900, 901, 902, 903))


def test_long_dialogues_are_whole_or_keep_their_instructions(spark):
    """A made-up dialogue of 300 turns, one without a number for its dialogue, and none at all."""
    turns = [(1, 0, "system", "Rules")] + [(1, i, ("ann", "bob")[i % 2], f"said {i}") for i in range(1, 300)]
    turns += [(None, 1, "system", "Others"), (None, 250, "ann", "late")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, speaker string, text string")
    for part_turns in (None, chat.PART_TURNS):
        whole = chat.rotate_perspectives(table, part_turns=part_turns).where("conv_id = 1").collect()
        assert [r["turns"] for r in whole] == [300, 300]
    cut = chat.rotate_perspectives(table, part_turns=100).orderBy("part").collect()
    assert [r["turns"] for r in cut if r["conv_id"] == 1] == [100, 100, 101, 101, 101, 101]
    assert all(r["text"].startswith("<|im_start|>system\nRules<|im_end|>") for r in cut if r["conv_id"] == 1)
    said = [r["text"][m["start"] : m["start"] + m["length"]] for r in cut if r["assistant"] == "bob" for m in r["mask"]]
    assert said == [f"said {i}<|im_end|>" for i in range(1, 300, 2)]
    assert [r["text"].count("Others") for r in cut if r["conv_id"] is None] == [1, 1]
    assert chat.rotate_perspectives(table.limit(0)).count() == 0


def test_windows_along_sorted_places_equal_brute_force(spark):
    """Ties, several axes in one task, and batches of three rows."""
    draw = np.random.default_rng(4)
    rows = [(i % 2, 8, int(draw.integers(3)), i, 3 + round(float(draw.exponential(0.6)), 1) + 0.01) for i in range(200)]
    expected = [(a[3], b[3]) for a in rows for b in rows
                if a[3] < b[3] and a[:3] == b[:3] and abs(a[4] - b[4]) <= nearvectors.WINDOW - 0.05]
    table = spark.createDataFrame(rows, "label int, size int, direction int, row long, place double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = [tuple(r) for r in nearvectors._collisions(table).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and set(expected) <= set(found)
    places = {r[3]: r for r in rows}
    assert all(a < b and places[a][:3] == places[b][:3] for a, b in found)
    assert all(abs(places[a][4] - places[b][4]) <= nearvectors.WINDOW + 1e-6 for a, b in found)


def test_unrelated_vectors_are_rarely_compared():
    """Pairs at the threshold reach the count; of unrelated ones, fewer than one in 100,000 does."""
    least = nearvectors.least_collisions(0.93)
    unrelated = nearvectors.collision_chance(0.0) * nearvectors.DIRECTIONS
    assert least >= 3 and unrelated**least / 6 < 1e-5


def test_equal_vectors_link_with_each_other_and_share_their_links(spark):
    one, near, far = [1.0, 0.0, 0.5], [1.0, 0.01, 0.5], [-1.0, 2.0, 0.0]
    rows = [(5, one, 1), (3, one, 1), (9, one, 1), (7, near, 1), (2, far, 1), (1, one, 2), (4, [], 1), (6, None, 1),
            (8, [1.0, None, 0.5], 1), (8, [1.0, None, 0.5], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("copies", F.lit("x"))
    found = [tuple(r) for r in nearvectors.link_near_vectors(table).orderBy("vec_id").collect()]
    alone = [(i, 0, i, True) for i in (1, 2, 4, 6, 8, 8)]
    assert found == sorted([*alone, (3, 3, 3, True), (5, 3, 3, False), (7, 3, 3, False), (9, 3, 3, False)])
    assert nearvectors.link_near_vectors(table.limit(0)).count() == 0


def test_models_on_held_out_texts(spark):
    draw = random.Random(2)
    stems = {"aa": ["der", "und", "nicht", "ein"], "bb": ["the", "and", "with", "from"]}
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        words = [draw.choice(stems[lang]) + draw.choice(["", "s", "e"]) for _ in range(40)]
        toxic = int(i % 8 == 0)
        rows.append((i, " ".join(words + ["blorgh", "grumph"] * toxic), lang, toxic))
    table = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int"), "models")
    seen, unseen = table.where("doc_id < 300"), table.where("doc_id >= 300")
    languages = langid.identify_languages(unseen, langid.learn_profiles(seen))
    assert languages.where("guess.lang_pred <> lang").count() == 0
    scores = toxicity.score_toxicity(unseen, toxicity.learn_toxicity(seen)).collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in scores)
    profiles = langid.learn_profiles(seen)
    assert profiles.predict(None) == profiles.predict("12 !") == ("und", 0.0)
    assert 0 <= toxicity.learn_toxicity(seen.limit(0)).score(None) <= 1


def test_texts_in_no_learned_language_are_dropped(spark, scratch):
    """Two common languages and a rare one of made-up words; the foreign texts are made up for the test too."""
    draw = random.Random(8)
    stems = {"aa": ["stone", "river", "cloud", "green"], "bb": ["quazi", "ozzul", "jyxa", "wobuk"], "cc": ["λιθο", "νεφοσ"]}
    rows = []
    for i in range(400):
        lang = "cc" if i % 20 == 0 else "aa" if i % 2 else "bb"
        rows.append((i, " ".join(draw.choice(stems[lang]) + draw.choice(["", "s", "e"]) for _ in range(40)), lang))
    foreign = ["Сегодня утром мы купили свежие овощи", "今天早上我们去市场买了新鲜的蔬菜", "hapf mipf fimt hamp fampt tipf", "12 !"]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    others = spark.createDataFrame([(1000 + i, text, None) for i, text in enumerate(foreign)], documents.schema)
    kept = corpus_pipeline.drop_unknown_languages(spark, documents.union(others), scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(400))


def test_cutoffs_are_measured_on_every_labelled_text(spark):
    """Made-up texts; those whose ids a sample of 20,000 would leave out are further from the language."""
    left_out = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) >= 20_000 / 24_000 * 1_000_000
    text = F.when(left_out, "stone quazi ozzul jyxa").otherwise("stone river cloud green")
    table = spark.range(24_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("aa").alias("lang"))
    profiles = langid.learn_profiles(table.where("text like '%river%'"))
    near, far = (profiles.measure(t)[2] for t in ("stone river cloud green", "stone quazi ozzul jyxa"))
    assert near < far < 1
    assert langid.learn_cutoffs(table, profiles) == {"aa": min(1.0, 2 * far - near)}


def test_rare_labels_are_learned_from_a_small_share_of_the_texts(spark):
    """Made-up words; one text in a hundred is in the rare language, and as many have the abusive word."""
    draw = random.Random(9)
    rows = []
    for i in range(2000):
        words = [draw.choice(["λιθο", "νεφοσ"] if i % 100 == 0 else WORDS) for _ in range(30)]
        toxic = int(i % 100 == 1)
        rows.append((i, " ".join(words + ["blorgh"] * toxic), "cc" if i % 100 == 0 else "aa", toxic))
    table = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int"), "rare")
    assert langid.learn_profiles(table, most_texts=60).predict("λιθο νεφοσ")[0] == "cc"
    model = toxicity.learn_toxicity(table, most_texts=60)
    assert model.score("stone blorgh river") >= 0.3 > model.score("stone river")
