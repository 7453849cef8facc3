"""Corpus jobs of (spark, tables folder): each runs one operator over a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudwatch.llm import (
    chat,
    clustering,
    divergence,
    fingerprints,
    langid,
    mixing,
    neardup,
    nearvectors,
    packing,
    quality,
    sharding,
    toxicity,
    warc,
)
from fraudwatch.llm.common import WORD_PATTERN, running_totals, hash_chunk, stored
from fraudwatch.session import run_dir
from fraudwatch.sources.tables import read_table

SHARDS = 24
MIX_WEIGHTS = (3.0, 1.0, 2.0)
TOXIC_SCORE = 0.3
GOOD_SCORE = 0.3


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    The mix is half as large again as the corpus; sources weigh 3, 1, 2 in turn
    and none is taken more than twice over.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "source", "text")
    sized = documents.select("doc_id", "source", word_count("text").alias("size"))
    taken = mixing.taken_words(sized, F.col("size"), MIX_WEIGHTS, budget=1.5, repeats=2.0)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def link_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are 90 % alike."""
    return neardup.jaccard_components(read_table(spark, root, "documents"), size=3, percent=90)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's pieces and their places in sequences of at most 4096 token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return placed.select(columns)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document and its place there, shards being near equal in bytes.

    The slot map is stored as version 1 under the shared folder. Documents of
    equal id, size and text share a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    draw = F.xxhash64("doc_id", "size", "text_crc32")
    records = records.withColumns({"virtual_slot": sharding.slot_of("doc_id", "size", "text_crc32"), "_draw": draw})
    records = stored(records.withColumns({"_chunk": hash_chunk("_draw"), "_one": F.lit(1)}), "sharding")
    owner = sharding.assign_slots(sharding.slot_sizes(records, "virtual_slot", "size"), SHARDS)
    folder = run_dir(spark, "slot_map")
    sharding.save_slot_map(spark, owner, folder, version=1)
    placed = sharding.place_records(records, "virtual_slot", sharding.load_slot_map(spark, folder, version=1))
    placed = running_totals(placed, "shard", "_chunk", ["_draw", "doc_id"], "_one", "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, equal payloads once, and read them back."""
    payload = F.coalesce(F.col("html"), F.lit("")).alias("payload")
    pages = read_table(spark, root, "pages").select("page_id", "url", payload)
    archives = warc.write_archives(warc.link_repeats(pages), run_dir(spark, "archives"))
    return warc.read_archives(archives)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edit replaces the last quarter of the text by the start of the next document.
    """
    documents = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = documents.withColumn("sketch", fingerprints.sketch("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = fingerprints.with_next(sketched, "doc_id", ["text", "sketch"], parts)
    rows = rows.withColumn("n_chars", F.length("text").cast("bigint"))
    rows = rows.withColumn("_cut", F.floor(F.col("n_chars") / 4).cast("int"))
    kept = F.substring("text", F.lit(1), F.length("text") - F.col("_cut"))
    rows = rows.withColumn("_edited", F.concat(kept, F.substring("next_text", F.lit(1), F.col("_cut"))))
    rows = rows.withColumn("_edited_sketch", fingerprints.sketch("_edited"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
        fingerprints.as_text("sketch").alias("fingerprint"),
        fingerprints.as_text("_edited_sketch").alias("edited_fingerprint"),
        fingerprints.resemblance("sketch", "_edited_sketch").alias("near_edited"),
        fingerprints.resemblance("sketch", "next_sketch").alias("near_next"),
    )


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as training text, once for each participant as the assistant."""
    turns = read_table(spark, root, "conversations").withColumnRenamed("role", "speaker")
    return chat.rotate_perspectives(turns)


def held_out() -> Column:
    """Whether a document is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_profiles(spark: SparkSession, root: str) -> langid.LanguageProfiles:
    """Profiles of the languages of the documents that are not held out."""
    return langid.learn_profiles(read_table(spark, root, "documents").where(~held_out()))


def known_languages(spark: SparkSession, root: str) -> tuple[langid.LanguageProfiles, dict[str, float]]:
    """The profiles, and how far from each a text may be to count as written in its language."""
    profiles = language_profiles(spark, root)
    return profiles, langid.learn_cutoffs(read_table(spark, root, "documents").where(~held_out()), profiles)


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The toxicity classifier, fitted on labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity.learn_toxicity(documents.where(~held_out()), labels=labels.where(~held_out()))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from its text alone."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = langid.identify_languages(documents, language_profiles(spark, root))
    return found.select("doc_id", held_out().alias("held_out"), "guess.lang_pred", "guess.score")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, from its text alone, and the decision at 0.3."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, root))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def link_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return nearvectors.link_near_vectors(read_table(spark, root, "embeddings"), cosine=0.93)


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the whole 64-dimensional embeddings, with each one's spread and centroid checksum."""
    vectors = clustering.integer_vectors(read_table(spark, root, "embeddings"), dimensions=64, scale=1024)
    start = clustering.first_centroids(vectors, clusters=8, seed=3)
    assigned, centroids = clustering.cluster_vectors(vectors, start, rounds=10)
    sums = [hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for own in centroids.tolist()]
    checksum = F.element_at(F.array(*map(F.lit, sums or [""])), F.col("cluster") + 1)
    rows = clustering.with_inertia(assigned, len(centroids)).withColumn("centroid_sha256", checksum)
    return rows.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good every document's text is, from its text alone, and the decision at 0.3.

    The labels of a fifth of the documents, drawn by id, are kept from training.
    """
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    model = quality.learn_quality(documents.where(~unseen), labels.where(~unseen), corpus=documents)
    predicted = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return quality.score_quality(documents, model).select("doc_id", unseen.alias("held_out"), "score", predicted)
