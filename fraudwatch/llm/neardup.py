"""Exact Jaccard join of texts on word n-grams, by grouped prefixes.

All shingles have one global order, rare ones first. Two sets of the wanted
similarity share a shingle among their first few, their prefixes. Texts with equal
sets form one class, and classes with equal prefix and size one group, which is
looked up once. Groups of like size that share a prefix shingle are compared in two
steps:

1. Each group meets the one in which that shingle stands first, so a large family
   of near copies needs one comparison a copy and is mostly joined by it.
2. Members that are still apart are compared with each other in blocks, which
   report links but never all pairs. Only this step makes the result exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fraudwatch.llm.common import stored
from fraudwatch.llm.components import connected_components
from fraudwatch.llm.shingles import shingle_set

# Shingles are counted in this many bins: enough to tell shared passages from rare text.
BIN_BITS = 18
BLOCK = 512
DENSE_COLUMNS = 4096
# A list of wanted texts is broadcast up to this size and shuffled beyond it.
BROADCAST_BYTES = 32 << 20
WANTED_ROW_BYTES = 32


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def shingle_frequencies(documents: DataFrame, size: int) -> np.ndarray:
    """How many texts hold the shingles of each bin, over all texts; 2 MB whatever their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BIN_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _bins(shingle_set(text.as_py(), size)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bin", "texts"])

    rows = documents.select("text").mapInArrow(count, "bin int, texts bigint").groupBy("bin").agg(F.sum("texts"))
    out = np.zeros(1 << BIN_BITS, np.int64)
    for bin_, texts in rows.collect():
        out[bin_] = texts
    return out


def text_signatures(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n, set_key, prefix) of each text: its hash, and its set's size, 128-bit name and prefix."""
    # A shingle's place in the global order: 20 bits of its frequency's logarithm, 44 of its hash.
    levels = (np.log2(1 + shingle_frequencies(documents, size)) * (1 << 14)).astype(np.uint64) << np.uint64(44)
    low = np.uint64((1 << 44) - 1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, prefixes = [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), size)
                n = len(shingles)
                ordered = np.sort(levels[_bins(shingles)] | (shingles & low))
                sizes.append(n)
                keys.append(xxh3_128_digest(shingles.tobytes()))
                prefixes.append(ordered[: n - -(-percent * n // 100) + 1].view(np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(keys), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names)

    schema = "doc_id bigint, text_key bigint, n bigint, set_key binary, prefix array<bigint>"
    names = [field.split()[0] for field in schema.split(", ")]
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(sign, schema)


def _neighbourhoods(classes: DataFrame, percent: int) -> DataFrame:
    """(hub, node): classes that may be similar to the hub or to each other.

    At the first shingle that two sets share, all earlier ones of both prefixes
    differ. That bounds the union from below; ``hub`` has the fewest earlier ones.
    """
    key = ["n", "_low", "_high"]
    keyed = classes.select("node", "n", F.xxhash64("prefix").alias("_low"), F.hash("prefix").alias("_high"))
    groups = keyed.groupBy(key).agg(F.min("node").alias("group"), F.count("*").alias("_n")).where("_n > 1")
    followers = stored(keyed.join(groups, key).where("node <> group").select("group", "node"), "prefix_groups")

    # The longest shuffle carries each prefix once; what follows are shingles that several classes hold.
    postings = classes.select("node", "n", F.posexplode("prefix").alias("place", "shingle"))
    shared = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    postings = postings.join(shared, "shingle").join(followers.select("node"), "node", "left_anti")
    postings = postings.withColumnRenamed("node", "group")
    # Similar sets are near in size: each posting stands in two size bands, and they share one.
    width = max(math.log(100 / percent), 0.01) * (1 + 1e-9)  # the margin outweighs rounding
    band = F.floor(F.log(F.col("n").cast("double")) / width).cast("int")
    postings = stored(postings.withColumn("band", F.explode(F.array(band, band + 1))), "shared_shingles")
    lists = ["shingle", "band"]
    first = postings.groupBy(lists).agg(F.min(F.struct("place", "group")).alias("_first"), F.count("*").alias("_listed"))
    rest = F.col("n") - F.col("place")
    possible = 100 * rest >= percent * (rest + F.col("place") + F.col("_first.place"))
    near = postings.join(first.where("_listed > 1"), lists).where(possible)
    near = near.select(F.col("_first.group").alias("hub"), "group").distinct()
    # A group stands for its members: each of them is to be compared.
    members = near.join(followers, "group").select("hub", "node")
    return near.union(members).union(followers).toDF("hub", "node").where("hub <> node").distinct()


def _class_texts(documents: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of the wanted classes, by the id and hash of one text of each."""
    wanted = stored(classes.join(nodes, "node").select("node", "first.*"), "wanted")
    if wanted.count() * WANTED_ROW_BYTES <= BROADCAST_BYTES:
        wanted = F.broadcast(wanted)
    texts = documents.withColumn("text_key", F.xxhash64("text"))
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])
    # Rows that repeat a document would give its text twice.
    return texts.join(wanted, same).select("node", "text").dropDuplicates(["node"])


def _may_link(sizes: np.ndarray, prefixes: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets can be similar, from their prefixes.

    Up to where the earlier of two prefixes ends, all shingles of both are known:
    those that are not shared make the union larger and the intersection smaller.
    """
    prefixes = [np.asarray(p, np.int64).view(np.uint64) for p in prefixes]
    ends = np.array([p[-1] for p in prefixes])
    shared = _shared_counts(prefixes)
    only = np.stack([np.searchsorted(p, ends, "right") for p in prefixes]) - shared
    most = np.minimum(sizes[:, None] - only, sizes[None, :] - only.T)
    return 100 * most >= percent * (most + only + only.T)


def _possible_pairs(neighbourhoods: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The (hub, node) that their prefixes don't rule out."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.stack([batch.column(2).to_numpy(), batch.column(4).to_numpy()], axis=1)
            both = zip(batch.column(3), batch.column(5))
            kept = [bool(_may_link(n, [a.values.to_numpy(), b.values.to_numpy()], percent)[0, 1])
                    for n, (a, b) in zip(sizes, both)]
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    signed = classes.select("node", "n", "prefix")
    pairs = neighbourhoods.join(signed, "node").join(signed.toDF("hub", "m", "other"), "hub")
    return pairs.select("hub", "node", "n", "prefix", "m", "other").mapInArrow(check, "hub bigint, node bigint")


def _linked_pairs(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) of (a, b, text, other) whose texts are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for text, other in zip(batch.column(2), batch.column(3)):
                one, two = shingle_set(text.as_py(), size), shingle_set(other.as_py(), size)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("a", "b", "text", "other").mapInArrow(compare, "a bigint, b bigint")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes, summed over slices of the shingles that several sets hold."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    renumbered = np.cumsum(texts > 1) - 1
    several = texts[column] > 1
    owner, column = owner[several], renumbered[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, DENSE_COLUMNS):
        low, high = np.searchsorted(column, [start, start + DENSE_COLUMNS])
        held = np.zeros((len(sets), DENSE_COLUMNS), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def _units_apart(neighbourhoods: DataFrame, components: DataFrame) -> DataFrame:
    """(hub, _a, _b, node, component): members of unfinished neighbourhoods, dealt into pairs of blocks."""
    whole = neighbourhoods.union(neighbourhoods.select("hub", "hub").distinct())
    placed = whole.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("hub").agg(
        F.min("component").alias("_low"), F.max("component").alias("_high"), F.count("*").alias("_members")
    )
    # With one member besides the hub, the pair has been compared.
    apart = apart.where("_low <> _high and _members > 2").select("hub", F.ceil(F.col("_members") / BLOCK).alias("_blocks"))
    rows = placed.join(apart, "hub").withColumn("_own", F.pmod(F.xxhash64("node"), "_blocks"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    return rows.select(
        "hub", F.least("_own", "_other").alias("_a"), F.greatest("_own", "_other").alias("_b"), "node", "component"
    )


def _possible_members(units: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The rows of ``units`` that may link with one of another component."""

    def check(members: pd.DataFrame) -> pd.DataFrame:
        component = members["component"].to_numpy()
        possible = _may_link(members["n"].to_numpy(), members["prefix"].tolist(), percent)
        return members[(possible & (component[:, None] != component[None, :])).any(axis=1)][columns]

    columns = ["hub", "_a", "_b", "node", "component"]
    signed = units.join(classes.select("node", "n", "prefix"), "node").groupBy("hub", "_a", "_b")
    return signed.applyInPandas(check, ", ".join(f"{c} bigint" for c in columns))


def _links_between(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between components, from the members of each unit."""

    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, size) for text in unit["text"]]
        n, component = np.array([len(s) for s in sets]), unit["component"].to_numpy()
        shared = _shared_counts(sets)
        linked = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
        a, b = np.nonzero(np.triu(linked & (component[:, None] != component[None, :])))
        return pd.DataFrame({"a": component[a], "b": component[b]}).drop_duplicates()

    return members.join(texts, "node").groupBy("hub", "_a", "_b").applyInPandas(compare, "a bigint, b bigint")


def jaccard_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of (doc_id, text).

    Texts link when their sets of ``size``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` that
    links reach. A text without words has no shingles and keeps its own id; fewer
    words than ``size`` are one shingle. Rows that repeat an id are all returned.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    signatures = stored(text_signatures(documents, size, percent), "signatures")
    classes = signatures.where("n > 0").groupBy("n", "set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("doc"), F.first("prefix").alias("prefix")
    )
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    neighbourhoods = stored(_neighbourhoods(classes.select("node", "n", "prefix"), percent), "neighbourhoods")
    pairs = stored(_possible_pairs(neighbourhoods, classes, percent), "possible_pairs")
    nodes = pairs.select("node").union(pairs.select("hub")).distinct()
    texts = stored(_class_texts(documents, classes, nodes), "candidate_texts")
    pairs = pairs.join(texts, "node").join(texts.toDF("hub", "other"), "hub")
    near = connected_components(_linked_pairs(pairs.withColumnsRenamed({"hub": "a", "node": "b"}), size, percent))

    members = stored(_possible_members(_units_apart(neighbourhoods, near), classes, percent), "possible_members")
    texts = _class_texts(documents, classes, members.select("node").distinct())
    between = connected_components(_links_between(members, texts, size, percent))

    joined = between.select(F.col("node").alias("component"), F.col("component").alias("_outer"))
    rooted = classes.select("node", "n", "set_key", "doc").join(near, "node", "left")
    rooted = rooted.withColumn("component", F.coalesce("component", "node")).join(joined, "component", "left")
    rooted = stored(rooted.withColumn("component", F.coalesce("_outer", "component")).drop("_outer"), "rooted")
    smallest = rooted.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = rooted.join(smallest, "component").select("n", "set_key", "component_id")
    out = signatures.drop("prefix").join(named, ["n", "set_key"], "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest id stays.

    Documents without words are kept, and so are those with a null id. Rows of equal
    id and text count as one; if one text of an id stays, its others do too.
    """
    parts = jaccard_components(documents, size, percent)
    stays = F.max(F.col("doc_id") == F.col("component_id"))
    dropped = parts.groupBy("doc_id").agg(stays.alias("_stays")).where("not _stays").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
