"""How the sources of a language differ in their words.

Terms are runs of letters and of characters outside ASCII. A language keeps those
that enough of its documents hold. They are found by iceberg refinement: documents
are counted per 8-byte prefix, prefixes in too few documents are dropped with every
term below them, and what remains is counted again at 16, 32, 64 ... bytes, until only
complete terms are left. The long tail of rare terms is never counted in full.

A document counts once for a prefix although it holds several terms under it: in
the document's sorted terms, only the first one with that prefix opens it. Each term
carries the level from which it opens its own prefix, so documents per prefix are
plain sums, added up in the tasks first.

All figures are whole numbers. Null texts, languages and sources count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.llm.common import stored
from fraudwatch.llm.runs import split_runs, text_slices

# Shorter prefixes are in too many documents to rule anything out.
FIRST_PREFIX = 8
SLICE_BYTES = 32 << 20
# Up to this many (language, source) groups, their totals are sent to every task.
SENT_GROUPS = 1_000_000
UNIT = 1_000_000_000

# Terms consist of letters and of all bytes beyond ASCII; only A-Z are lower-cased.
_LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_TERM = (_LOWERED >= 128) | ((_LOWERED >= 97) & (_LOWERED <= 122))
TERM_SCHEMA = "lang string, source string, term binary, opens int, docs bigint, occurrences bigint"


def _shared_levels(terms: pa.BinaryArray) -> list[np.ndarray]:
    """For each level, the number of the prefix that each of the sorted terms has there."""
    levels, size = [], FIRST_PREFIX
    longest = pc.max(pc.binary_length(terms)).as_py() or 0
    while True:
        prefix = pc.binary_slice(terms, 0, size)
        new = pc.not_equal(prefix[1:], prefix[:-1]).to_numpy(zero_copy_only=False)
        levels.append(np.append(0, np.cumsum(new)))
        if size >= longest:
            return levels
        size *= 2


def _counted(groups: np.ndarray, texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The texts' sorted distinct terms, and rows (group, term, opens, docs, occurrences)."""
    found, owner = split_runs(texts, _IN_TERM, _LOWERED)
    order = pc.sort_indices(found.dictionary)
    terms, size = found.dictionary.take(order), len(order)
    if not size:
        return terms, np.empty((0, 5), np.int64)
    rank = np.empty(size, np.int64)
    rank[order.to_numpy()] = np.arange(size)
    pairs, times = np.unique(owner * size + rank[found.indices.to_numpy()], return_counts=True)
    owner, term = np.divmod(pairs, size)
    before, same_text = np.append(0, term[:-1]), np.append(False, owner[1:] == owner[:-1])
    levels = _shared_levels(terms)
    opens = sum(((level[term] == level[before]) & same_text).astype(np.int64) for level in levels)
    keys = (groups[owner] * size + term) * (len(levels) + 1) + opens
    distinct, place, docs = np.unique(keys, return_inverse=True, return_counts=True)
    rest, opens = np.divmod(distinct, len(levels) + 1)
    group, term = np.divmod(rest, size)
    occurrences = np.bincount(place, weights=times, minlength=len(distinct)).astype(np.int64)
    return terms, np.column_stack([group, term, opens, docs, occurrences])


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, opens, docs, occurrences) of (lang, source, text) without nulls.

    ``opens`` is the number of levels at which an earlier term of the document has the
    same prefix. Rows are added up over the documents that a task holds at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(2), SLICE_BYTES):
                langs, sources, texts = batch.slice(start, end - start).columns
                names = list(zip(langs.to_pylist(), sources.to_pylist()))
                number = {name: i for i, name in enumerate(dict.fromkeys(names))}
                terms, rows = _counted(np.array([number[name] for name in names]), texts)
                lang, source = (pa.array(part, pa.string()) for part in zip(*number))
                group = pa.array(rows[:, 0])
                columns = [lang.take(group), source.take(group), terms.take(pa.array(rows[:, 1])),
                           pa.array(rows[:, 2], pa.int32()), pa.array(rows[:, 3]), pa.array(rows[:, 4])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "opens", "docs", "occurrences"])

    return documents.select("lang", "source", "text").where("text <> ''").mapInArrow(count, TERM_SCHEMA)


def kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term) of the terms in ``least_docs`` documents or more of their language.

    A level reads only the terms that reach it and whose prefix was kept at the level
    before. ``counts`` is read once per level: pass a stored table.
    """
    level, size, kept, rows = 0, FIRST_PREFIX, None, counts
    while True:
        longer = F.octet_length("term") > size
        opened = F.sum(F.when(F.col("opens") <= level, F.col("docs")).otherwise(0))
        found = rows.groupBy("lang", F.substring("term", 1, size).alias("prefix")).agg(
            opened.alias("docs"), F.max(longer).alias("goes_on"))
        found = stored(found.where(F.col("docs") >= least_docs).drop("docs"), "kept_prefixes")
        complete = found.where("not goes_on").select("lang", F.col("prefix").alias("term"))
        kept = complete if kept is None else kept.union(complete)
        going_on = found.where("goes_on").drop("goes_on")
        if not going_on.limit(1).count():
            return kept
        reaching = counts.where(F.octet_length("term") >= size).withColumn("prefix", F.substring("term", 1, size))
        rows = reaching.join(going_on, ["lang", "prefix"], "left_semi")
        level, size = level + 1, size * 2


def _share(occurrences: str, total: str, terms: str) -> str:
    """SQL for 1 + floor(UNIT * (occurrences + 2) / (total + 2 * terms)), exact for any count."""
    wide = f"(cast({occurrences} + 2 as decimal(20, 0)) * cast({UNIT} as decimal(10, 0))) div cast({total} + 2 * {terms} as decimal(20, 0))"
    # Up to here the product fits 64 bits, where division is much cheaper.
    small = f"(({occurrences} + 2) * {UNIT}L) div ({total} + 2 * {terms})"
    return f"1 + if({occurrences} < 9000000000, {small}, {wide})"


def _gap(p: str, q: str) -> str:
    """SQL for floor((p - q)^2 / (p + q)), exact for shares."""
    return f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))"


def term_shares(occurrences: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, term, overall, own): each kept term's share of its language and of every source there.

    ``own`` lists (source, occurrences, share) for all sources of the language, also
    those without the term. ``occurrences`` holds (lang, source, term, occurrences),
    ``groups`` every (lang, source).
    """
    totals = groups.join(occurrences.groupBy("lang", "source").agg(F.sum("occurrences").alias("total")), ["lang", "source"], "left")
    entry = F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))
    langs = totals.groupBy("lang").agg(F.sort_array(F.collect_list(entry)).alias("sources"), F.coalesce(F.sum("total"), F.lit(0)).alias("total"))
    found = F.map_from_entries(F.collect_list(F.struct("source", "occurrences")))
    terms = occurrences.groupBy("lang", "term").agg(found.alias("found"), F.sum("occurrences").alias("occurrences"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    counted = "transform(sources, s -> named_struct('source', s.source, 'total', s.total, 'n', coalesce(found[s.source], 0L)))"
    langs = stored(langs.join(sizes, "lang"), "language_totals")
    if groups.count() <= SENT_GROUPS:
        langs = F.broadcast(langs)
    return terms.join(langs, "lang").withColumn("counted", F.expr(counted)).select(
        "lang", "term", F.expr(_share("occurrences", "total", "terms")).alias("overall"),
        F.expr(f"transform(counted, s -> named_struct('source', s.source, 'occurrences', s.n, 'share', {_share('s.n', 's.total', 'terms')}))").alias("own"),
    )


def source_divergence(documents: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every (lang, source) of (lang, source, text).

    Part ``pair`` ranks the language's other sources by how far their shares of the
    kept terms lie apart, summed over all of them; it is 0 where no term is kept. Part
    ``term`` ranks the terms that a source has more of than its language, up to
    ``top_terms``. Ties go by item.
    """
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = stored(texts.select("lang", "source").distinct(), "source_groups")
    counts = stored(term_counts(texts), "term_counts")
    kept = kept_terms(counts, least_docs)
    occurrences = counts.join(kept, ["lang", "term"], "left_semi").groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("occurrences"))
    shares = stored(term_shares(stored(occurrences, "kept_occurrences"), groups), "term_shares")

    one = shares.select("lang", "own", F.inline("own").alias("source", "occurrences", "share"))
    two = one.select("lang", "source", "share", F.inline("own").alias("item", "_", "other")).where("source < item")
    apart = two.groupBy("lang", "source", "item").agg(F.sum(F.expr(_gap("share", "other"))).alias("value"))
    both = apart.union(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = others.join(both, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))

    own = shares.select("lang", "overall", F.col("term").cast("string").alias("item"), F.inline("own").alias("source", "occurrences", "share"))
    more = own.where("occurrences > 0 and share > overall").withColumn("value", F.expr(_gap("share", "overall")))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = pairs.withColumns({"part": F.lit("pair"), "rank": place}).select(columns)
    top = more.withColumns({"part": F.lit("term"), "rank": place}).where(F.col("rank") <= top_terms).select(columns)
    return ranked.union(top)
