"""Packing token documents into fixed windows by non-negative least squares.

Only the histogram of piece lengths is solved on the Spark driver; its size is
the window's, whatever the corpus. Combinations of up to three lengths that fill a
window are enumerated, repeat counts that best reproduce the histogram are solved
and rounded down, and the pieces left over are packed greedily, largest first.
Every piece then finds its sequence, and its offset there, from its length and its
rank at that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudwatch.llm.common import hash_chunk, running_totals, stored

WINDOW = 4096
# Words that each Python worker remembers, and the longest of them in bytes: about 30 MB in all.
CACHED_WORDS = 150_000
CACHED_WORD_BYTES = 48
# Words encoded at once; the tokenizer's own results take far more memory than the ids.
WORDS_AT_ONCE = 4096

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class WordTokenizer:
    """Encodes texts word by word, remembering words that came before.

    For vocabularies that drop white space and never join text across it, the ids
    equal those of encoding the whole text. Ids are little-endian 32-bit bytes.
    """

    _loaded: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """One tokenizer per Python worker, kept between tasks."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.encode("utf-8", "replace").split() for text in texts]
        known = self._known
        new = {word for words in split for word in words if word not in known}
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = {word for words in split for word in words}
        words = list(new)
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            encoded = self._tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(some, encoded))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHED_WORD_BYTES:
                del known[word]
        return ids


def token_pieces(
    documents: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW, keep_ids: bool = False
) -> DataFrame:
    """Tokenise (doc_id, text) and cut each document into whole windows and a rest.

    Returns (doc_id, start, length, ids_crc32, doc_tokens) and, with ``keep_ids``,
    ``ids``. ``end_id`` closes every document, so a null or empty text is one id.
    """

    schema = PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker may still hold memory that earlier tasks have freed.
        pa.default_memory_pool().release_unused()
        encoder = WordTokenizer.load(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                batch = whole.slice(at, 64)
                owner, rows, kept = [], [], []
                for i, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                    ids += end
                    for start in range(0, len(ids), 4 * window):
                        piece = ids[start : start + 4 * window]
                        owner.append(i)
                        rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                        if keep_ids:
                            kept.append(np.frombuffer(piece, "<i4"))
                columns = [batch.column(0).take(pa.array(owner)), *map(pa.array, np.array(rows, np.int64).T)]
                columns += [pa.array(kept, pa.list_(pa.int32()))] if keep_ids else []
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, schema)


@dataclass(frozen=True)
class Pattern:
    """``repeats`` sequences, each holding ``parts`` = ((length, how many), ...)."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    gram, target = a.T @ a, a.T @ b
    slack = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(rounds):
        gradient = np.where(active, -np.inf, target - gram @ x)
        best = int(gradient.argmax())
        if gradient[best] <= slack:
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            solved = np.linalg.lstsq(gram[np.ix_(chosen, chosen)], target[chosen], rcond=None)[0]
            if solved.min() > 0:
                x[:] = 0
                x[chosen] = solved
                break
            falling = solved <= 0
            steps = x[chosen][falling] / np.maximum(x[chosen][falling] - solved[falling], 1e-300)
            x[chosen] += steps.min() * (solved - x[chosen])
            active[chosen[x[chosen] <= 1e-12]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def shallow_combinations(units: int) -> list[tuple[int, ...]]:
    """All sets of one to three lengths, in units, that fill a window of ``units``."""
    pairs = [(units - a, a) for a in range(1, units // 2 + 1)]
    triples = [(units - a - b, b, a) for a in range(1, units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    return [(units,), *pairs, *triples]


def solve_patterns(counts: dict[int, int], window: int = WINDOW, units: int = 128) -> list[Pattern]:
    """Patterns that place every piece of a length histogram exactly once.

    Lengths are rounded up to ``window / units`` tokens for the solver, so a solved
    combination always fits; the exact lengths then fill it from the longest down.
    """
    units = min(units, window)
    unit = window // units
    left = np.zeros(window + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns: list[Pattern] = []

    combinations = shallow_combinations(units)
    matrix = np.zeros((units, len(combinations)))
    for column, parts in enumerate(combinations):
        for part in parts:
            matrix[part - 1, column] += 1
    rounded = -(-np.arange(window + 1) // unit)
    histogram = np.bincount(rounded, weights=left, minlength=units + 1)[1:]
    repeats = nonnegative_least_squares(matrix, histogram)

    for column in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[column])
        while wanted > 0 and (parts := _exact_lengths(left, combinations[column], unit)):
            pattern = _filled_pattern(left, parts, window, wanted)
            patterns.append(pattern)
            wanted -= pattern.repeats
    while left.any():
        patterns.append(_filled_pattern(left, {}, window))
    return patterns


def _exact_lengths(left: np.ndarray, combination: tuple[int, ...], unit: int) -> dict[int, int]:
    """For each rounded length, the longest exact one that remains; empty if one is used up."""
    parts: dict[int, int] = {}
    for part in combination:
        span = range(part * unit, (part - 1) * unit, -1)
        length = next((n for n in span if left[n] > parts.get(n, 0)), None)
        if length is None:
            return {}
        parts[length] = parts.get(length, 0) + 1
    return parts


def _filled_pattern(left: np.ndarray, parts: dict[int, int], window: int, most: int | None = None) -> Pattern:
    """Fill the gap with the longest pieces that fit; repeat while all lengths last."""
    gap, lengths = window - sum(n * m for n, m in parts.items()), np.flatnonzero(left)
    while gap and len(lengths := lengths[: np.searchsorted(lengths, gap, "right")]):
        length = int(lengths[-1])
        lengths = lengths[:-1]
        if more := min(int(left[length]) - parts.get(length, 0), gap // length):
            parts[length] = parts.get(length, 0) + more
            gap -= length * more
    times = min(int(left[n]) // m for n, m in parts.items())
    times = times if most is None else min(times, most)
    for n, m in parts.items():
        left[n] -= m * times
    return Pattern(tuple(parts.items()), times)


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length``.

    Lengths lie between 1 and ``window``. Each piece is placed whole, and a
    sequence's pieces follow each other without gaps from offset 0. The patterns
    sent to the tasks number a few for each possible length at most.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    patterns = solve_patterns(counts, window)
    # For each length, its pieces in order of rank fill the patterns one after another.
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for pattern in patterns:
        filled = 0
        for length, many in pattern.parts:
            runs.setdefault(length, []).append((used.get(length, 0), sequence, many, filled))
            used[length] = used.get(length, 0) + many * pattern.repeats
            filled += length * many
        sequence += pattern.repeats
    tables = {length: np.array(own, np.int64).T for length, own in runs.items()}

    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lengths, ranks in batches:
            out = np.empty((len(lengths), 2), np.int64)
            for length, at in lengths.groupby(lengths.values).indices.items():
                first, base, many, filled = tables[length]
                own = ranks.values[at]
                run = np.searchsorted(first, own, "right") - 1
                repeat, copy = np.divmod(own - first[run], many[run])
                out[at, 0] = base[run] + repeat
                out[at, 1] = filled[run] + copy * length
            yield pd.DataFrame(out, columns=["sequence_id", "offset"])

    keyed = pieces.withColumns({"_draw": F.xxhash64("doc_id", "start", "ids_crc32"), "_one": F.lit(1)})
    keyed = keyed.withColumn("_chunk", hash_chunk("_draw"))
    ranked = running_totals(keyed, "length", "_chunk", ["_draw"], "_one", "_rank")
    placed = ranked.withColumn("_place", F.pandas_udf(find, "sequence_id bigint, offset bigint")("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW, keep_ids: bool = False
) -> DataFrame:
    """Tokenise (doc_id, text) and place every id in a sequence of ``window`` ids."""
    pieces = token_pieces(documents, tokenizer, end_id, window, keep_ids)
    return place_pieces(stored(pieces, "packing"), window)


def assemble_sequences(placed: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """(sequence_id, ids, doc_ids): padded windows from pieces that kept their ids."""
    own = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    rows = placed.groupBy("sequence_id").agg(own.alias("own"))
    ids = F.flatten("own.ids")
    padding = F.array_repeat(F.lit(pad_id), F.lit(window) - F.size(ids))
    return rows.select("sequence_id", F.concat(ids, padding).alias("ids"), F.col("own.doc_id").alias("doc_ids"))
