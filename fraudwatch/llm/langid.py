"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a language's most frequent letter n-grams by rank. A text belongs
to the language whose profile its own ranks are least out of place with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.llm.letters import GAP, counted, letter_runs
from fraudwatch.llm.sampling import draw_per_label

PROFILE = 300
TRAINING_TEXTS = 20_000
# Texts that a language needs for a cutoff of its own.
MEASURED_TEXTS = 50
UNKNOWN = "und"


def letter_ngrams(text: str | None) -> np.ndarray:
    """All n-grams of one to three letters, word edges included, each packed in an integer."""
    one = letter_runs(text)
    two = one[:-1] | one[1:] << np.uint64(21)
    three = two[:-1] | one[2:] << np.uint64(42)
    return np.concatenate([one[one != GAP], two, three])


def _top(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams by rank; ties in ascending order."""
    return ngrams[np.argsort(-counts, kind="stable")[:PROFILE]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Per language: its top n-grams in ascending order, and the rank of each."""

    profiles: dict[str, tuple[np.ndarray, np.ndarray]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score); the score is 0.5 for a toss-up and nears 1 with the runner-up's distance."""
        return self.measure(text)[:2]

    def measure(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, distance); the distance is 1 if the text shares no n-gram with the profile."""
        ngrams = letter_ngrams(text)
        if not len(ngrams) or not self.profiles:
            return UNKNOWN, 0.0, 1.0
        own = _top(*counted(ngrams))
        distances = sorted((self._distance(own, *profile), name) for name, profile in self.profiles.items())
        best, name = distances[0]
        most = PROFILE * len(own)
        second = distances[1][0] if len(distances) > 1 else most
        return name, float(second / (best + second)) if best + second else 0.5, best / most

    @staticmethod
    def _distance(own: np.ndarray, ngrams: np.ndarray, ranks: np.ndarray) -> int:
        at = np.minimum(np.searchsorted(ngrams, own), len(ngrams) - 1)
        off = np.abs(ranks[at] - np.arange(len(own)))
        return int(np.where(ngrams[at] == own, off, PROFILE).sum())


def learn_profiles(labelled: DataFrame, most_texts: int = TRAINING_TEXTS) -> LanguageProfiles:
    """Profiles from (doc_id, text, lang) with known ``lang``, of about ``most_texts`` texts at most.

    Each language has its own part of them, so rare ones are learned from large tables too.
    """
    sample, _ = draw_per_label(labelled, "lang", most_texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                texts.setdefault(lang, []).append(letter_ngrams(text))
            for lang, parts in texts.items():
                ngrams, counts = counted(np.concatenate(parts))
                columns = [pa.array([lang] * len(ngrams), pa.string()), pa.array(ngrams.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "ngram", "n"])

    counts = sample.select("text", "lang").mapInArrow(count, "lang string, ngram bigint, n bigint")
    totals = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    rows = totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE).select("lang", "ngram", "rank").collect()
    profiles = {}
    for lang in sorted({row["lang"] for row in rows}):
        own = sorted((row["ngram"], row["rank"] - 1) for row in rows if row["lang"] == lang)
        ngrams, ranks = np.array(own, np.int64).T
        profiles[lang] = (ngrams.astype(np.uint64), ranks)
    return LanguageProfiles(profiles)


def learn_cutoffs(labelled: DataFrame, profiles: LanguageProfiles) -> dict[str, float]:
    """Per language, the distance beyond which a text is in none that the profiles know.

    It lies as far above the distance of 99 % of all the language's labelled texts as
    that lies above their median, so a few wrong labels do not move it. With few
    texts it is 1: they say little about how far others may be.
    """
    found = identify_languages(labelled.where(F.col("lang").isNotNull()), profiles, name="_guess")
    own = found.select("lang", "_guess.*").where(F.col("lang_pred") == F.col("lang"))
    spread = F.percentile_approx("distance", [0.5, 0.99]).alias("spread")
    cutoffs = dict.fromkeys(profiles.profiles, 1.0)
    for lang, texts, (median, most) in own.groupBy("lang").agg(F.count("*"), spread).collect():
        if texts >= MEASURED_TEXTS:
            cutoffs[lang] = min(1.0, 2 * most - median)
    return cutoffs


def is_known(guess: str, cutoffs: dict[str, float]) -> Column:
    """Whether the text of the struct ``guess`` is near enough to its language, and shares any n-gram with it."""
    lang, distance = F.col(f"{guess}.lang_pred"), F.col(f"{guess}.distance")
    near = [F.when(lang == name, (distance <= cutoff) & (distance < 1)) for name, cutoff in cutoffs.items()]
    return F.coalesce(*near, F.lit(False))


def identify_languages(documents: DataFrame, profiles: LanguageProfiles, name: str = "guess") -> DataFrame:
    """Add a struct ``name`` of ``lang_pred``, ``score`` and ``distance`` from the whole ``text``.

    Texts without letters have ``und``, 0 and 1.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [profiles.measure(text.as_py()) for text in texts]
            names, scores, distances = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(distances, pa.float64())],
                ["lang_pred", "score", "distance"],
            )

    guess = F.arrow_udf(predict, "lang_pred string, score double, distance double")
    return documents.withColumn(name, guess("text"))
