"""Toxicity scores by weak supervision.

Many weak voters look at a text: stems of a lexicon, and patterns of shouting and
masked words. A generative label model learns from their votes, and from how far
labelled texts bear each voter out, how often each fires on toxic and on other texts
and which voters repeat each other. Its posterior labels train a linear classifier over all word stems, which then scores
whole texts without the voters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudwatch.llm.letters import GAP, letter_runs
from fraudwatch.llm.sampling import draw_per_label, labelled_texts

TRAINING_TEXTS = 5_000
STEMS = (4, 5, 6, 7, 12)
# Letters in a row that are a stem of their own anywhere in a run longer than the longest stem.
INNER = 4
LEXICON = 300
_STEP, _WHOLE, _INNER = map(np.uint64, (0x9E3779B97F4A7C15, 0x5851F42D4C957F2D, 0xD1342543DE82EF95))
# Patterns that often go with abuse, in any language.
PATTERNS = tuple(map(re.compile, (r"[!?]{2,}", r"\b\w[*@#$%]{2,}\w*", r"\b[^\W\d_a-zß-ÿ]{4,}!", r"(\w)\1{3,}")))


def word_stems(text: str | None) -> np.ndarray:
    """Distinct hashed stems: whole words, and the starts of longer ones at the lengths ``STEMS``.

    A run longer than the last length, as in scripts without spaces, also has every
    ``INNER`` letters in a row as a stem, up to its end.
    """
    letters = letter_runs(text)
    starts = np.flatnonzero(letters == GAP)[:-1] + 1
    padded = np.append(letters, np.full(STEMS[-1], GAP, np.uint64))
    value, stems = np.zeros(len(starts), np.uint64), []
    for k in range(STEMS[-1]):
        letter = padded[starts + k]
        inside = letter != GAP
        if not inside.all():
            stems.append(value[~inside] ^ _WHOLE)
            starts, value, letter = starts[inside], value[inside], letter[inside]
        if k in STEMS:
            stems.append(value)
        value = (value ^ letter) * _STEP
        value ^= value >> np.uint64(29)
    stems += [value ^ _WHOLE, _inner_stems(letters)]
    return np.unique(np.concatenate(stems))


def _inner_stems(letters: np.ndarray) -> np.ndarray:
    """Hashes of all ``INNER`` letters in a row within runs longer than the longest stem."""
    gaps = np.flatnonzero(letters == GAP)
    sizes = np.diff(gaps) - 1
    long = sizes > STEMS[-1]
    counts = sizes[long] - INNER + 1
    starts = np.repeat(gaps[:-1][long] + 1 - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    value = np.full(len(starts), _INNER, np.uint64)
    for k in range(INNER):
        value = (value ^ letters[starts + k]) * _STEP
        value ^= value >> np.uint64(29)
    return value


@dataclass(frozen=True)
class Samples:
    """Training texts as sparse rows: stem ``stems[columns[i]]`` occurs in text ``rows[i]``."""

    stems: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    patterns: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, stems: np.ndarray, patterns: np.ndarray, labels: np.ndarray) -> Samples:
        """Keep the stems that occur in three texts or more."""
        distinct, columns, texts = np.unique(stems, return_inverse=True, return_counts=True)
        common, rows = texts >= 3, np.repeat(np.arange(len(lengths)), lengths)
        kept = common[columns]
        return cls(distinct[common], rows[kept], (np.cumsum(common) - 1)[columns[kept]], patterns, labels)


def lexicon_voters(samples: Samples, most: int = LEXICON) -> np.ndarray:
    """Votes (texts x voters) of the stems that mark labelled toxic texts most, and of the patterns."""
    toxic = samples.labels == 1
    bad = np.bincount(samples.columns[toxic[samples.rows]], minlength=len(samples.stems))
    good = np.bincount(samples.columns[~toxic[samples.rows]], minlength=len(samples.stems))
    lift = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    # Rarer stems stand out by chance, as one of thousands.
    marks = np.flatnonzero((bad >= max(3, 0.015 * toxic.sum())) & (lift > 3))
    chosen = marks[np.argsort(-(lift * bad)[marks], kind="stable")[:most]]
    place = np.full(len(samples.stems), -1)
    place[chosen] = np.arange(len(chosen))
    votes = np.zeros((len(samples.labels), len(chosen)), bool)
    hit = place[samples.columns] >= 0
    votes[samples.rows[hit], place[samples.columns[hit]]] = True
    return np.hstack([votes, samples.patterns])


def label_model(votes: np.ndarray, trust: np.ndarray, prior: float, rounds: int = 10) -> np.ndarray:
    """Posterior probability of a toxic text from votes alone.

    Expectation-maximisation estimates how often each voter fires in either class,
    held to the ``trust`` that a voter has been right with before. A voter that stays silent abstains;
    only a text that moves no voter counts as evidence, by a voter of its own. What
    two voters still share within a class is their correlation, and where several
    fire, the evidence of each is divided by how many of them it so repeats.
    """
    posterior = (votes * trust).max(axis=1, initial=0.01)
    votes = np.hstack([votes, ~votes.any(axis=1, keepdims=True)]).astype(float)
    trust = np.append(trust, prior / 10)
    known = np.stack([trust, 1 - trust]) * votes.sum(axis=0)
    for _ in range(rounds):
        weights = np.stack([posterior, 1 - posterior])
        fires = ((weights @ votes + known) / 2 + 0.1) / (weights.sum(axis=1, keepdims=True) + 0.2)
        residual = votes - weights.T @ fires
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-9
        correlation = (residual.T @ residual) / len(votes) / np.outer(spread, spread)
        repeats = np.maximum(votes @ np.clip(correlation, 0, 1), 1)
        evidence = (votes * np.log(fires[0] / fires[1]) / repeats).sum(axis=1)
        posterior = _sigmoid(evidence + np.log(prior / (1 - prior)))
    return posterior


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def linear_classifier(
    samples: Samples, targets: np.ndarray, penalty: float = 0.003, rounds: int = 200
) -> tuple[np.ndarray, float]:
    """Logistic regression of soft targets on stems.

    An absolute penalty first picks the stems that matter; a second fit without it
    gives them their full weights.
    """
    picked, _ = _fit(samples, targets, np.ones(len(samples.stems), bool), penalty, rounds)
    return _fit(samples, targets, picked != 0, penalty / 20, rounds)


def _fit(
    samples: Samples, targets: np.ndarray, used: np.ndarray, penalty: float, rounds: int
) -> tuple[np.ndarray, float]:
    """Accelerated proximal gradient steps over the ``used`` stems."""
    inside = used[samples.columns]
    rows, columns, size = samples.rows[inside], (np.cumsum(used) - 1)[samples.columns[inside]], int(used.sum())
    n = len(samples.labels)
    weights, bias = np.zeros(size), float(np.log(targets.mean() / (1 - targets.mean())))
    ahead, momentum, step = weights, 1.0, 4 / (1 + len(rows) / n)
    for _ in range(rounds):
        error = _sigmoid(np.bincount(rows, ahead[columns], n) + bias) - targets
        moved = ahead - step * np.bincount(columns, error[rows], size) / n
        bias -= error.mean()
        shrunk = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = shrunk + (momentum - 1) / following * (shrunk - weights)
        weights, momentum = shrunk, following
    out = np.zeros(len(used))
    out[used] = weights
    return out, bias


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the stems that matter, the stems in ascending order."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability between 0 and 1 that the text is toxic."""
        found = np.isin(self.stems, word_stems(text), assume_unique=True)
        return float(_sigmoid(self.weights[found].sum() + self.bias))


def learn_toxicity(
    labelled: DataFrame, most_texts: int = TRAINING_TEXTS, labels: DataFrame | None = None
) -> ToxicityModel:
    """Fit voters, label model and classifier on (doc_id, text, toxic).

    ``labels`` (doc_id, toxic), if given, is where the labels of (doc_id, text) stand.

    About ``most_texts`` texts at most are used, up to half of them toxic; only
    their stems reach the Spark driver. Scores are set back to the share of toxic
    texts among all. Without texts of both labels every score is that share.
    """
    marked = (labelled if labels is None else labels).withColumn("toxic", F.col("toxic").cast("int"))
    if labels is None:
        sample, sizes = draw_per_label(marked, "toxic", most_texts)
    else:
        sample, sizes = labelled_texts(labelled, marked, "toxic", most_texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks = (c.to_pylist() for c in batch.columns)
            found = [[bool(p.search(text or "")) for p in PATTERNS] for text in texts]
            columns = [pa.array([word_stems(t).view(np.int64) for t in texts], pa.list_(pa.int64())),
                       pa.array(found, pa.list_(pa.bool_())), pa.array(marks, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["stems", "patterns", "toxic"])

    schema = "stems array<bigint>, patterns array<boolean>, toxic int"
    table = sample.select("text", "toxic").mapInArrow(features, schema).toArrow()
    truth = np.array(table["toxic"].to_pylist(), int)
    if len(set(truth.tolist())) < 2:
        mean = float(np.clip(truth.mean() if len(truth) else 0.0, 0.001, 0.999))
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(mean / (1 - mean))))
    found = table["stems"].combine_chunks()
    samples = Samples.of(
        found.value_lengths().to_numpy(), found.flatten().to_numpy().view(np.uint64),
        np.array(table["patterns"].to_pylist()), truth,
    )
    votes = lexicon_voters(samples)
    trust = (votes[truth == 1].sum(axis=0) + truth.mean()) / (votes.sum(axis=0) + 1)
    posterior = label_model(votes, trust, prior=float(truth.mean()))
    weights, bias = linear_classifier(samples, np.clip(posterior, 0.001, 0.999))
    drawn = truth.sum() / (truth == 0).sum()
    bias += float(np.log(sizes[1] / sizes[0] / drawn))
    return ToxicityModel(samples.stems[weights != 0], weights[weights != 0], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add column ``name`` from the whole ``text``; null and empty texts have the score of no words."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return documents.withColumn(name, F.arrow_udf(score, "double")("text"))
