"""Text quality from random-indexing word vectors and a small network.

A text is read as a sequence of marks. A common word is its own mark, any other word
is marked by its shape (``Xx,`` for ``Stone,``), and a word that repeats the one
before by a sign of its own. Every mark has a sparse random index vector; its word
vector is the sum of the index vectors around it in all documents (Kanerva et al.,
2000), so marks used alike have like vectors. The mean vector of a text goes through
a network of two layers. A temperature, fitted on texts that the network did not
learn from, makes its scores probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudwatch.llm.sampling import labelled_texts

TRAINING_TEXTS = 5_000
MARKS = 1_500
DIMENSIONS = 96
HIDDEN = 32
REPEATED = "="
SLICE_CHARS = 1 << 20
_SPACE = re.compile(r"\s")


def word_shape(word: str) -> str:
    """Runs of capitals, letters and digits as X, x and 0; runs of any other character as one."""
    kinds = ("X" if c.isupper() else "x" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return "".join(kind for kind, _ in groupby(kinds))


def word_slices(text: str | None) -> Iterator[list[str]]:
    """The text's words in lists of bounded size; each list starts with the last word of the one before."""
    text, start, last = text or "", 0, [""]
    while start < len(text):
        gap = _SPACE.search(text, start + SLICE_CHARS)
        end = gap.start() if gap else len(text)
        words = last + text[start:end].split()
        yield words
        start, last = end, words[-1:]


class _Numbers(dict):
    """Numbers of words; those outside the vocabulary have their shape's, or 0. Remembers short ones."""

    def __missing__(self, word: str) -> int:
        number = self.get(word_shape(word), 0)
        if len(word) <= 32 and len(self) < 200_000:
            self[word] = number
        return number


@dataclass(frozen=True)
class Vocabulary:
    """The marks with a number of their own, from 1 on; 0 stands for all others."""

    marks: tuple[str, ...]

    @cached_property
    def _numbers(self) -> _Numbers:
        return _Numbers({mark: i + 1 for i, mark in enumerate(self.marks)})

    def __getstate__(self) -> dict:
        return {"marks": self.marks}

    def __len__(self) -> int:
        return len(self.marks) + 1

    def sequences(self, text: str | None) -> Iterator[np.ndarray]:
        """The numbers of all the text's words in order, slice by slice."""
        numbers, repeated = self._numbers, self._numbers[REPEATED]
        for words in word_slices(text):
            yield np.array([repeated if a == b else numbers[b] for a, b in zip(words, words[1:])], np.int64)

    def counts(self, text: str | None) -> np.ndarray:
        """How often each number occurs in the whole text."""
        total = np.zeros(len(self), np.int64)
        for sequence in self.sequences(text):
            total += np.bincount(sequence, minlength=len(self))
        return total


def learn_vocabulary(texts: DataFrame, most_marks: int = MARKS) -> Vocabulary:
    """The words and shapes found in most of the sample's texts, ties in order."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = {word for words in word_slices(text) for word in words[1:]}
                yield pa.RecordBatch.from_arrays([pa.array(sorted(words | set(map(word_shape, words))), pa.string())], ["mark"])

    found = texts.select("text").mapInArrow(marks, "mark string").groupBy("mark").count()
    common = found.where("count >= 3").orderBy(F.desc("count"), "mark").limit(most_marks).collect()
    return Vocabulary(tuple(dict.fromkeys([REPEATED, *(row["mark"] for row in common)])))


def index_vectors(vocabulary: Vocabulary, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A fixed sparse vector of each mark: a few places, drawn by its hash, hold 1 or -1."""
    vectors = np.zeros((len(vocabulary), dimensions))
    for i, mark in enumerate(("", *vocabulary.marks)):
        draw = np.random.default_rng(zlib.crc32(mark.encode("utf-8", "surrogatepass")))
        places = draw.choice(dimensions, 6, replace=False)
        vectors[i, places] = draw.choice([-1.0, 1.0], 6)
    return vectors


def learn_word_vectors(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Unit vectors from the words beside each mark in all documents, itself included.

    Tasks count neighbours among the vocabulary's marks, so what they send back has the
    vocabulary's size, not the corpus's.
    """
    size, index = len(vocabulary), index_vectors(vocabulary)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros(size * size)
        for batch in batches:
            for text in batch.column(0):
                for numbers in vocabulary.sequences(text.as_py()):
                    np.add.at(together, numbers[:-1] * size + numbers[1:], 1.0)
        together = together.reshape(size, size)
        around = (together + together.T) @ index
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(around))], ["mark", "around"])

    table = documents.select("text").mapInArrow(neighbours, "mark int, around array<double>")
    sums = [F.sum(F.col("around")[i]).alias(f"d{i}") for i in range(index.shape[1])]
    around = np.zeros_like(index)
    for row in table.groupBy("mark").agg(*sums).collect():
        around[row["mark"]] = row[1:]
    return _unit(_unit(around) + _unit(index))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Network:
    """Two layers: standardised inputs, tanh units, one logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.tanh((inputs - self.centre) / self.spread @ first + first_bias) @ second + second_bias

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, rounds: int = 400, rate: float = 0.01, decay: float = 1e-3) -> Network:
        """Adam steps on the whole sample; the start is seeded, so reruns agree."""
        draw = np.random.default_rng(7)
        centre, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        x = (inputs - centre) / spread
        first = draw.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1])
        weights = [first, np.zeros(HIDDEN), draw.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(())]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, rounds + 1):
            hidden = np.tanh(x @ weights[0] + weights[1])
            error = (_sigmoid(hidden @ weights[2] + weights[3]) - labels) / len(x)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [x.T @ back + decay * weights[0], back.sum(axis=0), hidden.T @ error + decay * weights[2], error.sum()]
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                weights[i] = weights[i] - rate * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
        return cls(centre, spread, tuple(weights))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes the labels likeliest, between 1/8 and 8."""
    choices = 2.0 ** np.linspace(-3, 3, 121)
    signed = np.where(labels == 1, logits, -logits)
    return float(choices[np.argmin([np.logaddexp(0, -signed / t).mean() for t in choices])])


@dataclass(frozen=True)
class QualityModel:
    """Scores texts; without a network, every text has the share of good ones as its score."""

    vocabulary: Vocabulary
    vectors: np.ndarray
    network: Network | None
    temperature: float
    prior: float

    def score(self, text: str | None) -> float:
        """Probability between 0 and 1 that the text has label 1."""
        if self.network is None:
            return float(_sigmoid(self.prior))
        logit = self.network.logits(pooled(self.vocabulary.counts(text), self.vectors))
        return float(_sigmoid(logit / self.temperature + self.prior))


def pooled(counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of a text's words; zeros if it has none."""
    return counts @ vectors / max(int(counts.sum()), 1)


def learn_quality(
    documents: DataFrame, labels: DataFrame, corpus: DataFrame, label: str = "quality", most_texts: int = TRAINING_TEXTS
) -> QualityModel:
    """Fit the classifier on ``documents`` (doc_id, text) that ``labels`` (doc_id, label) marks 0 or 1.

    About ``most_texts`` labelled texts at most are used, both labels alike as far as
    they go, and scores are set back to the share of each among all labels. Word
    vectors come from every text of ``corpus``. With one label only, or none, every
    score is the share of label 1.
    """
    sample, sizes = labelled_texts(documents, labels, label, most_texts)
    good, bad = (sizes.get(value, 0) + 0.5 for value in (1, 0))
    prior = float(np.log(good / bad))
    if min(good, bad) < 1:
        return QualityModel(Vocabulary(()), np.empty((1, 0)), None, 1.0, prior)
    vocabulary = learn_vocabulary(sample)
    vectors = learn_word_vectors(corpus, vocabulary)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marked, held = batch.columns
            found = [pooled(vocabulary.counts(text.as_py()), vectors) for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), marked, held], ["inputs", "label", "held"])

    held = F.pmod(F.xxhash64(F.lit("temperature"), "doc_id"), F.lit(5)) == 0
    columns = sample.select("text", F.col(label).cast("int").alias("label"), held.alias("held"), "doc_id").orderBy("doc_id").drop("doc_id")
    table = columns.mapInArrow(pool, "inputs array<double>, label int, held boolean").toArrow()
    inputs = np.array(table["inputs"].to_pylist(), float).reshape(-1, vectors.shape[1])
    marked, held = (np.array(table[name].to_pylist()) for name in ("label", "held"))
    if len(set(marked[~held].tolist())) < 2:
        return QualityModel(vocabulary, vectors, None, 1.0, prior)
    network = Network.fit(inputs[~held], marked[~held])
    temperature = fit_temperature(network.logits(inputs[held]), marked[held]) if held.any() else 1.0
    drawn = np.log((marked == 1).sum() / (marked == 0).sum())
    return QualityModel(vocabulary, vectors, network, temperature, float(prior - drawn))


def score_quality(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add column ``name`` from the whole ``text``; null and blank texts have the score of no words."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return documents.withColumn(name, F.arrow_udf(score, "double")("text"))
