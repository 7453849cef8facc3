"""Bounded training samples that keep the texts of rare labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudwatch.llm.mixing import share_targets


def draw_per_label(labelled: DataFrame, label: str, most_texts: int) -> tuple[DataFrame, dict]:
    """About ``most_texts`` rows at most with known ``label``, and how many rows each label has in all.

    Labels have equal parts of the sample; what a rare one leaves goes to the others.
    Rows are drawn by a hash of ``doc_id``, so reruns agree.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    sizes = dict(sorted(map(tuple, labelled.groupBy(label).count().collect())))
    parts = share_targets(list(sizes.values()), [1.0] * len(sizes), most_texts, repeats=1.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    drawn = [F.when(F.col(label) == name, draw < part / size * 1_000_000) for (name, size), part in zip(sizes.items(), parts)]
    return labelled.where(F.coalesce(*drawn, F.lit(False))), sizes


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most_texts: int) -> tuple[DataFrame, dict]:
    """(doc_id, text, label) of about ``most_texts`` labelled documents at most, and each label's size.

    The sample is drawn from ``labels`` (doc_id, label) alone. Only its ids go to the
    scan of ``documents``, so no text is shuffled.
    """
    drawn, sizes = draw_per_label(labels.select("doc_id", label).distinct(), label, most_texts)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), sizes
