"""Document fingerprints: the k smallest hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole. Two sketches estimate
resemblance and containment, and one the number of distinct shingles. Everything
is a column expression, so sketches are made inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.llm.common import WORD_PATTERN

SKETCH = 128
SHINGLE = 5
_SPAN = float(1 << 63)


def _with(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, which may refer to it for each element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sketch(text: str | Column, k: int = SKETCH, shingle: int = SHINGLE) -> Column:
    """The k smallest distinct shingle hashes, ascending.

    Fewer words than ``shingle`` are one shingle; null and blank texts have none.
    """

    def smallest(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle + 1, F.lit(1))
        hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, shingle)))
        positive = F.transform(hashes, lambda h: F.shiftrightunsigned(h, 1))
        return F.when(F.size(words) > 0, F.slice(F.array_sort(F.array_distinct(positive)), 1, k))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))
    return F.coalesce(_with(words, smallest), F.array().cast("array<bigint>"))


def merged(a: str | Column, b: str | Column, k: int = SKETCH) -> Column:
    """The sketch of both parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: str | Column, b: str | Column, k: int = SKETCH) -> Column:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty ones."""
    both = F.size(F.array_intersect(merged(a, b, k), F.array_intersect(a, b)))
    union = F.size(merged(a, b, k))
    return F.when(union == 0, F.lit(1.0)).otherwise(both / union)


def distinct_shingles(a: str | Column, k: int = SKETCH) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * _SPAN / F.element_at(a, -1))


def containment(a: str | Column, b: str | Column, k: int = SKETCH) -> Column:
    """Estimated share of a's shingles that b holds too; 1 if a is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    own = distinct_shingles(a, k)
    return F.when(own == 0, F.lit(1.0)).otherwise(F.least(shared / own, F.lit(1.0)))


def merge_parts(parts: DataFrame, key: str, column: str, k: int = SKETCH) -> DataFrame:
    """One sketch for each ``key`` from any number of parts; tasks keep k hashes of a key at most."""
    hashes = parts.select(key, F.explode(column).alias("_hash")).distinct()
    ranked = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy("_hash")))
    return ranked.where(F.col("_rank") <= k).groupBy(key).agg(F.array_sort(F.collect_list("_hash")).alias(column))


def as_text(a: str | Column) -> Column:
    """The sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(rows: DataFrame, order: str, columns: list[str], parts: int) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by ``order``; the last is followed by the first.

    Rows are dealt into ranges of ``order``, and the first row of each range also
    ends the range before it, so no task sees more than a range. Rows that tie
    follow each other by ``columns``; null comes first.
    """
    shares = [i / parts for i in range(parts)]
    found = rows.agg(F.min(order), F.percentile_approx(order, shares, 10_000)).first()
    lowest = None if rows.where(F.col(order).isNull()).limit(1).count() else found[0]
    bounds = sorted({b for b in [found[0], *(found[1] or [])] if b is not None})
    if lowest is None:
        bounds = [None, *bounds]
    known = F.array(*[F.lit(b).cast("bigint") for b in bounds if b is not None])
    nulls = int(lowest is None)
    passed = F.size(F.filter(known, lambda b: b <= F.col(order))) if len(bounds) > nulls else F.lit(0)
    ranged = rows.withColumn("_range", F.when(F.col(order).isNull(), 0).otherwise(passed - 1 + nulls))
    ranged = ranged.withColumn("_ends", F.lit(False))
    first = F.col(order).isin([b for b in bounds if b is not None]) | F.col(order).isNull()
    ends = ranged.where(first).withColumns({
        "_range": F.pmod(F.col("_range") - 1, F.lit(max(1, len(bounds)))), "_ends": F.lit(True)
    })
    by = Window.partitionBy("_range").orderBy("_ends", order, *columns)
    following = {f"next_{c}": F.lead(c).over(by) for c in columns}
    return ranged.union(ends).withColumns(following).where("not _ends").drop("_range", "_ends")
