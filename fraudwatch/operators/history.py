"""What came before a row: card history and file order, without one task per card or file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.operators.sampling import global_positions

DAY_SECONDS = 86_400


def epoch_seconds(ts: str) -> Column:
    """Seconds from 1970 to a zone-less time, whatever zone the session has."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * DAY_SECONDS + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def card_history(rows: DataFrame) -> DataFrame:
    """Per row of (source, row_id, cc_num, trans_date_trans_time, amt), what its card did before.

    The past of a row is every row of its card at an earlier second. Adds
    payments_24h and amount_24h (exactly 24 hours earlier counts; 0 if none),
    seconds_since_last, and amount_ratio, the amount over the mean of the whole past
    (both null without a past).

    A card's rows are grouped by day, each day seeing the day before it, and the
    totals of all earlier days are carried over. So a card with a large share of all
    rows is spread over as many groups as it has days.
    """
    timed = rows.select("source", "row_id", "cc_num", "amt", epoch_seconds("trans_date_trans_time").alias("t"))
    timed = timed.withColumn("own_day", F.floor(F.col("t") / DAY_SECONDS))

    by_card = Window.partitionBy("cc_num").orderBy("own_day").rowsBetween(Window.unboundedPreceding, -1)
    days = timed.groupBy("cc_num", "own_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amount"), F.max("t").alias("last"))
    carried = days.select(
        "cc_num", F.col("own_day").alias("day"),
        F.coalesce(F.sum("n").over(by_card), F.lit(0)).alias("carried_n"),
        F.coalesce(F.sum("amount").over(by_card), F.lit(0.0)).alias("carried_amount"),
        F.max("last").over(by_card).alias("carried_last"),
    )

    seen = timed.withColumn("day", F.explode(F.array(F.col("own_day"), F.col("own_day") + 1)))
    in_day = Window.partitionBy("cc_num", "day").orderBy("t")
    last_24h, earlier = in_day.rangeBetween(-DAY_SECONDS, -1), in_day.rangeBetween(Window.unboundedPreceding, -1)
    own = F.col("own_day") == F.col("day")
    framed = seen.withColumns({
        "payments_24h": F.count(F.lit(1)).over(last_24h),
        "amount_24h": F.coalesce(F.sum("amt").over(last_24h), F.lit(0.0)),
        "n": F.count(F.when(own, 1)).over(earlier),
        "amount": F.coalesce(F.sum(F.when(own, F.col("amt"))).over(earlier), F.lit(0.0)),
        "last": F.max("t").over(earlier),
    }).where(own)
    past = framed.join(carried, ["cc_num", "day"])
    mean = (F.col("amount") + F.col("carried_amount")) / F.nullif(F.col("n") + F.col("carried_n"), F.lit(0))
    return past.select(
        "source", "row_id", "payments_24h", "amount_24h",
        (F.col("t") - F.coalesce("last", "carried_last")).alias("seconds_since_last"),
        F.try_divide(F.col("amt"), mean).alias("amount_ratio"),
    )


def late_rows(rows: DataFrame, before: int = 10, block: int = 10_000) -> DataFrame:
    """Rows of (source, row_id, trans_num, trans_time) earlier than the latest of the ``before`` rows above them.

    Rows stand in order of row_id within each source. They are numbered and cut into
    blocks of equal size; each block also sees the last ``before`` rows of the block
    above it, so no result depends on where a block or a partition ends.
    """
    block = max(block, before)
    order = [F.col(c) for c in ("source", "row_id", "trans_time", "trans_num")]
    placed = global_positions(rows, order).withColumn("own", F.floor((F.col("position") - 1) / block))
    near_end = F.col("position") > (F.col("own") + 1) * block - before
    seen = F.when(near_end, F.array(F.col("own"), F.col("own") + 1)).otherwise(F.array("own"))
    above = Window.partitionBy("source", "block").orderBy("position").rowsBetween(-before, -1)
    compared = placed.withColumn("block", F.explode(seen)).withColumn("neighbour_time", F.max("trans_time").over(above))
    late = compared.where((F.col("own") == F.col("block")) & (F.col("trans_time") < F.col("neighbour_time")))
    lag = epoch_seconds("neighbour_time") - epoch_seconds("trans_time")
    return late.select("source", "row_id", "trans_num", "trans_time", "neighbour_time",
                       (lag / DAY_SECONDS).alias("lag_days"))
