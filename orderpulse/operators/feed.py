"""The live feed: a short list of the newest events, put together from messages.

Merging is associative: a list of the first events of some messages, merged with that
of others, gives the list of all.  A feed can therefore be kept up to date message by
message, or worked out for any number of messages at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderpulse.config import FEED_MERGED, FEED_SAMPLE_PER_BATCH

# What viewers see of an event; customers are left out.
FEED_COLUMNS = ["event_id", "order_id", "event_type", "occurred_at", "amount_mad", "category", "city", "payment_method"]


def feed_messages(events: DataFrame, message: str, keep: int = FEED_SAMPLE_PER_BATCH) -> DataFrame:
    """The newest events of each commit, by sequence number, as one ``message`` to viewers."""
    newest = F.row_number().over(W.partitionBy(message).orderBy(F.desc("seq")))
    return events.withColumn("_n", newest).where(F.col("_n") <= keep).select(
        F.col(message).alias("message"), "seq", *FEED_COLUMNS
    )


def merge_feed(messages: DataFrame, keep: int = FEED_MERGED) -> DataFrame:
    """The first ``keep`` events of all messages: newest message first, no event id twice."""
    place = F.struct("message", "seq")
    values = [c for c in FEED_COLUMNS if c != "event_id"]
    foremost = messages.groupBy("event_id").agg(F.max_by(F.struct("message", "seq", *values), place).alias("e"))
    return foremost.select("e.message", "e.seq", "event_id", *[f"e.{c}" for c in values]).orderBy(
        F.desc("message"), F.desc("seq")
    ).limit(keep)


def positioned(feed: DataFrame) -> DataFrame:
    """A feed as viewers get it: position 1 is the newest event, money is a double."""
    order = W.orderBy(F.desc("message"), F.desc("seq"))  # a feed is a short list
    return feed.select(F.row_number().over(order).cast("int").alias("position"), *FEED_COLUMNS).withColumn(
        "amount_mad", F.col("amount_mad").cast("double")
    )
