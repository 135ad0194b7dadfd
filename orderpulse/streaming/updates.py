"""Results of stateful streaming queries, kept as the newest row of each key.

In update mode a query emits the rows that a micro-batch changed.  They are written
under the micro-batch's number, so a batch that runs again replaces its own rows, and
the newest row of a key is its current value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import MAX_EVENT_AGE, MAX_FUTURE_SKEW

# How long state is kept after an event time: the accepted age and future skew, and an
# hour for files that come in out of order.
STATE_DELAY = f"{int((MAX_EVENT_AGE + MAX_FUTURE_SKEW).total_seconds()) + 3600} seconds"


def run_updates(result: DataFrame, out: str, checkpoint: str) -> None:
    """Run a stateful query over all input there is, writing the rows that change."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    query = (
        result.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def newest_rows(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The current row of each key."""
    rows = spark.read.parquet(out)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select(*keys, "v.*")
