"""Running request counts per sender, entry point and day.

Repeated deliveries are removed by the streaming deduplication state (kept in
the query's checkpoint, so a restart does not count them again).  Late rows
are never dropped: there is no watermark, and each row counts in the UTC
day of its own ``received_at``.  The aggregate is small (senders x entry
points x days) and is published whole after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.functions.text import strip_space
from tributa.sources.schemas import SUBMISSIONS
from tributa.sources.store import latest_version, publish_batch

ACTIVITY_COLUMNS = [
    "ruc_clean", "entry", "day", "requests", "payload_bytes", "first_received_at", "last_received_at",
]


def issuer_activity(requests: DataFrame) -> DataFrame:
    """The aggregate over a (streaming or static) frame of distinct requests."""
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("received_at")))
    return requests.groupBy(strip_space(F.col("ruc")).alias("ruc_clean"), "entry", day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce(F.length("payload"), F.lit(0))).cast("long").alias("payload_bytes"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def run_issuer_activity(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Drain the request stream at ``source`` and return the published aggregate."""
    reader = spark.readStream.schema(SUBMISSIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source).select("submission_id", "received_at", "entry", "ruc", "payload")
    counts = issuer_activity(stream.dropDuplicates(["submission_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch({"activity": batch.select(*ACTIVITY_COLUMNS)}, root, batch_id)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest_table(spark, root, "activity")


def read_latest_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={version}/{name}")

