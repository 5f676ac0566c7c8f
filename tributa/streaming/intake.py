"""Judging requests continuously as they arrive.

Each micro-batch (``foreachBatch``) adds its new distinct requests to the
accumulated request table and re-judges only what the new rows can change:

* sales requests sharing a document key with a new sales request (whether a
  request is a duplicate depends on the earlier requests for that document);
* void requests of issuers with a new void request (void numbers follow
  arrival order per issuer, so a late request renumbers that issuer's later
  voids);
* the new rows themselves.

All other verdicts are kept.  The result after each batch therefore equals
the batch intake jobs over every request seen so far.  Each micro-batch
publishes only its new requests and the verdicts it (re)judged, together, as
one version; the current verdict of a request is the one from the latest
version.  A replayed batch finds its version published and is skipped, and a
repeated delivery in a later batch is removed against the accumulated
requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tributa.functions.text import strip_space
from tributa.operators import intake as it
from tributa.sources.schemas import ISSUERS, SUBMISSIONS
from tributa.sources.store import latest_version, publish_batch, read_all_versions

# Request columns the verdicts depend on; payloads are not kept in the accumulated table.
REQUEST_COLUMNS = ["submission_id", "received_at", "channel_id", "entry", "ruc", "file_name"]
VERDICT_COLUMNS = ["submission_id", "received_at", "entry", "ruc", "file_name", "issuer_id", "status", "reject_reason", "ack"]
REQUESTS = StructType([SUBMISSIONS[c] for c in REQUEST_COLUMNS])
VERDICTS = StructType(
    [*(SUBMISSIONS[c] for c in VERDICT_COLUMNS[:5]), ISSUERS["issuer_id"], *(StructField(c, StringType()) for c in VERDICT_COLUMNS[6:])]
)


def _sales_keys(rows: DataFrame, issuers: DataFrame) -> DataFrame:
    keyed = it.validate_issuers(it.key_submissions(rows), issuers)
    return keyed.select(
        "submission_id", "issuer_id", F.col("type_code"), strip_space(F.col("series")).alias("series_key"), "number"
    )


def judge_increment(
    seen: DataFrame | None, batch: DataFrame, issuers: DataFrame, vouchers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(new distinct requests of ``batch``, verdicts of every request they can affect)."""
    new = batch.select(*REQUEST_COLUMNS).dropDuplicates(["submission_id"])
    if seen is not None:
        new = new.join(seen.select("submission_id"), "submission_id", "left_anti")
    requests = new if seen is None else seen.unionByName(new)

    sales = requests.filter(F.col("entry").isin(*it.SALES_ENTRIES))
    new_keys = _sales_keys(new.filter(F.col("entry").isin(*it.SALES_ENTRIES)), issuers).drop("submission_id").distinct()
    sales_scope_ids = _sales_keys(sales, issuers).join(new_keys, ["issuer_id", "type_code", "series_key", "number"], "left_semi")
    sales_scope = sales.join(
        sales_scope_ids.select("submission_id").unionByName(new.select("submission_id")).distinct(), "submission_id", "left_semi"
    )

    new_voids = new.filter(F.col("entry").isin(*it.VOID_ENTRIES))  # no verdict on a void depends on other requests
    rejudged = (
        it.judge_sales(sales_scope, issuers, vouchers).select(*VERDICT_COLUMNS)
        .unionByName(it.judge_voids(new_voids, issuers, vouchers).select(*VERDICT_COLUMNS))
    )
    return new, rejudged


def _accumulated(spark: SparkSession, root: str) -> tuple[DataFrame | None, DataFrame | None]:
    """(all requests, current verdicts) from the published versions, or (None, None)."""
    if latest_version(spark, root) is None:
        return None, None
    requests = read_all_versions(spark, root, "requests", REQUESTS)
    verdicts = read_all_versions(spark, root, "verdicts", VERDICTS, "_version")
    latest = verdicts.groupBy("submission_id").agg(F.max_by(F.struct(*VERDICT_COLUMNS), "_version").alias("_v"))
    latest = latest.select(*[F.col(f"_v.{c}").alias(c) for c in VERDICT_COLUMNS])
    return requests.dropDuplicates(["submission_id"]), latest


def run_stream_intake(
    spark: SparkSession, source: str, issuers: DataFrame, vouchers: DataFrame, root: str, checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Drain the request stream at ``source``; returns the current verdicts."""
    reader = spark.readStream.schema(SUBMISSIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source).filter(F.col("entry").isin(*it.SALES_ENTRIES, *it.VOID_ENTRIES))

    def process(batch: DataFrame, batch_id: int) -> None:
        seen, verdicts = _accumulated(spark, root)
        new, rejudged = judge_increment(seen, batch, issuers, vouchers)
        quarantine = rejudged.filter(F.col("status") == "rejected").select(*it.QUARANTINE_COLUMNS)
        if verdicts is not None:  # what was rejected before is in the quarantine already
            known = verdicts.filter(F.col("status") == "rejected").select("submission_id")
            quarantine = quarantine.join(known, "submission_id", "left_anti").select(*it.QUARANTINE_COLUMNS)
        publish_batch({"requests": new, "verdicts": rejudged, "quarantine": quarantine}, root, batch_id)

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(availableNow=True).start()
    query.awaitTermination()
    return _accumulated(spark, root)[1]
