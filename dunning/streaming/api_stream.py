"""Streaming landing of the paged API: fetch attempts in, feeds landed when complete.

Fetch attempts arrive as a stream, in any order.  Every micro-batch adds its
attempts to a segment store, then judges all feed requests over their stored
attempts, once for both landing and report.  A feed request whose scan is complete
and succeeded is landed through the JSON landing zone, whose landing log makes
each feed request land once even when a batch is replayed.  Success cannot be
undone by later attempts (a page is retried only after a failure), so landing
as soon as a feed is complete is safe; failed feeds never land.  The per-feed
report is republished after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dunning.sources import api_pages, bronze
from dunning.streaming.segment_store import add_segment, compact, read_segments, segment_prefix

ATTEMPT_SCHEMA = (
    "fetch_id bigint, run_id bigint, flux string, page int, limite int, tentative int, "
    "fetched_at timestamp_ntz, http_status int, body string, erreur string"
)


def attempts_path(root: str) -> str:
    return f"{root.rstrip('/')}/state/api_attempts"


def report_path(root: str) -> str:
    return f"{root.rstrip('/')}/ingest_report"


def stored_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt received so far, once each."""
    return read_segments(spark, attempts_path(root), ATTEMPT_SCHEMA).dropDuplicates(["fetch_id"])


def compact_attempts(spark: SparkSession, root: str) -> None:
    """Rewrite the stored attempts into fewer files."""
    compact(spark, attempts_path(root), lambda rows: rows.dropDuplicates(["fetch_id"]))


def ingest_batch(spark: SparkSession, root: str, batch: DataFrame, segment: str) -> None:
    """Store one batch of attempts, land the feed requests it completed, and
    republish the report."""
    add_segment(batch.select(*[f.split(" ")[0] for f in ATTEMPT_SCHEMA.split(", ")]), attempts_path(root), segment)
    bronze.ingest_to_bronze(stored_attempts(spark, root), root).write.mode("overwrite").parquet(report_path(root))


def feed_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-feed report over every attempt received so far."""
    return api_pages.feed_outcomes(stored_attempts(spark, root))


def start_api_stream(
    spark: SparkSession, source: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start landing feed requests from a stream of fetch attempts."""

    stream = segment_prefix(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            ingest_batch(spark, root, batch, f"{stream}-{batch_id}")

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
