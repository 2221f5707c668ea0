"""Command-line runner for the batch jobs.

    spark-submit --py-files dunning.zip dunning/plans/run.py refresh --raw s3://bucket/raw --lake s3://bucket/lake
    python -m dunning.plans.run silver --landing s3://bucket/landing --lake s3://bucket/lake

    python -m dunning.plans.run ingest --api https://host --header "Authorization: Bearer ..." --lake s3://bucket/lake

``ingest`` reads all feeds from the paged API, lands them under the lake's root and
rebuilds their silver tables.  ``--raw`` names a folder of raw feed tables stored as ``<feed>.parquet``;
``--landing`` the JSON landing zone (``incoming/<feed>/eventdate=<day>/``).  The
run timestamp defaults to now (UTC).  The job's audit table is printed.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from dunning.plans import gold_job
from dunning.plans.api_job import api_to_silver
from dunning.plans.silver_job import build_silver, declared_feed_reader, json_feed_reader, parquet_feed_reader
from dunning.plans.workspace import shared_root
from dunning.sources.http_pages import fetch_log


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dunning.plans.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["ingest", "silver", "gold", "refresh"])
    parser.add_argument("--api", help="base URL of the paged API")
    parser.add_argument("--header", action="append", default=[], help="request header for the API, as 'Name: value'; may repeat")
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--raw", help="folder of raw feed tables as <feed>.parquet")
    source.add_argument("--landing", help="root of the JSON landing zone")
    parser.add_argument("--declared-types", action="store_true", help="read --landing with declared column types, not inferred ones")
    parser.add_argument("--lake", required=True, help="root of the silver and gold tables")
    parser.add_argument("--run-ts", help="run timestamp, ISO 8601 (default: now, UTC)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"dunning-{args.job}").getOrCreate()
    run_ts = datetime.fromisoformat(args.run_ts) if args.run_ts else datetime.now(timezone.utc)
    if args.job == "ingest":
        if not args.api:
            parser.error("ingest needs --api")
        headers = {name.strip(): value.strip() for name, _, value in (h.partition(":") for h in args.header)}
        shared_root(spark)  # the fetch log is checkpointed there
        log = fetch_log(spark, args.api, headers=headers)
        api_to_silver(log, args.lake, run_ts).show(truncate=False)
        return
    if args.job != "gold" and not (args.raw or args.landing):
        parser.error("silver and refresh need --raw or --landing")
    reader = None
    if args.raw:
        reader = parquet_feed_reader(spark, args.raw)
    elif args.landing:
        reader = (declared_feed_reader if args.declared_types else json_feed_reader)(spark, args.landing)
    if args.job == "silver":
        build_silver(spark, reader, args.lake, run_ts).show(truncate=False)
    elif args.job == "gold":
        gold_job.build_gold(spark, args.lake, args.lake, run_ts).show(truncate=False)
    else:
        gold_job.refresh(spark, reader, args.lake, run_ts).show(truncate=False)


if __name__ == "__main__":
    main()
