"""Batch job: raw feeds -> silver tables, with a row-count audit.

Raw tables are opened in registry order; a missing one stops the job, and the
tables before it are still cleaned and written.  The per-table jobs then run
concurrently (a few at a time), so small feeds do not leave the cluster idle
one after another.  The row counts of the audit come from actions, exact even
when a lost executor makes Spark re-run a stage.  An empty raw table is skipped and its previous
silver table stays.  If a table fails, tables not yet started are not started
and the first failure in registry order is raised.  Each write replaces the
whole silver table, so running the job again after a stop repairs any table it
left half written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunning import specs
from dunning.operators.silver import to_silver
from dunning.sources import bronze, declared, lake

CORRUPT = "_corrupt_record"
AUDIT_SCHEMA = "table_name string, rows_read bigint, rows_corrupt bigint, rows_written bigint"

RawReader = Callable[[str], DataFrame]


def parquet_feed_reader(spark: SparkSession, folder: str) -> RawReader:
    """Reader of raw feeds stored as ``<folder>/<feed>.parquet``."""
    return lambda table: spark.read.parquet(lake.feed_table_path(folder, table))


def json_feed_reader(spark: SparkSession, root: str) -> RawReader:
    """Reader of raw feeds from the JSON landing zone under ``root``.

    Rows keep the unparsable-record column, so the audit counts them; the
    landing day comes from the folder and the landing time from the file.
    """
    return lambda table: bronze.landed_rows(spark, root, table)


def declared_feed_reader(spark: SparkSession, root: str) -> RawReader:
    """Reader of raw feeds from the JSON landing zone with declared column types, in either file layout.

    No pass over the files infers a schema, and a stray value never changes a column's type.
    """
    return lambda table: declared.declared_rows(declared.landed_records(spark, root, table), table)


def silver_table(raw: DataFrame, table: str, run_ts: datetime, silver_root: str) -> dict:
    """Clean one non-empty raw table into its silver table; return its audit row.

    The counts come from actions (a count of the raw rows, which Parquet
    answers from file footers, and a count of the written table), not from
    accumulators, so a stage re-run after a lost executor cannot inflate them.
    """
    corrupt = bronze.corrupt_flag(raw)
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(corrupt).alias("rows_corrupt")).collect()[0]
    parsed = raw.filter(~corrupt)
    if CORRUPT in parsed.columns:
        parsed = parsed.drop(CORRUPT)
    silver = to_silver(parsed, table, run_ts)
    lake.silver_parquet_sink(silver, silver_root, table)
    written = lake.read_parquet(raw.sparkSession, lake.silver_path(silver_root, table), silver.schema).count()
    return {
        "table_name": table,
        "rows_read": int(read["rows_read"]),
        "rows_corrupt": int(read["rows_corrupt"]),
        "rows_written": int(written),
    }


def silver_schemas(read_raw: RawReader, tables: Iterable[str], run_ts: datetime) -> dict[str, StructType]:
    """The silver schema of each table, so that one cleaned to no rows can still be read."""
    schemas = {}
    for table in tables:
        raw = read_raw(table)
        schemas[table] = to_silver(raw.drop(CORRUPT), table, run_ts).schema
    return schemas


def build_silver(
    spark: SparkSession,
    read_raw: RawReader,
    silver_root: str,
    run_ts: datetime,
    tables: Iterable[str] = specs.FEED_NAMES,
    concurrency: int = 4,
) -> DataFrame:
    """Clean every raw feed into ``<silver_root>/silver/<table>/``.

    Returns the audit: one row per non-empty table with rows read, rows that
    could not be parsed, and rows written, in registry order.
    """
    opened: list[tuple[str, DataFrame]] = []
    missing: Exception | None = None
    for table in tables:
        try:
            opened.append((table, read_raw(table)))
        except Exception as err:
            missing = err
            break

    def clean(item: tuple[str, DataFrame]) -> dict | None:
        table, raw = item
        if raw.isEmpty():
            return None
        return silver_table(raw, table, run_ts, silver_root)

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [pool.submit(clean, item) for item in opened]
        failure = None
        for future in futures:
            if failure is not None:
                future.cancel()
                continue
            try:
                future.result()
            except Exception as err:
                failure = err
    if failure is not None:
        raise failure
    if missing is not None:
        raise missing
    audit = [f.result() for f in futures]
    return spark.createDataFrame([a for a in audit if a is not None], AUDIT_SCHEMA)
