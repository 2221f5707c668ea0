"""A Parquet store that grows by whole segments and can be compacted while it is read and written.

Every micro-batch writes a segment of its own and then a commit that names it; rows
without a commit do not exist.  A compaction writes the rows of all live segments into
one new segment, and its single commit names both the new segment and those it
replaces, so a reader finds either all the old files or the new ones.  A stop between
any two writes changes nothing: the replayed batch writes its segment again, or finds
it committed and leaves it alone.

Each commit lies in a folder of its own, because two jobs cannot append to the same one
at once.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dunning.sources import lake

COMMIT_SCHEMA = "segment string, replaces array<string>, committed_at timestamp"


def segment_prefix(checkpoint: str) -> str:
    """A name for the stream with this checkpoint folder: its batches are numbered from 0."""
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}"


def _rows_path(path: str, segment: str) -> str:
    return f"{path.rstrip('/')}/rows/{segment}"


def _commits(spark: SparkSession, path: str) -> list:
    """All commits, one per micro-batch or compaction so far."""
    reader = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
    commits = f"{path.rstrip('/')}/commits"
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("ignore").parquet(f"{commits}/none")
    return reader.parquet(commits).collect()


def live_segments(spark: SparkSession, path: str) -> list[str]:
    """The segments that make up the store now."""
    commits = _commits(spark, path)
    replaced = {old for c in commits for old in c["replaces"]}
    return sorted({c["segment"] for c in commits} - replaced)


def add_segment(rows: DataFrame, path: str, segment: str, replaces: Sequence[str] = ()) -> None:
    """Write rows as a segment and commit it; a segment committed before is left alone."""
    spark = rows.sparkSession
    if any(c["segment"] == segment for c in _commits(spark, path)):
        return
    lake.write_parquet(rows, _rows_path(path, segment))
    commit = spark.createDataFrame([(segment, list(replaces), datetime.now(timezone.utc))], COMMIT_SCHEMA)
    lake.write_parquet(commit.coalesce(1), f"{path.rstrip('/')}/commits/{segment}")


def read_segments(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The rows of all live segments.  An empty store needs a ``schema``."""
    paths = [_rows_path(path, s) for s in live_segments(spark, path)]
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(*paths)


def compact(spark: SparkSession, path: str, current: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite the live segments as one with fewer, larger files.

    ``current`` drops the rows that a reader of the store would drop, such as versions
    replaced by newer ones.  Segments committed meanwhile stay as they are.
    """
    old = live_segments(spark, path)
    if len(old) < 2:
        return
    rows = current(spark.read.parquet(*[_rows_path(path, s) for s in old]))
    add_segment(rows.hint("rebalance"), path, f"compacted-{uuid.uuid4().hex}", old)


def empty_replaced(spark: SparkSession, path: str, unread_for: timedelta = timedelta(days=1)) -> None:
    """Leave one empty file of every segment replaced at least ``unread_for`` ago, when no reader can still need it."""
    before = datetime.now() - unread_for
    for commit in _commits(spark, path):
        if commit["committed_at"] <= before:
            for segment in commit["replaces"]:
                old = spark.read.parquet(_rows_path(path, segment))
                if not old.isEmpty():
                    spark.createDataFrame([], old.schema).coalesce(1).write.mode("overwrite").parquet(_rows_path(path, segment))
