"""Reading the collection platform's paged API as a Spark data source.

``spark.read.format("paged_api")`` fetches ``<base_url>/api/data/<feed>?page=N&limite=M``
from page 1 while the previous reply says another page follows, one input
partition per feed.  With ``pages_per_partition``, each feed is asked for page 1
when the read is planned; if the reply announces ``total_pages``, ranges of pages
are fetched in parallel, and the last range carries on while the replies say
another page follows.  The flag alone decides where a feed ends:
``dunning.sources.api_pages`` resolves the fetch log and ignores pages fetched
past the end.

A failed attempt (no reply, a reply cut off in transit, or an HTTP status other
than 200) is retried up to ``attempts`` in all, waiting ``delays`` seconds between
attempts; then that feed ends and the others go on.  A reply that is not a JSON
object ends its feed without retry.  One row is emitted per attempt, in the
fetch-log schema that ``dunning.sources.api_pages`` resolves into pages, feed
outcomes and records.

Transports: ``http://`` and ``https://`` URLs are fetched with ``urllib``;
``file://`` URLs read recorded replies from ``<dir>/<feed>/page-<N>.json``,
with an optional ``page-<N>.attempt-<K>.status`` file holding a status code or
an error text for that attempt.  :func:`follow_feed` takes any other.
"""

from __future__ import annotations

import hashlib
import http.client
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from dunning import specs

FETCH_LOG_SCHEMA = (
    "fetch_id bigint, run_id bigint, flux string, page int, limite int, tentative int, "
    "fetched_at timestamp_ntz, http_status int, body string, erreur string"
)


def _fetch_id(run_id: int, feed: str, page: int, attempt: int) -> int:
    digest = hashlib.blake2b(f"{run_id}|{feed}|{page}|{attempt}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


#: (status, body, error) of one request: the status is None without a reply, the error None on success.
Answer = tuple[int | None, str | None, str | None]
#: Sends one request: URL, headers, seconds to wait for the reply.
Transport = Callable[[str, Mapping[str, str], float], Answer]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Answer:
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=dict(headers)), timeout=timeout) as reply:
            status, body = reply.status, reply.read().decode("utf-8")
            return status, body, None if status == 200 else f"status {status}"
    except urllib.error.HTTPError as err:
        return err.code, None, f"status {err.code} ({err.reason})"
    except (OSError, http.client.HTTPException, UnicodeDecodeError) as err:
        # no connection, no answer in time, or a reply cut off on its way
        return None, None, f"no whole reply: {type(err).__name__}: {err}"


class RecordedReplies:
    """A transport that answers from files, one set per feed and page."""

    def __init__(self) -> None:
        self._asked: Counter = Counter()

    def __call__(self, url: str, headers: Mapping[str, str], timeout: float) -> Answer:
        path, _, query = url[len("file://"):].partition("?")
        root, feed = path.rsplit("/api/data/", 1)
        page = dict(urllib.parse.parse_qsl(query))["page"]
        self._asked[feed, page] += 1
        status_file = os.path.join(root, feed, f"page-{page}.attempt-{self._asked[feed, page]}.status")
        if os.path.exists(status_file):
            with open(status_file, encoding="utf-8") as fh:
                outcome = fh.read().strip()
            if outcome != "200":
                return int(outcome) if outcome.isdigit() else None, None, outcome
        page_file = os.path.join(root, feed, f"page-{page}.json")
        if not os.path.exists(page_file):
            return 404, None, "status 404"
        with open(page_file, encoding="utf-8") as fh:
            return 200, fh.read(), None


def transport_for(base_url: str) -> Transport:
    return RecordedReplies() if base_url.startswith("file://") else http_get


def page_url(base_url: str, feed: str, page: int, page_size: int) -> str:
    return f"{base_url}/api/data/{urllib.parse.quote(feed)}?page={page}&limite={page_size}"


def _reply_object(body: str | None) -> dict:
    """The reply as an object; empty, so without successor, if it is none."""
    try:
        reply = json.loads(body or "")
    except ValueError:
        return {}
    return reply if isinstance(reply, dict) else {}


def follow_feed(get: Transport, base_url: str, feed: str, page_size: int = 50000, attempts: int = 3, timeout: float = 180,
                delays: Sequence[float] = (5, 15), headers: Mapping[str, str] | None = None,
                first: int = 1, last: int | None = None) -> Iterator[tuple]:
    """(page, attempt, time of the request, status, body, error) of every request made for a feed.

    ``headers`` are sent besides ``Accept: application/json``.
    """
    headers = {"Accept": "application/json", **(headers or {})}
    page = first
    while last is None or page <= last:
        for attempt in range(1, attempts + 1):
            asked_at = datetime.now(timezone.utc).replace(tzinfo=None)
            status, body, error = get(page_url(base_url, feed, page, page_size), headers, timeout)
            yield page, attempt, asked_at, status, body if status == 200 else None, error
            if status == 200:
                break
            if attempt < attempts and delays:
                time.sleep(delays[min(attempt, len(delays)) - 1])
        if status != 200 or not _reply_object(body).get("a_page_suivante"):
            return
        page += 1


class FeedPartition(InputPartition):
    """A range of pages of one feed; ``last`` is None when the range carries on
    while the replies say another page follows."""

    def __init__(self, feed: str, first: int = 1, last: int | None = None):
        self.feed = feed
        self.first = first
        self.last = last


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base_url = options["base_url"].rstrip("/")
        tables = options.get("tables")
        self.feeds = [t.strip() for t in tables.split(",")] if tables else list(specs.FEED_NAMES)
        self.page_size = int(options.get("page_size", 50000))
        self.attempts = int(options.get("attempts", 3))
        self.timeout = float(options.get("timeout", 180))
        self.delays = [float(d) for d in options.get("delays", "5,15").split(",")]
        self.run_id = int(options.get("run_id", int(time.time())))
        self.pages_per_partition = int(options.get("pages_per_partition", 0))
        self.headers = json.loads(options.get("headers", "{}"))

    def _announced_pages(self, feed: str) -> int | None:
        """The page count page 1 announces, or None (no count, or no reply)."""
        headers = {"Accept": "application/json", **self.headers}
        status, body, _ = transport_for(self.base_url)(page_url(self.base_url, feed, 1, self.page_size), headers, self.timeout)
        total = _reply_object(body).get("total_pages") if status == 200 else None
        return total if isinstance(total, int) and total > 0 else None

    def partitions(self):
        parts = []
        for feed in self.feeds:
            total = self._announced_pages(feed) if self.pages_per_partition > 0 else None
            if not total or total <= self.pages_per_partition:
                parts.append(FeedPartition(feed))
                continue
            starts = list(range(1, total + 1, self.pages_per_partition))
            for i, first in enumerate(starts):
                last = None if i == len(starts) - 1 else first + self.pages_per_partition - 1
                parts.append(FeedPartition(feed, first, last))
        return parts

    def read(self, partition: FeedPartition):
        feed = partition.feed
        requests = follow_feed(transport_for(self.base_url), self.base_url, feed, self.page_size, self.attempts, self.timeout,
                               self.delays, self.headers, partition.first, partition.last)
        for page, attempt, asked_at, status, body, error in requests:
            yield (_fetch_id(self.run_id, feed, page, attempt), self.run_id, feed, page, self.page_size, attempt, asked_at,
                   status, body, error)


class PagedApiDataSource(DataSource):
    """Spark data source ``paged_api``: the fetch log of one ingestion run."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return FETCH_LOG_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def fetch_log(
    spark: SparkSession,
    base_url: str,
    tables: list[str] | None = None,
    run_id: int | None = None,
    page_size: int = 50000,
    attempts: int = 3,
    timeout: float = 180,
    delays: tuple[float, ...] = (5, 15),
    pages_per_partition: int = 0,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fetch one ingestion run from the API and return its fetch log.

    With ``pages_per_partition`` > 0, feeds that announce a page count are
    fetched as parallel page ranges.

    The log is checkpointed, so landing the feeds and reporting on them read
    the same replies and the API is called once.
    """
    spark.dataSource.register(PagedApiDataSource)
    reader = (
        spark.read.format("paged_api")
        .option("base_url", base_url)
        .option("page_size", str(page_size))
        .option("attempts", str(attempts))
        .option("timeout", str(timeout))
        .option("delays", ",".join(str(d) for d in delays))
        .option("run_id", str(run_id if run_id is not None else int(time.time())))
        .option("pages_per_partition", str(pages_per_partition))
        .option("headers", json.dumps(dict(headers or {})))
    )
    if tables:
        reader = reader.option("tables", ",".join(tables))
    return reader.load().checkpoint(eager=True)
