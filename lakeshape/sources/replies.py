"""Replies of the film web service: recorded tables and live HTTP calls.

Both paths produce the same reply table (``REPLY_SCHEMA``), so the parsing
and resolution logic never knows whether a reply came from a recording or a
live call:

* ``latest_replies`` picks, per request key, the latest successful reply of a
  recorded reply table (ties go to the largest request id), with an
  aggregation that combines map-side;
* ``fetch_replies`` calls the live service from the executors with
  ``mapInPandas``: keys are de-duplicated first, the partition count caps the
  number of concurrent connections, every call has a timeout and a bounded
  number of retries, and the raw replies are meant to be stored before they
  are parsed so that a retried task or a second action never re-parses a
  different answer.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import stored

REPLY_SCHEMA = (
    "request_id bigint, request_kind string, request_key string, movie_id bigint, "
    "http_status int, body string, fetched_at timestamp_ntz"
)
# HTTP statuses worth another attempt: rate limiting and server-side failures.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


def latest_replies(replies: DataFrame, kind: str) -> DataFrame:
    """Per request key of ``kind``: the body of the latest HTTP 200 reply."""
    ok = replies.filter((F.col("request_kind") == F.lit(kind)) & (F.col("http_status") == 200))
    best = ok.groupBy("request_key").agg(F.max(F.struct("fetched_at", "request_id", "body")).alias("reply"))
    return best.select("request_key", F.col("reply.body").alias("body"))


class HttpTransport:
    """Calls the film web service; picklable, so executors can carry it.

    ``url_templates`` maps a request kind to a URL with a ``{key}``
    placeholder, for example ``{"find": "https://host/find/{key}?source=imdb",
    "movie": "https://host/movie/{key}"}``. Credentials, when needed, come from
    the caller through ``headers`` or the templates; none are built in.
    """

    def __init__(
        self,
        url_templates: dict[str, str],
        headers: dict[str, str] | None = None,
        timeout: float = 10.0,
        retries: int = 3,
        backoff: float = 0.5,
    ) -> None:
        self.url_templates = dict(url_templates)
        self.headers = dict(headers or {})
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def __call__(self, kind: str, key: str) -> tuple[int, str | None]:
        url = self.url_templates[kind].format(key=urllib.parse.quote(str(key), safe=""))
        status, body = 0, None
        for attempt in range(self.retries + 1):
            try:
                request = urllib.request.Request(url, headers=self.headers)
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return response.status, response.read().decode("utf-8")
            except urllib.error.HTTPError as error:
                status, body = error.code, None
                if error.code not in RETRYABLE_STATUSES:
                    return status, body
            except (urllib.error.URLError, TimeoutError, OSError):
                status, body = 0, None
            if attempt < self.retries:
                time.sleep(self.backoff * (2**attempt))
        return status, body


def _call_service(kind: str, transport: Callable[[str, str], tuple[int, str | None]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key in batch["request_key"]:
                status, body = transport(kind, key)
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                movie_id = int(key) if kind == "movie" and str(key).isdigit() else None
                rows.append((kind, key, movie_id, int(status), body, fetched))
            yield pd.DataFrame(
                rows, columns=["request_kind", "request_key", "movie_id", "http_status", "body", "fetched_at"]
            ).astype({"movie_id": "Int64"})

    return run


def fetch_replies(
    keys: DataFrame,
    key_col: str,
    kind: str,
    transport: Callable[[str, str], tuple[int, str | None]],
    concurrency: int = 8,
) -> DataFrame:
    """One live request per distinct key, at most ``concurrency`` at a time.

    Returns replies in ``REPLY_SCHEMA``; failed calls keep their status (0 for
    a timeout or connection failure) and a null body.
    """
    distinct_keys = keys.select(F.col(key_col).cast("string").alias("request_key")).dropna().distinct()
    schema = "request_kind string, request_key string, movie_id bigint, http_status int, body string, fetched_at timestamp_ntz"
    replies = distinct_keys.repartition(concurrency).mapInPandas(_call_service(kind, transport), schema)
    return replies.select(F.xxhash64("request_kind", "request_key", "fetched_at").alias("request_id"), *replies.columns)


class Coverage(NamedTuple):
    """Distinct keys of one kind of request: how many there were, had a stored reply, were asked for, and got no reply."""

    request_kind: str
    keys: int
    reused: int
    called: int
    unanswered: int


class ReplyStore:
    """Raw replies under one folder, added to by each run that asks for more."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def add(self, replies: DataFrame) -> None:
        """Keep more replies; all of them or, if the write fails, none."""
        replies.select(*self._columns()).write.mode("append").parquet(self.folder)

    def _columns(self) -> list[str]:
        return self.spark.createDataFrame([], REPLY_SCHEMA).columns

    def replies(self) -> DataFrame:
        """All replies kept so far."""
        return self.spark.read.schema(REPLY_SCHEMA).parquet(self.folder)

    def complete(
        self, keys: DataFrame, kind: str, ask: Callable[..., DataFrame], keys_at_once: int = 100_000
    ) -> Coverage:
        """Ask for the ``request_key`` values that have no successful reply of this ``kind`` yet, once each.

        The replies are kept after every ``keys_at_once`` keys or so, so a run that
        stops loses no more than those. Null keys are left out.
        """
        self.add(self.spark.createDataFrame([], REPLY_SCHEMA))  # so that there is a table to read
        wanted = stored(keys.select("request_key").dropna().distinct(), "wanted-keys")
        missing = stored(wanted.join(latest_replies(self.replies(), kind), "request_key", "left_anti"), "missing-keys")
        total, called = wanted.count(), missing.count()
        rounds = math.ceil(called / keys_at_once)
        for turn in range(rounds):
            some = missing.where(F.pmod(F.xxhash64("request_key"), F.lit(rounds)) == turn)
            self.add(ask(some, kind=kind))
        unanswered = missing.join(latest_replies(self.replies(), kind), "request_key", "left_anti").count() if called else 0
        return Coverage(kind, total, total - called, called, unanswered)


# Ship this module's worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
