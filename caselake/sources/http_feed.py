"""Fetch a paginated JSON feed over HTTP, in parallel on the executors."""

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from caselake.functions.dates import now, timestamp_ntz_literal
from caselake.operators.feed import RESPONSE_SCHEMA, check_responses
from caselake.session import create_local_df
from caselake.storage import create_scratch_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INCOMPLETE = "incomplete: gave up before the end of the feed"
MAX_CONCURRENT_WAVES = 64

_ATTEMPT_SCHEMA = pa.schema(
    [
        ("run_ts", pa.timestamp("us")),
        ("source", pa.string()),
        ("page_no", pa.int32()),
        ("url", pa.string()),
        ("attempt", pa.int32()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("fetch_error", pa.string()),
    ]
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for requests that get no response, HTTP 429 or a 5xx status."""

    attempts: int = 3
    timeout_seconds: float = 30.0
    first_pause_seconds: float = 1.0


@dataclass(frozen=True)
class PagedFeed:
    """An HTTP feed paginated through `{page}`, or `{offset}` and `{limit}`, URL placeholders.

    A URL without placeholders is fetched once. Calling the feed with a SparkSession returns the
    responses for one run; jobs also accept any other callable that returns persisted responses.
    """

    url: str
    page_size: int = 50_000
    connections: int = 8
    pages_per_wave: int = 32
    retry: RetryPolicy = RetryPolicy()

    def __call__(self, spark: SparkSession) -> DataFrame:
        """Fetch pages in batches (waves) until a valid, empty page marks the end of the feed.

        After `pages_per_wave` consecutive page failures, the run aborts and appends an error
        response marking it incomplete. Each wave is persisted on arrival so that downstream steps
        never refetch it. Long feeds are fetched several waves at a time, which may over-fetch by
        up to 25%; the extra pages are excluded from the result.
        """
        run_ts = now(spark)
        scratch_dir = create_scratch_folder(spark)
        reader = spark.read.schema(f"{RESPONSE_SCHEMA}, wave int")
        by_offset = "{offset}" in self.url
        is_paged = by_offset or "{page}" in self.url
        cursor = _Crawl(
            self.page_size, self.pages_per_wave if is_paged else 1, by_offset
        )
        waves = []
        while not cursor.is_over and (is_paged or not waves):
            wave_path = f"{scratch_dir}/wave={len(waves)}"
            fetch_responses(
                self._requests(spark, run_ts, cursor), self.retry
            ).write.parquet(wave_path)
            pages_df = (
                check_responses(reader.parquet(wave_path))
                .groupBy("page_no")
                .max("records")
            )
            cursor.advance(
                [record_count for _, record_count in sorted(pages_df.collect())]
            )
            waves.append({"wave": len(waves), "next_page": cursor.page})

        waves_df = F.broadcast(create_local_df(spark, waves, "wave int, next_page int"))
        responses_df = (
            reader.parquet(scratch_dir)
            .join(waves_df, "wave")
            .where("page_no < next_page")
        )
        error_row = {
            "fetch_id": -int(run_ts.timestamp() * 1e6),
            "fetch_error": INCOMPLETE,
        }
        error_row |= {"run_ts": run_ts, "source": self._source, "page_no": cursor.page}
        error_df = create_local_df(
            spark, [error_row] * (is_paged and not cursor.ended), RESPONSE_SCHEMA
        )
        return responses_df.drop("wave", "next_page").unionByName(error_df)

    @property
    def _source(self) -> str:
        """The URL for logging, without the query string, which may contain an access token."""
        return self.url.partition("?")[0]

    def _requests(
        self, spark: SparkSession, run_ts: datetime, cursor: "_Crawl"
    ) -> DataFrame:
        page = cursor.page + F.col("id")
        offset = cursor.offset + F.col("id") * cursor.step
        replacements = {"{page}": page, "{offset}": offset, "{limit}": cursor.step}
        url = F.lit(self.url)
        for placeholder, value in replacements.items():
            url = F.replace(url, F.lit(placeholder), F.lit(value).cast("string"))
        num_tasks = min(self.connections, cursor.wave_size)
        return spark.range(
            cursor.wave_size * cursor.waves_at_once, numPartitions=num_tasks
        ).select(
            timestamp_ntz_literal(run_ts).alias("run_ts"),
            F.lit(self._source).alias("source"),
            page.cast("int").alias("page_no"),
            url.alias("url"),
        )


class _Crawl:
    """Pagination state: the start position, page count and page size of the next wave.

    Offsets within a wave are speculative, since the server may return a different number of
    records than requested. Such a page ends its wave, and the next page is fetched alone to probe
    the server's actual page size. The wave size then doubles as long as the offsets are correct.
    """

    def __init__(self, page_size: int, max_wave_size: int, by_offset: bool):
        self._page_size = page_size
        self._max_wave_size = max_wave_size
        self._by_offset = by_offset
        self._failed_in_a_row = self._full_waves_in_a_row = 0
        self.page = 0
        self.offset = 0
        self.step = page_size
        self.ended = False
        self.wave_size = 1 if by_offset else max_wave_size

    @property
    def is_over(self) -> bool:
        return self.ended or self._failed_in_a_row >= self._max_wave_size

    @property
    def waves_at_once(self) -> int:
        """The number of waves per fetch, which grows on long feeds to amortize fixed overhead."""
        return min(1 + self._full_waves_in_a_row // 4, MAX_CONCURRENT_WAVES)

    def advance(self, record_counts: list[int | None]) -> None:
        """Advance one wave at a time, given each page's record count (None for a failed page)."""
        for wave in batched(record_counts, self.wave_size):
            is_full = self._accept(wave) and len(wave) == self._max_wave_size
            self._full_waves_in_a_row = self._full_waves_in_a_row + 1 if is_full else 0
            if self.is_over or not is_full:
                return

    def _accept(self, record_counts: Sequence[int | None]) -> bool:
        """Process one wave; return False if the feed ended or the predicted offsets are invalid."""
        is_probe = self.wave_size == 1
        self.wave_size = min(2 * self.wave_size, self._max_wave_size)
        for index, count in enumerate(record_counts):
            self.page += 1
            self.offset += self.step if count is None else count
            self._failed_in_a_row = self._failed_in_a_row + 1 if count is None else 0
            self.ended = count == 0 and not any(record_counts[index:])
            if self.ended:
                return False
            if self._by_offset and count not in (None, self.step):
                if is_probe:
                    self.step = count
                else:
                    self.step, self.wave_size = self._page_size, 1
                return False
        return True


def fetch_responses(
    requests_df: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Fetch each request (`run_ts`, `source`, `page_no`, `url`) and return one row per attempt.

    Failures are returned as rows rather than raised. Each input partition uses one connection.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            attempts = [
                {**request, **response}
                for response in _fetch_page_with_retries(request["url"], retry)
            ]
            yield pa.RecordBatch.from_pylist(attempts, _ATTEMPT_SCHEMA)

    pages_df = requests_df.select("run_ts", "source", "page_no", "url")
    attempts_df = pages_df.mapInArrow(
        fetch_partition, from_arrow_schema(_ATTEMPT_SCHEMA, prefer_timestamp_ntz=True)
    )
    fetch_id = F.shiftrightunsigned(F.xxhash64("run_ts", "url", "attempt"), 1)
    return attempts_df.select(fetch_id.alias("fetch_id"), "*").drop("url", "attempt")


def _fetch_page_with_retries(url: str, retry: RetryPolicy) -> Iterator[dict]:
    for attempt in range(retry.attempts):
        if attempt:
            time.sleep(retry.first_pause_seconds * 2 ** (attempt - 1))
        response = _http_get(url, retry.timeout_seconds)
        yield {"attempt": attempt, **response}
        status = response.get("http_status")
        if (
            status is not None
            and status != http.client.TOO_MANY_REQUESTS
            and status < 500
        ):
            return


def _http_get(url: str, timeout_seconds: float) -> dict:
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            status = response.status or int(http.client.OK)
            charset = response.headers.get_content_charset("utf-8")
            payload = response.read()
    except urllib.error.HTTPError as error:
        return {"http_status": error.code}
    except (OSError, http.client.HTTPException) as error:
        return {"fetch_error": str(error) or type(error).__name__}
    try:
        body = payload.decode(charset).removeprefix("\N{BYTE ORDER MARK}")
    except (UnicodeDecodeError, LookupError):
        body = None
    return {"http_status": status, "body": body}
