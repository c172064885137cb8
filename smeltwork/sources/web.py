"""Fetch web pages on the executors.

A fetcher maps a DataFrame of requests to responses, adding `status`, `error`, `html`, `redirect_url` and `hop`.
Fetchers operate on whole DataFrames, so they can either make HTTP calls or join against recorded responses.
"""

import sys
import threading
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from smeltwork.operators.dedup import dedup_latest_wide

# Pickle this module by value so executors can run its functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetcher = Callable[[DataFrame], DataFrame]
HttpGet = Callable[[str, str, int], tuple[int, str | None]]

HTTP_OK = 200
USER_AGENT = "Mozilla/5.0 (compatible; smeltwork)"
TIMEOUT_SECONDS = 20
MAX_HOPS = 16

_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "status": pa.int32(),
        "error": pa.string(),
        "html": pa.string(),
        "redirect_url": pa.string(),
        "hop": pa.int32(),
    }
)
_PAGES_PER_BATCH = 64


def fetch_pages(
    urls_df: DataFrame,
    fetcher: Fetcher,
    user_agent: str = USER_AGENT,
    timeout_seconds: int = TIMEOUT_SECONDS,
) -> DataFrame:
    """Fetch each row's `url` once. Failures are returned as rows, and `html` is null unless the status is 200.

    Each redirect the fetcher follows adds a row with an incremented `hop` and the redirect target as `url`.
    Spark repeats the requests for every action on the result, so materialize it before use.
    """
    requests_df = urls_df.withColumns(
        {"user_agent": F.lit(user_agent), "timeout_seconds": F.lit(timeout_seconds)}
    )
    html = F.when(F.col("status") == HTTP_OK, F.col("html"))
    return fetcher(requests_df).select(
        *urls_df.columns, "status", "error", html.alias("html"), "redirect_url", "hop"
    )


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, *_: object) -> None:
        return None


class _HttpClient:
    """Share one opener across a task's requests. Building an opener loads every CA certificate, which is slow."""

    def __init__(self) -> None:
        self._lock, self._opener = threading.Lock(), None

    def __reduce__(self) -> tuple:
        # Locks and TLS contexts cannot be pickled, so executors get a new instance.
        return type(self), ()

    def opener(self) -> urllib.request.OpenerDirector:
        with self._lock:
            self._opener = self._opener or urllib.request.build_opener(
                _NoRedirectHandler
            )
            return self._opener


_HTTP_CLIENT = _HttpClient()


def http_get(url: str, user_agent: str, timeout_seconds: int) -> tuple[int, str | None]:
    """Send a GET request. Return the status with the decoded body on success, or the `Location` on a redirect."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("not an HTTP address")
    request = urllib.request.Request(url, headers={"User-Agent": user_agent})
    try:
        with _HTTP_CLIENT.opener().open(request, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except urllib.error.HTTPError as http_error:
        with http_error:
            return http_error.code, http_error.headers.get("Location")


def make_http_fetcher(
    get: HttpGet = http_get,
    tasks: int | None = None,
    threads: int = 4,
    per_host: int = 2,
) -> Fetcher:
    """Create a fetcher that calls `get` and follows redirects, making at most `MAX_HOPS` requests per row.

    Concurrency is limited to `tasks * threads` requests overall and `per_host` for each host. Exceptions from
    `get` are recorded in the row's `error`. Failed requests are not retried and do not affect other requests.
    """

    def follow_redirects(request: dict, bucket_lock: threading.Lock) -> list[dict]:
        responses, url = [], request["url"]
        with bucket_lock:
            for hop in range(MAX_HOPS):
                responses.append(response := {"url": url, "hop": hop})
                try:
                    response["status"], text = get(
                        url, request["user_agent"], request["timeout_seconds"]
                    )
                    if not (text and 300 <= response["status"] < 400):
                        response["html"] = text
                        break
                    response["redirect_url"] = url = urllib.parse.urljoin(url, text)
                except Exception as error:
                    response["error"] = f"{type(error).__name__}: {error}"
                    break
                if any(url == previous["url"] for previous in responses):
                    break
        return responses

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
                    chunk, locks = batch.slice(offset, _PAGES_PER_BATCH), defaultdict(
                        threading.Lock
                    )
                    requests = chunk.select(
                        ["url", "user_agent", "timeout_seconds"]
                    ).to_pylist()
                    chains = list(
                        pool.map(
                            follow_redirects,
                            requests,
                            [locks[bucket] for bucket in chunk["_lane"].to_pylist()],
                        )
                    )
                    request_batch = chunk.drop_columns(["url", "_lane"]).take(
                        [
                            row_index
                            for row_index, chain in enumerate(chains)
                            for _ in chain
                        ]
                    )
                    response_batch = pa.RecordBatch.from_pylist(
                        [response for chain in chains for response in chain],
                        _RESPONSE_SCHEMA,
                    )
                    yield pa.record_batch(
                        request_batch.columns + response_batch.columns,
                        request_batch.schema.names + _RESPONSE_SCHEMA.names,
                    )

    def fetcher(requests_df: DataFrame) -> DataFrame:
        schema = StructType(
            [*requests_df.drop("url").schema, *from_arrow_schema(_RESPONSE_SCHEMA)]
        )
        num_partitions = (
            tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        # Hash each host's URLs into `per_host` buckets. Each bucket goes to one task, which fetches its URLs serially.
        bucket = F.xxhash64(
            F.lower(F.try_parse_url("url", F.lit("HOST"))),
            F.pmod(F.xxhash64("url"), F.lit(per_host)),
        )
        partitioned_df = requests_df.withColumn("_lane", bucket).repartition(
            num_partitions, "_lane"
        )
        return partitioned_df.sortWithinPartitions(F.crc32("url")).mapInArrow(
            fetch_partition, schema
        )

    return fetcher


def make_replay_fetcher(
    recorded_df: DataFrame, join_keys: Sequence[str], order_by: Sequence[str]
) -> Fetcher:
    """Create a fetcher that replays the latest recorded response for each request's `join_keys`, even a failed one.

    The last `order_by` column must uniquely identify a recorded response.
    """

    def fetcher(requests_df: DataFrame) -> DataFrame:
        responses_df = dedup_latest_wide(
            recorded_df.select(
                *join_keys, *order_by, "status", "error", "html", "redirect_url"
            ),
            join_keys,
            order_by,
        )
        responses_df = responses_df.drop(*order_by).withColumn("_recorded", F.lit(True))
        error = F.when(F.col("_recorded"), F.col("error")).otherwise("no reply")
        joined_df = requests_df.hint("shuffle_hash").join(
            responses_df, list(join_keys), "left"
        )
        return joined_df.withColumns({"error": error, "hop": F.lit(0)}).drop(
            "_recorded"
        )

    return fetcher
