"""Web API extraction: turn a DataFrame of requests into a DataFrame of responses."""

from __future__ import annotations

import itertools
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.payloads import parse_json
from martwright.functions.temporal import to_utc_ntz
from martwright.operators.joins import enrich
from martwright.session import materialize

Transport = Callable[[str], tuple[int, str]]
"""Takes a URL and returns the response status code and body."""

Source = Callable[[DataFrame, int], DataFrame]
"""Takes requests and an attempt number, and returns each request with ``http_status`` and its payload."""

MAX_ATTEMPTS = 3
INITIAL_BACKOFF_SECONDS = 1

_CONNECTIONS_PER_TASK = 8
_RESPONSE_BATCH_CHARS = 8 << 20
_RESPONSE_SCHEMA = pa.schema(
    {"http_status": pa.int32(), "body": pa.string(), "error": pa.string()}
)


def is_ok() -> Column:
    """Return a condition that is true when ``http_status`` is 200."""
    return F.col("http_status") == HTTPStatus.OK.value


def http_get(url: str, timeout_seconds: float = 30) -> tuple[int, str]:
    """Send a GET request and return the status code and body. This is the default transport."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status or HTTPStatus.OK.value, response.read().decode()
    except urllib.error.HTTPError as http_error:
        return http_error.code, http_error.read().decode(errors="replace")


def render_url(template: str, columns: Sequence[str]) -> Column:
    """Build a URL by replacing each ``{column}`` placeholder with the row's URL-encoded value."""
    url = F.lit(template)
    for name in columns:
        url = F.replace(
            url, F.lit(f"{{{name}}}"), F.url_encode(F.col(name).cast("string"))
        )
    return url


def fetch(
    requests_df: DataFrame,
    url: Column,
    transport: Transport = http_get,
    connections: int = 8,
) -> DataFrame:
    """Send each request and add the response's ``http_status`` and ``body``, or ``error`` if the call raised.

    Requests run on the executors, at most ``connections`` at a time. They are resent every
    time the result is evaluated, so write or materialize it before reusing it.
    """

    def fetch_url(request_url: str) -> tuple[int | None, str | None, str | None]:
        try:
            return *transport(request_url), None
        except Exception as exc:
            return None, None, repr(exc)

    num_tasks = math.ceil(connections / _CONNECTIONS_PER_TASK)
    num_threads = connections // num_tasks

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                # Flush responses by size so that large bodies do not accumulate in memory.
                responses, buffered_chars, offset = [], 0, 0
                for urls in itertools.batched(
                    batch["_url"].to_pylist(), 4 * num_threads
                ):
                    responses += pool.map(fetch_url, urls)
                    buffered_chars += sum(
                        len(body or "") for _, body, _ in responses[-len(urls) :]
                    )
                    if buffered_chars >= _RESPONSE_BATCH_CHARS or offset + len(
                        responses
                    ) == len(batch):
                        request_batch = batch.slice(
                            offset, len(responses)
                        ).drop_columns("_url")
                        response_arrays = map(
                            pa.array, zip(*responses), _RESPONSE_SCHEMA.types
                        )
                        yield pa.RecordBatch.from_arrays(
                            [*request_batch.columns, *response_arrays],
                            names=schema.names,
                        )
                        responses, buffered_chars, offset = (
                            [],
                            0,
                            offset + len(responses),
                        )

    schema = StructType([*requests_df.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
    return (
        requests_df.withColumn("_url", url)
        .repartition(num_tasks)
        .mapInArrow(fetch_batches, schema)
    )


def with_response_metadata(source: Source) -> Source:
    """Wrap a live source to add ``fetched_at`` (UTC) and ``response_id``, matching recorded responses."""

    def fetch_with_metadata(requests_df: DataFrame, attempt_no: int) -> DataFrame:
        responses_df = source(requests_df, attempt_no).withColumn(
            "fetched_at", to_utc_ntz(F.current_timestamp())
        )
        return responses_df.withColumn(
            "response_id", F.xxhash64(*requests_df.columns, "fetched_at")
        )

    return fetch_with_metadata


def no_pause(seconds: float) -> None:
    """Do nothing. Used in place of ``time.sleep`` when replaying recorded responses."""


def get_backoff_seconds(attempt_no: int) -> int:
    """Return the exponential backoff in seconds before an attempt, or 0 for the first attempt."""
    return 0 if attempt_no == 1 else INITIAL_BACKOFF_SECONDS * 2 ** (attempt_no - 2)


def fetch_with_retries(
    requests_df: DataFrame,
    source: Source,
    has_payload: Column,
    max_attempts: int = MAX_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
    is_final: Column | None = None,
) -> DataFrame:
    """Fetch requests from ``source``, retrying with exponential backoff, and return one row per attempt.

    ``outcome`` is ``success`` for status 200 with a payload and ``rejected`` for a non-retryable
    failure matching ``is_final`` (by default, any 4xx status except 429). Otherwise it is ``retry``,
    or ``exhausted`` on the last attempt. ``wait_seconds`` is the cumulative backoff. Pending requests
    are retried together, so executor tasks never sleep. Responses are materialized in the shared
    folder, so completed calls are not repeated.
    """
    status = F.col("http_status")
    if is_final is None:
        is_final = status.between(400, 499) & (
            status != HTTPStatus.TOO_MANY_REQUESTS.value
        )
    attempt_dfs = []
    pending_df = requests_df
    wait_seconds = 0
    for attempt_no in range(1, max_attempts + 1):
        if attempt_dfs:
            if pending_df.isEmpty():
                break
            sleep(get_backoff_seconds(attempt_no))
            wait_seconds += get_backoff_seconds(attempt_no)
        outcome = (
            F.when(is_ok() & has_payload, "success")
            .when(is_final, "rejected")
            .otherwise("exhausted" if attempt_no == max_attempts else "retry")
        )
        attempt_columns = {
            "attempt_no": F.lit(attempt_no),
            "outcome": outcome,
            "wait_seconds": F.lit(wait_seconds),
        }
        attempt_dfs.append(
            materialize(source(pending_df, attempt_no).withColumns(attempt_columns))
        )
        pending_df = (
            attempt_dfs[-1]
            .where(F.col("outcome") == "retry")
            .select(*requests_df.columns)
        )
    return reduce(DataFrame.unionByName, attempt_dfs)


def lookup_enrich(
    df: DataFrame,
    url: Column,
    output_column: str,
    payload_type: str,
    transport: Transport = http_get,
    connections: int = 8,
) -> DataFrame:
    """Enrich each row with the parsed JSON response from its ``url``.

    Each distinct URL is fetched once. All input rows are preserved, and ``output_column`` is
    null where the URL is null or the request fails.
    """
    with_url_df = df.withColumn("_address", url)
    urls_df = with_url_df.select("_address").dropna().distinct()
    responses_df = fetch(urls_df, F.col("_address"), transport, connections).where(
        is_ok()
    )
    payloads_df = materialize(
        responses_df.select(
            "_address", parse_json("body", payload_type).alias(output_column)
        )
    )
    return enrich(with_url_df, payloads_df, ["_address"], probe=with_url_df).drop(
        "_address"
    )
