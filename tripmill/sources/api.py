"""Call JSON APIs from the executors and store the raw responses as tables.

Responses are persisted before parsing, so losing an executor or rerunning the load does not call the
API again. The response tables are the input to `ingestion.api_trips` and `ingestion.books`.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    url_encode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tripmill.functions.json_values import is_valid_json
from tripmill.operators.columns import union_all
from tripmill.operators.ordering import rank_rows
from tripmill.workspace import checkpoint

# Takes a URL and returns the response body, raising on failure. Runs on the executors.
Fetcher = Callable[[str], str]


class IncompleteFeedError(Exception):
    """Raised when a page before the end of a feed has no valid response after all retries."""


def is_valid_page(body: Column) -> Column:
    """Check that the body is a valid JSON array rather than an error message or a truncated response."""
    return body.rlike(r"\A\s*\[") & is_valid_json(body)


def is_empty_page(body: Column) -> Column:
    """Check whether the body is an empty JSON array, which marks the end of a feed."""
    return body.rlike(r"\A\s*\[\s*\]")


def http_fetcher(
    headers: Mapping[str, str] | None = None,
    max_attempts: int = 4,
    timeout: float = 30.0,
) -> Fetcher:
    """Return a fetcher that retries network errors, HTTP 429 and 5xx responses with exponential backoff."""

    def fetch(url: str) -> str:
        for attempt in range(1, max_attempts + 1):
            try:
                request = urllib.request.Request(url, headers=dict(headers or {}))
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    return response.read().decode("utf-8")
            except OSError as error:
                non_retryable = (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code < 500
                    and error.code != 429
                )
                if non_retryable or attempt == max_attempts:
                    raise
                time.sleep(2**attempt / 4)

    return fetch


def fetch_bodies(requests_df: DataFrame, fetch: Fetcher, connections: int) -> DataFrame:
    """Fetch each row's `url` into a `body` column, with at most `connections` concurrent requests."""

    def fetch_partition(batches):
        for batch in batches:
            for row_index in range(batch.num_rows):
                body = pa.array([fetch(batch["url"][row_index].as_py())], pa.string())
                yield batch.slice(row_index, 1).append_column("body", body)

    schema = StructType([*requests_df.schema, StructField("body", StringType())])
    return checkpoint(
        requests_df.repartition(connections, "url").mapInArrow(fetch_partition, schema)
    )


def fetch_pages(
    feeds_df: DataFrame,
    fetch: Fetcher | None = None,
    page_parameter: str = "page",
    first_page: int = 1,
    connections: int = 16,
    first_wave: int = 8,
    max_attempts: int = 3,
) -> DataFrame:
    """Paginate each feed (`feed_id`, `url`) until an empty page, without knowing the page count in advance.

    Pages are fetched in batches that start at `first_wave` pages and double in size, so a feed of n pages
    takes about log2(n) batches and uses all connections. Returns `response_id`, `feed_id`, a 1-based
    `page_no`, and `body`. Pages fetched past the end of a feed may fail, and are left for the loader to ignore.

    A page that fails or is not a JSON array is retried. If a page before the end is still invalid after
    `max_attempts`, `IncompleteFeedError` is raised, so a feed is never silently truncated.
    """
    batch_dfs = []
    fetch = _with_retries(fetch or http_fetcher(), max_attempts)
    active_feeds_df = checkpoint(feeds_df.select("feed_id", "url"))
    page_offset = 0
    batch_size = first_wave
    while not batch_dfs or not active_feeds_df.isEmpty():
        pages_df = active_feeds_df.withColumn(
            "page_no",
            explode(expr(f"sequence({page_offset + 1}L, {page_offset + batch_size}L)")),
        )
        url = _add_query_parameter(
            col("url"), page_parameter, (col("page_no") + first_page - 1).cast("string")
        )
        batch_dfs.append(
            fetch_bodies(pages_df.withColumn("url", url), fetch, connections)
        )
        validated_df = batch_dfs[-1].withColumn(
            "valid", is_valid_page(col("body")).eqNullSafe(True)
        )
        terminal_pages_by_feed = validated_df.filter(
            ~col("valid") | is_empty_page(col("body"))
        ).groupBy("feed_id")
        finished_feeds_df = checkpoint(
            terminal_pages_by_feed.agg(
                expr("min(struct(page_no, valid, left(body, 200) AS answer)) AS stop")
            )
        )
        if failed_feed := finished_feeds_df.filter("NOT stop.valid").first():
            raise IncompleteFeedError(
                f"feed {failed_feed.feed_id} has no valid page {failed_feed.stop.page_no}: {failed_feed.stop.answer}"
            )
        active_feeds_df = checkpoint(
            active_feeds_df.join(finished_feeds_df, "feed_id", "left_anti")
        )
        page_offset = page_offset + batch_size
        batch_size = batch_size * 2
    # Checkpointing fixes the partitioning and row order, so the IDs are stable across recomputation.
    return union_all(batch_dfs).select(
        monotonically_increasing_id().alias("response_id"), "feed_id", "page_no", "body"
    )


def fetch_by_keys(
    keys: DataFrame,
    url: str,
    fetch: Fetcher | None = None,
    key_parameter: str = "bibkeys",
    keys_per_request: int = 50,
    connections: int = 16,
) -> DataFrame:
    """Query `url` for each distinct key in a single-column DataFrame, in batches of `keys_per_request`.

    Returns `request_id`, `bibkeys` (the requested keys, comma-separated) and `body`.
    """
    ranked_keys_df = rank_rows(
        keys.toDF("key").filter("key != ''").distinct(), [asc("key")]
    )
    requests_df = ranked_keys_df.groupBy(
        ceil(col("rank_no") / keys_per_request).alias("request_id")
    ).agg(array_join(sort_array(collect_list("key")), ",").alias("bibkeys"))
    requests_df = requests_df.withColumn(
        "url", _add_query_parameter(lit(url), key_parameter, col("bibkeys"))
    )
    return fetch_bodies(requests_df, fetch or http_fetcher(), connections).drop("url")


def _with_retries(fetch: Fetcher, max_attempts: int) -> Fetcher:
    """Wrap `fetch` to retry until it gets a JSON array, falling back to the last response body or error text."""

    def fetch_page(url: str) -> str:
        for attempt in range(max_attempts):
            time.sleep(attempt / 4)
            body = None
            try:
                body = fetch(url)
                if isinstance(json.loads(body), list):
                    break
            except (OSError, ValueError, http.client.HTTPException) as error:
                body = body or repr(error)
        return body

    return fetch_page


def _add_query_parameter(url: Column, name: str, value: Column) -> Column:
    return concat(
        url,
        when(url.contains("?"), "&").otherwise("?"),
        lit(f"{name}="),
        url_encode(value),
    )
