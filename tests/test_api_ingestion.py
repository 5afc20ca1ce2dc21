"""Tests for JSON API ingestion. All APIs and responses, including the malformed ones, are synthetic."""

import io
import json
import urllib.error
import urllib.request
from urllib.parse import parse_qs, urlparse

import pytest

from tests.builders import at, make_df, make_raw_df, write_dataset
from tests.comparing import collect_sorted_rows, run_duckdb_sql, collect_sorted_values
from tripmill.ingestion import books, duckdb_sql
from tripmill.ingestion.api_trips import api_trips, load_api_trips, replace_trip_tables
from tripmill.plans.inferred_api import unpivot_non_null_fields
from tripmill.reports import api_feeds
from tripmill.reports.api_feeds import api_feed_health
from tripmill.sources import api


def make_page_body(*vendors):
    return json.dumps([{"vendor_name": vendor} for vendor in vendors])


RESPONSES = [
    (1, 1, 1, make_page_body("superseded")),
    (2, 1, 1, make_page_body("a", "a")),
    (3, 1, 1, '[{"vendor_name": "cut of'),
    (4, 1, 2, " [ ]\n"),
    (5, 1, 3, make_page_body("stale")),
    (6, 2, 1, make_page_body("b")),
    (7, 2, 2, '{"error": "try again"}'),
    (8, 2, 3, make_page_body("beyond a gap")),
    (9, 3, 2, make_page_body("no first page")),
    (10, 3, 0, make_page_body("before the first page")),
    (11, 4, 1, None),
    (12, 5, 1, "[]"),
    (13, 5, 1, make_page_body("c")),
    (14, 5, 2, make_page_body("trailing junk") + "x"),
]


def test_reads_each_feed_until_first_missing_or_empty_page(spark):
    trips = api_trips(make_raw_df(spark, "trip_api_pages", RESPONSES))
    expected = [(1, 1, 0, "a"), (1, 1, 1, "a"), (2, 1, 0, "b"), (5, 1, 0, "c")]
    assert (
        collect_sorted_rows(trips, "feed_id", "page_no", "record_no", "vendor_name")
        == expected
    )


def test_feed_health_distinguishes_end_of_feed_from_missing_page(spark, tmp_path):
    assert collect_sorted_rows(
        api_feed_health(spark, write_dataset(tmp_path, trip_api_pages=RESPONSES))
    ) == [
        (1, 5, 1, 1, True),
        (2, 3, 1, 1, False),
        (3, 2, 0, 1, False),
        (4, 1, 0, 0, False),
        (5, 3, 1, 0, False),
    ]


def test_fields_and_elements_with_wrong_type_become_null(spark):
    valid_record = {
        "vendor_name": " K ",
        "Trip_Pickup_DateTime": "2009-06-01 10:00:00",
        "Passenger_Count": 2,
        "Tip_Amt": 1,
    }
    invalid_record = {
        "vendor_name": 5,
        "Trip_Pickup_DateTime": "2009-06-31 10:00:00",
        "Passenger_Count": 2.0,
        "tip_amt": 1,
    }
    trips = api_trips(
        make_raw_df(
            spark,
            "trip_api_pages",
            [(1, 1, 1, json.dumps([valid_record, invalid_record, None, 7]))],
        )
    )
    assert collect_sorted_rows(
        trips,
        "record_no",
        "vendor_name",
        "trip_pickup_date_time",
        "passenger_count",
        "tip_amt",
    ) == [
        (0, " K ", at("2009-06-01 10:00"), 2, 1.0),
        *((record_no, None, None, None, None) for record_no in (1, 2, 3)),
    ]


def test_fetches_all_pages_of_feeds_with_unknown_length(spark):
    def fake_fetch(url):
        query = {
            name: int(values[0])
            for name, values in parse_qs(urlparse(url).query).items()
        }
        return json.dumps(
            [] if query["p"] == query["length"] else [{"Passenger_Count": query["p"]}]
        )

    feeds = make_df(
        spark,
        "feed_id bigint, url string",
        [(n, f"https://trips.invalid/?length={n}") for n in (0, 2, 11)],
    )
    responses = api.fetch_pages(
        feeds, fake_fetch, page_parameter="p", first_page=0, connections=2, first_wave=2
    )
    expected = [(length, page_no) for length in (2, 11) for page_no in range(length)]
    assert (
        collect_sorted_rows(api_trips(responses), "feed_id", "passenger_count")
        == expected
    )
    assert collect_sorted_rows(responses.groupBy("feed_id").count()) == [
        (0, 2),
        (2, 6),
        (11, 14),
    ]


def test_retries_malformed_page_and_ignores_errors_after_last_page(spark):
    failed_pages = set()

    def fake_fetch(url):
        page_no = int(url.rpartition("=")[2])
        if page_no > 5:
            raise urllib.error.HTTPError(url, 404, "not found", {}, None)
        if page_no == 3 and page_no not in failed_pages:
            failed_pages.add(page_no)
            return '[{"vendor_name": "cut of'
        return make_page_body() if page_no == 5 else make_page_body(str(page_no))

    feeds = make_df(
        spark, "feed_id bigint, url string", [(1, "https://trips.invalid/")]
    )
    assert collect_sorted_values(
        api_trips(api.fetch_pages(feeds, fake_fetch, connections=2)), "vendor_name"
    ) == ["1", "2", "3", "4"]


def test_keeps_undeclared_fields_and_quarantines_ambiguous_trips(spark, namespace):
    first_record = {
        "TipAmt": 1,
        "Start": {"Lat": 40.5},
        "stops": [7],
        "seenAt": "2009-06-01 10:00:00",
        "page_no": True,
    }
    records = [
        first_record,
        {"tip_amt": 2, "TipAmt": None},
        {"TipAmt": "x", "tip_amt": 3},
        "no object",
    ]
    replace_trip_tables(
        make_raw_df(spark, "trip_api_pages", [(1, 1, 1, json.dumps(records))]),
        f"{namespace}.trips",
    )
    assert collect_sorted_values(spark.table(f"{namespace}.trips"), "record_no") == [
        0,
        1,
        3,
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            unpivot_non_null_fields(spark.table(f"{namespace}.trips"))
        )
    ] == [
        (0, "page_no", "boolean", None, None, "true"),
        (0, "seen_at", "timestamp", None, at("2009-06-01 10:00"), None),
        (0, "start__lat", "double", 40.5, None, None),
        (0, "tip_amt", "bigint", 1, None, None),
        (1, "tip_amt", "bigint", 2, None, None),
    ]
    assert collect_sorted_rows(spark.table(f"{namespace}.trips__stops")) == [
        (1, 1, 0, [0], 7)
    ]
    assert collect_sorted_rows(spark.table(f"{namespace}.trips_set_aside")) == [
        (1, 1, 2, '{"TipAmt":"x","tip_amt":3}')
    ]

    replace_trip_tables(make_raw_df(spark, "trip_api_pages", []), f"{namespace}.trips")
    assert unpivot_non_null_fields(spark.table(f"{namespace}.trips")).isEmpty()
    assert spark.table(f"{namespace}.trips__stops").isEmpty()


def test_reports_from_loaded_table_match_reports_from_raw_data(
    spark, namespace, tmp_path
):
    dataset_dir = write_dataset(tmp_path / "data", trip_api_pages=RESPONSES)
    load_api_trips(spark, dataset_dir, namespace=namespace)
    for report in (
        api_feeds.api_trip_summary,
        api_feeds.api_payment_shares,
        api_feeds.api_trips_by_day,
    ):
        assert collect_sorted_rows(
            report(spark, "absent", table=f"{namespace}.api_trips")
        ) == collect_sorted_rows(report(spark, dataset_dir))


def test_keys_are_deduplicated_and_fetched_in_bounded_batches(spark):
    def fake_fetch(url):
        requested_keys = parse_qs(urlparse(url).query)["bibkeys"][0].split(",")
        return json.dumps(
            {key: {"title": key.lower()} for key in requested_keys if key != "ISBN:3"}
        )

    keys = make_df(
        spark, "isbn string", [(f"ISBN:{i % 5}",) for i in range(12)] + [(None,), ("",)]
    )
    responses = api.fetch_by_keys(
        keys,
        "https://books.invalid/?format=json",
        fake_fetch,
        keys_per_request=2,
        connections=2,
    )
    assert collect_sorted_values(responses, "bibkeys") == [
        "ISBN:0,ISBN:1",
        "ISBN:2,ISBN:3",
        "ISBN:4",
    ]
    titles = collect_sorted_values(
        books.flatten_book_records(books.get_latest_records(responses)), "title"
    )
    assert titles == [None, "isbn:0", "isbn:1", "isbn:2", "isbn:4"]


@pytest.mark.parametrize(
    ("statuses", "calls", "succeeds"),
    [([503, 429], 3, True), ([404], 1, False), ([500] * 9, 4, False)],
)
def test_http_fetcher_retries_only_transient_errors(
    monkeypatch, statuses, calls, succeeds
):
    requested_urls = []

    def fake_urlopen(request, timeout):
        requested_urls.append(request.full_url)
        if len(requested_urls) <= len(statuses):
            raise urllib.error.HTTPError(
                request.full_url, statuses[len(requested_urls) - 1], "", {}, None
            )
        return io.BytesIO(b"[]")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(api.time, "sleep", lambda seconds: None)
    if succeeds:
        assert api.http_fetcher()("https://trips.invalid/") == "[]"
    else:
        with pytest.raises(urllib.error.HTTPError):
            api.http_fetcher()("https://trips.invalid/")
    assert len(requested_urls) == calls


@pytest.fixture
def book_responses(spark):
    latest_record = {
        "title": "new\né",
        "number_of_pages": "12",
        "authors": [{"name": "N"}, "text", None],
        "subjects": "none",
    }
    responses = [
        (
            1,
            "A,B",
            json.dumps(
                {"A": {"title": "old", "notes": "old"}, "B": {"cover": {"small": "s"}}}
            ),
        ),
        (
            2,
            "A,,C,A",
            json.dumps(
                {"A": latest_record, "B": {"title": "not asked for"}, "C": "no object"}
            ),
        ),
        (3, "A,B", '{"A": {"title": "cut of'),
        (4, "B,a", json.dumps({"B": None})),
    ]
    return make_raw_df(spark, "book_responses", responses)


def test_book_uses_latest_record_without_merging_older_fields(book_responses):
    books_df = books.flatten_book_records(books.get_latest_records(book_responses))
    assert collect_sorted_rows(
        books_df,
        "bibkey",
        "request_id",
        "title",
        "number_of_pages",
        "notes",
        "cover__small",
    ) == [
        ("A", 2, "new\né", None, None, None),
        ("B", 1, None, None, None, "s"),
        ("C", None, None, None, None, None),
        ("a", None, None, None, None, None),
    ]


def test_child_tables_keep_every_element(book_responses, namespace):
    for _ in range(2):
        child_tables = books.replace_child_tables(book_responses, namespace)
    expected = [
        ("A", 0, "N", None, None),
        ("A", 1, None, None, "text"),
        ("A", 2, None, None, None),
    ]
    assert collect_sorted_rows(child_tables["books__authors"]) == expected
    assert child_tables["books__subjects"].isEmpty()


def test_inferred_and_declared_tables_have_same_row_counts(spark, data_dir):
    row_counts_sql = f"""
    SELECT child_table, count(*) FROM ({duckdb_sql.BOOK_CHILD_ROWS}) GROUP BY 1
    UNION ALL SELECT 'books', count(request_id) FROM ({duckdb_sql.BOOKS})
    """
    expected = sorted(
        tuple(row.values())
        for row in run_duckdb_sql(row_counts_sql, data_dir).to_pylist()
    )
    table_summaries = collect_sorted_rows(
        books.load_inferred_book_tables(spark, data_dir)
    )
    assert [(table, count) for table, _, count in table_summaries] == expected
    assert {table: columns for table, columns, _ in table_summaries} == {
        "books": "bibkey,cover__large,cover__small,notes,number_of_pages,publish_date,title",
        "books__authors": "bibkey,list_path,name,url",
        "books__identifiers__isbn_13": "bibkey,list_path,value",
        "books__publishers": "bibkey,list_path,name",
        "books__subjects": "bibkey,list_path,name,url",
    }
