"""Test general-purpose operators against brute-force implementations, using synthetic data."""

import json
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    lit,
    parse_json,
    spark_partition_id,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tests.builders import at, make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tripmill.operators import graphs, json_tables, ordering
from tripmill.operators.clustering import k_means
from tripmill.operators.columns import (
    conform_to_schema,
    rename_aliases,
    union_with_schema_drift,
    wider_type,
)
from tripmill.operators.keyed import first_per_key, semi_join, anti_join
from tripmill.operators.sessions import assign_sessions, aggregate_sessions


def test_rename_aliases_prefers_first_alias_and_keeps_other_columns(spark):
    df = make_df(
        spark,
        "Total_Amounts int, TOTAL int, vendor_id int, VendorID int, `a.b` int",
        [(1, 2, 3, 4, 5)],
    )
    aliases = {
        "total": ("total", "total_amounts"),
        "vendor_id": ("vendorid", "vendor_id"),
        "tip": ("tip",),
    }
    assert rename_aliases(df, aliases).columns == [
        "Total_Amounts",
        "total",
        "source_vendor_id",
        "vendor_id",
        "a.b",
    ]


def test_conform_to_schema_matches_by_name_and_rejects_lossy_casts(spark):
    schema = StructType.fromDDL("a int, b string")
    df = make_df(spark, "other int, A double", [(0, 2.0), (0, 2.5)])
    assert collect_sorted_rows(conform_to_schema(df, schema, strict=False)) == [
        (None, None),
        (2, None),
    ]
    with pytest.raises(PySparkException, match="cannot convert '2.5'"):
        conform_to_schema(df, schema).collect()


@pytest.mark.parametrize(
    ("first", "second", "wider"),
    [
        (IntegerType(), LongType(), LongType()),
        (LongType(), FloatType(), DoubleType()),
        (DecimalType(10, 4), DecimalType(12, 1), DecimalType(15, 4)),
        (DateType(), TimestampNTZType(), TimestampNTZType()),
        (NullType(), BooleanType(), BooleanType()),
        (LongType(), TimestampNTZType(), StringType()),
    ],
)
def test_wider_type(first, second, wider):
    assert wider_type(first, second) == wider_type(second, first) == wider


def test_union_with_schema_drift_widens_mixed_types_to_string(spark):
    dfs = [
        make_df(spark, "a bigint, b int", [(1, 2)]),
        make_df(spark, "C int, A string", [(3, "x")]),
    ]
    union_df = union_with_schema_drift(dfs)
    assert union_df.columns == ["a", "b", "C"]
    assert collect_sorted_rows(union_df) == [("1", 2, None), ("x", None, 3)]


def test_key_comparison_is_null_safe_by_default(spark):
    left_df = make_df(spark, "k int, v int", [(None, 1), (None, 2), (1, 3)])
    right_df = make_df(spark, "k int", [(None,), (None,)])
    assert collect_sorted_rows(first_per_key(left_df, ["k"], [desc("v")])) == [
        (None, 2),
        (1, 3),
    ]
    assert collect_sorted_rows(semi_join(left_df, right_df, ["k"])) == [
        (None, 1),
        (None, 2),
    ]
    assert anti_join(left_df, right_df, ["k"], nulls_equal=False).count() == 3


@pytest.fixture
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_ranks_are_consecutive_across_partitions_and_duplicates(
    spark, many_ranges, monkeypatch
):
    monkeypatch.setattr(ordering, "COPIES_PER_CHUNK", 7)
    values = [*random.Random(1).choices(range(200), k=400), *[50] * 300, None, None]
    df = make_df(spark, "v int", [(value,) for value in values])
    sorted_values = sorted(values, key=lambda value: (value is None, -(value or 0)))
    assert collect_sorted_rows(
        ordering.rank_rows_with_duplicates(df, [desc_nulls_last("v")])
    ) == list(enumerate(sorted_values, 1))
    assert collect_sorted_rows(ordering.rank_rows(df, [desc_nulls_last("v")])) == list(
        enumerate(sorted_values, 1)
    )


def test_ranking_duplicate_rows_avoids_partition_skew(spark):
    duplicates_df = spark.range(50 * ordering.COPIES_PER_CHUNK).select(
        lit(1).alias("v")
    )
    partition_counts_df = (
        ordering.rank_rows_with_duplicates(duplicates_df, [asc("v")])
        .groupBy(spark_partition_id())
        .count()
    )
    assert (
        max(row_count for _, row_count in partition_counts_df.collect())
        < duplicates_df.count() / 3
    )


def test_running_max_carries_across_range_partitions(spark, many_ranges):
    rng = random.Random(2)
    values = [position + rng.randrange(-80, 80) for position in range(500)]
    df = make_df(spark, "place int, v int", list(enumerate(values)))
    result_df = ordering.with_preceding_max(df, [asc("place")], col("v"), "mark")
    assert collect_sorted_rows(result_df) == [
        (position, value, max(values[:position], default=None))
        for position, value in enumerate(values)
    ]


def test_each_range_partition_runs_in_separate_task(spark, many_ranges):
    result_df = ordering.with_preceding_max(
        spark.range(80_000), [desc("id")], col("id"), "mark"
    )
    partition_counts = (
        result_df.filter("mark IS NOT NULL")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 8
        and max(row_count for _, row_count in partition_counts) < 15_000
    )


def test_subtotals_are_joined_without_extra_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" not in get_physical_plan(
        ordering.rank_rows(spark.range(100), [desc("id")])
    )


def test_sessionization_resumes_from_previously_assigned_slot(spark):
    def make_slot(slot_start, first_event, last_event, event_count, *session_state):
        return (
            1,
            *(
                at(f"2025-01-01 {time_of_day}")
                for time_of_day in (slot_start, first_event, last_event)
            ),
            event_count,
            *session_state,
        )

    schema_ddl = (
        "k int, slot_start timestamp_ntz, first_event timestamp_ntz, last_event timestamp_ntz, events bigint, "
        "session_start timestamp_ntz, session_events bigint"
    )
    slots = [
        make_slot("10:00", "10:01", "10:04", 2, at("2025-01-01 07:00"), 90),
        make_slot("10:05", "10:09", "10:09", 1),
        make_slot("10:10", "10:14:01", "10:14:30", 3),
    ]
    gap = timedelta(minutes=5)
    assert collect_sorted_rows(
        aggregate_sessions(
            assign_sessions(make_df(spark, schema_ddl, slots), ["k"], gap), ["k"], gap
        )
    ) == [
        (at("2025-01-01 07:00"), at("2025-01-01 10:14"), 1, 91),
        (at("2025-01-01 10:14:01"), at("2025-01-01 10:19:30"), 1, 3),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(150)] + [
        (500, leaf) for leaf in range(400, 480)
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    rng.shuffle(edges)
    components = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    edges_df = make_df(
        spark, "a int, b int", [*edges, (9000, 9000), (9001, None), *edges[:5]]
    )
    result_df = graphs.connected_components(edges_df)
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_pagerank_matches_linear_system_solution(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 1, 2), (1, 0, 1), (1, 3, 1), (2, 3, 5)]
    weight_matrix = np.zeros((5, 5))
    for source, target, weight in edges:
        weight_matrix[target, source] = weight
    weight_matrix[:, weight_matrix.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(5) - 0.85 * weight_matrix / weight_matrix.sum(axis=0),
        np.full(5, 0.15 / 5),
    )
    edges_df = make_df(spark, "s bigint, t bigint, w bigint", edges)
    result_df = graphs.pagerank(spark.range(5), edges_df)
    np.testing.assert_allclose(
        [score for _, score in collect_sorted_rows(result_df)], expected, atol=1e-10
    )


def test_k_means_converges_on_full_dataset(spark):
    rng = np.random.default_rng(4)
    points = np.vstack([rng.normal(mean, 0.6, (25, 2)) for mean in (0, 4, 8)])
    df = make_df(spark, "v array<double>", [(point,) for point in points.tolist()])
    rows = k_means(df, "v", 3).collect()
    vectors = np.array([row.v for row in rows])
    clusters = np.array([row.cluster for row in rows])
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids[None], axis=2)
    assert (distances.argmin(axis=1) == clusters).all() and set(
        Counter(clusters).values()
    ) == {25}
    np.testing.assert_allclose(
        [row.centre_distance for row in rows], distances.min(axis=1), atol=1e-8
    )


def test_k_means_caps_cluster_count_at_distinct_point_count(spark):
    df = make_df(spark, "v array<double>", [([0.0],)] * 5 + [([1.0],)])
    assert sorted(
        Counter(row.cluster for row in k_means(df, "v", 4).collect()).values()
    ) == [1, 5]


def test_iterative_algorithms_raise_when_not_converged(spark):
    edges_df = make_df(
        spark, "a bigint, b bigint, weight bigint", [(0, 1, 1), (1, 0, 1), (2, 0, 1)]
    )
    with pytest.raises(RuntimeError, match="links are left"):
        graphs.connected_components(edges_df.drop("weight"), max_steps=0)
    with pytest.raises(RuntimeError, match="not settled"):
        graphs.pagerank(spark.range(3), edges_df, max_steps=1)
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(edges_df.selectExpr("array(double(a * a)) AS v"), "v", 1, max_steps=1)


@pytest.fixture
def records(spark):
    deeply_nested = {"l1": {"l2": {"l3": {"l4": {"l5": {"l6": {"l7": [True]}}}}}}}
    documents = [
        {
            "N": 1,
            "mixed": 1,
            "cover": {"Url": "u"},
            "parts": [{"tags": ["a", "b"]}, {}, 7],
            "never": None,
            **deeply_nested,
        },
        {"n": 2.5, "mixed": "1", "parts": [], "cover": None},
        ["not", "a", "record"],
    ]
    df = make_df(
        spark,
        "id int, text string",
        [(key, json.dumps(doc)) for key, doc in enumerate(documents)],
    )
    return df.select("id", parse_json("text").alias("record"))


def test_json_tables_are_inferred_at_any_depth(records):
    assert collect_sorted_rows(json_tables.infer_tables(records, "record", "t")) == [
        ("t", "cover__url", "string", 1),
        ("t", "mixed", "string", 2),
        ("t", "n", "double", 2),
        ("t__l1__l2__l3__l4__l5__l6__l7", "value", "boolean", 1),
        ("t__parts", "value", "bigint", 1),
        ("t__parts__tags", "value", "string", 2),
    ]


def test_normalized_child_tables_reference_parent_keys(records):
    tables = json_tables.normalize_records(records, "record", "t", key="id")
    assert tables["t"].columns == ["id", "cover__url", "mixed", "n"]
    assert collect_sorted_rows(tables["t"]) == [(0, "u", "1", 1.0), (1, None, "1", 2.5)]
    assert collect_sorted_rows(tables["t__parts"]) == [
        (0, [0], None),
        (0, [1], None),
        (0, [2], 7),
    ]
    assert collect_sorted_rows(tables["t__parts__tags"]) == [
        (0, [0, 0], "a"),
        (0, [0, 1], "b"),
    ]
    assert collect_sorted_rows(tables["t__l1__l2__l3__l4__l5__l6__l7"]) == [
        (0, [0], True)
    ]


def test_normalize_records_raises_when_max_columns_exceeded(records):
    with pytest.raises(ValueError, match="more than 2 columns"):
        json_tables.normalize_records(records, "record", "t", key="id", max_columns=2)


def normalize_document(spark, document):
    record_df = spark.range(1, numPartitions=1).withColumn(
        "record", parse_json(lit(json.dumps(document)))
    )
    return json_tables.normalize_records(record_df, "record", "t", key="id")


def test_array_only_records_still_produce_parent_tables(spark):
    tables = normalize_document(spark, {"parts": [{"tags": ["a"]}]})
    expected = {
        "t": [(0,)],
        "t__parts": [(0, [0])],
        "t__parts__tags": [(0, [0, 0], "a")],
    }
    assert {name: collect_sorted_rows(df) for name, df in tables.items()} == expected


def test_field_name_collisions_preserve_all_values(spark):
    document = {
        "Title": "first",
        "title": "second",
        "title_2": "third",
        "ID": "own",
        "a": {"b": 1},
        "a__b": 2,
    }
    assert normalize_document(spark, document)["t"].first().asDict() == {
        "id": 0,
        "id_": "own",
        "title": "first",
        "title_2_": "second",
        "title_2": "third",
        "a__b": 1,
        "a__b_2": 2,
    }
