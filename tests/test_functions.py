"""Edge-case tests for column expressions. The invalid strings and malformed JSON are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, parse_json, to_json
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tests.builders import at, make_df
from tripmill.functions import casts, json_values, times
from tripmill.functions.keys import surrogate_key
from tripmill.functions.measures import finite, sum_money, percent
from tripmill.functions.names import to_snake_case, sql_text, table_name
from tripmill.streaming.messages import MessageFormat


def evaluate_expression(spark, sql_type, values, expression):
    df = make_df(spark, f"x {sql_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def assert_evaluates_to(spark, sql_type, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, sql_type, expected, expression)))
        == expected
    )


def test_integer_parsing_allows_only_point_zero_suffix(spark):
    invalid_cases = dict.fromkeys(
        ["2.5", "1.00", " 1", "1\n", "+1", "1e3", "", "9223372036854775808", "١"]
    )
    assert_evaluates_to(
        spark,
        "string",
        lambda x: casts.parse_string(x, LongType()),
        {"1": 1, "-7.0": -7, "007": 7, **invalid_cases},
    )


def test_double_parsing_accepts_only_plain_decimal_notation(spark):
    invalid_cases = dict.fromkeys(["NaN", "Infinity", "1e5", "2d", ".5", "5.", "$1.5"])
    assert_evaluates_to(
        spark,
        "string",
        lambda x: casts.parse_string(x, DoubleType()),
        {"-1.25": -1.25, "3": 3.0, **invalid_cases},
    )


def test_parse_time_rejects_incomplete_or_invalid_timestamps(spark):
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29 10:00:00",
            "2024-01-01",
            "2024-1-1 1:00:00",
            "2024-01-01 24:00:00",
            "soon",
        ]
    )
    assert_evaluates_to(
        spark,
        "string",
        casts.parse_time,
        {"2024-02-29 23:59:59": at("2024-02-29 23:59:59"), **invalid_cases},
    )


def test_safe_cast_returns_null_for_lossy_conversions(spark):
    def to_int(x):
        return casts.safe_cast(x, DoubleType(), IntegerType())

    assert_evaluates_to(
        spark, "double", to_int, {2.0: 2, 2.5: None, 3e10: None, None: None}
    )


def test_strict_safe_cast_reports_invalid_value_and_allows_null(spark):
    def to_int(x):
        return casts.safe_cast(x, StringType(), IntegerType(), strict=True)

    assert_evaluates_to(spark, "string", to_int, {"4.0": 4, None: None})
    with pytest.raises(PySparkException, match="cannot convert '4O' to int"):
        evaluate_expression(spark, "string", ["4O"], to_int)


def test_double_round_trips_through_string(spark):
    values = [1e10, 1.5e-7, 123456789.25, -0.5]
    double_type = DoubleType()
    assert (
        evaluate_expression(
            spark,
            "double",
            values,
            lambda x: casts.parse_string(
                casts.cast_to_string(x, double_type), double_type
            ),
        )
        == values
    )


def test_strict_cast_rounds_floats_and_preserves_cents(spark):
    def cast_to(target_type):
        return lambda x: expr(casts.strict_cast_sql("x", DoubleType(), target_type))

    assert_evaluates_to(spark, "double", cast_to("int"), {2.7: 3, 2.5: 2, -2.7: -3})
    amounts = [
        "0.07",
        "-19.99",
        "1.005",
        "147775.24",
        "999999999.99",
        "99999999999.99",
        "-70000000000000.01",
    ]
    assert_evaluates_to(
        spark,
        "double",
        cast_to(casts.MONEY_TYPE),
        {float(amount): Decimal(amount) for amount in amounts},
    )
    for invalid_amount in (1e15, float("nan")):
        with pytest.raises(PySparkException):
            evaluate_expression(
                spark, "double", [invalid_amount], cast_to(casts.MONEY_TYPE)
            )


def test_minute_boundaries_count_crossings_in_both_directions(spark):
    cases = [
        ("2024-01-01 10:00:59", "2024-01-01 10:01:00", 1),
        ("2024-01-01 10:00:00", "2024-01-01 10:00:59", 0),
        ("2024-01-01 10:01:00", "2024-01-01 10:00:59", -1),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1),
        ("2024-03-10 01:59:00", "2024-03-10 03:01:00", 62),
    ]
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(at(start), at(end)) for start, end, _ in cases],
    )
    actual = df.select(times.count_minute_boundaries(col("a"), col("b"))).collect()
    assert [row[0] for row in actual] == [minutes for *_, minutes in cases]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_time = at("2024-03-10 02:30:00.250")
    assert_evaluates_to(
        spark, "timestamp_ntz", times.format_time, {dst_gap_time: "2024-03-10 02:30:00"}
    )
    assert_evaluates_to(
        spark,
        "timestamp_ntz",
        times.to_epoch_millis,
        {dst_gap_time: 1710037800250, at("1969-12-31 23:59:59"): -1000},
    )
    assert_evaluates_to(
        spark,
        "bigint",
        times.from_epoch_millis,
        {1710037800250: dst_gap_time, 2**63 - 1: None},
    )


def test_calendar_filters(spark):
    timestamps = [
        at("2024-12-01"),
        at("2024-12-31 23:59:59"),
        at("2025-01-01"),
        at("2023-12-15"),
    ]
    assert evaluate_expression(
        spark,
        "timestamp_ntz",
        timestamps,
        lambda x: times.in_calendar_period("x", 2024, 12),
    ) == [1, 1, 0, 0]
    assert evaluate_expression(
        spark,
        "timestamp_ntz",
        timestamps,
        lambda x: times.in_calendar_period("x", month=12),
    ) == [1, 1, 0, 1]
    assert evaluate_expression(
        spark,
        "timestamp_ntz",
        timestamps,
        lambda x: times.in_calendar_period("x", 2025),
    ) == [0, 0, 1, 0]


def test_timezone_aware_timestamps_are_converted_to_utc():
    assert times.to_utc_datetime("2024-01-01T01:00:00+02:00") == at(
        "2023-12-31 23:00:00"
    )


def test_surrogate_key_distinguishes_null_positions(spark):
    df = make_df(spark, "a string, b string", [("1", None), (None, "1")])
    assert df.select(surrogate_key(col("a"), col("b"))).distinct().count() == 2


@pytest.mark.parametrize(
    "amounts",
    [
        ["0.1", "0.2", "-19.99", "1.005", None],
        [
            "999999.999",
            "1000000",
            "-1000000.001",
            "70000000000000.01",
            "-999999999999999.999",
        ],
        ["999999999999999.999"] * 50,
        [None],
    ],
    ids=["usual", "large", "beyond 64 bits", "none"],
)
def test_money_totals_are_exact(spark, amounts):
    values = [amount and Decimal(amount) for amount in amounts]
    expected = sum(filter(None, values)) if any(values) else None
    assert evaluate_expression(
        spark, casts.MONEY_TYPE, values, lambda x: sum_money("x")
    ) == [expected]


def test_percent_rounds_half_up(spark):
    assert_evaluates_to(
        spark,
        "bigint",
        lambda x: percent(x, lit(20000), places=2),
        {201: 1.01, 29: 0.15, 0: 0.0},
    )
    assert_evaluates_to(
        spark, "bigint", lambda x: percent(lit(1), x), {0: None, 8: 12.5}
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert evaluate_expression(
        spark, "double", [float("nan"), float("-inf"), 1.5], finite
    ) == [None, None, 1.5]


JSON_WITH_TRAILING_CONTENT = [
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1}]',
]
INVALID_JSON_DOCUMENTS = [
    *JSON_WITH_TRAILING_CONTENT,
    "{'a':1}",
    '{"a":NaN}',
    '{"a":',
    "",
    None,
]


def test_parse_json_strict_requires_exactly_one_json_value(spark):
    expected = {
        ' {"a": [1]}\n': '{"a":[1]}',
        "7": "7",
        **dict.fromkeys(INVALID_JSON_DOCUMENTS),
    }
    assert_evaluates_to(
        spark, "string", lambda x: to_json(json_values.parse_json_strict(x)), expected
    )


def test_decode_requires_single_object_with_correct_field_types(spark):
    wrong_type_payloads = [
        '{"a":"1"}',
        '{"a":1.0}',
        '{"a":2147483648}',
        '{"a":true}',
        '{"a":""}',
        '{"a":[1]}',
        '{"b":"NaN"}',
    ]
    expected = {
        '{"c":"é\\n","b":2,"a":-1,"other":{"a":"x"}}': (-1, 2.0, "é\n"),
        '{"A":"wrong case","c":null}': (None, None, None),
        **dict.fromkeys(
            [
                *wrong_type_payloads,
                '{"c":5}',
                '{"c":{}}',
                "[]",
                '[{"a":1}]',
                "null",
                '""',
                "5",
                *INVALID_JSON_DOCUMENTS,
            ]
        ),
    }
    message_format = MessageFormat(
        {"a": "int", "b": "double", "c": "string"}, time_field="c"
    )
    decoded_df = message_format.decode(
        make_df(spark, "payload string", [(payload,) for payload in expected]),
        exact_keys=False,
    )
    assert {
        row.payload: None if row.reason else (row.a, row.b, row.c)
        for row in decoded_df.collect()
    } == expected


def test_cast_variant_does_not_coerce_across_json_types(spark):
    def cast_to(sql_type):
        return lambda x: json_values.cast_variant(parse_json(x), sql_type)

    assert_evaluates_to(
        spark,
        "string",
        cast_to("bigint"),
        {"12": 12, "12.0": None, '"12"': None, "1e2": None, "null": None},
    )
    assert_evaluates_to(
        spark,
        "string",
        cast_to("double"),
        {"12": 12.0, "0.1": 0.1, "1e2": 100.0, '"1"': None, "true": None},
    )
    assert_evaluates_to(
        spark, "string", cast_to("string"), {'"12"': "12", "12": None, "{}": None}
    )


def test_name_normalization_and_sql_escaping(spark):
    assert [
        to_snake_case(name) for name in ("Trip_Pickup_DateTime", "PULocationID")
    ] == [
        "trip_pickup_date_time",
        "pu_location_id",
    ]
    assert table_name("Books__../x") == "books___x2e__x2e__x2f_x"
    assert (
        spark.sql(f"SELECT {sql_text(r"it's a \ path")}").first()[0] == r"it's a \ path"
    )


def test_json_with_injected_end_sentinel_is_rejected(spark):
    payload = lit(f'{{"a": 1}},"{json_values._END_SENTINEL}"')
    result_df = spark.range(1).select(
        json_values.is_valid_json(payload), json_values.parse_json_strict(payload)
    )
    assert result_df.first() == (False, None)
