import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tillcast.functions import csv_text, measures
from tillcast.functions.literals import literal_array
from tillcast.sources.tables import create_small_dataframe


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_sales_per_customer(spark):
    rows = [(10, 4), (0, 0), (5, 0), (-5, 0), (None, 3), (3, None)]
    ratio = measures.sales_per_customer(F.col("a"), F.col("b"))
    assert evaluate(spark, ratio, rows, "a int, b int") == [
        2.5,
        0,
        math.inf,
        -math.inf,
        0,
        0,
    ]


def test_finite_or_null_replaces_nan_and_infinity(spark):
    rows = [(1.5,), (math.nan,), (math.inf,), (-math.inf,), (None,)]
    assert (
        evaluate(spark, measures.finite_or_null(F.col("a")), rows, "a double")
        == [1.5] + [None] * 4
    )


def test_to_rounded_sales_squares_and_rounds_half_to_even(spark):
    roots = [math.sqrt(n + 0.5) for n in range(40)] + [-3.0]
    assert any(root * root % 2 == 0.5 for root in roots)
    actual = evaluate(
        spark, measures.to_rounded_sales(F.col("a")), zip(roots), "a double"
    )
    assert actual == [round(root * root) for root in roots]


def test_literal_array_preserves_edge_case_values(spark):
    strings = ["", "it's \\ \"", "🎉", "${x}", "NaN"]
    numbers = [0.1 + 0.2, -1e300, math.inf]
    df = spark.range(1).select(
        literal_array(strings, "string"), literal_array(numbers, "double")
    )
    assert tuple(df.first()) == (strings, numbers)


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "int",
            {"7": 7, "-7.0": -7, "007": 7},
            ["7.5", "1e3", "2147483648", "7 7", "٣", "\t7"],
        ),
        (
            "bigint",
            {"9007199254740993.0": 2**53 + 1},
            ["9223372036854775808", "0x1F", "5.00"],
        ),
        ("double", {"-2.25": -2.25, "3": 3.0}, ["1e3", "inf", "1,5", "1d", "."]),
        (
            "date",
            {"2016-02-29": date(2016, 2, 29)},
            ["2015-02-29", "2016-2-9", "2016-02-29T00"],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, data_type, accepted, refused):
    parsed = csv_text.parse_value(F.col("a"), data_type)
    actual = evaluate(spark, parsed, zip([*accepted, *refused]), "a string")
    assert actual == [*accepted.values()] + [None] * len(refused)


RECORDS = strategies.lists(
    strategies.text('a,"\\ é ', max_size=6), min_size=1, max_size=5
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(strategies.lists(RECORDS, min_size=20, max_size=40), strategies.booleans())
def test_split_fields_round_trips_csv_writer_output(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    fields = F.transform(csv_text.nonempty_lines(F.col("body")), csv_text.split_fields)
    (actual,) = evaluate(spark, fields, [(buffer.getvalue(),)], "body string")
    assert actual == [[field.strip(" ") for field in record] for record in records]


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'so, "long" ' * 30_000 + "end"
    line = '1,"' + long_field.replace('"', '""') + '"'
    (fields,) = evaluate(
        spark, csv_text.split_fields(F.col("a")), [(line,)], "a string"
    )
    assert fields == ["1", long_field]
