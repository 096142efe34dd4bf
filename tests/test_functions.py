import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.deliveries import at
from tripmart.columns import DROPOFF, PICKUP
from tripmart.functions import clock, labels, money
from tripmart.functions.casts import safe_cast
from tripmart.functions.hashing import is_sampled, row_hash
from tripmart.functions.scales import clamp, log_bucket
from tripmart.sources.spines import create_local_table


def make_single_column_df(spark, values, data_type):
    return create_local_table(spark, [(value,) for value in values], f"x {data_type}")


def evaluate_expression(df, expression):
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            "double",
            "int",
            {1.9: 1, -1.9: -1, 0.9: 0, math.nan: None, math.inf: None, 3e9: None},
        ),
        (
            "double",
            "int",
            {2**31 - 0.5: 2**31 - 1, -(2**31) - 0.5: -(2**31), 2.0**31: None},
        ),
        (
            "bigint",
            "int",
            {2**31 - 1: 2**31 - 1, -(2**31): -(2**31), 2**31: None, None: None},
        ),
        ("int", "bigint", {-(2**31): -(2**31)}),
        ("double", "bigint", {1e18: 10**18, 1e19: None}),
        ("double", "double", {1.5: 1.5, math.nan: None, -math.inf: None}),
        (
            "string",
            "int",
            {" +02 ": 2, "1.9": 1, "1e3": 1000, "#2": None, "２": None, "": None},
        ),
        (
            "string",
            "double",
            {".5": 0.5, "1e999": None, "NaN": None, "1d": None, "1\n": None},
        ),
        (
            "string",
            "timestamp_ntz",
            {
                "2023-03-12T02:30": at("03-12 02:30"),
                " 2023-05-02 ": at("05-02 00:00"),
                "2023-05-02 21:45:08.5": at("05-02 21:45:08.5"),
                "2023-02-30": None,
                "2023-05-02 21:45:08+01:00": None,
            },
        ),
        (
            "timestamp",
            "timestamp_ntz",
            {datetime(2023, 3, 12, 2, tzinfo=UTC): at("03-12 02:00")},
        ),
    ],
)
def test_safe_cast_nulls_only_invalid_values(new_session, ansi, source, target, cases):
    new_session.conf.set("spark.sql.ansi.enabled", ansi)
    df = make_single_column_df(new_session, cases, source)
    cast_expr = F.expr(safe_cast("x", df.schema["x"].dataType, target))
    assert evaluate_expression(df, cast_expr) == list(cases.values())


def round_to_cents(number):
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


amount_strategy = st.one_of(
    st.decimals(-200, 200, places=2), st.decimals(-(10**6), 10**6, places=4)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(amount_strategy, min_size=1, max_size=4), min_size=10, max_size=40
    )
)
def test_exact_sum_and_mean_match_decimal_arithmetic(spark, groups):
    rows = [
        (key, float(amount)) for key, group in enumerate(groups) for amount in group
    ]
    grouped = create_local_table(spark, rows, "key int, x double").groupBy("key")
    assert collect_sorted_rows(
        grouped.agg(money.exact_sum("x"), money.exact_mean("x"))
    ) == [
        (key, float(sum(group)), float(round_to_cents(sum(group) / len(group))))
        for key, group in enumerate(groups)
    ]


def test_exact_mean_rounds_half_up(spark):
    assert evaluate_expression(
        make_single_column_df(spark, [10.0, 10.15], "double"), money.exact_mean("x")
    ) == [10.08]


def test_merged_partial_sums_are_exact(spark):
    grouped = make_single_column_df(spark, [0.1, 0.2, 0.005], "double").groupBy("x")
    partial_sums_df = grouped.agg(money.partial_sum("x").alias("part"))
    assert evaluate_expression(partial_sums_df, money.merge_partial_sums("part")) == [
        0.305
    ]


@pytest.mark.parametrize("extremes", [[1e300, 3e300, 1.0], [1e-300, 3e-300]])
def test_aggregates_include_amounts_outside_decimal_range(spark, extremes):
    df = make_single_column_df(spark, extremes, "double")
    partial_sums_df = df.groupBy("x").agg(money.partial_sum("x").alias("part"))
    expected_mean = round(sum(extremes) / len(extremes), 2)
    assert evaluate_expression(df, money.exact_mean("x")) == [
        pytest.approx(expected_mean)
    ]
    assert evaluate_expression(partial_sums_df, money.merge_partial_sums("part")) == [
        pytest.approx(sum(extremes), 1e-9, 0)
    ]


@pytest.mark.parametrize("absurd", [12_345_678_901.25, 1e19, 1e300])
def test_cancelling_outliers_preserve_precision_in_any_order(spark, absurd):
    orderings = list(permutations([absurd, 10.15, -absurd]))
    df = create_local_table(spark, orderings, "a double, b double, c double")
    assert evaluate_expression(df, money.row_sum(["a", "b", "c"])) == [10.15] * 6
    grouped = df.selectExpr("*", "explode(array(a, b, c)) AS x").groupBy("a", "b", "c")
    aggregated_df = grouped.agg(
        money.exact_sum("x").alias("sum"), money.exact_mean("x").alias("mean")
    )
    assert collect_sorted_rows(aggregated_df, "sum", "mean") == [(10.15, 3.38)] * 6


def test_row_sum_rounds_each_amount_half_away_from_zero(spark):
    pairs = [(0.1, 0.2), (1.005, 1.005), (-2.675, 0.0), (1e300, 1.0), (1.0, None)]
    df = create_local_table(spark, pairs, "a double, b double")
    assert evaluate_expression(df, money.row_sum(["a", "b"], places=2)) == [
        0.3,
        2.02,
        -2.68,
        1e300,
        None,
    ]


def test_durations_ignore_dst_transitions(spark):
    intervals = [
        (at("03-12 01:30"), at("03-12 03:30")),
        (at("11-05 00:30"), at("11-05 02:30:00.6")),
    ]
    trips_df = create_local_table(
        spark, intervals, f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz"
    )
    assert evaluate_expression(trips_df, clock.trip_minutes()) == [120.0, 120.01]
    assert (
        evaluate_expression(
            trips_df, clock.time_bucket(DROPOFF, date(2023, 3, 12), 60 * clock.MINUTE)
        )[0]
        == 3
    )


@pytest.mark.parametrize(
    ("label", "kind", "cases"),
    [
        (
            labels.month_label,
            "int",
            {1: "Jan", 2: "Fev", 4: "Abr", 5: "Mai", 12: "Dez"},
        ),
        (
            labels.day_period,
            "int",
            {5: "Madrugada", 6: "Manhã", 17: "Tarde", 18: "Noite"},
        ),
        (labels.hour_label, "int", {0: "00h", 23: "23h"}),
        (labels.amount_label, "double", {1234.5: "$1234.50"}),
        (labels.mean_label, "double", {1.3: "1.30"}),
        (labels.count_label, "bigint", {0: "0", 987: "987", 1234567: "1,234,567"}),
    ],
)
def test_labels(spark, label, kind, cases):
    assert evaluate_expression(
        make_single_column_df(spark, cases, kind), label(F.col("x"))
    ) == list(cases.values())


def test_clamp_and_log_bucket_preserve_nulls(spark):
    df = make_single_column_df(spark, [None, -1.0, 0.0, 3.0, 50.0], "double")
    assert evaluate_expression(df, clamp(F.col("x"), 0, 10)) == [None, 0, 0, 3, 10]
    assert evaluate_expression(df, log_bucket(F.col("x"), 2)) == [
        None,
        None,
        None,
        3,
        11,
    ]


def test_row_hash_distinguishes_null_positions(spark):
    df = create_local_table(spark, [(1, None), (None, 1)], "a int, b int")
    assert len(set(evaluate_expression(df, row_hash("ab")))) == 2


def test_sampling_selects_requested_fraction(spark):
    df = spark.range(20_000)
    sample_counts = df.select(
        [F.count_if(is_sampled(["id"], fraction)) for fraction in (0, 0.1, 1)]
    ).first()
    assert tuple(sample_counts) == (0, pytest.approx(2_000, abs=200), 20_000)
