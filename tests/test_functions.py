"""Unit tests for the column functions."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dialtally.functions import names, numbers, tiers, times
from dialtally.period import Period
from tests.building import evaluate_column_function, settings

TEXT_CASES = {
    times.parse_call_time: {
        "2024-03-01 09:05:07": datetime(2024, 3, 1, 9, 5, 7),
        "3/1/2024 9:05": datetime(2024, 3, 1, 9, 5),
        "12/31/2024 23:59:59": datetime(2024, 12, 31, 23, 59, 59),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2/30/2024 9:05", "3/1/2024 24:00", "3/1/2024 9:5", "2024-03-01", None]
        ),
        **dict.fromkeys(
            ["2024-03-01 09:05:07Z", "2024-03-01 09:05:07\n", "٣/1/2024 9:05", ""]
        ),
    },
    times.parse_work_day: {
        "2024/02/29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023/02/29", "2024/2/9", "2024-02-09", "2024/02/09 ", "45335", None]
        ),
    },
    times.duration_seconds: {
        "01:30:00": 5400,
        "25:0:61": 90061,
        "999999:00:00": 3599996400,
        **dict.fromkeys(
            ["1:30", "1:2:3:4", "-1:00:00", "1.5:00:00", "1234567:0:0", "", None]
        ),
    },
    numbers.parse_number: {
        "32.00": 32.0,
        " -.25 ": -0.25,
        "1e2": 100.0,
        "5.": 5.0,
        **dict.fromkeys(
            ["Ttl Paid", "NaN", "inf", "1e999", "1,040.00", "8d", "\t8", ".", None]
        ),
    },
    numbers.parse_count: {
        "007": 7,
        **dict.fromkeys(["-1", "1.0", " 1", "1234567890", None]),
    },
    numbers.parse_cents: {
        "$5.00": 500,
        "-$2.50": -250,
        "$999,999,999.99": 99999999999,
        **dict.fromkeys(
            ["$1000.00", "$0", "5.00", "$5.00 ", "$1,000,000,000.00", None]
        ),
    },
    names.email_login: {
        "Ab @x.test": "Ab ",
        "a@b@c": "a",
        "nobody": "nobody",
        None: None,
    },
    names.listed_first_name: {
        "Lark, ADA": "Ada",
        "de Wren, Mary ANN": "Mary ann",
        "Lark,Ada": "Ada",
        "Lark, émile , Jr": "Émile",
        "Lark,": "",
        "Lark": None,
    },
    names.plain_letters: {
        "O'Lárk-Wren Jr.": "olarkwren",
        "de Ñu III": "denu",
        "Iv": "iv",
    },
}
NUMBER_CASES = {
    numbers.round_half_even: {
        0.125: 0.12,
        0.375: 0.38,
        0.545: 0.55,
        0.575: 0.57,
        1.015: 1.01,
    },
    numbers.percent_label: {
        81.5: "81.5%",
        66.666: "66.67%",
        100.0: "100.0%",
        12345678.9: "12345678.9%",
        -3.2: "-3.2%",
        -0.001: "0.0%",
        None: None,
    },
    tiers.snap_to_tiers: {
        **{7.14: 7.0, 7.15: 7.25, 7.39: 7.25, 7.40: 7.5},
        **{7.64: 7.5, 7.65: 7.75, 7.89: 7.75, 7.90: 8.0},
        None: None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_functions(spark, function, ansi):
    cases = TEXT_CASES[function]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(
                zip(
                    cases,
                    evaluate_column_function(spark, function, list(cases), "string"),
                )
            )
            == cases
        )


@pytest.mark.parametrize("function", NUMBER_CASES)
def test_number_functions(spark, function):
    cases = NUMBER_CASES[function]
    assert (
        dict(
            zip(cases, evaluate_column_function(spark, function, list(cases), "double"))
        )
        == cases
    )


def test_rounding_matches_numpy_for_every_second_of_day(spark):
    rounded_df = spark.range(86_400).select(numbers.round_half_even(col("id") / 3600))
    assert (
        rounded_df.toArrow().column(0).to_pylist()
        == np.round(np.arange(86_400) / 3600, 2).tolist()
    )


def test_default_tiers_round_to_quarter_hours_with_offset(spark):
    rounded_df = spark.range(100_000).select(tiers.snap_to_tiers(col("id") / 100))
    assert rounded_df.toArrow().column(0).to_pylist() == [
        (n + 10) // 25 / 4 for n in range(100_000)
    ]


def test_accepts_custom_tiers_in_any_order(spark):
    custom_tiers = [tiers.Tier(50, 1), tiers.Tier(0, 0)]
    rounded = evaluate_column_function(
        spark, lambda h: tiers.snap_to_tiers(h, custom_tiers), [1.49, 1.5], "double"
    )
    assert rounded == [1.0, 2.0]
    with pytest.raises(ValueError, match="start at 0"):
        tiers.snap_to_tiers(lit(1.0), custom_tiers[:1])


@pytest.mark.parametrize(
    "start", ["2024-02-30", "2024-2-1", "20240201", "2024-W05-4", "2025-01-01"]
)
def test_period_rejects_invalid_or_out_of_order_dates(start):
    with pytest.raises(ValueError):
        Period.parse(start, "2024-12-31")
