import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from adrank.functions import dates, draws
from adrank.functions.scores import wilson_lower_bound
from adrank.functions.values import parse_number, resolve_model
from tests.rows import table


def evaluate(spark, column_fn, values, sql_type="string"):
    df = table(spark, f"value {sql_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_parse_day_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "2024-5-01",
        "2024-05-01\n",
        " 2024-05-01",
        "2024-05-01 10:00",
        "2024",
        "",
    ]
    expected = [date.fromisoformat(text) for text in valid] + [None] * len(invalid)
    assert evaluate(spark, dates.parse_day, valid + invalid) == expected


def test_date_range_rejects_start_after_end():
    assert dates.date_range(date(2024, 2, 28), date(2024, 3, 1))[1] == date(2024, 2, 29)
    with pytest.raises(ValueError, match="after its end"):
        dates.date_range(date(2024, 5, 2), date(2024, 5, 1))


def test_event_time_round_trips_across_dst_transition(spark):
    session_dst_gap_time = datetime(2024, 9, 29, 3, 0, 0, 1)
    timestamps = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31),
        session_dst_gap_time,
        datetime.max,
    ]
    df = table(
        spark, "moment timestamp_ntz", [(timestamp,) for timestamp in timestamps]
    )
    event_times_df = df.select(dates.to_event_time("moment").alias("instant"))
    assert (
        event_times_df.select(dates.from_event_time("instant")).toArrow()[0].to_pylist()
        == timestamps
    )


@pytest.mark.parametrize(
    "sql_type, numbers, others",
    [
        ("bigint", {"0042": 42, "-1": -1}, ["1.0", " 1", "1L", "9" * 20, ""]),
        (
            "double",
            {"1e-3": 0.001, ".5": 0.5, "2": 2.0},
            ["NaN", "inf", "1e999", "1d", "0x1p3"],
        ),
    ],
)
def test_parse_number_accepts_only_plain_finite_numbers(
    spark, sql_type, numbers, others
):
    actual = evaluate(
        spark, lambda text: parse_number(text, sql_type), [*numbers, *others]
    )
    assert actual == [*numbers.values(), *[None] * len(others)]


def test_resolve_model_ignores_ascii_case_only(spark):
    model_names = ["TopCTR", "TOPVIEWS", " topctr", "Top_CTR", "TOPV\u0130EWS", None]
    assert evaluate(spark, resolve_model, model_names) == [
        "topctr",
        "topviews",
        *[None] * 4,
    ]


def test_wilson_lower_bound_matches_reference_formula(spark):
    def reference_lower_bound(successes, n=40, z=1.96):
        p = successes / n
        margin = z * math.sqrt(p * (1 - p) / n + z**2 / (4 * n**2))
        return (p + z**2 / (2 * n) - margin) / (1 + z**2 / n)

    actual = evaluate(
        spark, lambda k: wilson_lower_bound(k, F.lit(40)), range(41), "bigint"
    )
    assert actual[0] == 0
    assert actual == pytest.approx(
        [reference_lower_bound(successes) for successes in range(41)]
    )


@pytest.mark.parametrize("alpha, beta", [(0.3, 0.6), (2.0, 18.0), (400.0, 100.0)])
def test_beta_samples_have_expected_mean_and_variance(spark, alpha, beta):
    samples_df = spark.range(40_000).select(
        draws.beta(F.col("id"), F.lit(alpha), F.lit(beta))
    )
    mean, variance = (
        samples_df.toDF("draw").selectExpr("avg(draw)", "variance(draw)").first()
    )
    expected_mean = alpha / (alpha + beta)
    assert mean == pytest.approx(expected_mean, rel=0.02)
    assert variance == pytest.approx(
        expected_mean * (1 - expected_mean) / (alpha + beta + 1), 0.04
    )
