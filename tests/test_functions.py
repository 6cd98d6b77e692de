from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from starloom.functions import casts, keys
from starloom.functions.measures import rounded_average
from starloom.functions.times import (
    seconds_between,
    timestamp_literal,
    format_timestamp,
)
from tests.support import make_df, rows

# Intentionally malformed strings map to None.
CAST_CASES = {
    "whole number": (
        casts.INTEGER,
        {" +007 ": 7, "-3": -3, "9" * 18: 10**18 - 1}
        | dict.fromkeys(["", "2.5", "1e3", "\t4", "4\n", "٤", "1" * 19, "- 1"]),
    ),
    "date": (
        casts.ISO_DATE,
        {
            " 2020-02-29 ": date(2020, 2, 29),
            "0001-01-01": date.min,
            "9999-12-31": date.max,
        }
        | dict.fromkeys(
            ["2019-02-29", "2019-3-5", "2019", "0000-01-01", "2019-03-05 00:00"]
        ),
    ),
    "decimal": (
        casts.decimal(3, 2),
        {
            ".5": Decimal("0.5"),
            "5.": 5,
            "-0.005": Decimal("-0.01"),
            "0.004" + "9" * 50: 0,
        }
        | dict.fromkeys(["9.995", "10", ".", "1e0", "$1", "1,2", "1.2.3", "NaN"]),
    ),
    "formatted date": (
        casts.formatted_date("M/d/yyyy"),
        {"11/8/2017 ": date(2017, 11, 8), "2017-11-08": None, "2/30/2017": None},
    ),
}


@pytest.mark.parametrize("kind", CAST_CASES)
def test_casts_parse_only_the_expected_format(spark, kind):
    parser, expected = CAST_CASES[kind]
    df = make_df(spark, "text string", *zip(expected), (None,))
    parsed_rows = df.select(
        "text", parser.read("text"), parser.is_unreadable("text")
    ).collect()
    assert {text: value for text, value, _ in parsed_rows} == expected | {None: None}
    assert all(
        is_invalid == (text is not None and value is None)
        for text, value, is_invalid in parsed_rows
    )


def test_surrogate_key_hashes_concatenated_values(spark):
    df = make_df(spark, "id string, name string, n bigint", ("C-1", "Ada", None))
    hashed_df = df.select(
        keys.surrogate_key("id", "name"),
        keys.surrogate_key("n", F.lit(5)),
        keys.surrogate_key("id", "n", sep="|", null_token=""),
    )
    assert list(hashed_df.first()) == [
        md5(t).hexdigest() for t in (b"C-1-Ada", b"_null_-5", b"C-1|")
    ]


def test_date_keys_round_trip(spark):
    dates_df = make_df(spark, "day date", (date.min,), (date(2019, 12, 31),), (None,))
    keyed_df = dates_df.withColumn("key", keys.date_key("day"))
    assert rows(keyed_df, "key", keys.date_from_key("key")) == [
        (10101, date.min),
        (20191231, date(2019, 12, 31)),
        (None, None),
    ]


def test_timestamps_ignore_session_timezone_dst(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    in_dst_gap = datetime(2019, 3, 10, 2, 30)
    before_gap = datetime(2019, 3, 10, 0, 30, 0, 500000)
    df = spark.range(1).withColumns(
        {"a": timestamp_literal(before_gap), "b": timestamp_literal(in_dst_gap)}
    )
    assert rows(
        df,
        format_timestamp("a"),
        format_timestamp("b"),
        seconds_between(F.col("a"), F.col("b")),
    ) == [
        ("2019-03-10 00:30:00.500000", "2019-03-10 02:30:00.000000", Decimal("7199.5"))
    ]


def test_rounded_average_rounds_once_half_away_from_zero(spark):
    cases = [("0.01", 2, "0.01"), ("-0.01", 2, "-0.01"), ("1000.00", 3, "333.33")]
    just_under_half_a_cent = ("500.00", 100_001, "0.00")
    large_total = ("9" * 28, 1, "9" * 28)
    cases += [just_under_half_a_cent, large_total]
    data = [(Decimal(total), n, Decimal(expected)) for total, n, expected in cases] + [
        (None, 0, None)
    ]
    df = make_df(spark, "total decimal(38,2), n bigint, mean decimal(30,2)", *data)
    for expected, actual in rows(
        df, "mean", rounded_average(F.col("total"), F.col("n"), 2)
    ):
        assert actual == expected
