from datetime import datetime

import pytest
from pyspark.sql.functions import lit, timestamp_micros

from formguide.functions.metrics import (
    earned_run_average,
    opponent_adjust,
    outs_recorded,
    production_score,
)
from formguide.functions.text import WHITE_SPACE, strip_space
from formguide.functions.times import (
    football_season,
    instant_to_utc,
    parse_time,
    time_status,
)
from formguide.operators.cleaning import with_start_times
from tests.support import make_df, session_settings

VALID_TIMESTAMPS = {
    "2024-04-01": datetime(2024, 4, 1),
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "2024-04-01T19:05:00-04:00": datetime(2024, 4, 1, 23, 5),
    "2024-04-01T00:10:00-00:30": datetime(2024, 4, 1, 0, 40),
    "2024-01-01T01:00:00+18:00": datetime(2023, 12, 31, 7),
    "\xa02024-04-01T19:05:00.000001Z\t": datetime(2024, 4, 1, 19, 5, 0, 1),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-03-10T01:30:00-01:00": datetime(2024, 3, 10, 2, 30),
}
MISSING_TIMESTAMPS = [None, "", " \t\n"]

# Synthetic cases, each violating the accepted format in one way.
MALFORMED_TIMESTAMPS = [
    *(
        "x",
        "2024",
        "2024-4-1",
        "2023-02-29",
        "2024-13-01",
        "2024-04-01Z",
        "2024-04-01T",
        "2024-04-01T19:05",
    ),
    *(
        "2024-04-01t19:05:00",
        "2024-04-01  19:05:00",
        "2024-04-01T24:00:00",
        "2024-04-01T23:59:60",
    ),
    *(
        "2024-04-01T19:05:00.",
        "2024-04-01T19:05:00.1234567",
        "2024-04-01T19:05:00+18:01",
        "2024-04-01T19:05:00+0400",
    ),
    *("2024-04-01T19:05:00 UTC", "２０２４-04-01", "\N{ZERO WIDTH SPACE}2024-04-01"),
]


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def test_whitespace_characters_match_python_isspace():
    assert set(WHITE_SPACE) == {
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    }


def test_strip_space_preserves_inner_and_zero_width_spaces(spark):
    text = "\N{ZERO WIDTH SPACE}Red  Sox"
    assert evaluate(spark, strip_space(lit(WHITE_SPACE + text + WHITE_SPACE))) == text
    assert evaluate(spark, strip_space(lit(WHITE_SPACE))) == ""


@pytest.mark.parametrize(
    "zone, ansi",
    [("UTC", "true"), ("America/New_York", "true"), ("Asia/Kathmandu", "false")],
)
def test_timestamp_parsing_is_independent_of_session_time_zone_and_ansi_mode(
    spark, zone, ansi
):
    df = make_df(
        spark,
        [
            (text,)
            for text in (*VALID_TIMESTAMPS, *MISSING_TIMESTAMPS, *MALFORMED_TIMESTAMPS)
        ],
        "text string",
    )
    with session_settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        parsed = df.select("text", time_status(df.text), parse_time(df.text)).collect()
        utc_timestamp = evaluate(
            spark, instant_to_utc(timestamp_micros(lit(1_720_000_000_000_001)))
        )
    assert {text: (status, timestamp) for text, status, timestamp in parsed} == {
        **{text: ("ok", timestamp) for text, timestamp in VALID_TIMESTAMPS.items()},
        **dict.fromkeys(MISSING_TIMESTAMPS, ("missing", None)),
        **dict.fromkeys(MALFORMED_TIMESTAMPS, ("malformed", None)),
    }
    assert utc_timestamp == datetime(2024, 7, 3, 9, 46, 40, 1)


def test_start_times_accept_additional_iso_formats(spark):
    iso_strings = [
        "2024-04-01T23:05",
        "2024-04-01 19:05:00-04",
        " 2024-04-02T04:35+0530",
        "2024-04-01T23:05:00.000000009Z",
    ]
    games_df = make_df(
        spark,
        [(text,) for text in (*iso_strings, *VALID_TIMESTAMPS)],
        "commence_time string",
    )
    parsed = [
        row.commence_time for row in with_start_times(games_df, "games").collect()
    ]
    assert parsed == [datetime(2024, 4, 1, 23, 5)] * len(iso_strings) + list(
        VALID_TIMESTAMPS.values()
    )


def test_football_season_ends_with_february(spark):
    dates_df = make_df(
        spark,
        [("2023-12-31",), ("2024-02-29 23:59:59",), ("2024-03-01",)],
        "commence_time timestamp_ntz",
    )
    assert [row[0] for row in dates_df.select(football_season()).collect()] == [
        2023,
        2023,
        2024,
    ]


@pytest.mark.parametrize(
    "runs, innings, expected",
    [(0, 0.0, 0.0), (1, 0.0, 9_000_000.0), (3, 9.0, 27 / 9.000001)],
)
def test_earned_run_average_never_divides_by_zero(spark, runs, innings, expected):
    assert evaluate(
        spark, earned_run_average(lit(runs), lit(innings))
    ) == pytest.approx(expected, rel=1e-12)


def test_production_score_counts_home_runs_three_times(spark):
    assert evaluate(spark, production_score(lit(1), lit(1), lit(4))) == pytest.approx(
        3 / 4.000001, rel=1e-12
    )


@pytest.mark.parametrize("rank, expected", [(1, 64.0), (33, 0.0), (34, -2.0)])
def test_opponent_weight_is_not_clamped(spark, rank, expected):
    assert evaluate(spark, opponent_adjust(lit(33), lit(rank), 16.5)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "innings, outs", [(0.0, 0), (0.1, 1), (4.1, 13), (5.2, 17), (8.2, 26), (9.0, 27)]
)
def test_outs_recorded_treats_tenths_digit_as_outs(spark, innings, outs):
    assert evaluate(spark, outs_recorded(lit(innings))) == outs
