"""Tests for timestamp, fee and stage functions against plain Python reference results."""

from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.functions.fields import fee, is_success, stage_name, stage_number
from airtally.functions.times import day_number, hour_number, with_timestamps
from airtally.session import session_settings
from tests.builders import compact, make_df
from tests.compare import collect_sorted_rows


def reference_parse_timestamp(text):
    digits = (text or "")[:17]
    if len(digits) < 17 or not (digits.isascii() and digits.isdigit()):
        return None
    parts = [int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))]
    try:
        return datetime(*parts, 1000 * int(digits[14:]))
    except ValueError:
        return None


def collect_parsed_timestamps(spark, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_sorted_rows(with_timestamps(df, time="text")))


def test_date_validation_matches_python(spark):
    years = [0, 1, 4, 100, 400, 1582, 1900, 1969, 2000, 2023, 2024, 9999]
    texts = [
        f"{year:04}{month:02}{day:02}235959999"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    texts += [f"{year:04}0229000000000" for year in range(10_000)]
    assert collect_parsed_timestamps(spark, texts) == {
        text: reference_parse_timestamp(text) for text in texts
    }


def test_timestamp_edge_cases(spark):
    texts = [
        None,
        "",
        "2024030112000000",
        "20240301240000000",
        "20240301126000000",
        "20240301120060000",
        " 20240301120000000",
        "+2024030112000000",
        "2024030112000000٣",
        "20240301120000123 and more\n",
    ]
    assert collect_parsed_timestamps(spark, texts) == {
        text: reference_parse_timestamp(text) for text in texts
    }


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=30, max_size=60))
def test_timestamp_round_trip(spark, timestamps):
    parsed = collect_parsed_timestamps(spark, map(compact, timestamps))
    assert all(compact(timestamp) == text for text, timestamp in parsed.items())


def test_timestamp_parsing_ignores_session_time_zone(spark):
    dst_gap_time = "20240310023000000"
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed = collect_parsed_timestamps(spark, [dst_gap_time])
    assert parsed == {dst_gap_time: datetime(2024, 3, 10, 2, 30)}


def test_bucket_numbers_account_for_leap_day(spark):
    hours_df = make_df(spark, "hour string", [("2024022823",), ("2024030100",)])
    first, last = collect_sorted_rows(
        hours_df.select(day_number("hour"), hour_number("hour"))
    )
    assert (last[0] - first[0], last[1] - first[1]) == (2, 25)


def test_fee_parsing(spark):
    valid = ["1000", " 1000 ", "+0.5", "-12.34", "001000", "16777217", "9" * 16 + ".99"]
    invalid = [
        None,
        "",
        " ",
        "1,000",
        "1e3",
        ".5",
        "5.",
        "1.234",
        "\t1",
        "1\n",
        "１",
        "0" * 17,
    ]
    df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    expected = {text: Decimal(text) for text in valid} | dict.fromkeys(invalid)
    assert dict(collect_sorted_rows(df.select("text", fee("text")))) == expected


def test_stage_matching_ignores_only_ascii_case(spark):
    expected = {
        ("MAKENEWORDER", 1, "makeNewOrder"),
        ("rechargenotifyreq", 5, "reChargeNotifyReq"),
        ("ma\N{KELVIN SIGN}eNewOrder", None, "other"),
        ("sendPayReq ", None, "other"),
        (None, None, "other"),
    }
    df = make_df(spark, "servicename string", [row[:1] for row in expected])
    assert (
        set(collect_sorted_rows(df.select("servicename", stage_number(), stage_name())))
        == expected
    )


def test_is_success_requires_exact_code(spark):
    expected = {"0000": True, "0000 ": False, "0": False, "": False, None: False}
    df = make_df(spark, "bussinessrst string", [(code,) for code in expected])
    assert (
        dict(collect_sorted_rows(df.select("bussinessrst", is_success()))) == expected
    )
