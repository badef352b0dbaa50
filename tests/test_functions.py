import datetime
import hashlib

from pyspark.sql.functions import col

from starfit.functions.hashing import hex_prefix_to_long, rating_digest
from starfit.functions.scores import rmse, ticks
from starfit.functions.text import (
    parse_decimal,
    parse_integer,
    split_fields,
    split_genres,
)
from starfit.functions.times import in_period, nearest_day, time_bucket, utc_year


def check(table, data_type: str, column_fn, expected: dict) -> None:
    """Assert that a column function maps each key of ``expected`` to its value."""
    df = table([(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_time_bucket_uses_floor_division(table):
    expected = {
        ts: ts // 480 for ts in (-(2**63), -481, -480, -1, 0, 479, 480, 2**63 - 1)
    }
    check(table, "bigint", lambda ts: time_bucket(ts, 480), expected)


def test_nearest_day_rounds_noon_up(table):
    days = {
        -43201: (1969, 12, 31),
        -43200: (1970, 1, 1),
        43199: (1970, 1, 1),
        43200: (1970, 1, 2),
    }
    check(
        table,
        "bigint",
        nearest_day,
        {ts: datetime.date(*day) for ts, day in days.items()},
    )


def test_year_boundary_is_utc_midnight(table):
    check(table, "bigint", utc_year, {-1: 1969, 946684799: 1999, 946684800: 2000})


def test_in_period_includes_start_and_excludes_end(table):
    check(
        table,
        "bigint",
        lambda ts: in_period(ts, 10, 20),
        {9: False, 10: True, 19: True, 20: False, None: False},
    )
    check(table, "bigint", lambda ts: in_period(ts, start=10), {9: False, 10**12: True})


def test_integers_are_parsed_strictly(table):
    valid = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        " ",
        "1.5",
        "1.0",
        "1e3",
        "\t7",
        "7\n",
        "7\u0085",
        "7L",
        "1 2",
        "４",
        "+",
        str(2**63),
        None,
    ]
    check(table, "string", parse_integer, valid | dict.fromkeys(invalid))


def test_decimals_are_parsed_strictly(table):
    invalid = [
        "",
        "3.",
        ".5",
        "3,5",
        "NaN",
        "Infinity",
        "4f",
        "4d",
        "1e0",
        "0x1p1",
        "4\t",
    ]
    check(
        table,
        "string",
        parse_decimal,
        {"3.5": 3.5, " +04 ": 4.0, "-1.250": -1.25} | dict.fromkeys(invalid),
    )


def test_split_fields_matches_literal_delimiter_left_to_right(table):
    expected = {"a:::b": ["a", ":b"], "::": ["", ""], '"a::b"': ['"a', 'b"'], "": [""]}
    check(table, "string", lambda line: split_fields(line, "::"), expected)


def test_split_genres_drops_empty_and_duplicate_values(table):
    check(
        table,
        "string",
        split_genres,
        {"A||a|A|A ": ["A", "a", "A "], "": [], None: None},
    )


def test_ticks_round_off_floating_point_error(table):
    check(
        table,
        "double",
        ticks,
        {0.1 + 0.2: 300_000_000, 0.3: 300_000_000, -1e-12: 0, 0.300000001: 300_000_001},
    )


def test_rmse_is_null_if_any_prediction_is_null(table):
    df = table(
        [(1.0, 4.0), (4.0, 1.0), (None, 2.0)], "prediction double, rating double"
    )
    rmse_col = rmse(col("prediction"), col("rating"))
    assert df.dropna().agg(rmse_col).first()[0] == 3.0
    assert df.agg(rmse_col).first()[0] is None


def test_rating_digest_matches_hashlib_md5(table):
    expected_digest = hashlib.md5(b"holdout:1:-7:42:1045071094").hexdigest()
    digest_col = rating_digest("holdout:1")
    row = (
        table([(-7, 42, 3.5, 1045071094)])
        .select(digest_col, hex_prefix_to_long(digest_col, 13))
        .first()
    )
    assert tuple(row) == (expected_digest, int(expected_digest[:13], 16))


def test_split_fields_matches_python_split_on_edge_cases(table):
    lines = ["", ":", "::", ":::", "::::", "a:::b", "a::::b::", "a\nb::c", "\n", "é::ü"]
    fields_df = table(zip([*lines, None]), "line string").select(
        "line", split_fields(col("line"), "::")
    )
    assert dict(fields_df.collect()) == {line: line.split("::") for line in lines} | {
        None: None
    }
