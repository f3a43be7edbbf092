from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from issuemill.functions import dates, payload, text
from tests.builders import make_dataframe


def evaluate_expression(
    spark, expression: Column, inputs, data_type: str = "string"
) -> dict:
    """Evaluate ``expression`` with ``inputs`` as the ``given`` column and map each input to its result."""
    return dict(
        make_dataframe(spark, [(value,) for value in inputs], f"given {data_type}")
        .select("given", expression)
        .collect()
    )


def test_json_parsing_requires_entire_string_to_be_valid(spark):
    # Synthetic inputs, intentionally malformed.
    malformed = [
        "",
        " ",
        '{"a":',
        "{} {}",
        "{},{}",
        "1,2",
        '{"a": 1}] x',
        "{'a': 1}",
        "NaN",
        '"a\tb"',
        None,
    ]
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]} ',
        "7",
        "null",
        '"text"',
        '{"a": 1, "a": 2}',
    ]
    expected = dict.fromkeys(malformed, False) | dict.fromkeys(valid, True)
    assert (
        evaluate_expression(spark, payload.is_valid_json("given"), expected) == expected
    )
    assert (
        evaluate_expression(
            spark, payload.parse_json_strict("given").isNotNull(), expected
        )
        == expected
    )


def test_json_types(spark):
    expected = {
        '"1"': "string",
        "false": "boolean",
        "null": "null",
        '{"a<(": 1, "😀": 2, "ﬁ": 3, "": 4}': "object",
    }
    expected |= dict.fromkeys(
        ["0", "-1.5", "0.001", "1e400", "9" * 30, "9" * 50], "number"
    )
    expected |= dict.fromkeys(
        ["[]", '[1, "a", {}]', f"[0.{'0' * 30}1, {'9' * 30}]"], "array"
    )
    assert evaluate_expression(
        spark, payload.json_type(payload.parse_json_strict("given")), [*expected, "?"]
    ) == expected | {"?": None}


def test_timestamp_parsing_applies_offsets_and_preserves_fractional_seconds(spark):
    expected = {
        "2020-01-01T23:30:00-05:00": "2020-01-02 04:30:00",
        "2024-02-29T00:00:00.250Z": "2024-02-29 00:00:00.25",
        "2023-02-29T00:00:00Z": None,
        "2024": None,
        "10:30:00": None,
        "now": None,
    }
    assert (
        evaluate_expression(
            spark, payload.to_time(col("given")).cast("string"), expected
        )
        == expected
    )


def test_utc_date_ignores_session_time_zone(spark, set_conf):
    set_conf({"spark.sql.session.timeZone": "Asia/Tokyo"})
    expected = {
        "2024-02-28T23:59:59.9Z": date(2024, 2, 28),
        "1969-12-31T23:59:59.9Z": date(1969, 12, 31),
    }
    assert (
        evaluate_expression(
            spark, dates.utc_date(payload.to_time(col("given"))), expected
        )
        == expected
    )


def test_durations_round_half_away_from_zero_to_six_decimals(spark):
    expected = {
        27: 0.000313,
        -27: -0.000313,
        26: 0.000301,
        302_400: 3.5,
        0: 0.0,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, dates.seconds_to_days(col("given")), expected, "bigint"
        )
        == expected
    )


def test_only_ascii_letters_are_lowercased(spark):
    assert evaluate_expression(spark, text.ascii_lower("given"), ["BUG Ärger İ"]) == {
        "BUG Ärger İ": "bug Ärger İ"
    }


def test_extract_repository_returns_third_path_segment_or_null(spark):
    expected = {
        "raw/issues/alpha/x.json": "alpha",
        "raw/issues//x.json": "",
        "raw/x.json": None,
    }
    assert (
        evaluate_expression(spark, text.extract_repository("given"), expected)
        == expected
    )
