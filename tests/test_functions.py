import sys
import unicodedata
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from amberline.functions import grades, numbers, text, times
from tests.support.records import utc_timestamp


def apply_function(spark, function, *columns):
    """Apply a column function to equal-length lists of values and collect the results."""
    table = pa.table({f"c{i}": values for i, values in enumerate(columns)})
    result_df = spark.createDataFrame(table).select(
        function(*map(col, table.column_names))
    )
    return [row[0] for row in result_df.collect()]


def assert_function_outputs(spark, function, expected: dict):
    assert (
        dict(zip(expected, apply_function(spark, function, list(expected)))) == expected
    )


def test_thresholds_are_inclusive_and_null_has_no_grade(spark):
    expected = {4.99: "Green", 5.0: "Amber", 9.0: "Amber", 10.0: "Red", None: None}
    assert_function_outputs(spark, lambda value: grades.grade(value, 5, 10), expected)


def test_equal_thresholds_never_return_amber(spark):
    assert_function_outputs(
        spark, lambda value: grades.grade(value, 0, 0), {-1: "Green", 0: "Red"}
    )


def test_only_lenient_severity_ignores_case_and_accepts_unknown_grades(spark):
    assert_function_outputs(
        spark,
        grades.severity,
        {"Red": 2, "Amber": 1, "Green": 0, "RED": None, None: None},
    )
    assert_function_outputs(
        spark,
        grades.lenient_severity,
        {"RED": 2, "amber": 1, " Red": 0, "blue": 0, None: 0},
    )


def test_percent_rounding_matches_numpy(spark):
    numerators = np.tile(np.arange(-500, 3500), 4)
    denominators = np.repeat([160, 4000, 20000, 60000], 4000)
    expected = np.round(100 * (numerators / denominators), 2)
    assert (
        apply_function(spark, numbers.percent, numerators, denominators)
        == expected.tolist()
    )


def test_percent_change_preserves_baseline_sign(spark):
    changes = apply_function(
        spark, numbers.percent_change, [90.0, -150.0, 1.0], [100.0, -100.0, 0.0]
    )
    assert changes == [10.0, -50.0, None]


def test_whole_number_parses_only_signed_64_bit_ascii_integers(spark):
    invalid_cases = dict.fromkeys(
        ["2.5", "", "1e3", "5\n", "٣", "+", "1L", str(2**63), None]
    )
    valid_cases = {"+7": 7, "007": 7, str(-(2**63)): -(2**63)}
    assert_function_outputs(spark, numbers.whole_number, valid_cases | invalid_cases)


def test_next_integer_is_strictly_greater_and_null_on_overflow(spark):
    expected = {
        2.0: 3,
        2.5: 3,
        -0.5: 0,
        -(2.0**63): 1 - 2**63,
        2.0**63: None,
        -1e19: None,
    }
    assert_function_outputs(spark, numbers.next_integer, expected)


def test_whitespace_matches_unicode_definition():
    characters = map(chr, range(sys.maxunicode + 1))
    separators = {
        char for char in characters if unicodedata.category(char).startswith("Z")
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_strip_preserves_inner_whitespace_and_other_control_characters(spark):
    padded = f"{text.WHITE_SPACE}a \tà{text.WHITE_SPACE}"
    assert_function_outputs(
        spark, text.strip, {padded: "a \tà", " \n": "", "\x1fa": "\x1fa", None: None}
    )


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    expected = {
        utc_timestamp(microseconds=-1): date(2024, 1, 29),
        utc_timestamp(): date(2024, 1, 30),
        utc_timestamp(date(1970, 1, 1), microseconds=-1): date(1969, 12, 31),
    }
    assert_function_outputs(spark, times.utc_date, expected)


def test_whole_seconds_floors_positive_and_negative_values(spark):
    assert_function_outputs(
        spark, times.whole_seconds, {1_999_999: 1, -1: -1, 10**17 - 1: 10**11 - 1}
    )
