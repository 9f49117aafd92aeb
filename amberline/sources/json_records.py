"""Reader for rule results in JSON Lines format: one object per result, keyed by column name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    assert_true,
    col,
    concat,
    explode,
    inline,
    is_variant_null,
    isnotnull,
    lit,
    map_keys,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    when,
)

from amberline.sources.schemas import RULE_RESULTS

# Dates look like 2024-01-30, and timestamps like 2024-01-30 09:10:05.000120 UTC.
RECORD_FORMAT = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'",
    "timeZone": "UTC",
}

_OPTIONAL_FIELDS = ("cde_flag", "denominator_result", "rule_result", "threshold_type")

# Patterns for the variant types that each numeric type accepts. All other columns take strings.
_NUMBER_TYPES = {"bigint": "^BIGINT", "double": "^(BIGINT|DECIMAL|DOUBLE)"}


def read_result_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records under `path` with the declared result schema, parsing each line once.

    Fails if a line is not a JSON object, has an unknown field, lacks a required field or has a
    value of the wrong type. Spark's built-in JSON reader would ignore a misspelt field, coerce any
    value to a string, and accept a number as a timestamp.
    """
    lines_df = spark.read.text(path).filter(col("value").rlike(r"\S"))
    parsed_fields = try_parse_json("value").try_cast("map<string, variant>")
    # Generators stop Spark from inlining and re-evaluating their input expressions at each use.
    records_df = lines_df.select("value", explode(array(parsed_fields)).alias("fields"))
    typed_fields = struct(
        *(
            _parse_field(name, data_type).alias(name)
            for name, data_type in RULE_RESULTS.types.items()
        )
    )
    records_df = records_df.select("*", inline(array(typed_fields)))

    is_valid = size(array_except(map_keys("fields"), lit(RULE_RESULTS.columns))) == 0
    for name in RULE_RESULTS.columns:
        raw_value = col("fields")[name]
        is_missing = raw_value.isNull() | is_variant_null(raw_value)
        is_valid &= isnotnull(name) | (is_missing & lit(name in _OPTIONAL_FIELDS))
    error_message = concat(lit("A result record does not fit the schema: "), "value")
    return records_df.filter(assert_true(is_valid, error_message).isNull()).select(
        RULE_RESULTS.columns
    )


def _parse_field(name: str, data_type: str) -> Column:
    """Parse a field as `data_type`, returning null if it is missing or invalid."""
    raw_value = col("fields")[name]
    value = raw_value.try_cast(data_type if data_type in _NUMBER_TYPES else "string")
    if data_type == "double":
        value = when(F.abs(value) < float("inf"), value)
    elif data_type == "date":
        value = when(value.rlike(r"^\d{4}-\d\d-\d\d\z"), value.try_cast(data_type))
    elif data_type == "timestamp":
        value = when(
            value.rlike(r"^[\d-]{10} [\d:]{8}\.\d{1,6} UTC\z"),
            value.try_cast(data_type),
        )
    return when(
        schema_of_variant(raw_value).rlike(_NUMBER_TYPES.get(data_type, "^STRING")),
        value,
    )
