"""The wire format of ad clicks and impressions: `<epoch ms> <area> <city> <user_id> <ad_id>`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, split, when

from shoptrail.functions.times import day_of

EVENT_FIELDS = ("ts", "area", "city", "user_id", "ad_id")

# Each pattern extends the previous one. Fields after the fifth are ignored.
_TIME_PREFIX_PATTERN = r"\A[0-9]{1,13}+ "
_LOCATION_PREFIX_PATTERN = _TIME_PREFIX_PATTERN + r"[^ ]++ [^ ]++ "
_VALID_LINE_PATTERN = _LOCATION_PREFIX_PATTERN + r"[0-9]{1,18}+ [0-9]{1,18}+(?![^ ])"


def is_valid_line() -> Column:
    """Check whether `line` is well formed. Returns null for a null line."""
    return col("line").rlike(_VALID_LINE_PATTERN)


def parse_event_time() -> Column:
    """Parse the event time from `line`, or return null if the line is invalid."""
    return when(
        is_valid_line(), expr("timestamp_millis(bigint(substring_index(line, ' ', 1)))")
    )


def _cast_event_fields(split_records: DataFrame, *extra_cols: Column) -> DataFrame:
    typed_df = split_records.select(
        "shard",
        "log_offset",
        "arrival_time",
        expr("timestamp_millis(bigint(fields[0])) AS ts"),
        expr("fields[1] AS area"),
        expr("fields[2] AS city"),
        expr("bigint(fields[3]) AS user_id"),
        expr("bigint(fields[4]) AS ad_id"),
        *extra_cols,
    )
    return typed_df.withColumn("date", day_of("ts"))


def _first_validation_error() -> Column:
    line = col("line")
    return (
        when(line.isNull() | (line == ""), "empty")
        .when(size(split(line, " ", 5)) < 5, "short")
        .when(~line.rlike(_TIME_PREFIX_PATTERN), "bad_time")
        .when(~line.rlike(_LOCATION_PREFIX_PATTERN), "bad_place")
        .otherwise("bad_id")
    )


def parse_ad_events(records: DataFrame) -> DataFrame:
    """Parse the valid lines of a batch or stream of topic records into typed events.

    Each event keeps its record's shard, offset and arrival time. `ts` is the event time and `date` the event date.
    """
    return _cast_event_fields(
        records.filter(is_valid_line()).selectExpr("*", "split(line, ' ', 6) AS fields")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that `parse_ad_events` skips, with their first validation error as `status`."""
    return records.filter(col("line").isNull() | ~is_valid_line()).withColumn(
        "status", _first_validation_error()
    )


def parse_ad_records(records: DataFrame) -> DataFrame:
    """Parse all records in one pass. Valid records get typed fields; invalid ones keep `line` and get a `status`."""
    is_rejected = col("fields").isNull()
    return _cast_event_fields(
        records.withColumn("fields", when(is_valid_line(), split("line", " ", 6))),
        when(is_rejected, col("line")).alias("line"),
        when(is_rejected, _first_validation_error()).alias("status"),
    )


def format_ad_lines(events: DataFrame) -> DataFrame:
    """Serialize events to the wire format, in column `line`."""
    return events.selectExpr(
        "concat_ws(' ', unix_millis(ts), area, city, user_id, ad_id) AS line"
    )
