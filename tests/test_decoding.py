"""Check that parsers accept exactly the documented formats by comparing with Python on single-character corruptions."""

import re
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from shoptrail.functions.ad_lines import parse_ad_events, get_rejected_records
from shoptrail.functions.lists import has_invalid_id, parse_ids, parse_words
from shoptrail.functions.times import date_literal, parse_date, parse_time
from shoptrail.sources.kafka import as_topic_records
from tests.made_up import BAD_DATES, BAD_LINES, BAD_TIMES, EDGE_CASE_ID_LISTS
from tests.support import rows


def generate_corruptions(*samples: str) -> set[str]:
    """Generate every single-character deletion, substitution and insertion, using a set of edge-case characters."""
    replacements = ["", *"0139 ,-+:.TZx\t\n\r\x7f٣　"]
    splits = [
        (text[:pos], text[pos + num_deleted :])
        for text in samples
        for pos in range(len(text) + 1)
        for num_deleted in (0, 1)
    ]
    return {
        prefix + replacement + suffix
        for prefix, suffix in splits
        for replacement in replacements
    }


def texts(spark, values):
    return spark.createDataFrame(pa.table({"text": list(set(values))}))


def parse_datetime_strictly(text, pattern):
    try:
        return (
            datetime.fromisoformat(text)
            if text and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def test_parse_date_matches_reference(spark):
    cases = [
        *BAD_DATES,
        *generate_corruptions(
            "2019-06-30", "2000-02-29", "0001-01-01", "1582-10-10", "9999-12-31"
        ),
    ]
    for text, parsed in rows(texts(spark, cases).select("text", parse_date("text"))):
        expected = parse_datetime_strictly(text, r"\d{4}-\d\d-\d\d")
        assert parsed == (expected and expected.date()), text


def test_parse_time_uses_utc_even_in_session_timezone_dst_gap(spark):
    cases = [
        *BAD_TIMES,
        *generate_corruptions(
            "2019-03-10 02:30:00", "0001-01-01 00:00:00", "9999-12-31 23:59:59"
        ),
    ]
    for text, parsed in rows(texts(spark, cases).select("text", parse_time("text"))):
        assert parsed == parse_datetime_strictly(
            text, r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d"
        ), text


def test_list_parsers_match_reference(spark):
    lists_df = texts(
        spark, [*EDGE_CASE_ID_LISTS, *generate_corruptions("1, 22 ,003", "9" * 18)]
    )
    parsed_df = lists_df.select(
        "text", parse_ids("text"), parse_words("text"), has_invalid_id(lists_df.text)
    )
    for text, ids, words, has_invalid in rows(parsed_df):
        items = [item.strip(" ") for item in text.split(",")]
        assert ids == [
            int(item) for item in items if re.fullmatch("[0-9]{1,18}", item)
        ], text
        assert words == [item for item in items if item], text
        assert has_invalid == (len(ids) < len(items)), text


def test_long_list_does_not_cause_stack_overflow(spark):
    lists_df = texts(spark, [",".join(map(str, range(200_000)))])
    assert rows(
        lists_df.select(size(parse_ids("text")), has_invalid_id(lists_df.text))
    ) == [(200_000, False)]


def line_status(line):
    fields = (line or "").split(" ")
    if not line or len(fields) < 5:
        return "short" if line else "empty"
    if not re.fullmatch("[0-9]{1,13}", fields[0]):
        return "bad_time"
    if not (fields[1] and fields[2]):
        return "bad_place"
    return (
        "ok"
        if all(re.fullmatch("[0-9]{1,18}", field) for field in fields[3:5])
        else "bad_id"
    )


def test_every_line_is_either_parsed_or_rejected(spark):
    lines = [
        *BAD_LINES,
        *generate_corruptions("1561334400000 n o 07 1", f"0 北 o 1 {'9' * 18} extra"),
    ]
    records_df = spark.createDataFrame(
        pa.table({"log_offset": range(len(lines)), "line": lines})
    )
    records_df = records_df.selectExpr(
        "*", "0L AS shard", "timestamp_millis(0) AS arrival_time"
    )
    events_df = parse_ad_events(records_df).selectExpr(
        "log_offset", "unix_millis(ts)", "ad_id"
    )
    parsed = {offset: (event_ms, ad_id) for offset, event_ms, ad_id in rows(events_df)}
    rejected = dict(
        rows(get_rejected_records(records_df).select("log_offset", "status"))
    )

    assert [rejected.get(offset, "ok") for offset in range(len(lines))] == list(
        map(line_status, lines)
    )
    fields = {
        offset: line.split(" ")
        for offset, line in enumerate(lines)
        if offset not in rejected
    }
    assert parsed == {
        offset: (int(parts[0]), int(parts[4])) for offset, parts in fields.items()
    }


def test_converts_kafka_rows_to_topic_records(spark):
    messages_df = spark.sql(
        "SELECT 7L AS offset, 2 AS partition, timestamp_millis(0) AS timestamp, binary('北') AS value"
    )
    assert rows(as_topic_records(messages_df)) == [(7, 2, datetime(1970, 1, 1), "北")]


def test_date_literal_rejects_invalid_date(spark):
    with pytest.raises(ValueError):
        date_literal("2019-06-31")
