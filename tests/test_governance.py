"""The PII and malformed log lines in these tests are synthetic."""

import datetime
import json

import pytest

from shelfcast.jobs.governance import anonymize
from shelfcast.operators.audit import parse_events
from shelfcast.operators.cleaning import standardise
from shelfcast.operators.demand import ITEM_DAY_COLUMNS
from shelfcast.operators.governance import (
    find_pii_columns,
    compute_representation_shift,
    scan_headers,
)
from shelfcast.sources.audit_log import read_log_lines
from tests.building import collect_by_key, create_df, item_master, make_sale, table

PII_COLUMNS = [
    "customer_id",
    "LOYALTY_ID",
    "payment_card_number",
    "Telephone",
    " E_Email ",
]
NON_PII_COLUMNS = ["Item Name", "Name", "CustomerID", "", *ITEM_DAY_COLUMNS]


@pytest.mark.parametrize(("kept", "flagged"), [(20, True), (23, False), (24, False)])
def test_flags_representation_shift_above_two_percentage_points(spark, kept, flagged):
    raw_df = table(spark, "till_records", [make_sale(1)] * 25 + [make_sale(2)] * 75)
    cleaned_df = standardise(
        table(
            spark, "till_records", [make_sale(1)] * kept + [make_sale(2)] * (100 - kept)
        )
    )
    leaves_shift = collect_by_key(
        compute_representation_shift(raw_df, cleaned_df, item_master(spark)),
        "category_name",
    )["Leaves"]
    assert (leaves_shift["change_pp"], leaves_shift["flagged"]) == (kept - 25, flagged)


def test_pii_detection_is_consistent_for_schemas_and_file_headers(spark):
    assert find_pii_columns(NON_PII_COLUMNS + PII_COLUMNS) == PII_COLUMNS
    scanned_df = scan_headers(
        create_df(
            spark,
            "file_id bigint, header array<string>",
            [(1, NON_PII_COLUMNS + PII_COLUMNS), (2, None)],
        )
    )
    assert [
        row.column_name for row in scanned_df.filter("is_pii").collect()
    ] == PII_COLUMNS


def test_anonymize_drops_pii_columns_and_logs_only_their_names(spark, tmp_path):
    source_df = create_df(
        spark, "item_code bigint, `Phone No.` string", [(1, "555-0100")]
    )
    anonymized_df = anonymize(source_df, str(tmp_path))
    assert (
        anonymized_df.columns
        == anonymize(anonymized_df, str(tmp_path)).columns
        == ["item_code"]
    )
    log_text = "".join(file.read_text() for file in tmp_path.glob("audit/*/*.jsonl"))
    assert "Phone No." in log_text and "555-0100" not in log_text


def test_log_reader_preserves_line_numbers_and_handles_missing_directory(
    spark, tmp_path
):
    (tmp_path / "a.jsonl").write_text(
        '{"timestamp": "2023-01-01T18:00:00Z", "event": "A"}\r\n\n{"timestamp": "20'
    )
    events_df = parse_events(read_log_lines(spark, str(tmp_path)))
    assert set(events_df.select("line_no", "well_formed").collect()) == {
        (1, True),
        (3, False),
    }
    assert parse_events(read_log_lines(spark, str(tmp_path / "absent"))).isEmpty()


def test_parses_only_iso_8601_timestamps_with_utc_offset(spark):
    valid = [
        "2023-01-01T18:00Z",
        "2023-01-01T19:00:00+01",
        "20230101T123000-0530",
        "2023-01-01T18:00:00,000+00:00",
    ]
    invalid = [
        "2023-01-01T18:00:00",
        "2023-01-01",
        "2023-01-01T25:00:00Z",
        "2023-01-01T18:00:00 UTC",
        1672596000,
    ]
    invalid += [
        "2023-0101T18:00:00Z",
        "202301-01T18:00:00Z",
        "2023-01-01T18:0000Z",
        "2023-01-01T1800:00Z",
    ]
    lines = [
        (1, line_no, json.dumps({"timestamp": timestamp, "event": "A"}))
        for line_no, timestamp in enumerate(valid + invalid)
    ]
    events = collect_by_key(
        parse_events(table(spark, "audit_log_lines", lines)), "line_no"
    )
    expected = datetime.datetime(2023, 1, 1, 18, tzinfo=datetime.timezone.utc)
    assert [events[line_no]["logged_at"] for line_no in range(len(lines))] == [
        expected
    ] * len(valid) + [None] * len(invalid)


def test_duplicate_json_key_is_listed_once_and_keeps_last_value(spark):
    line = '{"timestamp": "2023-01-01T18:00:00Z", "event": "A", "records": 1, "records": 2, "x": {"y": 1, "y": 2}}'
    event = parse_events(table(spark, "audit_log_lines", [(1, 1, line)])).first()
    assert (event.records, event.context_keys) == (2, "records,x")
