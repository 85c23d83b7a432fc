"""Tests for CSV parsing and ingestion. The malformed files are synthetic."""

import csv
import gzip
import itertools
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import SourceError
from shelfcast.functions.csv_text import split_fields
from shelfcast.jobs.build import build_item_days
from shelfcast.jobs.intake import ingest
from shelfcast.session import map_concurrently
from shelfcast.sources.csv_files import Delivery
from shelfcast.sources.schemas import CSV_LAYOUTS
from shelfcast.sources.tables import Sources
from shelfcast.storage.location import Location
from shelfcast.storage.published import Bundle
from tests.awkward_data import csv_drops
from tests.building import ARRIVAL_TIME, collect_by_key, create_df, records, table
from tests.comparing import assert_same_rows

HEADERS = {
    source: ",".join(column.header for column in layout)
    for source, layout in CSV_LAYOUTS.items()
}
RECORDS = {
    "item_master": '1,"Kale, curly",3100,Leaves',
    "transactions": "2022-01-03,09:00:00.000,1,1.5,4,sale,No",
    "wholesale": "2022-01-03,1,2.5",
    "loss_rate": "1,Kale,n/a",
}


@pytest.fixture
def source_files(tmp_path):
    for file_number, source in enumerate(CSV_LAYOUTS, 1):
        (tmp_path / f"part {file_number}.csv").write_text(
            f"{HEADERS[source]}\n{RECORDS[source]}\n"
        )
    return str(tmp_path), {
        source: rf"{file_number}\.csv"
        for file_number, source in enumerate(CSV_LAYOUTS, 1)
    }


def test_split_fields_matches_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    parsed_df = create_df(spark, "line string", zip(lines)).select(
        "line", split_fields(F.col("line"))
    )
    assert dict(parsed_df.collect()) == {
        line: next(csv.reader([line])) for line in lines
    }


def test_large_quoted_field_is_not_truncated(spark):
    large_field = 'a"b,' * 100_000
    line = '1,"' + large_field.replace('"', '""') + '",2'
    assert create_df(spark, "line string", [(line,)]).select(
        split_fields(F.col("line"))
    ).first()[0] == ["1", large_field, "2"]


def test_invalid_files_are_quarantined_with_reasons_without_affecting_valid_files(
    spark, tmp_path
):
    header = HEADERS["wholesale"]
    record = RECORDS["wholesale"]
    file_contents = [
        f"{header}\n{record}\n{record}",
        f"{header}\n{record}\nsoon,1,2",
        header,
        f"Date\n{record}",
        None,
    ]
    drops_df = table(
        spark,
        "csv_drops",
        [
            (i, "wholesale", f"{i}.csv", ARRIVAL_TIME, text)
            for i, text in enumerate(file_contents)
        ],
    )
    counts = collect_by_key(
        ingest(Delivery.from_drops(drops_df), str(tmp_path)), "source_name"
    )

    assert list(counts["wholesale"].values()) == ["wholesale", 5, 3, 1, 1, 2]
    assert list(counts["loss_rate"].values()) == ["loss_rate", 0, 0, 0, 0, 0]
    quarantined = collect_by_key(
        Bundle(Location(spark, str(tmp_path))).read("held_back"), "file_id"
    )
    reasons = [quarantined[file_id]["reason"] for file_id in range(1, 5)]
    assert reasons == ["unreadable_value", "no_records", "missing_columns", "no_header"]
    assert quarantined[1]["detail"] == "record 2"


def test_in_memory_table_supports_concurrent_loads(spark):
    text = f'"Note",{HEADERS["wholesale"]}\n,{RECORDS["wholesale"]}'
    drops = [(i, "wholesale", f"{i}.csv", ARRIVAL_TIME, text) for i in range(1500)]
    delivery = Delivery.from_drops(table(spark, "csv_drops", drops))
    assert (
        map_concurrently(
            spark,
            lambda source: delivery.load(source).records.count(),
            ["wholesale"] * 4,
        )
        == [1500] * 4
    )


def test_from_folder_matches_from_drops(spark, tmp_path):
    drops = [drop for drop in csv_drops(random.Random(3)) if drop[-1] is not None]
    for _, _, file_name, _, text in drops:
        (tmp_path / file_name).write_bytes(text.encode())

    def collect_contents(delivery: Delivery) -> list[list[dict]]:
        files_df = delivery.structure().withColumn(
            "file_name", F.substring_index("file_name", "/", -1)
        )
        file_names_df = files_df.select("file_id", "file_name")
        loaded_dfs = [
            delivery.load(source).records.join(file_names_df, "file_id")
            for source in ("transactions", "loss_rate")
        ]
        return [records(df.drop("file_id")) for df in (files_df, *loaded_dfs)]

    expected_contents = collect_contents(
        Delivery.from_drops(table(spark, "csv_drops", drops))
    )
    for actual, expected in zip(
        collect_contents(Delivery.from_folder(spark, str(tmp_path))), expected_contents
    ):
        assert_same_rows(actual, expected)


def test_large_file_keeps_record_numbers_across_partitions(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    (tmp_path / "wholesale").mkdir()
    lines = [
        HEADERS["wholesale"],
        *(f"2022-01-03,{record_no},1" for record_no in range(1, 3001)),
    ]
    (tmp_path / "wholesale" / "all.csv").write_text("\r\n\n".join(lines))
    loaded_df = Delivery.from_folder(spark, str(tmp_path)).load("wholesale").records
    assert loaded_df.rdd.getNumPartitions() > 1
    assert (
        loaded_df.filter("record_no = item_code").count() == loaded_df.count() == 3000
    )


def test_build_reads_csv_files_with_custom_name_patterns(spark, source_files, tmp_path):
    summary = build_item_days(
        Sources.from_csv(spark, *source_files), str(tmp_path / "output")
    )
    assert (summary["status"], summary["item_day_rows"], summary["unmatched_rows"]) == (
        "written",
        1,
        0,
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("Date,Item Code\n2022-01-03,1", "Wholesale Price"),
        (HEADERS["wholesale"] + "\n2022-01-03,1,cheap", "record 1"),
    ],
)
def test_build_rejects_malformed_csv_files(
    spark, source_files, tmp_path, text, complaint
):
    (tmp_path / "part 3.csv").write_text(text)
    with pytest.raises(SourceError, match=complaint):
        Sources.from_csv(spark, *source_files)


def test_build_reads_csv_files_regardless_of_name_case_or_compression(spark, tmp_path):
    for source in CSV_LAYOUTS:
        (tmp_path / f"{source}.csv").write_text(
            f"{HEADERS[source]}\n{RECORDS[source]}\n"
        )
    monthly_csvs = [
        f"{HEADERS['transactions']}\n2022-0{month}-03,09:00:00.000,1,1.5,4,sale,No"
        for month in (2, 3, 4)
    ]
    (tmp_path / "Transactions_feb.csv").write_text(monthly_csvs[0])
    (tmp_path / "transactions_mar.CSV").write_text(monthly_csvs[1])
    (tmp_path / "transactions_apr.csv.gz").write_bytes(
        gzip.compress(monthly_csvs[2].encode())
    )
    summary = build_item_days(
        Sources.from_csv(spark, str(tmp_path)), str(tmp_path / "output")
    )
    assert (summary["status"], summary["raw_rows"], summary["item_day_rows"]) == (
        "written",
        4,
        4,
    )


def test_build_rejects_csv_file_matching_no_source(spark, source_files, tmp_path):
    (tmp_path / "february.csv").write_text(
        f"{HEADERS['transactions']}\n{RECORDS['transactions']}\n"
    )
    with pytest.raises(SourceError, match="february.csv belongs to none"):
        Sources.from_csv(spark, *source_files)
