from types import SimpleNamespace

import pytest

from shelfcast.errors import MissingArtifactError, ShelfcastError
from shelfcast.storage import scratch
from shelfcast.storage.location import Journal, Location
from shelfcast.storage.published import Bundle, PublishedTable, read_stored_table


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ShelfcastError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_oversized_summary_is_fully_materialized_but_cannot_be_collected(spark):
    large_df = spark.range(scratch.MAX_SUMMARY_ROWS + 7)
    materialized_df = scratch.materialize_summary(large_df)
    assert materialized_df.inputFiles() and materialized_df.count() == large_df.count()
    with pytest.raises(ShelfcastError):
        scratch.collect_summary_rows(large_df)


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "note.json"
    file.create_text("één")
    with pytest.raises(FileExistsError):
        file.create_text("twee")
    assert file.read_text() == "één"


def test_staged_version_is_visible_only_after_promotion(spark, tmp_path):
    table = PublishedTable(Location(spark, str(tmp_path)))
    with pytest.raises(MissingArtifactError):
        table.read()
    first_version_df = table.publish(spark.range(1))
    staged_version = table.stage(spark.range(2))
    assert read_stored_table(table.folder).count() == 1
    table.promote(staged_version)
    assert (read_stored_table(table.folder).count(), first_version_df.count()) == (2, 1)
    table.stage(spark.range(3))
    (superseded,) = table.superseded()
    assert superseded in first_version_df.inputFiles()[0]


def test_journal_tracks_length_and_latest_entry_across_appends(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    for i in range(19):
        assert len(journal) == i
        journal.append({"number": i})
    assert journal.latest() == {"number": 18}


def test_bundle_publish_is_atomic(spark, tmp_path):
    bundle = Bundle(Location(spark, str(tmp_path)))
    with pytest.raises(MissingArtifactError, match="no bundle"):
        bundle.read("a")
    bundle.publish({"a": spark.range(1), "b": spark.range(0)})
    with pytest.raises(Exception, match="disk full"):
        bundle.publish(
            {
                "a": spark.range(5),
                "b": spark.range(1).filter("raise_error('disk full') IS NULL"),
            }
        )
    assert (bundle.read("a").count(), bundle.read("b").count()) == (1, 0)
    with pytest.raises(MissingArtifactError, match="no table 'c'"):
        bundle.read("c")
