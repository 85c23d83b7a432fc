import pytest

from shelfcast.cli import COMMANDS, main
from shelfcast.storage.location import Location
from shelfcast.storage.published import read_stored_table


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: shelfcast {name}" in capsys.readouterr().out


def test_refresh_validate_and_audit_run_end_to_end(spark, small_dir, tmp_path, capsys):
    output_dir = str(tmp_path)
    assert main(["refresh", small_dir, output_dir]) == 0
    assert main(["validate", f"{output_dir}/item_day", output_dir]) == 0
    assert (
        main(
            [
                "validate",
                f"{output_dir}/item_day",
                output_dir,
                "--last-date",
                "2022-01-01",
            ]
        )
        == 1
    )
    assert main(["audit", f"{output_dir}/audit"]) == 0
    captured = capsys.readouterr()
    assert (
        "published" in captured.out
        and "failed_validation: date_in_range" in captured.err
    )


def test_aborted_build_exits_with_error(spark, awkward_dir, tmp_path, capsys):
    assert main(["build", awkward_dir, str(tmp_path)]) == 1
    assert "bad_date" in capsys.readouterr().err


def test_query_command_publishes_result(spark, small_dir, tmp_path):
    assert (
        main(["query", "missing_value_report", small_dir, "--output", str(tmp_path)])
        == 0
    )
    assert read_stored_table(Location(spark, str(tmp_path))).count() == 17
