"""End-to-end CLI tests, from holiday calendar and landed files through to SQL."""

import pytest
from gridtide.cli import main
from tests import rows


def test_list_prints_available_queries(capsys):
    main(["list"])
    assert (
        "negative_hours_per_year: Hours with a negative price"
        in capsys.readouterr().out
    )


def test_run_prints_and_saves_query_result(spark, data_dir, tmp_path, capsys):
    main(
        ["run", "negative_hours_per_year", "--data", data_dir, "--save", str(tmp_path)]
    )
    assert "DE-LU" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "version=1")).count() > 0


def test_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="measurement_feed"):
        main(["stream", "gaps", str(tmp_path / "job"), "--data", str(tmp_path)])


def test_refresh_requires_source_argument(capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "--store", "anywhere"])
    assert "--landed" in capsys.readouterr().err
