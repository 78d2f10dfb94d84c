"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from botsieve.cli import build_parser, discover_jobs, main
from tests.rows import make_training_row


def test_cli_options_match_job_signature():
    options = build_parser().parse_args(
        ["online_feature_rows", "--data-dir", "in", "--as-of", "2025-02-03"]
    )
    assert (options.data_dir, options.depth, options.as_of) == (
        "in",
        200,
        date(2025, 2, 3),
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(["stream_clean_posts", "--inbox", "in"])


def test_job_prints_or_writes_result(spark, tables, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("botsieve.cli.get_session", lambda master: spark)
    command = [
        "typed_account_rows",
        "--data-dir",
        tables(account_rows=[make_training_row(1)]),
    ]
    main(command)
    assert "age_days" in capsys.readouterr().out
    main([*command, "--as-of", "2020-03-01", "--result", f"{tmp_path}/typed"])
    assert spark.read.parquet(f"{tmp_path}/typed").first().age_days == 1


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
