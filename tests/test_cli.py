"""Test the command-line interface."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import cohortwise
from cohortwise import cli
from cohortwise.sources.records import read_table, table_path
from tests.support import save


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_batch_jobs_streams_and_queries(
    spark, small_dir, tmp_path, capsys
):
    def run_cli(*args):
        cli.main([*args, "--output", str(tmp_path / args[0])], spark)
        return json.loads(capsys.readouterr().out)

    report = run_cli(
        "build-training-table",
        "--transcripts",
        table_path(small_dir, "transcripts"),
        "--exclude-hu",
    )
    assert (report["pre_specialization_only"], report["exclude_hu"]) == (False, True)
    assert report["width"] == 5 * len(report["codes"]) + 4
    save(read_table(spark, small_dir, "registrations"), tmp_path / "in/0.parquet")
    assert run_cli(
        "follow-catalog", "--folder", f"{tmp_path}/in", "--files-per-batch", "1"
    ) == {"batches": 1}
    assert run_cli("run-query", "--name", "stage_counts", "--data-dir", small_dir) == {
        "rows": 7
    }


def test_missing_input_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="No finished input at .*absent.json"):
        cli.main(
            [
                "simplify-catalog",
                "--catalog",
                f"{tmp_path}/absent.json",
                "--output",
                str(tmp_path),
            ],
            spark,
        )


def test_subprocess_scores_with_saved_model_without_package_on_worker_path(
    small_dir, saved_model, tmp_path
):
    path_setup = (
        f"import sys; sys.path.insert(0, {str(Path(cohortwise.__file__).parents[1])!r})"
    )
    input_args = [
        arg
        for name in ("registrations", "rubrics")
        for arg in (f"--{name}", table_path(small_dir, name))
    ]
    command = [
        "-c",
        f"{path_setup}; from cohortwise.cli import main; main()",
        "recommend-by-model",
        "--model",
        saved_model,
    ]
    result = subprocess.run(
        [sys.executable, *command, *input_args, "--output", str(tmp_path / "ranked")],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert json.loads(result.stdout)["students"] > 0
