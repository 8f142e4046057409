import re
from pathlib import Path

import pytest

from starloom import cli


def test_parser_rejects_option_from_another_job():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["monthly_revenue", "in", "--last-month", "2026-01"]
        )


def test_output_option_writes_result_as_parquet(spark, awkward, tmp_path):
    cli.main(["country_labels", awkward.folder, "--output", str(tmp_path / "labels")])
    awkward.check("country_labels", spark.read.parquet(str(tmp_path / "labels")))


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == set(cli.JOBS)
