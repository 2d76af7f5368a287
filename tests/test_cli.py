import inspect
import os
import subprocess
import sys

import pytest

from shoptrail import cli, jobs
from shoptrail.streaming.runtime import StreamOptions
from tests.support import job_name, rows


def parse_job_arguments(*argv):
    args = cli.build_parser().parse_args(argv)
    return cli.build_job_arguments(args.job, args)


@pytest.mark.parametrize("job", jobs.JOBS, ids=job_name)
def test_every_job_has_a_command_with_matching_defaults(job):
    _, _, *options = inspect.signature(job).parameters.values()
    assert parse_job_arguments(job.__name__, "tables") == {
        option.name: option.default for option in options
    }


def test_parses_streaming_flags_into_stream_options():
    arguments = parse_job_arguments(
        "ad_blacklist", "tables", "--threshold", "7", "--follow", "--output", "live"
    )
    assert arguments == {
        "threshold": 7,
        "options": StreamOptions(output="live", follow=True),
    }


def test_command_saves_and_prints_result(
    spark, odd_shop, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    output_path = str(tmp_path / "rates")
    cli.main(
        [
            "page_conversion",
            odd_shop,
            "--start-date",
            "",
            "--flow",
            "10",
            "1",
            "--save",
            output_path,
        ]
    )
    assert "|from_page|to_page|" in capsys.readouterr().out
    assert rows(spark.read.parquet(output_path)) == rows(
        jobs.page_conversion(spark, odd_shop, None, flow=[10, 1])
    )
