"""Tests for the command-line interface."""

import pytest

from remitlake.cli import build_parser, main
from remitlake.jobs import JOBS
from remitlake.sources.tables import read_table
from tests import rows as make
from tests.support import write_lake


def test_every_job_has_help_and_exposes_no_secret_options(capsys):
    parser = build_parser()
    for args in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    help_text = capsys.readouterr().out
    assert (
        "--cpf-token" in help_text
        and "--salt" not in help_text
        and "--key" not in help_text
    )


def test_report_job_parses_typed_options_and_saves_output(spark, source, target):
    write_lake(source, transaction_fact=[make.fact(1)])
    main(["data_freshness", source, "--now", "2025-12-31T12:01", "--save", target])
    assert spark.read.parquet(target).first().lag_seconds == 60


def test_streaming_job_writes_target_table_and_prints_result(
    spark, source, target, capsys
):
    write_lake(source, kyc_messages=[make.kyc_message(1, make.kyc_payload())])
    main(["kyc_ingest_stream", source, "--target", target, "--table", "people"])
    assert read_table(spark, target, "people").count() == 1
    assert "PENDING" in capsys.readouterr().out
