from datetime import date

import pytest

from tests.support import assert_matches_sql
from tierwright.cli import build_parser, main
from tierwright.plans.catalog import discover_jobs
from tierwright.plans.statements import load_sql_statement


def test_options_are_parsed_using_job_parameter_types():
    command = "campaign_end_run --data-dir in --run-date 2023-04-02 --mailplans C D --out-dir out"
    args = build_parser(discover_jobs()).parse_args(command.split())
    assert (args.run_date, args.mailplans) == (date(2023, 4, 2), ["C", "D"])
    assert args.out_dir == "out" and "campaign" not in args


def test_out_dir_requires_campaign_and_mailplan():
    with pytest.raises(SystemExit, match="also give --campaign and --mailplan"):
        main(["campaign_review", "--data-dir", "in", "--out-dir", "out"])


def test_job_filters_by_market_and_saves_result(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tierwright.cli.build_session", lambda name: spark)
    main(
        [
            "tier_spells",
            "--data-dir",
            messy_dir,
            "--market",
            "7",
            "--save",
            str(tmp_path / "spells"),
        ]
    )
    expected_sql = f"FROM ({load_sql_statement('tier_spells')}) WHERE dataset = '7'"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "spells")), messy_dir, expected_sql
    )


def test_invalid_campaign_exits_with_error_message(spark, messy_dir, monkeypatch):
    monkeypatch.setattr("tierwright.cli.build_session", lambda name: spark)
    with pytest.raises(SystemExit, match="'2022-13' is not a campaign"):
        main(["campaign_review", "--data-dir", messy_dir, "--campaign", "2022-13"])
