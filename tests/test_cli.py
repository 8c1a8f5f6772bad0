"""End-to-end CLI tests, from raw files to every published output."""

import pytest

from tallyweir.cli import main
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.outputs import Output
from tests.support import bank
from tests.support.data import make_df, make_txn


def test_all_commands_run_end_to_end(spark, tmp_path, capsys):
    def run(command, *options):
        main([command, "--ledger", f"{tmp_path}/ledger", *options])

    def read_output(name):
        return Output(spark, f"{tmp_path}/out/{name}").latest()

    raw_args = ("--raw", f"{tmp_path}/raw")
    out_args = ("--out", f"{tmp_path}/out")
    settings_args = ("--settings", bank.SETTINGS_FILE)
    now_args = ("--now", str(bank.NOW))
    legacy_df = make_df(
        spark, [make_txn("old", "2023-01-01", "-9", merchant="ELM BISTRO", owner_id=7)]
    )
    legacy_df.drop("is_refund").write.parquet(f"{tmp_path}/legacy")

    bank.write_export_file(
        tmp_path / "raw", "7/harbour_bank/a.csv", bank.EVERYDAY_ACCOUNT_CSV
    )
    run("load", *raw_args, *settings_args, *now_args)
    bank.write_export_file(tmp_path / "raw", "7/summit_card/a.csv", bank.CARD)
    run("watch", *raw_args, *settings_args)
    run("migrate", "--legacy", f"{tmp_path}/legacy", *settings_args)
    run("recategorise", *settings_args)
    run("compact")
    assert "run=000000001" in capsys.readouterr().out
    migrated_row = (
        Ledger(spark, f"{tmp_path}/ledger").read().where("txn_id = 'old'").first()
    )
    assert (migrated_row.category, migrated_row.is_refund) == ("Food", False)

    run("report", *out_args, "--month", "2025-08")
    assert (
        "**Net:** $2,991.50"
        in spark.read.parquet(f"{tmp_path}/out/report").first().report
    )
    for command in ("report-all", "reissue"):
        run(command, *out_args)
        assert spark.read.parquet(f"{tmp_path}/out/report").count() == 3
    run("dashboard", *out_args, *now_args)
    assert read_output("opening_view").first().transfer_count == 2
    run("diagnose", *out_args, "--month", "2025-08")
    assert read_output("profile").first().total_rows == 6
    run("audit", "--out", f"{tmp_path}/out/audit", "--now", "2025-08-20")
    assert read_output("audit").count() == 2


def test_invalid_month_is_a_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "report",
                "--ledger",
                str(tmp_path),
                "--out",
                str(tmp_path),
                "--month",
                "2025-13",
            ]
        )
    assert "invalid year_month value" in capsys.readouterr().err
