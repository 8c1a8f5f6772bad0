"""Tests for load and maintenance jobs: stored output, idempotency and crash recovery."""

import os
import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, concat_ws

from tallyweir.functions.text import TransferKeywords
from tallyweir.jobs import flags, maintenance, weekly
from tallyweir.jobs.load import (
    append_staged,
    load_folder,
    load_pending_files,
    list_pending_files,
)
from tallyweir.operators.rules import RuleSet
from tallyweir.operators.transfers.partners import PairingRule
from tallyweir.plans.defaults import LEDGER_TIME, create_working_ledger
from tallyweir.plans.sql import load_sql
from tallyweir.schema import LEDGER, STAGED_ROWS
from tallyweir.settings import Settings
from tallyweir.sources.export_folder import RawFolder
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.manifest import Manifest
from tallyweir.sources.tables import InputTables
from tests.support import bank
from tests.support.by_hand import key
from tests.support.data import (
    assert_same_rows,
    collect_as_map,
    make_df,
    get_physical_plan,
    collect_rows,
    session_settings,
    make_txn,
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_arguments, **_options):
    raise SimulatedCrash


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw files"
    bank.write_export_file(
        folder, "7/harbour_bank/août 100%.csv", bank.EVERYDAY_ACCOUNT_CSV
    )
    bank.write_export_file(folder, "7/summit_card/a.csv", bank.CARD)
    return folder


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, f"{tmp_path}/ledger")


@pytest.fixture
def settings(spark):
    return Settings.from_yaml(spark, bank.SETTINGS_FILE)


def load(raw, ledger, settings):
    return load_folder(ledger.spark, str(raw), ledger.folder, settings, bank.NOW)


def test_load_skips_bad_files_and_retries_only_those(raw, ledger, settings):
    bank.write_export_file(
        raw, "7/summit_card/undated.csv", bank.CSV_WITHOUT_DATE_COLUMN
    )
    bank.write_export_file(
        raw, "7/summit_card/latin1.csv", bank.CARD.replace("OAK", "É").encode("latin-1")
    )
    bank.write_export_file(raw, "7/summit_card/header.csv", bank.CARD.splitlines()[0])
    bank.write_export_file(raw, "7/summit_card/old/a.csv", bank.CARD)
    first_load = load(raw, ledger, settings)
    assert (first_load.new_rows, first_load.transfers) == (5, 2)
    assert first_load.rejected_by_reason == {"no_date": 1, "unreadable": 1}
    archived = collect_as_map(
        first_load.outcomes.where("status = 'loaded'"), "archived_as", "new_rows"
    )
    assert archived == {
        "processed/harbour_bank-août 100%.csv": 3,
        "processed/summit_card-a.csv": 2,
    }
    recurring = ledger.read().where("recurring").collect()
    assert [row.merchant for row in recurring] == ["OAK BAKERY"] * 2

    bank.write_export_file(raw, "7/summit_card/copy.csv", bank.CARD)
    updated_profiles_df = settings.profiles.withColumn(
        "date_cols", array_append("date_cols", "When")
    )
    second_load = load(raw, ledger, replace(settings, profiles=updated_profiles_df))
    assert collect_as_map(second_load.outcomes, "file_path", "status") == {
        "summit_card/copy.csv": "all_duplicates",
        "summit_card/undated.csv": "loaded",
        "summit_card/latin1.csv": "rejected",
        "summit_card/header.csv": "no_valid_rows",
        "summit_card/old/a.csv": "ignored",
    }
    assert (second_load.new_rows, ledger.read().count()) == (1, 6)
    assert Manifest(ledger).awaiting_retry().count() == 2


@pytest.mark.parametrize(
    "step", [(Ledger, "upsert"), (Manifest, "record")], ids=lambda s: s[1]
)
def test_load_recovers_from_crash_without_loss_or_duplicates(
    raw, ledger, settings, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*step, stop)
        load(raw, ledger, settings)
    assert load(raw, ledger, settings).transfers == 2
    assert ledger.read().count() == 5
    assert Manifest(ledger).read().where("archived_as IS NOT NULL").count() == 2


def test_owners_without_new_files_are_flagged_after_append_or_rule_change(
    spark, raw, ledger, settings
):
    def count_inactive_owner_transfers():
        return ledger.read().where("owner_id = 1 AND internal_transfer").count()

    load(raw, ledger, settings)
    same_day = [
        make_txn("a", "2025-08-01", "-5"),
        make_txn("b", "2025-08-01", "5", "Card"),
    ]
    ten_days_apart = [
        make_txn("c", "2025-08-10", "-7"),
        make_txn("d", "2025-08-20", "7", "Card"),
    ]
    ledger.append(make_df(spark, same_day + ten_days_apart))
    load(raw, ledger, settings)
    assert count_inactive_owner_transfers() == 2
    load(raw, ledger, replace(settings, pairing=PairingRule(window_days=10)))
    assert count_inactive_owner_transfers() == 4


def test_owners_without_new_files_are_flagged_when_cutoff_moves_earlier(
    spark, raw, ledger, settings
):
    days = ("2025-02-28 12:00", "2025-03-28")
    ledger.append(
        make_df(spark, [make_txn(day, day, "-5", merchant="GYM") for day in days])
    )
    for now, expected_count in [("2025-05-30 23:00", 0), ("2025-05-31 08:00", 2)]:
        load_folder(
            spark, str(raw), ledger.folder, settings, datetime.fromisoformat(now)
        )
        assert (
            ledger.read().where("owner_id = 1 AND recurring").count() == expected_count
        )


def test_non_utf8_paths_are_reported_without_failing_load(raw, ledger, settings):
    # Synthetic Latin-1 paths, like those produced by extracting old archives.
    for path in (
        b"7/summit_card/relev\xe9.csv",
        b"7/cr\xe9dit/a.csv",
        b"\xe9/summit_card/a.csv",
    ):
        bank.write_export_file(raw, os.fsdecode(path), bank.CARD)
    result = load(raw, ledger, settings)
    assert (result.new_rows, result.rejected_by_reason) == (5, {"unreadable": 1})
    assert collect_as_map(
        result.outcomes.where("status != 'loaded'"), "file_path", "status"
    ) == {
        r"summit_card/relev\xe9.csv": "rejected",
        r"cr\xe9dit": "ignored",
        r"\xe9": "ignored",
    }


def test_load_reports_an_outcome_for_every_file(raw, ledger, settings, caplog):
    header, data_line, _ = bank.CARD.splitlines()
    files = {
        "7/summit_card/_aug.csv": f"{header}\n1/8/2025,A,-1",
        "7/summit_card/export 12:30 [1] {a,b}#.csv": f"{header}\n1/8/2025,B,-1\n1/8/2025,B,-1",
        "7/summit_card/empty.csv": "",
        "7/summit_card/.hidden.csv": data_line,
        "summit_card/no owner.csv": bank.CARD,
        "8": bank.CARD,
    }
    for path, content in files.items():
        bank.write_export_file(raw, path, content)
    outcomes_df = load(raw, ledger, settings).outcomes
    summary_col = concat_ws(" ", "owner_id", "status", "reason", "duplicate_rows")
    assert collect_as_map(
        outcomes_df.withColumn("status", summary_col), "file_path", "status"
    ) == {
        "harbour_bank/août 100%.csv": "7 loaded 0",
        "summit_card/a.csv": "7 loaded 0",
        "summit_card/_aug.csv": "7 loaded 0",
        "summit_card/export 12:30 [1] {a,b}#.csv": "7 loaded 2",
        "summit_card/empty.csv": "7 rejected unreadable 0",
        "summit_card/.hidden.csv": "7 ignored 0",
        "summit_card/no owner.csv": "ignored 0",
        "8": "ignored 0",
    }
    assert "duplicate in their own file, listed in the manifest: 2" in caplog.text
    assert "outside every owner's folder, listed in the manifest: 2" in caplog.text


def test_file_that_cannot_be_opened_is_rejected(raw, ledger, settings):
    folder = RawFolder(str(raw))
    pending_files = list_pending_files(folder, ledger)
    (raw / "7/summit_card/a.csv").unlink()
    outcomes_df = load_pending_files(pending_files, folder, ledger, settings, bank.NOW)
    assert collect_as_map(outcomes_df, "status", "reason") == {
        "loaded": None,
        "rejected": "unreadable",
    }


def test_loads_single_owner_folder_with_explicit_owner_id(spark, raw, ledger, settings):
    load_folder(spark, str(raw / "7"), ledger.folder, settings, bank.NOW, owner_id=3)
    assert [row.owner_id for row in ledger.read().collect()] == [3] * 5


def test_incremental_load_reads_only_new_files_and_compacts(
    raw, ledger, settings, monkeypatch
):
    def spy_read(folder, listing_df, original=RawFolder.read):
        opened_paths.extend(row.file_path for row in listing_df.collect())
        return original(folder, listing_df)

    opened_paths = []
    load(raw, ledger, settings)
    monkeypatch.setattr(RawFolder, "read", spy_read)
    monkeypatch.setattr(flags, "FOLDERS_PER_PARTITION", 2)
    bank.write_export_file(
        raw, "7/summit_card/b.csv", f"{bank.CARD}2/8/2025,ADVANCE,-3000"
    )
    assert load(raw, ledger, settings).transfers == 4
    assert opened_paths == ["summit_card/b.csv"]
    assert "Join" not in get_physical_plan(ledger.read())
    assert {folder[-7:] for folder in ledger.superseded_folders()} == {"2025-08"}


def test_flag_updates_prune_columns_and_partitions(spark, raw, ledger, settings):
    load(raw, ledger, settings)
    added_df = make_df(
        spark, [make_txn("late", "2025-07-16", "12", "Card", owner_id=7)]
    )
    updates_df = flags.compute_flag_updates(
        ledger.read(), added_df, PairingRule(), bank.NOW, settled=True
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(updates_df)
    assert not re.search("description_raw|balance|category", plan)
    pairing_scans = re.findall(r"FileScan .*transactions.*account:string.*", plan)
    assert pairing_scans and all("= 2025-07)" in scan for scan in pairing_scans)
    assert [row.flag for row in updates_df.collect()] == ["internal_transfer"] * 2


def make_staged_df(spark, *days: str):
    rows = [
        make_txn("", day, "-5", row_id=row_id, description_raw="TO MY JAR")
        | {"arrived_at": datetime.fromisoformat(day)}
        for row_id, day in enumerate(days)
    ]
    return make_df(spark, rows, STAGED_ROWS)


def test_late_arriving_rows_are_loaded_by_next_weekly_run(spark, ledger):
    monday = "2025-09-08"
    friday = "2025-09-12"
    next_week = "2025-09-16"
    weekly.catch_up(make_staged_df(spark, monday), ledger, RuleSet(spark), datetime.max)
    all_staged_df = make_staged_df(spark, monday, friday, next_week)
    run_log_df = weekly.catch_up(all_staged_df, ledger, RuleSet(spark), datetime.max)
    assert ledger.read().count() == 3
    expected_runs = {datetime(2025, 9, 14, 8): 1, datetime(2025, 9, 21, 8): 2}
    assert collect_as_map(run_log_df, "run_at", "new_rows") == expected_runs


@pytest.mark.parametrize("job", [append_staged, weekly.catch_up])
def test_jobs_apply_custom_transfer_keywords(spark, ledger, job):
    keywords = TransferKeywords(whole_words=["my jar"])
    now = datetime(2025, 10, 1)
    job(
        make_staged_df(spark, "2025-09-08"),
        ledger,
        RuleSet(spark),
        now,
        wording=keywords,
    )
    assert ledger.read().first().internal_transfer


def test_later_settings_files_override_earlier_ones(spark, tmp_path):
    overrides = tmp_path / "overrides.yaml"
    overrides.write_text(
        "pairing: {tolerance: 0.29}\ntransfer_wording: {whole_words: [to saver]}"
    )
    settings = Settings.from_yaml(spark, bank.SETTINGS_FILE, str(overrides))
    assert (settings.pairing.tolerance_cents, settings.wording.whole_words) == (
        29,
        ["to saver"],
    )
    assert (settings.profiles.count(), len(settings.rules.usable)) == (2, 5)


def test_malformed_rules_are_reported_and_skipped(spark, odd, caplog):
    rules = RuleSet.from_table(InputTables(spark, odd.folder).rules())
    assert list(rules.malformed) == [6]
    assert "Skipping rule 6" in caplog.text


def test_append_staged_is_idempotent(spark, odd):
    ledger = create_working_ledger(spark, odd.folder)
    staged_df = InputTables(spark, odd.folder).staged_rows()
    added_rows = collect_rows(
        append_staged(staged_df, ledger, RuleSet(spark), bank.NOW)
    )
    assert append_staged(staged_df, ledger, RuleSet(spark), bank.NOW).isEmpty()
    assert_same_rows(
        ledger.read().select(*LEDGER), odd.rows("ledger_txns") + added_rows
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (lambda ledger, _: maintenance.pair_transfers(ledger), ["internal_transfer"]),
        (
            lambda ledger, _: maintenance.backfill_flags(ledger),
            ["internal_transfer", "is_refund"],
        ),
        (maintenance.recategorise, ["category", "subcategory", "fixed"]),
    ],
    ids=["pair", "backfill", "recategorise"],
)
def test_maintenance_job_updates_only_target_columns_and_is_idempotent(
    spark, odd, job, columns
):
    ledger = create_working_ledger(spark, odd.folder)
    rules = RuleSet.from_table(InputTables(spark, odd.folder).rules())
    updated_rows = collect_rows(job(ledger, rules))
    updates_by_key = {
        key(row): {name: row[name] for name in columns} for row in updated_rows
    }
    assert updates_by_key
    assert job(ledger, rules).isEmpty()
    expected = [
        row | updates_by_key.get(key(row), {}) for row in odd.rows("ledger_txns")
    ]
    assert_same_rows(ledger.read().select(*LEDGER), expected)


def test_mark_recurring_updates_only_the_recurring_flag(spark, odd):
    ledger = create_working_ledger(spark, odd.folder)
    maintenance.mark_recurring(ledger, LEDGER_TIME)
    recurring_by_key = {
        key(row): row["recurring"] for row in odd.sql(load_sql("recurring_flag"))
    }
    expected = [
        row | {"recurring": recurring_by_key[key(row)]}
        for row in odd.rows("ledger_txns")
    ]
    assert_same_rows(ledger.read().select(*LEDGER), expected)


def test_migration_reconciles_row_counts_and_is_idempotent(spark, odd, ledger):
    legacy_df = InputTables(spark, odd.folder).as_stored("legacy_txns")
    result = maintenance.migrate(legacy_df, ledger)
    assert result.left_out.count() == legacy_df.count() - result.added.count() > 0
    assert maintenance.migrate(legacy_df, ledger).added.isEmpty()
    assert ledger.read().count() == result.added.count()


def test_weekly_catch_up_resumes_from_first_incomplete_run(spark, odd, monkeypatch):
    staged_df = InputTables(spark, odd.folder).staged_rows()
    rules = RuleSet(spark)
    baseline = create_working_ledger(spark, odd.folder)
    resumed = create_working_ledger(spark, odd.folder)
    expected_log = collect_rows(
        weekly.catch_up(staged_df, baseline, rules, datetime.max)
    )

    second_run_at = datetime(2025, 9, 21, 8)
    run_log_df = weekly.catch_up(
        staged_df, resumed, rules, until=second_run_at, runs_per_write=1
    )
    assert run_log_df.agg(F.max("run_at")).first()[0] == second_run_at
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Ledger, "upsert", stop)
        weekly.catch_up(staged_df, resumed, rules, datetime.max)
    assert_same_rows(
        weekly.catch_up(staged_df, resumed, rules, datetime.max), expected_log
    )
    assert_same_rows(
        weekly.catch_up(staged_df, resumed, rules, datetime.max), expected_log
    )
    assert_same_rows(resumed.read(), collect_rows(baseline.read()))
