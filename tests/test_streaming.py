"""Streaming job tests on synthetic data, with a restart after every batch and batch replay."""

import re
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyweir.functions.text import TransferKeywords
from tallyweir.operators.rules import RuleSet
from tallyweir.schema import CATEGORY_BUDGETS, LEDGER, STAGED_ROWS
from tallyweir.settings import Settings
from tallyweir.sources.export_folder import RawFolder
from tallyweir.sources.keyed_table import KeyedTable
from tallyweir.sources.manifest import Manifest
from tallyweir.streaming import ledger_feed, statement_feed
from tallyweir.streaming.base import read_parquet_stream
from tallyweir.streaming.exports import ExportWatcher
from tests.support import bank, by_hand
from tests.support.data import (
    to_arrow_table,
    collect_as_map,
    make_df,
    get_physical_plan,
    session_settings,
    make_txn,
)

LATER = datetime(2025, 12, 7, 8)


def uncommit_last_batch(job) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(job.folder, "progress", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f"*{last_batch_id}.crc"),
    ]:
        file.unlink()


def run(job, schema, *batches):
    input_dir = Path(job.folder, "feed")
    input_dir.mkdir()
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            to_arrow_table(rows, schema), input_dir / f"{batch_index}.parquet"
        )
        job.catch_up(read_parquet_stream(job.spark, str(input_dir), schema))
        if batch_index == 1:
            uncommit_last_batch(job)
            job.catch_up(read_parquet_stream(job.spark, str(input_dir), schema))
    return job.result()


def make_staged_row(
    row_id: int, posted_at: str, amount: str, description: str = "OAK BAKERY"
) -> dict:
    return make_txn("", posted_at, amount, row_id=row_id, description_raw=description)


def test_deduplication_emits_new_rows_once_including_late_data(spark, tmp_path):
    existing_row = make_staged_row(1, "2025-08-01", "-1")
    ledger_df = make_df(
        spark, [existing_row | {"txn_id": by_hand.compute_fingerprint(existing_row)}]
    )
    result_df = run(
        statement_feed.DeduplicationJob(spark, str(tmp_path), ledger_df),
        STAGED_ROWS,
        [
            existing_row,
            make_staged_row(2, "2025-11-01", "-2"),
            make_staged_row(3, "2025-11-01", "-2"),
        ],
        [
            make_staged_row(4, "2020-01-01", "-3"),
            make_staged_row(5, "2025-11-01", "-4") | {"amount": None},
        ],
        [
            make_staged_row(6, "2020-01-01", "-3"),
            make_staged_row(7, "2025-11-01", "-2"),
        ],
    )
    assert sorted(row.amount for row in result_df.collect()) == [-3, -2]


def test_late_rows_update_earlier_category_totals(spark, tmp_path):
    rules = RuleSet(spark, [{"rule_no": 1, "pattern": "bakery", "category": "Food"}])
    transfer_keywords = TransferKeywords(whole_words=["visa", "jar"])
    result_df = run(
        statement_feed.CategoryTotalsJob(
            spark, str(tmp_path), rules, transfer_keywords
        ),
        STAGED_ROWS,
        [
            make_staged_row(1, "2025-01-05", "-1"),
            make_staged_row(2, "2025-11-01", "-2", "KIOSK"),
        ],
        [
            make_staged_row(3, "2025-01-05", "-1"),
            make_staged_row(4, "2025-01-06", "-4"),
        ],
        [
            make_staged_row(5, "2025-01-06", "9", "VISA"),
            make_staged_row(6, "2025-01-07", "-3", "JAR"),
        ],
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "2025-01", "Food", -5, 2),
        (1, "2025-11", "Uncategorised", -2, 1),
    ]


def test_summary_is_idempotent_on_batch_replay(spark, tmp_path):
    result_df = run(
        ledger_feed.DashboardSummaryJob(spark, str(tmp_path)),
        LEDGER,
        [make_txn("a", "2025-01-05", "10"), make_txn("b", "2025-08-05", "-1")],
        [make_txn("c", "2025-01-06", "-4")],
        [make_txn("d", "2025-01-07", "-1")],
    )
    assert collect_as_map(result_df, "month", "net") == {"2025-01": 5, "2025-08": -1}


def test_transfer_legs_are_paired_across_months_and_batches(spark, tmp_path):
    result_df = run(
        ledger_feed.TransferPairsJob(spark, str(tmp_path)),
        LEDGER,
        [
            make_txn("b", "2025-01-31", "-50"),
            make_txn("c", "2025-01-30", "50.01", "Saver"),
        ],
        [make_txn("a", "2025-02-03", "50", "Card", imported_at=LATER)],
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "a", "b", 50, -50, LATER),
        (1, "b", "c", -50, by_hand.CENT + 50, bank.NOW),
    ]


def test_merchant_is_marked_recurring_after_second_distinct_month(spark, tmp_path):
    result_df = run(
        ledger_feed.RecurringMerchantsJob(spark, str(tmp_path), bank.NOW),
        LEDGER,
        [
            make_txn(merchant, "2025-08-01", "-5", merchant=merchant)
            for merchant in ("GYM", "VET")
        ],
        [
            make_txn("c", "2025-06-07 08:00", "-5", merchant="GYM", imported_at=LATER),
            make_txn("d", "2025-06-07 07:59", "-5", merchant="VET", imported_at=LATER),
        ],
    )
    assert [tuple(row) for row in result_df.collect()] == [(1, "GYM", 2, 2, LATER)]


def test_budget_alert_fires_once_on_first_expense_over_budget(spark, tmp_path):
    def make_dining_txns(*txn_ids):
        return [
            make_txn(txn_id, "2025-08-01", "-5", category="Dining")
            for txn_id in txn_ids
        ]

    budget = {"owner_id": 1, "category": "Dining", "monthly_amount": 10}
    job = ledger_feed.BudgetAlertsJob(
        spark, str(tmp_path), make_df(spark, [budget], CATEGORY_BUDGETS)
    )
    result_df = run(
        job,
        LEDGER,
        make_dining_txns("a"),
        make_dining_txns("d", "c", "b"),
        make_dining_txns("e"),
    )
    assert collect_as_map(result_df, "txn_id", "spent_then") == {"c": 15}


STATEFUL_JOBS = {
    "new rows": lambda spark, folder: statement_feed.DeduplicationJob(
        spark, folder, make_df(spark, [])
    ),
    "totals": lambda spark, folder: statement_feed.CategoryTotalsJob(
        spark, folder, RuleSet(spark)
    ),
    "pairs": ledger_feed.TransferPairsJob,
    "recurring": lambda spark, folder: ledger_feed.RecurringMerchantsJob(
        spark, folder, bank.NOW
    ),
    "alerts": lambda spark, folder: ledger_feed.BudgetAlertsJob(
        spark, folder, make_df(spark, [], CATEGORY_BUDGETS)
    ),
}


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_state_reads_use_partition_pruning(spark, tmp_path, monkeypatch, name):
    def process_batch(batch_label, *rows):
        job.store(
            job.transform(make_df(spark, rows, {**LEDGER, "row_id": "bigint"})),
            batch_label,
        )

    def spy_read(table, *partitions, original_read=KeyedTable.read):
        state_dfs.append(original_read(table, *partitions))
        return state_dfs[-1]

    job = STATEFUL_JOBS[name](spark, str(tmp_path))
    state_dfs = []
    dining_fields = {"merchant": "CAFE", "category": "Dining"}
    other_owner_txn = make_txn("a", "2025-06-15", "-5", owner_id=2, **dining_fields)
    process_batch(
        "first", other_owner_txn, make_txn("b", "2025-08-15", "-5", **dining_fields)
    )
    monkeypatch.setattr(KeyedTable, "read", spy_read)
    process_batch("second", make_txn("c", "2025-08-16", "-5", **dining_fields))
    assert state_dfs
    for state_df in state_dfs:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            assert re.search(
                r"PartitionFilters: \[[^]]*(month|bucket)#", get_physical_plan(state_df)
            )
        assert {row.owner_id for row in state_df.collect()} == {1}


@pytest.fixture
def watcher(spark, tmp_path):
    raw_folder = RawFolder(f"{tmp_path}/raw")
    settings = Settings.from_yaml(spark, bank.SETTINGS_FILE)
    return ExportWatcher(
        spark, raw_folder, f"{tmp_path}/ledger", settings, lambda: bank.NOW
    )


def test_watcher_loads_exports_once_and_records_rejected_files(watcher, tmp_path):
    raw_dir = tmp_path / "raw"
    bank.write_export_file(raw_dir, "7/harbour_bank/a.csv", bank.EVERYDAY_ACCOUNT_CSV)
    watcher.watch().awaitTermination()
    bank.write_export_file(raw_dir, "7/summit_card/a.csv", bank.CARD)
    bank.write_export_file(raw_dir, "7/summit_card/b.csv", bank.CSV_WITHOUT_DATE_COLUMN)
    watcher.watch().awaitTermination()
    uncommit_last_batch(watcher)
    watcher.watch().awaitTermination()

    count_exprs = ("count(*)", "count_if(internal_transfer)", "count_if(recurring)")
    assert tuple(watcher.result().selectExpr(*count_exprs).first()) == (5, 2, 2)
    pending_retry_df = Manifest(watcher.ledger).awaiting_retry()
    assert collect_as_map(pending_retry_df, "file_path", "reason") == {
        "summit_card/b.csv": "no_date"
    }


def make_card_export(merchant: str) -> str:
    return f"Transaction Date,Merchant,Amount\n1/8/2025,{merchant},-1\n"


def test_overwritten_corrected_and_initially_empty_files_each_load_once(
    watcher, tmp_path
):
    initial_files = {
        "replaced": make_card_export("original"),
        "mended": bank.CSV_WITHOUT_DATE_COLUMN,
        "completed": "",
    }
    for files in (
        initial_files,
        {name: make_card_export(name) for name in initial_files},
        {},
    ):
        for name, content in files.items():
            bank.write_export_file(
                tmp_path / "raw", f"7/summit_card/{name}.csv", content
            )
        watcher.watch().awaitTermination()
    merchants = sorted(row.merchant for row in watcher.result().collect())
    assert merchants == ["completed", "mended", "original", "replaced"]
    manifest = Manifest(watcher.ledger)
    assert (manifest.read().count(), manifest.awaiting_retry().count()) == (6, 0)


def test_running_watcher_does_not_retry_rejected_files_without_new_input(
    watcher, tmp_path
):
    bank.write_export_file(
        tmp_path / "raw", "7/summit_card/a.csv", bank.CSV_WITHOUT_DATE_COLUMN
    )
    query = watcher.watch(every="1 second")
    try:
        while query.isActive and len(query.recentProgress) < 3:
            time.sleep(0.2)
        assert query.exception() is None
    finally:
        query.stop()
    assert Manifest(watcher.ledger).read().count() == 1
