"""Tests for the shuffle and broadcast behaviour of ledger jobs on large tables."""

import re
import shutil
from contextlib import redirect_stdout
from io import StringIO
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, month

from tallyweir.jobs import load, maintenance, reporting
from tallyweir.operators.rules import RuleSet
from tallyweir.operators.transfers import pairing
from tallyweir.operators.transfers.partners import PairingRule, filter_pairable_rows
from tallyweir.plans.defaults import create_working_ledger
from tallyweir.scaling import places
from tallyweir.settings import Settings
from tallyweir.sources.ledger import Ledger
from tests.support import bank, by_hand
from tests.support.data import collect_as_map, make_df, session_settings, make_txn


class ExchangeColumnRecorder:
    """Records the input columns of each shuffle and broadcast exchange in the given query plans."""

    def __init__(self):
        self.shuffles, self.broadcasts = [], []

    def note(self, df):
        with redirect_stdout(StringIO()) as plan:
            df.explain("formatted")
        for broadcast, columns in re.findall(
            r"\) (Broadcast)?Exchange\nInput(.*)", plan.getvalue()
        ):
            (self.broadcasts if broadcast else self.shuffles).append(
                set(re.findall(r"(\w+)#", columns))
            )
        return self

    def shuffles_of(self, *column_names):
        return [
            columns for columns in self.shuffles if columns.issuperset(column_names)
        ]

    def forget(self):
        self.shuffles.clear()
        self.broadcasts.clear()


@pytest.fixture
def moved(spark, monkeypatch):
    """Record the exchanges in every write's plan, with automatic broadcast joins disabled."""

    def recording_init(writer, df, original=DataFrameWriter.__init__):
        recorder.note(df)
        original(writer, df)

    recorder = ExchangeColumnRecorder()
    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield recorder


@pytest.fixture
def ledger(spark, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    transfer_legs = [
        make_txn("out", "2025-07-31", "-5"),
        make_txn("in", "2025-08-01", "5", "Card"),
    ]
    ledger.append(
        make_df(spark, [*transfer_legs, make_txn("alone", "2025-08-02", "-70")])
    )
    return ledger


@pytest.fixture
def load_file(spark, ledger, tmp_path):
    def write_and_load(path, content):
        bank.write_export_file(tmp_path / "raw", path, content)
        settings = Settings.from_yaml(spark, bank.SETTINGS_FILE)
        return load.load_folder(
            spark, f"{tmp_path}/raw", ledger.folder, settings, bank.NOW
        )

    return write_and_load


def test_reading_flags_after_load_does_not_shuffle_transactions(
    ledger, load_file, moved
):
    assert load_file("7/summit_card/a.csv", bank.CARD).new_rows == 2
    ledger_df = ledger.read()
    assert not ExchangeColumnRecorder().note(ledger_df).shuffles_of("txn_id")
    flags = collect_as_map(
        ledger_df.where("owner_id = 1"), "txn_id", "internal_transfer"
    )
    assert flags == {"out": True, "in": True, "alone": None}


def test_new_rows_flagged_across_months_are_not_duplicated(ledger, load_file):
    load_file("7/summit_card/a.csv", f"{bank.CARD}9/7/2025,OAK BAKERY **4821,-3")
    assert [
        row.recurring for row in ledger.read().where("owner_id = 7").collect()
    ].count(True) == 2
    assert ledger.read().count() == 6


def test_mixed_positional_and_keyed_upserts_persist_in_ledger_copy(
    spark, ledger, tmp_path
):
    by_position = ledger.read_placed
    by_key = ledger.read
    for step, read in enumerate(
        [by_position, by_position, by_key, by_position, by_position]
    ):
        ledger.upsert(
            read().where("txn_id = 'in'").withColumn("category", lit(str(step)))
        )
        ledger_copy = Ledger(
            spark, shutil.copytree(ledger.folder, f"{tmp_path}/copy {step}")
        )
        expected = {"out": None, "in": str(step), "alone": None}
        assert collect_as_map(ledger_copy.read(), "txn_id", "category") == expected
        if step == 3:
            ledger.compact()


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_row_set_filters_rows_across_blocks_and_files(
    spark, tmp_path, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(places, "_BROADCAST_BLOCKS", broadcast_blocks)
    writer = spark.range(20_000, numPartitions=2).write.option(
        "parquet.block.size", 8_000
    )
    writer.parquet(f"{tmp_path}/numbers")
    numbers_df = places.with_row_positions(spark.read.parquet(f"{tmp_path}/numbers"))
    row_set = places.RowSet.stored(numbers_df.where("id % 7 = 0 AND id >= 3500"))
    assert sorted(row.id for row in row_set.keep(numbers_df).collect()) == list(
        range(3500, 20_000, 7)
    )
    assert row_set.omit(numbers_df).count() == 20_000 - len(range(3500, 20_000, 7))


def test_pairing_and_report_refresh_avoid_unnecessary_shuffles(ledger, moved, tmp_path):
    assert {row.txn_id for row in maintenance.pair_transfers(ledger).collect()} == {
        "out",
        "in",
    }
    assert not moved.shuffles_of("txn_id", "cents")
    moved.forget()
    reports_df = reporting.refresh_stale_reports(ledger.read(), f"{tmp_path}/reports")
    assert collect_as_map(reports_df, "month", "net") == {"2025-07": 0, "2025-08": -70}
    assert not moved.shuffles_of("txn_id") + moved.shuffles_of("report")
    assert not moved.shuffles_of("position", "total")


@pytest.mark.parametrize(("window", "slack"), [(0, 0), (3, 1), (1, 4)])
def test_pruning_unpairable_outflows_preserves_all_pairs(spark, window, slack):
    rng = Random(7)
    rule = PairingRule(window, slack * by_hand.CENT)
    rows = [
        make_txn(
            str(index),
            rng.choice(
                ["1969-12-28", "1969-12-31", "1970-01-01", "1970-01-13", "1970-01-14"]
            ),
            f"{rng.randint(-120, 30) / 100:.2f}",
            rng.choice("AB"),
            internal_transfer=None,
        )
        for index in range(400)
    ]
    pairable_df = filter_pairable_rows(make_df(spark, rows), rule)
    assert pairable_df.count() < len(rows)
    flagged_df = pairing.flag_pairs(pairable_df, rule).where("newly_flagged")
    assert (
        flagged_df.count()
        == len(by_hand.find_newly_paired_keys(rows, window, slack))
        > 0
    )


def test_incremental_load_compares_ids_only_with_candidate_duplicates(
    load_file, monkeypatch
):
    def spy_new_transactions(df, existing_df, order, original=load.new_transactions):
        candidate_counts.append(existing_df.count())
        return original(df, existing_df, order)

    candidate_counts = []
    header, duplicate_line, _ = bank.CARD.splitlines()
    load_file("1/summit_card/a.csv", bank.CARD)
    monkeypatch.setattr(load, "new_transactions", spy_new_transactions)
    assert (
        load_file(
            "1/summit_card/b.csv", f"{header}\n{duplicate_line}\n9/8/2025,A,-1"
        ).new_rows
        == 1
    )
    assert candidate_counts == [1]


def test_categorising_with_empty_rule_set_does_not_shuffle(spark, moved):
    df = make_df(
        spark, [make_txn("a", "2025-08-01", "-5", merchant="GYM", category="Sport")]
    )
    categorised_df = RuleSet(spark).categorise(df)
    assert not moved.note(categorised_df).shuffles
    assert collect_as_map(categorised_df, "merchant", "category") == {"GYM": None}


def test_ledger_copy_and_load_write_without_repartitioning(
    spark, odd, load_file, moved
):
    assert create_working_ledger(spark, odd.folder).read().count() == len(
        odd.rows("ledger_txns")
    )
    assert not moved.shuffles
    assert load_file("7/summit_card/a.csv", bank.CARD).new_rows == 2
    assert not moved.shuffles_of("txn_id", "kind")


def test_stepwise_pairing_does_not_broadcast(spark, ledger, moved):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        paired_df = pairing.flag_pairs_in_steps(
            ledger.read().withColumn("step", month("posted_at"))
        )
        moved.note(paired_df)
    assert moved.shuffles and not moved.broadcasts
    assert collect_as_map(paired_df, "txn_id", "flagged_in") == {
        "out": 8,
        "in": 8,
        "alone": None,
    }


def test_parameter_sweep_evaluates_only_rows_within_pairing_range(spark, monkeypatch):
    def spy_days_to_partners(
        buckets_df, tolerances, window, original=pairing.days_to_partners
    ):
        evaluated_cents.extend(row.cents for row in buckets_df.collect())
        return original(buckets_df, tolerances, window)

    evaluated_cents = []
    monkeypatch.setattr(pairing, "days_to_partners", spy_days_to_partners)
    at_boundary = [
        make_txn("a", "2025-08-01", "-10.49"),
        make_txn("b", "2025-08-15", "9.99", "Card"),
    ]
    out_of_range = [
        make_txn("c", "2025-08-01", "-70"),
        make_txn("d", "2025-11-01", "10.49", "Card"),
    ]
    sweep_df = pairing.sweep_pairing_parameters(
        make_df(spark, at_boundary + out_of_range)
    )
    assert collect_as_map(
        sweep_df.where("flagged_rows > 0"), "window_days", "flagged_rows"
    ) == {14: 2}
    assert sorted(evaluated_cents) == [-1049, 999]


def test_deduplication_avoids_extra_shuffles_of_text_columns(load_file, moved):
    csv_with_duplicate = bank.CARD + bank.CARD.splitlines()[1]
    outcome = load_file("7/summit_card/a.csv", csv_with_duplicate).outcomes.first()
    assert (outcome.valid_rows, outcome.new_rows) == (3, 2)
    assert len(moved.shuffles_of("txn_id", "description_raw")) <= 1
    assert not moved.shuffles_of("txn_id", "category")
