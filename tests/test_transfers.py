"""Transfer pairing tests: boundary conditions, non-default settings and skewed data with many ties."""

from datetime import datetime, timedelta
from decimal import Decimal
from operator import itemgetter
from random import Random

import pyarrow as pa
import pytest

from tallyweir.operators.transfers import matching, review
from tallyweir.operators.transfers.block_matcher import match_block
from tallyweir.operators.transfers.matching import match_one_to_one
from tallyweir.operators.transfers.pairing import flag_pairs, sweep_pairing_parameters
from tallyweir.operators.transfers.partners import PairingRule
from tallyweir.sources.tables import InputTables
from tests.support import by_hand, tangled
from tests.support.data import (
    assert_same_rows,
    collect_as_map,
    make_df,
    collect_rows,
    make_txn,
)

NOW = datetime(2025, 9, 7, 8)

# Each case pairs an outflow of 100 on 1 August with one inflow:
# (outflow time, inflow date and time, inflow amount, inflow account) -> (is flagged, is a candidate).
BOUNDARY_CASES = {
    ("10:00", "08-04 10:00", "100", "Card"): (True, True),
    ("00:01", "08-04 23:59", "100", "Card"): (True, False),
    ("23:59", "08-05 00:01", "100", "Card"): (False, False),
    ("10:00", "07-29 10:00", "100", "Card"): (True, True),
    ("10:00", "08-01 10:00", "100.01", "Card"): (True, False),
    ("10:00", "08-01 10:00", "100.02", "Card"): (False, False),
    ("10:00", "08-01 10:00", "100", "Everyday"): (False, False),
}


def make_tied_legs_df(spark, num_rows: int):
    """Build rows alternating between 100 and -100 for one owner and timestamp, each in its own account."""
    return spark.range(num_rows).selectExpr(
        "1L AS owner_id",
        "format_string('%06d', id) AS txn_id",
        "timestamp_ntz'2025-08-01' AS posted_at",
        "cast(if(id % 2 = 0, 100, -100) AS decimal(18,2)) AS amount",
        "string(id) AS account",
        "false AS internal_transfer",
        *(
            f"'' AS {col_name}"
            for col_name in ("merchant", "source", "description_raw")
        ),
    )


def test_flagging_and_candidate_boundary_conditions(spark):
    rows = []
    for owner_id, (out_time, in_time, amount, account) in enumerate(BOUNDARY_CASES):
        rows.append(
            make_txn("out", f"2025-08-01 {out_time}", "-100", owner_id=owner_id)
        )
        rows.append(
            make_txn("in", f"2025-{in_time}", amount, account, owner_id=owner_id)
        )
    ledger_df = make_df(spark, rows)
    flagged_owners = {
        row.owner_id for row in flag_pairs(ledger_df).where("newly_flagged").collect()
    }
    candidate_owners = {
        row.owner_id for row in review.find_candidate_pairs(ledger_df).collect()
    }
    actual = {
        case: (owner_id in flagged_owners, owner_id in candidate_owners)
        for owner_id, case in enumerate(BOUNDARY_CASES)
    }
    assert actual == BOUNDARY_CASES


@pytest.mark.parametrize(("days", "tolerance"), [(0, "0"), (1, "0.029"), (10, "0.50")])
def test_custom_window_and_tolerance_match_reference(spark, odd, days, tolerance):
    rule = PairingRule(days, Decimal(tolerance))
    ledger_df = InputTables(spark, odd.folder).ledger()
    reference_args = odd.rows("ledger_txns"), days, rule.tolerance_cents
    flagged_rows = collect_rows(flag_pairs(ledger_df, rule).where("newly_flagged"))
    assert set(map(by_hand.key, flagged_rows)) == by_hand.find_newly_paired_keys(
        *reference_args
    )
    assert_same_rows(
        match_one_to_one(ledger_df, rule), by_hand.one_to_one(*reference_args)
    )


def test_pairing_rule_rejects_negative_window():
    with pytest.raises(ValueError, match="negative"):
        PairingRule(window_days=-1)


def test_handles_billion_candidate_pairs_without_materialising_them(spark):
    ledger_df = make_tied_legs_df(spark, 64_000)
    assert flag_pairs(ledger_df).where("newly_flagged").count() == 64_000
    closest_pairs = (
        review.find_closest_pairs(ledger_df, limit=3).orderBy("position").collect()
    )
    assert [(int(row.txn_id), int(row.other_txn_id)) for row in closest_pairs] == [
        (0, 1),
        (0, 3),
        (0, 5),
    ]
    clusters_df = review.find_transfer_clusters(ledger_df).select(
        "cluster_id", "cluster_size", "cluster_net"
    )
    assert [tuple(row) for row in clusters_df.distinct().collect()] == [
        ("000000", 64_000, 0)
    ]
    consecutive_pairs_df = match_one_to_one(ledger_df).where(
        "int(out_txn_id) = int(in_txn_id) + 1"
    )
    assert consecutive_pairs_df.count() == 32_000


def test_candidate_pairs_are_complete_and_unique_for_skewed_keys(spark):
    rows = [make_txn(f"in {i}", "2025-08-01", "5", "Card") for i in range(150)]
    rows += [make_txn(f"out {i}", "2025-08-02", "-5") for i in range(200)]
    pairs = (
        review.find_candidate_pairs(make_df(spark, rows))
        .select("in_txn_id", "out_txn_id")
        .collect()
    )
    assert len(pairs) == len(set(pairs)) == 150 * 200


def test_audit_requires_transfer_flag_but_not_refund_flag(spark):
    ledger_df = make_df(
        spark,
        [make_txn("a", "2025-09-01", "5", internal_transfer=True, is_refund=True)],
    )
    with pytest.raises(ValueError, match="internal_transfer"):
        review.audit(ledger_df.drop("internal_transfer"), NOW)
    sections = (
        review.audit(ledger_df.drop("is_refund"), NOW).select("section").collect()
    )
    assert sections == [("transfer",)]


@pytest.mark.parametrize("seed", range(10))
def test_single_block_matching_equals_greedy_reference(seed):
    rows = [row | {"owner_id": 1} for row in tangled.ledger_rows(Random(seed), 500)]
    legs = [
        {col_name: row[col_name] for col_name in ("owner_id", "txn_id", "account")}
        | {
            "cents": int(row["amount"] * 100),
            "day": row["posted_at"].toordinal(),
            "micros": (row["posted_at"] - NOW) // timedelta(microseconds=1),
            "outside": None,
        }
        for row in rows
    ]
    get_pair_ids = itemgetter("out_txn_id", "in_txn_id")
    rule_args = (seed % 5, seed % 3)
    proposed_pairs = match_block(pa.Table.from_pylist(legs), *rule_args).to_pylist()
    assert sorted(map(get_pair_ids, proposed_pairs)) == sorted(
        map(get_pair_ids, by_hand.one_to_one(rows, *rule_args))
    )


@pytest.mark.parametrize("height", [100, 800])
def test_two_account_ties_of_any_size_skip_block_matching(
    spark, tiny_tasks, monkeypatch, height
):
    monkeypatch.delattr(matching, "_cut_into_blocks")
    rows = [make_txn(f"out {i:03d}", "2025-08-02", "-5") for i in range(height + 30)]
    rows += [
        make_txn(f"in {i:03d}", f"2025-08-0{1 + i % 2 * 2}", "5", "Card")
        for i in range(height)
    ]
    pairs = collect_as_map(
        match_one_to_one(make_df(spark, rows)), "out_txn_id", "in_txn_id"
    )
    assert pairs == {f"out {i:03d}": f"in {i:03d}" for i in range(height)}


def test_bidirectional_two_account_ties_skip_block_matching(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.delattr(matching, "_cut_into_blocks")
    rng = Random(4)
    rows = [
        make_txn(f"{i:03d}", "2025-08-02", rng.choice(["-5", "5"]), rng.choice("AAB"))
        for i in range(500)
    ]
    assert_same_rows(match_one_to_one(make_df(spark, rows)), by_hand.one_to_one(rows))


def test_parameter_sweep_matches_reference_for_high_volume_owner(spark):
    rng = Random(3)
    windows = (0, 1, 4)
    tolerances_cents = (0, 3, 20)
    rows = [
        make_txn(
            str(i),
            f"2025-08-{rng.randint(10, 25)}",
            f"{rng.randint(-150, 150) / 100:.2f}",
            rng.choices("ABC", [30, 2, 1])[0],
            internal_transfer=None,
        )
        for i in range(900)
    ]
    sweep_df = sweep_pairing_parameters(
        make_df(spark, rows),
        windows,
        [cents * by_hand.CENT for cents in tolerances_cents],
    )
    actual = {
        (r.window_days, r.amount_tolerance * 100): r.flagged_rows
        for r in sweep_df.collect()
    }
    assert actual == {
        (w, t): len(by_hand.find_newly_paired_keys(rows, w, t))
        for w in windows
        for t in tolerances_cents
    }


def tangle() -> list[dict]:
    return tangled.ledger_rows(Random(5), 400)


def tall_stacks() -> list[dict]:
    outflows = [
        make_txn(f"out {i:02d}", "2025-08-01", "-5", f"Account {i % 2}")
        for i in range(20)
    ]
    return outflows + [
        make_txn(f"in {i:02d}", "2025-08-02", "5", f"Account {i % 3}")
        for i in range(20)
    ]


def decoys_in_the_same_account() -> list[dict]:
    """Build legs whose nearest opposite leg is in the same account and usually in another block."""
    timestamps = [
        str(datetime(2025, 8, 1) + timedelta(minutes=i * i)) for i in range(24)
    ]
    return [
        make_txn(f"{amount} {i:02d}", posted_at, amount, f"Account {i % 2}")
        for i, posted_at in enumerate(timestamps)
        for amount in ("-5", "5.01")
    ]


@pytest.mark.parametrize("rows", [tangle, tall_stacks, decoys_in_the_same_account])
def test_multi_block_matching_equals_greedy_reference(spark, tiny_tasks, rows):
    assert_same_rows(
        match_one_to_one(make_df(spark, rows())), by_hand.one_to_one(rows())
    )
