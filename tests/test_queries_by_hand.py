"""Check exact queries with no SQL equivalent against pure-Python reference implementations."""

import re
from collections import Counter
from datetime import datetime, timedelta

from tallyweir.plans import loading, merchants, reports, transfers
from tallyweir.plans.defaults import LOAD_TIME
from tests.support import by_hand
from tests.support.by_hand import group_rows_by, key
from tests.support.data import assert_same_rows


def is_valid(row):
    return row["posted_at"] is not None and row["amount"] is not None


def get_readable_exports(data):
    return [export for export in by_hand.exports(data) if export.readable]


def test_first_run_report(spark, data):
    expected = by_hand.aggregate_by_category(
        by_hand.build_expected_ledger(data, [], LOAD_TIME, LOAD_TIME)
    )
    assert_same_rows(loading.first_run_report(spark, data.folder), expected)


def test_ingest_file_outcomes(spark, data):
    records = by_hand.typed_records(data)
    existing_keys = set(map(key, data.rows("ledger_txns")))
    deduped_rows = by_hand.deduplicate_rows(records, "arrived_at", "file_id", "row_no")
    valid_counts = Counter(row["file_id"] for row in records if is_valid(row))
    new_counts = Counter(
        row["file_id"] for row in deduped_rows if key(row) not in existing_keys
    )
    exports_by_file_id = {
        export.file["file_id"]: export for export in by_hand.exports(data)
    }
    expected = []
    for file in data.rows("export_files"):
        file_id, archived_as = file["file_id"], None
        if file_id not in exports_by_file_id:
            status = "ignored"
        elif exports_by_file_id[file_id].reason:
            status = "rejected"
        elif not valid_counts[file_id]:
            status = "no_valid_rows"
        else:
            status = "loaded" if new_counts[file_id] else "all_duplicates"
            archived_as = "processed/" + file["file_path"].replace("/", "-")
        counts = {"valid_rows": valid_counts[file_id], "new_rows": new_counts[file_id]}
        expected.append(file | counts | {"status": status, "archived_as": archived_as})
    assert_same_rows(loading.ingest_file_outcomes(spark, data.folder), expected)


def test_weekly_ingest_runs(spark, data):
    def get_run_time(row):
        run_at = datetime(2025, 1, 5, 8)
        while run_at < row["arrived_at"]:
            run_at += timedelta(weeks=1)
        return run_at

    ledger, expected = list(data.rows("ledger_txns")), []
    for run_at, rows in sorted(
        group_rows_by(filter(is_valid, data.rows("staged_rows")), get_run_time).items()
    ):
        new_rows = by_hand.build_new_ledger_rows(
            data, by_hand.deduplicate_rows(rows, "row_id"), ledger, run_at
        )
        paired_keys = by_hand.find_newly_paired_keys(ledger + new_rows)
        transfer_flag = {"internal_transfer": True}
        ledger = [
            row | transfer_flag if key(row) in paired_keys else row
            for row in ledger + new_rows
        ]
        counts = {
            "delivered_rows": Counter(row["owner_id"] for row in rows),
            "new_rows": Counter(row["owner_id"] for row in new_rows),
            "paired_rows": Counter(owner for owner, _ in paired_keys),
        }
        expected += [
            {"run_at": run_at, "owner_id": owner}
            | {metric: counter[owner] for metric, counter in counts.items()}
            for owner in set().union(*counts.values())
        ]
    assert_same_rows(loading.weekly_ingest_runs(spark, data.folder), expected)


def test_ledger_append(spark, data):
    deduped_rows = by_hand.deduplicate_rows(data.rows("staged_rows"), "row_id")
    expected = by_hand.build_new_ledger_rows(
        data, deduped_rows, data.rows("ledger_txns"), LOAD_TIME
    )
    assert_same_rows(loading.ledger_append(spark, data.folder), expected)


def test_ledger_recategorise(spark, data):
    columns = ("category", "subcategory", "fixed")
    recategorised = [
        row
        | by_hand.verdict(data, row["merchant"])
        | {f"old_{column}": row[column] for column in columns}
        for row in data.rows("ledger_txns")
    ]
    expected = [
        row
        for row in recategorised
        if any(row[column] != row[f"old_{column}"] for column in columns)
    ]
    assert_same_rows(loading.ledger_recategorise(spark, data.folder), expected)


def test_flag_backfill(spark, data):
    expected = [
        row
        | {
            column: flag
            for column, flag in by_hand.compute_text_flags(row).items()
            if row[column] is None
        }
        for row in data.rows("ledger_txns")
        if None in (row["internal_transfer"], row["is_refund"])
    ]
    assert_same_rows(loading.flag_backfill(spark, data.folder), expected)


def test_rule_coverage(spark, data):
    ledger = data.rows("ledger_txns")
    usable_rule_nos = {rule["rule_no"] for rule in by_hand.usable_rules(data)}
    rows_by_rule = group_rows_by(
        ledger, lambda row: by_hand.verdict(data, row["merchant"])["rule_no"]
    )
    match_counts = Counter(
        rule["rule_no"]
        for row in ledger
        for rule in by_hand.matching_rules(data, row["merchant"])
    )
    expected = [
        {
            "rule_no": rule_no,
            "status": ["skipped", "unused", "shadowed", "active"][
                (rule_no in usable_rule_nos)
                + (rule_no in match_counts)
                + bool(rows_by_rule[rule_no])
            ],
            "matched_rows": match_counts[rule_no],
            "won_rows": len(rows_by_rule[rule_no]),
            "won_merchants": len(
                {row["merchant"] or "" for row in rows_by_rule[rule_no]}
            ),
            "won_total": sum(row["amount"] for row in rows_by_rule[rule_no]),
        }
        for rule_no in (rule["rule_no"] for rule in data.rows("merchant_rules"))
    ]
    assert_same_rows(merchants.rule_coverage(spark, data.folder), expected)


def test_uncategorised_merchants(spark, data):
    merchants_by_spend = data.sql(
        """SELECT merchant, count(*) AS n, count(DISTINCT owner_id) AS owners,
                  sum(-amount) AS spend, max(posted_at) AS last_at
           FROM ledger_txns WHERE amount < 0 AND internal_transfer IS NOT TRUE AND merchant <> ''
           GROUP BY merchant ORDER BY spend DESC, merchant"""
    )
    unmatched = [
        row
        for row in merchants_by_spend
        if not by_hand.matching_rules(data, row["merchant"])
    ]
    expected = [row | {"position": rank} for rank, row in enumerate(unmatched[:100], 1)]
    assert_same_rows(merchants.uncategorised_merchants(spark, data.folder), expected)


def test_transfer_one_to_one(spark, data):
    expected = by_hand.one_to_one(data.rows("ledger_txns"))
    assert_same_rows(transfers.transfer_one_to_one(spark, data.folder), expected)


def test_merchant_alias_clusters(spark, data):
    def is_within_one_edit(shorter, longer):
        if len(shorter) < 8 or len(longer) - len(shorter) not in (0, 1):
            return False
        diff_index = next(
            (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
        )
        return (
            shorter[diff_index + (len(shorter) == len(longer)) :]
            == longer[diff_index + 1 :]
        )

    counts = Counter(
        row["merchant"] for row in data.rows("ledger_txns") if row["merchant"]
    )
    aliases = group_rows_by(
        counts, lambda name: "".join(filter(str.isalpha, name.lower()))
    )
    unvisited, expected = set(aliases) - {""}, []
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                s
                for s in unvisited
                if is_within_one_edit(s, member) or is_within_one_edit(member, s)
            }
            unvisited -= neighbours
            cluster += neighbours
        names = [
            name for normalised_name in cluster for name in aliases[normalised_name]
        ]
        canonical = min(names, key=lambda name: (-counts[name], name))
        cluster_fields = {"canonical": canonical, "cluster_size": len(names)}
        expected += [
            cluster_fields | {"merchant": name, "n": counts[name]} for name in names
        ]
    assert_same_rows(merchants.merchant_alias_clusters(spark, data.folder), expected)


def test_report_reissue(spark, data):
    def flag_paired_transfers(rows):
        paired_keys = by_hand.find_newly_paired_keys(rows)
        return [
            row | {"internal_transfer": True} if key(row) in paired_keys else row
            for row in rows
        ]

    def group_by_owner_month(rows):
        return group_rows_by(
            rows, lambda row: (row["owner_id"], f"{row['posted_at']:%Y-%m}")
        )

    def is_included_in_net(row):
        category_pair = row["category"], row["subcategory"]
        is_income = category_pair[0] not in (None, "Income") or category_pair[
            1
        ] not in (None, "Refunds")
        is_counted = (
            row["amount"] < 0 or is_income or category_pair == ("Income", "Refunds")
        )
        return is_counted and not row["internal_transfer"]

    def compute_net(rows):
        return (
            sum(row["amount"] for row in filter(is_included_in_net, rows))
            if rows
            else None
        )

    existing_rows = flag_paired_transfers(data.rows("ledger_txns"))
    deduped_rows = by_hand.deduplicate_rows(data.rows("staged_rows"), "row_id")
    final_rows = flag_paired_transfers(
        existing_rows
        + by_hand.build_new_ledger_rows(data, deduped_rows, existing_rows, LOAD_TIME)
    )
    previous_groups = group_by_owner_month(existing_rows)
    expected = []
    for (owner, month), rows in group_by_owner_month(final_rows).items():
        previous_rows, non_transfers = previous_groups[owner, month], [
            row for row in rows if not row["internal_transfer"]
        ]
        merchant_groups = group_rows_by(
            non_transfers, lambda row: row["merchant"]
        ).values()
        top_totals = sorted(
            sum(row["amount"] for row in group) for group in merchant_groups
        )[:20]
        expected.append(
            {
                "owner_id": owner,
                "month": month,
                "status": (
                    "kept"
                    if previous_rows == rows
                    else "reissued" if previous_rows else "new"
                ),
                "previous_net": compute_net(previous_rows),
                "net": compute_net(rows),
                "category_rows": len(by_hand.aggregate_by_category(rows)),
                "category_sum": sum(row["amount"] for row in non_transfers),
                "merchant_rows": len(top_totals),
                "merchant_sum": sum(top_totals),
            }
        )
    assert_same_rows(reports.report_reissue(spark, data.folder), expected)
