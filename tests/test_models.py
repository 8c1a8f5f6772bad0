"""Test model quality on held-out data and check that results are deterministic."""

import math
import re
import statistics
from collections import Counter
from datetime import datetime

import pytest

from tallyweir.models.categories import train_and_predict_categories, predict_categories
from tallyweir.models.classifier import TokenClassifier
from tallyweir.models.forecast import forecast_spend, log_forecast_errors
from tallyweir.models.labels import get_latest_verdicts
from tallyweir.models.rule_mining import suggest_rules
from tallyweir.models.segments import segment_owners
from tallyweir.models.transfers import train_and_score_transfers
from tallyweir.operators.periods import filter_before, filter_since
from tallyweir.operators.rules import RuleSet
from tallyweir.plans import estimates
from tallyweir.plans.defaults import TRAINING_CUTOFF
from tallyweir.schema import TXN_KEY, TXN_REVIEWS
from tallyweir.sources.outputs import Output
from tallyweir.sources.tables import InputTables
from tests.support import by_hand
from tests.support.by_hand import group_rows_by, key
from tests.support.data import (
    assert_same_rows,
    collect_as_map,
    make_df,
    collect_rows,
    session_settings,
    make_txn,
)


def labels(data, label_col: str) -> dict:
    reviews = sorted(
        data.rows("txn_reviews"), key=lambda r: (r["reviewed_at"], r["review_id"])
    )
    return {
        key(review): review[label_col]
        for review in reviews
        if review[label_col] is not None
    }


def get_rows_since_cutoff(data) -> list[dict]:
    return [
        row for row in data.rows("ledger_txns") if row["posted_at"] >= TRAINING_CUTOFF
    ]


def make_reviews_df(spark, verdicts: dict[str, str]):
    defaults = {"review_id": 1, "owner_id": 1, "reviewed_at": datetime(2025, 9, 1)}
    rows = [
        defaults | {"txn_id": txn_id, "category": category}
        for txn_id, category in verdicts.items()
    ]
    return make_df(spark, rows, TXN_REVIEWS)


@pytest.mark.parametrize("judged", ["category", "is_transfer"])
def test_uses_latest_non_null_verdict(spark, odd, judged):
    verdicts = collect_rows(
        get_latest_verdicts(InputTables(spark, odd.folder).reviews(), judged)
    )
    actual = sorted((key(row), row["verdict"]) for row in verdicts)
    assert actual == sorted(labels(odd, judged).items())


def test_predicts_category_for_every_row_since_cutoff(spark, data):
    predictions = collect_rows(estimates.learned_categories(spark, data.folder))
    known_categories = set(labels(data, "category").values())
    assert sorted(map(key, predictions)) == sorted(
        map(key, get_rows_since_cutoff(data))
    )
    assert all(
        r["predicted_category"] in known_categories and 0 <= r["confidence"] <= 1
        for r in predictions
    )


def test_category_model_is_accurate_without_label_leakage(spark, sample, tmp_path):
    tables = InputTables(spark, sample.folder)
    true_labels = labels(sample, "category")
    ledger = tables.ledger()
    folder = f"{tmp_path}/all"
    predictions = collect_rows(
        train_and_predict_categories(ledger, tables.reviews(), TRAINING_CUTOFF, folder)
    )
    labelled_rows = [row for row in predictions if key(row) in true_labels]
    is_correct = {
        key(row): row["predicted_category"] == true_labels[key(row)]
        for row in labelled_rows
    }
    assert statistics.mean(is_correct.values()) >= 0.85
    metrics = Output(spark, f"{folder}/accuracy").latest().first()
    assert metrics.accuracy == pytest.approx(statistics.mean(is_correct.values()))

    reloaded_model = TokenClassifier.load(spark, folder)
    assert_same_rows(
        predict_categories(filter_since(ledger, TRAINING_CUTOFF), reloaded_model),
        predictions,
    )
    train_reviews_df = tables.reviews().join(
        filter_before(ledger, TRAINING_CUTOFF), TXN_KEY, "left_semi"
    )
    rerun_df = train_and_predict_categories(
        ledger.repartition(3), train_reviews_df, TRAINING_CUTOFF, f"{tmp_path}/older"
    )
    assert_same_rows(rerun_df, predictions)


def test_categorises_rows_unmatched_by_rules(spark, large_sample):
    true_labels = labels(large_sample, "category")
    uncategorised_keys = {
        key(row)
        for row in get_rows_since_cutoff(large_sample)
        if row["category"] is None
    }
    labelled_keys = uncategorised_keys & true_labels.keys()
    predictions = collect_rows(estimates.learned_categories(spark, large_sample.folder))
    is_correct = [
        r["predicted_category"] == true_labels[key(r)]
        for r in predictions
        if key(r) in labelled_keys
    ]
    assert len(is_correct) > 100 and statistics.mean(is_correct) >= 0.75


def test_classifier_learns_rare_token_in_large_vocabulary_and_overwrites_saved_model(
    spark, tmp_path
):
    tokens_expr = "transform(sequence(1, 2100), n -> concat('word ', n, ' ', id div 4))"
    noise_df = spark.range(40).selectExpr(
        f"{tokens_expr} AS tokens", "string(id % 2) AS verdict"
    )
    rare_df = spark.range(2).selectExpr(
        "array('rare ' || id) AS tokens", "string(id) AS verdict"
    )
    for train_df in (noise_df.limit(2), noise_df.union(rare_df)):
        TokenClassifier.fit(train_df).save(spark, str(tmp_path))
    scored = (
        TokenClassifier.load(spark, str(tmp_path)).with_probabilities(rare_df).collect()
    )
    assert all(row.probabilities[int(row.verdict)] > 0.55 for row in scored)


@pytest.mark.parametrize(
    ("verdicts", "expected"), [({}, (None, None)), ({"old": "Dining"}, ("Dining", 1.0))]
)
def test_category_model_handles_zero_or_one_label(spark, tmp_path, verdicts, expected):
    ledger = make_df(
        spark,
        [make_txn("old", "2025-01-01", "-5"), make_txn("new", "2025-07-01", "-5")],
    )
    reviews = make_reviews_df(spark, verdicts)
    (row,) = train_and_predict_categories(
        ledger, reviews, TRAINING_CUTOFF, str(tmp_path)
    ).collect()
    assert (row.predicted_category, row.confidence) == expected


def test_predicts_transfer_score_for_every_row_since_cutoff(spark, data):
    scores = collect_rows(estimates.learned_transfers(spark, data.folder))
    assert sorted(map(key, scores)) == sorted(map(key, get_rows_since_cutoff(data)))
    assert all(0 <= row["score"] <= 1 for row in scores)
    assert all(row["predicted_transfer"] == (row["score"] >= 0.5) for row in scores)


def test_transfer_model_beats_keyword_baseline(spark, sample, tmp_path):
    tables = InputTables(spark, sample.folder)
    true_labels = labels(sample, "is_transfer")

    def compute_f1(rows, column):
        label_pairs = [
            (bool(row[column]), true_labels[key(row)])
            for row in rows
            if key(row) in true_labels
        ]
        return 2 * sum(map(all, label_pairs)) / sum(map(sum, label_pairs))

    result = train_and_score_transfers(
        tables.ledger(), tables.reviews(), TRAINING_CUTOFF, str(tmp_path)
    )
    scores = collect_rows(result)
    model_f1 = compute_f1(scores, "predicted_transfer")
    baseline_f1 = compute_f1(get_rows_since_cutoff(sample), "internal_transfer")
    assert model_f1 >= max(0.75, baseline_f1)
    reported_f1 = collect_as_map(
        Output(spark, f"{tmp_path}/quality").latest(), "method", "f1"
    )
    assert reported_f1 == pytest.approx({"model": model_f1, "stored_flag": baseline_f1})
    assert_same_rows(estimates.learned_transfers(spark, sample.folder), scores)


def test_forecast_is_median_of_recent_active_months(spark, data):
    spend_rows = data.sql(
        """SELECT owner_id, coalesce(category, 'Uncategorised') AS category,
                  strftime(posted_at, '%Y-%m') AS month, sum(-amount) AS spend
           FROM ledger_txns WHERE amount < 0 AND internal_transfer IS NOT TRUE GROUP BY ALL"""
    )
    spend = Counter(
        {(r["owner_id"], r["category"], r["month"]): r["spend"] for r in spend_rows}
    )
    history = group_rows_by(
        (r for r in spend_rows if r["month"] < "2025-08"), lambda r: r["owner_id"]
    )
    recent_months = {
        owner: {row["month"] for row in rows if row["month"] >= "2025-02"}
        for owner, rows in history.items()
    }
    expected = [
        {
            "owner_id": owner,
            "category": category,
            "forecast": statistics.median(
                [float(spend[owner, category, month]) for month in recent_months[owner]]
                or [0.0]
            ),
            "previous_spend": spend[owner, category, "2025-07"],
            "actual_spend": spend[owner, category, "2025-08"],
        }
        for owner, rows in history.items()
        for category in {row["category"] for row in rows}
    ]
    assert_same_rows(estimates.spend_forecast(spark, data.folder), expected)


def test_forecast_beats_previous_month_baseline(spark, sample):
    errors = log_forecast_errors(
        forecast_spend(InputTables(spark, sample.folder).ledger(), "2025-08")
    )
    assert errors["forecast_error"] <= 0.95 * errors["previous_month_error"]


def test_segments_cluster_tightly_around_centroids(spark, data):
    expenses = data.sql(
        """SELECT owner_id, coalesce(category, 'Uncategorised') AS category
           FROM ledger_txns WHERE amount < 0 AND internal_transfer IS NOT TRUE"""
    )
    categories = {row["category"] for row in expenses}
    expenses_by_owner = group_rows_by(expenses, lambda row: row["owner_id"])
    profiles = {
        owner: [
            sum(row["category"] == category for row in rows) / len(rows)
            for category in categories
        ]
        for owner, rows in expenses_by_owner.items()
    }

    def compute_centroid(members):
        shares_by_category = zip(*(profiles[member["owner_id"]] for member in members))
        return [statistics.fmean(shares) for shares in shares_by_category]

    result = collect_rows(estimates.spending_segments(spark, data.folder))
    segments = group_rows_by(result, lambda row: row["segment"])
    centroids = {
        segment: compute_centroid(members) for segment, members in segments.items()
    }
    assert sorted(row["owner_id"] for row in result) == sorted(profiles)
    assert set(centroids) <= set(range(5))
    for row in result:
        profile = profiles[row["owner_id"]]
        distances = {
            segment: math.dist(profile, centroid)
            for segment, centroid in centroids.items()
        }
        assert row["expense_rows"] == len(expenses_by_owner[row["owner_id"]])
        assert row["distance"] == pytest.approx(distances[row["segment"]], abs=1e-9)
        assert row["distance"] <= min(distances.values()) + 1e-3
    if len(result) >= 30:
        global_centroid = compute_centroid(result)
        total_sum_of_squares = sum(
            math.dist(profile, global_centroid) ** 2 for profile in profiles.values()
        )
        assert sum(row["distance"] ** 2 for row in result) <= 0.7 * total_sum_of_squares
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(estimates.spending_segments(spark, data.folder), result)


@pytest.mark.parametrize("owners", [1, 3])
def test_identical_owners_share_one_segment(spark, owners):
    ledger = make_df(
        spark,
        [make_txn("a", "2025-01-01", "-5", owner_id=owner) for owner in range(owners)],
    )
    members_df, centroids_df = segment_owners(ledger)
    assert [(row.segment, row.distance) for row in members_df.collect()] == [
        (0, 0.0)
    ] * owners
    assert [tuple(row) for row in centroids_df.collect()] == [
        (0, owners, {"Uncategorised": 1.0})
    ]


def test_suggested_rule_precedes_misclassifying_rule(spark):
    category_by_merchant = {
        "ZOOM EATS": "Dining",
        "ZOOM RIDE": "Travel",
        "OAK FRUIT BARN": "Food",
    }
    rows = [
        make_txn(
            f"{merchant}{branch}", "2025-01-01", "-5", merchant=f"{merchant} {branch}"
        )
        for merchant in category_by_merchant
        for branch in range(3)
    ]
    reviews = make_reviews_df(
        spark, {row["txn_id"]: category_by_merchant[row["txn_id"][:-1]] for row in rows}
    )
    rules = RuleSet(spark, [{"rule_no": 4, "pattern": "zoom", "category": "Travel"}])
    suggestions = suggest_rules(make_df(spark, rows), reviews, rules).collect()
    assert sorted(
        (r.pattern, r.category, r.before_rule_no, r.corrected_rows) for r in suggestions
    ) == [
        (r"\bfruit\s+barn\b", "Food", None, 3),
        (r"\bzoom\s+eats\b", "Dining", 4, 3),
    ]


def test_suggested_patterns_match_their_examples(spark, data):
    for row in collect_rows(estimates.rule_suggestions(spark, data.folder)):
        assert re.search(row["pattern"], row["example_merchant"], re.IGNORECASE)
        assert row["corrected_rows"] > row["broken_rows"]


def test_suggested_rules_reduce_errors_on_held_out_data(spark, sample):
    tables = InputTables(spark, sample.folder)
    true_labels = labels(sample, "category")
    train_df = filter_before(tables.ledger(), TRAINING_CUTOFF)
    suggestions_df = suggest_rules(
        train_df, tables.reviews(), RuleSet.from_table(tables.rules())
    )
    new_rules = [
        r | {"rule_no": (r["before_rule_no"] or math.inf) - 0.5}
        for r in collect_rows(suggestions_df)
    ]

    def count_errors(rules):
        rules = sorted(rules, key=lambda rule: (rule["rule_no"], rule["pattern"]))
        error_count = 0
        for row in filter(
            lambda row: key(row) in true_labels, get_rows_since_cutoff(sample)
        ):
            merchant = row["merchant"] or ""
            matches = (
                rule
                for rule in rules
                if re.search(rule["pattern"], merchant, re.IGNORECASE)
            )
            error_count += next(matches, {}).get("category") != true_labels[key(row)]
        return error_count

    current_rules = by_hand.usable_rules(sample)
    assert count_errors(current_rules + new_rules) <= 0.8 * count_errors(current_rules)
