"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

from tallyweir.llm import queries, sql
from tallyweir.llm.near_duplicates import (
    BandingConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    make_prose,
    run_sql,
    words,
)
from tests.support.data import assert_same_rows, session_settings


def brute_force_near_duplicates(rows) -> list[dict]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in component_ids.items()
            }
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingles[i]),
            "component_id": component_ids[i],
            "kept": component_ids[i] == i,
        }
        for i in shingles
    ]


def apply_random_edits(rng: Random, tokens: list[str], num_edits: int) -> str:
    edited = list(tokens)
    for i in rng.sample(range(len(tokens)), num_edits):
        edited[i] += rng.choice("01")
    return " ".join(edited)


def test_clusters_match_brute_force(spark):
    rng = Random(2)
    base_words = words(1, 150)
    numbered_words = [f"w{n}" for n in range(400)]
    texts = [
        *make_edge_case_texts(),
        *make_edge_case_texts(),
        "Few WORDS",
        "few\twords",
        "É a",
        "é a",
        "a\u00a0b",
        "a b",
    ]
    texts += [apply_random_edits(rng, base_words, rng.randrange(8)) for _ in range(120)]
    sliding_windows = [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 200, 12)
    ]
    threshold_cases = [" ".join(numbered_words[300:end]) for end in (326, 334, 344)]
    boilerplate = [
        f"{make_prose(7, 60)} {make_prose(100 + n, n)}" for n in range(8, 50)
    ]
    texts += sliding_windows + threshold_cases + boilerplate
    rows = list(zip(rng.sample(range(-99, 10**15), len(texts)), texts))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            cluster_near_duplicates(documents(spark, rows)),
            brute_force_near_duplicates(rows),
        )


def test_finds_pairs_when_bucket_representative_has_no_match(spark):
    single_table_config = BandingConfig(collection_size=1, half_width=0)
    rows = [(n, f"{make_prose(n // 3, 60)} {n}") for n in range(30)]
    result_df = cluster_near_duplicates(
        documents(spark, rows), banding=single_table_config
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows))


def test_default_banding_has_low_false_negative_rate():
    assert (
        BandingConfig().miss_probability(0.75)
        < 4e-6
        < 0.99
        < BandingConfig().miss_probability(0.05)
    )


def test_drop_near_duplicates_preserves_columns_and_repeated_rows(spark):
    rows = [(None, "same"), (1, "same"), (1, "same"), (2, "SAME"), (3, None), (4, None)]
    docs_df = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 1, 3, 4]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, "documents", sql.NEAR_DUPLICATE_CLUSTERS_SQL)
    result_df = queries.near_duplicates(spark, sample.folder)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
