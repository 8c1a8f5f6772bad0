"""Tests for detecting verbatim and re-parameterised leaks of synthetic benchmark questions."""

import re

import pytest

from tallyweir.llm import queries
from tallyweir.llm.decontamination import (
    MatchConfig,
    flag_contamination,
    drop_contaminated,
    find_leaks,
    with_template,
)
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    make_prose,
)
from tests.support.data import collect_as_map, get_physical_plan

TRIP_TEMPLATE = (
    "{} drives {} {} to meet {}, and then {} walks {} {} home. How far did {} travel?"
)
BENCHMARK_ITEMS = {
    1: TRIP_TEMPLATE.format("Ann", 40, "miles", "Bob", "Ann", 2, "miles", "Ann"),
    2: "What is the square root of 81?",
    3: f"Die Straße {make_prose(3, 40)}.",
    4: "1 2 3 4 5 6 7 8 9",
    5: None,
    6: "",
}
# Case name -> (document text, expected item IDs, expected `reparameterised` flag).
CASES = {
    "verbatim": (
        f"{make_prose(1, 30)} {BENCHMARK_ITEMS[1]} {make_prose(2, 30)}",
        [1],
        False,
    ),
    "new values": (
        TRIP_TEMPLATE.format("Jo", "1,250.5", "km", "Éva", "Jo", "six", "km", "Jo"),
        [1],
        True,
    ),
    "capitals": (f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[3]}".upper(), [1, 3], False),
    "lower case, respaced": (
        re.sub(r"\W+", " \n", BENCHMARK_ITEMS[1].lower()),
        [1],
        False,
    ),
    "name not repeated": (
        TRIP_TEMPLATE.format("Raj", 9, "km", "Eva", "Kim", 1, "km", "Raj"),
        [],
        False,
    ),
    "names merged": (
        TRIP_TEMPLATE.format("Raj", 9, "km", "Raj", "Raj", 1, "km", "Raj"),
        [],
        False,
    ),
    "unit not repeated": (
        TRIP_TEMPLATE.format("Raj", 9, "km", "Eva", "Raj", 1, "hour", "Raj"),
        [],
        False,
    ),
    "wrong kinds": (
        TRIP_TEMPLATE.format(7, "Raj", "km", 8, 7, "Eva", "km", 7),
        [],
        False,
    ),
    "short item": ("Quiz: what is the square root of 144 ?", [2], True),
    "long excerpt": (" ".join(BENCHMARK_ITEMS[3].split()[5:20]), [3], False),
    "short excerpt": (" ".join(BENCHMARK_ITEMS[3].split()[5:15]), [], False),
    "only numbers": ("9 8 7 6 5 4 3 2 1 0", [], False),
    "end of a long text": (
        f"{make_edge_case_texts()[-1]} {BENCHMARK_ITEMS[2]}",
        [2],
        False,
    ),
    "two versions": (
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1].replace('Ann', 'Kim')}",
        [1],
        True,
    ),
    **{f"odd {n}": (text, [], False) for n, text in enumerate(make_edge_case_texts())},
}


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_template_replaces_values_with_placeholders(spark):
    row = with_template(
        documents(spark, [(1, "The 2.5 kg cost Zoë $three, or 10%.")])
    ).first()
    assert " ".join(row.template) == (
        "the <number> <unit> cost <name> <unit> <number> or <number> <unit>"
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_windows=30)])
def test_flags_leaks_without_false_positives(spark, matching):
    docs_df = add_conflicting_columns(
        documents(spark, [(n, case[0]) for n, case in enumerate(CASES.values())])
    )
    items_df = add_conflicting_columns(
        benchmark(
            spark,
            [
                *BENCHMARK_ITEMS.items(),
                *BENCHMARK_ITEMS.items(),
                (None, make_prose(1, 30)),
            ],
        )
    )
    result_df = flag_contamination(docs_df, items_df, matching)
    actual = {
        list(CASES)[r.doc_id]: (r.item_ids, r.reparameterised)
        for r in result_df.collect()
    }
    assert actual == {name: case[1:] for name, case in CASES.items()}
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (2, "fine"),
        (2, "fine"),
        (3, None),
        (None, "lost"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS.items()))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 2, 3]


def test_empty_input(spark):
    assert find_leaks(
        documents(spark, BENCHMARK_ITEMS.items()), benchmark(spark, [])
    ).isEmpty()
    assert flag_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
    ).isEmpty()


def test_query_matches_substring_search(spark, sample):
    items = [
        (item["item_id"], item["text"].upper()) for item in sample.rows("benchmark")
    ]
    texts = {row["doc_id"]: row["text"].upper() for row in sample.rows("documents")}
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_contamination(spark, sample.folder)
    assert (
        any(expected.values())
        and collect_as_map(result_df, "doc_id", "item_ids") == expected
    )
