"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyweir.llm.queries import read_table
from tallyweir.scaling.workspace import materialise_as_table
from tests.llm import test_near_duplicates, test_repeated_passages
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    make_prose,
    token_ids,
)
from tests.support.data import collect_rows


def texts_of(rows: list[dict]) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in rows}


def make_edge_case_df(spark, texts):
    """Build documents with null metadata and extra columns that collide with operator outputs."""
    df = documents(spark, texts).selectExpr(
        "*",
        "string(NULL) AS lang",
        "string(doc_id) AS source",
        "bigint(length(text)) AS n_chars",
    )
    extra_columns = "kept n_bytes removed component_id n_shingles item_id piece sequence_id row a`b".split()
    return add_conflicting_columns(
        df.select("*", *(lit("extra").alias(name) for name in extra_columns))
    )


def run_stage_and_collect(stage, spark, sample, texts) -> list[tuple[int, str | None]]:
    """Run a stage, assert that it preserves the other columns, and return (doc_id, text) pairs."""
    input_df = make_edge_case_df(spark, texts)
    result = materialise_as_table(stage(spark, input_df, sample.folder))
    assert result.dtypes == input_df.dtypes
    rows = sorted(
        collect_rows(result), key=lambda row: (row["doc_id"], row["text"] or "")
    )
    for row in rows:
        assert (row["lang"], row["source"]) == (None, str(row["doc_id"]))
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        assert {row[name] for name in input_df.columns[5:]} == {"extra"}
    return [(row["doc_id"], row["text"]) for row in rows]


def test_quality_stage_filters_rows_independently(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in sample.rows("labels")}
    docs_by_length = sorted(sample.rows("documents"), key=lambda row: row["n_chars"])
    longest_by_label = {
        labels.get(row["doc_id"]): row["text"] for row in docs_by_length
    }
    high_quality = [
        (100, longest_by_label[1]),
        (100, longest_by_label[1]),
        (101, longest_by_label[1]),
    ]
    texts = [
        *enumerate(make_edge_case_texts()),
        *high_quality,
        (102, longest_by_label[0]),
        (None, longest_by_label[1]),
    ]
    actual = run_stage_and_collect(
        corpus_pipeline.keep_good_quality, spark, sample, texts
    )
    assert [row for row in actual if row[0] >= 100] == high_quality
    assert ((0, None) in actual) == ((1, "") in actual)


def test_near_duplicate_stage_keeps_lowest_id(spark, sample):
    text = make_prose(1, 80)
    expected = [
        *enumerate(make_edge_case_texts()),
        (98, None),
        (99, ""),
        (100, text),
        (100, text),
    ]
    texts = [(102, f"{text} more"), (101, text), (None, make_prose(2, 80)), *expected]
    assert (
        run_stage_and_collect(
            corpus_pipeline.keep_one_of_near_copies, spark, sample, texts
        )
        == expected
    )


def test_passage_stage_updates_only_text_and_length(spark, sample):
    text = make_prose(1, 80)
    originals = [*enumerate(make_edge_case_texts()), (100, f"{text}é")]
    texts = [
        (101, text),
        (102, f"<{text}è>"),
        (None, make_prose(2, 80)),
        *originals,
        *originals,
    ]
    actual = run_stage_and_collect(
        corpus_pipeline.cut_repeated_passages, spark, sample, texts
    )
    assert actual == [*originals, (102, "<>")]


def test_benchmark_stage_drops_all_contaminated_rows(spark, sample):
    contaminated = (
        101,
        f"{make_edge_case_texts()[-1]} {sample.rows('benchmark')[0]['text']}",
    )
    clean = [*enumerate(make_edge_case_texts()), (100, "fine"), (100, "fine")]
    texts = [contaminated, contaminated, (None, "fine"), *clean]
    assert (
        run_stage_and_collect(
            corpus_pipeline.drop_benchmark_leaks, spark, sample, texts
        )
        == clean
    )


def test_packing_stage_preserves_token_counts(spark, sample):
    texts = [*enumerate(make_edge_case_texts())] * 2
    input_df = make_edge_case_df(spark, [*texts, (None, "lost")])
    pieces_df = corpus_pipeline.pack_sequences(spark, input_df, sample.folder)
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {doc_id: 2 * len(token_ids(text)) for doc_id, text in texts}


def test_all_stages_end_to_end(spark, sample):
    docs_df = read_table(spark, sample.folder, "documents")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise_as_table(stage(spark, docs_df, sample.folder))
        stage_outputs.append(collect_rows(docs_df))
    filtered, deduplicated, trimmed, decontaminated = map(texts_of, stage_outputs[:-1])

    misclassified = [
        row
        for row in sample.rows("labels")
        if (row["doc_id"] in filtered) != row["quality"]
    ]
    assert len(misclassified) <= 0.02 * len(sample.rows("labels"))

    cluster_rows = test_near_duplicates.brute_force_near_duplicates(filtered.items())
    assert deduplicated == {
        row["doc_id"]: filtered[row["doc_id"]] for row in cluster_rows if row["kept"]
    }
    assert len(deduplicated) < len(filtered)

    for row in test_repeated_passages.brute_force_repeated_passages(
        deduplicated.items()
    ):
        data = deduplicated[row["doc_id"]].encode()
        offsets = [
            0,
            *(offset for span in row["removed"] for offset in span.values()),
            len(data),
        ]
        parts = [
            data[start:end].decode(errors="ignore")
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        assert trimmed.get(row["doc_id"], "") == "".join(parts)
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[2])

    benchmark_texts = [item["text"] for item in sample.rows("benchmark")]
    assert decontaminated.items() < trimmed.items() and len(trimmed) - len(
        decontaminated
    ) <= len(benchmark_texts)
    assert not any(
        item in text for text in decontaminated.values() for item in benchmark_texts
    )

    assert {piece["doc_id"] for piece in stage_outputs[-1]} == decontaminated.keys()
    total_tokens = sum(len(token_ids(text)) for text in decontaminated.values())
    assert sum(piece["length"] for piece in stage_outputs[-1]) == total_tokens


def test_empty_tables_produce_no_sequences(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{sample.folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
