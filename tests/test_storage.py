"""Test stored tables and published outputs: upserts, failure recovery and partition pruning."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallyweir.operators.periods import filter_by_month
from tallyweir.schema import LEDGER
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.outputs import MonthlyOutput, Output
from tallyweir.sources.tables import InputTables
from tests.support.data import (
    assert_same_rows,
    collect_as_map,
    make_df,
    get_physical_plan,
    session_settings,
    make_txn,
)

NAMES_SCHEMA = {"month": "string", "name": "string", "n": "bigint"}


@pytest.fixture
def ledger(spark, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/my ledger")
    ledger.append(
        make_df(
            spark,
            [
                make_txn("july", "2025-07-31", "1"),
                make_txn("august", "2025-08-01", "2"),
            ],
        )
    )
    return ledger


def upsert_category(ledger, category, label=""):
    july_txn = make_txn("july", "2025-07-31", "1", category=category)
    return ledger.upsert(make_df(ledger.spark, [july_txn]), label)


def categories(ledger):
    return collect_as_map(ledger.read(), "txn_id", "category")


def interrupt_last_run(folder):
    """Delete the latest run's _SUCCESS marker to simulate a failure between write and commit."""
    max(Path(folder).glob("**/run=*/_SUCCESS")).unlink()


def test_missing_ledger_reads_as_empty_with_current_schema(spark, tmp_path):
    df = Ledger(spark, f"{tmp_path}/absent").read()
    assert df.isEmpty()
    assert dict(df.dtypes) == {**LEDGER, "month": "string"}


def test_ledger_round_trip_preserves_values(spark, odd, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    ledger.append(InputTables(spark, odd.folder).ledger().select(*reversed(LEDGER)))
    assert_same_rows(ledger.read().drop("month"), odd.rows("ledger_txns"))


def test_latest_upsert_wins_and_earlier_snapshot_is_unchanged(ledger):
    snapshot_df = ledger.read()
    upsert_category(ledger, "first")
    upsert_category(ledger, "second")
    assert categories(ledger) == {"july": "second", "august": None}
    assert collect_as_map(snapshot_df, "txn_id", "category") == {
        "july": None,
        "august": None,
    }


def test_upsert_is_idempotent_per_label(ledger):
    upsert_category(ledger, "first", label="batch_1")
    assert (
        upsert_category(ledger, "replayed", label="batch_1").first().category == "first"
    )
    assert categories(ledger)["july"] == "first"


def test_uncommitted_write_is_ignored_and_can_be_retried(ledger):
    upsert_category(ledger, "lost", label="batch_1")
    interrupt_last_run(ledger.folder)
    assert categories(ledger)["july"] is None
    upsert_category(ledger, "kept", label="batch_1")
    assert categories(ledger)["july"] == "kept"


def test_compaction_preserves_rows_and_eliminates_join_on_read(ledger):
    upsert_category(ledger, "first", label="batch_1")
    ledger.compact()
    assert "Join" not in get_physical_plan(ledger.read())
    assert [folder[-7:] for folder in ledger.superseded_folders()] == ["2025-07"] * 2
    upsert_category(ledger, "replayed", label="batch_1")
    assert categories(ledger) == {"july": "first", "august": None}


def test_read_joins_only_months_with_upserts(ledger):
    upsert_category(ledger, "first")
    assert "Join" in get_physical_plan(ledger.read(["2025-07"]))
    assert "Join" not in get_physical_plan(ledger.read(["2025-08"]))


def test_compacts_append_only_table(spark, ledger):
    ledger.append(make_df(spark, [make_txn("also july", "2025-07-01", "3")]))
    ledger.compact()
    assert len(ledger.superseded_folders()) == 2
    assert set(categories(ledger)) == {"july", "also july", "august"}
    assert [row.txn_id for row in ledger.last_change().collect()] == ["also july"]


def test_month_filter_prunes_other_partitions(ledger):
    upsert_category(ledger, "first")
    july_files = list(Path(ledger.folder).glob("**/month=2025-07/*.parquet"))
    assert len(july_files) == 2
    for file in july_files:
        file.write_text("damaged on purpose, so that opening this file fails")
    assert [
        row.txn_id for row in filter_by_month(ledger.read(), "2025-08").collect()
    ] == ["august"]


def test_output_returns_latest_committed_version(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.latest()
    for row_count in (1, 2, 3):
        output.publish(spark.range(row_count))
    interrupt_last_run(tmp_path)
    assert output.latest().count() == 2
    assert output.history({"id": "bigint"}).count() == 3


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        "a,b",
        'say "hi"',
        '"',
        " padded ",
        "two\nlines",
        "c\r\nd",
        "back\\",
        "#1",
        "麺",
    ]
    names += ["", None]
    rows = [{"month": "2025-08", "name": name, "n": n} for n, name in enumerate(names)]
    output = MonthlyOutput(spark, f"{tmp_path}/names")
    output.publish(make_df(spark, rows, NAMES_SCHEMA), ["n"])
    assert_same_rows(output.read(NAMES_SCHEMA), rows)
    (file,) = tmp_path.glob("names/month=2025-08/*")
    assert file.read_text().startswith('name,n\n"a,b",0\n"say ""hi""",1\n')


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_publish_overwrites_only_target_month_partitions(spark, tmp_path, file_format):
    rows = [
        {"month": month, "name": "old"} for month in ("2025-06", "2025-07", "2025-08")
    ]
    old_df = make_df(spark, rows, NAMES_SCHEMA)
    output = MonthlyOutput(spark, f"{tmp_path}/names", file_format)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        output.publish(old_df.union(old_df), ["name"])
    august_df = old_df.where("month = '2025-08'").withColumn("name", lit("new"))
    output.publish(august_df, ["name"], months=["2025-07", "2025-08"])
    published = sorted(
        (row.month, row.name) for row in output.read(NAMES_SCHEMA).collect()
    )
    assert published == [("2025-06", "old"), ("2025-06", "old"), ("2025-08", "new")]
