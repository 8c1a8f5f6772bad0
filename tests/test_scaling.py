"""Check that the skew-handling utilities return exact results and distribute work across tasks."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    last,
    lit,
    row_number,
    sha1,
    spark_partition_id,
)

from tallyweir.scaling.components import (
    connected_components,
    contract_within_partitions,
)
from tallyweir.scaling.frames import (
    add_optimiser_barrier,
    skew_aware_join,
    split_by_group_size,
    top_n_per_group,
)
from tallyweir.scaling.ordered import OrderedGroups
from tallyweir.scaling.workspace import (
    CHECKPOINT_SETTING,
    materialise_as_table,
    materialise,
    new_scratch_path,
    get_shared_folder,
    temporary_tables,
)
from tests.support.by_hand import group_rows_by
from tests.support.data import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    session_settings,
)


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: half have key 0, a quarter a null key, and the rest form small groups."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN 1 + id % 97 END AS key"
    return spark.range(2_000).selectExpr("id", key_expr, "hash(id) % 10 AS value")


def test_ordered_groups_match_native_window_functions(lopsided, tiny_tasks):
    value_col = col("value")
    sparse_col = expr("if(id % 700 < 2, id, NULL)")
    groups = OrderedGroups.of(lopsided, ["key"], [desc("id")]).numbered("place")
    result = (
        groups.running_total("total", value_col)
        .previous("rare", sparse_col)
        .trailing("last", value_col, 3)
    )
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected_cols = {
        "place": row_number().over(window),
        "total": F.sum(value_col).over(window),
        "rare": last(sparse_col, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "last": collect_list(value_col).over(window.rowsBetween(-3, -1)),
    }
    assert_same_rows(result.rows, collect_rows(lopsided.withColumns(expected_cols)))


def test_trailing_window_spans_multiple_slices(spark, tiny_tasks):
    df = spark.range(40).withColumn("key", lit(1))
    result = OrderedGroups.of(df, ["key"], ["id"]).trailing("last", col("id"), 12).rows
    assert all(row.last == list(range(row.id))[-12:] for row in result.collect())


def test_large_group_is_split_across_partitions(lopsided, tiny_tasks):
    numbered_df = OrderedGroups.of(lopsided, ["key"], ["id"]).numbered("place").rows
    rows = collect_rows(numbered_df.withColumn("task", spark_partition_id()))
    rows_by_partition = group_rows_by(
        (row for row in rows if row["key"] == 0), lambda row: row["task"]
    )
    assert max(map(len, rows_by_partition.values())) < 300


def test_small_groups_are_not_split_despite_many_large_groups(spark, tiny_tasks):
    df = spark.range(25 * 10_100 + 7).selectExpr("id div 25 AS key")
    small_df, large_df = split_by_group_size(df, ["key"])
    assert (small_df.count(), large_df.count()) == (7, 25 * 10_100)


def test_top_n_applies_partial_limit_before_shuffle(lopsided):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(lopsided, ["key"], ["id"], 3)
    )


def test_join_to_aggregate_splits_skewed_key(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha1(bin(id)) AS text"
    )
    small_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, small_cluster_conf):
        joined_df = skew_aware_join(
            df.repartition(8), df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_optimiser_barrier_prevents_reevaluation_in_filter(spark):
    df = add_optimiser_barrier(
        spark.range(9).withColumn("costly", sha1(F.bin("id"))), "costly"
    )
    assert (
        get_physical_plan(df.where("costly > 'a' AND costly < 'c'")).count("sha1(") == 1
    )


@pytest.mark.parametrize("in_passes", [False, True])
def test_connected_components_of_chain_star_and_pairs(spark, request, in_passes):
    if in_passes:
        request.getfixturevalue("tiny_tasks")
    chain = [f"chain {i}" for i in Random(1).sample(range(120), 120)]
    edges = [
        *zip(chain, chain[1:]),
        *(("star hub", f"star {i}") for i in range(100)),
        *((f"pair{i} a", f"pair{i} b") for i in range(5)),
        ("alone", "alone"),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "string", "b": "string"}
    )
    components = group_rows_by(
        collect_rows(connected_components(edges_df)), lambda row: row["component"]
    )
    assert sorted(map(len, components.values())) == [2, 2, 2, 2, 2, 101, 120]
    for component_id, members in components.items():
        assert {row["node"].split()[0] for row in members} == {component_id.split()[0]}


def test_contraction_is_deterministic_regardless_of_edge_order(spark):
    """After executor loss, downstream tasks may read a mix of original and retried task output."""
    chain_df = spark.range(500).selectExpr("id AS a", "id + 1 AS b").repartition(1)
    attempts = [
        materialise_as_table(chain_df.sortWithinPartitions(F.hash("a", lit(n))))
        for n in range(2)
    ]
    first, second = (
        sorted(contract_within_partitions(edges_df, 0, 24).collect())
        for edges_df in attempts
    )
    assert first == second


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(10)
    for _ in range(4):
        df = materialise_as_table(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialise(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 5
    assert new_scratch_path(spark, "model").startswith(f"{checkpoint_dir}/model-")


def test_temporary_tables_clean_up_only_their_own_folder(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    retained_df = materialise_as_table(spark.range(3))
    with temporary_tables(spark) as write_temp_table:
        assert write_temp_table(retained_df).count() == 3 and list(
            checkpoint_dir.glob("temporary-*")
        )
    assert retained_df.count() == 3 and not list(checkpoint_dir.glob("temporary-*"))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
