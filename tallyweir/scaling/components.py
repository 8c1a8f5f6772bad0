"""Connected components by iterative graph contraction.

Each task processes its partition's edges in bounded chunks, contracting each local component into
the node with the lowest pseudo-random priority. If a node is assigned several roots, those roots
are connected in the next iteration. Both chains and stars shrink by at least a constant factor per
iteration (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018), until no edges remain.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, collect_set, explode, lit, xxhash64

from tallyweir.scaling.frames import get_group_limit, skew_aware_join
from tallyweir.scaling.workspace import materialise_as_table


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Compute the connected components of an undirected graph.

    `edges` has string or integer node ids in columns `a` and `b`. Returns `node` and `component`,
    the id of a representative node in that component. Nodes with only self-loops are omitted.
    """
    chunk_size = get_group_limit(edges.sparkSession)
    local_roots = contract_within_partitions(edges.where("a != b"), seed, chunk_size)
    roots = materialise_as_table(
        local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
    )
    leaders = roots.select("node", array_min("roots").alias("leader"))
    remaining_edges = roots.select(
        array_min("roots").alias("a"), explode("roots").alias("b")
    )
    remaining_edges = remaining_edges.where("a != b")
    edge_count = remaining_edges.count()
    if not edge_count:
        return leaders.withColumnRenamed("leader", "component")
    remaining_edges = remaining_edges.distinct().repartition(
        math.ceil(edge_count / chunk_size)
    )
    leader_components = connected_components(
        remaining_edges, seed + 1
    ).withColumnRenamed("node", "leader")
    labelled_nodes = skew_aware_join(leaders, leader_components, ["leader"])
    return materialise_as_table(
        labelled_nodes.selectExpr("node", "coalesce(component, leader) AS component")
    )


def contract_within_partitions(
    edges: DataFrame, seed: int, chunk_size: int
) -> DataFrame:
    """Return each `node` and its `root` within each partition-local chunk of about `chunk_size` edges.

    Edges are sorted within partitions so that a task retry produces the same chunks. Otherwise an
    edge's two endpoints could get their roots from different task attempts, losing the edge.
    """

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[node_indices] = np.concatenate(
            [chunk["priority_a"], chunk["priority_b"]]
        )
        priority_order = np.argsort(priorities)
        a, b = np.argsort(priority_order)[node_indices].reshape(2, -1)
        parents = np.arange(len(priority_order))
        while (a != b).any():
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            a, b = parents[a], parents[b]
        nodes = endpoints.dictionary.take(priority_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(parents)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield contract_chunk(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield contract_chunk(pa.Table.from_batches(buffer))

    priority_cols = [
        xxhash64(lit(seed), endpoint).alias(f"priority_{endpoint}")
        for endpoint in ("a", "b")
    ]
    node_type = edges.schema["a"].dataType.simpleString()
    sorted_edges = (
        edges.select("a", "b")
        .sortWithinPartitions("b", "a")
        .select("*", *priority_cols)
    )
    return sorted_edges.mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )
