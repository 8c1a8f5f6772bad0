"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of `min_bytes` bytes. A suffix array over the whole corpus does not fit on
one machine, so the suffixes are partitioned such that equal windows are always compared:

1. Documents are hash-partitioned into *blocks*. Each window selects an *anchor*, a substring that
   depends only on the window's content. Each block reports its distinct anchors.
2. An anchor found in only one document cannot be part of a duplicate window. Every other anchor is
   assigned to a *shard* by the position of its first occurrence. The anchors of a passage share
   that position, so the passage is shuffled as one contiguous span.
3. Each shard sorts the suffixes of its passages, one bucket at a time (see `suffix_array`). Equal
   windows are then adjacent, and all except those of the lowest `doc_id` are marked for removal.
4. A hot anchor, shared by many documents, is salted across several shards. The few windows left
   unmarked there are repartitioned by their full content and sorted again, with about a thousandth
   as many salts each round, until none remain.

Hashes only determine where bytes are compared, so the result is exact.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.llm import arrays
from tallyweir.llm.arrays import (
    Ragged,
    mark_group_starts,
    get_group_extents,
    mix64,
    expand_ranges,
)
from tallyweir.llm.corpus import (
    column_named,
    compute_num_groups,
    filter_valid_doc_ids,
    apply_per_cogroup,
    apply_per_group,
    sanitize_utf8,
)
from tallyweir.llm.suffix_array import SuffixSorter

# Anchors are shuffled as packed arrays, one row per block and anchor bucket.
_REPORT_FIELDS = {"anchor": np.uint32, "place": np.uint16, "documents": np.uint32}
_ROUTE_FIELDS = {"anchor": np.uint32, "home": np.uint32, "salt_bits": np.int8}
# A document span: a candidate to check if `passage` is set, a confirmed duplicate if it is null.
_SPANS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "passage": pa.binary(),
        "salt_bits": pa.int8(),
    }
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_POSITION_UNIT_BYTES = 4096


@dataclass(frozen=True)
class PartitionSizes:
    """Partition size settings. These affect memory use and speed, never the result."""

    block_bytes: int = 8 << 20
    shard_bytes: int = 2 << 20
    bucket_suffixes: int = 1 << 16
    documents_per_salt: int = 1024

    def salt_bits(self, doc_counts: np.ndarray | int) -> np.ndarray:
        """Return the number of salt bits needed to partition the given number of documents."""
        n_salts = np.maximum(doc_counts / max(self.documents_per_salt, 2), 1)
        return np.ceil(np.log2(n_salts)).astype(np.int8)


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Remove every `min_bytes` substring that also occurs in a document with a lower `doc_id`.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are always
    computed on the original input. Repeats confined to a single document are kept. With
    `whole_characters`, spans are extended to character boundaries so the output is valid UTF-8.

    Returns one row per document with `doc_id`, `n_bytes`, `removed` (maximal `[start, end)` spans)
    and `kept` (the remaining bytes), followed by the other input columns, excluding `text` and any
    with those names. Null text is treated as empty. Rows with a null `doc_id` are dropped; for
    duplicate ids, the row with the greatest text is used. Empty input returns no rows. Each text
    must fit in a task's memory.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = documents.sparkSession
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = struct(
        *map(column_named, documents.drop("text", *result_schema.names).columns)
    )
    valid_df = filter_valid_doc_ids(documents).select(
        "doc_id",
        coalesce("text", lit("")).cast("binary").alias("text"),
        passthrough.alias("others"),
    )
    passthrough_field = valid_df.schema["others"]
    if not passthrough_field.dataType.names:
        valid_df = valid_df.drop("others")
    n_docs, total_bytes = valid_df.agg(
        F.count("*"), F.sum(octet_length("text") + 8)
    ).first()
    n_blocks = compute_num_groups(spark, total_bytes or 0, sizes.block_bytes)
    n_shards = compute_num_groups(spark, total_bytes or 0, sizes.shard_bytes)
    tasks = _DedupTasks(min_bytes, whole_characters, sizes, n_blocks, n_shards)

    # All three consumers of the blocks reuse a single shuffle of the texts.
    block = pmod(xxhash64("doc_id"), lit(n_blocks))
    blocks_df = valid_df.withColumn("block", block)
    spans_schema = from_arrow_schema(_SPANS_SCHEMA)
    reports_df = apply_per_group(
        blocks_df, "block", tasks.report, _build_packet_schema(_REPORT_FIELDS)
    )
    routes_df = apply_per_group(
        reports_df, "bucket", tasks.route, _build_packet_schema(_ROUTE_FIELDS)
    )
    spans_df = apply_per_cogroup(blocks_df, routes_df, "block", tasks.cut, spans_schema)
    while n_docs > 1:
        spans_df = apply_per_group(spans_df, "shard", tasks.judge, spans_schema)
        # After each round, a window remains in at most one document per salt.
        n_docs = 1 << int(sizes.salt_bits(n_docs))
    duplicates_df = spans_df.select("doc_id", "start", "end", block.alias("block"))
    output_schema = (
        result_schema.add(passthrough_field)
        if "others" in valid_df.columns
        else result_schema
    )
    cleaned_df = apply_per_cogroup(
        blocks_df, duplicates_df, "block", tasks.remove, output_schema
    )
    return cleaned_df.select(
        ["others.*" if name == "others" else name for name in cleaned_df.columns]
    )


def drop_repeated_passages(
    documents: DataFrame, min_bytes: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Return the documents with all their columns and repeated passages removed from `text`.

    Uses `remove_repeated_passages` with spans extended to whole characters, and handles null or
    duplicate `doc_id` values the same way. Documents whose text is removed entirely are dropped,
    while text that was already null or empty is preserved. Other columns pass through unchanged,
    regardless of their names.
    """
    blanked_row = struct("*").withField("text", when(col("text").isNotNull(), ""))
    nested_df = documents.select(
        "doc_id", sanitize_utf8().alias("text"), blanked_row.alias("row")
    )
    cleaned_df = remove_repeated_passages(
        nested_df, min_bytes, whole_characters=True, sizes=sizes
    )
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    retained_df = cleaned_df.where("n_bytes = 0 OR length(kept) > 0")
    return retained_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a document that share an anchor."""

    start: np.ndarray
    windows: np.ndarray
    # The upper 32 bits hold the anchor's bucket; the lower 32 hold additional hash bits.
    anchor: np.ndarray


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side functions that each process one block, bucket or shard."""

    window: int
    whole_characters: bool
    sizes: PartitionSizes
    n_buckets: int
    n_shards: int

    def report(self, block: pa.Table) -> pa.Table:
        """Return a block's distinct anchors with the first position and document count of each."""
        block = _deduplicate_by_doc_id(block)
        runs = self._runs(block["text"])
        order = np.argsort(runs.anchor, kind="stable")
        anchors = runs.anchor[order]
        starts = runs.start[order]
        rows = Ragged.of_bytes(block["text"]).row_at(runs.start)[order]
        group_starts = np.flatnonzero(mark_group_starts(anchors))
        return _encode_packets(
            _REPORT_FIELDS,
            block=np.full(len(group_starts), block["block"][0].as_py()),
            anchor=anchors[group_starts],
            place=starts[group_starts] // _POSITION_UNIT_BYTES,
            documents=np.add.reduceat(mark_group_starts(anchors, rows), group_starts),
        )

    def route(self, reports: pa.Table) -> pa.Table:
        """Return each block's base shard and salt bits for anchors found in multiple documents."""
        entries = _decode_packets(reports, _REPORT_FIELDS)
        unique_anchors, anchor_idx = np.unique(entries["anchor"], return_inverse=True)
        first_positions = np.full(len(unique_anchors), np.iinfo(np.int64).max)
        np.minimum.at(
            first_positions, anchor_idx, entries["block"] << 16 | entries["place"]
        )
        doc_counts = np.bincount(anchor_idx, entries["documents"])[anchor_idx]
        shared_idx = np.flatnonzero(doc_counts > 1)
        return _encode_packets(
            _ROUTE_FIELDS,
            block=entries["block"][shared_idx],
            anchor=entries["anchor"][shared_idx],
            home=mix64(first_positions[anchor_idx[shared_idx]]) % self.n_shards,
            salt_bits=self.sizes.salt_bits(doc_counts[shared_idx]),
        )

    def cut(self, block: pa.Table, routes: pa.Table) -> pa.Table:
        """Extract a block's candidate duplicate passages, each keyed by its target shard."""
        if not len(routes):
            return _SPANS_SCHEMA.empty_table()
        block = _deduplicate_by_doc_id(block)
        routing = _decode_packets(routes, _ROUTE_FIELDS)
        texts = Ragged.of_bytes(block["text"])
        runs = self._runs(block["text"])
        route_idx = pc.index_in(runs.anchor, value_set=pa.array(routing["anchor"]))
        shared_idx = np.flatnonzero(route_idx.is_valid())
        route_idx = route_idx.drop_null().to_numpy()
        starts = runs.start[shared_idx]
        window_counts = runs.windows[shared_idx]
        rows = texts.row_at(starts)
        doc_ids = block["doc_id"].to_numpy()[rows]
        salt_bits = routing["salt_bits"][route_idx]
        shards = self._shards(routing["home"][route_idx], doc_ids, salt_bits)
        skipped_bytes = starts - arrays.lengths_to_offsets(window_counts)[:-1]
        group_starts = np.flatnonzero(
            mark_group_starts(shards, salt_bits, rows, skipped_bytes)
        )
        lengths = np.add.reduceat(window_counts, group_starts) + self.window - 1
        span_starts = starts[group_starts] - texts.offsets[rows[group_starts]]
        passages = _extract_substrings(texts.values, starts[group_starts], lengths)
        columns = [
            shards[group_starts],
            doc_ids[group_starts],
            span_starts,
            span_starts + lengths,
            passages,
        ]
        return pa.table([*columns, salt_bits[group_starts]], schema=_SPANS_SCHEMA)

    def judge(self, spans: pa.Table) -> pa.Table:
        """Resolve a shard's candidates into spans to remove and windows needing another round."""
        confirmed = spans.filter(spans["passage"].is_null()).cast(_SPANS_SCHEMA)
        candidates = spans.filter(spans["passage"].is_valid())
        if not len(candidates):
            return confirmed
        texts = Ragged.of_bytes(candidates["passage"])
        doc_ids = candidates["doc_id"].to_numpy()
        shifts = candidates["start"].to_numpy() - texts.offsets[:-1]
        is_window = np.ones(len(texts.values), bool)
        for tail_length in range(1, self.window):
            is_window[texts.offsets[1:] - tail_length] = False
        is_duplicate = self._repeated_windows(texts, doc_ids, is_window)

        starts, window_counts = texts.with_values(is_duplicate).runs()
        rows = starts.rows
        span_starts = starts.values + shifts[rows]
        columns = [mix64(doc_ids[rows]) % self.n_shards, doc_ids[rows], span_starts]
        columns += [
            span_starts + window_counts + self.window - 1,
            pa.nulls(len(rows)),
            pa.nulls(len(rows)),
        ]
        duplicates = pa.table(columns, schema=_SPANS_SCHEMA)

        salt_bits = candidates["salt_bits"].to_numpy()
        unresolved = np.flatnonzero(
            is_window & ~is_duplicate & np.repeat(salt_bits > 0, texts.lengths)
        )
        rows = texts.row_at(unresolved)
        lengths = np.full(len(unresolved), self.window)
        span_starts = unresolved + shifts[rows]
        salt_bits = self.sizes.salt_bits(2.0 ** salt_bits[rows])
        hashes = arrays.hash_spans(texts.values, unresolved, lengths)
        columns = [
            self._shards(hashes, doc_ids[rows], salt_bits),
            doc_ids[rows],
            span_starts,
            span_starts + lengths,
        ]
        columns += [_extract_substrings(texts.values, unresolved, lengths), salt_bits]
        return pa.concat_tables(
            [confirmed, duplicates, pa.table(columns, schema=_SPANS_SCHEMA)]
        )

    def remove(self, block: pa.Table, spans: pa.Table) -> pa.Table:
        """Return a block's documents with the given spans removed."""
        block = _deduplicate_by_doc_id(block)
        texts = Ragged.of_bytes(block["text"])
        doc_offsets = texts.offsets[
            np.searchsorted(block["doc_id"].to_numpy(), spans["doc_id"])
        ]
        starts = doc_offsets + spans["start"].to_numpy()
        ends = doc_offsets + spans["end"].to_numpy()
        if self.whole_characters:
            is_continuation = np.append(
                (texts.values & 0xC0 == 0x80) & ~texts.firsts, False
            )
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        is_removed = texts.with_values(
            _span_coverage_mask(len(texts.values), starts, ends)
        )
        runs, lengths = is_removed.runs()
        span_starts = runs.values - texts.offsets[runs.rows]
        removed_spans = pa.StructArray.from_arrays(
            [span_starts, span_starts + lengths], ["start", "end"]
        )
        kept_lengths = texts.lengths - runs.with_values(lengths).reduce(np.add)
        columns = {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "removed": runs.to_lists(removed_spans),
            "kept": Ragged.of_lengths(
                texts.values[~is_removed.values], kept_lengths
            ).to_binary(),
        }
        if "others" in block.column_names:
            columns["others"] = block["others"]
        return pa.table(columns)

    def _repeated_windows(
        self, texts: Ragged, doc_ids: np.ndarray, is_window: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows whose suffix array interval contains a lower `doc_id`."""
        sorter = SuffixSorter(texts.values)
        is_duplicate = np.zeros(len(is_window), bool)
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(
            np.min_scalar_type(len(doc_ids))
        )
        rank_by_position = np.repeat(doc_ranks, texts.lengths)
        # A bucket's last interval may continue in the next, so carry over one representative window.
        carryover, pending = np.empty(0, np.int64), []
        for bucket in sorter.buckets(is_window, self.sizes.bucket_suffixes):
            positions = np.concatenate([carryover, bucket])
            starts, counts = get_group_extents(
                sorter.prefix_changes(positions, self.window)
            )
            ranks = rank_by_position[positions]
            is_later = ranks > np.repeat(np.minimum.reduceat(ranks, starts), counts)
            is_duplicate[
                np.concatenate([positions[is_later], *(pending if is_later[0] else [])])
            ] = True
            if is_later[0] or len(starts) > 1:
                pending = []
            pending.append(positions[starts[-1] :][~is_later[starts[-1] :]])
            carryover = pending[-1][:1]
        return is_duplicate

    def _shards(
        self, base_keys: np.ndarray, doc_ids: np.ndarray, salt_bits: np.ndarray
    ) -> np.ndarray:
        salts = mix64(doc_ids) % (1 << salt_bits.astype(np.uint64))
        return (base_keys + salts) % self.n_shards

    def _runs(self, column: pa.ChunkedArray) -> _AnchorRuns:
        """Select an anchor for every window by mod-sampling (Groot Koerkamp and Pibiri, 2024).

        The anchor's offset is that of the window's lowest-hashing 8-byte substring (t-mer), modulo
        the number of candidate anchors. Adjacent windows usually select the same anchor.
        """
        texts = Ragged.of_bytes(column)
        window = self.window
        tmer_bytes = min(8, window)
        n_candidates = (window - tmer_bytes) // 2 + 1
        words = arrays.sliding_uint64(texts.values, window)
        chunk_runs = []
        for base in range(0, len(texts.values) + 1, arrays.CHUNK_BYTES // 8):
            count = min(arrays.CHUNK_BYTES // 8, len(texts.values) - base)
            tmers = (
                words[base : base + count + window - tmer_bytes]
                & arrays.LOW_BYTE_MASKS[tmer_bytes]
            )
            positions = np.arange(count, dtype=np.int32)
            anchor_starts = (
                positions
                + (_sliding_argmin(tmers, window - tmer_bytes + 1) - positions)
                % n_candidates
            )
            is_run_start = mark_group_starts(anchor_starts)
            bounds = np.searchsorted(texts.offsets, [base, base + count])
            is_run_start[texts.offsets[slice(*bounds)] - base] = True
            starts, window_counts = get_group_extents(is_run_start)
            max_windows = (
                texts.offsets[texts.row_at(base + starts) + 1]
                - (base + starts)
                - window
                + 1
            )
            starts = starts[max_windows > 0]
            window_counts = np.minimum(window_counts, max_windows)[max_windows > 0]
            chunk = texts.values[base : base + count + window]
            lengths = np.full(len(starts), window - n_candidates + 1)
            hashes = arrays.hash_spans(chunk, anchor_starts[starts], lengths)
            anchors = (hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF
            chunk_runs.append((base + starts, window_counts, anchors))
        return _AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of `width` values."""
    keys = (values * arrays.GOLDEN_RATIO_64) >> 32 << 32 | np.arange(
        len(values), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.int32)


def _deduplicate_by_doc_id(block: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        block, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    return block.take(order[mark_group_starts(block["doc_id"].to_numpy()[order])])


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.ChunkedArray:
    splits = np.flatnonzero(
        mark_group_starts(arrays.lengths_to_offsets(lengths)[:-1] // arrays.CHUNK_BYTES)
    )[1:]
    chunks = zip(np.split(starts, splits), np.split(lengths, splits))
    return pa.chunked_array(
        [
            Ragged.of_lengths(data[expand_ranges(offsets, sizes)], sizes).to_binary()
            for offsets, sizes in chunks
        ]
    )


def _span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any span."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=size
    )
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)


def _build_packet_schema(fields: dict[str, type]) -> str:
    return ", ".join(
        ["block long", "bucket long", *(f"{name} binary" for name in fields)]
    )


def _encode_packets(
    fields: dict[str, type], block: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same block and bucket into one row."""
    buckets = (columns["anchor"] >> 32).astype(np.int64)
    group_starts = np.flatnonzero(mark_group_starts(block, buckets))
    offsets = np.append(group_starts, len(block))
    packed = {
        name: Ragged(columns[name].astype(dtype), offsets).to_binary()
        for name, dtype in fields.items()
    }
    return pa.table(
        {"block": block[group_starts], "bucket": buckets[group_starts], **packed}
    )


def _decode_packets(
    packets: pa.Table, fields: dict[str, type]
) -> dict[str, np.ndarray]:
    packed = {
        name: Ragged.of_bytes(packets[name], dtype) for name, dtype in fields.items()
    }
    columns = {name: rows.values for name, rows in packed.items()}
    counts = packed["anchor"].lengths
    buckets = np.repeat(packets["bucket"].to_numpy().astype(np.uint64), counts)
    blocks = np.repeat(packets["block"].to_numpy(), counts)
    return {**columns, "block": blocks, "anchor": buckets << 32 | columns["anchor"]}
