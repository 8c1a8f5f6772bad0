"""Tokenisation with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

import json
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyweir.llm.arrays import Ragged, lengths_to_offsets, iter_chunk_slices

_ENCODE_CHUNK_BYTES = 1 << 22
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 16

EncodeBatches = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, Ragged]]
]


@dataclass(frozen=True)
class Vocabulary:
    """The path to a `tokenizers` JSON file, and the end-of-document token id.

    The file is read on the driver and broadcast to the executors.
    """

    path: str
    end_id: int

    @classmethod
    def named(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Create a vocabulary from the file `name` in `folder` (default: `$TOKENIZER_DIR`)."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), end_id)

    def encoder(self, spark: SparkSession) -> EncodeBatches:
        """Return an executor-side function that encodes `text`, yielding (sub-batch, ids) pairs."""
        definition = Path(self.path).read_text(encoding="utf-8")
        by_word = _encodes_words_independently(json.loads(definition))
        broadcast_state = spark.sparkContext.broadcast({"definition": definition})
        end_id = self.end_id

        def encode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
            # Workers reuse broadcast values across tasks, so the word cache stored here persists.
            worker_state = broadcast_state.value
            if "encoder" not in worker_state:
                worker_state["encoder"] = _CachingEncoder(
                    worker_state["definition"], by_word
                )
            for batch in batches:
                for row_slice in iter_chunk_slices(batch["text"], _ENCODE_CHUNK_BYTES):
                    ids = worker_state["encoder"].encode(batch["text"][row_slice])
                    terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                    yield batch[row_slice], Ragged.of_lengths(
                        terminated_ids, ids.lengths + 1
                    )

        return encode


def ids_crc32(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of token ids serialised as little-endian 32-bit integers."""

    def checksums(id_lists: pa.Array) -> pa.Array:
        rows = Ragged.of_lists(id_lists)
        rows = rows.with_values(rows.values.astype("<i4", copy=False))
        return pa.array([zlib.crc32(row) for row in rows], pa.int64())

    return arrow_udf(checksums, "long")(ids)


class _CachingEncoder:
    """A tokenizer with a bounded word cache. Produces the same ids as encoding whole texts."""

    def __init__(self, definition: str, by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_word:
            return self._encode_each(texts)
        data = Ragged.of_bytes(texts)
        starts = np.flatnonzero(_word_start_mask(data.values) | data.firsts)
        words = Ragged(data.values, np.append(starts, len(data.values))).to_binary()
        words = words.dictionary_encode()
        ids = Ragged.of_lists(self._look_up(words.dictionary).take(words.indices))
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, data.offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so keep the oldest entries and evict the rest.
            n_retained = _MAX_CACHED_WORDS // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words).to_lists()]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words as concatenated strings for speed, then split the ids by byte offset."""
        data = Ragged.of_bytes(words)
        starts = data.offsets[:-1]
        is_string_start = ~_word_start_mask(data.values)[starts]
        is_string_start[::_WORDS_PER_STRING] = True
        strings = Ragged(
            data.values, np.append(starts[is_string_start], len(data.values))
        ).to_binary()
        ids = self._encode_each(strings.cast(pa.string())).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), data.offsets),
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        rows = []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            strings = texts[start : start + _STRINGS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            rows += [np.array(encoding.ids, np.int32) for encoding in encodings]
        ids = np.concatenate([np.empty(0, np.int32), *rows])
        return Ragged.of_lengths(ids, np.fromiter(map(len, rows), np.int64))


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no tokens spanning word starts."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark the bytes before which the byte-level pre-tokenizer splits, regardless of context.

    These are a space or line feed after a character that cannot be whitespace, and a full stop or
    comma after an ASCII letter.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    # In UTF-8, non-ASCII whitespace only uses the lead bytes C2 and E1 to E3.
    after_non_whitespace = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 > 0xC2) & (prev2 < 0xE0))
        | (prev3 == 0xE0)
        | (prev3 > 0xE3)
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    return (is_whitespace & after_non_whitespace) | (is_punctuation & after_letter)
