"""Substring deduplication by iteratively doubling the window length.

A window can only be a duplicate if every shorter window inside it is. All windows are therefore
compared at a short length first, and only spans of duplicate windows advance to twice that
length. Most text is pruned at the first level, where a short hash is enough because false
positives only cost extra work. Levels that determine the output compare 64-bit hashes within
buckets assigned by a second hash.

Each task deduplicates its windows before the shuffle, so even a passage that appears in a third
of all documents does not create a hot bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from lotline.llm.arrays import iter_chunks, concat_ranges, find_run_starts
from lotline.llm.exchange import BLOCK_SCHEMA, Exchange, ExchangeConfig
from lotline.llm.frames import PassthroughColumns, document_id, text_or_empty
from lotline.llm.hashing import mix64, window_hashes
from lotline.llm.scratch import materialize
from lotline.llm.words import Words
from lotline.operators.lookup import Lookup

# Shorter windows repeat by chance too often to be useful for pruning.
_MIN_LEVEL_LENGTH = 4
_BYTES_PER_WORD = 6
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.binary(), "removed": _SPANS_TYPE})


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, config: ExchangeConfig = ExchangeConfig()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if, in the input, it has a smaller ``doc_id`` or starts earlier in the
    same document. Words are split on ASCII whitespace and compared without normalization. Each
    word is removed with its trailing whitespace, and the remaining text is unchanged. Adds
    ``removed``, the removed spans as end-exclusive word positions, and ``n_removed``, their total
    word count.

    Doubling stops at ``window``, since longer duplicates consist of such windows, or sooner if no
    candidates remain. Rows with a null id are not compared and pass through unchanged. Rows that
    share an id are treated as one document: none precedes another, and the same word positions
    are removed from each.
    """
    passthrough = PassthroughColumns(docs, doc_id=document_id(), text=text_or_empty())
    lengths = [window]
    while lengths[0] >= 2 * _MIN_LEVEL_LENGTH:
        lengths.insert(0, (lengths[0] + 1) // 2)
    levels = (
        _SearchLevel(n, shortest_span=window, later_only=n == window) for n in lengths
    )
    *_, (_, span_lookup) = _find_repeated_spans(passthrough.rows, levels, config)

    affected_text = when(isnotnull("spans"), col("text").cast("binary"))
    removal_result = arrow_udf(
        _remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE)
    )(affected_text, "spans")
    output_cols = {
        "text": expr("coalesce(string(cut.text), text)"),
        "removed": col("cut.removed"),
        "n_removed": expr(
            "aggregate(cut.removed, 0L, (n, span) -> n + span.end - span.start)"
        ),
    }
    deduped = (
        span_lookup.attach(passthrough.rows)
        .withColumn("cut", removal_result)
        .withColumns(output_cols)
    )
    return passthrough.restore(deduped, *output_cols)


def find_longest_repeats(
    docs: DataFrame, min_window: int = 5, config: ExchangeConfig = ExchangeConfig()
) -> DataFrame:
    """Estimate repeat lengths by doubling from ``min_window`` words until no candidates remain.

    Returns ``doc_id`` and ``window``, the largest tested length at which the document has a window
    that occurs at least twice in the corpus. Documents with no such window or no id are omitted.
    """

    def iter_levels(length: int) -> Iterator[_SearchLevel]:
        while True:
            yield _SearchLevel(length, shortest_span=length, later_only=False)
            length *= 2

    texts = docs.select(document_id().alias("doc_id"), text_or_empty().alias("text"))
    level_results = (
        span_lookup.table.select("doc_id", lit(level.length).alias("window"))
        for level, span_lookup in _find_repeated_spans(
            texts, iter_levels(min_window), config
        )
    )
    return (
        reduce(DataFrame.union, level_results)
        .groupBy("doc_id")
        .agg(F.max("window").alias("window"))
    )


@dataclass(frozen=True)
class _SearchLevel:
    """A single duplicate detection pass over windows of ``length`` words.

    Spans of duplicate windows are retained if they have at least ``shortest_span`` words. With
    ``later_only``, the first occurrence of a window does not count as a duplicate.
    """

    length: int
    shortest_span: int
    later_only: bool

    def repeats(
        self, candidates: DataFrame, n_windows: int, config: ExchangeConfig
    ) -> DataFrame:
        """Return the duplicate ``spans`` per ``doc_id``, searching only within ``candidates``."""
        is_prefilter = self.length < self.shortest_span
        position_fields = {"doc_id": np.int64, "start": np.int32}
        key_fields = {
            "key": np.uint32 if is_prefilter else np.uint64,
            "is_found": np.bool_,
        }
        window_exchange, doc_exchange = (
            Exchange(x, n_windows, config)
            for x in (key_fields | position_fields, position_fields)
        )

        def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunks(batch["text"]):
                    yield from window_exchange.send(
                        **self._windows(batch[chunk])
                    ).to_batches()

        def find_duplicates(records: np.ndarray) -> pa.Table:
            confirmed, pending = (
                records.compress(records["is_found"] == x) for x in (True, False)
            )
            _, is_duplicate = self._classify(
                pending["key"], pending["doc_id"], pending["start"]
            )
            duplicates = np.concatenate([confirmed, pending.compress(is_duplicate)])
            partition_hashes = mix64(duplicates["doc_id"].astype(np.uint64))
            return doc_exchange.send(
                partition_hashes, doc_id=duplicates["doc_id"], start=duplicates["start"]
            )

        # Sort the input so that a retried task produces identical output.
        windows = candidates.sortWithinPartitions("doc_id", "text").mapInArrow(
            emit_windows, BLOCK_SCHEMA
        )
        positions = window_exchange.deliver(windows, find_duplicates, BLOCK_SCHEMA)
        schema = f"doc_id long, spans {from_arrow_type(_SPANS_TYPE).simpleString()}"
        return doc_exchange.deliver(positions, self._spans, schema)

    def _windows(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Build one record per distinct window, plus one per duplicate found within the batch."""
        words = Words.of(batch["text"])
        spans = batch["spans"].flatten()
        texts = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        span_starts = spans.field("start").to_numpy()
        span_ends = np.minimum(
            spans.field("end").to_numpy(), np.diff(words.bounds)[texts]
        )
        counts = np.maximum(span_ends - span_starts - self.length + 1, 0)
        starts = concat_ranges(span_starts, counts)
        doc_ids = batch["doc_id"].to_numpy()[texts].repeat(counts)
        positions = starts + words.bounds[texts].repeat(counts)
        hashes = words.hashes()
        keys, partition_hashes = (
            window_hashes(x, self.length)[positions] for x in (hashes, mix64(hashes))
        )

        first_idx, is_duplicate = self._classify(keys, doc_ids, starts)
        dup_idx = np.flatnonzero(is_duplicate)
        output_idx = np.concatenate([first_idx, dup_idx])
        return {
            "route": np.concatenate(
                [
                    partition_hashes[first_idx],
                    mix64(partition_hashes[dup_idx] + dup_idx.astype(np.uint64)),
                ]
            ),
            "key": np.pad(keys[first_idx], (0, len(dup_idx))),
            "is_found": np.arange(len(output_idx)) >= len(first_idx),
            "doc_id": doc_ids[output_idx],
            "start": starts[output_idx],
        }

    def _classify(
        self, keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each key's first occurrence and a mask of duplicate windows."""
        order = np.argsort(keys)
        group_sizes = np.diff(find_run_starts(keys[order]), append=len(keys))
        shared_idx, group_sizes = (
            order[np.repeat(group_sizes > 1, group_sizes)],
            group_sizes[group_sizes > 1],
        )
        group_starts = np.cumsum(group_sizes) - group_sizes

        def is_group_min(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
            masked_values = np.where(mask, values, np.iinfo(values.dtype).max)
            return mask & (
                values
                == np.minimum.reduceat(masked_values, group_starts).repeat(group_sizes)
            )

        is_first = is_group_min(
            starts[shared_idx], is_group_min(doc_ids[shared_idx], np.True_)
        )
        has_later = np.logical_or.reduceat(~is_first, group_starts).repeat(group_sizes)
        is_representative = np.ones(len(keys), bool)
        is_duplicate = np.zeros(len(keys), bool)
        is_representative[shared_idx] = is_group_min(shared_idx, is_first)
        is_duplicate[shared_idx] = ~is_first if self.later_only else has_later
        return np.flatnonzero(is_representative), is_duplicate

    def _spans(self, positions: np.ndarray) -> pa.Table:
        """Merge windows with consecutive start positions into word spans."""
        encoded_ids = pa.array(positions["doc_id"]).dictionary_encode()
        sorted_positions = np.sort(
            encoded_ids.indices.to_numpy().astype(np.int64) << 32 | positions["start"]
        )
        run_starts = np.flatnonzero(np.diff(sorted_positions, prepend=-2) > 1)
        starts = sorted_positions[run_starts]
        ends = np.maximum.reduceat(sorted_positions, run_starts) + self.length
        meets_min_length = ends - starts >= self.shortest_span
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]
        doc_offsets = find_run_starts(starts >> 32)
        bounds = [starts.astype(np.int32), ends.astype(np.int32)]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.table(
            {
                "doc_id": encoded_ids.dictionary.take(starts[doc_offsets] >> 32),
                "spans": pa.ListArray.from_arrays(
                    np.append(doc_offsets, len(spans)), spans
                ),
            }
        )


def _find_repeated_spans(
    docs: DataFrame, levels: Iterator[_SearchLevel], config: ExchangeConfig
) -> Iterator[tuple[_SearchLevel, Lookup]]:
    """Yield each level with its duplicate spans, stopping after the first level that has none."""
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    full_span = expr(f"array(named_struct('start', 0, 'end', {2**31 - 1}))")
    candidates = texts.withColumn("spans", full_span)
    n_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    for level in levels:
        duplicates = materialize(level.repeats(candidates, n_words, config), "repeats")
        span_lookup = Lookup(duplicates, ["doc_id"])
        yield level, span_lookup
        if not span_lookup.n_rows:
            return
        candidates = span_lookup.attach(texts, "inner")
        n_words = (
            duplicates.selectExpr("inline(spans)")
            .selectExpr("sum(end - start)")
            .first()[0]
        )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts, spans.to_pylist(), strict=True)
    return pa.array(
        [_remove_spans(text.as_py(), x) if x else (None, []) for text, x in pairs],
        _REMOVAL_RESULT_TYPE,
    )


def _remove_spans(
    text: bytes, spans: list[dict]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the words in ``spans``, which must be sorted, and return the text and merged spans."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    span_bounds: list[int] = []
    for span in spans:
        start, end = span["start"], min(span["end"], len(word_offsets) - 1)
        if span_bounds and start <= span_bounds[-1]:
            span_bounds[-1] = end
        elif start < end:
            span_bounds += [start, end]
    segment_bounds = [0, *word_offsets[span_bounds], len(text)]
    segments = (
        text[start:end]
        for start, end in zip(segment_bounds[::2], segment_bounds[1::2], strict=True)
    )
    return b"".join(segments), list(
        zip(span_bounds[::2], span_bounds[1::2], strict=True)
    )
