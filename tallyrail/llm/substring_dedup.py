"""Exact substring deduplication using super-k-mer partitioning, as in k-mer counters.

A window's *minimiser* is its short n-gram with the smallest hash, so identical windows have the
same minimiser. Consecutive windows usually share one, and each such run, a super-k-mer, is shuffled
to the minimiser's bucket as a single string. Each word is therefore shuffled about three times
rather than once per window. Within a bucket, windows are grouped by sorting and then compared word
for word, so hash collisions cannot cause false removals.

Two measures limit bucket skew, even when one passage makes up a third of the corpus. First,
frequent n-grams rank last as minimisers, and a window with only frequent n-grams is partitioned by
a hash of all its words. Second, identical super-k-mers are deduplicated map-side: only the earliest
is shuffled, and the rest are marked as duplicates immediately.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.arrays import (
    GOLDEN_GAMMA,
    as_list,
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from tallyrail.llm.parcels import PayloadCodec, fit_dictionary
from tallyrail.llm.tables import document_key, unique_column_name
from tallyrail.llm.words import (
    PROFILE_FRACTION,
    NgramProfile,
    WordBatch,
    profile_ngrams,
)
from tallyrail.llm.workers import (
    apply_to_texts,
    map_batches,
    release_memory_after,
    text_chunks,
)
from tallyrail.operators.parsing import with_computed
from tallyrail.operators.partitioning import shuffle_partitions
from tallyrail.sources.workspace import materialize

WINDOW_WORDS = 13
MINIMISER_WORDS = 4
WINDOWS_PER_BUCKET = 600_000

# A span array (``places``) has one row per field below and one column per word span.
_SPAN_COLUMNS = ("doc_id", "text_hash", "start", "stop")
_REMOVAL_RESULT_SCHEMA = "rest string, n_words long, n_removed long, removed array<struct<start long, stop long>>"
_FREQUENT_FLAG = np.uint64(1 << 63)
_MAX_BUFFER_BYTES = 24 * 2**20
_UNPACKED_BYTES = 16 * 2**20
_PAYLOADS_PER_BATCH = 256


class _SuperKmers(NamedTuple):
    """Super-k-mers as space-separated, newline-terminated strings, with their source spans."""

    strings: pa.Array
    places: np.ndarray

    def take(self, rows: np.ndarray) -> "_SuperKmers":
        return _SuperKmers(self.strings.take(rows), self.places[:, rows])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    profile_fraction: float = PROFILE_FRACTION,
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs under a smaller ``doc_id``.

    Returns one row per input row, adding ``n_words`` (before removal), ``n_removed`` and
    ``removed`` (the removed word ranges). Existing columns with these names are overwritten and all
    others are preserved. The text around a removed span is joined with a newline if the removed
    text contained one, and with a space otherwise.

    Null texts, empty texts and texts shorter than a window are unchanged. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Texts
    are never truncated, regardless of length.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "found")
    spans = materialize(
        find_repeated_spans(docs, window, profile_fraction)
        .groupBy(F.struct("doc_id", "text_hash").alias(key_col))
        .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(spans_col))
    )
    # Use a shuffle hash join to avoid sorting the texts.
    df = docs.withColumn(key_col, document_key()).join(
        spans.hint("shuffle_hash"), key_col, "left"
    )
    result_col = unique_column_name(df, "cut")
    df = with_computed(
        df,
        result_col,
        apply_to_texts(_cut, _REMOVAL_RESULT_SCHEMA, F.col("text"), F.col(spans_col)),
    )
    results = {
        name: F.col(result_col)[name] for name in ("n_words", "n_removed", "removed")
    }
    cleaned_text = F.coalesce(F.col(result_col)["rest"], "text")
    return df.withColumns({"text": cleaned_text, **results}).drop(
        key_col, spans_col, result_col
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    profile_fraction: float = PROFILE_FRACTION,
) -> DataFrame:
    """Find word spans ``[start, stop)`` that duplicate text in an earlier document.

    Spans may overlap. ``doc_id`` and ``text_hash`` identify the document containing each span.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(document_key().alias("key"), "text")
    profile = profile_ngrams(texts, min(MINIMISER_WORDS, window), profile_fraction)
    n_partitions = shuffle_partitions(spark)
    n_buckets = n_partitions * max(
        1, math.ceil(profile.words / WINDOWS_PER_BUCKET / n_partitions)
    )
    profile_bc = spark.sparkContext.broadcast(profile)
    dictionary_bc = spark.sparkContext.broadcast(fit_dictionary(texts))

    def partition_kmers(batches):
        codec = PayloadCodec(dictionary_bc.value)
        parts = (
            _extract_super_kmers(chunk, window, profile_bc.value)
            for chunk in text_chunks(batches)
        )
        while combined := _concat_next_parts(parts):
            yield from _encode_bucket_payloads(*combined, n_buckets, codec)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PayloadCodec(dictionary_bc.value)
        for spans in release_memory_after(
            _find_repeats_in_bucket(batches, window, codec)
        ):
            yield pa.record_batch(list(spans), names=_SPAN_COLUMNS)

    payloads = map_batches(
        texts.select("key.*", "text"),
        partition_kmers,
        "bucket int, strings binary, places binary",
    )
    by_bucket = payloads.repartitionById(n_partitions, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        find_duplicates, ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    )


def _extract_super_kmers(
    chunk: pa.RecordBatch, window: int, profile: NgramProfile
) -> tuple[_SuperKmers, np.ndarray]:
    """Split texts into super-k-mers and return them with their minimisers."""
    words = WordBatch(chunk["text"])
    starts = np.flatnonzero(words.remaining >= window)
    minimisers = _compute_minimisers(words, starts, window, profile)
    run_starts, run_lengths = find_runs(minimisers, words.owners[starts])
    kmer_starts = starts[run_starts]
    lengths = run_lengths + window - 1
    word_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths),
        words.values.take(concat_ranges(kmer_starts, lengths)),
    )
    doc_idx = words.owners[kmer_starts]
    start = kmer_starts - words.offsets[doc_idx]
    doc_keys = [chunk[name].to_numpy()[doc_idx] for name in _SPAN_COLUMNS[:2]]
    space, newline, empty = pa.array([" ", "\n", ""], words.values.type)
    lines = pc.binary_join_element_wise(
        pc.binary_join(word_lists, space), newline, empty
    )
    strings = lines.cast(pa.large_binary())
    return (
        _SuperKmers(strings, np.stack([*doc_keys, start, start + lengths])),
        minimisers[run_starts],
    )


def _compute_minimisers(
    words: WordBatch, starts: np.ndarray, window: int, profile: NgramProfile
) -> np.ndarray:
    ngram_size = min(MINIMISER_WORDS, window)
    hashes = words.ngram_hashes(ngram_size)
    ranks = (hashes >> 1) | (profile.levels(hashes) > 0) * _FREQUENT_FLAG
    min_ranks = ranks.copy()
    for offset in range(1, window - ngram_size + 1):
        np.minimum(min_ranks[:-offset], ranks[offset:], out=min_ranks[:-offset])
    min_ranks = min_ranks[starts]
    all_frequent = min_ranks >= _FREQUENT_FLAG
    min_ranks[all_frequent] = _combine_hashes(
        hashes, starts[all_frequent], window - ngram_size + 1
    )
    return min_ranks


def _combine_hashes(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    combined = hashes[starts]
    for offset in range(1, count):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset:][starts]
    return combined


def _deduplicate_kmers(kmers: _SuperKmers) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of super-k-mers still to be checked and the spans of known duplicates."""
    codes = pc.rank(kmers.strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    is_duplicate = _has_earlier_document(codes, kmers.places[0])
    # Duplicate input rows only need to be checked once.
    is_seen = pd.DataFrame(kmers.places[:3].T).duplicated().to_numpy(bool)
    return (
        np.flatnonzero(~is_duplicate & ~is_seen),
        kmers.places[:, is_duplicate & ~is_seen],
    )


def _has_earlier_document(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    return doc_ids > min_doc_ids[groups]


def _concat_next_parts(
    parts: Iterator[tuple[_SuperKmers, np.ndarray]],
) -> tuple[_SuperKmers, np.ndarray] | None:
    """Buffer and concatenate the next parts, since larger payloads compress better."""
    buffer, size = [], 0
    while size < _MAX_BUFFER_BYTES and (part := next(parts, None)):
        buffer.append((*part[0], part[1]))
        size += part[0].strings.nbytes + part[0].places.nbytes
    if not buffer:
        return None
    strings, spans, minimisers = zip(*buffer, strict=True)
    return _SuperKmers(pa.concat_arrays(strings), np.hstack(spans)), np.concatenate(
        minimisers
    )


def _encode_bucket_payloads(
    kmers: _SuperKmers, minimisers: np.ndarray, n_buckets: int, codec: PayloadCodec
) -> Iterator[pa.RecordBatch]:
    """Emit one compressed row per bucket, plus one with null ``strings`` for known duplicates."""
    schema = pa.schema(
        {"bucket": pa.int32(), "strings": pa.binary(), "places": pa.binary()}
    )
    pending, duplicates = _deduplicate_kmers(kmers)
    bucket_ids = mix64(minimisers) % np.uint64(n_buckets)
    order = pending[np.argsort(bucket_ids[pending], kind="stable")]
    boundaries = np.append(find_runs(bucket_ids[order])[0], len(order))
    for batch_start in range(0, len(boundaries) - 1, _PAYLOADS_PER_BATCH):
        batch_bounds = boundaries[batch_start : batch_start + _PAYLOADS_PER_BATCH + 1]
        strings, spans = kmers.take(order[batch_bounds[0] : batch_bounds[-1]])
        (data, offsets), rows = to_byte_buffer(strings), batch_bounds - batch_bounds[0]
        columns = [
            bucket_ids[order[batch_bounds[:-1]]].astype(np.int32),
            [
                codec.pack_text(data[start:stop])
                for start, stop in pairwise(offsets[rows].tolist())
            ],
            codec.pack_numbers(spans, rows[1:-1].tolist()),
        ]
        yield pa.record_batch(columns, schema=schema)
    if duplicates.size:
        arbitrary_bucket = int(duplicates[0].sum()) % n_buckets
        yield pa.record_batch(
            [[arbitrary_bucket], [None], codec.pack_numbers(_merged(duplicates))],
            schema,
        )


def _find_repeats_in_bucket(
    batches: Iterable[pa.RecordBatch], window: int, codec: PayloadCodec
) -> Iterator[np.ndarray]:
    """Yield a bucket's duplicate spans, deduplicating payloads incrementally to limit memory."""
    lines, spans, unpacked_bytes = [], [], 0

    def deduplicate_buffer() -> tuple[_SuperKmers, np.ndarray]:
        data = np.frombuffer(b"".join(lines), np.uint8)
        offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        kmers = _SuperKmers(from_byte_buffer(data, offsets), np.hstack(spans))
        pending, duplicates = _deduplicate_kmers(kmers)
        return kmers.take(pending), duplicates

    for batch in batches:
        for packed_text, packed_spans in zip(
            as_list(batch["strings"]), as_list(batch["places"]), strict=True
        ):
            payload_spans = codec.unpack_numbers(packed_spans, len(_SPAN_COLUMNS))
            if packed_text is None:
                yield payload_spans
                continue
            lines.append(codec.unpack_text(packed_text))
            spans.append(payload_spans)
            unpacked_bytes += len(lines[-1])
            if unpacked_bytes > _UNPACKED_BYTES:
                kmers, duplicates = deduplicate_buffer()
                yield duplicates
                lines, spans, unpacked_bytes = (
                    [to_byte_buffer(kmers.strings)[0]],
                    [kmers.places],
                    0,
                )
    if lines:
        kmers, duplicates = deduplicate_buffer()
        yield np.hstack([duplicates, _find_repeated_windows(kmers, window)])


def _find_repeated_windows(kmers: _SuperKmers, window: int) -> np.ndarray:
    """Find duplicate windows by sorting on a hash, then comparing words where hashes match."""
    words = WordBatch(kmers.strings.view(pa.large_string()))
    _, codes = words.encoded
    starts = concat_ranges(words.offsets[:-1], words.counts - window + 1)
    hashes = _combine_hashes(codes.astype(np.uint64), starts, window)
    order = np.argsort(hashes)
    _, sizes = find_runs(hashes[order])
    starts = np.sort(starts[order[np.repeat(sizes > 1, sizes)]])

    window_keys = sliding_window_view(codes, window)[starts].view(
        f"V{codes.itemsize * window}"
    )
    _, groups = np.unique(window_keys.ravel(), return_inverse=True)
    kmer_idx = np.searchsorted(words.offsets, starts, side="right") - 1
    doc_ids, text_hashes, span_starts, _ = kmers.places[:, kmer_idx]
    span_starts = span_starts + starts - words.offsets[kmer_idx]
    spans = np.stack([doc_ids, text_hashes, span_starts, span_starts + window])
    return _merged(spans[:, _has_earlier_document(groups, doc_ids)])


def _merged(places: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if it extends it without a gap in the same document."""
    prev, curr = places[:, :-1], places[:, 1:]
    same_document = (curr[:2] == prev[:2]).all(axis=0)
    extends_prev = (
        same_document & (curr[2:] >= prev[2:]).all(axis=0) & (curr[2] <= prev[3])
    )
    run_starts, run_lengths = find_runs(
        lengths_to_offsets(~extends_prev)[: places.shape[1]]
    )
    return np.vstack([places[:3, run_starts], places[3, run_starts + run_lengths - 1]])


def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    removed = [_merge_spans(spans or ()) for spans in found.to_pylist()]
    binary_texts = texts.cast(pa.large_binary())
    cleaned_texts = [
        _remove_word_spans(binary_texts[row].as_py(), spans) if spans else None
        for row, spans in enumerate(removed)
    ]
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    fields = {
        "rest": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": pa.array(WordBatch(texts).counts),
        "n_removed": pa.array(
            [sum(stop - start for start, stop in spans) for spans in removed]
        ),
        "removed": pa.array(removed, pa.list_(span_type)),
    }
    return pa.record_batch(fields).to_struct_array()


def _merge_spans(sorted_spans: Iterable[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["stop"]))
        else:
            merged.append((span["start"], span["stop"]))
    return merged


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    codes = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts, word_ends = (
        np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    )
    parts, position = [], 0
    for start, stop in spans:
        next_position = word_starts[stop] if stop < len(word_starts) else len(text)
        if start > 0:
            parts.append(text[position : word_ends[start - 1]])
            if stop < len(word_starts):
                parts.append(
                    b"\n"
                    if b"\n" in text[word_ends[start - 1] : next_position]
                    else b" "
                )
        position = next_position
    return b"".join([*parts, text[position:]])
