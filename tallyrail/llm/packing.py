"""Hierarchical packing of documents into training sequences of several context sizes.

Short documents gain nothing from a long context window, so each is routed to the smallest *tier*
that fits it. Tiers are packed longest first using first-fit decreasing, and remaining space is
filled with documents from shorter tiers. Sequences of the same tier and similar attention cost are
then grouped into data-parallel training *steps*, so that no rank waits for another.

Each task tokenises and packs its own documents, one bounded pool at a time. There is no shuffle,
so a large source or group of duplicates cannot cause task skew.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyrail.llm.tokenizing import TOKEN_DTYPE, TextEncoder
from tallyrail.llm.workers import map_batches, text_chunks
from tallyrail.operators.partitioning import estimated_bytes

_MIN_TASK_BYTES = 2**20
# The encoder scans its entire word cache on every call, so use larger batches than usual.
_ENCODE_BATCH_BYTES = 6 * 2**20
_SEGMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64()),
        **dict.fromkeys(
            ("sequence_id", "offset", "context", "step_id", "rank"), pa.int64()
        ),
        "token_ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Context sizes, number of ranks per training step, and number of tokens packed at once.

    In each step, the token budget per rank is the context size of the longest tier.
    """

    tiers: tuple[int, ...] = (256, 1_024, 4_096)
    ranks: int = 8
    pool_tokens: int = 2**22

    def __post_init__(self):
        if not self.tiers or list(self.tiers) != sorted(set(self.tiers)):
            raise ValueError("tiers must ascend")
        if min(self.tiers[0], self.ranks, self.pool_tokens) < 1:
            raise ValueError("tiers, ranks and pool_tokens must be positive")


class _Segment(NamedTuple):
    length: int
    document: int
    start: int


class _PackedSequence(NamedTuple):
    context: int
    pieces: list[_Segment]

    @property
    def cost(self) -> int:
        """The attention cost when tokens attend only within their own segment."""
        return sum(segment.length**2 for segment in self.pieces)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_token_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise each full ``text``, append ``eos_token_id``, and pack every token into exactly one segment.

    Each output row is a segment: ``length`` tokens from position ``start`` of document ``doc_id``
    (``doc_tokens`` tokens in total), stored as little-endian 32-bit ``token_ids``. It begins at
    ``offset`` in sequence ``sequence_id``, which has context size ``context`` and is assigned to
    ``rank`` in training step ``step_id``. Sequence and step ids are unique but not consecutive.

    A document is split only if it exceeds the longest tier, or to fill space that no whole document
    fits. Every sequence is full except the last in each pool.

    A null or empty text yields only ``eos_token_id``. Duplicate rows and rows with a null id are
    packed like any other, and ties in length are broken by id and text. Other columns are ignored,
    and empty input produces no segments.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = np.array([eos_token_id], TOKEN_DTYPE).tobytes()

    def tokenize(batches):
        for chunk in text_chunks(batches, _ENCODE_BATCH_BYTES):
            token_ids = (
                encoded + eos_bytes
                for encoded in broadcast_encoder.value.encode(chunk["text"])
            )
            yield from zip(
                chunk["task"].to_pylist(),
                chunk["doc_id"].to_pylist(),
                token_ids,
                strict=True,
            )

    def pack_partition(batches):
        sequence_counter, step_counter = count(), count()
        for pool in _iter_document_pools(tokenize(batches), config.pool_tokens):
            (partition_id, *_), doc_ids, tokens = zip(*pool, strict=True)
            sequences = _pack_sequences(
                [len(ids) // TOKEN_DTYPE.itemsize for ids in tokens], config.tiers
            )
            rows = []
            for step in _balance_across_ranks(sequences, config):
                step_id = partition_id << 32 | next(step_counter)
                for rank, sequence in step:
                    metadata = {
                        "step_id": step_id,
                        "rank": rank,
                        "context": sequence.context,
                    }
                    metadata["sequence_id"] = partition_id << 32 | next(
                        sequence_counter
                    )
                    rows += (
                        metadata | segment
                        for segment in _sequence_to_rows(sequence, doc_ids, tokens)
                    )
            yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    # Coalesce tiny partitions, since each leaves one sequence partly filled. Sorting keeps packing
    # deterministic across task retries, regardless of input row order.
    max_partitions = min(estimated_bytes(texts) // _MIN_TASK_BYTES + 1, 2**31 - 1)
    sorted_texts = texts.coalesce(max_partitions).sortWithinPartitions("doc_id", "text")
    with_partition_id = sorted_texts.withColumn("task", F.spark_partition_id())
    return map_batches(
        with_partition_id, pack_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def _iter_document_pools(
    documents: Iterable[tuple], pool_tokens: int
) -> Iterator[list[tuple]]:
    pool, num_tokens = [], 0
    for document in documents:
        pool.append(document)
        num_tokens += len(document[-1]) // TOKEN_DTYPE.itemsize
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _pack_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[_PackedSequence]:
    """Yield sequences in descending tier order. The longest pending segment sets each one's tier."""
    max_context = tiers[-1]
    by_length = attrgetter("length")
    pending = sorted(
        _Segment(min(max_context, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_context)
    )
    while pending:
        remaining = context = tiers[bisect_left(tiers, pending[-1].length)]
        segments = []
        while remaining and pending:
            # Take the longest segment that fits, from this tier first and then from shorter tiers.
            # If none fits, split the shortest to fill the sequence and requeue the remainder.
            segment = pending.pop(
                max(bisect_right(pending, remaining, key=by_length) - 1, 0)
            )
            if segment.length > remaining:
                insort(
                    pending,
                    _Segment(
                        segment.length - remaining,
                        segment.document,
                        segment.start + remaining,
                    ),
                )
                segment = segment._replace(length=remaining)
            segments.append(segment)
            remaining -= segment.length
        yield _PackedSequence(context, segments)


def _balance_across_ranks(
    sequences: Iterable[_PackedSequence], config: PackingConfig
) -> Iterator[list[tuple[int, _PackedSequence]]]:
    """Group each tier's sequences into steps by cost, and assign them to ranks in zigzag order."""
    rank_order = [*range(config.ranks), *reversed(range(config.ranks))]
    for context, tier in groupby(sequences, attrgetter("context")):
        by_cost = sorted(tier, key=attrgetter("cost"), reverse=True)
        sequences_per_step = config.ranks * (config.tiers[-1] // context)
        for start in range(0, len(by_cost), sequences_per_step):
            step = enumerate(by_cost[start : start + sequences_per_step])
            yield [
                (rank_order[index % len(rank_order)], sequence)
                for index, sequence in step
            ]


def _sequence_to_rows(
    sequence: _PackedSequence, doc_ids: Sequence, tokens: Sequence[bytes]
) -> Iterator[dict]:
    offset, bytes_per_token = 0, TOKEN_DTYPE.itemsize
    for length, doc_index, start in sequence.pieces:
        yield {
            "doc_id": doc_ids[doc_index],
            "start": start,
            "length": length,
            "doc_tokens": len(tokens[doc_index]) // bytes_per_token,
            "offset": offset,
            "token_ids": tokens[doc_index][
                start * bytes_per_token : (start + length) * bytes_per_token
            ],
        }
        offset += length
