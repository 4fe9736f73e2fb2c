"""Sample SentencePiece segmentations for subword regularisation (Kudo, ACL 2018).

The possible segmentations of a text form a lattice. Forward filtering sums the path weights at each
position, and backward sampling then draws one path in exact proportion to its weight. Each draw
depends only on the seed, the row's key and the position in the text, so results are deterministic
across clusters and task retries.

Pieces never cross word boundaries, so the forward pass runs once per distinct word in a batch, and
sampling is vectorised over all occurrences.
"""

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.arrays import (
    GOLDEN_GAMMA,
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from tallyrail.llm.tables import with_struct_fields
from tallyrail.llm.workers import apply_to_texts, chunk_slices, ship_package

SMOOTHING = 0.2
_SPACE_BYTE = ord(" ")
_LATTICE_BYTES = 2**19


class PieceVocabulary:
    """The UTF-8 encoded pieces of a SentencePiece model and their log probabilities.

    Lossless decoding requires a model with byte fallback. Unigram scores are already log
    probabilities. BPE scores are only ranks, so they are converted using Zipf's law.
    """

    def __init__(self, model_path: str | os.PathLike):
        model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(model_path))
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError("the model has no byte fallback")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.ordinary_ids = [
            i for i in ids if not any(check(i) for check in special_checks)
        ]
        self.spellings = [b""] * len(ids)
        for piece_id in self.ordinary_ids:
            self.spellings[piece_id] = (
                model.id_to_piece(piece_id).replace("▁", " ").encode()
            )
        for byte, piece_id in enumerate(self.byte_ids):
            self.spellings[piece_id] = bytes([byte])

        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        weights = 1 / np.arange(1, len(ids) + 1)
        is_ranked = np.all(scores == scores.round())
        self.log_probabilities = (
            np.log(weights / weights.sum()) if is_ranked else scores
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, smoothing: float) -> pa.Array:
        """Sample piece ids for each text in proportion to probability ** smoothing."""
        texts = texts.cast(pa.binary())
        # Prepend a space, as SentencePiece does, so the first word is tokenised like the others.
        padded = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = to_byte_buffer(padded)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE_BYTE) & (data[:-1] != _SPACE_BYTE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, word_offsets)
        word_starts = word_offsets[:-1]
        text_idx = np.searchsorted(offsets, word_starts, side="right") - 1
        rng_states = _advance_rng_states(
            mix64(seeds)[text_idx], word_starts - offsets[text_idx]
        )

        sampled_ids = np.full(len(data), -1, np.int32)
        for chunk in chunk_slices(words, _LATTICE_BYTES):
            encoded = words[chunk].dictionary_encode()
            lattice = _Lattice(self, encoded.dictionary, smoothing)
            for positions, pieces in lattice.walk(
                encoded.indices.to_numpy(), word_starts[chunk], rng_states[chunk]
            ):
                sampled_ids[positions] = pieces
        starts = np.flatnonzero(sampled_ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), sampled_ids[starts]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text, skipping special, unknown and null ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            len(self.spellings),
        )
        data, offsets = to_byte_buffer(self._spelling_array.take(indices))
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        padded = from_byte_buffer(data, offsets[lengths_to_offsets(counts)]).cast(
            pa.binary()
        )
        stripped = pc.binary_replace_slice(padded, 0, 1, "")
        return pc.if_else(pc.starts_with(padded, " "), stripped, padded)

    def matches(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the starts, ends and ids of ordinary piece matches with end <= limits[start]."""
        transitions, piece_by_state = self._trie
        starts = ends = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int64)
        results = [(starts[:0],) * 3]
        while len(starts):
            states = transitions.get_indexer(states * 256 + data[ends]) + 1
            ends = ends + 1
            pieces = piece_by_state[states]
            matched = np.flatnonzero(pieces >= 0)
            results.append((starts[matched], ends[matched], pieces[matched]))
            active = np.flatnonzero((states > 0) & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        return [np.concatenate(column) for column in zip(*results, strict=True)]

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Byte trie in which the key ``state * 256 + byte`` at index i leads to state i + 1."""
        transitions, final_states = {}, []
        for piece_id in self.ordinary_ids:
            state = 0
            for byte in self.spellings[piece_id]:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            final_states.append(state)
        piece_by_state = np.full(len(transitions) + 1, -1, np.int32)
        piece_by_state[final_states] = self.ordinary_ids
        return pd.Index(list(transitions), np.int64), piece_by_state

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array([*self.spellings, b""], pa.large_binary())


class _Lattice:
    """Forward-filtered lattices of distinct words. Nodes are byte positions and edges are pieces.

    Every path passes through the *cut nodes*, which no piece spans. The segments between them are
    therefore independent and are processed together with vectorised operations.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array, smoothing: float):
        data, self.offsets = to_byte_buffer(words)
        limits = np.repeat(self.offsets[1:], np.diff(self.offsets))
        sources, targets, pieces = vocabulary.matches(data, limits)
        fallback_idx = _find_fallback_bytes(data, sources, targets)
        targets = np.concatenate([targets, fallback_idx + 1])
        # Put longer pieces first, since they are the most likely to be sampled.
        order = len(targets) - 1 - np.argsort(targets[::-1], kind="stable")
        self.sources = np.concatenate([sources, fallback_idx])[order]
        self.pieces = np.concatenate([pieces, vocabulary.byte_ids[data[fallback_idx]]])[
            order
        ]
        self._degrees = np.bincount(targets, minlength=len(data) + 1)
        self._first_edge = lengths_to_offsets(self._degrees)

        edges_started = lengths_to_offsets(
            np.bincount(self.sources, minlength=len(data))
        )
        self.is_cut = edges_started == self._first_edge[1:]
        self._cuts = np.flatnonzero(self.is_cut)
        self._shares = self._filter(
            smoothing * vocabulary.log_probabilities[self.pieces]
        )

    def _filter(self, log_weights: np.ndarray) -> np.ndarray:
        """Run the forward pass and return each edge's probability given its target node."""
        depths = concat_ranges(np.ones(len(self._cuts) - 1, int), np.diff(self._cuts))
        nodes = np.flatnonzero(self._degrees)
        depths = depths[nodes - 1]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        log_totals = np.zeros(len(self._degrees))
        edge_probs = np.zeros(len(log_weights))
        for level in filter(
            len, np.split(nodes[order], np.cumsum(np.bincount(depths)))
        ):
            degrees = self._degrees[level]
            edges = concat_ranges(self._first_edge[level], degrees)
            starts = lengths_to_offsets(degrees)[:-1]
            path_scores = log_totals[self.sources[edges]] + log_weights[edges]
            max_scores = np.maximum.reduceat(path_scores, starts)
            path_scores = np.exp(path_scores - np.repeat(max_scores, degrees))
            sums = np.add.reduceat(path_scores, starts)
            edge_probs[edges] = path_scores / np.repeat(sums, degrees)
            log_totals[level] = np.where(
                self.is_cut[level], 0, max_scores + np.log(sums)
            )
        # The last edge into each node absorbs any rounding error.
        edge_probs[self._first_edge[nodes + 1] - 1] = np.inf
        return edge_probs

    def walk(
        self, word_ids: np.ndarray, places: np.ndarray, rng_states: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sample word occurrences backwards from their cut nodes, one piece per segment per step.

        Each occurrence has a byte offset in ``places`` and an RNG state. Yields the byte offsets
        and ids of the sampled pieces.
        """
        first_cuts = np.searchsorted(self._cuts, self.offsets)
        counts = np.diff(first_cuts)[word_ids]
        nodes = self._cuts[concat_ranges(first_cuts[word_ids] + 1, counts)]
        text_shifts = np.repeat(places - self.offsets[word_ids], counts)
        rng_states = np.repeat(
            _advance_rng_states(rng_states, -self.offsets[word_ids]), counts
        )
        while len(nodes):
            edges = self._draw(
                nodes, (mix64(_advance_rng_states(rng_states, nodes)) >> 11) / 2**53
            )
            nodes = self.sources[edges]
            yield nodes + text_shifts, self.pieces[edges]
            active = np.flatnonzero(~self.is_cut[nodes])
            nodes = nodes[active]
            text_shifts = text_shifts[active]
            rng_states = rng_states[active]

    def _draw(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one incoming edge per node according to the edge probabilities."""
        edges = self._first_edge[nodes]
        residuals = uniforms - self._shares[edges]
        pending = np.flatnonzero(residuals >= 0)
        while len(pending):
            edges[pending] += 1
            residuals[pending] -= self._shares[edges[pending]]
            pending = pending[residuals[pending] >= 0]
        return edges


def _advance_rng_states(rng_states: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Advance SplitMix64 states by ``steps``, which may be negative."""
    return rng_states + steps.astype(np.uint64) * GOLDEN_GAMMA


def _find_fallback_bytes(
    data: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return all byte positions of characters that have no single-character piece."""
    is_lead_byte = (data & 0xC0) != 0x80
    char_idx = np.cumsum(is_lead_byte)
    is_boundary = np.append(is_lead_byte, True)
    is_single_char = (char_idx[sources] == char_idx[targets - 1]) & is_boundary[targets]
    has_piece = np.zeros(len(data) + 1, bool)
    has_piece[char_idx[sources[is_single_char]]] = True
    return np.flatnonzero(~has_piece[char_idx])


def sample_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    seed: int = 0,
    smoothing: float = SMOOTHING,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of the full ``text``, and a ``lossless`` flag.

    ``lossless`` is the result of a round-trip decode. No normalisation is applied: whitespace, a
    literal ``▁`` and out-of-vocabulary characters are preserved, the last two through byte
    fallback. A large ``smoothing`` gives the most likely segmentation, and 0 samples uniformly. Use
    a new ``seed`` for each epoch.

    Null and empty texts produce no pieces. Rows with the same key (including null) and text get
    the same pieces. Existing columns with the output names are overwritten.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = vocabulary_bc.value.sample(
            texts, seeds.to_numpy().view(np.uint64), smoothing
        )
        lossless = pc.equal(vocabulary_bc.value.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])

    seeds = F.xxhash64(F.lit(seed), key)
    result = apply_to_texts(
        encode, "piece_ids array<int>, lossless boolean", F.col("text"), seeds
    )
    return with_struct_fields(docs, result, "piece_ids", "lossless")


def decode_pieces(
    rows: DataFrame, vocabulary: PieceVocabulary, name: str = "text"
) -> DataFrame:
    """Decode ``piece_ids`` into a text column. A null list decodes to an empty string.

    Invalid UTF-8, which only externally produced ids can cause, is replaced with U+FFFD.
    """
    vocabulary_bc = rows.sparkSession.sparkContext.broadcast(vocabulary)
    ship_package(rows.sparkSession.sparkContext)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary_bc.value.decode(ids)

    return rows.withColumn(name, F.make_valid_utf8(decode("piece_ids").cast("string")))
