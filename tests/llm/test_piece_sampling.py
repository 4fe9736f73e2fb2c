"""Test the distribution, determinism and round-trip decoding of sampled subword segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrail.llm import piece_sampling
from tallyrail.llm.piece_sampling import PieceVocabulary, decode_pieces, sample_pieces
from tallyrail.llm.queries import PIECE_MODEL
from tallyrail.llm.tokenizing import resolve_vocabulary_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(resolve_vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(PIECE_MODEL))
    )


def sample(vocabulary, texts, smoothing=0.2):
    seeds = np.arange(len(texts), dtype=np.uint64)
    return vocabulary.sample(pa.array(texts, pa.string()), seeds, smoothing)


def segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:length])) != processor.unk_id():
            yield from (
                (piece_id, *rest) for rest in segmentations(processor, text[length:])
            )


@pytest.mark.parametrize("smoothing", [0.0, 0.2, 50.0])
def test_sampled_segmentations_match_expected_distribution(
    vocabulary, processor, smoothing
):
    num_samples = 40_000
    scores = {
        path: smoothing * vocabulary.log_probabilities[list(path)].sum()
        for path in segmentations(processor, "▁there▁is")
    }
    log_normalizer = np.logaddexp.reduce(list(scores.values()))
    observed = Counter(
        map(
            tuple, sample(vocabulary, ["there is"] * num_samples, smoothing).to_pylist()
        )
    )
    assert len(scores) > 50 and observed.keys() <= scores.keys()
    for path, score in scores.items():
        expected = num_samples * math.exp(score - log_normalizer)
        assert abs(observed[path] - expected) <= 5 * math.sqrt(expected) + 1


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n▁ab<s>é😀"), min_size=1, max_size=5))
def test_text_round_trips_through_both_decoders(vocabulary, processor, texts):
    ids = sample(vocabulary, texts)
    assert vocabulary.decode(ids).cast(pa.string()).to_pylist() == texts
    assert list(map(processor.decode, ids.to_pylist())) == texts


def test_sampling_depends_on_seed_and_key_but_not_partitioning(spark, vocabulary):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n % 2, 50)) for n in range(12)]
    )

    def collect_piece_ids(df, seed):
        return collect_sorted_rows(
            sample_pieces(df, vocabulary, seed), "doc_id", "piece_ids"
        )

    baseline = collect_piece_ids(docs_df, 1)
    assert (
        baseline
        == collect_piece_ids(docs_df.repartition(5), 1)
        != collect_piece_ids(docs_df, 2)
    )
    assert len({tuple(ids) for _, ids in baseline}) == 12


def test_chunking_long_text_does_not_change_sample(vocabulary, monkeypatch):
    texts = [generate_text(1, 300), "", generate_text(2, 300)]
    unchunked = sample(vocabulary, texts)
    monkeypatch.setattr(piece_sampling, "_LATTICE_BYTES", 100)
    assert sample(vocabulary, texts) == unchunked


def test_edge_cases_round_trip(spark, vocabulary):
    sampled_df = sample_pieces(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows())),
        vocabulary,
    )
    rows = decode_pieces(sampled_df, vocabulary, "decoded").collect()
    assert len(rows) == len(edge_case_rows())
    assert all(row.lossless and row.decoded == (row.text or "") for row in rows)
    assert all(row.piece_ids == [] for row in rows if not row.text)


def test_invalid_ids_decode_without_error(spark, vocabulary):
    rows = [(None,), ([1, None, -4, 99_999, 2],), ([int(vocabulary.byte_ids[0xFF])],)]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "piece_ids array<int>"), vocabulary
    )
    assert collect_sorted_rows(decoded_df, "text") == [("",), ("",), ("\ufffd",)]
