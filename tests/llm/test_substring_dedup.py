"""Test substring deduplication against a brute-force index of all sliding windows."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyrail.llm import substring_dedup
from tallyrail.llm.parcels import PayloadCodec, fit_dictionary
from tallyrail.llm.substring_dedup import remove_repeated_passages
from tallyrail.llm.words import NgramProfile, profile_ngrams
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows, window):
    def enumerate_windows(words):
        return enumerate(
            zip(*(words[offset:] for offset in range(window)), strict=False)
        )

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, passage in enumerate_windows(split_words(text)):
            min_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, passage in enumerate_windows(words) if doc_id is not None else ():
            if min_doc_ids[passage] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def assert_matches_brute_force(result_df, rows, window):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result_df.collect()
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window))


@pytest.mark.parametrize(
    ("window", "profile_fraction"), [(13, 0.0), (13, 1.0), (6, 0.5), (1, 0.0)]
)
def test_deduplication_matches_brute_force_for_any_profile(
    spark, window, profile_fraction
):
    rng = random.Random(window)
    passage = split_words(generate_text(0, 60))
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)]
    for n in range(60, 160):
        start = rng.randrange(50)
        excerpt = "\t ".join(passage[start : start + rng.choice([12, 13, 14, 40])])
        rows.append(
            (
                n,
                f"{generate_text(n, rng.randrange(30))} {excerpt}\n{generate_text(-n, rng.randrange(30))}",
            )
        )
    rows += [(n, generate_text(1, 50)) for n in range(160, 240)] + [
        (240, "la " * 50),
        (241, "la " * 13),
    ]
    rng.shuffle(rows)
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, profile_fraction
    )
    assert_matches_brute_force(result_df, rows, window)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *edge_case_rows(),
        (9, generate_text(7, 40)),
        (9, generate_text(8, 40)),
        (10, generate_text(5, 60_000)[-900:]),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_matches_brute_force(result_df, rows, 13)
    assert collect_sorted_rows(
        result_df.where("doc_id < 4 AND doc_id > 0"), "text", "key", "found", "cut"
    ) == [(text, "mine", "mine", "mine") for text in (None, "", " \t\n")]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = enumerate(
        ["a b c", " x\ty a  b c\nz  z ", "a b c  x a b c w a b c\n", "q q q q"], 1
    )
    result_df = remove_repeated_passages(create_documents_df(spark, rows), window=3)
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed") == [
        (1, "a b c", []),
        (2, " x\ty\nz  z ", [(2, 5)]),
        (3, "x w", [(0, 3), (4, 7), (8, 11)]),
        (4, "q q q q", []),
    ]


@pytest.mark.parametrize(
    "table", [[[0], [13]], [[-1, 2**63 - 1, 0], [-(2**63), 256, 0]]]
)
def test_codec_round_trips_integers(table):
    codec = PayloadCodec()
    (payload,) = codec.pack_numbers(np.array(table))
    assert codec.unpack_numbers(payload, 2).tolist() == table
    parts = [
        codec.unpack_numbers(part, 2)
        for part in codec.pack_numbers(np.array(table), [1])
    ]
    assert parts[0].shape == (2, 1) and np.hstack(parts).tolist() == table


@pytest.mark.parametrize(
    "text", [None, "", "a" * 2_000, "\U0001f600" * 2_000], ids=range(4)
)
def test_codec_round_trips_text_regardless_of_dictionary_training_data(spark, text):
    codec = PayloadCodec(
        fit_dictionary(create_documents_df(spark, enumerate([text] * 200)))
    )
    line = generate_text(1, 20).encode() + bytes(range(256))
    assert codec.unpack_text(codec.pack_text(line)) == line


def test_dictionary_improves_line_compression_without_changing_results(spark):
    rows = [
        (n, f"{generate_text(n, 200)} {generate_text(n % 7, 20)}") for n in range(300)
    ]
    docs_df = create_documents_df(spark, rows)
    lines = [generate_text(-n, 17).encode() for n in range(1, 100)]
    codecs = PayloadCodec(fit_dictionary(docs_df)), PayloadCodec()
    size_with_dict, size_without_dict = (
        sum(len(codec.pack_text(line)) for line in lines) for codec in codecs
    )
    assert size_with_dict < 0.9 * size_without_dict
    assert_matches_brute_force(remove_repeated_passages(docs_df), rows, 13)


def build_kmer_batch(texts, first_id, profile, num_buckets):
    ids = np.arange(first_id, first_id + len(texts))
    batch = pa.record_batch({"doc_id": ids, "text_hash": ids, "text": texts})
    kmers, minimisers = substring_dedup._extract_super_kmers(batch, 13, profile)
    return pa.concat_batches(
        substring_dedup._encode_bucket_payloads(
            kmers, minimisers, num_buckets, PayloadCodec()
        )
    )


def test_frequent_phrase_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(n, 9)} all rights are reserved by us {generate_text(-n, 9)}"
        for n in range(1, 2_000)
    ]
    profile = profile_ngrams(
        create_documents_df(spark, enumerate(texts)), 4, fraction=0.1
    )
    sizes = [
        len(payload or b"")
        for payload in build_kmer_batch(texts, 0, profile, 40)["strings"].to_pylist()
    ]
    assert max(sizes) < 2 * np.mean(sizes)


def test_bucket_deduplicates_incrementally_across_batches(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_UNPACKED_BYTES", 1)
    empty_profile = NgramProfile(pd.Index([], np.int64), np.ones(0), 0)
    batches = [
        build_kmer_batch([generate_text(0, 30)], doc_id, empty_profile, 1)
        for doc_id in (5, 2, 9)
    ]
    spans = np.hstack(
        list(substring_dedup._find_repeats_in_bucket(batches, 13, PayloadCodec()))
    )
    removed_positions = {
        (doc_id, position)
        for doc_id, _, start, stop in spans.T
        for position in range(start, stop)
    }
    assert removed_positions == {
        (doc_id, position) for doc_id in (5, 9) for position in range(30)
    }
