"""Word tokenization, n-gram hashing and corpus n-gram frequency profiling.

A word is a run of characters other than ASCII whitespace (0x09 to 0x0D and 0x20).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.arrays import (
    GOLDEN_GAMMA,
    as_list,
    lengths_to_offsets,
    parent_indices,
    mix64,
)
from tallyrail.llm.workers import map_batches, text_chunks
from tallyrail.sources.workspace import materialize

PROFILE_FRACTION = 0.01
MAX_FREQUENT_NGRAMS = 2**21
_MIN_OCCURRENCES = 3


class WordBatch:
    """A batch of texts tokenized into one flat array of words. Null texts have no words."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.values = tokens.flatten()
        self.counts = (
            pc.list_value_length(tokens).fill_null(0).to_numpy().astype(np.int64)
        )
        self.offsets = lengths_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.values))

    @cached_property
    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding: the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def ngram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating it at the end of its text."""
        vocabulary, indices = self.encoded
        digests = map(
            xxhash.xxh3_64_intdigest, as_list(vocabulary.cast(pa.large_binary()))
        )
        word_hashes = np.fromiter(digests, np.uint64, len(vocabulary))[indices]
        combined = word_hashes.copy()
        for offset in range(1, n):
            combined *= GOLDEN_GAMMA
            combined[:-offset] += word_hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return mix64(combined)


@dataclass(frozen=True)
class NgramProfile:
    """N-grams with a high document frequency, plus the estimated corpus word count.

    Operators use the profile to order n-grams and size buckets. It is built from a sample, so it
    must only be used for load balancing: operator results are the same under any profile.
    """

    frequent: pd.Index
    sightings: np.ndarray
    words: int

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Return floor(log2) of each n-gram's sampled document frequency, or 0 if it is rare."""
        levels = np.append(np.log2(self.sightings), 0).astype(np.uint64)
        return levels[self.frequent.get_indexer(hashes.view(np.int64))]


def profile_ngrams(
    docs: DataFrame, n: int, fraction: float = PROFILE_FRACTION
) -> NgramProfile:
    """Build an n-gram profile of the ``text`` column from a sample of the documents.

    A frequent n-gram must account for at least ``1 / MAX_FREQUENT_NGRAMS`` of the summed document
    frequencies, which caps the profile at ``MAX_FREQUENT_NGRAMS`` entries for any corpus size.
    """

    def count_doc_frequencies(batches):
        for chunk in text_chunks(batches):
            words = WordBatch(chunk["text"])
            pdf = pd.DataFrame(
                {"ngram": words.ngram_hashes(n).view(np.int64), "in": words.owners}
            )
            counts = pdf.drop_duplicates()["ngram"].value_counts(sort=False)
            yield pa.record_batch(
                {"ngram": counts.index.to_numpy(), "texts": counts.to_numpy()}
            )

    sample = docs.select("text").sample(fraction, seed=0)
    counts = materialize(
        map_batches(sample, count_doc_frequencies, "ngram long, texts long")
    )
    total = counts.agg(F.sum("texts")).first()[0] or 0
    frequent = (
        counts.groupBy("ngram")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts") >= max(_MIN_OCCURRENCES, total / MAX_FREQUENT_NGRAMS))
        .toArrow()
    )
    hashes = frequent["ngram"].to_numpy()
    doc_frequencies = frequent["texts"].to_numpy()
    return NgramProfile(
        pd.Index(hashes), doc_frequencies, round(total / fraction) if total else 0
    )
