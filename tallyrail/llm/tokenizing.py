"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyrail.llm.arrays import (
    as_list,
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
)
from tallyrail.llm.words import WordBatch

TOKEN_DTYPE = np.dtype("<u4")
_REMEMBERED_BYTES = 24 * 2**20
_WORDS_PER_CALL = 500
_WHITESPACE_PROBE = " The  cat's\tmat,\n\n42 \x0b\x0c\r\nhats  "


def resolve_vocabulary_path(
    name: str, directory: str | os.PathLike | None = None
) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(directory, name)


class TextEncoder:
    """A tokenizer that can be broadcast, so that executors don't need the vocabulary file.

    If the tokenizer discards whitespace, a word's token ids don't depend on its context. Each
    worker then keeps a bounded cache of token ids per word, which saves 90% of the work.
    """

    def __init__(self, path: str | os.PathLike):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as little-endian uint32 token ids, without adding special tokens."""
        if not self._ignores_spacing:
            return [
                np.array(self._ids(text), TOKEN_DTYPE).tobytes()
                for text in as_list(texts)
            ]
        words = WordBatch(texts)
        distinct_words, codes = words.encoded
        encoded_words = self._encode_words(distinct_words.cast(pa.large_string()))
        data, offsets = to_byte_buffer(encoded_words.take(codes))
        return as_list(from_byte_buffer(data, offsets[words.offsets]))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, caching their ids in Arrow arrays (a fifth of a dict's memory)."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached)
        )

        batches = (
            uncached.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_together, map(as_list, batches))]
        )
        if ids.nbytes + self._known_words.nbytes + uncached.nbytes <= _REMEMBERED_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode words in one call, which halves the cost, and split the ids by token offset."""
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
        word_boundaries = (
            lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1) - 1
        )
        offsets = np.searchsorted(token_starts, word_boundaries) * TOKEN_DTYPE.itemsize
        return from_byte_buffer(np.array(encoded.ids, TOKEN_DTYPE), offsets)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        per_word_ids = [
            token_id
            for word in _WHITESPACE_PROBE.split()
            for token_id in self._ids(word)
        ]
        return per_word_ids == self._ids(_WHITESPACE_PROBE)
