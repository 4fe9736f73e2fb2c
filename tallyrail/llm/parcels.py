"""Compression of text and integer shuffle payloads, which may be very small.

The more buckets a corpus needs, the less data a task sends to each at a time, down to a single
line. General-purpose compression is ineffective at that size, so text is compressed with a
dictionary shared by all tasks, and integers are stored without their all-zero byte planes.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.sampling import sample_excerpt

DICTIONARY_SAMPLE_SIZE = 2_000
_EXCERPT_CHARS = 1_024
_DICTIONARY_BYTES = 2**17
_COMPRESSION_LEVEL = 1
_MAGICLESS_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS
_INT64_DTYPE = np.dtype("<i8")


def fit_dictionary(docs: DataFrame, sample_size: int = DICTIONARY_SAMPLE_SIZE) -> bytes:
    """Train a Zstandard dictionary on one excerpt from each of up to ``sample_size`` texts.

    Returns empty bytes if there is too little training data. The dictionary affects only the
    compression ratio: any text can be compressed with any dictionary.
    """
    excerpt = sample_excerpt(F.col("text"), _EXCERPT_CHARS).cast("binary")
    rows = docs.filter("text IS NOT NULL").select(excerpt).take(sample_size)
    lines = [b" ".join(row[0].split()) + b"\n" for row in rows]
    if sum(map(len, lines)) < _DICTIONARY_BYTES:
        return b""
    training_params = {
        "k": 200,
        "d": 6,
        "level": _COMPRESSION_LEVEL,
        "split_point": 1.0,
    }
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, lines, **training_params
    ).as_bytes()


class PayloadCodec:
    """Lossless codec for shuffle payloads. Encoding and decoding must use the same dictionary."""

    def __init__(self, dictionary: bytes = b""):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        params = zstandard.ZstdCompressionParameters(
            format=_MAGICLESS_FORMAT, compression_level=_COMPRESSION_LEVEL
        )
        self._text_packer = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        self._text_unpacker = zstandard.ZstdDecompressor(
            zstd_dict, format=_MAGICLESS_FORMAT
        )
        self._number_packer = zstandard.ZstdCompressor(compression_params=params)
        self._number_unpacker = zstandard.ZstdDecompressor(format=_MAGICLESS_FORMAT)

    def pack_text(self, text: bytes | np.ndarray) -> bytes:
        return self._text_packer.compress(text)

    def unpack_text(self, payload: bytes) -> bytes:
        return self._text_unpacker.decompressobj().decompress(payload)

    def pack_numbers(
        self, matrix: np.ndarray, split_indices: Sequence[int] = ()
    ) -> list[bytes]:
        """Compress an int64 matrix into payloads, starting a new one at each column in ``split_indices``.

        Each row has eight byte planes. A payload stores the nonzero planes and a bitmask of them.
        """
        byte_matrix = np.ascontiguousarray(matrix.T, _INT64_DTYPE).view(np.uint8)
        is_nonzero = byte_matrix.any(axis=0)
        mask = np.packbits(is_nonzero).tobytes()
        planes = byte_matrix.T[is_nonzero]
        chunks = (
            planes[:, start:stop] for start, stop in pairwise([0, *split_indices, None])
        )
        return [
            self._number_packer.compress(mask + chunk.tobytes()) for chunk in chunks
        ]

    def unpack_numbers(self, payload: bytes, num_rows: int) -> np.ndarray:
        """Decompress a matrix with ``num_rows`` rows. The original must contain a nonzero value."""
        data = np.frombuffer(
            self._number_unpacker.decompressobj().decompress(payload), np.uint8
        )
        plane_indices = np.flatnonzero(np.unpackbits(data[:num_rows]))
        planes = data[num_rows:].reshape(len(plane_indices), -1)
        byte_matrix = np.zeros(
            (planes.shape[1], num_rows * _INT64_DTYPE.itemsize), np.uint8
        )
        byte_matrix[:, plane_indices] = planes.T
        return byte_matrix.view(_INT64_DTYPE).T
