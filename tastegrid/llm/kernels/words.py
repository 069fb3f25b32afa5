"""Word tokenization. A word is a run of ASCII letters, digits and non-ASCII characters; A-Z are lower-cased."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tastegrid.kernels.arrays import sizes_to_offsets

# Lower-cases A-Z and maps every separator to a zero byte.
NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, stored as flat arrays.

    Attributes:
        vocabulary: The distinct words.
        ids: Vocabulary index of each word.
        starts: Byte offset of each word within its text.
        sizes: Length of each word in bytes.
        counts: Number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: list[bytes]) -> TokenizedTexts:
        normalised = b"\0".join([b"", *texts, b""]).translate(NORMALISATION_TABLE)
        in_word = np.frombuffer(normalised, np.uint8) != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2]
        sizes = boundaries[1::2] - boundaries[::2]
        text_starts = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
        buffers = [
            None,
            pa.py_buffer(np.append(0, np.cumsum(sizes))),
            pa.py_buffer(normalised.translate(None, b"\0")),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), buffers
        ).dictionary_encode()
        relative_starts = starts - np.repeat(text_starts, counts)
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            relative_starts,
            sizes,
            counts,
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``n_bytes`` of each vocabulary word. ``n_bytes`` must be at most 7."""
        _, offsets, data = self.vocabulary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(self.vocabulary) + 1)
        prefixes = sliding_byte_view(bytes(data) + bytes(8), "<u8")[offsets[:-1]]
        unused_bits = 64 - 8 * np.minimum(np.diff(offsets), n_bytes).astype(np.uint64)
        return splitmix64(prefixes << unused_bits | n_bytes)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a flat array of per-word values into one array per text."""
        return np.split(values, np.cumsum(self.counts)[:-1])


def sliding_byte_view(text: bytes, dtype: str) -> np.ndarray:
    """Return a zero-copy view with one ``dtype`` value starting at each byte offset."""
    return np.ndarray(
        max(0, len(text) - np.dtype(dtype).itemsize + 1), dtype, text, strides=(1,)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to pseudorandom values with the SplitMix64 finaliser."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
