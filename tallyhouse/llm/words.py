"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    expand_segments,
)

# Alphabets: lookup tables marking which bytes are word characters. Non-ASCII bytes always are.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# Regex matching a NON_SPACE word, for use with Spark's built-in functions.
NON_SPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at ``text_starts[t]`` in ``data``
    and contains words ``offsets[t]`` (inclusive) to ``offsets[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, alphabet: bytes, lower: bool = False) -> "Words":
        """Split binary texts into maximal runs of ``alphabet``, optionally lowercasing ASCII."""
        blobs = texts.to_pylist()
        data = b" ".join([b"", *blobs, b""])
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = lengths_to_offsets([len(blob) + 1 for blob in blobs]) + 1
        offsets = np.searchsorted(starts, text_starts)
        return cls(data.lower() if lower else data, starts, ends, text_starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def between(self, start_idx: int, end_idx: int) -> list[bytes]:
        """Return the words from ``start_idx`` (inclusive) to ``end_idx`` (exclusive)."""
        spans = zip(
            self.starts[start_idx:end_idx].tolist(),
            self.ends[start_idx:end_idx].tolist(),
            strict=True,
        )
        return [self.data[start:stop] for start, stop in spans]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, self.ends)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """Return a 64-bit hash of each full word. Different seeds give independent hashes."""
        salt = mix64(np.array([seed], np.uint64))
        lengths = self.ends - self.starts
        hashes = mix64(self.heads() + salt)

        long_words = np.flatnonzero(lengths > 8)
        segment_idx, chunk_idx = expand_segments((lengths[long_words] - 1) // 8)
        word_idx = long_words[segment_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = self._read(self.starts[word_idx] + byte_offsets, self.ends[word_idx])
        np.add.at(
            hashes, word_idx, mix64(chunks + mix64(salt + byte_offsets.view(np.uint64)))
        )
        return mix64(hashes + lengths.view(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram in a text."""
        text_idx, position = expand_segments(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.offsets[text_idx] + position

    def _read(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64(self.data)[starts]
            & _PREFIX_MASKS[np.minimum(ends - starts, 8)]
        )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word n-gram starting at each word, truncated at the end of the input."""
    hashes = word_hashes.copy()
    for step in range(1, min(width, len(hashes))):
        hashes[:-step] *= GOLDEN_GAMMA
        hashes[:-step] += word_hashes[step:]
    return mix64(hashes)
