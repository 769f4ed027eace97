"""Vectorised word operations on batches of text. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointledger.llm.arrays import GOLDEN_RATIO, mix64, concat_ranges, run_sums
from pointledger.llm.batches import to_byte_buffer

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    return np.diff(np.searchsorted(_word_bounds(data, offsets)[0], offsets))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, with A-Z lower-cased, and the word count per text."""
    data, offsets = to_byte_buffer(texts)
    starts, stops = _word_bounds(data, offsets)
    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
        0x20
    )
    uint64_view = np.ndarray(len(data) + 1, "<u8", lowercased, strides=(1,))

    # Read words in 8-byte chunks, hashing each chunk with its offset from the end of the word.
    chunk_counts = (stops - starts + 7) >> 3
    positions = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(stops, chunk_counts) - positions
    values = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    hashes = run_sums(
        mix64(values + remaining.astype(np.uint64) * GOLDEN_RATIO), chunk_counts
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode words, returning the dictionary, the indices and the index count per text.

    Leading or trailing whitespace produces an empty word, which callers should skip.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_lengths().to_numpy(),
    )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )
