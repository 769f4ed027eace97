"""Batch tokenization with a byte-level BPE file in the `tokenizers` format.

Words repeat often, so each batch is split at spaces that are guaranteed to start a token, and only
the distinct segments are encoded. The ids match what `tokenizers` returns for each full text.
"""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from pointledger.llm.arrays import lengths_to_offsets, concat_ranges, run_sums
from pointledger.llm.batches import to_binary_array, to_byte_buffer

# Split pattern of the byte-level pre-tokenizer. A whitespace run is also split before its last
# character; that rule is separate because a combined pattern would overflow on very long runs.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
_LAST_SPACE = r"(?<=\p{WSpace})(?=\p{WSpace}(?!%s)\P{WSpace})"
# Delimits segments during encoding. It includes a split point, so no segment can contain it.
_SEPARATOR = "! !"
# Bytes that the vocabulary maps to their own code point. The rest are mapped from U+0100 upwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), 0x100))


class ByteBpe:
    """Byte-level BPE tokenizer that is serialized with tasks, so executors do not need its file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(spec)
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        ranks = {
            _token_to_bytes(token): rank
            for token, rank in vocabulary.items()
            if token not in added_tokens
        }
        self.size = max([*ranks.values(), *added_tokens.values()]) + 1
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        special_tokens = added_tokens | {_SEPARATOR: self.size}
        self._encoding = tiktoken.Encoding(
            Path(path).name,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._last_space = regex.compile(
            _LAST_SPACE % "|".join(map(regex.escape, special_tokens))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls count as empty."""
        data, offsets = to_byte_buffer(texts)
        is_visible = data - np.uint8(0x21) < 0x7F - 0x21
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[1:-1] = (data[1:] == 0x20) & is_visible[:-1]
        boundaries[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = to_binary_array(data, boundaries).dictionary_encode()

        joined = (
            _SEPARATOR.encode()
            .join([*segments.dictionary.to_numpy(False), b""])
            .decode()
        )
        encode = partial(self._encoding.encode_to_numpy, allowed_special="all")
        ids = np.concatenate([*map(encode, self._last_space.split(joined))])
        counts = np.diff(np.flatnonzero(ids == self.size), prepend=-1) - 1
        segment_indices = segments.indices.to_numpy()
        starts = lengths_to_offsets(counts + 1)[segment_indices]
        counts = counts[segment_indices]
        ids = ids.astype(self.id_type)
        chunks = zip(np.array_split(starts, 16), np.array_split(counts, 16))
        tokens = np.concatenate([ids[concat_ranges(*chunk)] for chunk in chunks])
        return tokens, run_sums(counts, np.diff(np.searchsorted(boundaries, offsets)))


def _require_plain_byte_bpe(spec: dict) -> None:
    """Raise unless `spec` is a plain byte-level BPE with token ids in merge order.

    Merging by token id only matches the file's merge list if the ids follow that list.
    """
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        model["type"] == "BPE"
        and not spec["normalizer"]
        and expected.items() <= pre_tokenizer.items()
    ):
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids == sorted(set(merge_ids)):
            return
    raise ValueError(
        "Expected a byte-level BPE without normaliser, with ids in merge order."
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
