"""Count greedy longest-match WordPiece tokens in linear time, without materialising them.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie
in which each node stores a failure link and the number of tokens emitted when that link is
followed. Matching never backtracks.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointledger.llm.arrays import run_sums
from pointledger.llm.batches import map_text_batches, to_struct_array
from pointledger.llm.words import distinct_words

CONTINUATION_PREFIX = "##"

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_CHUNK_BYTES = 8 << 20
# Each punctuation mark or symbol counts as a separate word.
_WORD = regex.compile(r"[^\s\p{P}\p{S}]+|\S")
_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1


class LongestMatchAutomaton:
    """A vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self.links = [_NO_LINK] * len(self.children)
        self.pops = [0] * len(self.children)
        self._link(terminal_nodes)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self.children[node]:
                self.children[node][character] = len(self.children)
                self.children.append({})
            node = self.children[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Set failure links and pop counts breadth-first, since each depends on shallower nodes."""
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _INSIDE_WORD, 1
                    continue
                link, pops = self.links[parent], self.pops[parent]
                while link != _NO_LINK and character not in self.children[link]:
                    link, pops = self.links[link], pops + self.pops[link]
                if link != _NO_LINK:
                    self.links[node], self.pops[node] = (
                        self.children[link][character],
                        pops,
                    )

    def count(self, word: str) -> int:
        """Return the number of tokens in `word`, or 0 if greedy matching fails."""
        children = self.children
        links = self.links
        pops = self.pops
        node, num_tokens = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                num_tokens += pops[node]
                node = links[node]
                if node == _NO_LINK:
                    return 0
            node = children[node][character]
        while node not in (_INSIDE_WORD, _NO_LINK):
            num_tokens += pops[node]
            node = links[node]
        return num_tokens if node == _INSIDE_WORD else 0


def count_word_pieces(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each untruncated `text`, without a shuffle.

    Text is split on whitespace, and each punctuation mark or symbol is a separate word. Words of
    any length are tokenised left to right by case-sensitive longest match; a word that fails to
    match counts as one unknown token. The automaton is shipped to every task, and its size is
    proportional to the vocabulary.

    Null or empty text yields zero for all three counts. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through unless
    their names collide with an output column.
    """
    automaton = LongestMatchAutomaton(vocabulary)
    counts = map_text_batches(
        lambda texts: _count_pieces_per_text(texts, automaton),
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        F.make_valid_utf8("text"),
        _CHUNK_BYTES,
    )
    return documents.withColumns({name: counts[name] for name in _COUNT_COLUMNS})


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a SentencePiece `.model` or a text file with one piece per line."""
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    return [
        (
            piece[1:]
            if piece.startswith("\N{LOWER ONE EIGHTH BLOCK}")
            else CONTINUATION_PREFIX + piece
        )
        for piece in model.id_to_piece(regular_ids)
    ]


def _count_pieces_per_text(
    texts: pa.Array, automaton: LongestMatchAutomaton
) -> pa.Array:
    """Run the automaton once per distinct whitespace-delimited span and sum the counts per text."""
    spans, indices, lengths = distinct_words(texts)
    piece_counts, word_counts = [], []
    for span in spans.to_pylist():
        words = (span,) if span.isalnum() else _WORD.findall(span)
        piece_counts.extend(map(automaton.count, words))
        word_counts.append(len(words))
    piece_counts = np.array(piece_counts, np.int64)
    word_counts = np.array(word_counts, np.int64)
    counts = (
        word_counts,
        run_sums(np.maximum(piece_counts, 1), word_counts),
        run_sums(piece_counts == 0, word_counts),
    )
    return to_struct_array(
        **{
            name: run_sums(n[indices], lengths)
            for name, n in zip(_COUNT_COLUMNS, counts)
        }
    )
