"""Word-piece counts without building the pieces.

The vocabulary is a trie with failure links.  When no transition fits the next character, the link
leads to the longest state from which matching can go on, and a count stored with it says how
many pieces were completed on the way.  Every word is read once from left to right, and the
counts add up to the number of pieces that greedy longest-match would cut.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.bpe import Encoder, encoder
from tidepool.llm.corpus import map_texts


class PieceAutomaton:
    """Counts greedy longest-match pieces; every single symbol must be a piece of the vocabulary."""

    def __init__(self, pieces: list[tuple[int, ...]], width: int):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][c]
            whole[node] = True
        fail, popped = [0] * len(children), [0] * len(children)
        queue = deque((node, c, child) for node in [0] for c, child in children[node].items())
        while queue:
            parent, c, node = queue.popleft()
            if whole[node]:
                popped[node] = 1
            else:
                link, count = fail[parent], popped[parent]
                while c not in children[link]:
                    link, count = fail[link], count + popped[link]
                fail[node], popped[node] = children[link][c], count
            queue.extend((node, d, child) for d, child in children[node].items())
        inner = [n for n, c in enumerate(children) if c]
        self.row = np.zeros(len(children), np.int32)
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.next = np.full((len(inner) + 1, width), -1, np.int32)
        for n in inner:
            self.next[self.row[n], list(children[n])] = list(children[n].values())
        self.fail, self.popped = np.array(fail), np.array(popped)

    def count(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of pieces of each word, given as ranges of ``symbols``; all words advance together."""
        total = np.zeros(len(start), np.int64)
        word, pos, stop, node = np.arange(len(start)), start.copy(), end, np.zeros(len(start), np.int64)
        last = max(len(symbols) - 1, 0)
        while len(word):
            child = np.where(pos < stop, self.next[self.row[node], symbols[np.minimum(pos, last)]], -1)
            moved = child >= 0
            total[word] += np.where(moved, 0, self.popped[node])
            node = np.where(moved, child, self.fail[node])
            pos = pos + moved
            on = (pos < stop) | (node > 0)
            if not on.all():
                word, pos, stop, node = word[on], pos[on], stop[on], node[on]
        return total


@lru_cache(1)
def _automaton(spec: str) -> tuple[Encoder, PieceAutomaton]:
    e = encoder(spec)
    return e, PieceAutomaton(list(e.symbols.values()), 512 if e.suffix else 256)


def count_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Words and word pieces of every whole text.

    ``tokenizer`` is the content of a tokenizer file, whose normalisation, word pattern and vocabulary
    apply.  Returns ``key``, n_words and n_pieces, one row per row of ``docs``; a null, empty or blank
    text has none of either.  Repeated and null keys stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        e, automaton = _automaton(shared.value)

        def work(values: list[bytes]):
            words = e.split(values)
            _, pick, which = np.unique(words.keys, return_index=True, return_inverse=True)
            start, end = words.start[pick], words.end[pick]
            symbols, stop = e.symbols_of(words.data, start, end)
            pieces = automaton.count(symbols, stop - (end - start), stop)[which]
            before = np.concatenate([[0], words.before])
            return [np.diff(before), np.diff(np.concatenate([[0], np.cumsum(pieces)])[before])]
        return work

    return map_texts(docs.select(F.col(key), F.col(text)), [key], text, "n_words long, n_pieces long", make)
