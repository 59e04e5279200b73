"""Byte-pair encoding by speculation: greedy proposals, vectorised checks, exact merging for the rest.

For every distinct word of a batch the longest vocabulary entries from left to right are
proposed as its tokens.  A sequence of tokens is the encoding of its text exactly if each pair of
neighbours, encoded alone, comes out as that pair.  That test runs for all distinct pairs of a
batch at once, and only words with a failing pair are merged step by step.

``Encoder`` reads the JSON files of the ``tokenizers`` library for two families: byte-level
vocabularies with leading spaces, and lower-case vocabularies whose words carry an end mark.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import regex

from tidepool.llm.scan import _BYTE_VALUES, _power_tables, mix, rehash_long

SPACE, LETTER, NUMBER, OTHER = range(4)
NEVER = np.int64(1 << 40)
#: Words with more symbols than this skip speculation, which advances all words one symbol at a time.
LONGEST_GUESS = 200
KNOWN_WORDS = 1_000_000


@lru_cache(1)
def _classes() -> np.ndarray:
    """White space, letter, number or other, for every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, text):
            table[ord(text[m.start()]):ord(text[m.end() - 1]) + 1] = kind
    return table


@lru_cache(1)
def _lower() -> np.ndarray:
    """Lower-case form of every code point that has one of a single code point."""
    table = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x110000):
        low = chr(c).lower()
        if len(low) == 1:
            table[c] = ord(low)
    return table


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class SplitWords(NamedTuple):
    """Words of some texts: byte ranges of ``data``, hashes, and the number of words up to each text's end."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    keys: np.ndarray
    before: np.ndarray


class Encoder:
    """Encodes batches of texts; made from the text of a tokenizer file."""

    def __init__(self, spec: str):
        d = json.loads(spec)
        model = d["model"]
        vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        letters = _byte_letters()
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank = np.full(size, -1, np.int64)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for r, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            x, y, whole = vocab[a], vocab[b], vocab[a + b]
            self.left[whole], self.right[whole], self.rank[whole] = x, y, r
            self.ranks[x, y] = (r, whole)
        # A word's last byte is another symbol than the same byte elsewhere if words carry an end mark.
        self.symbols: dict[int, tuple[int, ...]] = {}
        for token, i in vocab.items():
            last = bool(self.suffix) and token.endswith(self.suffix)
            chars = [letters[c] for c in (token[:-len(self.suffix)] if last else token)]
            if chars:
                self.symbols[i] = (*chars[:-1], chars[-1] + 256 * last)
        self.single = np.zeros(512, np.int64)
        for i, s in self.symbols.items():
            if len(s) == 1:
                self.single[s[0]] = i
        self.bytes_of = [b""] * size
        for i, s in self.symbols.items():
            self.bytes_of[i] = bytes(c & 255 for c in s)
        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        self.size = size
        self.whole = np.array([w for _, w in self.ranks.values()], np.int64)
        self._index_pairs(np.array([x * size + y for x, y in self.ranks], np.int64))
        self._known = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))
        self._build_trie()

    def _build_trie(self) -> None:
        """Transitions between vocabulary prefixes; only entries that encode to themselves take part."""
        merged = np.flatnonzero(self.rank >= 0)
        merged = merged[np.argsort(self.rank[merged])]
        sound = self._compatible(self.left[merged], self.right[merged], self.rank[merged])
        usable = np.ones(self.size, bool)
        for i, ok in zip(merged.tolist(), sound.tolist()):
            usable[i] = ok and usable[self.left[i]] and usable[self.right[i]]
        width = 512 if self.suffix else 256
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for i, s in self.symbols.items():
            if not usable[i]:
                continue
            node = 0
            for c in s:
                nxt = children[node].get(c)
                if nxt is None:
                    nxt = children[node][c] = len(children)
                    children.append({})
                    ends.append(-1)
                node = nxt
            ends[node] = i
        inner = [n for n, c in enumerate(children) if c]
        row = np.zeros(len(children), np.int32)  # row 0 belongs to nodes without children
        row[inner] = np.arange(1, len(inner) + 1)
        self.next = np.full((len(inner) + 1, width), -1, np.int32)
        for n in inner:
            c = children[n]
            self.next[row[n], list(c)] = list(c.values())
        self.row, self.token_at = row, np.array(ends, np.int64)

    def _index_pairs(self, keys: np.ndarray) -> None:
        """A table from pairs to ranks, addressed by a hash; a taken place passes the pair on to the next one."""
        self.pair_keys, self.pair_ranks = np.full(1 << 18, -1, np.int64), np.full(1 << 18, NEVER)
        waiting, place = np.arange(len(keys)), self._place(keys)
        while len(waiting):
            free = self.pair_keys[place] == -1
            _, first = np.unique(np.where(free, place, -1 - np.arange(len(place))), return_index=True)
            first = first[free[first]]
            self.pair_keys[place[first]], self.pair_ranks[place[first]] = keys[waiting[first]], waiting[first]
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, place = waiting[rest], (place[rest] + 1) & ((1 << 18) - 1)

    @staticmethod
    def _place(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)

    def _pair_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        keys = x * self.size + y
        place = self._place(keys)
        found = self.pair_keys[place]
        rank = self.pair_ranks[place]
        missed = np.flatnonzero((found != keys) & (found != -1))
        place = place[missed]
        while len(missed):
            place = (place + 1) & ((1 << 18) - 1)
            found = self.pair_keys[place]
            rank[missed] = self.pair_ranks[place]
            on = (found != keys[missed]) & (found != -1)
            missed, place = missed[on], place[on]
        return rank

    def _compatible(self, x: np.ndarray, y: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether neighbours x, y stay apart when their text is merged.

        The last merges are undone one by one.  In each state the two symbols at the border must not
        have a merge of their own that comes before the next merge on either side; of equal merges
        the left one comes first.  ``before``: only merges of lower rank count.
        """
        ok = np.ones(len(x), bool)
        at = np.arange(len(x))
        x, y = x.astype(np.int64), y.astype(np.int64)
        next_x = np.full(len(x), NEVER) if before is None else before.copy()
        next_y = np.full(len(x), NEVER)
        while len(at):
            r = self._pair_rank(x, y)
            bad = (r < next_x) & (r <= next_y) & (r < NEVER)
            ok[at[bad]] = False
            rx, ry = self.rank[x], self.rank[y]
            go = ~bad & ((rx >= 0) | (ry >= 0))
            at, x, y, next_x, next_y, rx, ry = (v[go] for v in (at, x, y, next_x, next_y, rx, ry))
            undo = rx > ry
            next_x, next_y = np.where(undo, rx, next_x), np.where(undo, next_y, ry)
            x, y = np.where(undo, self.right[x], x), np.where(undo, y, self.left[y])
        return ok

    def merge(self, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact encoding of words given as single-symbol tokens, ``counts`` for each word.

        In each turn every word merges its lowest-ranked pair, the leftmost of equals.
        """
        done_word, done_token = [], []
        word = np.repeat(np.arange(len(counts)), counts)
        rank = self._ranks_in_words(tokens, word, np.arange(len(tokens)))
        while len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(first, append=len(word))
            least = np.minimum.reduceat(rank, first)
            over = np.repeat(least == NEVER, size)
            if over.any():
                done_word.append(word[over])
                done_token.append(tokens[over])
                word, tokens, rank = word[~over], tokens[~over], rank[~over]
                least, size = least[least < NEVER], size[least < NEVER]
                if not len(word):
                    break
            at = np.flatnonzero(rank == np.repeat(least, size))
            at = at[np.diff(word[at], prepend=-1) != 0]
            tokens[at] = self.whole[rank[at]]
            keep = np.ones(len(word), bool)
            keep[at + 1] = False
            word, tokens, rank = word[keep], tokens[keep], rank[keep]
            at -= np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            rank[near] = self._ranks_in_words(tokens, word, near)
        word, tokens = np.concatenate(done_word), np.concatenate(done_token)
        return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(counts))

    def _ranks_in_words(self, tokens: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each given place; none at the end of a word."""
        after = np.minimum(at + 1, len(tokens) - 1)
        inside = (word[after] == word[at]) & (after > at)
        return np.where(inside, self._pair_rank(tokens[at], tokens[after]), NEVER)

    def merge_long(self, tokens: list[int]) -> list[int]:
        """The same for one very long word, in time near-linear in its length."""
        parts, n, ranks = tokens, len(tokens), self.ranks
        after, ahead = [*range(1, n), -1], [-1, *range(n - 1)]
        heap = [(ranks[p][0], i, ranks[p][1], *p) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, whole, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = whole, -1
            after[i] = after[j]
            if after[j] >= 0:
                ahead[after[j]] = i
            for k, m in ((ahead[i], i), (i, after[i])):
                if k >= 0 and m >= 0 and (found := ranks.get((parts[k], parts[m]))):
                    heapq.heappush(heap, (found[0], k, found[1], parts[k], parts[m]))
        return [p for p in parts if p >= 0]

    def encode_words(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words given as ranges of ``symbols``: all ids in one array, and each word's number of ids."""
        n = len(start)
        guess = end - start <= LONGEST_GUESS
        at = np.flatnonzero(guess)
        words, tokens, order = [], [], []
        pos, stop = start[at].copy(), end[at]
        node = np.zeros(len(at), np.int64)
        best, best_end = np.full(len(at), -1, np.int64), pos.copy()
        step = 0
        while len(at):
            inside = pos < stop
            child = np.where(inside, self.next[self.row[node], symbols[np.minimum(pos, len(symbols) - 1)]], -1)
            moved = child >= 0
            node = np.where(moved, child, 0)
            pos = pos + moved
            token = np.where(moved, self.token_at[node], -1)
            hit = token >= 0
            best, best_end = np.where(hit, token, best), np.where(hit, pos, best_end)
            out = np.flatnonzero(~moved)
            if len(out):
                words.append(at[out])
                tokens.append(best[out])
                order.append(np.full(len(out), step))
                pos[out] = best_end[out]
                best[out] = -1
                keep = best_end < stop
                keep |= moved
                at, pos, stop, node, best, best_end = (v[keep] for v in (at, pos, stop, node, best, best_end))
            step += 1
        if words:
            word, token = np.concatenate(words), np.concatenate(tokens)
            by = np.argsort(word, kind="stable")
            word, token = word[by], token[by]
        else:
            word, token = np.zeros(0, np.int64), np.zeros(0, np.int64)
        same = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(token[same] * self.size + token[same + 1], return_inverse=True)
        ok = self._compatible(pairs // self.size, pairs % self.size)
        redo = np.zeros(n, bool)
        redo[word[same[~ok[which]]]] = True
        counts = np.bincount(word, minlength=n)
        results = [(word[~redo[word]], token[~redo[word]])]
        if len(exact := np.flatnonzero(redo)):
            size = end[exact] - start[exact]
            stop = np.cumsum(size)
            flat = symbols[np.repeat(start[exact] - (stop - size), size) + np.arange(stop[-1])]
            merged, counts[exact] = self.merge(self.single[flat], size)
            results.append((np.repeat(exact, counts[exact]), merged))
        for i in np.flatnonzero(~guess).tolist():
            merged = self.merge_long(self.single[symbols[start[i]:end[i]]].tolist())
            counts[i] = len(merged)
            results.append((np.full(len(merged), i), np.array(merged)))
        if len(results) == 1:
            return token, counts
        word, token = (np.concatenate(x) for x in zip(*results))
        return token[np.argsort(word, kind="stable")], counts

    def encode(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts: all in one array (unsigned 32 bits), and the end of each text's ids in it."""
        marks = [m.encode() for m in self.special]
        if any(m in v for v in values for m in marks):
            return self._encode_with_special(values)
        words = self.split(values)
        if not len(words.start):
            return np.zeros(0, np.uint32), np.zeros(len(values), np.int64)
        which, at, counts, ids = self._distinct_words(words)
        per_word = counts[which]
        word_end = np.cumsum(per_word)
        result = ids[np.repeat(at[which] - (word_end - per_word), per_word) + np.arange(word_end[-1])]
        return result, np.concatenate([[0], word_end])[words.before]

    def split(self, values: list[bytes]) -> SplitWords:
        """Normalised words of UTF-8 texts, as the vocabulary's pattern splits them."""
        if self.suffix:
            values = [v if v.isascii() else
                      unicodedata.normalize("NFC", v.decode()).replace("İ", "i̇").encode() for v in values]
        text = b"".join(values).decode()
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        n = len(code)
        if not n:
            none = np.zeros(0, np.int64)
            return SplitWords(np.zeros(0, np.uint8), none, none, none.astype(np.uint64), np.zeros(len(values), np.int64))
        if self.suffix:
            code = _lower()[code]
            data = np.frombuffer(code.tobytes().decode("utf-32-le").encode(), np.uint8)
        else:
            data = np.frombuffer(b"".join(values), np.uint8)
        width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        byte_at = np.zeros(n + 1, np.int64)
        np.cumsum(width, out=byte_at[1:])
        lengths = [len(v) if v.isascii() else len(v.decode()) for v in values]
        text_end = np.cumsum(lengths)
        kind = np.concatenate([_classes()[code], [SPACE]])
        first = np.zeros(n + 1, bool)
        first[0] = True
        first[text_end] = True
        run = first.copy()
        run[1:n] |= kind[1:n] != kind[:n - 1]
        token_start = run.copy()
        if self.suffix:
            token_start |= kind == NUMBER
        else:
            after_space = np.flatnonzero(run[1:n] & ~first[1:n] & (kind[1:n] != SPACE) & (kind[:n - 1] == SPACE)) + 1
            token_start[after_space - 1] = True
            token_start[after_space[code[after_space - 1] == 32]] = False
        self._split_contractions(code, kind, first, run, token_start, n)
        begin = np.flatnonzero(token_start[:n])
        stop = np.append(begin[1:], n)
        if self.suffix:
            word = kind[begin] != SPACE
            begin, stop = begin[word], stop[word]
        a, b = byte_at[begin], byte_at[stop]
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
        keys = rehash_long(mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)), data, a, b)
        return SplitWords(data, a, b, keys, np.searchsorted(begin, text_end))

    def symbols_of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of some words one after the other, and the end of each word."""
        size = end - start
        stop = np.cumsum(size)
        symbols = data[np.repeat(start - (stop - size), size) + np.arange(int(size.sum()))].astype(np.int64)
        if self.suffix:
            symbols[stop - 1] += 256
        return symbols, stop

    def _distinct_words(self, words: SplitWords) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which distinct word each word is; place and number of each distinct word's ids; an array of ids.

        The first words that a process meets, up to ``KNOWN_WORDS``, stay known to it.
        """
        known, known_at, known_counts, known_ids = self._known
        keys, pick, which = np.unique(words.keys, return_index=True, return_inverse=True)
        start, end = words.start[pick], words.end[pick]
        place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        new = known[place] != keys if len(known) else np.ones(len(keys), bool)
        symbols, stop = self.symbols_of(words.data, start[new], end[new])
        size = (end - start)[new]
        fresh, fresh_counts = self.encode_words(symbols, stop - size, stop)
        ids = np.concatenate([known_ids, fresh.astype(np.uint32)])
        fresh_at = len(known_ids) + np.cumsum(fresh_counts) - fresh_counts
        at, counts = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        at[new], counts[new] = fresh_at, fresh_counts
        at[~new], counts[~new] = known_at[place[~new]], known_counts[place[~new]]
        if len(known) < KNOWN_WORDS:
            merged = np.concatenate([known, keys[new]])
            by = np.argsort(merged, kind="stable")
            self._known = (merged[by], np.concatenate([known_at, fresh_at])[by],
                           np.concatenate([known_counts, fresh_counts])[by], ids)
        return which, at, counts, ids

    def _split_contractions(self, code, kind, first, run, token_start, n) -> None:
        """'s 't 'm 'd 're 've 'll are words of their own where an apostrophe starts a word."""
        quote = np.flatnonzero((code[:-1] == 39) & token_start[:n - 1] & run[:n - 1] & (kind[1:n] == LETTER) & ~first[1:n])
        one, two = code[quote + 1], np.where(first[quote + 2], 0, code[np.minimum(quote + 2, n - 1)])
        size = np.where(np.isin(one, [115, 116, 109, 100]), 1, 0)
        size[((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)] = 2
        quote, size = quote[size > 0], size[size > 0]
        token_start[quote + 1] = False
        rest = quote + 1 + size
        token_start[rest[(kind[rest] == LETTER) & ~first[rest]]] = True

    def _encode_with_special(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Texts that hold the written form of a special token: it becomes that token's id."""
        pattern = regex.compile("(" + "|".join(regex.escape(m) for m in self.special) + ")")
        pieces = [pattern.split(v.decode()) for v in values]
        ids, ends = self.encode([p.encode() for parts in pieces for p in parts[::2]])
        result, at, k = [], [], 0
        starts = np.concatenate([[0], ends])
        for parts in pieces:
            for j, p in enumerate(parts):
                if j % 2:
                    result.append(np.array([self.special[p]], np.uint32))
                else:
                    result.append(ids[starts[k]:starts[k + 1]])
                    k += 1
            at.append(sum(map(len, result)) if not at else at[-1] + sum(map(len, result[-len(parts):])))
        return np.concatenate(result).astype(np.uint32), np.array(at, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(2)
def encoder(spec: str) -> Encoder:
    """One encoder per tokenizer file and Python process."""
    return Encoder(spec)
