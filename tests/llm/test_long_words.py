"""Long words that were made up to share a polynomial hash stay apart."""

from __future__ import annotations

import numpy as np
import pytest

from tidepool.llm.bpe import encoder
from tidepool.llm.corpus import tokenizer_text
from tidepool.llm.scan import Words


def swapped(length: int) -> list[bytes]:
    """Two words of a and b; in the second, every a is a b and every b an a."""
    word = bytes(97 + bin(i).count("1") % 2 for i in range(length))
    return [word, word.translate(bytes.maketrans(b"ab", b"ba"))]


@pytest.mark.parametrize("length", [512, 1024, 2048, 4096])
def test_hashes_differ(length):
    assert len(np.unique(Words(swapped(length)).hashes())) == 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_of_one_batch_keep_their_tokens(name):
    words = swapped(2048)
    e = encoder(tokenizer_text(name))
    ids, ends = e.encode(words)
    alone = [encoder(tokenizer_text(name)).encode([w])[0].tolist() for w in words]
    assert [ids[:ends[0]].tolist(), ids[ends[0]:].tolist()] == alone and alone[0] != alone[1]
