"""Stages from raw documents to training sequences."""

from __future__ import annotations

import corpus_pipeline
from tidepool.llm import near_duplicates


def test_copies_are_linked_from_four_fifths(spark):
    """Of 100 and 100 five-word windows, documents 1 and 2 share 90 (0.818), documents 3 and 4 share 88 (0.786)."""
    def text(name, own, edited=""):
        return " ".join([f"{name}{i}" for i in range(104 - own)] + [f"{name}{edited}x{i}" for i in range(own)])

    rows = [(1, text("a", 10)), (2, text("a", 10, "b")), (3, text("c", 12)), (4, text("c", 12, "d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_copies(spark, docs, "").collect()) == [1, 3, 4]


def test_repeated_keys_lose_no_text(spark):
    """Ids 5 and 5 are a copy of 1 and an unrelated text; 7 comes twice with one text; null keys stay.  The texts are made up."""
    texts = [" ".join(f"{a}{i}" for i in range(60)) for a in "abcd"]
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (7, texts[2]), (7, texts[2]), (None, texts[3]), (None, texts[3]), (8, None), (8, "")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    got = near_duplicates.keep_first(docs, percent=80, half_keys=12)
    assert got.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got.collect()) == sorted(
        [(1, texts[0]), (5, texts[1]), (7, texts[2]), (0, texts[3]), (0, texts[3]), (8, "")])
