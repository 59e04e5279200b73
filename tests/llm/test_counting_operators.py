"""Common lines, importance resampling and set phrases against plain definitions, on small rows with odd cases."""

from __future__ import annotations

import collections
import math
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from tidepool.llm import common_lines, phrases, resampling

BLANKS = " \t\n\x0b\f\r"
LOWER = {i: i + 32 for i in range(65, 91)}
COLUMNS = "doc_id long, text string, lang string, n_lines int, weight string, rank int, n int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared lines in several spellings, set phrases, null and empty texts, repeated keys and rows."""
    rng = random.Random(3)
    shared = ["Home | About", "  home | about\t", "HOME | ABOUT\r", "Été Él", "été Él", "\x1cHome | About", "", "   "]
    common = ["new york city", "New  York\tCity", "as well as", "Éa bc", "x-1 y_2"]
    made = []
    for i in range(90):
        lines = []
        for _ in range(rng.randint(1, 12)):
            words = rng.choices(["a", "b", "cd", "Ef", "été", "g1", *common], k=rng.randint(0, 9))
            lines.append(rng.choice(shared) if rng.random() < 0.3 else rng.choice([" ", "  ", ", ", ". "]).join(words))
        made.append((i, "\n".join(lines), rng.choice(["en", "fr", None, ""])))
    made += [(200, None, "en"), (201, "", None), (202, "\n\n", "fr"), (203, "a " * 30_000 + "\n" + "home | about\n" * 2000, "en"),
             (None, "no key\nhome | about", "en"), (None, "another\nhome | about", "en"), (5, "same key\nhome | about", "en"), made[7], made[7]]
    return [(*r, 1, "w", 2, 3) for r in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).persist()


@pytest.mark.parametrize("least_documents, least_length", [(10, 1), (2, 1), (10, 0), (3, 9)])
def test_common_lines_leave_every_document(docs, rows, least_documents, least_length):
    def same(line):
        return line.strip(BLANKS).translate(LOWER)

    documents = collections.Counter(k for r in rows for k in {same(line) for line in (r[1] or "").split("\n")})
    expected = []
    for key, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(same(line)) < least_length or documents[same(line)] < least_documents]
        expected.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = common_lines.drop_common_lines(docs, least_documents=least_documents, least_length=least_length)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(expected)


def test_common_lines_use_no_python_on_executors(docs):
    plan = common_lines.drop_common_lines(docs)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


def runs(text, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_draws_by_weight_and_noise(spark, docs, rows):
    target = ["new york city a b", "été", None, ""]
    buckets, percent = 50, 20
    source = np.bincount([b for r in rows for b in runs(r[1], buckets)[1]], minlength=buckets)
    wanted = np.bincount([b for t in target for b in runs(t, buckets)[1]], minlength=buckets)
    ratio = [math.floor(1000 * math.log((t + 1) * (source.sum() + buckets) / ((s + 1) * (wanted.sum() + buckets)))) for s, t in zip(source, wanted)]
    scored = []
    for key, text, *_ in rows:
        n, features = runs(text, buckets)
        weight = sum(ratio[b] for b in features)
        h = int(sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        scored.append((key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n))
    long_enough = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0], r[1], r[2]))
    drawn = len(long_enough) * percent // 100
    expected = [(*r[:4], i + 1 if i < drawn else None) for i, r in enumerate(long_enough)] + [(*r[:4], None) for r in scored if r[4] < 20]
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, buckets=buckets)
    assert drawn > 3 and collections.Counter(map(tuple, got.collect())) == collections.Counter(expected)


@pytest.mark.parametrize("least, top, bits", [(30, 2000, 1 << 20), (3, 40, 1 << 20), (3, 2000, 1 << 15)])
def test_phrases_equal_counting_all_runs(docs, rows, least, top, bits):
    """A set of 2**15 bits is nearly full here, so most rare runs pass it; the result must not change."""
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    expected = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in candidates.items():
            if any(100 * b >= 80 * a for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        expected += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:top])]
    got = phrases.collocations(docs, top=top, least=least, filter_bits=bits).collect()
    assert len(expected) > 3 and sorted(map(tuple, got)) == sorted(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10 ** 15 + 7
    table = spark.createDataFrame([("en", 1, "a", n), ("en", 1, "b", 2 * n), ("en", 2, "a b", n - 1)], "lang string, length int, phrase string, n long")
    assert phrases._scored(table).first()["score"] == 2_000_000 * (n - 1) // (3 * n)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    assert common_lines.drop_common_lines(none).count() == 0
    assert resampling.resample(none, none).count() == 0
    assert phrases.collocations(none).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()
