"""Corpus operators against plain definitions, on small rows that hold the awkward cases."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidepool.llm import ans, near_duplicates, packing, pages, pieces, private, quality, rules, search, token_files, tokens
from tidepool.llm.bpe import encoder
from tidepool.llm.corpus import tokenizer_text

LOWER_CASE, BYTE_LEVEL = "word_bpe_49k.json", "byte_bpe_50k.json"
LOWER = {i: i + 32 for i in range(65, 91)}
ODD = ["", " ", "  a", "a \n b\t\tc", "don't I'll we've 'super ''s !'s 'S", "12345 ½ ٣٤", "a<|endoftext|> b", "é Σας İstanbul ǅ", "日本語 テスト",
       "x" * 700, "ab" * 300, "\x00\x1f\x85c", "́a é", "😀😀 a😀"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, an odd row for each case, a null text, a null key and a repeated row."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(900)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 200, 900]))), "en", f"s{i % 2}") for i in range(120)]
    for i in range(120, 170):
        copy = rows[i % 9 + 3][1].split(" ")
        copy[rng.randrange(len(copy))] = "edited"
        rows.append((i, " ".join(copy).upper() if i % 2 else " ".join(copy), "en", None))
    rows += [(200 + i, t, None, "odd") for i, t in enumerate(ODD)]
    return [*rows, (300, None, "en", "s1"), (None, "no key here", "en", "s1"), rows[5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    clashing = [(*r, 1, "x") for r in texts]
    return spark.createDataFrame(clashing, "doc_id long, text string, lang string, source string, n_words int, kept string").repartition(3).persist()


def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("name", [LOWER_CASE, BYTE_LEVEL])
def test_encoder_equals_library(name):
    rng = random.Random(1)
    cases = ODD + ["".join(rng.choices("abcdefghinost''    \n\t.,!19éßñΣ日́<|>", k=rng.randint(0, 40))) for _ in range(2000)]
    ids, ends = encoder(tokenizer_text(name)).encode([c.encode() for c in cases])
    t, start = library(name), 0
    for case, end in zip(cases, ends.tolist()):
        assert ids[start:end].tolist() == t.encode(case, add_special_tokens=False).ids, case
        start = end


def test_round_trip(docs, texts):
    t, got = library(BYTE_LEVEL), tokens.round_trip(docs, tokenizer_text(BYTE_LEVEL)).collect()
    want = []
    for key, text, *_ in texts:
        ids = t.encode(text or "", add_special_tokens=False).ids
        decoded = t.decode(ids, skip_special_tokens=False)
        want.append((key, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), decoded))))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert tokens.round_trip(empty(docs), tokenizer_text(BYTE_LEVEL)).count() == 0
    back = tokens.decode_ids(tokens.encode_texts(docs, tokenizer_text(BYTE_LEVEL)), tokenizer_text(BYTE_LEVEL))
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {k: t or "" for k, t, *_ in texts}


def test_piece_counts_equal_greedy_cutting(docs, texts):
    e = encoder(tokenizer_text(LOWER_CASE))
    known = set(e.symbols.values())
    for row in pieces.count_pieces(docs, tokenizer_text(LOWER_CASE)).where("doc_id < 4 or doc_id >= 200").collect():
        text = next(t for k, t, *_ in texts if k == row["doc_id"]) or ""
        split, total = e.split([text.encode()]), 0
        for a, b in zip(split.start, split.end):
            symbols = e.symbols_of(split.data, np.array([a]), np.array([b]))[0].tolist()
            while symbols:
                n = next(n for n in range(len(symbols), 0, -1) if tuple(symbols[:n]) in known)
                total, symbols = total + 1, symbols[n:]
        assert (row["n_words"], row["n_pieces"]) == (len(split.start), total)


def test_coding_round_trip_and_damage():
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, ans.BLOCK, 3 * ans.BLOCK + 17):
        ids = (rng.zipf(1.3, n) % 49000).astype(np.uint32)
        coded = ans.encode(ids)
        assert np.array_equal(ans.decode(coded), ids)
    assert np.array_equal(ans.decode(coded, 1, 3), ids[ans.BLOCK:3 * ans.BLOCK])
    broken = bytearray(coded.payload)
    broken[coded.starts[2] + 8 * ans.LANES + 40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        ans.decode(coded._replace(payload=bytes(broken)))


def test_token_files(spark, docs, texts, tmp_path):
    token_files.write_tokens(docs, str(tmp_path / "t"), tokenizer_text(LOWER_CASE), end_id=2)
    t, at, want = library(LOWER_CASE), 0, []
    for key, text, *_ in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((key, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    got = token_files.token_digests(spark, str(tmp_path / "t")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    token_files.write_tokens(empty(docs), str(tmp_path / "e"), tokenizer_text(LOWER_CASE), end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path / "e")).count() == 0


def test_packing(docs, texts):
    rows = packing.pack_texts(docs, tokenizer_text(BYTE_LEVEL), end_id=2, size=256).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    t = library(BYTE_LEVEL)
    total = sum(len(t.encode(x[1] or "", add_special_tokens=False).ids) + 1 for x in texts)
    assert sum(r["length"] for r in rows) == total
    assert len(sequences) <= 1.03 * total / 256 + 1
    assert packing.pack_texts(empty(docs), tokenizer_text(BYTE_LEVEL), end_id=2).count() == 0


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for key, text, *_ in texts:
        w = words((text or "").translate(LOWER))
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets if k is not None}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (
                len(sets[r["doc_id"]]), group[r["doc_id"]], group[r["doc_id"]] == r["doc_id"])
    assert near_duplicates.near_duplicates(empty(docs)).count() == 0


def test_rules_count_and_judge(docs, texts):
    by_key = {k: t for k, t, *_ in texts}
    for r in rules.apply_rules(docs, least_rows=5).collect():
        text = by_key[r["doc_id"]] or ""
        w, full = words(text), [x for x in text.split("\n") if words(x)]
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {i + j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert r["kept"] == (not r["base_failed"])  # all of this prose is alike
    assert rules.apply_rules(empty(docs)).count() == 0
    assert rules.keep_passing(docs, least_rows=5).columns == docs.columns


def test_rules_reject_an_outlier(spark):
    rng = random.Random(2)
    prose = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)), "en", "s") for i in range(60)]
    noise = [(99, " ".join("".join(rng.choices("abcdefgh", k=5)) + "###" for _ in range(80)), "en", "s")]
    rows = spark.createDataFrame(prose + noise, "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in rules.apply_rules(rows, least_rows=5).where("not kept").collect()] == [99]


def test_rules_reject_what_fills_much_of_a_source(spark):
    """Two fifths of one source, and of the only source of a language, are made-up noise; a script without spaces stays."""
    rng = random.Random(3)

    def prose(end="", size=5):
        return " ".join("".join(rng.choices("abcdefgh", k=size)) + end for _ in range(80))

    rows = [(i, prose("###" if i < 40 else ""), "en", "a") for i in range(100)] + [(i, prose(), "en", "b") for i in range(100, 400)]
    rows += [(i, prose("###" if i < 420 else ""), "fr", "c") for i in range(400, 450)] + [(i, prose(size=40), "ja", "d") for i in range(450, 480)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    gone = {r["doc_id"] for r in rules.apply_rules(table, least_rows=20).where("not kept").collect()}
    assert gone == {*range(40), *range(400, 420)}
    assert rules.keep_passing(table, least_rows=20).count() == 420


def test_classifier_on_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    scores = quality.score_documents(docs, labels.where("quality = 1 and doc_id % 3 > 0").select("doc_id"))
    rows = scores.join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert quality.score_documents(docs.where("false"), labels.select("doc_id")).count() == 0


def test_private_data(spark):
    cases = ["a@b.c_d@e.f", "x@y..z a@b", "1.2.3.4.5.6.7.8 300.1.1.1 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1112", "+49 151 12345678. +1",
             "é😀 a@b.co é😀 +1 (499) 555-6503", "", "1" * 3000, None, "a.b@c.d " * 50]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
                "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for r in private.private_spans(rows).collect():
        text = cases[r["doc_id"]] or ""
        want = ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0]))
        assert (r["spans"], r["base_sha256"]) == (want, hashlib.sha256(want.encode()).hexdigest())
    clean = {r["doc_id"]: r["text"] for r in private.redact(rows).collect()}
    assert clean[5] == "é😀 <EMAIL> é😀 <PHONE>" and clean[6] == "" and clean[8] is None
    assert private.private_spans(rows.where("false")).count() == 0


def test_disclosing_word(spark):
    """A made-up name that keeps standing beside one address, in different surroundings, is generalised."""
    around = ["sunny", "green", "heavy", "quick", "lively"]
    varied = [(i, " ".join(w + c for c in "abcdef") + " Zorblax zor@example.org " + " ".join(w + c for c in "ghijkl")) for i, w in enumerate(around)]
    copies = [(10 + i, "this very passage was copied again by bob@example.org and nobody edited it") for i in range(6)]
    rows = spark.createDataFrame([*varied, *copies, (20, "Zorblax was here")], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in private.redact(rows, threshold=0.9).collect()}
    assert clean[20] == "<TERM> was here" and "<TERM> <EMAIL>" in clean[0]
    assert clean[10] == copies[0][1].replace("bob@example.org", "<EMAIL>")


def test_signature_under_different_documents(spark):
    """A made-up signature that never varies discloses its name; the same lines in copies of one document do not."""
    rng = random.Random(4)

    def prose():
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))

    firm = "Vexmar Works of Upper Tindleham Harbourfield and Lower Marrowdown Crossing Road"
    signed = [(i, f"{prose()}\n{firm}\nOrla Quibbleton\norla.quibbleton@example.org") for i in range(12)]
    copied = prose().split(" ")
    copies = [(20 + i, " ".join([*copied[:i], "edited", *copied[i + 1:]]) + "\nTavish Brindlecomb\ntavish@example.org") for i in range(12)]
    clean = {r["doc_id"]: r["text"] for r in private.redact(spark.createDataFrame(signed + copies, "doc_id long, text string")).collect()}
    assert all(clean[i].endswith("\n<TERM> <TERM>\n<EMAIL>") for i in range(12))
    assert all(clean[20 + i].endswith("\nTavish Brindlecomb\n<EMAIL>") for i in range(12))


def test_main_text(spark):
    shell = "<html><head><title>t</title></head><body><nav><a>Home</a></nav>{}<form>Send</form><footer>&copy; x</footer></body></html>"
    plain = "<div>Site motto</div><div>Own text {0}<br>goes  on &amp; ends</div><p>More {0}</p><div>Call us today</div>"
    marked = "<article><h1>Title</h1><p>Site motto<p>Body <b>text</b><div class='comments'>Nice!</div></article><div>Outside</div>"
    rows = [(1, "http://a.org/x/1", shell.format(plain.format("one"))), (2, "http://a.org/x/2?q", shell.format(plain.format("two"))),
            (3, "http://b.org/", shell.format(marked)), (4, None, None), (5, "http://c.org", "<div class='ad'>Buy</div>"), (6, "http://d.org", "a < b")]
    got = {r["page_id"]: r for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i]["text"] for i in range(1, 7)] == [
        "Own text one goes on & ends\n\nMore one", "Own text two goes on & ends\n\nMore two", "Title\n\nSite motto\n\nBody text", "", "", "a < b"]
    assert got[3]["n_chars"] == len(got[3]["text"])


def test_template_lines_inside_a_marked_article(spark):
    """Lines of the template go from marked articles as well; an article that two pages carry stays whole on both."""
    page = "<main><div>Call us today</div><h1>Report {0}</h1><p>What happened in place {0} is told here.</p><div>All rights kept</div></main>"
    rows = [(i, f"http://a.org/{i}", page.format("one" if i == 1 else "two")) for i in (1, 2)]
    rows += [(i, f"http://b.org/{i}", page.format("three")) for i in (3, 4)]
    got = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Report one\n\nWhat happened in place one is told here."
    assert got[2] == "Report two\n\nWhat happened in place two is told here."
    assert got[3] == got[4] == "Call us today\n\nReport three\n\nWhat happened in place three is told here.\n\nAll rights kept"


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{}</body>", "<html id='search'><body><form>{}</form></body></html>", "<div class='share'><div class='menu'>{}</div></div>",
    "<main class='has-sidebar'>{}</main>"])
def test_marks_around_an_article(page):
    inside = "<nav>Home</nav><article><p>Body text</p><div class='share'>Send on</div></article><aside><article>Teaser</article></aside>"
    comments = "<div class='comments'><article class='comment'>Nice!</article></div>"
    assert [x.text for x in pages.lines(page.format(inside + comments)) if x.kind == 1] == ["Body text"]


def test_form_around_a_page_without_an_article():
    page = "<form><nav>Home</nav><div>Body text</div><form>Send</form></form>"
    assert [x.text for x in pages.lines(page) if x.kind == 0] == ["Body text"]


@pytest.mark.parametrize("common_words", [3, 256])
def test_search_equals_full_scoring(docs, texts, monkeypatch, common_words):
    monkeypatch.setattr(search, "COMMON_WORDS", common_words)
    monkeypatch.setattr(search, "SHARD_DOCS", 50)
    monkeypatch.setattr(search, "BLOCK", 8)
    distinct = list({(k, t) for k, t, *_ in texts if k is not None})
    bags = {k: collections.Counter(words((t or "").translate(LOWER))) for k, t in distinct}
    n, mean = len(bags), sum(sum(b.values()) for b in bags.values()) / len(bags)
    df = collections.Counter(w for b in bags.values() for w in b)
    one_each = docs.where("doc_id is not null").select("doc_id", "text").distinct()
    got = collections.defaultdict(list)
    for r in search.search(one_each, one_each.where("doc_id % 40 = 0"), k=5).orderBy("rank").collect():
        got[r["query_id"]].append((r["score"], r["doc_id"]))
    for q in [k for k in bags if k % 40 == 0]:
        scores = [sum(math.log1p((n - df[w] + .5) / (df[w] + .5)) * b[w] * 2.2 / (b[w] + 1.2 * (.25 + .75 * sum(b.values()) / mean))
                      for w in bags[q] if w in b) for k, b in bags.items() if k != q]
        best = sorted((-round(s, 8), k) for s, k in zip(scores, (k for k in bags if k != q)) if s)[:5]
        assert [k for _, k in got[q]] == [k for _, k in best]
        assert [s for s, _ in got[q]] == pytest.approx([-s for s, _ in best], abs=1e-6)
    assert search.search(empty(docs), docs).count() == 0


@pytest.mark.parametrize("many", [0, 10**9])
def test_queries_visit_a_shard_together(monkeypatch, many):
    monkeypatch.setattr(search, "COMMON_WORDS", 4)
    monkeypatch.setattr(search, "MANY", many)
    bags = [[f"w{w}" for w in range(1, 30) if i % w == 0] for i in range(60)] + [[]]
    batch = pa.RecordBatch.from_pydict({"key": list(range(61)), "text": [" ".join(b) for b in bags]})
    row = next(search.index_rows(iter([batch])))
    row = {c: row.column(c)[0].values.to_numpy() if c in ("terms", "found") else row.column(c)[0].as_py() for c in row.schema.names}
    shard = search.Shard(row, row["words"] / 61, row["terms"], np.ones(len(row["terms"])))
    assert len(shard.doc) == sum(row["found"]) - sum(sorted(row["found"])[-4:])  # postings of common words are not walked
    asked = [np.flatnonzero(np.isin(row["terms"], search.word_counts([" ".join(bags[q]).encode()])[1])) for q in (12, 30, 60)]
    for q, (keys, scores) in zip((12, 30, 60), shard.top([12, 30, 60], asked, [search.NONE] * 3, 3)):
        full = [sum(2.2 / (1 + 1.2 * (.25 + .75 * len(b) * 61 / row["words"])) for _ in set(b) & set(bags[q])) for b in bags]
        want = sorted(((-round(s, 9), k) for k, s in enumerate(full) if s and k != q))[:3]
        assert sorted(zip((-scores).tolist(), keys.tolist()))[:3] == [(pytest.approx(s), k) for s, k in want]
