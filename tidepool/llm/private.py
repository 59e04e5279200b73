"""Personal data, and the words that give it away, found and replaced by column expressions alone.

Addresses and numbers are found by pattern.  They are the protected entities.  A word near them may
disclose one as well, as a name that keeps standing beside the same address does.  How much it
tells is estimated from the whole corpus: the pointwise mutual information of word and entity, as a
share of the information in the entity itself.  Words above a share are generalised to ``<TERM>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.corpus import settle

#: Quantifiers are possessive and runs are entered at their start only, so time is linear in the text;
#: the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
#: Characters on each side of an entity in which words count as its neighbours.
CONTEXT = 80
#: Up to so many words (a few megabytes) are sent to all tasks; more are joined by exchange.
BROADCAST_WORDS = 100_000
#: Up to so many disclosing words are looked up in each text as it is read; more are joined by exchange.
LISTED_WORDS = 1000


def _occurs(text: Column, kind: str) -> Column:
    """A cheap test that texts with a match pass."""
    return {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][0-9 -]{11}"),
            "phone": text.contains("+")}[kind]


def _valid(value: Column, kind: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        # From the right, every second digit counts twice, and a two-digit double as the sum of its digits.
        values = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
        total = F.aggregate(values, F.lit(0), lambda a, b: a + b)
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def _located(text: Column, pattern: Column, kind: str) -> Column:
    """Matches from left to right with their place in code points (end exclusive) and the text around them."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>").alias("found"))

    def step(state, pair):
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        entry = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["hit"].alias("value"),
                         F.substring(pair["gap"], -CONTEXT, CONTEXT).alias("before"), F.substring(pair["next"], 1, CONTEXT).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(entry)).alias("found"))

    # Zipped, as an array named inside a lambda would be computed again for each element.
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("next")),
                     lambda pair: pair["hit"].isNotNull())
    return F.aggregate(pairs, start, step, lambda state: state["found"])


def base_spans(text: Column) -> Column:
    """Valid e-mail addresses, IP addresses, card numbers and phone numbers, by kind, then place."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>")

    def of(kind: str) -> Column:
        valid = F.filter(_located(text, F.lit(PATTERNS[kind]), kind), lambda s: _valid(s["value"], kind))
        return F.when(_occurs(text, kind), valid).otherwise(none)

    return F.concat(*map(of, KINDS))


def _replaced(text: Column, spans: Column, label, margin: int = 0) -> Column:
    """``text`` with ``label(kind)`` in place of each span and ``margin`` characters on its sides; those that overlap become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.greatest(s["start"] - margin, F.lit(0)).alias("start"), (s["end"] + margin).alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state, s):
        added = F.concat(state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), label(s["kind"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], added).otherwise(state["text"]).alias("text"))

    return F.aggregate(ordered, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))


def _least_pair(text: Column) -> Column:
    """The least hash of two adjoining words: equal for copies, edited ones mostly included, and seldom for other texts."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.filter(F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b")), lambda p: p["b"].isNotNull())
    return F.array_min(F.transform(pairs, lambda p: F.xxhash64(p["a"], p["b"])))


def disclosing_words(found: DataFrame, text: str, threshold: float, least_contexts: float) -> DataFrame:
    """Words (column ``word``) that tell at least the share ``threshold`` of some entity's information.

    ``found`` has the texts and their base spans in _spans.  A word counts if it stands beside an entity at least
    three times, in different documents: (sum of counts)**2 / (sum of squared counts) over the documents, copies
    taken as one, has to exceed ``least_contexts``.  Documents are told apart by their text outside the
    surroundings of entities, so a signature counts under each text, and by the whole text if no other is
    left.  Words inside base spans are not counted.
    """
    texts = found.where(F.size("_spans") > 0).select("_spans", F.coalesce(
        _least_pair(_replaced(F.col(text), F.col("_spans"), lambda kind: F.lit(" . "), CONTEXT)), _least_pair(F.col(text)), F.lit(0)).alias("_document"))
    around = F.concat(F.regexp_replace("s.before", rf"^\p{{L}}+(?=[\s\S]{{{CONTEXT // 2}}})", ""), F.lit(" "),
                      F.regexp_replace("s.after", rf"(?<=[\s\S]{{{CONTEXT // 2}}})\p{{L}}+$", ""))
    beside = texts.select("_document", F.explode("_spans").alias("s")).select(
        "_document", F.sha2(F.concat("s.kind", F.lit(":"), F.lower("s.value")), 256).alias("entity"),
        F.array_distinct(F.regexp_extract_all(F.lower(F.regexp_replace(around, PATTERNS["email"], " ")), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("words"))
    entities = beside.groupBy("entity").agg(F.count(F.lit(1)).alias("_entity"))
    together = beside.select("entity", "_document", F.explode("words").alias("word")).groupBy("entity", "word", "_document").agg(F.count(F.lit(1)).alias("_n"))
    together = together.groupBy("entity", "word").agg(F.sum("_n").alias("_both"), F.sum(F.col("_n") * F.col("_n")).alias("_nn"))
    together = settle(together.where((F.col("_both") >= 3) & (F.col("_both") * F.col("_both") > least_contexts * F.col("_nn"))).join(entities, "entity"))
    if together.isEmpty():
        return together.select("word")
    bare = F.when(F.size("_spans") > 0, _replaced(F.col(text), F.col("_spans"), lambda kind: F.lit(" "))).otherwise(F.col(text))
    in_text = found.select(F.explode(F.regexp_extract_all(F.lower(bare), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    total = found.agg(F.sum(F.size(F.split(text, r"\s+")))).first()[0]
    # Counted before the join, as common words beside an entity would pass it at each of their places.
    joined = together.join(in_text.groupBy("word").agg(F.count(F.lit(1)).alias("_word")), "word")
    information = F.log2(F.lit(float(total)) / F.col("_entity"))
    mutual = F.log2(F.col("_both") * F.lit(float(total)) / (F.col("_word") * F.col("_entity")))
    return settle(joined.where(mutual >= threshold * information).select("word").distinct())


def _with_words(rows: DataFrame, words: DataFrame) -> DataFrame:
    few = words.limit(BROADCAST_WORDS + 1).count() <= BROADCAST_WORDS
    return rows.join(F.broadcast(words) if few else words, "word", "left_semi")


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.95, least_contexts: float = 2.0) -> DataFrame:
    """All columns of ``docs`` and ``_spans``: what gives away personal data, by kind, then place.

    A null or empty text has no spans.  Repeated rows are searched alike; rows with a null key too.
    """
    found = docs.withColumn("_spans", base_spans(F.coalesce(F.col(text), F.lit(""))))
    words = disclosing_words(found.select(text, "_spans"), text, threshold, least_contexts)
    listed = [r["word"] for r in words.limit(LISTED_WORDS + 1).collect()]
    if not listed:
        return found
    words_of = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0)))
    if len(listed) <= LISTED_WORDS:
        own = F.array_join(F.array_intersect(words_of, F.array(*map(F.lit, sorted(listed)))), "|")
        joined = found.withColumn("_words", F.when(F.length(own) > 0, own))
    else:
        in_text = docs.select(F.col(key).alias("_k"), F.explode(words_of).alias("word"))
        own = _with_words(in_text, words).groupBy("_k").agg(F.array_join(F.array_sort(F.collect_set("word")), "|").alias("_words"))
        joined = found.join(own, F.col(key).eqNullSafe(F.col("_k")), "left").drop("_k")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("_words"), F.lit(r")(?!\p{L})"))
    terms = F.filter(_located(F.col(text), pattern, "term"),
                     lambda t: ~F.exists("_spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    spans = F.when(F.col("_words").isNotNull() & F.col(text).isNotNull(), F.concat("_spans", terms)).otherwise(F.col("_spans"))
    return joined.withColumn("_spans", spans).drop("_words")


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``key``, the number of spans of each base kind, base_sha256 (digest of the base spans) and spans (all, as text)."""
    found = find_private(docs.select(key, text), key, text, **options)

    def number(kind: str) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("_spans", lambda s: s["kind"] != "term")
    return found.select(key, *map(number, KINDS), F.sha2(describe(base), 256).alias("base_sha256"), describe(F.col("_spans")).alias("spans"))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with each span replaced by its kind, as ``<EMAIL>``; spans that overlap become one.

    Texts without spans, null and empty ones included, stay as they are.
    """
    found = find_private(docs, key, text, **options)
    replaced = _replaced(F.col(text), F.col("_spans"), lambda kind: F.concat(F.lit("<"), F.upper(kind), F.lit(">")))
    return found.withColumn(text, F.when(F.size("_spans") > 0, replaced).otherwise(F.col(text))).drop("_spans")
