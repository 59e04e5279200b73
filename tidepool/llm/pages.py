"""Main text of web pages by comparing each page with its neighbour on the same site.

Pages of a host are ordered by URL path and paired.  The longest common subsequence of two pages'
text lines is what their template wrote, and those lines are deleted, inside elements marked as the
article too.  Two pages may carry the same article, so one that shares over half of its text is kept
whole.  Menus, forms and other parts that are never article text go by their markup even where no
neighbour has them.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.corpus import map_texts, settle
from tidepool.operators.ranking import with_global_position
from tidepool.session import ship_library

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title"}
INLINE = set("a abbr b bdi bdo cite code data dfn em font i img ins del kbd label mark q s samp small span strike strong sub sup "
             "time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = {"nav", "footer", "aside", "head", "button", "select", "dialog", "menu"}
#: Names in classes, ids and roles.  They and forms count only where no article lies inside, as they are put around whole pages too.
MARKED_FURNITURE = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent notice popup "
                       "modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer contentinfo "
                       "complementary comment comments reply replies disqus related share sharing social login search".split())


class Line(NamedTuple):
    """One block of text; ``kind``: 1 inside a marked article, 0 elsewhere, -1 in a part that is never article text."""

    text: str
    kind: int


class Part:
    """A block element; its kind is known once the page is read, as an article inside (``holds``) overrules its marks."""

    __slots__ = ("around", "never", "marked", "header", "article", "holds", "kind")

    def __init__(self, around: Part | None, never: bool = False, marked: bool = False, header: bool = False, article: bool = False):
        self.around, self.never, self.marked, self.header, self.article = around, never, marked, header, article
        self.holds, self.kind = False, 0

    def hold(self) -> None:
        """Note an article inside this element and those around it, but not beyond a part that is never article text."""
        part: Part | None = self
        while part and not part.holds and not part.never:
            part.holds, part = True, part.around

    def settle(self) -> None:
        """Set the kind; the element around has its own already."""
        outer = self.around.kind if self.around else 0
        if self.never or not self.holds and (self.marked or outer < 1 and self.header):
            self.kind = -1
        else:
            self.kind = 1 if outer == 0 and self.article else outer


def lines(page: str) -> list[Line]:
    """Blocks of visible text in page order, references decoded and white space folded."""
    found: list[tuple[str, Part]] = []
    stack: list[tuple[str, Part]] = []
    parts: list[str] = []
    at, root = 0, Part(None)
    part, opened = root, []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, part))
        parts.clear()

    while m := TAG.search(page, at):
        parts.append(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if name == "br":
            parts.append(" ")
            continue
        if m[1]:
            if name not in INLINE:
                end_block()
            if any(n == name for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
                if name not in INLINE:
                    part = stack[-1][1] if stack else root
            continue
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else at if name == "title" else len(page)
            continue
        if name not in INLINE:
            end_block()
            while stack and stack[-1][0] in ("p", *INLINE):  # a new block ends an open paragraph
                stack.pop()
            part = stack[-1][1] if stack else root
        if name in VOID:
            continue
        marks = set(re.split(r"[^a-z]+", " ".join(NAMES.findall(m[3])).lower())) if m[3] else set()
        if name not in INLINE:
            article, header = name in ("article", "main") or "main" in marks, name == "header" or "header" in marks
            marked = name not in ("html", "body", "main") and (name == "form" or not marks.isdisjoint(MARKED_FURNITURE))
            if name in ("article", "main") and not marked:
                part.hold()
            elif name in ("nav", "footer") or "main" in marks and not marked:
                for n, p in stack:
                    p.holds |= n == "form"  # one around the whole page
            if name in FURNITURE or marked or header or article:
                part = Part(part, name in FURNITURE, marked, header, article)
                opened.append(part)
        stack.append((name, part))
    parts.append(page[at:])
    end_block()
    for p in opened:
        p.settle()
    return [Line(text, p.kind) for text, p in found]


def common(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places in ``a`` and ``b`` of a longest common subsequence; a row of the table is one integer's bits."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    rows = []
    for y in b:
        u = row & where.get(y, 0)
        row = (row + u | row - u) & full
        rows.append(row)
    i, j, in_a, in_b = len(a), len(b), [], []
    while i and j:
        bit = 1 << i - 1
        if rows[j - 1] & bit:
            i -= 1
            continue
        j -= 1
        if j and not rows[j - 1] & bit:
            continue
        i -= 1
        in_a.append(i)
        in_b.append(j)
    return in_a, in_b


def _line_hashes(values: list[bytes]) -> list:
    from xxhash import xxh3_64_intdigest
    found = [lines(v.decode()) for v in values]
    return [[[xxh3_64_intdigest(x.text) - (1 << 63) for x in page] for page in found],
            [[len(x.text) if x.kind == 1 else 0 for x in page] for page in found]]


def template_lines(places: list[int], sizes: list[int]) -> list[int]:
    """Those of the shared ``places`` that the template wrote; ``sizes`` has the length of each line of the marked article, else 0."""
    copied = 2 * sum(sizes[i] for i in places) > sum(sizes)
    return [i for i in places if not (copied and sizes[i])]


def shared_lines(pages: DataFrame) -> DataFrame:
    """Numbers of the template lines that each page (_row, _url, _html) shares with its neighbour, as (_row, _shared).

    A host's pages are paired in the order of their
    paths; the last of an odd number joins the pair before it, and a host's only page shares nothing.
    """
    path = F.regexp_replace("_url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://|[?#][\s\S]*$", "")
    host = F.lower(F.regexp_extract(path, r"^[^/]*", 0))
    hashed = map_texts(pages.select("_row", host.alias("_host"), F.regexp_replace(path, "/$", "").alias("_path"), "_html"),
                       ["_row", "_host", "_path"], "_html", "_lines array<long>, _sizes array<int>", lambda: _line_hashes)
    placed = with_global_position(hashed, [F.col("_host"), F.col("_path"), F.col("_row")], "_at")
    hosts = placed.groupBy("_host").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    pair = F.least(F.floor((F.col("_at") - F.col("_first")) / 2), F.greatest(F.floor(F.col("_n") / 2) - 1, F.lit(0)))
    # Two or three pages to a group.  One key in place of two deals a large host's pairs out again after the join.
    groups = placed.join(hosts, "_host").groupBy(F.struct("_host", pair).alias("_pair")).agg(
        F.array_sort(F.collect_list(F.struct("_at", "_row", "_lines", "_sizes"))).alias("_pages")).select("_pages")

    def run(batches):
        for batch in batches:
            rows, shared = [], []
            for group in batch.column(0).to_pylist():
                marks: list[set[int]] = [set() for _ in group]
                for k in range(1, len(group)):
                    for page, places in zip((k - 1, k), common(group[k - 1]["_lines"], group[k]["_lines"])):
                        marks[page].update(template_lines(places, group[page]["_sizes"]))
                rows += [p["_row"] for p in group]
                shared += [sorted(m) for m in marks]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], names=["_row", "_shared"])

    return groups.mapInArrow(run, "_row long, _shared array<int>")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The article of every whole page: ``key``, ``url``, text, n_chars (its code points) and n_shared_lines.

    Blocks are joined in page order by two line feeds.  The text has the blocks of the article that a page
    marks, or else all blocks, without those of the template, shared with the neighbouring page, and
    those in a menu, form, advert, comment or the like.  A null or empty page, and one without such blocks, has the empty text.
    Pages without a URL form one host.  Repeated rows get equal results, and unclosed elements end with the
    element around them.
    """
    ship_library(pages.sparkSession)
    source = pages.select(F.xxhash64(key, url, page).alias("_row"), F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(page).alias("_html"))
    shared = settle(shared_lines(source.select("_row", F.coalesce("_url", F.lit("")).alias("_url"), "_html").dropDuplicates(["_row"])))
    joined = source.join(shared, "_row", "left").select("_key", "_url", "_html", "_shared")

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts, counts = [], []
                for raw, gone in zip(part.column(2), part.column(3)):
                    found, gone = lines(raw.as_py() or ""), set(gone.as_py() or ())
                    wanted = int(any(x.kind == 1 for x in found))
                    texts.append("\n\n".join(x.text for i, x in enumerate(found) if x.kind == wanted and i not in gone))
                    counts.append(len(gone))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                                 names=["_key", "_url", "text", "n_shared_lines"])

    schema = type(joined.schema)([joined.schema["_key"], joined.schema["_url"]]).add("text", "string").add("n_shared_lines", "long")
    result = joined.mapInArrow(run, schema)
    return result.select(F.col("_key").alias(key), F.col("_url").alias(url), "text", F.length("text").cast("long").alias("n_chars"), "n_shared_lines")
