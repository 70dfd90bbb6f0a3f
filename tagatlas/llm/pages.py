"""The main text of web pages, without what a site repeats on its pages.

Each page is parsed into elements, and every element's subtree gets a hash
made from its tag, text and children.  Spark counts on how many pages of a
host each subtree occurs; those found on at least half of them belong to the
site's template and are deleted.  Elements whose tag marks them as navigation,
header, footer or form are left out as well, and so are those with a class, id
or role that as a whole names such a part, an advert, a notice or comments.  If
a page marks its article, only that is taken; its own header holds the headline
and stays.  A name never hides the only article of a page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm.storage import stored
from tagatlas.sources.tables import read_table

# A subtree is part of the template from this share of a host's different pages, and this many.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 10

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>)""", re.DOTALL
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
LEFT_OUT = RAW | frozenset(
    "head nav header footer aside form button select option datalist dialog menu svg math canvas object video audio map".split()
)
# A name is made of words like "site-nav".  It marks an element if all its words are listed here, at least one of them not neutral.
COMMENT_WORDS = frozenset("comment comments commentlist disqus reply replies respond discussion".split())
LEFT_OUT_WORDS = COMMENT_WORDS | frozenset(
    """ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner banners cookie cookies consent gdpr
    notice notices alert popup modal overlay nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toolbar sidebar
    sidebars widget widgets aside header masthead footer share sharing social related recommended recommendations newsletter subscribe
    subscription signup login search form contentinfo complementary""".split()
)
NEUTRAL_WORDS = frozenset("area bar block box container inner list main page section site user wrap wrapper".split())
BLOCKS = frozenset(
    """address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5
    h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# An open element that the start of another one ends, and the elements that such an end does not cross.
ENDS_P = BLOCKS - frozenset("caption tbody td tfoot th thead tr li dd dt body html".split())
ENDED_BY_PEER = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
FENCES = frozenset("html body article main section div table ul ol dl td th blockquote".split())


def names(attributes: str) -> set[frozenset[str]]:
    """The words of each class, id and role in the attributes of an element."""
    values = " ".join(m[1] or m[2] or m[3] or "" for m in MARKS.finditer(attributes)).lower().split()
    return {frozenset(re.findall("[^\\W\\d_]+", v)) for v in values}


class Page:
    """The elements of one page: parent, subtree hash and flags by number, and the text pieces in page order."""

    def __init__(self, source: str) -> None:
        self.parents, self.hidden, self.named, self.main, self.hashes = [-1], [False], [False], [False], [0]
        self.pieces: list[tuple[int, str | None]] = []  # (element, text), or None for the border of a block
        digests = [xxhash.xxh64()]
        stack, tags = [0], ["#page"]
        raw_until = None

        def close(depth: int) -> None:
            while len(stack) > depth:
                node, tag = stack.pop(), tags.pop()
                digest = digests.pop()
                self.hashes[node] = digest.intdigest() - (1 << 63)
                digests[-1].update(digest.digest())
                if tag in BLOCKS:
                    self.pieces.append((node, None))

        def add(text: str) -> None:
            if text:
                digests[-1].update(" ".join(text.split()).encode("utf-8", "surrogatepass"))
                if not self.hidden[stack[-1]]:
                    self.pieces.append((stack[-1], text))

        at = 0
        for found in MARKUP.finditer(source):
            closing, tag, attributes = found.groups()
            tag = (tag or "").lower()
            if raw_until is not None:  # markup inside a script or style is its text
                if not (closing and tag == raw_until):
                    continue
                at, raw_until = found.start(), None
            add(source[at : found.start()])
            at = found.end()
            if not tag:
                continue
            if closing:
                for depth in range(len(tags) - 1, 0, -1):
                    if tags[depth] == tag:
                        close(depth)
                        break
                    if tags[depth] in FENCES and tag not in BLOCKS:
                        break
                continue
            if tag in VOID:
                if tag == "br":
                    add(" ")
                if tag == "hr":
                    self.pieces.append((stack[-1], None))
                continue
            ended = ENDED_BY_PEER.get(tag, frozenset()) | ({"p"} if tag in ENDS_P else frozenset())
            for depth in range(len(tags) - 1, 0, -1) if ended else ():
                if tags[depth] in ended:
                    close(depth)
                    break
                if tags[depth] in FENCES:
                    break
            parent, node = stack[-1], len(self.parents)
            marks = names(attributes) if tag not in ("html", "body") else set()
            parts = [m for m in marks if m <= LEFT_OUT_WORDS | NEUTRAL_WORDS and not m <= NEUTRAL_WORDS]
            comments = any(m & COMMENT_WORDS for m in parts)
            headline = tag == "header" and self.main[parent]
            self.parents.append(parent)
            self.hashes.append(0)
            self.hidden.append(self.hidden[parent] or comments or (tag in LEFT_OUT and not headline))
            self.named.append(bool(parts) and not headline)
            self.main.append(self.main[parent] or tag in ("article", "main") or frozenset(["main"]) in marks)
            if tag in BLOCKS:
                self.pieces.append((node, None))
            stack.append(node)
            tags.append(tag)
            digests.append(xxhash.xxh64(tag))
            if tag in RAW and not attributes.endswith("/>"):
                raw_until = tag
        if raw_until is None:
            add(source[at:])
        close(1)
        self.hashes[0] = digests[0].intdigest() - (1 << 63)

    def _removed(self, named: list[bool], template: frozenset[int]) -> list[bool]:
        removed = list(self.hidden)
        for node in range(1, len(removed)):
            removed[node] = removed[node] or removed[self.parents[node]] or named[node] or self.hashes[node] in template
        return removed

    def _shows_main(self, removed: list[bool]) -> bool:
        return any(text and text.strip() and self.main[node] and not removed[node] for node, text in self.pieces)

    def removed(self, template: frozenset[int] = frozenset()) -> tuple[list[bool], bool]:
        """Which elements are left out, and whether text of a marked article is left."""
        removed = self._removed(self.named, template)
        if self._shows_main(removed):
            return removed, True
        # If names hide every article, they do not count for what holds one.
        named = list(self.named)
        for node in range(len(named) - 1, 0, -1):
            if self.main[node] and not self.main[self.parents[node]] and not self.hidden[node]:
                while node > 0:
                    named[node], node = False, self.parents[node]
        lifted = self._removed(named, template) if named != self.named else removed
        return (lifted, True) if self._shows_main(lifted) else (removed, False)

    def subtrees(self) -> list[int]:
        """The distinct hashes of elements that hold text still to be taken."""
        removed, _ = self.removed()
        nodes = {node for node, text in self.pieces if text and text.strip() and not removed[node]}
        found: set[int] = set()
        while nodes:
            found |= nodes
            nodes = {self.parents[n] for n in nodes} - found - {-1, 0}
        return sorted({self.hashes[n] for n in found if n})

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The blocks of text outside hidden and template elements, one on each line."""
        removed, only_main = self.removed(template)
        blocks, current = [], []
        for node, text in [*self.pieces, (0, None)]:
            if text is None:
                if line := " ".join(html.unescape("".join(current)).split()):
                    blocks.append(line)
                current = []
            elif not removed[node] and (self.main[node] or not only_main):
                current.append(text)
        return "\n".join(blocks)


def host(url: Column) -> Column:
    """The lower-case host of a URL; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: the hashes of the subtrees that recur over each host's pages.

    Pages with equal content count once, so an article published many times
    is not taken for a template.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                parsed = [Page(text.as_py() or "") for text in rows.column("html")]
                yield pa.RecordBatch.from_pydict({
                    "host": rows.column("host"),
                    "page": pa.array([p.hashes[0] for p in parsed], pa.int64()),
                    "subtrees": pa.array([p.subtrees() for p in parsed], pa.list_(pa.int64())),
                })

    hashed = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(parse, "host string, page long, subtrees array<long>")
    different = stored(pages.sparkSession, hashed.dropDuplicates(["host", "page"]), "page-subtrees")
    sizes = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    counts = different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
    # A page's subtrees bound the list: at most two of them on average reach half of the pages for each one of a page.
    return (
        counts.where(F.col("n") >= TEMPLATE_PAGES).join(sizes, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
        .groupBy("host").agg(F.collect_list("subtree").alias("template"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html, ...)``.

    White space inside a block becomes one space; blocks are joined by line
    ends.  A null or empty page gives an empty text; pages without a URL
    form one site.  Repeated rows each give their row, and an empty table gives
    an empty result.
    """
    templates = stored(pages.sparkSession, site_templates(pages), "site-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                texts = [
                    Page(text.as_py() or "").text(frozenset(template.as_py() or ()))
                    for text, template in zip(rows.column("html"), rows.column("template"), strict=True)
                ]
                yield pa.RecordBatch.from_pydict({
                    "page_id": rows.column("page_id").cast(pa.int64()), "url": rows.column("url"),
                    "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                })

    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("host")).join(templates, "host", "left")
    return rows.select("page_id", "url", "html", "template").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, folder, "pages"))
