"""Main text of web pages, without what a site puts around it.

Each page is parsed into blocks of text.  Menus, headers, footers,
sidebars, notices, adverts, forms, scripts and reader comments are recognised
by their elements, roles and class names.  A class name may also stand on a
wrapper around the whole page, so it drops no element that holds the page's
article.

What belongs to the site's template is found by comparing its pages: element
subtrees are hashed, hashes are counted per host, and text in subtrees that
recur on many pages of the host is dropped.  This comes first; marks and names
judge what is left, so a short article stands out once the template is gone.

Plain text inside ``article`` or ``main`` elements is never taken for a
template: several pages may carry the same article.  Sections of an article
whose names may mean its content as well as a part of the template, such as
"related-work", are dropped only if they recur.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import stored
from emporia.sources.feeds import read_table

MIN_PAGES = 5
#: Elements without content of their own, and elements that never hold main text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
AROUND = frozenset("head nav header footer aside form script style noscript template iframe object svg button select "
                   "textarea dialog menu".split())
#: Elements that run within a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Words in class names, ids and roles that name what is around an article.
#: "has-sidebar" and the like describe what an element holds, not what it is.
NAMES = re.compile(r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!without[-_])(?<!no[-_])(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|header|"
                   r"banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|social|share|sharing|related|"
                   r"comments?|commentlist|respond|disqus\w*|search|complementary|contentinfo|hidden)(?![a-z])")
#: Names that never mean a part of an article, wherever they stand.
FOREIGN = re.compile(r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo|cookies?|consent|popup|modal|newsletter|subscribe|sidebar|"
                     r"comments?|commentlist|respond|disqus\w*)(?![a-z])")
#: Reader comments are often marked as articles of their own.
COMMENT = re.compile(r"(?<![a-z])comments?(?![a-z])")
#: What class names say of a block: nothing, that it is in a named element with an article, or in one without.
PLAIN, WRAPPED, NAMED = range(3)


class _Blocks(HTMLParser):
    """Collects ``[text, in_article, subtrees, named]`` for the blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[list] = []  # tag, around, article, digest, first block, named, doubtful
        self.text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append([text, any(x[2] for x in self.open), [], PLAIN])

    def _close(self, upto: int) -> None:
        while len(self.open) > upto:
            tag, around, article, digest, first, named, doubtful = self.open[-1]
            if tag not in INLINE or named or doubtful:
                self._end_block()
            if named:
                for block in self.blocks[first:]:
                    block[3] = max(block[3], named)
            self.open.pop()
            value = digest.intdigest()
            if self.open:
                self.open[-1][3].update(value.to_bytes(8, "little"))
            if tag not in ("html", "body"):
                for _, inside, subtrees, _ in self.blocks[first:]:
                    if doubtful or not inside:
                        subtrees.append(value - (1 << 63))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            for i in range(len(self.open) - 1, -1, -1):
                # A new block ends an open paragraph; a list item or cell ends the one before it.
                if self.open[i][0] == "p" or self.open[i][0] == tag and tag in ("li", "dd", "dt", "tr", "td", "th", "option"):
                    self._close(i)
                    break
                if self.open[i][0] not in INLINE:
                    break
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        inside = bool(self.open and self.open[-1][1])
        around = inside or tag in AROUND or any(k == "hidden" for k, _ in attrs)
        # An article may have a header of its own, but a page's header is around it.
        article = tag in ARTICLE and not around and not (tag == "article" and COMMENT.search(names))
        named = NAMED if not around and not article and tag not in ("html", "body") and NAMES.search(names) else PLAIN
        # Within an article, most names may as well mean its content: whether they recur tells.
        doubtful = bool(named and not FOREIGN.search(names) and any(x[0] == "article" and x[2] for x in self.open))
        if doubtful:
            named = PLAIN
        if named or doubtful or around and not inside:
            self._end_block()
        if article:
            self._unname(tag)
        self.open.append([tag, around, article, xxhash.xxh64(tag), len(self.blocks), named, doubtful])

    def _unname(self, tag: str) -> None:
        """Let the names of open elements count less, or not at all, as an ``article`` or ``main`` begins in them."""
        for element in self.open:
            if element[0] == "article" and element[2]:
                return  # what is named within an article is no wrapper around it
            if element[5]:
                element[5] = PLAIN if tag == "main" else min(element[5], WRAPPED)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # "/>" means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close(i)
                return

    def handle_data(self, data: str) -> None:
        if self.open:
            self.open[-1][3].update(data.encode("utf-8", "surrogatepass"))
            if self.open[-1][1]:
                return
        self.text.append(data)


def marked_blocks(html: str | None) -> list[tuple[str, bool, bool, list[int]]]:
    """Text blocks of a page in order: text, whether in an article, whether named as around it, and hashes of subtrees.

    Articles in elements with a telling class name, such as related stories,
    count only if there is no longer article elsewhere.  If such elements hold
    all of the page's text, their names mean nothing.
    """
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page._close(0)
    page._end_block()
    lengths = [sum(len(b[0]) for b in page.blocks if b[1] and b[3] == kind) for kind in (PLAIN, WRAPPED)]
    most = WRAPPED if lengths[1] >= lengths[0] else PLAIN
    telling = any(b[3] <= most for b in page.blocks)
    return [(text, inside, telling and named > most, subtrees) for text, inside, subtrees, named in page.blocks]


def page_blocks(html: str | None) -> list[tuple[str, bool, list[int]]]:
    """The main text of a page judged alone: text, whether in an article, and hashes of subtrees for each block.

    If articles hold most of the page's text, only their blocks are returned.
    """
    blocks = [(text, inside, subtrees) for text, inside, named, subtrees in marked_blocks(html) if not named]
    marked = [b for b in blocks if b[1]]
    return marked if 2 * sum(len(b[0]) for b in marked) > sum(len(b[0]) for b in blocks) else blocks


def site_of(url: str = "url") -> F.Column:
    """The host of a URL, lower-cased, without ``www.``; empty if there is none."""
    host = F.regexp_extract(F.lower(F.coalesce(F.col(url), F.lit(""))), r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return host


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    Blocks are trimmed, white space in them becomes one space, and they are
    joined by newlines.  NULL or empty pages have empty text.  A subtree is
    part of a site's template if it occurs on at least
    ``min_pages`` different pages of its host, however many pages the host has:
    a section's menu is on few pages of a large site.

    Pages are parsed twice, for their subtrees and for their text, so that no
    text has to be stored until the templates are known.
    """
    @F.pandas_udf("array<bigint>")
    def subtrees(htmls: pd.Series) -> pd.Series:
        return pd.Series([list({tree for b in marked_blocks(h) for tree in b[3]}) for h in htmls], dtype=object)

    @F.pandas_udf("array<struct<text:string,inside:boolean,subtrees:array<bigint>>>")
    def unnamed_blocks(htmls: pd.Series) -> pd.Series:
        return pd.Series([[{"text": text, "inside": inside, "subtrees": trees} for text, inside, named, trees in marked_blocks(h) if not named]
                          for h in htmls], dtype=object)

    place = [site_of().alias("host"), F.md5(F.coalesce("html", F.lit("")).cast("binary")).alias("page")]
    trees = stored(pages.select(*place, F.explode(subtrees("html")).alias("subtree")).distinct(), "subtrees")
    template = stored(trees.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
                      .select("host", "subtree"), "template")
    found = trees.join(template, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_list("subtree").alias("template"))
    own = F.filter("blocks", lambda b: ~F.arrays_overlap(b["subtrees"], F.coalesce("template", F.array().cast("array<bigint>"))))
    parsed = pages.select("page_id", "url", *place, unnamed_blocks("html").alias("blocks"))
    rest = parsed.join(found, ["host", "page"], "left").select("page_id", "url", own.alias("blocks"))

    def size(blocks: F.Column) -> F.Column:
        return F.aggregate(blocks, F.lit(0).cast("long"), lambda n, b: n + F.length(b["text"]))

    marked = F.filter("blocks", lambda b: b["inside"])
    main = F.when(2 * size(marked) > size(F.col("blocks")), marked).otherwise(F.col("blocks"))
    return rest.select("page_id", "url", F.array_join(F.transform(main, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for the landed ``pages``."""
    return main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
