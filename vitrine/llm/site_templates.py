"""Main text of web pages, with the templates of their sites removed.

Elements that a site repeats, such as menus and footers, are found by counting:
the markup of every element outside an <article>, and of every box inside one, is
hashed, the hashes are counted for each host over its different pages, and elements
that recur on many of them are deleted. What a page says about itself settles the rest: elements that are
or call themselves menus, adverts, forms, comments and the like never hold main
text, and where a page marks its article, nothing outside it does. A label around
an article drops it only if another article has fewer around it: a wrapper of the
whole page may be named after its sidebar, but so may a list of comments. Paragraphs
of an <article> are never deleted for recurring, since sites publish one text on
several pages; a box in it must recur on half of the host's pages. The title in an
article's own header is kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import if_small, stored

#: elements with text that is not shown, or not as text
HIDDEN = frozenset("script style title textarea noscript template iframe svg object select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: elements inside a line of text; all others begin and end a block
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb "
                   "rp rt s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset(["article", "main"])
BOILERPLATE = frozenset("nav header footer aside form button menu dialog head".split())
#: elements that hold a box, such as an advert, inside an article
BOXES = frozenset("div section ul ol table".split())
#: words of a class, id or role that mark an element as something else than main text
LABELS = frozenset("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                   "complementary contentinfo cookie cookies disclaimer discussion footer header menu nav navbar navigation "
                   "newsletter notice notices popup promo related replies reply respond search share sharing sidebar social "
                   "sponsor sponsored subscribe toolbar widget".split())
#: words that say nothing about an element's purpose; with any other word, a name is no mark: "related-work"
NEUTRAL = frozenset("area article bar block bottom box btn button buttons col container content desktop entry global icons inner item "
                    "items left links list main mobile page panel post posts primary right row secondary section site "
                    "sticky text top unit user wrap wrapper".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: elements that end where one of these begins
CLOSED_BY_BLOCK = frozenset(["p"])
CLOSED_BY_ITSELF = frozenset("li dt dd option tr td th".split())

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""",
                    re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


#: templates that are sent to every worker, 16 MB; more are joined to the pages
MAX_SENT = 2_000_000


class Element:
    """An open element. ``main`` is the article element around it, or empty.

    ``labels`` counts the labelled elements around that article element,
    ``dropped`` those inside it, and ``headers`` the headers among the latter.
    """
    __slots__ = ("tag", "start", "main", "labels", "dropped", "headers", "subtree")

    def __init__(self, tag: str, start: int, around: Element | None = None, label: str = ""):
        self.tag, self.start, self.subtree = tag, start, None
        self.main, self.labels, self.dropped, self.headers = (
            (around.main, around.labels, around.dropped, around.headers) if around else ("", 0, 0, 0))
        if tag in ARTICLE:
            self.main = tag if self.main != "article" else self.main
            self.labels, self.dropped, self.headers = self.labels + self.dropped, 0, 0
        if tag in HEADINGS and self.main == "article":  # the title in an article's header
            self.dropped, self.headers = self.dropped - self.headers, 0
        self.dropped += label != ""
        self.headers += label == "header"


def _label(tag: str, attributes: str) -> str:
    """What marks an element as something else than main text, or an empty string."""
    if tag in BOILERPLATE:
        return tag
    if tag in ARTICLE or tag in HEADINGS or tag in ("html", "body") or not attributes:
        return ""
    for names in NAMES.findall(attributes):
        for name in names.lower().split():
            words = set(re.findall("[a-z]+", name)) - NEUTRAL
            if words and words <= LABELS:
                return min(words - {"header"}, default="header")
    return ""


def _subtree_hash(source: str, in_article: bool) -> int:
    """64 bits, the last of which tells elements inside an <article> from others."""
    digest = hashlib.blake2b(source.encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True) & ~1 | in_article


def page_blocks(html: str) -> list[tuple[str, bool, bool, list[int]]]:
    """(text, main, dropped, subtrees) of every block of text, in page order.

    ``main`` says that the block lies in an article, ``dropped`` that it or its
    article lies in an element that never holds main text, and ``subtrees`` has the hashes of the
    elements around it, or of the boxes within its <article>.
    """
    blocks, text, stack = [], [], [Element("", 0)]

    def end_block() -> None:
        words = unescape("".join(text)).split()
        text.clear()
        if words:
            blocks.append((" ".join(words), list(stack)))

    def close(count: int, end: int) -> None:
        for element in stack[count:]:
            in_article = element.main == "article"
            if element.tag in BOXES if in_article else element.tag not in INLINE and element.tag not in ("html", "body"):
                element.subtree = _subtree_hash(html[element.start:end], in_article)
        del stack[count:]

    at = 0
    while found := MARKUP.search(html, at):
        text.append(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            text.append(" ")
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), None)
            if depth:
                close(depth, at)
        elif tag in HIDDEN:
            if not found[3].endswith("/"):
                ending = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
                at = ending.end() if ending else len(html)
        elif tag not in VOID:
            if tag not in INLINE:
                closed = CLOSED_BY_BLOCK | ({tag} & CLOSED_BY_ITSELF)
                depth = next((k for k in range(len(stack) - 1, 0, -1)
                              if stack[k].tag in closed or stack[k].tag not in INLINE), 0)
                if depth and stack[depth].tag in closed:
                    close(depth, found.start())
            stack.append(Element(tag, found.start(), stack[-1], _label(tag, found[3])))
    text.append(html[at:])
    end_block()
    close(1, len(html))
    fewest = {tag: min((around[-1].labels for _, around in blocks if around[-1].main == tag and not around[-1].dropped),
                       default=0) for tag in ("", *ARTICLE)}
    return [(words, around[-1].main != "", around[-1].dropped > 0 or around[-1].labels > fewest[around[-1].main],
             [element.subtree for element in around
              if element.subtree is not None and (element.main == "article" or around[-1].main != "article")])
            for words, around in blocks]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("main", pa.bool_()), ("dropped", pa.bool_()),
                               ("subtrees", pa.list_(pa.int64()))]))
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            blocks = [[dict(zip(("text", "main", "dropped", "subtrees"), block)) for block in page_blocks(html.as_py() or "")]
                      for html in part.column("html")]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(blocks, kind)],
                                             ["page_id", "url", "blocks"])


def _recurring(templates: DataFrame) -> Column:
    """Those subtrees of a page that are templates of its host, looked up in a table sent to every worker."""
    keys = np.sort(templates.select(F.xxhash64("host", "subtree").alias("key")).toPandas()["key"].to_numpy(np.int64))
    shared = templates.sparkSession.sparkContext.broadcast(keys)

    @F.arrow_udf("array<boolean>")
    def known(lists: pa.Array) -> pa.Array:
        values, keys = np.asarray(lists.flatten()), shared.value
        at = np.minimum(np.searchsorted(keys, values), max(0, len(keys) - 1))
        ends = np.cumsum([0, *np.asarray(lists.value_lengths())], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[at] == values if len(keys) else values != values))

    subtrees = F.flatten("blocks.subtrees")
    hits = known(F.transform(subtrees, lambda subtree: F.xxhash64("host", subtree)))
    return F.filter(F.zip_with(subtrees, hits, lambda subtree, hit: F.when(hit, subtree)), lambda x: x.isNotNull())


def _templates(parsed: DataFrame, subtrees: DataFrame, min_pages: int, min_share: float, min_box_share: float) -> DataFrame:
    """(host, subtree, pages) of subtrees on enough of the host's pages, where pages of equal text count once."""
    main = F.filter("blocks", lambda block: block["main"] & ~block["dropped"])
    text = F.when(F.size(main) > 0, main["text"]).otherwise(F.col("blocks.text"))
    pages = parsed.where(F.size("blocks") > 0).select("row", "host", F.xxhash64(text).alias("content"))
    contents = stored(pages.groupBy("host", "content").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies")),
                      "site_templates")
    copies = stored(pages.join(if_small(contents.where("copies > 1")), ["host", "content"])
                    .where(F.col("row") != F.col("first")).select("row"), "site_templates")
    hosts = contents.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages")).where(F.col("all_pages") >= min_pages)
    share = F.when(F.col("subtree").bitwiseAND(F.lit(1)) == 1, min_box_share).otherwise(min_share)
    return (subtrees.join(if_small(copies), "row", "left_anti")
            .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
            .join(if_small(hosts), "host").where(F.col("pages") >= share * F.col("all_pages"))
            .select("host", "subtree", "pages"))


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.1,
                      min_box_share: float = 0.5) -> DataFrame:
    """page_id, url, text and n_chars of every page of ``pages`` (page_id, url, html).

    An element outside an <article> is deleted if its markup is on ``min_pages``
    or more pages of its host, and on ``min_share`` of them or more; a box inside
    an <article>, if it is on ``min_box_share`` of them. Pages of one host with
    equal main text count as one page. White space inside a block becomes one space and
    blocks are joined by a newline. A null or empty page, or one without main
    text, has an empty text. Repeated rows stay repeated.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    parsed = stored(
        pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
        .mapInArrow(_parse, "page_id long, url string, blocks array<struct<text string, main boolean, "
                            "dropped boolean, subtrees array<long>>>")
        .withColumn("host", host).withColumn("row", F.monotonically_increasing_id()), "site_templates")
    subtrees = parsed.select("row", "host", F.explode(F.array_distinct(F.flatten("blocks.subtrees"))).alias("subtree"))
    templates = stored(_templates(parsed, subtrees, min_pages, min_share, min_box_share), "site_templates")
    if templates.count() <= MAX_SENT:
        found = parsed.withColumn("recurring", _recurring(templates))
    else:
        recurring = (subtrees.join(templates, ["host", "subtree"], "left_semi")
                     .groupBy("row").agg(F.collect_list("subtree").alias("recurring")))
        found = parsed.join(recurring, "row", "left").withColumn(
            "recurring", F.coalesce("recurring", F.array().cast("array<long>")))
    left = F.filter("blocks", lambda block: ~F.arrays_overlap(block["subtrees"], F.col("recurring")) & ~block["dropped"])
    has_article = F.exists("blocks", lambda block: block["main"])
    main = F.when(has_article, F.filter(left, lambda block: block["main"])).otherwise(left)
    return (found.select("page_id", "url", F.array_join(main["text"], "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
