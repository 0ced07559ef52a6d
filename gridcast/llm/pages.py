"""Main text of web pages, by a style tree merged from each site's pages.

Pages of one host share their layout. Merging their element trees by style (tag and class)
shows which branches repeat: a branch whose text is the same on many pages carries little
information, one whose text differs from page to page carries the site's articles.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.shared import settled

#: Lists of dull branches that are broadcast, at most, in bytes.
BROADCAST_BYTES = 16 << 20

#: Elements that never hold article text.
NOISE_TAGS = frozenset("script style template noscript iframe object svg canvas head title nav footer aside button select textarea menu dialog".split())
#: Elements whose content is not markup.
RAW_TAGS = frozenset("script style textarea title noscript iframe template".split())
#: Words in class, id or role that mark noise, and words that may stand beside them in one name.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "footer cookie cookies consent notice popup modal newsletter subscribe subscription share sharing social related comment comments disqus reply replies "
    "complementary contentinfo".split()
)
PLACE_NAMES = frozenset(
    "area bar block bottom box btn button buttons container content entry global group icons item items left list link links main mobile page panel post posts "
    "primary right row secondary section site slot thread top unit widget wrap wrapper".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same group ends.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Characters in which a tag's quoted attributes are followed; a longer tag ends at its next bracket.
TAG_CHARS = 10_000

_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    style: int  # checksum of the styles from the root
    noise: bool
    parent: Element | None = None
    suspect: bool = False  # noise by its names or as a form, unless it wraps the article
    main: bool = False  # in a main element
    article: Element | None = None  # the outermost article element around
    size: int = 0  # characters inside, without those of noise


@dataclass
class Block:
    """Text of one block of a page, white space and character references resolved."""

    element: Element
    text: str


def _marks_noise(names: str) -> bool:
    """Whether a class, id or role consists of a word for noise and words for places."""
    for name in names.split():
        words = set(re.split(r"[_-]+", name)) - {""}
        if words & NOISE_NAMES and words <= NOISE_NAMES | PLACE_NAMES:
            return True
    return False


def _child(parent: Element, tag: str, names: str) -> Element:
    noise = parent.noise or tag in NOISE_TAGS or (tag == "header" and not parent.main and parent.article is None)
    suspect = tag == "form" or (tag not in ("html", "body") and _marks_noise(names))
    child = Element(tag, zlib.crc32(f"{tag}.{names}".encode(), parent.style), noise, parent, suspect, parent.main or tag == "main", parent.article)
    if tag == "article" and child.article is None:
        child.article = child
    elif tag == "article":
        child.suspect = True  # an article inside another is a comment on it
    return child


def _judge(elements: list[Element], found: list[Block]) -> None:
    """Mark suspects and all inside them as noise, but not wrappers of the page's article.

    Those hold the main element or the only article element or, where there is neither, over
    half of the text. Parents come before their children.
    """
    for b in found:
        b.element.size += len(b.text)
    total = sum(e.size for e in elements if not e.noise)
    inside = [e for e in elements if not e.noise]
    articles = [e for e in inside if e.tag == "main"] or [e for e in inside if e.article is e]
    wrappers, e = set(), articles[0] if len(articles) == 1 else None
    while e:
        wrappers.add(e)
        e = e.parent
    for e in reversed(inside):
        e.suspect = e.suspect and e not in wrappers and (bool(wrappers) or 2 * e.size <= total)
        if e.parent and not e.suspect:
            e.parent.size += e.size
    for e in elements:
        e.noise = e.noise or e.suspect or (e.parent is not None and e.parent.noise)


def _tag_end(page: str, at: int) -> int:
    """Where the tag ends whose attributes begin at ``at``; -1 if it never does."""
    tag = _ATTRIBUTES.match(page, at, at + TAG_CHARS)
    return tag.end() if tag else page.find(">", at) + 1 or -1


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order. Unclosed and stray tags are tolerated."""
    found: list[Block] = []
    stack, parts, at = [Element("", 0, False)], [], 0
    elements, opened = stack[:], Counter()
    inline = 0  # elements of a line's own tags that are open: those with names for noise, and all in them

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(stack[-1], text))
        parts.clear()

    def pop() -> None:
        nonlocal inline
        tag = stack.pop().tag
        opened[tag] -= 1
        inline -= tag in INLINE_TAGS

    while at < len(page):
        tag = _MARKUP.search(page, at)
        if tag and tag[2]:
            end = _tag_end(page, tag.end())
        elif tag:
            closing = "-->" if tag[0] == "<!--" else ">"
            end = page.find(closing, tag.end())
            end = len(page) if end < 0 else end + len(closing)
        if not tag or end < 0:
            parts.append(page[at:])
            break
        parts.append(page[at : tag.start()])
        at = end
        if not tag[2]:
            continue
        name, closes = tag[2].lower(), tag[1]
        names = " ".join(x.lower() for m in _NAMES.findall(page, tag.end(), end) for x in m if x) if not closes and end - tag.end() > 1 else ""
        if name in RAW_TAGS and not closes:
            end_block()
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in INLINE_TAGS or (opened[name] if closes else inline or _marks_noise(names)):
            end_block()
            if closes:
                if opened[name]:
                    while stack[-1].tag != name:
                        pop()
                    pop()
            elif name not in VOID_TAGS:
                if stack[-1].tag in SIBLINGS.get(name, ()):
                    pop()
                stack.append(_child(stack[-1], name, names))
                elements.append(stack[-1])
                opened[name] += 1
                inline += name in INLINE_TAGS
    end_block()
    if any(e.suspect for e in elements):
        _judge(elements, found)
    return found


def main_text(page: str | None, dull: frozenset[int] = frozenset()) -> str:
    """The article's blocks joined by one space.

    Noise elements go. Of the rest, article elements are the article if they hold most of the
    text that the site's ``dull`` branches (checksums of their styles) leave; otherwise they are
    teasers, and the text around them is the article, without the dull branches. All of this
    happens within the main element if that holds most of the text, and what stands there
    beside article elements stays with them. Should all that is left be dull, as on a site of
    copies, it stays.
    """
    left = [b for b in blocks(page or "") if not b.element.noise]
    size = lambda some: sum(len(b.text) for b in some)
    telling = [b for b in left if b.element.main or b.element.article or b.element.style not in dull]
    framed = [b for b in left if b.element.main]
    whole = 2 * size(framed) >= size(telling) and bool(framed)
    inside = framed if whole else telling
    articles = [b for b in inside if b.element.article]
    if 2 * size(articles) < size(inside):
        kept = [b for b in inside if not b.element.article]
    else:
        kept = inside if whole else articles
    return " ".join(b.text for b in kept or left)


def dull_branches(pages: DataFrame, *, min_pages: int = 8, least_bits: float = 1.0) -> DataFrame:
    """Per ``host`` the checksums of styles whose branches carry little information: ``dull``.

    A branch's importance is an entropy in bits: how much its texts vary over the pages that
    have it, plus how much the number of its blocks does. Texts that are the same everywhere
    add 0, ten equally common ones 3.3, however many pages the site has. Branches below
    ``least_bits`` are dull; those on fewer than ``min_pages`` pages are not judged.
    """
    def list_blocks(batches):
        for b in batches:
            rows = [
                (host, style, text)
                for host, page in zip(b.column("host").to_pylist(), b.column("html").to_pylist())
                for style, text in _branches(page)
            ]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))], ["host", "style", "text"])

    texts = pages.select("host", "html").mapInArrow(list_blocks, "host string, style long, text long").groupBy("host", "style", "text").agg(F.count(F.lit(1)).alias("n"))
    # Rows of one branch: text -1 counts its pages, lower ones count pages by their number of blocks.
    n, text = F.col("n").cast("double"), F.col("text")
    entropy = lambda rows: F.log2(F.first("m")) - F.sum(F.when(rows, n * F.log2(n))) / F.sum(F.when(rows, n))
    pages_with = F.max(F.when(text == -1, n)).over(Window.partitionBy("host", "style"))
    branches = texts.withColumn("m", pages_with).groupBy("host", "style").agg(
        F.first("m").alias("m"), (entropy(text >= 0) + entropy(text < -1)).alias("bits"),
    )
    return branches.filter((F.col("m") >= min_pages) & (F.col("bits") < least_bits)).groupBy("host").agg(F.collect_list("style").alias("dull"))


def _branches(page: str | None) -> set[tuple[int, int]]:
    """A page's distinct branches (text -1), their numbers of blocks (below -1) and texts (checksums); noise and articles need no judging."""
    telling = [b for b in blocks(page or "") if not b.element.noise and not b.element.main and not b.element.article]
    many = Counter(b.element.style for b in telling)
    return {(b.element.style, zlib.crc32(b.text.encode())) for b in telling} | {(s, -1) for s in many} | {(s, -1 - n) for s, n in many.items()}


def extracted_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", salts: int = 64) -> DataFrame:
    """Per page its id, url, main ``text`` (empty if none) and ``n_chars``.

    Null html is empty; pages with a null url form one site. The sites' dull branches are
    broadcast while they are few. Beyond that they join on host and a salt, so a site that
    holds most pages is spread over many tasks.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")).withColumn("host", host)
    dull = settled(dull_branches(rows))
    if (dull.agg(F.sum(F.size("dull") * 8 + F.octet_length("host") + 32)).first()[0] or 0) <= BROADCAST_BYTES:
        known = rows.join(F.broadcast(dull), "host", "left").select("id", "url", "html", "dull")
    else:
        salted = dull.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        known = rows.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(salts)).cast("int")).join(salted, ["host", "salt"], "left").select("id", "url", "html", "dull")

    def extract(batches):
        for b in batches:
            texts = [main_text(page, frozenset(d or ())) for page, d in zip(b.column("html").to_pylist(), b.column("dull").to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    found = known.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"))
