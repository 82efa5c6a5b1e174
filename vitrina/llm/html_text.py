"""Main text of web pages: blocks are classified by density, doubtful ones by their neighbours."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrina.llm.common import prepare, read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was were which with you
aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in ist mit nach nicht noch sich sie sind und von war wie wird zu zum
au aux ce cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui sa se son sur un une vous
al como con de del el ella en es está fue ha la las lo los más no o para pero por que se sin son su sus un una y ya
""".split())

# Elements whose content is not shown as text.
HIDDEN = frozenset("script style noscript template head title svg math iframe object textarea select option".split())
# Elements that are never part of the article.
ASIDE = frozenset("nav header footer aside form menu dialog button".split())
# Elements that don't end a block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark what surrounds an article.
MARKS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|
    sidebar|side|widget|menu|nav\w*|breadcrumbs?|header|masthead|footer|comments?|reply|replies|respond|disqus|share|social|related|
    recommended|login|signup|search|complementary|contentinfo|banner|copyright)(?:$|[\s_-])""", re.X | re.I)
# Names that tell what a layout has, such as has-sidebar.
LAYOUT = re.compile(r"\b(?:has|with|without|no)[_-]\S*", re.I)

# A quote that is never closed ends with its tag. Every start of a tag matches, so that no text is searched twice.
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:["'][^>]*)?(?:>|$)""", re.S)
MARKED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

SHORT, LONG = 70, 200       # characters
FEW, MANY = 0.20, 0.30      # share of stop words
LINKED = 0.5                # share of characters in links
# Characters that say as much as three letters: kana, Chinese characters, Hangul.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


@dataclass
class Block:
    aside: bool
    article: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    marks: int = 0          # forms and elements with a marking class, id or role around it
    size: int = 0           # length of the text in letters
    stops: float = 0.0      # share of stop words


def _is_mark(names: str) -> bool:
    return bool(MARKS.search(names) and MARKS.search(LAYOUT.sub("", names)))


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order, with their references decoded and white space joined."""
    found: list[Block] = []
    open_: list[tuple[str, bool, bool, int]] = []  # name, aside, article, marks
    around: list[int] = []  # marks around each article
    block = Block(False, False, False)
    at, links, lower = 0, 0, None

    def new(heading: bool = False) -> Block:
        if block.parts:
            found.append(block)
        aside, article, marks = open_[-1][1:] if open_ else (False, False, 0)
        return Block(aside, article, heading, marks=marks)

    while at < len(html):
        tag = TOKEN.search(html, at)
        words = html[at:tag.start() if tag else len(html)]
        if words:
            block.parts.append(words)
            block.linked += len(words) * (links > 0)
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in HIDDEN:
            if not tag[1] and not tag[3].endswith("/") and name != "head":
                lower = lower or html.lower()
                end = lower.find(f"</{name}", at)
                at = end if end >= 0 else len(html)
            if name not in INLINE:
                block = new()
            continue
        if name == "a":
            links = 0 if tag[1] else 1
        if name in INLINE:
            continue
        if name in VOID:
            block.parts.append(" ")
            if name == "hr":
                block = new()
            continue
        if tag[1]:
            depth = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), None)
            if depth is not None:
                del open_[depth:]
        else:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th") and open_ and open_[-1][0] == name:
                open_.pop()
            aside, article, marks = open_[-1][1:] if open_ else (False, False, 0)
            marked = {kind.lower() for kind, names in MARKED.findall(tag[3]) if _is_mark(names.strip("\"'"))}
            if name in ("article", "main"):
                article = True
                if not aside and not marked:
                    around.append(marks)
            elif name not in ("html", "body"):
                marks += name == "form" or bool(marked)  # a form may be around the whole page
                aside = aside or name in ASIDE and name != "form" and not (name == "header" and article) or "role" in marked
            open_.append((name, aside, article, marks))
        links = 0
        block = new(bool(re.fullmatch("h[1-6]", name)) and not tag[1])
    new()
    layout = min(around, default=0)  # marks around every article of the page
    for x in found:
        x.text = " ".join(unescape("".join(x.parts)).split())
        x.aside = x.aside or x.marks > layout * x.article
    return [x for x in found if x.text]


def _measure(block: Block) -> bool:
    """Sets size and share of stop words; whether the block is long enough to tell, and not aside or mostly links."""
    if block.aside or block.linked > LINKED * sum(map(len, block.parts)):
        return False
    block.size = len(block.text) + (0 if block.text.isascii() else 2 * len(DENSE.findall(block.text)))
    if block.size >= SHORT:
        words = block.text.lower().split()
        block.stops = sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)
    return block.size >= SHORT


def _first_pass(blocks: list[Block]) -> list[str]:
    """good, bad or short for each block, from itself and from whether the page is in a known language."""
    long = [_measure(x) for x in blocks]
    sizes = [(x.size, x.stops >= FEW) for x, tells in zip(blocks, long, strict=True) if tells]
    known = 2 * sum(size for size, prose in sizes if prose) >= sum(size for size, _ in sizes)

    def label(block: Block, tells: bool) -> str:
        if not tells:
            return "short" if block.size else "bad"
        if not known or block.stops >= MANY or block.stops >= FEW and block.size >= LONG:
            return "good"
        return "short" if block.stops >= FEW or block.article else "bad"

    return list(map(label, blocks, long))


def main_text(html: str | None) -> str:
    """The article in a page, its blocks joined by one space; empty if there is none.

    The first pass classifies blocks by place, length, share of stop words and share of links. Stop
    words don't count where most of a page's long text has hardly any, as in a language without a list.
    In the second, a doubtful block takes the label of the nearest decided block in the same part of
    the page, inside or outside the article element; if two are as near, or none is there, an article
    keeps it, and so does a heading before good text. An article without any good block keeps all
    doubtful ones. Classes and ids that mark surroundings don't count where they are around every
    article of the page.
    """
    blocks = blocks_of(html or "")
    first = _first_pass(blocks)
    doubtful = not any(x.article and label == "good" for x, label in zip(blocks, first, strict=True))
    before, after = [(-1, "")] * len(blocks), [(-1, "")] * len(blocks)
    for order, near in ((range(len(blocks)), before), (range(len(blocks) - 1, -1, -1), after)):
        last = {True: (-1, ""), False: (-1, "")}
        for k in order:
            if first[k] != "short":
                if not blocks[k].aside:
                    last[blocks[k].article] = (k, first[k])
            near[k] = last[blocks[k].article]
    kept = []
    for k, x in enumerate(blocks):
        label = first[k]
        if label == "short":
            (i, a), (j, b) = before[k], after[k]
            if x.article and doubtful:
                label = "good"
            elif x.heading and b == "good" or not a and not b:
                label = "good" if b or x.article else "bad"
            elif a and b and k - i == j - k:
                label = "good" if "good" in (a, b) and (x.article or a == b) else "bad"
            else:
                label = a if not b or a and k - i < j - k else b
        if label == "good":
            kept.append(x.text)
    return " ".join(kept)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of the article in every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Every row gets its own result; other columns are ignored.
    """
    prepare(pages.sparkSession)
    kinds = {x: pages.schema[x].dataType.simpleString() for x in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        _texts, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each crawled page."""
    return extract(read_table(spark, folder, "pages"))
