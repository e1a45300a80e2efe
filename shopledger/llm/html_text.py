"""Main text of web pages by the ratios of their tag paths.

Text belongs to the path of tags from the page's root to it.  Article paths hold long texts with
punctuation, boilerplate paths short ones without.  Both ratios are smoothed over
neighbouring paths, fused and compared with the page's mean; the paths above it show which element
holds the article, and all its blocks are taken except those of menus, adverts and the like.  Without an
article or main element, titles and sections beside the long texts are taken too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.storage import table

#: Elements that never hold article text.
SKIPPED_TAGS = frozenset("""head script style template noscript iframe object svg math canvas audio video nav
    header footer aside form select textarea button menu dialog""".split())
#: Elements whose content is no markup.
_RAW = "script|style|textarea|title|template|noscript|iframe"
#: Words in the class, id or role of elements that hold boilerplate.
SKIPPED_NAMES = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar
    navigation breadcrumb breadcrumbs footer header masthead cookie cookies consent notice notices popup modal
    newsletter subscribe comment comments disqus share sharing social related widget toolbar contentinfo
    complementary search""".split())
#: After these words a class says something about the page, as in "with-sidebar".
_ABOUT_PAGE = frozenset(("with", "has", "no", "without"))
_ALWAYS_KEPT = frozenset(("html", "body", "article", "main"))
SECTIONS = frozenset(("article", "main", "section", "div", "td", "body", "html"))
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output
    picture q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr br""".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Outside a section of their own, these belong to the text beside them; bare lists may be menus.
_TEXT_TAGS = _HEADINGS | frozenset("p blockquote pre table dl figure".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the first kind ends an open element of the second.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
         "option": ("option",)}

#: Up to the end of a tag.  With a quotation mark too few, that is the next ">" or the page's end.
_ATTRIBUTES = r"""(?:(?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*+(?:>|\Z))"""
_TOKEN = re.compile(rf"""
    <!--.*?(?:-->|\Z)
    | <(?P<raw>{_RAW})\b{_ATTRIBUTES}.*?(?:</(?P=raw)\s*>|\Z)
    | <[!?][^>]*(?:>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})
    | (?P<text>[^<]+|<)""", re.I | re.S | re.X)
#: Elements nested deeper than this count as part of the one around them.
MAX_DEPTH = 100
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PUNCTUATION = re.compile(r"[,.;:!?]")


class Block(NamedTuple):
    path: tuple[tuple[int, str], ...]  # number and tag of every element from the root
    text: str

    @property
    def tags(self) -> tuple[str, ...]:
        return tuple(tag for _, tag in self.path)


def _skipped(tag: str, attributes: str) -> bool:
    if tag in SKIPPED_TAGS:
        return True
    if tag in _ALWAYS_KEPT or not attributes:
        return False
    for found in _NAMING.finditer(attributes):
        for name in "".join(x or "" for x in found.groups()).lower().split():
            parts = re.split(r"[^a-z0-9]+", name)
            if not _ABOUT_PAGE.intersection(parts) and SKIPPED_NAMES.intersection(parts):
                return True
    return False


def blocks(page: str) -> list[Block]:
    """Text blocks of a page outside skipped elements, in page order, white space made single."""
    out: list[Block] = []
    open_: list[tuple[str, bool, int]] = []  # tag, whether it or an element around it is skipped, length of path before
    path: list[tuple[int, str]] = []  # number and tag of the open elements that are not inline
    n_open: Counter[str] = Counter()
    pending: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            out.append(Block(tuple(path[:MAX_DEPTH]), text))

    def close(tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        if not any(n_open[tag] for tag in tags):
            return
        for at in range(len(open_) - 1, -1, -1):
            if open_[at][0] in tags:
                n_open.subtract(tag for tag, _, _ in open_[at:])
                del path[open_[at][2]:], open_[at:]
                return
            if open_[at][0] in within:
                return

    for number, token in enumerate(_TOKEN.finditer(page)):
        if token["text"]:
            if not (open_ and open_[-1][1]):
                pending.append(token["text"])
        elif token["tag"]:
            tag = token["tag"].lower()
            if tag not in INLINE:
                flush()
            elif tag == "br":
                pending.append(" ")
            if token["end"]:
                close((tag,))
                continue
            if tag == "body":
                close(("head",))
            elif tag in _ENDS:
                close(_ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
            elif tag not in INLINE:
                close(("p",), SECTIONS)
            if tag not in _VOID and not token["attributes"].endswith("/>"):
                open_.append((tag, bool(open_ and open_[-1][1]) or _skipped(tag, token["attributes"]), len(path)))
                n_open[tag] += 1
                if tag not in INLINE:
                    path.append((number, tag))
    flush()
    return out


def path_scores(found: list[Block]) -> dict[tuple[str, ...], float]:
    """Fused and smoothed ratio of every tag path, in the order in which the paths first occur."""
    sums: dict[tuple[str, ...], list[int]] = {}
    for block in found:
        of_path = sums.setdefault(block.tags, [0, 0, 0])
        of_path[0] += len(block.text)
        of_path[1] += len(_PUNCTUATION.findall(block.text))
        of_path[2] += 1
    fused = [length / n * (1 + marks / n) for length, marks, n in sums.values()]
    smooth = [(2 * x + sum(fused[max(0, i - 1):i + 2]) - x) / (1 + len(fused[max(0, i - 1):i + 2]))
              for i, x in enumerate(fused)]
    return dict(zip(sums, smooth))


def main_text(page: str | None) -> str:
    """The article's blocks joined by new lines; empty for an empty page."""
    found = blocks(page or "")
    scores = path_scores(found)
    mean = sum(scores.values()) / max(1, len(scores))
    content = [b.path for b in found if scores[b.tags] >= mean * 0.999]
    articles = {element for path in content if (element := _article(path))}
    if articles:
        return "\n".join(b.text for b in found if not articles.isdisjoint(b.path))
    shared = list((content or [()])[0])
    for path in content:
        while tuple(shared) != path[:len(shared)]:
            shared.pop()
    while shared and shared[-1][1] not in SECTIONS:
        shared.pop()
    taken = _with_neighbours(found, tuple(shared))
    return "\n".join(b.text for b, is_taken in zip(found, taken) if is_taken)


def _article(path: tuple[tuple[int, str], ...]) -> tuple[int, str] | None:
    """The outermost article element of a path, or else its outermost main element."""
    return next((e for tag in ("article", "main") for e in path if e[1] == tag), None)


def _with_neighbours(found: list[Block], container: tuple[tuple[int, str], ...]) -> list[bool]:
    """Which blocks lie in the container or beside it or an element around it, as part of the same article.

    Beside it, sections with a heading belong to the article, and so do headings, paragraphs and tables
    without a section of their own.
    """
    titled = {e for b in found if any(tag in _HEADINGS for _, tag in b.path) for e in b.path}
    taken = []
    for block in found:
        depth = 0
        while depth < min(len(container), len(block.path)) and block.path[depth] == container[depth]:
            depth += 1
        beside = block.path[depth] if depth < len(block.path) else None
        taken.append(depth == len(container) or beside is None or beside in titled or beside[1] in _TEXT_TAGS)
    return taken


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` in code points, for every row.

    Null and empty pages, and pages without an article, have an empty text.  Repeated rows each give
    their row; other columns are not read.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")) \
        .mapInArrow(rows, f"page_id {kind}, url string, text string, n_chars bigint")


def main_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return page_texts(table(spark, root, "pages"))
