"""The main text of web pages, chosen by tag-path ratios.

Each piece of text has a path, the block elements from the root down to it. Paragraphs of an
article share their path, and so do menu entries. For each path, the length of its text and
its punctuation are summed up and divided by the number of pieces; links count against it.
The ratios are smoothed along the page, so that a heading gains from the paragraphs after it,
and fused into one. The article is the innermost part of the page that holds all paths
above a share of the best one. Parts that say what they are, such as menus, notices and
reader comments, are left out before that.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.sources.tables import read_table

_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)", re.S)
_ATTRIBUTES = re.compile(r"(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+(?=>)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"[\s\x00]+")
_MARKS = re.compile(r"[.,;:!?…。，、！？]")

#: Elements whose content is not text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object", "select"}

#: Elements that hold no article text, and those that do so only outside an article.
APART = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
APART_OUTSIDE = {"header"}

#: Words in class, id or role names that mark such parts.
APART_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related "
    "replies reply share sharing sidebar signup sponsor sponsored subscribe toolbar widget".split()
)

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: What an opening tag closes, if it is still open.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


class Paths:
    """Numbers for all paths of a page. A parent's number is smaller than those of its children."""

    def __init__(self) -> None:
        self.numbers: dict[tuple[int, str], int] = {}
        self.parents, self.articles = [0], [0]

    def below(self, parent: int, tag: str, name: str) -> int:
        """The path that leads from ``parent`` to an element of this name."""
        number = self.numbers.setdefault((parent, name), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            # The outermost article on the path, or 0.
            self.articles.append(self.articles[parent] or number * (tag in ("article", "main")))
        return number

    def common(self, chosen: set[int]) -> int:
        """The longest path that all of these begin with."""
        below = [int(number in chosen) for number in range(len(self.parents))]
        for number in range(len(below) - 1, 0, -1):
            below[self.parents[number]] += below[number]
        return max(number for number, n in enumerate(below) if n == len(chosen))

    def within(self, root: int) -> list[bool]:
        """Whether each path begins with ``root``."""
        found = [root == 0]
        for number in range(1, len(self.parents)):
            found.append(number == root or found[self.parents[number]])
        return found


def text_pieces(page: str, paths: Paths) -> Iterator[tuple[int, str, int]]:
    """Pieces of text in page order, each with its path of block elements and the length of its links.

    Parts that aren't an article's text are left out. Unclosed elements end where HTML ends them.
    A page with a quote that never closes has its later tags end at the next ``>``, quoted or not.
    """
    path: list[tuple[str, int, bool]] = []
    is_open: Counter[str] = Counter()
    words, links, link, at, quotes_close = [], 0, 0, 0, True

    def piece() -> Iterator[tuple[int, str, int]]:
        nonlocal words, links
        text = _SPACE.sub(" ", "".join(words)).strip()
        if text and not (path and path[-1][2]):
            yield path[-1][1] if path else 0, text, links
        words, links = [], 0

    while True:
        match, attributes, end = _TAG.search(page, at), "", 0
        if match is not None and match[2]:
            inside = _ATTRIBUTES.match(page, match.end()) if quotes_close else None
            quotes_close = inside is not None
            end = inside.end() if inside else page.find(">", match.end())
            attributes, match = page[match.end() : end], match if end >= 0 else None
        if match is None or match.start() > at:
            text = page[at : match.start() if match else len(page)]
            words.append(html.unescape(text) if "&" in text else text)
            links += len(text) * (link > 0)
        if match is None:
            break
        at, tag = end + 1 if match[2] else match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            link = max(0, link + (-1 if match[1] else 1)) if tag == "a" else link
            continue
        if tag == "br":
            words.append(" ")
            continue
        yield from piece()
        if match[1]:
            while is_open[tag]:
                name = path.pop()[0]
                is_open[name] -= 1
                if name == tag:
                    break
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if tag in VOID:
            continue
        ends = ENDS.get(tag, {"p"})
        while path and path[-1][0] in ends:
            is_open[path.pop()[0]] -= 1
        names = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        _, parent, hidden = path[-1] if path else ("", 0, False)
        apart = tag in APART or tag in APART_OUTSIDE and not paths.articles[parent] or tag not in ("html", "body", "article", "main") and bool(names & APART_NAMES)
        path.append((tag, paths.below(parent, tag, ".".join([tag, *sorted(names - {""})])), apart or hidden))
        is_open[tag] += 1
    yield from piece()


def main_text(page: str | None, share: float = 0.2) -> str:
    """The article's blocks joined by one blank; empty if the page has none."""
    paths = Paths()
    pieces = list(text_pieces(page or "", paths))
    if not pieces:
        return ""
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text, links in pieces:
        own = sums[path]
        own[0], own[1], own[2] = own[0] + max(0, len(text) - links), own[1] + len(_MARKS.findall(text)), own[2] + 1
    ratios = [(sums[path][0] / sums[path][2], sums[path][1] / sums[path][2]) for path, _, _ in pieces]
    padded = [ratios[0], *ratios, ratios[-1]]
    fused = []
    for before, own, after in zip(padded, padded[1:], padded[2:]):
        length, marks = ((before[k] + 2 * own[k] + after[k]) / 4 for k in (0, 1))
        fused.append(length * (1 + marks))
    best = max(range(len(pieces)), key=fused.__getitem__)
    root = paths.articles[pieces[best][0]]
    if not root:
        chosen = {path for (path, _, _), ratio in zip(pieces, fused) if ratio >= share * fused[best]}
        root = paths.common(chosen)
        root = paths.parents[root] if root in chosen else root
    kept = paths.within(root)
    return " ".join(text for path, text, _ in pieces if kept[path])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    Character references are decoded, white space inside a block becomes one blank, and blocks
    are joined by one blank. Null and empty pages, and pages without an article, give an empty
    text. Repeated rows each get their row. Other columns are not read.
    """
    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return pages.mapInArrow(_texts, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_main_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
