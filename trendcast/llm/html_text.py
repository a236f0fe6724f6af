"""Main text of web pages by consensus of each host's pages.

Every page scores its containers by the running text they hold and names them by a generalised path of
tags and classes.  The pages of a host vote; each page is then read again under the path that won,
or under its own best container where it has no such path.  All containers of the path are read, each widened
to the article around it, or as far as only headings and running text are added.  Menus, adverts, comments and other parts
that surround an article are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import md5
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.tables import read_table
from trendcast.workspace import checkpoint_root

#: Beyond so many hosts the winning paths are joined instead of broadcast.
BROADCAST_HOSTS = 100_000
#: A page follows its host only if the winning path holds this share of what its own best one does.
LEAST_SHARE = 0.25

TOKEN = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*+>""", re.S
)
CLASSES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
CONTAINERS = set("article body div main section td".split())
#: Elements that never belong to an article's text.
AROUND = set("nav aside footer form button select dialog menu head svg canvas video audio object".split())
#: Words in class, id or role that mark such an element.
AROUND_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disclaimer discussion disqus footer form login masthead menu modal nav navbar"
    " navigation newsletter notice notices pager pagination popup promo promotion recommended related replies reply"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that are also subjects of articles.  Many sites make the ids of headings and sections from a heading's words.
SUBJECTS = set(
    "advertising banner consent cookies disclaimer discussion form menu navigation notice notices promotion related reply search"
    " share sharing social".split()
)
#: Paths longer than this go on from a digest, so that deep nesting takes no more than its share of memory.
MAX_PATH = 500
BEST = {"article": 3.0, "main": 2.0}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text; what stands elsewhere may be a menu or a notice.
RUNNING = HEADINGS | set("p li dt dd blockquote pre figcaption".split())


class Element:
    __slots__ = ("around", "box", "doubtful", "holds_title", "parent", "path", "score", "tag", "texts")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent, self.score, self.holds_title = tag, parent, 0.0, False
        self.texts: list[str | Element] = []
        found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in CLASSES.finditer(attributes)} if attributes else {}
        #: The nearest container, which may be the element itself.
        self.box = self if tag in CONTAINERS else parent.box
        if self.box is self:
            name = ".".join([tag, *sorted(filter(None, re.sub(r"\d+", "", found.get("class", "")).split()))])
            outer = parent.box.path if parent else ""
            if len(outer) > MAX_PATH:
                outer = md5(outer.encode("utf-8", "replace")).hexdigest()
            self.path = f"{outer}>{name}" if parent else name
        named = found.pop("id", "")
        words = set(re.findall("[a-z]+", " ".join(found.values()))) if found else set()
        own = set(re.findall("[a-z]+", named)) if named and tag not in RUNNING else set()
        #: Whether only the id speaks against the element, by words that an article's section may be about.
        self.doubtful = AROUND_WORDS.isdisjoint(words) and AROUND_WORDS & own <= SUBJECTS
        words |= own
        # 2: never the article's; 1: not the article's unless it holds the title.
        self.around = 2 if tag in AROUND or attributes and HIDDEN.search(attributes) else int(not AROUND_WORDS.isdisjoint(words))
        if tag == "header" or "header" in words:
            self.around = max(self.around, 0 if any(e.tag in BEST for e in self.ancestors()) else 2)

    def ancestors(self) -> Iterator[Element]:
        element = self.parent
        while element:
            yield element
            element = element.parent


def parse(html: str) -> list[Element]:
    """All elements that were opened, the first being the page; texts and children lie in page order."""
    page = Element("body", "", None)
    elements, at, here = [page], 0, page
    while True:
        token = TOKEN.search(html, at)
        text = html[at : token.start() if token else len(html)]
        if text:
            here.texts.append(unescape(text))
        if not token:
            return elements
        at, tag = token.end(), (token[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if tag in RAW:
            if not token[1]:
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
                here.texts.append(" ")
        elif token[1]:
            closing = here
            while closing is not page and closing.tag != tag:
                closing = page if closing.tag in CONTAINERS and tag not in CONTAINERS | AROUND else closing.parent
            here = closing.parent if closing is not page else here
        elif tag in VOID:
            here.texts.append("" if tag in INLINE else " ")
        else:
            if tag in ("p", "li", "td", "tr", "dt", "dd") and here.tag == tag:
                here = here.parent
            element = Element(tag, token[3], here)
            here.texts.append(element)
            elements.append(element)
            here = element
            if tag in ("h1", "main"):
                for outer in element.ancestors():
                    if outer.holds_title:
                        break
                    outer.holds_title = True


def _left_out(element: Element) -> bool:
    if element.around == 1 and element.doubtful:
        element.around, element.doubtful = int(not _is_prose(element)), False
    return element.around == 2 or element.around == 1 and not element.holds_title


def _is_prose(element: Element) -> bool:
    """Whether most of the text in ``element`` stands in paragraphs, outside links and forms."""
    prose = other = 0
    open_ = [(element, False)]
    while open_:
        here, running = open_.pop()
        for item in here.texts:
            if isinstance(item, str):
                length = len(item.strip())
                prose, other = prose + length * running, other + length * (not running)
            elif item.tag == "form":
                return False
            elif item.tag not in HEADINGS:
                open_.append((item, item.tag != "a" and (running or item.tag in RUNNING)))
    return prose > other


def score_containers(elements: list[Element]) -> dict[str, Element]:
    """The best container of each path.  Text counts in full for the nearest container, half for the next ..."""
    outside = set()
    for element in elements:
        if _left_out(element) or element.parent in outside:
            outside.add(element)
            continue
        length = sum(len(t.strip()) for t in element.texts if isinstance(t, str))
        if element.tag == "a" or not length:
            continue
        share, box = 1.0, element.box
        while box and share > 1e-12:
            box.score += share * length * BEST.get(box.tag, 1.0)
            share, box = share / 2, box.parent and box.parent.box
    best: dict[str, Element] = {}
    for element in elements:
        if element.score and (element.path not in best or element.score > best[element.path].score):
            best[element.path] = element
    return best


def _adds_article_text(outer: Element, inner: Element) -> bool:
    """Whether ``outer`` holds only headings and running text besides ``inner``; the page itself may add headings only."""
    wanted = RUNNING if outer.parent else HEADINGS
    open_ = [(outer, False)]
    while open_:
        element, running = open_.pop()
        for item in element.texts:
            if isinstance(item, str):
                if not running and item.strip():
                    return False
            elif item is not inner and not _left_out(item):
                listed = item.tag == "a" and element.tag == "li"  # a menu's entry
                open_.append((item, item.tag in wanted or running and item.tag in INLINE and not listed))
    return True


def widened(container: Element) -> Element:
    """The outermost article around ``container``, or else the outermost container that adds only article text."""
    articles = [e for e in (container, *container.ancestors()) if e.tag == "article"]
    if articles:
        return articles[-1]
    while container.parent and _adds_article_text(outer := container.parent.box, container):
        container = outer
    return container


def read_path(elements: list[Element], path: str) -> tuple[str, str]:
    """Text of all containers with ``path``, in page order, and the path of the first one as widened."""
    found = dict.fromkeys(widened(e) for e in elements if e.score and e.path == path and e.box is e)
    outermost = [e for e in found if found.keys().isdisjoint(e.ancestors())]
    return " ".join(filter(None, map(text_of, outermost))), outermost[0].path


def text_of(container: Element) -> str:
    """The text in ``container`` less the parts around it, with single spaces."""
    parts: list[str] = []
    open_ = [iter(container.texts)]
    ends = [""]
    while open_:
        item = next(open_[-1], None)
        if item is None:
            open_.pop()
            parts.append(ends.pop())
        elif isinstance(item, str):
            parts.append(item)
        else:
            space = "" if item.tag in INLINE else " "
            parts.append(space)
            if not _left_out(item):
                open_.append(iter(item.texts))
                ends.append(space)
    return " ".join("".join(parts).split())


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], float] = {}
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            best = score_containers(parse(html.as_py() or ""))
            total = sum(e.score for e in best.values())
            for path, element in best.items():
                votes[host, path] = votes.get((host, path), 0.0) + element.score / total
        hosts, paths = zip(*votes) if votes else ((), ())
        columns = [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(list(votes.values()), pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["host", "path", "votes"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, paths = [], []
        for html, path in zip(batch.column(2), batch.column(3).to_pylist()):
            elements = parse(html.as_py() or "")
            best = score_containers(elements)
            own = max(best, key=lambda p: best[p].score, default=None)
            if own and (path not in best or best[path].score < LEAST_SHARE * best[own].score):
                path = own
            text, path = read_path(elements, path) if own else ("", None)
            texts.append(text)
            paths.append(path)
        arrays = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(paths, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "path"])


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars, path) for every row of ``pages`` (page_id, url, html).

    ``path`` is the container that the text was read from, the first one if there are several.  A null or empty page, or one without text of
    its own, has an empty text and a null path.  Pages with a null url vote together.  Other columns are
    ignored; repeated rows are read each.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    votes = pages.select("host", "html").mapInArrow(_vote, "host string, path string, votes double")
    winners = (
        votes.groupBy("host", "path")
        .agg(F.round(F.sum("votes"), 6).alias("votes"))
        .groupBy("host")
        .agg(F.max_by("path", F.struct("votes", "path")).alias("winner"))
        .checkpoint()
    )
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    read = pages.join(winners, "host", "left").select("page_id", "url", "html", "winner")
    read = read.mapInArrow(_read, "page_id long, url string, text string, path string")
    return read.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "path")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return main_texts(read_table(spark, table_dir, "pages"))
