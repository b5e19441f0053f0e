"""Main text of web pages, taken from the part of the page that a host's pages agree on."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import blocks
from tidemark.session import write_shared

#: A tag ends at the first ">" outside the quoted values; a quote that nothing closes is an ordinary character.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that begin a new block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Block elements that a following element of the same kind ends.
SELF_CLOSING = {"p", "li", "dd", "dt", "tr", "td", "th"}
#: Elements that can hold an article.
CONTAINERS = {"article", "body", "center", "div", "form", "html", "main", "section", "td"}
#: Elements that are not part of the article, unless they are wrapped around it.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "head"}
#: Elements that hold the article whatever they are named.
ARTICLES = {"article", "main"}
#: Words in the names (class, id or role) of notices, adverts, side boxes and reader comments.
BOX_WORDS = set(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus newsletter"
    " pagination popup promo related sidebar social sponsor sponsored subscribe".split()
)
#: Words that name page furniture only alone or beside each other, as in site-footer; post-header names a title.
PLAIN_WORDS = set("banner contentinfo footer header masthead menu modal nav navbar navigation notice notices share sharing toolbar widget".split())
BESIDE = set("area bar bottom buttons global links list main posts site top".split())
#: Words that say that a name tells something about an element, not what it is, as in has-sidebar.
ABOUT = set("category has no tag with without".split())
#: Share of a page's score that the container it votes for must hold.
HELD = 0.8
#: Share of a host's pages whose containers the agreed path must hold.
AGREEMENT = 0.8
#: Elements within each other that a path names; deeper ones belong to the last.
DEEPEST = 200


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    #: Characters outside links.
    score: float


class _Box(NamedTuple):
    """An element that looks like page furniture."""

    tag: str
    before: int


def _names_furniture(name: str) -> bool:
    words = {w.lower() for w in _NAME_WORDS.findall(name)}
    if words & ABOUT:
        return False
    return bool(words & BOX_WORDS) or bool(words & PLAIN_WORDS) and words <= PLAIN_WORDS | BESIDE


def _step(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """An element's step in a path, tag and classes without numbers, and whether it looks like page furniture.

    A header inside an article is the article's own, with its title.
    """
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if attributes else {}
    classes = sorted(re.sub(r"\d+", "#", c.lower()) for c in named.get("class", "").split())
    names = {tag} & FURNITURE | {n.lower() for n in " ".join(named.values()).split() if _names_furniture(n)}
    if in_article:
        names.discard("header")
    return ".".join([tag, *classes]), bool(names) and tag not in ARTICLES | {"html", "body"}


def text_blocks(html: str) -> list[Block]:
    """The page's blocks of text outside its furniture, with the path of the elements around each.

    An element that looks like furniture but holds most of the page's text
    together with its title, or a form that holds most of the text, is a
    wrapper around the article and hides nothing.
    """
    found: list[tuple[Block, int]] = []  # with the innermost box around each
    boxes: list[_Box] = [_Box("", -1)]
    parts: list[str] = []
    linked = 0
    tags: list[str] = []
    path: list[str] = []
    inside: list[int] = [0]  # the innermost box at each depth
    open_tags: Counter[str] = Counter()
    in_link = False

    def end_block() -> None:
        nonlocal linked
        if parts:
            whole = "".join(parts)
            text = " ".join(unescape(whole).split())
            if text:
                found.append((Block(text, tuple(path), len(text) * (1 - linked / len(whole))), inside[-1]))
            parts.clear()
        linked = 0

    def close_to(depth: int) -> None:
        open_tags.subtract(tags[depth:])
        del tags[depth:], path[depth:], inside[depth + 1 :]

    at = 0
    html += "<!>"  # so that every tag has an end
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not m[2]
        if tag not in BLOCKS and tag not in FURNITURE:
            continue
        end_block()
        if m[2]:
            if open_tags[tag] > 0:
                depth = len(tags) - 1
                while tags[depth] != tag:
                    depth -= 1
                close_to(depth)
        elif tag != "hr":
            if tag == "body" and open_tags["head"] > 0:
                close_to(tags.index("head"))
            elif tags and (tags[-1] == "p" or tag in SELF_CLOSING and tags[-1] == tag):
                close_to(len(tags) - 1)
            step, furniture = _step(tag, m[4], any(open_tags[t] > 0 for t in ARTICLES))
            tags.append(tag)
            open_tags[tag] += 1
            if len(path) < DEEPEST:
                path.append(step)
            if furniture:
                boxes.append(_Box(tag, inside[-1]))
            inside.append(len(boxes) - 1 if furniture else inside[-1])
    end_block()
    return _outside(found, boxes)


def _titled(block: Block) -> bool:
    return any(step.partition(".")[0] == "h1" for step in block.path[-2:])


def _outside(found: list[tuple[Block, int]], boxes: list[_Box]) -> list[Block]:
    """The blocks that no box hides."""
    score, titles = [0.0] * len(boxes), [0] * len(boxes)
    for block, box in found:
        score[box] += block.score
        titles[box] += _titled(block)
    for i in range(len(boxes) - 1, 0, -1):  # a box comes after those around it
        score[boxes[i].before] += score[i]
        titles[boxes[i].before] += titles[i]
    hidden = [False] * len(boxes)
    for i, box in enumerate(boxes[1:], 1):
        wrapper = 2 * score[i] > score[0] and (titles[i] > 0 or box.tag == "form")
        hidden[i] = hidden[box.before] or not wrapper
    return [block for block, box in found if not hidden[box]]


def _container(found: list[Block]) -> tuple[str, ...]:
    """The container with the page's title and most of its score; without a title, with all of its score.

    Text counts for the score as far as it lies outside links.  An article
    element goes before the containers inside it, so that no part of it is lost.
    """
    total = sum(b.score for b in found)
    title = next((b.path for b in found if _titled(b)), None)
    held: Counter[tuple[str, ...]] = Counter()
    for path, blocks_in in groupby(found, lambda b: b.path):
        score = sum(b.score for b in blocks_in)
        for depth, step in enumerate(path, 1):
            if step.partition(".")[0] in CONTAINERS:
                held[path[:depth]] += score
    need = total * (HELD if title else 1 - 1e-9)
    good = [p for p, score in held.items() if score >= need and (title is None or title[: len(p)] == p)]
    return max(good, key=lambda p: (p[-1].partition(".")[0] == "article", len(p)), default=())


def _as_text(path: tuple[str, ...]) -> str:
    return "/".join(path)


def _within(found: list[Block], path: str) -> list[Block]:
    return [b for b in found if path == "" or f"{_as_text(b.path)}/".startswith(f"{path}/")]


def article(html: str, agreed: str | None) -> str:
    """The text under the agreed path, or under the page's own container where that path holds less than half of its score."""
    found = text_blocks(html)
    kept = [] if agreed is None else _within(found, agreed)
    if 2 * sum(b.score for b in kept) < sum(b.score for b in found) or not kept:
        kept = _within(found, _as_text(_container(found)))
    return "\n".join(b.text for b in kept)


def _host(url_col: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def agreed_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path): the deepest path that holds the containers of AGREEMENT of a host's pages.

    Pages without elements have no vote.  Votes are added up where the pages
    lie, so a host with a large part of all pages costs no more than one row a
    task and path.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, html_col):
            found = [text_blocks(h or "") for h in part.column(html_col).to_pylist()]
            paths = pa.array([_as_text(_container(b)) if any(x.path for x in b) else None for b in found], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("host"), paths], ["host", "path"])

    votes = pages.select(_host(url_col).alias("host"), html_col).mapInArrow(run, "host string, path string")
    counted = write_shared(votes.where("path IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("n")), "path-votes")
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda depth: F.array_join(F.slice(steps, 1, depth), "/"))
    held = counted.select("host", F.explode(F.array_distinct(above)).alias("path"), "n").groupBy("host", "path").agg(F.sum("n").alias("n"))
    pages_of = counted.groupBy("host").agg(F.sum("n").alias("pages"))
    agreed = held.join(pages_of, "host").where(F.col("n") >= AGREEMENT * F.col("pages"))
    return agreed.groupBy("host").agg(F.max_by("path", F.length("path")).alias("path"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id_col, url_col, text) of every page: its article, one line per block.

    Each page first scores its containers by their text outside links, menus,
    notices, adverts, forms and comments, and votes for the tag and class path of the one with its title
    and most of that text; then every page is cut at the path that its host's pages agree on,
    or at its own container if that path misses most of its text.  NULL and empty pages have an empty
    text; pages without a host in the URL share one vote.
    """
    agreed = write_shared(agreed_paths(pages, url_col, html_col), "host-paths")
    rows = pages.select(id_col, url_col, html_col, _host(url_col).alias("host")).join(agreed, "host", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, html_col):
            pairs = zip(part.column(html_col).to_pylist(), part.column("path").to_pylist())
            texts = pa.array([article(h or "", p) for h, p in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(id_col), part.column(url_col), texts], [id_col, url_col, "text"])

    schema = pages.select(id_col, url_col, F.lit("").alias("text")).schema
    return rows.select(id_col, url_col, html_col, "path").mapInArrow(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page under ``root``."""
    found = extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
