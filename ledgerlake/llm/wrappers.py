"""Main text of web pages by wrappers that are inferred from the pages of a host.

Pages of one host come from templates.  Each page is reduced to the sequence
of its block tags and text slots.  Repeated neighbours fold to one repeated
group, and the different sequences of a host are aligned one after another,
element by element: what only one side has becomes optional as a whole.  The outcome is a regular expression
without alternatives, the wrapper.  Its text slots are then judged once for
the host by the elements around them: slots of the article are main text,
slots of menus, notices, forms and the like are not.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, stored
from ledgerlake.session import ship_library

# Elements whose text is never shown or never part of an article.
HIDDEN = frozenset("script style noscript template title textarea select option button svg iframe object".split())
ASIDE = frozenset("nav footer aside form menu dialog".split())
# Words in a class, id or role that mark a block beside the article.
BESIDE = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar "
    "navigation menu sidebar footer cookie cookies consent notice popup modal overlay newsletter subscribe signup "
    "share sharing social related recommended breadcrumb breadcrumbs pagination comment comments disqus replies "
    "contentinfo complementary search login hidden".split())
ARTICLE = frozenset("article main".split())
# Tags within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br input".split())
VOID = frozenset("br img input hr meta link area base col embed source track wbr".split())
# Elements that the next one of their kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th".split())
# Elements nested deeper than this are aligned as they are.
DEEPEST = 100

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)


def _element_ends(page: str, tokens: list[re.Match]) -> dict[int, int]:
    """Where the element of each start tag ends, by the position of the tag.

    An element without an end tag of its own ends at the next block tag.
    """
    ends: dict[int, int] = {}
    open_: list[tuple[str, int]] = []
    depth: Counter[str] = Counter()
    for token in tokens:
        name = (token[3] or "").lower()
        if not name or name in VOID:
            continue
        if not token[2]:
            open_.append((name, token.start()))
            depth[name] += 1
        elif depth[name]:
            found = ""
            while found != name:
                found, start = open_.pop()
                depth[found] -= 1
            ends[start] = token.end()
    block = len(page)
    for token in reversed(tokens):
        ends.setdefault(token.start(), block)
        if token[3] and token[3].lower() not in INLINE:
            block = token.start()
    return ends


def page_symbols(page: str) -> Iterator[tuple[str, str]]:
    """``(symbol, text)`` of a page: ``<tag``, ``/tag`` or ``#`` for a text block.

    The symbol of an element beside the article ends in ``!``.  An inline
    element beside the article is left out with its text, so that the block
    around it stays one block.
    """
    text: list[str] = []
    at = 0
    tokens = list(_TOKEN.finditer(page))
    ends: dict[int, int] = {}
    for token in tokens:
        if token.start() < at:
            continue
        text.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name in INLINE:
            if name in ("br", "img"):
                text.append(" ")
            elif name and not token[2] and name not in VOID and _beside(name, token[4]):
                ends = ends or _element_ends(page, tokens)
                at = ends[token.start()]
                text.append(" ")
            continue
        block = " ".join(html.unescape("".join(text)).split())
        text = []
        if block:
            yield "#", block
        if token[2]:
            yield "/" + name, ""
        elif name not in VOID and not token[4].endswith("/"):
            yield "<" + name + ("!" if _beside(name, token[4]) else ""), ""
    text.append(page[at:])
    block = " ".join(html.unescape("".join(text)).split())
    if block:
        yield "#", block


def _beside(name: str, attributes: str) -> bool:
    if name in ("html", "body", "article", "main"):
        return False
    if name in ASIDE or name in HIDDEN:
        return True
    if not attributes:
        return False
    words = {word for found in _MARK.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower())}
    return not BESIDE.isdisjoint(words) or bool(_HIDDEN.search(attributes))


def closed(symbols: Iterable[str]) -> Iterator[str]:
    """The symbols with every implied end tag and without stray ones, so that tidy and sloppy pages look alike."""
    open_: list[str] = []
    count: Counter[str] = Counter()
    for symbol in symbols:
        if symbol[0] == "<":
            name = symbol[1:].rstrip("!")
            # Any block ends a paragraph; list items and table cells end their like.
            for ended in ("p", name if name in SELF_CLOSING else ""):
                if open_ and open_[-1] == ended:
                    count[open_.pop()] -= 1
                    yield "/" + ended
            open_.append(name)
            count[name] += 1
            yield symbol
        elif symbol == "#":
            yield symbol
        elif count[symbol[1:]]:
            ended = ""
            while ended != symbol[1:]:
                ended = open_.pop()
                count[ended] -= 1
                yield "/" + ended
    yield from ("/" + name for name in reversed(open_))


def slot_paths(symbols: Iterable[str]) -> Iterator[str]:
    """The open elements around each text slot of a symbol sequence."""
    open_: list[str] = []
    for symbol in closed(symbols):
        if symbol == "#":
            yield "".join(open_)
        elif symbol[0] == "<":
            open_.append(symbol)
        else:
            open_.pop()


# A wrapper is a tuple of symbols, ("+", *part) for a repeated and ("?", *part) for an optional part.
def whole(nodes: tuple) -> bool:
    """Whether ``nodes`` hold only whole elements; end tags that are implied may lack."""
    open_: list[str] = []
    for node in nodes:
        if isinstance(node, tuple) or node == "#":
            continue
        if node[0] == "<":
            open_.append(node[1:].rstrip("!"))
            continue
        while open_ and open_[-1] != node[1:] and open_[-1] in SELF_CLOSING:
            open_.pop()
        if not open_ or open_.pop() != node[1:]:
            return False
    return all(name in SELF_CLOSING for name in open_)


def fold(nodes: tuple, longest: int = 12) -> tuple:
    """Turn neighbouring equal parts of whole elements into one repeated part, short ones first."""
    for size in range(1, longest + 1):
        out: list = []
        at = 0
        while at < len(nodes):
            part = nodes[at:at + size]
            stop = at + size
            if nodes[stop:stop + size] == part and whole(part):
                while nodes[stop:stop + size] == part:
                    stop += size
                out.append(part[0] if size == 1 and part[0][0] == "+" else ("+", *part))
            elif out and out[-1] == ("+", *part):
                pass                                     # one more of the part just repeated
            else:
                out.append(nodes[at])
                stop = at + 1
            at = stop
        nodes = tuple(out)
    return nodes


def _elements(nodes: tuple) -> list[tuple[str, tuple]]:
    """Cut a sequence into its outermost elements, slots and groups, each with its marks ``+`` and ``?``."""
    ends: dict[int, int] = {}
    open_: list[tuple[str, int]] = []
    for place, node in enumerate(nodes):
        if isinstance(node, str) and node[0] == "<":
            open_.append((node[1:].rstrip("!"), place))
        elif isinstance(node, str) and node[0] == "/":
            while open_:
                name, start = open_.pop()
                if name == node[1:]:
                    ends[start] = place
                    break
    found, at = [], 0
    while at < len(nodes):
        stop = ends.get(at, at) + 1
        marks, part = "", nodes[at:stop]
        while len(part) == 1 and isinstance(part[0], tuple):
            marks, part = marks + part[0][0], part[0][1:]
        found.append((marks, part))
        at = stop
    return found


def _marked(marks: str, part: tuple) -> tuple:
    if "+" in marks:
        part = (("+", *part),)
    return (("?", *part),) if "?" in marks else part


def align(wrapper: tuple, page: tuple, depth: int = 0) -> tuple:
    """The smallest extension of ``wrapper`` that also matches ``page``.

    Elements of the same tag are aligned inside; others become optional as a
    whole.  Elements deeper than ``DEEPEST`` are not looked into.
    """
    if wrapper == page:
        return wrapper
    left, right = _elements(wrapper), _elements(page)
    if depth < DEEPEST:
        heads = [[tuple(part[0] for _, part in _elements(body)) for _, body in side] for side in (left, right)]
    else:
        heads = [[body for _, body in side] for side in (left, right)]
    out: list = []
    for kind, a, b, c, d in SequenceMatcher(None, *heads, autojunk=False).get_opcodes():
        if kind == "equal":
            for (old_marks, old), (new_marks, new) in zip(left[a:b], right[c:d]):
                # Once here and repeated there is repeated; optional stays optional.
                if old != new and len(_elements(old)) == 1:
                    old = (old[0], *align(old[1:-1], new[1:-1], depth + 1), old[-1])
                elif old != new:
                    old = align(old, new, depth + 1)
                out += _marked(old_marks + new_marks, old)
        else:
            for marks, part in (*left[a:b], *right[c:d]):
                out += _marked(marks + "?", part)
    return fold(tuple(out))


def flat(nodes: tuple) -> list[str]:
    """The symbols of a wrapper, each part once."""
    return [symbol for node in nodes for symbol in (flat(node[1:]) if isinstance(node, tuple) else [node])]


def main_slots(wrapper: tuple) -> list[str]:
    """Paths of the slots that hold main text: those of the article, or of the page if it has none."""
    paths = dict.fromkeys(slot_paths(flat(wrapper)))
    kept = []
    for path in paths:
        names = path.split("<")[1:]
        inside = any(name in ARTICLE for name in names)
        if not any(name.endswith("!") for name in names) and (inside or "header" not in names):
            kept.append((inside, path))
    return [path for inside, path in kept if inside] or [path for _, path in kept]


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)),
                      F.lit(""))


def _page_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = {(host, repr(fold(tuple(closed(symbol for symbol, _ in page_symbols(page))))))
                  for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())}
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*sorted(shapes))]
                                         or [pa.array([], pa.string())] * 2, ["host", "shape"])


def _merge_shapes(shapes: pd.DataFrame) -> pd.DataFrame:
    from ast import literal_eval
    wrapper: tuple | None = None
    for shape in sorted(shapes["shape"], key=lambda text: (len(text), text)):
        found = literal_eval(shape)
        wrapper = found if wrapper is None else align(wrapper, found)
    return pd.DataFrame([{"host": shapes["host"].iloc[0], "shape": repr(wrapper)}])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, shape)``: the wrapper of each host, from ``pages (host, html)``.

    Equal page shapes are merged before they move.  The shapes of a host are
    aligned in 64 lots first and these wrappers then with each other.
    """
    shapes = arrow_tasks(pages.select("host", "html"), _page_shapes, "host string, shape string").distinct()
    ship_library(pages.sparkSession)
    lots = shapes.groupBy("host", F.pmod(F.xxhash64("shape"), F.lit(64))).applyInPandas(
        _merge_shapes, "host string, shape string")
    return lots.groupBy("host").applyInPandas(_merge_shapes, "host string, shape string")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from ast import literal_eval
    known: dict[str, tuple[set[str], set[str]]] = {}
    for batch in batches:
        out = []
        for shape, page in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            if shape not in known:
                if len(known) > 1000:
                    known.clear()
                wrapper = literal_eval(shape)
                known[shape] = set(main_slots(wrapper)), set(slot_paths(flat(wrapper)))
            found = list(page_symbols(page))
            symbols = [symbol for symbol, _ in found]
            blocks = [text for symbol, text in found if symbol == "#"]
            paths = list(slot_paths(symbols))
            slots, judged = known[shape]
            if slots.isdisjoint(paths):                  # a page of another kind than the rest of its host
                slots = set(main_slots(tuple(symbols)))
            elif not judged.issuperset(paths):           # slots that the wrapper lacks are judged by their page
                slots = slots.union(path for path in main_slots(tuple(symbols)) if path not in judged)
            out.append("\n\n".join(text for path, text in zip(paths, blocks) if path in slots))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.string())],
                                         ["page_id", "url", "text"])


def main_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages (page_id, url, html)``.

    Blocks follow each other in page order with an empty line between them.
    Null or empty pages and pages without an article's text give empty text;
    pages without a readable host share one wrapper.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", _host("url").alias("host"),
                        F.coalesce("html", F.lit("")).alias("html"))
    wrappers = stored(spark, infer_wrappers(rows), "wrappers")
    return arrow_tasks(rows.join(wrappers, "host").select("page_id", "url", "shape", "html"), _extract,
                       "page_id long, url string, text string")
