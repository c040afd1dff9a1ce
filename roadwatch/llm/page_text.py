"""Main text of web pages: page structure, and a suffix array over the pages of each host.

A page is cut into blocks at block-level tags. Blocks inside menus, headers, footers, side
bars, notices, adverts, forms, comments of readers, scripts and styles are no content, unless
the form or the element named like a side bar is a frame around the page's main article, or,
on a page without articles, around nearly all text. Blocks inside an article or main element
are content. For everything else the host decides: the token streams
of its pages' blocks outside articles are concatenated and their suffixes sorted, which brings
equal substrings together; tokens in a substring of ``RUN`` tokens that ``PAGES`` distinct
pages hold are boilerplate, and a block stays when most of its tokens are unique. Where a page
has an article, only the article is returned.

A host's pages are dealt by hash into groups of about ``GROUP`` pages, so that a host with a
third of all pages does not meet in one task. Each group tells how many of its pages hold each substring; these
numbers are added up over the host, and the groups learn which of their substrings recur in others. So
the result does not depend on the groups.

Null or empty pages give an empty text, and so do pages without content. Pages without a host
form a host of their own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN, PAGES, GROUP = 6, 3, 1000
#: A host's name and count take under a kilobyte.
LISTED_HOSTS = 20_000
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
SPACE = re.compile(r"\s+")
#: Elements whose text is never shown as text, read up to their own end tag.
RAW = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "select", "canvas", "audio", "video", "annotation"}
#: Elements that hold no part of the main text.
ASIDE = {"nav", "header", "footer", "aside", "button", "head", "menu", "dialog"}
CONTENT = {"article", "main"}
#: Elements within a line of text; every other tag ends a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr object math mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mspace mstyle semantics".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words of a class, id or role that mark what is not content.
HINTS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal nav navbar "
    "navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing of their own next to such a word.
NEUTRAL = set("area bar block box container content group inner item items link links list outer panel section slot top wrap wrapper".split())
MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Of these, the ones that name other people's or other pages' articles.
FOREIGN = {"comment", "comments", "related"}
OPEN, INSIDE = 0, 1
#: Kinds of elements: content, never content, and content only when it frames the main text.
ARTICLE, SKIPPED, FRAME = 1, 2, 3


def hints(attributes: str, whole: bool) -> set[str]:
    """Words of a tag's classes, id and role; if ``whole``, only of names made of nothing but hints and neutral words."""
    names = [re.findall(r"[a-z]+", name) for found in MARKED.findall(attributes) for name in "".join(found).lower().split()]
    return {word for name in names if not whole or all(word in HINTS or word in NEUTRAL for word in name) for word in name}


def blocks(page: str) -> list[tuple[str, int]]:
    """``(text, INSIDE or OPEN)`` of each block that the page's structure does not rule out."""
    out, text, stack = [], [], []
    at = skipped = 0
    # Open possible frames as (number, whether foreign); open articles, and all articles, as [name, frames around, own length, whether in a main element].
    frames: list[tuple[int, bool]] = []
    inside, articles = [], []

    def close() -> None:
        block = SPACE.sub(" ", html.unescape("".join(text))).strip()
        if block:
            out.append((block, INSIDE if inside else OPEN, tuple(frames)))
            for article in inside:
                article[2] += len(block) * (len(article[1]) == len(frames))
        text.clear()

    def leave(kind: int) -> None:
        nonlocal skipped
        skipped -= kind == SKIPPED
        if kind == ARTICLE:
            inside.pop()
        if kind == FRAME:
            frames.pop()

    while m := TAG.search(page, at):
        if not skipped:
            text.append(page[at : m.start()])
        at, name = m.end(), (m[2] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            close()
        if m[1]:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if opened is not None:
                if any(kind for _, kind in stack[opened:]):
                    close()
                for _, kind in stack[opened:]:
                    leave(kind)
                del stack[opened:]
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID or m[3].endswith("/") and name not in CONTENT | ASIDE | {"form"}:
            continue
        if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == name:
            leave(stack.pop()[1])
        # Within an article, an odd name such as "notice-board" is no reason to drop text.
        words = hints(m[3], whole=bool(inside)) if "=" in m[3] else ()
        hinted = name not in CONTENT and name not in ("html", "body") and not HINTS.isdisjoint(words)
        kind = SKIPPED if name in ASIDE else FRAME if name == "form" or hinted else ARTICLE if name in CONTENT else 0
        if kind:
            close()
        skipped += kind == SKIPPED
        if kind == FRAME:
            frames.append((at, not FOREIGN.isdisjoint(words)))
        if kind == ARTICLE:
            inside.append([name, tuple(frames), 0, any(a[0] == "main" for a in inside)])
            articles.append(inside[-1])
        stack.append((name, kind))
    if not skipped:
        text.append(page[at:])
    close()
    kept = _frames(out, articles)
    return [(block, kind) for block, kind, around in out if kept.issuperset(around)]


def _frames(found: list[tuple], articles: list[list]) -> set[tuple[int, bool]]:
    """Elements around the main article, or around nine tenths of the text of a page that has none."""
    best: dict[str, tuple] = {}
    for name, around, length, in_main in articles:
        if length:
            # One in a main element, or else with the fewest frames, goes before longer ones in side bars and comments.
            own = not any(foreign for _, foreign in around)
            best[name] = max(best.get(name, ()), (own, in_main, -len(around), length, around))
    if best:
        return set(max(best.values(), key=lambda b: (b[0], b[3]))[4])
    sizes: dict[tuple[int, bool], int] = {}
    for block, _, around in found:
        for frame in around:
            sizes[frame] = sizes.get(frame, 0) + len(block)
    total = sum(len(block) for block, _, _ in found)
    return {frame for frame, size in sizes.items() if 10 * size >= 9 * total and not frame[1]}


def shared_runs(tokens: np.ndarray, pages: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``run`` tokens, none of which crosses pages: where they start, the number of each one's text, and the distinct pages that hold each text."""
    n, none = len(tokens), np.zeros(0, dtype=np.int64)
    if n < run:
        return none, none, none
    # Suffixes ranked by their first 1, 2, 4, ... tokens, up to ``run``; equal ranks are equal substrings.
    rank, length = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1, 1
    while length < run:
        step = min(length, run - length)
        after = np.zeros(n, dtype=np.int64)
        after[:-step] = np.where(pages[step:] == pages[:-step], rank[step:], 0)
        rank = np.unique(rank * (n + 2) + after, return_inverse=True)[1].astype(np.int64) + 1
        length += step
    whole = np.flatnonzero(pages[run - 1 :] == pages[: n - run + 1])
    suffixes = whole[np.lexsort((pages[whole], rank[whole]))]
    if not len(suffixes):
        return none, none, none
    group, page = rank[suffixes], pages[suffixes]
    new = np.append(True, group[1:] != group[:-1])
    other = new | np.append(True, page[1:] != page[:-1])
    number = np.cumsum(new) - 1
    return suffixes, number, np.bincount(number, weights=other).astype(np.int64)


def covered_tokens(n: int, starts: np.ndarray, run: int) -> np.ndarray:
    """Which of ``n`` tokens lie in a run that begins at one of ``starts``."""
    covered = np.zeros(n, dtype=bool)
    for k in range(run):
        covered[starts + k] = True
    return covered


def repeated_tokens(tokens: np.ndarray, pages: np.ndarray, run: int, least: int) -> np.ndarray:
    """Which tokens lie in a run of ``run`` tokens that ``least`` distinct pages hold. A run does not cross pages."""
    starts, number, held = shared_runs(tokens, pages, run)
    return covered_tokens(len(tokens), starts[held[number] >= least], run)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [blocks(p) if p else [] for p in batch.column("html").to_pylist()]
        texts = pa.array([[t for t, _ in page] for page in found], pa.list_(pa.string()))
        kinds = pa.array([[k for _, k in page] for page in found], pa.list_(pa.int32()))
        rest = [n for n in batch.schema.names if n != "html"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), texts, kinds], [*rest, "blocks", "kinds"])


def _open_tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int], list[str]]:
    """Tokens of the blocks outside articles, by number, with the page of each; where each block ends; and the words by number."""
    numbers: dict[str, int] = {}
    tokens, pages, ends = [], [], [0]
    for page, (own, kind) in enumerate(zip(table.column("blocks").to_pylist(), table.column("kinds").to_pylist())):
        for text, k in zip(own, kind):
            if k == OPEN:
                words = text.lower().split()
                tokens += [numbers.setdefault(w, len(numbers)) for w in words]
                pages += [page] * len(words)
                ends.append(len(tokens))
    return np.array(tokens, np.int64), np.array(pages, np.int64), ends, list(numbers)


def _run_keys(table: pa.Table, tokens: np.ndarray, words: list[str], starts: np.ndarray) -> list[bytes]:
    """A digest of the host and the words of each run."""
    host = table.column("host")[0].as_py()
    return [blake2b(" ".join([host, *(words[t] for t in tokens[s : s + RUN])]).encode(), digest_size=16).digest() for s in starts.tolist()]


def _tell(table: pa.Table) -> pa.Table:
    """How many pages of a group hold each run; nothing if the group is the whole host."""
    keys, held = [], np.zeros(0, np.int64)
    if table.column("groups")[0].as_py() is not None:
        tokens, pages, _, words = _open_tokens(table)
        starts, number, held = shared_runs(tokens, pages, RUN)
        keys = _run_keys(table, tokens, words, starts[np.unique(number, return_index=True)[1]])
    part = pa.array([table.column("part")[0].as_py()] * len(keys), pa.int64())
    return pa.table({"part": part, "run": pa.array(keys, pa.binary()), "pages": pa.array(held, pa.int64())})


def _choose(table: pa.Table, elsewhere: pa.Table | None = None) -> pa.Table:
    """The text of each page of a group; ``elsewhere`` are the group's runs that are frequent only together with other groups."""
    tokens, pages, ends, words = _open_tokens(table)
    starts, number, held = shared_runs(tokens, pages, RUN)
    frequent = held >= PAGES
    if elsewhere is not None and len(elsewhere):
        known, rare = set(elsewhere.column("run").to_pylist()), np.flatnonzero(~frequent)
        firsts = starts[np.unique(number, return_index=True)[1]]
        frequent[rare] = [key in known for key in _run_keys(table, tokens, words, firsts[rare])]
    covered = np.append(0, np.cumsum(covered_tokens(len(tokens), starts[frequent[number]], RUN)))
    counts, sizes = np.diff(covered[ends]), np.diff(ends)
    unique, out = iter((2 * counts < np.maximum(sizes, 1)).tolist()), []
    for own, kind in zip(table.column("blocks").to_pylist(), table.column("kinds").to_pylist()):
        stays = [k == INSIDE or next(unique) for k in kind]
        article = INSIDE in kind
        out.append("\n".join(t for t, k, s in zip(own, kind, stays) if s and (k == INSIDE or not article)))
    return table.select(["id", "url"]).append_column("text", pa.array(out, pa.string()))


def page_texts(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """``id_column``, ``url`` and ``text``, the main text with one line per block, of every row of ``pages`` (with ``html``)."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_column).alias("id"), "url", host.alias("host"), "html")
    sizes = rows.groupBy("host").agg(F.ceil(F.count("*") / GROUP).alias("groups")).filter("groups > 1")
    # Only hosts with over GROUP pages are listed, so the pages are shuffled once unless there are very many such hosts.
    large_hosts = sizes.count()
    if large_hosts <= LISTED_HOSTS:
        sizes = F.broadcast(sizes)
    parsed = rows.mapInArrow(_parse, f"id {dict(rows.dtypes)['id']}, url string, host string, blocks array<string>, kinds array<int>")
    # One column for host and part, so that a host's parts do not stay together after a join on the host.
    part = F.xxhash64("host", F.pmod(F.xxhash64("id", "url"), F.coalesce("groups", F.lit(1))))
    dealt = parsed.join(sizes, "host", "left").withColumn("part", part)
    grouped, schema = dealt.groupBy("part"), f"id {dict(rows.dtypes)['id']}, url string, text string"
    if not large_hosts:
        return grouped.applyInArrow(lambda table: _choose(table), schema).withColumnRenamed("id", id_column)
    runs = grouped.applyInArrow(_tell, "part long, run binary, pages long")
    runs = runs.withColumn("in_host", F.sum("pages").over(Window.partitionBy("run")))
    elsewhere = runs.filter((F.col("in_host") >= PAGES) & (F.col("pages") < PAGES)).select("part", "run")
    return grouped.cogroup(elsewhere.groupBy("part")).applyInArrow(_choose, schema).withColumnRenamed("id", id_column)
