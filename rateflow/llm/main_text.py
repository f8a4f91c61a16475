"""Extracts the main text of web pages by container paths that a host's pages agree on.

Pages of one host mostly share a layout.  Each page's containers are scored by
the running text they hold; the best one, widened to the headings and sections
that belong to it, votes with its score for its generalised path: tags and
classes from the root, digits left out.  The votes are added up by host, and the
page is read again inside the winning path.  Pages that lack it use their own
best container.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.batches import add_columns
from rateflow.session import write_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z!?/][^<>]*\Z",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_DIGITS = re.compile(r"[0-9]+")

#: Elements that can hold a page's text; their nesting makes the paths.
_CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())

#: Elements whose text is never part of the article.
_LEFT_OUT = frozenset("head nav header footer aside form button select menu dialog iframe object".split())

#: Elements inside a block; a line break counts as white space.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Parts of class, id and role names that mark notices, adverts, menus and comments.
_UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|cookies?|disqus|footer|header|masthead|menu|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo|related|reply|replies|search|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:$|[\s_-])",
    re.I,
)

#: Parts of names that tell of a page's state or layout, such as has-sidebar or comments-open.
_STATE = re.compile(r"(?:^|[_-])(?:has|with|without|no|is|open|opened|closed|fixed|sticky|enabled|disabled|layout|active)(?:$|[_-])", re.I)

#: Elements whose name never speaks against them: they hold the article itself.
_TRUSTED = frozenset("html body main article".split())

#: Between the steps of a path; names hold no white space.
_STEP = " "

Block = tuple[tuple[str, ...], str, int]


def _is_unwanted(tag: str, names: list[str]) -> bool:
    """Whether an element with these class, id and role values is a notice, an advert, a menu or the like."""
    return tag not in _TRUSTED and any(_UNWANTED.search(n) and not _STATE.search(n) for value in names for n in value.split())


def blocks(html: str) -> list[Block]:
    """The page's blocks of text outside unwanted parts: container path, text, and characters in links."""
    out: list[Block] = []
    stack: list[tuple[str, str, bool]] = []  # tag, generalised name, whether its text is left out
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            out.append((tuple(name for tag, name, _ in stack if tag in _CONTAINERS), text, linked))
        pieces.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        if m.start() > at and not (stack and stack[-1][2]):
            pieces.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                in_link = not m[2]
            continue
        flush()
        if tag not in _CONTAINERS and tag not in _LEFT_OUT:
            if m[2] or not m[4] or not _is_unwanted(tag, ["".join(n) for n in _NAMED.findall(m[4])]):
                if not (m[2] and any(t == tag for t, _, _ in stack)):
                    continue
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif not m[4].endswith("/"):
            names = ["".join(n) for n in _NAMED.findall(m[4])] if m[4] else []
            unwanted = tag in _LEFT_OUT or _is_unwanted(tag, names)
            general = ".".join([tag, *sorted(_DIGITS.sub("", " ".join(names)).split())])
            stack.append((tag, general, unwanted or bool(stack and stack[-1][2])))
    if at < len(html) and not (stack and stack[-1][2]):
        pieces.append(html[at:])
    flush()
    return out


def _is_sentence(text: str) -> bool:
    return text.count(" ") >= 2 and text.rstrip("\"'\u201d\u2019)]").endswith((".", "!", "?", "\u2026", "\u3002"))


def widened(found: list[Block], path: tuple[str, ...]) -> tuple[str, ...]:
    """The widest container around ``path`` that adds only running text, such as a heading, a lead or further sections.

    What is added has few links, and most of it is sentences; inside an article
    or main element short texts will do.
    """
    for size in range(len(path) - 1, 0, -1):
        outer = path[:size]
        beside = [(text, linked) for own, text, linked in found if own[:size] == outer and own[: len(path)] != path]
        length = sum(len(text) for text, _ in beside)
        sentences = sum(len(text) for text, _ in beside if _is_sentence(text))
        if 4 * sum(linked for _, linked in beside) > length:
            break
        if length and (outer[-1].split(".")[0] in ("article", "main") or 2 * sentences > length):
            path = outer
    return path


def best_path(found: list[Block]) -> tuple[str, float]:
    """The path of the container with the most running text, and its score.

    A block counts for its container, and with a falling share for those around
    it; text in links counts against it.
    """
    score: dict[tuple[str, ...], float] = {}
    for path, text, linked in found:
        worth = len(text) - 2 * linked
        for up in range(min(3, len(path))):
            inner = path[: len(path) - up]
            score[inner] = score.get(inner, 0.0) + worth * 0.5**up
    if not score:
        return "", 0.0
    path = min(score, key=lambda p: (-score[p], p))
    wide = widened(found, path)
    beside = sum(len(text) - 2 * linked for own, text, linked in found if own[: len(wide)] == wide and own[: len(path)] != path)
    return _STEP.join(wide), max(score[path] + beside, 0.0)


def inside(found: list[Block], path: str) -> str | None:
    """The texts of all blocks in containers with this path, one a line; None if there is no such container."""
    wanted = tuple(path.split(_STEP))
    texts = [text for own, text, _ in found if own[: len(wanted)] == wanted]
    return "\n".join(texts) if texts else None


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text.  Pages without a url share the
    votes of the host with an empty name.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    named = pages.select("page_id", "url", host.alias("_host"), "html")

    def vote(part: pa.RecordBatch) -> list:
        best = [best_path(blocks(x or "")) for x in part.column("html").to_pylist()]
        return [[b[0] for b in best], [b[1] for b in best]]

    votes = add_columns(named.select("_host", "html"), "html", "path string, score double", vote).where("path <> ''")
    total = votes.groupBy("_host", "path").agg(F.sum("score").alias("score"))
    won = total.groupBy("_host").agg(F.max_by("path", F.struct("score", "path")).alias("_path"))
    won = write_table(won, pages.sparkSession, "host-paths")  # its size is then known when the join is planned

    def read(part: pa.RecordBatch) -> list:
        texts = []
        for html, path in zip(part.column("html").to_pylist(), part.column("_path").to_pylist(), strict=True):
            found = blocks(html or "")
            text = inside(found, path) if path else None
            texts.append(text if text is not None else inside(found, best_path(found)[0]) or "\n".join(t for _, t, _ in found))
        return [texts, [len(t) for t in texts]]

    return add_columns(named.join(won, "_host", "left"), "html", "text string, n_chars bigint", read).select("page_id", "url", "text", "n_chars")
