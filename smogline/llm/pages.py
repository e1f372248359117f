"""Main text of web pages, by comparing pages of one host with their nearest URL.

A page becomes a list of text lines, one per block element, without elements
that never hold article text.  Pages are sorted by host and path and compared
with the nearest pages on each side that are no near copies.  Line lists are
aligned by their longest common subsequence: lines that the other pages have
too are the site's template and go.  Where they disagree, a line
stays if it lies in an ``article`` or ``main`` element; headings in there stay
always.  Only a page without any other to compare with is cleaned by those
elements alone.
"""

from __future__ import annotations

import html
import re
from collections import deque
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.sources.tables import read_table

# Elements without article text, and words in class, id or role that mark such elements.
SKIPPED = set(
    "head script style noscript template nav footer aside form button select textarea iframe svg canvas dialog object".split()
)
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"dialog|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|respond|"
    r"search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])"
)
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CELLS = {"td", "th", "br"}
# Pages that share more than this part of the longer one's lines may be copies, so others are asked first.
ALIKE = 0.8
# Pages that share more than this part of the longer one's text are copies and show no template.
COPY = 0.95
# Runs of like pages on either side of a page that it is compared with.
REACH = 2
# Bits of the alignment table that are held at a time; larger tables are halved.
TABLE_BITS = 1 << 28

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s\"'=<>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose end tag may be missing: what opens instead, and the elements that such an end does not reach beyond.
_PARAGRAPH_ENDS = BLOCKS | {"aside", "dialog", "footer", "form", "nav"}
IMPLIED_ENDS = (
    ({"p"}, _PARAGRAPH_ENDS, {"button", "caption", "object", "table", "td", "template", "th"}),
    ({"li"}, {"li"}, {"ol", "ul"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"option"}, {"option", "optgroup"}, {"select"}),
    ({"td", "th"}, {"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    ({"tr"}, {"tr", "tbody", "tfoot"}, {"table"}),
)


def _is_skipped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SKIPPED or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    given = {name.lower(): (a or b or c).lower() for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    names = " ".join(given.get(name, "") for name in ("class", "id", "role"))
    return "hidden" in given or given.get("aria-hidden") == "true" or bool(MARKED.search(names))


def _left_open(stack: list[tuple[str, bool, bool]], tag: str) -> int | None:
    """Depth of the open element that the start of ``tag`` ends, if its own end tag is missing."""
    found = None
    for open_, closers, bounds in IMPLIED_ENDS:
        if tag in closers:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in open_:
                    found = depth if found is None else min(found, depth)
                    break
                if stack[depth][0] in bounds:
                    break
    return found


def page_lines(source: str | None) -> tuple[list[str], list[int]]:
    """The text lines of a page and where each lies: 0 outside an article, 1 inside, 2 in its heading.

    Tolerates stray tags, and ends elements without an end tag where HTML does.
    """
    lines, in_article, parts = [], [], []
    stack: list[tuple[str, bool, bool]] = []
    skipping = article = heading = False

    def flush():
        if line := " ".join(html.unescape("".join(parts)).split()):
            lines.append(line)
            in_article.append(1 + heading if article else 0)
        parts.clear()

    source, at = source or "", 0
    for token in _TOKEN.finditer(source):
        if not skipping:
            parts.append(source[at : token.start()])
        at = token.end()
        if not (tag := token[3]):
            continue
        tag = tag.lower()
        if tag in BLOCKS and not skipping:
            flush()
        elif tag in CELLS and not skipping:
            parts.append(" ")
        heading = tag in HEADINGS and not token[2] or heading and tag not in BLOCKS
        if not token[2] and (depth := _left_open(stack, tag)) is not None:
            _, skipping, article = stack[depth]
            del stack[depth:]
        if token[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    if tag not in BLOCKS and stack[depth][1] != skipping:
                        flush()
                    _, skipping, article = stack[depth]
                    del stack[depth:]
                    break
        elif tag not in VOID and not token[4].endswith("/"):
            stack.append((tag, skipping, article))
            if not skipping and _is_skipped(tag, token[4], article):
                flush()
                skipping = True
            article = article or tag in ("article", "main")
    if not skipping:
        parts.append(source[at:])
    flush()
    return lines, in_article


def _alignment_rows(mine: list[str], theirs: list[str]):
    """After each of my lines, a bit set: a zero at j says that their line j makes the common subsequence longer."""
    places: dict[str, int] = {}
    for j, line in enumerate(theirs):
        places[line] = places.get(line, 0) | 1 << j
    full = row = (1 << len(theirs)) - 1
    for line in mine:
        both = row & places.get(line, 0)
        row = ((row + both) | (row - both)) & full
        yield row


def _aligned(mine: list[str], theirs: list[str]) -> list[int]:
    """Places of my lines in a longest common subsequence."""
    if not mine or not theirs:
        return []
    if len(mine) > 1 and len(mine) * len(theirs) > TABLE_BITS:
        half, n = len(mine) // 2, len(theirs)
        for head in _alignment_rows(mine[:half], theirs):
            pass
        for tail in _alignment_rows(mine[half:][::-1], theirs[::-1]):
            pass
        length = best = n - tail.bit_count()
        cut = 0
        head, tail = f"{head:0{n}b}"[::-1], f"{tail:0{n}b}"
        for j in range(n):
            length += (head[j] == "0") - (tail[j] == "0")
            if length > best:
                best, cut = length, j + 1
        return _aligned(mine[:half], theirs[:cut]) + [half + i for i in _aligned(mine[half:], theirs[cut:])]
    rows = list(_alignment_rows(mine, theirs))
    found, i, j = [], len(mine), len(theirs)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> (j - 1) & 1:
            j -= 1
            found.append(i)
    return found[::-1]


def shared_lines(mine: list[str], theirs: list[str]) -> set[int]:
    """Places of my lines that the longest common subsequence also finds in the other page."""
    common = set(mine) & set(theirs)
    at = [i for i, line in enumerate(mine) if line in common]
    return {at[i] for i in _aligned([mine[i] for i in at], [line for line in theirs if line in common])}


def _alike(a: dict, b: dict) -> bool:
    return len(shared_lines(a["lines"], b["lines"])) > ALIKE * max(len(a["lines"]), len(b["lines"]))


def _parse(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = [page_lines(h) for h in part.column("html").to_pylist()]
            places = []
            for url in part.column("url").to_pylist():
                try:
                    split = urlsplit(url or "")
                    places.append(((split.hostname or ""), split.path))
                except ValueError:
                    places.append(("", url))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("page_id"), part.column("url"), pa.array([p[0] for p in places]), pa.array([p[1] for p in places]),
                    pa.array([f[0] for f in found], pa.list_(pa.string())), pa.array([f[1] for f in found], pa.list_(pa.int32())),
                ],
                ["page_id", "url", "host", "path", "lines", "in_article"],
            )


def _main_text(page: dict, others: list[dict], alike: list[dict]) -> str:
    """Text of a page beside pages unlike it, or, if those share nothing with it, pages much like it but no copies."""
    lines = page["lines"]
    shared = [shared_lines(lines, o["lines"]) for o in others]
    if not any(shared):
        size = sum(map(len, lines))
        for other in alike:
            same = shared_lines(lines, other["lines"])
            if sum(len(lines[i]) for i in same) <= COPY * max(size, sum(map(len, other["lines"]))):
                shared.append(same)
        shared = [s for s in shared if s] or shared
    if not shared:
        marked = any(page["in_article"])
        return "\n".join(line for line, inside in zip(lines, page["in_article"]) if inside or not marked)
    every, some = set.intersection(*shared), set.union(*shared)
    return "\n".join(
        line for i, (line, inside) in enumerate(zip(lines, page["in_article"])) if inside == 2 or i not in (every if inside else some)
    )


def _runs(batches):
    """Pages sorted by host and path, in runs of neighbours that are much alike; equal lines of a run are held once."""
    run, held = [], {}
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            for page in batch.slice(at, 500).to_pylist():
                if run and not (page["host"] and page["host"] == run[-1]["host"] and _alike(run[-1], page)):
                    yield run
                    run, held = [], {}
                page["lines"] = [held.setdefault(line, line) for line in page["lines"]]
                run.append(page)
    if run:
        yield run


def _difference(batches):
    """Main texts of sorted pages, each compared with the nearest page of ``REACH`` runs on either side."""
    window, rows = deque(maxlen=2 * REACH + 1), []

    def batch_of(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.string())],
            ["page_id", "url", "text"],
        )

    for latest in chain(_runs(batches), [None] * REACH):
        window.append(latest)
        run = window[-REACH - 1] if len(window) > REACH else None
        if not run:
            continue
        at = len(window) - REACH - 1
        near = [r[-1] for r in list(window)[:at]] + [r[0] for r in list(window)[at + 1 :] if r]
        others = [o for o in near if o["host"] and o["host"] == run[0]["host"]]
        for i, page in enumerate(run):
            alike = run[max(0, i - 1) : i] + run[i + 1 : i + 2]
            rows.append((page["page_id"], page["url"], _main_text(page, others, alike)))
            if len(rows) == 500:
                yield batch_of(rows)
                rows = []
    yield batch_of(rows)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    Blocks are joined by line feeds; white space inside a block becomes one
    space.  A null page has an empty text.  A page without a URL, or alone on
    its host, is cleaned by its elements only.  Sorting cuts large hosts into
    ranges, so no task holds a whole host.
    """
    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    parsed = columns.mapInArrow(
        _parse, "page_id long, url string, host string, path string, lines array<string>, in_article array<int>"
    )
    ordered = parsed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(_difference, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
