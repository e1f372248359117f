"""Benchmark decontamination by template windows.

Numbers, names and units become typed placeholders, so a question whose values
were changed still has the same template.  Windows of ``WINDOW`` template
words are looked up in a hash table of the benchmark's windows.  Where a text
and an item share windows along one diagonal, the values in their slots must
map onto each other one to one: "3 apples, 3 pears" matches "5 apples, 5
pears" but not "5 apples, 7 pears".  Where they do not, each passage of
overlapping windows is judged alone, and windows that agree word for word
always count.

A capital at the start of a sentence may open a name or any other word.  So
every text has two templates, one that keeps those words and one that takes
them for names, and windows are looked up by both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.wordhash import text_bytes, window_hashes, word_hashes, word_spans
from smogline.sources.tables import read_table

WINDOW = 13
SHORTEST = 5
# Benchmark text looked up in one pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 32_000_000
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons pound pounds ounce ounces ml l liter "
    "liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degrees"
).split()
_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(12), np.uint64(13)
_MARK = np.zeros(256, bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:"]] = True


class Templates:
    """Plain and template hashes of the words of a batch of texts."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        starts, stops, self.firsts = word_spans(data, offsets)
        n = len(starts)
        ends = data[stops - 1] if n else data[:0]
        a, b = starts.copy(), stops.copy()
        for _ in range(8):
            lead, trail = _MARK[data[a]] & (b - a > 1), _MARK[data[b - 1]] & (b - a > 1)
            if not (lead.any() or trail.any()):
                break
            a = a + lead
            b = np.where(b - a > 1, b - trail, b)
        self.plain = word_hashes(data, a, b)
        first = data[a] if n else data[:0]
        number = (first >= 48) & (first <= 57)
        opens = np.ones(n, bool)
        if n > 1:
            opens[1:] = _STOP[ends[:-1]] | (data[starts[1:] - 1] == 10)
        opens[self.firsts[:-1][np.diff(self.firsts) > 0]] = True
        second = data[np.minimum(a + 1, len(data) - 1)] if n else data[:0]
        capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
        unit = np.zeros(n, bool)
        unit[1:] = number[:-1]
        unit[unit] = np.isin(self.plain[unit], _UNIT_HASHES)
        self.templates, self.slots = [], []
        for name in (capital & ~opens, capital):
            template = self.plain.copy()
            for chosen, mark in ((number, _NUMBER), (name, _NAME), (unit, _UNIT)):
                template[chosen] = mark
            self.templates.append(template)
            self.slots.append(number | name | unit)

    def windows(self, size: int, kind: int) -> np.ndarray:
        """Hash of the window at every word: its template, or its plain words where slots outnumber other words."""
        slot = self.slots[kind]
        slots = np.concatenate(([0], np.cumsum(slot)))
        many = 2 * (slots[size:] - slots[:-size]) > size if len(slot) >= size else np.zeros(0, bool)
        return np.where(many, window_hashes(self.plain, size), window_hashes(self.templates[kind], size))


def _unit_hashes() -> np.ndarray:
    data, offsets = text_bytes(pa.array(UNITS))
    return word_hashes(data, offsets[:-1], offsets[1:])


_UNIT_HASHES = _unit_hashes()


class BenchmarkIndex:
    """Hash table of the template windows of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [i for i, _ in items]
        self.words = Templates(pa.array([t for _, t in items], pa.string()))
        size = np.diff(self.words.firsts)
        self.tables = {}
        for length in sorted({min(WINDOW, n) for n in size.tolist() if n >= SHORTEST}):
            whole = [
                np.arange(a, b - length + 1)
                for a, b in zip(self.words.firsts[:-1], self.words.firsts[1:]) if min(WINDOW, b - a) == length
            ]
            places = np.concatenate(whole)
            for kind in range(2):
                hashes = self.words.windows(length, kind)
                at = places[np.argsort(hashes[places], kind="stable")]
                seen = np.zeros(1 << 22, bool)
                seen[hashes[at] & np.uint64(len(seen) - 1)] = True
                self.tables[length, kind] = (hashes[at], at, seen)

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, int, int, int, bool]]:
        """Matches (text, item id, matched words, item words, first word, same values), one per text and item."""
        docs = Templates(texts)
        found: dict[tuple[int, int, int, int], list[tuple[int, int]]] = {}
        for (length, kind), (hashes, at, seen) in self.tables.items():
            mine = docs.windows(length, kind)
            near = np.flatnonzero(seen[mine & np.uint64(len(seen) - 1)])
            low, high = np.searchsorted(hashes, mine[near], "left"), np.searchsorted(hashes, mine[near], "right")
            near, low, high = near[high > low], low[high > low], high[high > low]
            text = np.searchsorted(docs.firsts, near, "right") - 1
            inside = near + length <= docs.firsts[text + 1]
            for w, t, a, b in zip(near[inside].tolist(), text[inside].tolist(), low[inside].tolist(), high[inside].tolist()):
                for place in at[a:b].tolist():
                    found.setdefault((t, place - w, length, kind), []).append((w, place))
        best = {}
        for (t, shift, length, kind), hits in found.items():
            by_item: dict[int, list[int]] = {}
            for w, place in hits:
                by_item.setdefault(int(np.searchsorted(self.words.firsts, place, "right")) - 1, []).append(w)
            for item, starts in by_item.items():
                match = self._longest_match(docs, np.unique(starts), shift, length, kind)
                if match is None:
                    continue
                where, same = match
                n = int(self.words.firsts[item + 1] - self.words.firsts[item])
                row = (t, self.items[item], len(where), n, int(where[0] - docs.firsts[t]), same)
                if (t, item) not in best or best[t, item][2] < len(where):
                    best[t, item] = row
        return list(best.values())

    def _longest_match(
        self, docs: Templates, starts: np.ndarray, shift: int, length: int, kind: int
    ) -> tuple[np.ndarray, bool] | None:
        """Words matched by windows of one diagonal, and whether their values are the same; None if nothing matches."""
        words = np.unique(starts[:, None] + np.arange(length))
        same = self._consistent(docs, words, words + shift, kind)
        if same is not None:
            return words, same
        passages = np.split(words, np.flatnonzero(np.diff(words) > 1) + 1)
        judged = [(p, self._consistent(docs, p, p + shift, kind)) for p in passages]
        found = [(p, same) for p, same in judged if same is not None]
        window = starts[:, None] + np.arange(length)
        verbatim = window[(docs.plain[window] == self.words.plain[window + shift]).all(axis=1)]
        if len(verbatim):
            found.append((np.unique(verbatim), True))
        return max(found, key=lambda m: len(m[0]), default=None)

    def _consistent(self, docs: Templates, mine: np.ndarray, theirs: np.ndarray, kind: int) -> bool | None:
        """Whether all slot values are the same; None if they do not map one to one."""
        slot = self.words.slots[kind][theirs]
        pairs = set(zip(docs.plain[mine[slot]].tolist(), self.words.plain[theirs[slot]].tolist()))
        if len({a for a, _ in pairs}) < len(pairs) or len({b for _, b in pairs}) < len(pairs):
            return None
        return all(a == b for a, b in pairs)


def _passes(docs: DataFrame, benchmark: DataFrame):
    """Broadcast indexes that together hold the whole benchmark, each of bounded size."""
    items = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // PASS_BYTES)
    for k in range(n):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).orderBy("item_id", "text").collect()
        yield docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in part]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per row of ``docs`` and item.

    ``matched_words`` counts the words of the longest match, ``item_words``
    those of the item, ``first_word`` is where the match starts, and
    ``same_values`` tells a verbatim passage from a re-parameterised one.
    Items of fewer than 13 words must match whole; items of fewer than 5 words
    and null texts match nothing.
    """
    schema = "doc_id long, item_id long, matched_words long, item_words long, first_word long, same_values boolean"
    out = docs.sparkSession.createDataFrame([], schema)

    for index in _passes(docs, benchmark):
        def search(batches, index=index):
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    rows = index.value.leaks(part.column("text"))
                    ids = part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                    rest = [pa.array([r[k] for r in rows], pa.int64()) for k in range(1, 5)]
                    names = ["doc_id", "item_id", "matched_words", "item_words", "first_word", "same_values"]
                    yield pa.RecordBatch.from_arrays([ids, *rest, pa.array([r[5] for r in rows], pa.bool_())], names)

        out = out.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, in which :func:`find_leaks` finds nothing."""
    out = docs
    for index in _passes(docs, benchmark):
        def select(batches, index=index):
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    clean = np.ones(part.num_rows, bool)
                    clean[[r[0] for r in index.value.leaks(part.column("text"))]] = False
                    yield part.filter(pa.array(clean))

        out = out.mapInArrow(select, docs.schema)
    return out


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, also with its values changed."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
