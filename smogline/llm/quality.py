"""Quality classifier from weak labels.

Overlapping heuristic labellers vote on every document, for two faults: junk
(repeated words, symbols, capitals, table fragments) and abuse.  A labeller
may abstain; people's labels, where there are any, are one labeller among the
others.  Expectation-maximisation over the counts of all vote patterns
estimates how accurate each labeller is.  The posterior labels of a bounded
sample then train one hashed linear scorer per fault, which reads every word
of every text.  The scorers alone then judge all documents, without votes.

Repeated rows get the same verdict, and an empty table has none.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.wordhash import mix, text_bytes, word_hashes, word_spans
from smogline.sources.tables import read_table

FAULTS = ("junk", "abuse")
BUCKETS = 1 << 18
# The scorers learn from at most this many rows that people labelled.
TRAIN_ROWS = 8_000
# A feature of fewer sample texts gets no weight.  A feature's value is its number of words in the text by the square
# root of the text's length, so that a few insults still count in a long text, times these factors for the two word
# beginnings and the word's shape.
MIN_TEXTS = 5
SCALE = np.array([4.0, 4.0, 0.4])
RATE, PENALTY, MOMENTUM = 0.2, 1e-4, 0.9
# A text is rejected from an even chance of a fault.
CUT = 0.5
# Common English insults, for the lexicon labeller.
INSULTS = "idiot stupid moron loser scum trash pathetic worthless disgusting clown".split()
# Each labeller votes 1 (fault), 0 (no fault) or -1 (abstains); they are listed per fault.
LABELLERS = {
    "junk": ("repeats", "symbols", "capitals", "odd_words", "ordinary", "people"),
    "abuse": ("insults", "english_without_insult", "people"),
}

_PUNCTUATION = np.zeros(256, np.int64)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_CAPITAL = np.zeros(256, np.int64)
_CAPITAL[65:91] = 1
_ENDING = np.zeros(256, np.int64)
_ENDING[[ord(c) for c in ".,;:?"]] = 1
_ENGLISH = ("the", "and", "of", "to", "in", "is", "that")


def _hashes_of(words) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return np.sort(word_hashes(data, offsets[:-1], offsets[1:]))


def _per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[firsts[1:]] - sums[firsts[:-1]]


class Batch:
    """Words of a batch of texts with what labellers and scorers need of them."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.starts, self.stops, self.firsts = word_spans(self.data, self.offsets)
        self.n_words = np.diff(self.firsts)
        self.words = word_hashes(self.data, self.starts, self.stops)

    def votes(self) -> dict[str, np.ndarray]:
        """Votes of all labellers but people, one array per labeller."""
        n = np.maximum(self.n_words, 1)
        solid = np.concatenate(([0], np.cumsum(_PUNCTUATION[self.data])))
        marks = solid[self.stops] - solid[self.starts]
        caps = np.concatenate(([0], np.cumsum(_CAPITAL[self.data])))
        caps = caps[self.stops] - caps[self.starts]
        length = self.stops - self.starts
        again = np.zeros(len(self.words), np.int64)
        again[1:] = self.words[1:] == self.words[:-1]
        again[self.firsts[:-1][self.n_words > 0]] = 0
        last = self.data[self.stops - 1] if len(self.stops) else self.data[:0]
        plain = (marks - _ENDING[last] == 0) & (caps <= 1)
        share = lambda x: _per_text(x, self.firsts) / n
        repeats, symbols, capitals = share(again), share(marks > 1) + share(marks == length), share((caps > 1) & (2 * caps >= length - marks))
        found = np.isin(mix(self.words), mix(_hashes_of(INSULTS)))
        insults, english = _per_text(found, self.firsts), share(np.isin(self.words, _hashes_of(_ENGLISH)))
        odd = 1 - share(plain)
        ordinary = (repeats < 0.02) & (symbols < 0.02) & (capitals < 0.05) & (odd < 0.1)
        worded = self.n_words > 0
        fault = lambda yes: np.where(worded & yes, 1, -1)
        fine = lambda yes: np.where(worded & yes, 0, -1)
        return {
            "repeats": fault(repeats > 0.2),
            "symbols": fault(symbols > 0.15),
            "capitals": fault(capitals > 0.3),
            "odd_words": fault(odd > 0.4),
            "ordinary": fine(ordinary),
            "insults": fault(insults >= 2),
            "english_without_insult": fine((insults == 0) & (english > 0.08)),
        }

    def features(self) -> np.ndarray:
        """Hashed features of every word: its first 4 and 5 bytes, its shape and whether it repeats."""
        length = self.stops - self.starts
        parts = []
        for k in (4, 5):
            parts.append(mix(word_hashes(self.data, self.starts, self.starts + np.minimum(length, k)) + np.uint64(k)))
        solid = np.concatenate(([0], np.cumsum(_PUNCTUATION[self.data])))
        caps = np.concatenate(([0], np.cumsum(_CAPITAL[self.data])))
        marks, capitals = solid[self.stops] - solid[self.starts], caps[self.stops] - caps[self.starts]
        again = np.zeros(len(length), np.int64)
        again[1:] = self.words[1:] == self.words[:-1]
        again[self.firsts[:-1][self.n_words > 0]] = 0
        shape = np.minimum(marks, 3) + 4 * np.minimum(capitals, 2) + 12 * (marks == length) + 24 * again
        parts.append(mix(shape.astype(np.uint64) + np.uint64(1 << 40)))
        return (np.stack(parts, axis=1) & np.uint64(BUCKETS - 1)).astype(np.int32)


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of -1, 0, 1) that ``counts`` documents show.

    Each labeller has one accuracy: the share of its votes that agree with the
    truth, whichever way it votes.  An abstention says nothing.  Returns the
    probability of the fault for every pattern, and the accuracies.
    """
    yes, no = (patterns == 1).astype(float), (patterns == 0).astype(float)
    p = (yes.sum(1) + 0.1) / (yes.sum(1) + no.sum(1) + 0.2)
    for _ in range(rounds):
        right = (counts * p) @ yes + (counts * (1 - p)) @ no
        accuracy = (right + 8) / (counts @ (yes + no) + 10)
        weight = np.log(accuracy / (1 - accuracy))
        p = 1 / (1 + np.exp(-np.clip((yes - no) @ weight, -500, 500)))
    return p, accuracy


def score_texts(features: np.ndarray, firsts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of the fault for each text of a batch."""
    total = _per_text(weights[features] @ SCALE, firsts) / np.sqrt(np.maximum(np.diff(firsts), 1))
    return 1 / (1 + np.exp(-np.clip(total + weights[-1], -30, 30)))


def feature_values(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of one text, by kind, and their values."""
    found, value = [], []
    for kind, scale in enumerate(SCALE):
        key, count = np.unique(features[:, kind], return_counts=True)
        found.append(key)
        value.append(scale * count / np.sqrt(max(1, len(features))))
    return np.concatenate(found).astype(np.int32), np.concatenate(value).astype(np.float32)


def fit_scorer(texts: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, rounds: int = 80) -> np.ndarray:
    """Weights of a logistic scorer on texts' ``feature_values``, the bias last; ``target`` holds probabilities."""
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(found) for found, _ in texts])
    columns, value = (np.concatenate(x) for x in zip(*texts))
    common = (np.bincount(columns, minlength=BUCKETS) >= MIN_TEXTS)[columns]
    rows, columns, value = rows[common], columns[common], value[common]
    w, b, move, move_b = np.zeros(BUCKETS), -1.0, np.zeros(BUCKETS), 0.0
    weight = np.where(target > 0.5, 0.5 / max(1, (target > 0.5).sum()), 0.5 / max(1, (target <= 0.5).sum()))
    for _ in range(rounds):
        score = np.bincount(rows, value * w[columns], len(texts)) + b
        gap = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) * weight
        move = MOMENTUM * move - RATE * (np.bincount(columns, value * gap[rows], BUCKETS) + PENALTY * w)
        move_b = MOMENTUM * move_b - RATE * gap.sum()
        w, b = w + move, b + move_b
    return np.append(w, b)


def _vote_batches(batches):
    """Rows (doc_id, votes): the votes of all labellers but people, in the order of ``HEURISTICS``."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            votes = Batch(part.column("text")).votes()
            rows = np.stack([votes[name] for name in HEURISTICS], axis=1).astype(np.int8)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(rows), pa.list_(pa.int8()))], ["doc_id", "votes"])


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> dict:
    """Fit the vote model over all documents and the scorers on a bounded sample of the labelled ones.

    Returns, per fault, the accuracies of its labellers and the scorer's weights.
    Without any labelled row the sample is drawn from all documents.
    """
    people = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(1 - F.col("quality")).cast("int").alias("junk"), F.max("toxic").cast("int").alias("abuse")
    )
    voted = docs.select("doc_id", "text").mapInArrow(_vote_batches, "doc_id long, votes array<tinyint>")
    patterns = (
        voted.join(people, "doc_id", "left")
        .groupBy("votes", F.coalesce("junk", F.lit(-1)).alias("junk"), F.coalesce("abuse", F.lit(-1)).alias("abuse"))
        .count().toPandas()
    )
    model = {"accuracy": {}, "weights": {}}
    for fault in FAULTS:
        votes = np.array([_votes_for(fault, v, p) for v, p in zip(patterns["votes"], patterns[fault])], dtype=np.int8)
        votes = votes.reshape(len(patterns), len(LABELLERS[fault]))
        _, accuracy = fit_votes(votes, patterns["count"].to_numpy(dtype=float))
        model["accuracy"][fault] = accuracy

    chosen = people.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    if not chosen.take(1):
        sample = docs.select("doc_id", "text", F.lit(-1).alias("junk"), F.lit(-1).alias("abuse"))
        sample = sample.orderBy(F.xxhash64("doc_id", "text"), "doc_id").limit(train_rows)
    rows = sample.mapInArrow(_sample_batches, "doc_id long, junk int, abuse int, votes array<tinyint>, found binary, value binary").toPandas()
    rows = rows.sort_values(["doc_id", "found", "value"], kind="stable")
    texts = [(np.frombuffer(f, np.int32), np.frombuffer(v, np.float32)) for f, v in zip(rows["found"], rows["value"])]
    for fault in FAULTS:
        votes = [_votes_for(fault, v, -1 if p is None or p != p else int(p)) for v, p in zip(rows["votes"], rows[fault])]
        votes = np.array(votes, dtype=np.int8).reshape(len(rows), len(LABELLERS[fault]))
        voted_on = np.flatnonzero((votes >= 0).any(1))
        target = posterior(votes[voted_on], model["accuracy"][fault])
        if len(voted_on) and 0 < (target > 0.5).sum() < len(target):
            model["weights"][fault] = fit_scorer([texts[i] for i in voted_on], target)
        else:
            model["weights"][fault] = np.append(np.zeros(BUCKETS), -30.0)
    return model


HEURISTICS = tuple(name for fault in FAULTS for name in LABELLERS[fault] if name != "people")


def _votes_for(fault: str, votes, people: int) -> list[int]:
    named = dict(zip(HEURISTICS, votes))
    return [people if name == "people" else named[name] for name in LABELLERS[fault]]


def posterior(votes: np.ndarray, accuracy: np.ndarray) -> np.ndarray:
    """Probability of the fault given votes and accuracies; one half where all abstain."""
    logs = ((votes == 1).astype(float) - (votes == 0)) @ np.log(accuracy / (1 - accuracy))
    return 1 / (1 + np.exp(-np.clip(logs, -500, 500)))


def _sample_batches(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            words = Batch(part.column("text"))
            votes, features = words.votes(), words.features()
            values = [feature_values(features[a:b]) for a, b in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), part.column("junk"), part.column("abuse"),
                    pa.array(list(np.stack([votes[n] for n in HEURISTICS], axis=1).astype(np.int8)), pa.list_(pa.int8())),
                    *[pa.array([v[k].tobytes() for v in values], pa.binary()) for k in (0, 1)],
                ],
                ["doc_id", "junk", "abuse", "votes", "found", "value"],
            )


def _scores(texts: pa.Array, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Per text the scorers' probabilities of both faults."""
    words = Batch(texts)
    features = words.features()
    junk, abuse = (
        np.where(words.n_words == 0, 0.0, score_texts(features, words.firsts, model["weights"][fault])) for fault in FAULTS
    )
    return junk, abuse


def score(docs: DataFrame, model: dict) -> DataFrame:
    """One row per document: ``doc_id``, ``junk`` and ``abuse`` (probabilities) and ``keep`` (both below ``CUT``).

    A null or blank text has no word to object to: both are 0 and it is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                junk, abuse = _scores(part.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(junk), pa.array(abuse), pa.array((junk < CUT) & (abuse < CUT))],
                    ["doc_id", "junk", "abuse", "keep"],
                )

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, junk double, abuse double, keep boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`score` keeps."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def select(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                junk, abuse = _scores(part.column("text"), shared.value)
                yield part.filter(pa.array((junk < CUT) & (abuse < CUT)))

    return docs.mapInArrow(select, docs.schema)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality verdict on every document, from weak labels and a hashed linear scorer."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, train(docs, read_table(spark, data_dir, "labels")))
