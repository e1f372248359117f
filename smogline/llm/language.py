"""Language identification by rank-order profiles.

A profile is the list of a language's most frequent letter trigrams, most
frequent first; spaces and marks around words count as one blank.  A document
gets the language whose profile is the least out of place: the sum, over the
document's own most frequent trigrams, of the distance between both ranks.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.sources.tables import read_table

PROFILE = 400
_FLUSH = 2_000_000


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _trigrams(texts: pa.Array) -> list[np.ndarray]:
    """For each text the codes of its letter trigrams, in text order."""
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer((" " + "  ".join(lowered) + " ").encode("utf-32-le"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    inner = codes[1:-1] != 0
    out, at = [], 0
    for n in map(len, lowered):
        out.append(grams[at : at + n][inner[at : at + n]])
        at += n + 2
    return out


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    at = np.flatnonzero(np.concatenate((np.ones(min(1, len(grams)), bool), grams[1:] != grams[:-1])))
    return grams[at], np.diff(np.append(at, len(grams)))


def _count_by_language(batches):
    kept: dict[str, list] = {}

    def merged(parts):
        codes, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return codes, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            grams, langs = _trigrams(part.column("text")), part.column("lang").to_pylist()
            for lang in set(langs):
                kept.setdefault(lang, []).append(_counted(np.concatenate([g for g, x in zip(grams, langs) if x == lang])))
                if sum(len(c) for c, _ in kept[lang]) > _FLUSH:
                    kept[lang] = [merged(kept[lang])]
    for lang, parts in kept.items():
        codes, counts = merged(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
        )


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Trigram codes of each ``lang``, most frequent first, from all rows with a language and a text."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = rows.mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PROFILE).collect()
    profiles: dict[str, np.ndarray] = {}
    for lang in sorted({r.lang for r in top}):
        mine = sorted((r.place, r.gram) for r in top if r.lang == lang)
        profiles[lang] = np.array([g for _, g in mine], dtype=np.int64).astype(np.uint64)
    return profiles


def predict(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, from the whole text only.

    ``score`` is 1 for a text in exactly the profile's order and 0 for one that
    shares no trigram with it.  Ties go to the first language by name.  Null
    texts and texts without a letter are ``und``, with score 0.
    """
    names = list(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.uint64)]))
    place = np.full((len(names), len(known)), -1)
    for i, grams in enumerate(profiles.values()):
        place[i, np.searchsorted(known, grams)] = np.arange(len(grams))

    def judge(grams: np.ndarray) -> tuple[str, float]:
        if not len(grams) or not names:
            return "und", 0.0
        codes, counts = _counted(grams)
        codes = codes[np.lexsort((codes, -counts))[:PROFILE]]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        theirs = np.where(known[at] == codes, place[:, at], -1)
        out = np.where(theirs >= 0, np.abs(theirs - np.arange(len(codes))), PROFILE).sum(1)
        best = int(out.argmin())
        return names[best], 1 - float(out[best]) / (PROFILE * len(codes))

    def label(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [judge(g) for g in _trigrams(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(label, "doc_id long, lang_pred string, score double")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = predict(docs, learn_profiles(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
