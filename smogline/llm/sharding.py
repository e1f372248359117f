"""K-d tree sharding: equal bytes per shard, similar documents together.

The tree splits each node along the metadata dimension in which its documents
spread most, at the weighted median (or the weighted quantile that fits an odd
number of shards), until every leaf is one shard.  The weights come from one
distributed histogram over cells of the dimensions and the text's checksum;
cells too heavy for an even split are counted again with finer steps.  The
driver sees sums of cells only, and their number does not grow with the data.

Equal texts have equal dimensions and checksums, so they share a shard.  Large
groups of them are dealt to shards first, each to the one with most room, and
the tree then cuts the rest to fit the room that is left.  Only a group that
is larger than a shard is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.tables import running_sum, written
from smogline.sources.tables import read_table

SHARDS = 24
# Steps of a row's place: two dimensions, two parts of the text's checksum, and the row within equal texts.
STEPS = {"length": 64, "script": 16, "check_high": 256, "check_low": 256, "row": 1024}
DIMENSIONS = ("length", "script")
# A cell is counted in finer steps if it weighs more than this part of a shard; equal texts that weigh more than the
# second part are dealt before the tree is cut.
FINE_CELL, LARGE_GROUP = 0.01, 0.01


def _key(place: dict, first: str):
    """One number that sorts places by dimension ``first``, then by the others."""
    key = place[first]
    for name in [n for n in STEPS if n != first]:
        key = key * STEPS[name] + place[name]
    return key


def _histogram(rows: DataFrame, shards: int) -> tuple[list[tuple[dict, int]], list[tuple[tuple, int]]]:
    """Weights of places, as fine as an even split needs, and large groups of equal texts, heaviest first."""
    names = list(STEPS)
    cells = {tuple(r)[:-1]: r["w"] for r in rows.groupBy(*names[:3]).agg(F.sum("size").alias("w")).collect()}
    shard = sum(cells.values()) / shards
    for depth, limit in ((3, FINE_CELL), (4, 1)):
        heavy = [c for c, w in cells.items() if len(c) == depth and w > limit * shard]
        if heavy:
            table = rows.sparkSession.createDataFrame(heavy, ", ".join(f"{n} int" for n in names[:depth]))
            inside = rows.join(F.broadcast(table), names[:depth], "left_semi")
            for c in heavy:
                del cells[c]
            found = inside.groupBy(*names[: depth + 1]).agg(F.sum("size").alias("w")).collect()
            cells |= {tuple(r)[:-1]: r["w"] for r in found}
    groups = sorted((c for c, w in cells.items() if len(c) == 4 and w > LARGE_GROUP * shard), key=lambda c: (-cells[c], c))
    large = [(c, cells.pop(c)) for c in groups]
    return [({n: c[i] if i < len(c) else 0 for i, n in enumerate(names)}, w) for c, w in cells.items()], large


def _spread(cells: list[tuple[dict, int]], name: str) -> float:
    """Weighted standard deviation of a dimension, as a part of its range."""
    total = sum(w for _, w in cells)
    mean = sum(c[name] * w for c, w in cells) / total
    return (sum((c[name] - mean) ** 2 * w for c, w in cells) / total) ** 0.5 / STEPS[name]


def _tree(cells: list[tuple[dict, int]], room: list[float], first_shard: int = 0) -> Column:
    """The shard number as nested comparisons of a row's place with the cuts of the tree; ``room`` has one value per shard."""
    if len(room) == 1 or not cells:
        return F.lit(first_shard)
    left_shards = (len(room) + 1) // 2
    if len(cells) == 1:
        return F.lit(first_shard + max(range(len(room)), key=room.__getitem__))
    widest = max(DIMENSIONS, key=lambda d: _spread(cells, d))
    ordered = sorted((_key(c, widest), i) for i, (c, _) in enumerate(cells))
    want = sum(w for _, w in cells) * sum(room[:left_shards]) / (sum(room) or 1)
    upto, cut = 0, 0
    while cut < len(ordered) - 1 and (cut == 0 or upto + cells[ordered[cut][1]][1] / 2 < want):
        upto += cells[ordered[cut][1]][1]
        cut += 1
    left = [cells[i] for _, i in ordered[:cut]]
    right = [cells[i] for _, i in ordered[cut:]]
    place = _key({n: F.col(n).cast("long") for n in STEPS}, widest)
    return F.when(place < ordered[cut][0], _tree(left, room[:left_shards], first_shard)).otherwise(
        _tree(right, room[left_shards:], first_shard + left_shards)
    )


def shard_documents(docs: DataFrame, shards: int | None = SHARDS, target_bytes: int | None = None) -> DataFrame:
    """Assign every row of ``docs`` to a shard and to a slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, 0 for null, plus 8
    for the record's length), ``text_crc32`` (of the UTF-8 bytes; null text:
    that of no bytes), ``shard`` and ``slot`` (0, 1, 2 ... in each shard).
    Repeated rows are equal texts; an empty table gives no row.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.least(F.floor(2 * F.log2(F.octet_length(text) + 1.0)), F.lit(63)).cast("int").alias("length"),
            F.least(F.floor(50 * (F.octet_length(text) / F.greatest(F.length(text), F.lit(1)) - 1)), F.lit(15))
            .cast("int").alias("script"),
        )
        .withColumn("check_high", F.shiftright("text_crc32", 24).cast("int"))
        .withColumn("check_low", F.shiftright("text_crc32", 16).bitwiseAND(255).cast("int"))
        .withColumn("row", F.pmod(F.xxhash64("doc_id"), F.lit(STEPS["row"])).cast("int")),
        "shard-rows",
    )
    n_rows = rows.count()
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    cells, large = _histogram(rows, shards)
    room = [sum(w for _, w in [*cells, *large]) / shards] * shards
    dealt = []
    for group, weight in large:
        at = max(range(shards), key=room.__getitem__)
        room[at] = max(0, room[at] - weight)
        dealt.append((*group, at))
    names = list(STEPS)[:4]
    whole = rows.sparkSession.createDataFrame(dealt, ", ".join(f"{n} int" for n in [*names, "dealt"]))
    placed = rows.join(F.broadcast(whole), names, "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("dealt", _tree(cells, room)).alias("shard")
    )
    numbered = running_sum(placed, ["shard"], ["doc_id", "text_crc32"], F.lit(1), "slot", n_rows)
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
