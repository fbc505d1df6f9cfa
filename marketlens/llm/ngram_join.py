"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

Texts are points of a metric space: the distance of two shingle sets is the
number of shingles only one of them has, and sets of sizes n and m are similar
enough only within distance ``(1 - s) / (1 + s) * (n + m)`` of each other.

1. Pivots and regions. Every shingle is the pivot of a region. A text's home
   is its rarest shingle; it is also copied to the regions of its next rarest
   ones for as long as the shingles passed over leave room for a partner there
   (the triangle inequality's window). Two similar texts meet in a region.
2. Within a region the text nearest to the pivot becomes the next pivot. The
   others are compared with it alone, first by small projections; those that
   link are one component and need no comparison with each other, however many
   near copies there are.
3. Regions that still hold several components are joined again, between
   components only, inside the windows of both their region distances and
   their distances in a small projection, which never exceed the true ones.

Nothing is approximate but for 64-bit hashes standing for shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.text import U64, shingle_sets
from marketlens.session import cut_lineage, new_work_dir

#: Counters that order shingles by rarity; a fixed table, so its size doesn't follow the corpus.
COUNTERS, COUNTER_BLOCK = 1 << 22, 1 << 16
#: Bits of the filter that picks texts to compare out of the corpus, also fixed.
FILTER_BITS = 1 << 23
#: Bits of a text's projection.
PARITY_BITS = 512


def _rarity(texts: DataFrame, words: int) -> np.ndarray:
    """For each hash slot, a coarse logarithm of the number of texts with a shingle there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                counts[(shingles & U64(COUNTERS - 1)).astype(np.int64)] += 1
        for block in range(0, COUNTERS, COUNTER_BLOCK):
            part = counts[block : block + COUNTER_BLOCK]
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": pa.array([part.astype("<i4").tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, "<i4").astype(np.int64)
        for block, counts in sums.items():
            level = np.round(8 * np.log2(counts + 1)).clip(0, 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": pa.array([level.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    levels = np.zeros(COUNTERS, np.uint8)
    for row in texts.select("text").mapInArrow(count, schema).repartition(16, "block").mapInArrow(add, schema).collect():
        levels[row.block : row.block + COUNTER_BLOCK] = np.frombuffer(row.counts, np.uint8)
    return levels


def _signatures(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: size, content key, rarest shingles (its regions, in order) and projection."""
    rarity = texts.sparkSession.sparkContext.broadcast(_rarity(texts, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = rarity.value
        for batch in batches:
            sizes, keys, regions, lengths, parities = [], [], [], [0], []
            for shingles in shingle_sets(batch.column(1), words):
                n = len(shingles)
                order = np.argsort(levels[(shingles & U64(COUNTERS - 1)).astype(np.int64)], kind="stable")
                prefix = shingles[order[: n - -(-percent * n // 100) + 1]] if n else shingles
                classes = np.bincount(((shingles >> U64(40)) % U64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
                sizes.append(n)
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                regions.append(prefix.view(np.int64))
                lengths.append(lengths[-1] + len(prefix))
                parities.append(np.packbits(classes.astype(np.uint8) & 1).view(np.int64))
            flat = np.concatenate(regions) if regions else np.empty(0, np.int64)
            bits = np.concatenate(parities) if parities else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(bits) + 1, PARITY_BITS // 64), pa.int32()), pa.array(bits)),
            ], ["doc_id", "n", "key", "regions", "parity"])

    return texts.select("doc_id", "text").mapInArrow(sign, "doc_id long, n long, key binary, regions array<long>, parity array<long>")


def _near(percent: int, a: str, b: str) -> Column:
    """Sizes and region distances that leave two texts room to be similar."""
    n, m, at, to = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.at"), F.col(f"{b}.at")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((at + to) * (100 + percent) <= (100 - percent) * (n + m))


def _apart(percent: int, x: Column, y: Column) -> Column:
    """Projections that leave two points room to be similar: they are never further apart than the points."""
    apart = sum((F.bit_count(x["parity"][k].bitwiseXOR(y["parity"][k])) for k in range(PARITY_BITS // 64)), F.lit(0))
    return apart * (100 + percent) <= (100 - percent) * (x["n"] + y["n"])


def _linked(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough.

    Only texts named in a pair are shingled again; a fixed-size bit filter
    finds them while the texts are read, so that no text is shuffled.
    """
    spark = texts.sparkSession
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    # Spark's bitmaps hold 32,768 bits each and count their positions from 1.
    maps = ids.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in maps.collect():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    wanted = spark.sparkContext.broadcast(bits.reshape(-1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            kept = batch.filter(pa.array((wanted.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))
            sets = [s.view(np.int64) for s in shingle_sets(kept.column(1), words)]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays([kept.column(0), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate(sets) if sets else np.empty(0, np.int64)))], ["doc_id", "shingles"])

    sets = texts.select("doc_id", "text", slot.alias("slot")).mapInArrow(read, "doc_id long, shingles array<long>")
    sets = cut_lineage(sets.join(ids, "doc_id"), new_work_dir(spark, "shingles"))
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over similar texts.

    Texts link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` percent. Words are parted by ASCII white
    space, with A-Z lower-cased. Texts with fewer words have their whole
    sequence as one shingle. Null and wordless texts have size 0 and are alone
    in their component. Ids may repeat: each row is returned, under the
    component of its own text. A row with a null id keeps a null component
    unless its text equals or resembles one that has an id.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "ngram-join")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = cut_lineage(_signatures(texts, words, percent), f"{work}/signatures")
    members = cut_lineage(signed.select("doc_id", "n", "key"), f"{work}/members")
    # Equal sets are one point, named by its smallest id.
    points = cut_lineage(signed.where("n > 0 and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("regions").alias("regions"),
        F.first("parity").alias("parity")), f"{work}/points")
    # This call wrote the signatures, and nothing reads them any more.
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/signatures")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    placed = points.select("node", "n", F.posexplode("regions").alias("at", "region"))
    shared = placed.groupBy("region").agg(F.count("*").alias("texts"), F.min(F.struct("at", "node", "n")).alias("pivot")).where("texts > 1")
    regions = cut_lineage(placed.join(shared.select("region", "pivot"), "region"), f"{work}/regions")

    first = regions.select(F.struct("node", "n", "at").alias("x"), F.struct("pivot.*").alias("y"))
    pairs = first.where((F.col("x.node") != F.col("y.node")) & _near(percent, "x", "y")).select(
        F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()
    # Most texts that share a rare shingle share little else; their small projections tell before whole sets are read.
    for name in ("a", "b"):
        pairs = pairs.join(points.select(F.col("node").alias(name), F.struct("n", "parity").alias(f"point_{name}")), name)
    pairs = pairs.where(_apart(percent, F.col("point_a"), F.col("point_b"))).select("a", "b")
    links = cut_lineage(_linked(texts, cut_lineage(pairs, f"{work}/pivot-pairs"), words, percent), f"{work}/pivot-links")
    found = connected_components(links)

    labelled = regions.join(found, "node", "left").select(
        "region", "node", "n", "at", F.coalesce("component_id", "node").alias("component"))
    mixed = labelled.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("region")
    open_rows = cut_lineage(labelled.join(mixed, "region").join(points.select("node", "parity"), "node"), f"{work}/open")
    x, y = (F.struct(f"{side}.n", f"{side}.parity") for side in "xy")
    pairs = open_rows.alias("x").join(open_rows.alias("y"), (
        (F.col("x.region") == F.col("y.region")) & (F.col("x.node") > F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
        & _near(percent, "x", "y") & _apart(percent, x, y)
    )).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    more = _linked(texts, cut_lineage(pairs, f"{work}/window-pairs"), words, percent)
    found = connected_components(links.unionAll(more))

    names = members.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("node")).join(found, "node", "left").select(
        "key", F.coalesce("component_id", "node").alias("component_id"))
    return members.join(names, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
