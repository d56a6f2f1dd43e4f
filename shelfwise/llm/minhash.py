"""Near-duplicate documents by one-permutation MinHash, banded buckets and exact confirmation.

1. Every text becomes its set of word shingles. Texts with equal sets are gathered first, by a digest of
   the set, so thousands of copies cost one row from here on.
2. A set's signature comes from one hash per shingle: the hash range is cut into bins and each bin keeps
   its smallest hash. Empty bins borrow from a full one in an order fixed for that bin (optimal
   densification), so short texts get full signatures too.
3. Bands of the signature are bucket keys. In a bucket, members are first compared with one centre only, so
   candidate links form stars and grow with the bucket, not with its square. Buckets prefer the same centres,
   so texts that meet in many buckets are compared once.
4. Candidates are confirmed on the full shingle sets, and confirmed links are joined into groups.
5. Buckets whose members are still in different groups are searched in full: small ones pair by pair, large
   ones tile by tile, where only confirmed links between groups leave a task.

Two similar texts that share a bucket therefore end in one group, however large the bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow import each_group, small_slices, whole_groups
from shelfwise.llm.components import connected_components
from shelfwise.llm.shingles import mix, shingle_sets
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import require_columns

BINS = 256
BAND_BINS = 7
BANDS = BINS // BAND_BINS
# Up to this many members a bucket is searched pair by pair, and tile by tile above.
SMALL_BUCKET = 32
# Shingles in one tile of a large bucket, about.
TILE_SHINGLES = 1 << 20
# Shingle sets sent back to Spark together, at most.
SET_BYTES = 16 << 20

# For every bin the order in which it looks for a full bin to borrow from.
_BORROW = np.argsort(np.random.Generator(np.random.PCG64(7)).random((BINS, BINS)), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a non-empty, sorted set of hashes."""
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, full = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    values[bins[first]], full[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    for width in (8, BINS):
        if len(empty):
            tries = _BORROW[empty, :width]
            hit = full[tries]
            found = hit.any(axis=1)
            values[empty[found]] = values[tries[found, hit[found].argmax(axis=1)]]
            empty = empty[~found]
    return values


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature one bucket key per band."""
    banded = signatures[:, : BANDS * BAND_BINS].reshape(-1, BANDS, BAND_BINS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), banded.shape[:2])
    for j in range(BAND_BINS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, j])
    return keys.view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    """Sixteen bytes that only equal sets share."""
    return int(shingles.sum()).to_bytes(8, "little") + int(mix(shingles).sum()).to_bytes(8, "little")


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 1):
            with np.errstate(over="ignore"):
                counts, digests, signatures = [], [], []
                for shingles in shingle_sets(batch.column(1), size):
                    counts.append(len(shingles))
                    digests.append(set_digest(shingles) if len(shingles) else None)
                    if len(shingles):
                        signatures.append(signature(shingles))
                keys = band_keys(np.array(signatures, dtype=np.uint64).reshape(-1, BINS))
            ends = np.cumsum([0, *(BANDS * (n > 0) for n in counts)], dtype=np.int32)
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                names=["id", "n", "digest", "bands"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 1):
            rows, held = [], 0
            for row, shingles in enumerate(shingle_sets(batch.column(1), size)):
                with np.errstate(over="ignore"):
                    rows.append((batch.column(0)[row].as_py(), set_digest(shingles), shingles.tobytes()))
                held += shingles.nbytes
                if held > SET_BYTES or row == batch.num_rows - 1:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                          names=["id", "digest", "shingles"])
                    rows, held = [], 0
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                a, b = (np.frombuffer(batch.column(c)[i].as_buffer(), dtype=np.uint64) for c in (2, 3))
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    both = np.sort(np.concatenate([a, b]), kind="stable")
                    both = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep[i] = 100 * both >= percent * (len(a) + len(b) - both)
            pairs = pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"])
            yield pairs.filter(pa.array(keep))
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    of = lambda end: sets.select(F.col("id").alias(end), F.col("shingles").alias(f"of_{end}"))
    return (pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "of_a", "of_b")
                 .mapInArrow(_confirm(percent), "a long, b long"))


def _stars(buckets: DataFrame) -> DataFrame:
    """Distinct pairs of a bucket's members and its centre."""
    centres = buckets.groupBy("key").agg(F.min(F.struct(F.xxhash64("id"), F.col("id"))).alias("centre"))
    return (buckets.join(centres, "key").where(F.col("id") != F.col("centre.id"))
                   .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct())


def _across(buckets: DataFrame) -> DataFrame:
    """Distinct pairs of a small bucket's members that are not in one group yet."""
    small = buckets.where(F.col("members") <= SMALL_BUCKET)
    other = small.select("key", F.col("id").alias("b"), F.col("root").alias("other"))
    return small.join(other, "key").where("id < b AND root != other").select(F.col("id").alias("a"), "b").distinct()


def _tiles(buckets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members of large buckets with several groups, dealt so that members of different groups meet.

    Members outside the bucket's largest group are ``asking``: each tile of them meets every tile of the
    bucket, so members of the largest group are not compared with each other.
    """
    large = buckets.where(F.col("members") > SMALL_BUCKET)
    main = (large.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
                 .agg(F.max(F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    members = (large.join(main.select("key", "main.root").withColumnRenamed("root", "main"), "key").join(sizes, "id")
                    .select("key", "id", "root", "n", (F.col("root") != F.col("main")).alias("asks")).checkpoint())
    tiles = lambda n: F.ceil(F.sum(n) / TILE_SHINGLES).cast("int")
    counts = members.groupBy("key").agg(tiles(F.when(F.col("asks"), F.col("n"))).alias("asking_tiles"), tiles(F.col("n")).alias("tiles"))
    dealt = members.join(counts, "key")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    asking = dealt.where("asks").withColumn("row", own("asking_tiles")).withColumn("column", every("tiles"))
    asked = dealt.withColumn("row", every("asking_tiles")).withColumn("column", own("tiles"))
    return asking.withColumn("asking", F.lit(True)).unionByName(asked.withColumn("asking", F.lit(False))).select(
        F.xxhash64("key", "row", "column").alias("pair"), "id", "root", "asking")


def _between_groups(percent: int):
    """Links that join different groups within each pair of tiles; groups joined on the way count as one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            found = []
            for tiles in each_group(table, "pair"):
                ids, asking = tiles.column("id").to_numpy(), tiles.column("asking").to_numpy()
                group = tiles.column("root").to_numpy().copy()
                sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in tiles.column("shingles")]
                sizes = np.array([len(s) for s in sets])
                known, codes = np.unique(np.concatenate(sets), return_inverse=True)
                codes, own = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(known), dtype=bool)
                for i in np.flatnonzero(asking):
                    fits = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
                    others = np.flatnonzero(~asking & (group != group[i]) & fits)
                    if not len(others):
                        continue
                    own[codes[i]] = True
                    starts = np.cumsum(sizes[others]) - sizes[others]
                    both = np.add.reduceat(own[np.concatenate([codes[j] for j in others])], starts, dtype=np.int64)
                    own[codes[i]] = False
                    near = others[100 * both >= percent * (sizes[i] + sizes[others] - both)]
                    joined, first = np.unique(group[near], return_index=True)
                    found += [(ids[i], ids[j]) for j in near[first]]
                    group[np.isin(group, joined)] = group[i]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``(id, n_shingles, component_id)``, one row per input row: the size of the text's set of
    ``size``-word shingles and the smallest id that can be reached over links, the row's own included.
    A null or empty text has an empty set and no links; a text with fewer than ``size`` words has its
    whole word sequence as its one shingle. Rows that repeat an id count as one document with several
    texts. A row whose id is null keeps a null group and links with nothing. Other columns are ignored.
    """
    require_columns(docs, [id_col, text_col], "documents")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(_sketches(size), "id long, n long, digest binary, bands array<long>").checkpoint()
    distinct = (sketches.where("n > 0 AND id IS NOT NULL").groupBy("digest")
                        .agg(F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("copies")))
    keys = distinct.select(F.col("first_id").alias("id"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = keys.join(shared, "key").select("key", "id", "members").checkpoint()

    candidates = (distinct.select(F.col("first_id").alias("id"), "digest", "n")
                          .join(buckets.select("id").distinct(), "id", "left_semi").checkpoint())
    sets = (texts.join(candidates.select("id"), "id", "left_semi")
                 .mapInArrow(_full_sets(size), "id long, digest binary, shingles binary")
                 .join(candidates, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"])
                 .select("id", "shingles").checkpoint())
    copies = (sketches.join(distinct.where("copies > 1").select("digest", "first_id"), "digest")
                      .where(F.col("id") != F.col("first_id")).select(F.col("first_id").alias("a"), F.col("id").alias("b")))

    links = _confirmed(_stars(buckets), sets, percent).checkpoint()
    roots = connected_components(links, "a", "b")
    grouped = (buckets.join(roots, buckets["id"] == roots["node"], "left")
                      .select("key", "id", "members", F.coalesce("root", "id").alias("root")))
    tiles = (_tiles(grouped, candidates.select("id", "n")).join(sets, "id")
                .repartition("pair").sortWithinPartitions("pair", "id"))
    links = (links.unionByName(_confirmed(_across(grouped), sets, percent))
                  .unionByName(tiles.mapInArrow(_between_groups(percent), "a long, b long")))
    roots = connected_components(links.unionByName(copies), "a", "b")
    return (sketches.join(roots, sketches["id"] == roots["node"], "left")
                    .select("id", F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")))
