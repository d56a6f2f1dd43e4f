"""Near-duplicate vectors by spherical-cap filters.

A filter is a random direction that holds the vectors pointing most nearly its way. Two vectors at a small
angle share a filter almost surely, two unrelated ones hardly ever. The directions form a product code: a
vector is cut into two pieces, each piece has its own list of random directions, and every combination of
one direction per piece is a filter. A vector's best filters are then found by combining the best
directions of its pieces, without visiting the others (list decoding): the cap around a vector is as wide
as it takes to exceed the threshold in a given number of directions, which grows with the table.

Vectors are joined on their filters, verified by their cosine in double precision, and joined into groups.
Links are counted afterwards inside each group, where all of them lie. Rows that share a filter or a group
are compared tile by tile, so no task holds more than two tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow import each_group, matrix, whole_groups
from shelfwise.llm.components import connected_components
from shelfwise.llm.vectors import usable_vectors
from shelfwise.session import ensure_checkpoint_dir

# Filters that hold a vector in a table of up to ``FEW_ROWS``. Vectors of 64 components with a cosine of 0.9 then
# share about 20 of them, and about one such pair in a thousand shares none.
FILTERS = 96
FEW_ROWS = 100_000
# Caps get narrower as filters get more, so a pair shares a smaller part of its filters. This power of the row
# count makes up for it: pairs as above still share 20 filters or more on average at 100 million rows.
GROWTH = 0.14
# Unrelated vectors that a vector meets in one filter, on average; the number of filters follows from it.
STRANGERS = 0.2
TILE_ROWS = 2048
# Vectors whose inner products with the directions are held in memory together.
BLOCK_ROWS = 128


def filters_per_vector(rows: int) -> int:
    """Number of filters that hold a vector, so that similar vectors share as many in large tables as in small ones."""
    return math.ceil(FILTERS * max(1.0, rows / FEW_ROWS) ** GROWTH)


def directions_per_piece(rows: int) -> int:
    """Length of each piece's direction list, so that filters stay sparse however many rows there are."""
    filters = filters_per_vector(rows)
    return max(filters, math.ceil(math.sqrt(rows * filters / STRANGERS)))


class ProductCode:
    """The filters for vectors of one length in a table of ``rows``, the same in every task."""

    def __init__(self, length: int, rows: int):
        self.filters, per_piece = filters_per_vector(rows), directions_per_piece(rows)
        random = np.random.Generator(np.random.PCG64([length, per_piece]))
        # A random rotation spreads structured vectors evenly over the pieces.
        self.turn = np.linalg.qr(random.standard_normal((length, length)))[0]
        self.cut = length // 2
        self.codes = []
        for size in (self.cut, length - self.cut):
            code = random.standard_normal((per_piece, size))
            self.codes.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-300))

    def decode(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector the numbers of its best filters."""
        n = self.filters
        turned = vectors @ self.turn
        best, scores = [], []
        for piece, code in zip((turned[:, : self.cut], turned[:, self.cut :]), self.codes):
            s = piece @ code.T
            top = np.argpartition(-s, n - 1, axis=1)[:, :n]
            best.append(top)
            scores.append(np.take_along_axis(s, top, axis=1))
        sums = (scores[0][:, :, None] + scores[1][:, None, :]).reshape(len(vectors), -1)
        top = np.argpartition(-sums, n - 1, axis=1)[:, :n]
        left, right = (np.take_along_axis(b, t, axis=1) for b, t in zip(best, (top // n, top % n)))
        return left * len(self.codes[1]) + right


def _assign(rows_in_table: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(1)], dtype=np.int64)
            for length in np.unique(lengths).tolist():
                code = codes.setdefault(length, None) or ProductCode(length, rows_in_table)
                codes[length] = code
                rows = np.flatnonzero(lengths == length)
                for part in np.array_split(rows, math.ceil(len(rows) / BLOCK_ROWS)):
                    own = batch.take(pa.array(part))
                    filters = code.decode(matrix(own.column(1)))
                    ids = np.repeat(own.column(0).to_numpy(), code.filters)
                    keys = (filters.ravel() * 1_000_003 + length).astype(np.int64)
                    yield pa.record_batch([pa.array(ids), pa.array(keys)], names=["id", "key"])
    return run


def _in_tiles(members: DataFrame, key: str) -> DataFrame:
    """Rows of every key with at least two rows, dealt into pairs of tiles of about ``TILE_ROWS``."""
    sizes = (members.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
                    .select(key, F.ceil(F.col("members") / TILE_ROWS).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (members.join(sizes, key).withColumn("tile", tile).withColumn("other", other)
                   .withColumn("pair", F.xxhash64(key, F.least("tile", "other"), F.greatest("tile", "other")))
                   .withColumn("second", F.col("tile") > F.col("other")))


def _similar(group: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of the similar rows of one key."""
    x = matrix(group.column("unit"))
    return np.nonzero(np.triu(x @ x.T >= cosine, 1))


def _link(cosine: float):
    """For each filter a star around the first row of every set of linked rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            found = [np.empty((0, 2), dtype=np.int64)]
            for group in each_group(table, "pair"):
                i, j = _similar(group, cosine)
                if len(i):
                    ids, lead = group.column("id").to_numpy(), np.arange(group.num_rows)
                    while (lead[i] != lead[j]).any():
                        low = np.minimum(lead[i], lead[j])
                        np.minimum.at(lead, i, low)
                        np.minimum.at(lead, j, low)
                        lead = lead[lead]
                    moved = np.flatnonzero(lead != np.arange(len(lead)))
                    found.append(np.stack([ids[lead[moved]], ids[moved]], axis=1))
            pairs = np.concatenate(found)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return run


def _count(cosine: float):
    """How many vectors of the other tile (or of its own) each row is linked with, copies included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            for group in each_group(table, "pair"):
                x, second = matrix(group.column("unit")), group.column("second").to_numpy()
                near, copies = x @ x.T >= cosine, group.column("copies").to_numpy()
                if second.any():
                    near &= second[:, None] != second[None, :]
                np.fill_diagonal(near, False)
                yield pa.record_batch([group.column("id").combine_chunks(), pa.array((near @ copies).astype(np.int64))], names=["id", "n"])
    return run


def near_duplicate_vectors(table: DataFrame, id_col: str, vector_col: str, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group linked vectors.

    Returns ``(id, n_links, component_id)``, one row per input row: how many other ids it is linked with
    and the smallest id that can be reached over links, its own included. Vectors that are null, empty,
    zero or hold null, NaN or infinite components link with nothing, nor do vectors of different length.
    Rows that repeat an id count once, with the smallest of their vectors; a null id keeps a null group.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(table.sparkSession)
    vectors = usable_vectors(table, id_col, vector_col)
    largest = F.aggregate("vector", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x)))
    scaled = vectors.withColumn("largest", largest).where("largest > 0").withColumn(
        "scaled", F.transform("vector", lambda x: x / F.col("largest")))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x))
    units = (scaled.withColumn("length", length)
                   .select("id", F.transform("scaled", lambda x: x / F.col("length")).alias("unit")).checkpoint())
    distinct = units.groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    copies = (units.join(distinct.where("copies > 1").withColumnRenamed("id", "first_id"), "unit")
                   .where(F.col("id") != F.col("first_id")).select("id", "first_id"))

    held = (distinct.select("id", "unit")
                    .mapInArrow(_assign(distinct.count()), "id long, key long").checkpoint())
    tiles = _in_tiles(held, "key").select("id", "pair").join(distinct, "id").select("pair", "id", "unit")
    links = (tiles.repartition("pair").sortWithinPartitions("pair", "id")
                  .mapInArrow(_link(cosine), "a long, b long"))
    roots = connected_components(links, "a", "b")

    grouped = roots.select(F.col("node").alias("id"), "root").unionByName(roots.select(F.col("root").alias("id"), "root").distinct())
    counts = (_in_tiles(grouped, "root").select("id", "pair", "second").join(distinct, "id")
                  .select("pair", "id", "second", "copies", "unit").repartition("pair").sortWithinPartitions("pair", "id")
                  .mapInArrow(_count(cosine), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))
    firsts = (distinct.select("id", "copies").join(counts, "id", "left").join(grouped, "id", "left")
                      .select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "id").alias("root"))
                      .where("n > 0"))
    answers = firsts.unionByName(copies.join(firsts.withColumnRenamed("id", "first_id"), "first_id").select("id", "n", "root"))
    return (table.select(F.col(id_col).cast("long").alias("id")).join(answers, "id", "left")
                 .select("id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "id").alias("component_id")))
