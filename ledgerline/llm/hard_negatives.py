"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors hold whole numbers, so scores are exact. Anchors and candidates are dealt into blocks and
tiles, and each pair of them is one matrix product, computed by Strassen's recursion: seven
products of quarter matrices in place of eight. A first round keeps the best positives of each
anchor, a second one the best negatives in the window below each positive. What a tile finds is a
short list, and short lists merge by ranking, so no anchor's scores are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerline.llm.common import cut_lineage
from ledgerline.runtime import ship_package
from ledgerline.sources.tables import read_table

#: Anchors of a block and candidates of a tile, on average. Their scores take 32 MB.
ANCHORS, CANDIDATES = 512, 8_192

#: Matrices with a side up to this are multiplied directly.
LEAF = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices. Odd sides get a line of zeros before they are halved."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    out = np.zeros((2 * i, 2 * k), dtype=np.int64)
    top, bottom = out[:i], out[i:]
    # Each product is added where it belongs at once, so one is held at a time.
    product = multiply(a11 + a22, b11 + b22)
    top[:, :k] += product
    bottom[:, k:] += product
    product = multiply(a21 + a22, b11)
    bottom[:, :k] += product
    bottom[:, k:] -= product
    product = multiply(a11, b12 - b22)
    top[:, k:] += product
    bottom[:, k:] += product
    product = multiply(a22, b21 - b11)
    top[:, :k] += product
    bottom[:, :k] += product
    product = multiply(a11 + a12, b22)
    top[:, :k] -= product
    top[:, k:] += product
    bottom[:, k:] += multiply(a21 - a11, b11 + b12)
    top[:, :k] += multiply(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def lengths(column: pa.ChunkedArray) -> np.ndarray:
    return pa.compute.list_value_length(column).to_numpy()


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths(column)[:, None]] = pa.compute.list_flatten(column).to_numpy()
    return out


def best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the `most` highest allowed scores of each row; of equal ones the first columns."""
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    if most < masked.shape[1]:
        allowed = allowed & (masked >= np.partition(masked, -most, axis=1)[:, -most, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[first], column[first]


def scored(anchors: pa.Table, tile: pa.Table) -> np.ndarray:
    """The score of each anchor with each row of the tile."""
    width = max(lengths(anchors["vector"]).max(), lengths(tile["vector"]).max())
    return multiply(matrix(anchors["vector"], width), matrix(tile["vector"], width).T)


def positives_in_tile(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds each anchor's best rows of a tile, which holds rows of its label only."""
    def find(anchors: pa.Table, tile: pa.Table) -> pa.Table:
        if not len(anchors) or not len(tile):
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")})
        tile = tile.sort_by("id")
        scores, own, ids = scored(anchors, tile), anchors["id"].to_numpy(), tile["id"].to_numpy()
        row, column = best(scores, own[:, None] != ids, most)
        return pa.table({"anchor_id": own[row], "positive_id": ids[column], "positive_score": scores[row, column]})

    return find


def negatives_in_tile(most: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds, for each positive of each anchor, a tile's best rows of other labels within its window."""
    def find(anchors: pa.Table, tile: pa.Table) -> pa.Table:
        found = {c: [np.array([], dtype=np.int64)] for c in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}
        if len(anchors) and len(tile):
            tile = tile.sort_by("id")
            scores, ids = scored(anchors, tile), tile["id"].to_numpy()
            differ = anchors["label"].to_numpy()[:, None] != tile["label"].to_numpy()
            counts = lengths(anchors["positives"])
            positives, highest = (matrix(anchors[c], counts.max()) for c in ("positives", "positive_scores"))
            # The smallest whole number that is not under `percent` of the score, without leaving 64 bits.
            lowest = highest // 100 * percent - -(highest % 100 * percent) // 100
            for i in range(counts.max()):
                window = (scores >= lowest[:, i, None]) & (scores <= highest[:, i, None]) & (i < counts)[:, None]
                row, column = best(scores, window & differ, most)
                for name, values in zip(found, (anchors["id"].to_numpy()[row], positives[row, i], highest[row, i], ids[column], scores[row, column])):
                    found[name].append(values)
        return pa.table({name: np.concatenate(parts) for name, parts in found.items()})

    return find


def in_tiles(anchors: DataFrame, candidates: DataFrame, find: Callable, schema: str) -> DataFrame:
    """Apply `find` to each block of anchors with each tile of candidates of the same group."""
    parts = lambda rows, size, name: rows.groupBy("group").agg(F.ceil(F.count("*") / size).alias(name))
    sizes = cut_lineage(parts(anchors, ANCHORS, "blocks").join(parts(candidates, CANDIDATES, "tiles"), "group"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    keys = ["group", "block", "tile"]
    left = anchors.join(sizes, "group").withColumn("block", own("blocks")).withColumn("tile", every("tiles"))
    right = candidates.join(sizes, "group").withColumn("tile", own("tiles")).withColumn("block", every("blocks"))
    # Both stem from the same rows; new column identities keep Spark from mixing them up.
    left, right = (side.select(*[F.col(c).alias(c) for c in side.columns]).groupBy(*keys) for side in (left, right))
    return left.cogroup(right).applyInArrow(find, schema)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times `scale`, rounded down; null if a component is null or not finite.

    Components so large that a score could leave 64 bits are held at the largest safe size.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    limit = F.floor(F.sqrt(F.lit(2.0**62) / F.greatest(F.size(vector), F.lit(1))))
    return F.when(usable, F.transform(vector, lambda x: F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * scale)))))


def mine_negatives(rows: DataFrame, n_positives: int = 5, n_negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `rows` needs id (long), label, vector (whole numbers) and is_anchor. Rows with a null id,
    label or vector take no part. Of rows that repeat an id, the one with the smallest label,
    then vector, counts. Higher scores come first, ties go by id. A negative scores between
    `percent` of the positive's score and all of it. Without anchors the result is empty.
    """
    ship_package(rows.sparkSession)
    usable = rows.dropna(subset=["id", "label", "vector"]).groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    # The one group of the second round is a stored column: joining on a constant would be a cross join.
    rows = cut_lineage(usable.select("id", "row.*", F.lit("").alias("all")))
    anchors = rows.where("is_anchor").drop("is_anchor")
    by_label, together = F.col("label").cast("string").alias("group"), F.col("all").alias("group")
    near = in_tiles(anchors.select("*", by_label), rows.select("id", "vector", by_label), positives_in_tile(n_positives),
                    "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    positives = near.withColumn("place", place).where(F.col("place") <= n_positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("found")).select(
            "id", F.col("found.positive_id").alias("positives"), F.col("found.positive_score").alias("positive_scores"))
    wanted = cut_lineage(anchors.join(positives, "id"))
    hard = in_tiles(wanted.select("*", together), rows.select("id", "label", "vector", together), negatives_in_tile(n_negatives, percent),
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, where every seventh carries a neighbour's label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), whole_numbers(F.col("embedding")).alias("vector"), (F.col("vec_id") % 100 == 0).alias("is_anchor")))
