"""Hard negatives: rows of another label that score nearly as high as an anchor's own neighbours.

Scores are exact integers, yet the work is done by float32 matrix products.  Components are reduced
modulo several small primes, so that no sum in a product passes 2**24, where float32 is still exact.
The remainders of a score under all primes then give the score itself (Chinese remainders).  Every
block of rows meets every block of anchors once to find the positives and once to find the negatives.
A task hands on the best few of each anchor only, and a window over those selects the final ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capturelake.llm.stored import stored

_BLOCK = "ids array<bigint>, labels array<int>, keys array<bigint>, floors array<array<bigint>>, width int, longest double, components binary"
_NONE = np.iinfo(np.int64).min
#: Scores that are worked on at once.
_SCORES = 1 << 21
#: Bytes of anchors that a task compares its rows with.
_ANCHOR_BYTES = 32 << 20


def moduli(width: int, largest: float) -> list[int]:
    """Primes for vectors of ``width`` components with scores up to ``largest`` either way.

    Sums of ``width`` products of remainders stay below 2**24, and the primes' product is more
    than four times ``largest``.
    """
    candidate, found, reach = int(2 * (2 ** 24 / max(width, 1)) ** 0.5), [], 1
    candidate = min(candidate, 2047)
    while reach <= 4 * largest + 4:
        if candidate < 3:
            raise ValueError(f"vectors of {width} components are too long for scores up to {largest:g}")
        if candidate % 2 and all(candidate % k for k in range(3, int(candidate ** 0.5) + 1, 2)):
            found.append(candidate)
            reach *= candidate
        candidate -= 1
    return found


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders of whole numbers, between minus and plus half of ``prime``."""
    return values - prime * np.rint(values / prime)


def exact_products(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two integer matrices, from their remainders under ``primes``."""
    digits, scores, weight = [], np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes:
        digit = centred(centred(left, prime).astype(np.float32) @ centred(right, prime).astype(np.float32).T, np.float32(prime))
        for before, smaller in zip(digits, primes):
            inverse = np.float32(centred(np.float64(pow(smaller, -1, prime)), prime))
            digit = centred((digit - centred(before, np.float32(prime))) * inverse, np.float32(prime))
        digits.append(digit)
        scores += digit.astype(np.int64) * np.int64(weight)
        weight *= prime
    return scores


def best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The highest scores of each row in turn, the leftmost first among equals; ``scores`` is used up."""
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        place = scores.argmax(axis=1)
        some = scores[rows, place] != _NONE
        rows_left, place = rows[some], place[some]
        if not len(rows_left):
            return
        yield rows_left, place
        scores[rows_left, place] = _NONE


def _blocks(rows: DataFrame, scale: int) -> DataFrame:
    """One row for each batch of vectors, in order of id, as whole numbers: ``floor(scale * x)``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            batch = batch.take(pa.compute.sort_indices(batch, sort_keys=[("id", "ascending")]))
            vectors = batch.column("vector")
            sizes = pa.compute.list_value_length(vectors).to_numpy()
            values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            table = np.zeros((len(batch), int(sizes.max(initial=0))))
            table[np.arange(table.shape[1]) < sizes[:, None]] = values
            yield pa.RecordBatch.from_pylist([{
                "ids": batch.column("id"), "labels": batch.column("label"), "keys": batch.column("key"), "floors": batch.column("floors"),
                "width": table.shape[1], "longest": float((table * table).sum(axis=1).max()),
                "components": table.astype(np.int32).tobytes() if abs(table).max(initial=0) < 2 ** 31 else b""}],
                schema=pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int32())), ("keys", pa.list_(pa.int64())),
                                  ("floors", pa.list_(pa.list_(pa.int64()))), ("width", pa.int32()), ("longest", pa.float64()),
                                  ("components", pa.binary())]))
    return rows.mapInArrow(pack, _BLOCK)


def _search(corpus: DataFrame, anchors: DataFrame, primes: list[int],
            choose: Callable[..., Iterator[tuple]], result: str) -> DataFrame:
    """Score every block of ``corpus`` against every block of ``anchors`` and keep what ``choose`` yields.

    Rows stay where they are.  Their tasks read the anchors from the shared folder, about
    ``_ANCHOR_BYTES`` each, so neither the driver nor a task ever holds all anchors.
    """
    anchors = stored(anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "keys", "floors", "width", "components")]), "anchor-blocks")
    size = anchors.agg(F.sum(F.octet_length("anchor_components"))).first()[0] or 0
    left = corpus.select("ids", "labels", "width", "components")
    pairs = left.crossJoin(anchors.coalesce(1 + size // _ANCHOR_BYTES).hint("shuffle_replicate_nl"))
    names = [field.split()[0] for field in result.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pair = {name: batch.column(name)[i] for name in batch.schema.names}
                rows, heads = (np.frombuffer(pair[side + "components"].as_py(), np.int32).reshape(-1, pair[side + "width"].as_py()).astype(np.float64)
                               for side in ("", "anchor_"))
                width = min(rows.shape[1], heads.shape[1])
                ids, labels = (pair[c].values.to_numpy() for c in ("ids", "labels"))
                anchor_ids, anchor_labels, keys = (pair[f"anchor_{c}"].values.to_numpy() for c in ("ids", "labels", "keys"))
                step = max(1, _SCORES // len(ids))
                for start in range(0, len(keys), step):
                    some = slice(start, start + step)
                    scores = exact_products(heads[some, :width], rows[:, :width], primes)
                    same = anchor_labels[some, None] == labels
                    other = anchor_ids[some, None] != ids
                    for found in choose(scores, same, other, ids, pair["anchor_floors"].values[start:start + step]):
                        columns = [anchor_ids[some][found[0]], keys[some][found[0]], *found[1:]]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return pairs.mapInArrow(run, result)


def hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   lowest_percent: int = 80) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``vectors`` has the columns vec_id, label and embedding (others are ignored), and ``anchors`` is a
    condition on them.  Components count as ``floor(scale * x)``, and a score is the inner product with
    the anchor.  An anchor's positives are the ``positives`` best rows of its label, and a positive's
    negatives the ``negatives`` best rows of other labels with at least ``lowest_percent`` percent of
    its score and at most all of it.  Ties go to the smaller vec_id.

    Rows with a null id, label, vector or component, or with a component that is not finite, take no
    part.  Missing components of shorter vectors count as zero.  Rows that share an id each count, but
    never for an anchor of that id; anchors that share an id each have their results.  Scores must stay
    below 2**60, else an error is raised.  A positive without negatives has no rows.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                           & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    usable = usable.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("int").alias("label"),
                           F.col("embedding").cast("array<double>").alias("vector"), anchors.alias("anchor"))
    none = F.array().cast("array<bigint>")
    corpus = _blocks(usable.select("id", "label", "vector", F.lit(0).cast("bigint").alias("key"), none.alias("floors")), scale)
    size = corpus.agg(F.max("width"), F.max("longest")).first()
    if (size[1] or 0) >= 2 ** 60:
        raise ValueError("scores could pass 2**60: use a smaller scale")
    primes = moduli(size[0] or 1, size[1] or 0)
    heads = stored(usable.where("anchor").drop("anchor").withColumn("key", F.monotonically_increasing_id()), "anchors")

    def same_label(scores, same, other, ids, _):
        scores[~(same & other)] = _NONE
        for rows, place in best(scores.copy(), positives):
            yield rows, ids[place], scores[rows, place]

    near = _search(corpus, _blocks(heads.withColumn("floors", none), scale), primes, same_label, "anchor_id bigint, key bigint, id bigint, score bigint")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    near = stored(near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")

    def other_labels(scores, same, other, ids, limits):
        scores[same | ~other] = _NONE
        for k in range(positives):
            limit = np.array([x[k] if len(x) > k else -1 for x in limits.to_pylist()], np.int64)[:, None]
            # A negative score's upper limit lies below its lower one, so it leaves nothing.
            fits = np.where((scores <= limit) & (scores >= -(-lowest_percent * limit // 100)), scores, _NONE)
            for rows, place in best(fits, negatives):
                yield rows, np.full(len(rows), k + 1), ids[place], scores[rows, place]

    floors = near.groupBy("key").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "score"))), lambda x: x["score"]).alias("floors"))
    far = _search(corpus, _blocks(heads.join(floors, "key"), scale), primes, other_labels,
                  "anchor_id bigint, key bigint, place bigint, negative_id bigint, negative_score bigint")
    order = Window.partitionBy("key", "place").orderBy(F.desc("negative_score"), "negative_id")
    far = far.drop("anchor_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return near.join(far, ["key", "place"]).select("anchor_id", F.col("id").alias("positive_id"), "rank", "negative_id",
                                                   F.col("score").alias("positive_score"), "negative_score")
