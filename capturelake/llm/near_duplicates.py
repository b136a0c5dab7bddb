"""Near-duplicate documents: a Jaccard join over five-word shingles with Bayesian candidate pruning.

1. Every text becomes its set of shingle hashes; texts with the same set count as one from here on.
2. MinHash values in bands bring similar sets into common buckets.
3. Inside a bucket, pairs are compared a few MinHash values at a time.  A pair is dropped as soon
   as the posterior probability that its similarity reaches the threshold falls below a tolerance.
4. The pairs that remain connect sets into groups, and inside each group the true similarity of
   every pair is counted from the shingles.

Pairs never leave the task that compares them: a task returns one row per set with its number of
links.  Large buckets and groups are cut into blocks, and each pair of blocks is a task's unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capturelake.llm.stored import stored
from capturelake.llm.texts import WHITE_SPACE, Words, column, free_name, lists, map_texts, mix
from capturelake.operators.graphs import connected_components
from capturelake.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: 30 bands of 5 values miss a pair at the threshold once in 150,000.
BANDS, ROWS = 30, 5
#: Pairs are dropped once they reach the threshold with less than this probability.  As this is asked at
#: several steps, it is far below what banding misses: pruning loses one pair at the threshold in 1.3 million.
TOLERANCE = 1e-7
#: Size of the table that tells which rows may have a match elsewhere (16 MB).
FILTER_BITS = 1 << 27
#: MinHash values compared between two decisions.
STEP = 25
#: Sets, and shingles, in a block of a bucket or group.
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1 << 20

_WORDS = Words(WHITE_SPACE)
_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(1, (1 << 64) - 1, BANDS * ROWS, np.uint64)


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one none."""
    count = max(1, len(words) - size + 1) if len(words) else 0
    total = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        total = (total ^ words[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return np.unique(mix(total))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, words, bounds in _WORDS.slices(texts):
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield shingles(words[a:b])


def _set_id(values: np.ndarray) -> int:
    return int(mix(np.array([mix(values + np.uint64(1)).sum() + np.uint64(len(values))], np.uint64)).view(np.int64)[0])


def _sketches(texts: pa.Array) -> pa.Array:
    """Per text: the id of its shingle set, the set's size, a key per band, and one byte per MinHash value."""
    sets = list(_sets(texts))
    full = [i for i, s in enumerate(sets) if len(s)]
    lowest = np.zeros((len(full), len(_SEEDS)), np.uint64)
    start = 0
    while start < len(full):  # a few sets at a time, so that the hashes stay in the processor's cache
        stop, size = start, 0
        while stop < len(full) and (stop == start or size + len(sets[full[stop]]) <= 1 << 15):
            size += len(sets[full[stop]])
            stop += 1
        values = np.concatenate([sets[i] for i in full[start:stop]])
        begins = np.cumsum([0, *(len(sets[i]) for i in full[start:stop - 1])])
        for k, seed in enumerate(_SEEDS):
            lowest[start:stop, k] = np.minimum.reduceat((values ^ seed) * np.uint64(0xD6E8FEB86659FD93), begins)
        start = stop
    keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys ^ lowest[:, k::ROWS])
    marks = (mix(lowest) & np.uint64(255)).astype(np.uint8)
    empty = np.ones(len(sets), bool)
    empty[full] = False
    ids, bands, signatures = [None] * len(sets), [None] * len(sets), [None] * len(sets)
    for row, i in enumerate(full):
        ids[i], bands[i], signatures[i] = _set_id(sets[i]), keys[row].view(np.int64), marks[row].tobytes()
    return pa.StructArray.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int32()),
        pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())], ["set_id", "size", "bands", "signature"])


def least_matches(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``compared`` that leave a pair a chance above ``tolerance``.

    With a uniform prior, the similarity of a pair with m of n values equal has a Beta(m + 1, n - m + 1)
    posterior, whose mass above s equals the chance of at most m successes in n + 1 trials at rate s.
    """
    mass = 0.0
    for m in range(compared + 1):
        mass += comb(compared + 1, m) * similarity ** m * (1 - similarity) ** (compared + 1 - m)
        if mass >= tolerance:
            return m
    return compared


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of ``a[i]`` and ``b[i]`` one label, the smaller one, for every i."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _candidate_links(unit: np.ndarray, side: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For sets sorted by unit: a label per set that joins all pairs which pass the pruning.

    Row i is compared with row i + distance, for all rows at once and each distance in turn.
    Pairs that already share a label need no comparison.
    """
    labels, at, distance = np.arange(len(unit)), np.arange(len(unit)), 1
    least = {n: least_matches(n) for n in range(STEP, marks.shape[1] + 1, STEP)}
    while True:
        at = at[at + distance < len(unit)]
        at = at[unit[at] == unit[at + distance]]
        if not len(at):
            return labels
        a = at[(labels[at] != labels[at + distance]) & (side[at] != side[at + distance])]
        same = np.zeros(len(a), np.int64)
        for start in range(0, marks.shape[1], STEP):
            same += (marks[a, start:start + STEP] == marks[a + distance, start:start + STEP]).sum(1)
            go_on = same >= least[start + STEP]
            a, same = a[go_on], same[go_on]
        merge_labels(labels, a, a + distance)
        distance += 1


def _whole_units(batches: Iterator[pa.RecordBatch], most: int = 20_000) -> Iterator[pa.Table]:
    """Batches sorted by their first columns (unit, low, high), joined and cut so that no unit is split."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) < most:
            continue
        table = pa.Table.from_batches(kept)
        keys = _unit_numbers(table)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            kept = table.slice(cut).to_batches()
    if sum(map(len, kept)):
        yield pa.Table.from_batches(kept)


def _unit_numbers(table: pa.Table) -> np.ndarray:
    """0 for the rows of the first unit, 1 for those of the second, and so on."""
    new = np.zeros(len(table), bool)
    for name in ("unit", "low", "high"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def _in_blocks(rows: DataFrame, unit: str, blocks) -> DataFrame:
    """Send each row to the pairs of blocks of its unit that it belongs to, sorted by pair.

    ``side`` tells the two blocks of a pair apart.  Within one block every row is its own side.
    """
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    cut = rows.withColumn("blocks", blocks.cast("long")).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
    return (cut.select(F.col(unit).alias("unit"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       F.col("own").alias("block"), *[c for c in rows.columns if c != unit])
            .repartition("unit", "low", "high").sortWithinPartitions("unit", "low", "high"))


def _link_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_units(batches):
        ids = table["set_id"].to_numpy()
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        one_block = table["low"].to_numpy() == table["high"].to_numpy()
        side = np.where(one_block, np.arange(len(ids)) + 2 * len(ids), table["block"].to_numpy())
        labels = _candidate_links(_unit_numbers(table), side, marks)
        linked = np.flatnonzero(labels != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], ["a", "b"])


def similar_pairs(sets: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """A square matrix that tells which of the shingle sets reach ``similarity``, from exact counts."""
    sizes = np.array([len(s) for s in sets])
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[place] > 1
    number = np.cumsum(count > 1) - 1
    row, place = row[shared], number[place[shared]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[row[a:b], place[a:b] - start] = 1
        common += held @ held.T
    return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per set of each unit: the documents it is similar to, and a set that it is connected with."""
    for table in _whole_units(batches, 1000):
        units = _unit_numbers(table)
        ids, copies, block = (table[c].to_numpy() for c in ("set_id", "copies", "block"))
        cross = table["low"].to_numpy() != table["high"].to_numpy()
        values = table["shingles"].combine_chunks()
        ends = np.asarray(values.offsets)
        flat = values.values.to_numpy().view(np.uint64)
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        bounds = np.searchsorted(units, np.arange(units[-1] + 2))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a == 1:
                continue
            similar = similar_pairs([flat[ends[i]:ends[i + 1]] for i in range(a, b)])
            np.fill_diagonal(similar, False)
            if cross[a]:
                similar &= block[a:b, None] != block[None, a:b]
            links[a:b] = similar @ copies[a:b]
            own = np.arange(b - a)
            while True:
                low = np.minimum(own, np.where(similar, own[None, :], b - a).min(1))
                low = low[low]
                if (low == own).all():
                    break
                own = low
            labels[a:b] = a + own
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[labels])], ["set_id", "links", "b"])


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links, n_copies) for each document.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard similarity of at least
    0.8, exact copies included; ``n_copies`` those with the same set.  A class holds the documents
    that links connect, named by their lowest id.  A text of fewer than five words is one shingle.
    A null or empty text is similar to nothing.  Rows without an id cannot be named: they have a
    null class and no links.  Rows that repeat an id count as documents of their own.
    """
    return _classes(documents, doc_id, text).select("doc_id", F.col("lowest.doc_id").alias("class_id"), "n_links", "n_copies")


def _text_hash(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def _perhaps(rows: DataFrame, keys: list[Column], listed: DataFrame, name: str) -> DataFrame:
    """Add a column ``name`` that is true for every row whose keys are those of a row in ``listed``, and for few others.

    The keys of ``listed`` (all its columns) set bits in a table of ``FILTER_BITS``, which every task can
    hold.  Where it is false, the row need not be shuffled to find its match.
    """
    place = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    bits, bucket = free_name(rows, "bits"), free_name(rows, "bucket")
    table = listed.select(place(listed.columns).alias("place")).groupBy(F.floor(F.col("place") / 32768).alias(bucket)).agg(
        F.bitmap_construct_agg(F.col("place") % 32768).alias(bits))
    marked = rows.withColumn(name, place(keys)).withColumn(bucket, F.floor(F.col(name) / 32768)).join(F.broadcast(table), bucket, "left")
    byte = F.conv(F.hex(F.substring(bits, (F.col(name) % 32768 / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return marked.withColumn(name, F.coalesce(F.getbit(byte, (F.col(name) % 8).cast("int")) == 1, F.lit(False))).drop(bucket, bits)


def _classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, lowest, n_links, n_copies) for each document.

    An id may stand on several texts, so ``lowest`` names the first row of the class by both: (doc_id, text_hash).
    """
    rows = documents.select(column(doc_id).alias("doc_id"), _text_hash(column(text)).alias("text_hash"), column(text).cast("string").alias("text"))
    kind = StructType.fromDDL("r struct<set_id:bigint,size:int,bands:array<bigint>,signature:binary>")[0].dataType
    sketches = stored(map_texts(rows, "text", "s", kind, lambda: _sketches, keep=["doc_id", "text_hash"]).select("doc_id", "text_hash", "s.*"), "sketches")
    named = sketches.where("doc_id is not null and set_id is not null")
    texts = named.groupBy("set_id", "doc_id", "text_hash").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    sets = texts.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min_by("n", F.struct("doc_id", "text_hash")).alias("repeats"),
                                       F.sum("n").alias("copies"), F.first("size").alias("size"))

    bands = named.groupBy("set_id").agg(F.first("bands").alias("bands")).select("set_id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(buckets, "band")
    marks = named.join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.first("signature").alias("signature"))
    candidates = _in_blocks(members.join(marks, "set_id"), "band", F.ceil(F.col("n") / BLOCK_SETS))
    groups = connected_components(candidates.mapInArrow(_link_candidates, "a bigint, b bigint"))

    grouped = groups.join(sets, F.col("node") == F.col("set_id")).select("set_id", "component", "first", "repeats", "copies", "size")
    sizes = grouped.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("total") / BLOCK_SHINGLES))
    # Written first, so that Spark knows its size and broadcasts it if it can.
    known = stored(grouped.join(sizes, "component").withColumn("n_blocks", blocks)
                   .select("set_id", "component", "copies", "n_blocks", "repeats", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")), "grouped-sets")
    wanted = _perhaps(rows, [F.col("doc_id"), F.col("text_hash")], known.select("first_id", "first_hash"), "wanted").where("wanted").drop("wanted")
    texts_of = lambda sets: wanted.join(sets, (F.col("doc_id") == F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
    read = texts_of(known)
    if not known.where("repeats > 1").isEmpty():  # rows that repeat id and text are read as one
        read = texts_of(known.where("repeats = 1")).unionByName(texts_of(known.where("repeats > 1")).dropDuplicates(["set_id"]))
    listed = map_texts(read, "text", "found", StructType.fromDDL("r struct<id:bigint,shingles:array<bigint>>")[0].dataType,
                       lambda: _shingle_lists, keep=["set_id", "component", "copies", "n_blocks"])
    listed = listed.where("found.id = set_id").select("set_id", "component", "copies", "n_blocks", F.col("found.shingles").alias("shingles"))
    compared = stored(_in_blocks(listed, "component", F.col("n_blocks")).drop("n_blocks").mapInArrow(_verify, "set_id bigint, links bigint, b bigint"), "links")

    links = compared.groupBy("set_id").agg(F.sum("links").alias("links")).where("links > 0")
    classes = connected_components(compared.where("set_id != b").select(F.col("set_id").alias("a"), "b"))
    linked = links.join(classes, F.col("set_id") == F.col("node")).join(sets.select("set_id", "first"), "set_id")
    names = linked.groupBy("component").agg(F.min("first").alias("class"))
    linked = linked.join(names, "component").select("set_id", "links", "class")
    result = sets.join(linked, "set_id", "left").select(
        "set_id", F.coalesce("class", "first").alias("lowest"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), (F.col("copies") - 1).alias("n_copies"))
    out = sketches.select("doc_id", "text_hash", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id")).join(result, "set_id", "left")
    return out.select("doc_id", "text_hash", F.coalesce("lowest", F.struct("doc_id", "text_hash")).alias("lowest"),
                      F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"))


def _shingle_lists(texts: pa.Array) -> pa.Array:
    sets = list(_sets(texts))
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.StructArray.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()),
                                       lists(values.view(np.int64), np.cumsum([0, *map(len, sets)]))], ["id", "shingles"])


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with its number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, with its columns: the one with the lowest id.

    Rows without id stay, and of rows that repeat both id and text one stays.  Rows that share only
    their id are judged each by its own text.
    """
    marked_id, marked_hash = free_name(documents, "marked_id"), free_name(documents, "marked_hash")
    marked = _classes(documents).where("doc_id is not null").groupBy("doc_id", "text_hash").agg(
        F.max(F.col("lowest") != F.struct("doc_id", "text_hash")).alias("spare"), (F.count("*") > 1).alias("repeated"))
    # Written first, so that Spark knows its size and broadcasts it if it can.
    marked = stored(marked.where("spare or repeated").withColumnsRenamed({"doc_id": marked_id, "text_hash": marked_hash}), "spare-documents")
    # Most documents are not marked, and stay where they are.
    perhaps = free_name(documents, "perhaps")
    rows = _perhaps(documents, [F.col("doc_id").cast("bigint"), _text_hash(F.col("text"))],
                    marked.select(F.col(marked_id).cast("bigint"), marked_hash), perhaps)
    clear, rows = rows.where(~F.col(perhaps)).drop(perhaps), rows.where(perhaps).drop(perhaps)
    same_row = (rows["doc_id"] == marked[marked_id]) & (_text_hash(rows["text"]) == marked[marked_hash])
    once = rows.join(marked, same_row, "left_anti")
    repeated = rows.join(marked.where("repeated and not spare"), same_row, "left_semi")
    return clear.unionByName(once).unionByName(repeated.dropDuplicates(["doc_id", "text"]))
