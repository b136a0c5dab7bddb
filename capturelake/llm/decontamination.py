"""Find passages of test sets inside training documents with a Wu-Manber search over words.

Every run of ``window`` consecutive words of a test item is a pattern (a shorter item is one
pattern).  For each pattern length, a shift table over two-word blocks says how far the search
may jump; where it says zero, the hash of the last words selects a bucket of patterns and a
word-by-word comparison confirms them.  All documents of a batch are searched side by side, each
segment with its own pointer, so the jumps are numpy steps and not a Python loop over words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.texts import column, free_name, map_texts
from capturelake.sources.tables import read_table

#: Word bytes are digits, letters and everything beyond ASCII; A-Z are read as a-z.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

#: Test items are searched in blocks of about this many bytes of text, which bounds what is broadcast.
BLOCK_BYTES = 4 << 20

RESULT = "struct<n_words:bigint,ranges:array<struct<first:int,end:int>>,items:array<string>>"
_RANGE = pa.struct([("first", pa.int32()), ("end", pa.int32())])
_SEGMENT = 256
_SUFFIX = 4


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def _suffix_hash(words: np.ndarray) -> np.ndarray:
    """Hash of the last words of each row."""
    total = np.zeros(len(words), np.uint64)
    for k in range(1, min(_SUFFIX, words.shape[1]) + 1):
        total = (total ^ words[:, -k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


class _Length:
    """Search tables of the patterns with the same number of words."""

    def __init__(self, patterns: np.ndarray, numbers: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        self.bits = max(12, math.ceil(math.log2(8 * patterns.size)))
        self.shift = np.full(1 << self.bits, self.length - self.block + 1, np.int64)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self.key(patterns[:, end - 1], patterns[:, end]), self.length - 1 - end)
        keys = _suffix_hash(patterns)
        order = np.argsort(keys, kind="stable")
        self.keys, self.patterns, self.numbers = keys[order], patterns[order], numbers[order]

    def key(self, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        value = at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        if self.block == 2:
            value = (value ^ before.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        return (value >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where occurrences end in ``words``, and the number of the pattern of each."""
        at = np.arange(self.length - 1, len(words), _SEGMENT)
        stop, ends = np.minimum(at + _SEGMENT, len(words)), []
        while len(at):
            jump = self.shift[self.key(words[at - 1], words[at])]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        keys = _suffix_hash(words[ends[:, None] + np.arange(1 - min(_SUFFIX, self.length), 1)]) if len(ends) else ends
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        each = np.repeat(np.arange(len(ends)), high - low)
        bucket = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[each]
        ends = ends[each]
        same = np.ones(len(ends), bool)
        for k in range(self.length):
            same &= words[ends - k] == self.patterns[bucket, self.length - 1 - k]
        return ends[same], self.numbers[bucket[same]]


class PassageSearch:
    """Finds the windows of some test items in texts."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.names = sorted({name for name, _ in items if name is not None})
        place = {name: i for i, name in enumerate(self.names)}
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                windows.setdefault(tuple(ids[k:k + window]), set()).update([] if name is None else [place[name]])
        by_length: dict[int, list[tuple[tuple[int, ...], int]]] = {}
        for number, pattern in enumerate(windows):
            by_length.setdefault(len(pattern), []).append((pattern, number))
        self.lengths = [_Length(np.array([p for p, _ in x], np.int32), np.array([n for _, n in x])) for x in by_length.values()]
        self.owners = np.array([i for x in windows.values() for i in sorted(x)], np.int64)
        self.owned = np.cumsum([0, *(len(x) for x in windows.values())])

    def numbers(self, text: bytes) -> np.ndarray:
        """The text's words as numbers, 0 for words of no item, and a 0 after the last."""
        words = words_of(text)
        words.append(b"")
        get = self.vocabulary.get
        return np.fromiter((get(w, 0) for w in words), np.int32, len(words))

    def search(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text: its word count, the ranges of words inside occurrences, and the items found."""
        parts = [self.numbers(t) for t in texts]
        words = np.concatenate(parts)
        bounds = np.cumsum([0, *map(len, parts)])
        edges, pairs = np.zeros(len(words) + 1, np.int64), []
        for table in self.lengths:
            ends, found = table.find(words)
            np.add.at(edges, ends - table.length + 1, 1)
            np.add.at(edges, ends + 1, -1)
            count = self.owned[found + 1] - self.owned[found]
            each = np.repeat(np.arange(len(found)), count)
            owner = self.owners[np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) + self.owned[found][each]]
            text = np.searchsorted(bounds, ends[each], "right") - 1
            pairs.append(np.unique(text * max(1, len(self.names)) + owner))
        hit = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
        first, end = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
        out = [(len(p) - 1, [], []) for p in parts]
        for a, b, t in zip(first.tolist(), end.tolist(), (np.searchsorted(bounds, first, "right") - 1).tolist()):
            out[t][1].append((a - int(bounds[t]), b - int(bounds[t])))
        for pair in np.unique(np.concatenate(pairs)).tolist() if pairs else ():
            out[pair // len(self.names)][2].append(self.names[pair % len(self.names)])
        return out


def _merged(old: DataFrame, new: str, add: str) -> F.Column:
    """The union of what two searches found in a document."""
    ranges = F.array_sort(F.concat(F.col(f"{new}.ranges"), F.col(f"{add}.ranges")))
    joined = F.aggregate(ranges, F.array().cast("array<struct<first:int,end:int>>"), lambda done, r: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= r["first"]),
        F.concat(F.slice(done, 1, F.size(done) - 1),
                 F.array(F.struct(F.try_element_at(done, F.lit(-1))["first"].alias("first"),
                                  F.greatest(F.try_element_at(done, F.lit(-1))["end"], r["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(r))))
    return F.struct(F.col(f"{new}.n_words").alias("n_words"), joined.alias("ranges"),
                    F.array_union(F.col(f"{new}.items"), F.col(f"{add}.items")).alias("items"))


def find_test_passages(documents: DataFrame, items: DataFrame, name: str = "passages", text: str = "text",
                       item: str = "item_id", item_text: str = "text", window: int = 10,
                       keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a struct ``name`` to ``documents``: word count, ranges of words that belong to test items, items found.

    A null or empty text has no words, so nothing is found in it; items without words match
    nothing.  Items with the same id count as one; the words of an item without id are still
    marked.  Repeated documents keep their rows.  The items are read in blocks of bounded size,
    one search per block over all documents.
    """
    spark = documents.sparkSession
    read = items.select(column(item).cast("string").alias("item"), column(item_text).cast("string").alias("text"))
    size = read.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    out, found = documents, name
    for block in range(blocks):
        rows = read.where((F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) & F.col("text").isNotNull()).collect()
        shared = spark.sparkContext.broadcast(PassageSearch([(r["item"], r["text"].encode()) for r in rows], window))

        def prepare(shared=shared):
            search = shared.value

            def function(texts: pa.Array) -> pa.Array:
                results, group, size = [], [], 0
                for value in texts.fill_null("").cast(pa.binary()):
                    group.append(value.as_py())
                    size += len(group[-1])
                    if size > 4 << 20:
                        results += search.search(group)
                        group, size = [], 0
                results += search.search(group) if group else []
                counts, ranges, names = zip(*results) if results else ((), (), ())
                return pa.StructArray.from_arrays([
                    pa.array(counts, pa.int64()),
                    pa.array([[{"first": a, "end": b} for a, b in r] for r in ranges], pa.list_(_RANGE)),
                    pa.array(names, pa.list_(pa.string()))], ["n_words", "ranges", "items"])
            return function

        if block == 0:
            last = blocks == 1
            out = map_texts(out, text, name, _result_type(spark), prepare, keep if last else None)
        else:
            extra = free_name(out, "found")
            out = map_texts(out.checkpoint(), text, extra, _result_type(spark), prepare)
            out = out.withColumn(name, _merged(out, name, extra)).drop(extra)
    return out if keep is None else out.select(*[column(c) for c in keep], name)


def _result_type(spark: SparkSession):
    from pyspark.sql.types import StructType
    return StructType.fromDDL("r " + RESULT)[0].dataType


def contamination_report(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: word count, words inside test passages, how many items they come from, and a digest of their ids."""
    found = find_test_passages(documents, items, "found", window=window, keep=["doc_id"])
    hit = F.aggregate("found.ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("found.items")), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of ten or more words of the benchmark, and of which items."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_test_passages(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no window of a test item occurs, with their columns."""
    name = free_name(documents, "found")
    found = find_test_passages(documents, items, name, window=window)
    return found.where(F.size(F.col(name)["ranges"]) == 0).drop(name)
