"""Alignment of the tokens that two tokenizers make of the same text.

Both libraries say which characters each token covers.  These spans are coarse cuts: where a token
ends between two characters, its end in bytes follows.  Where several tokens share a character, or
stand for single bytes, the bytes that they decode to set the ends.  Places where tokens of both end
cut the text into groups.

No token of either vocabulary reaches over the start of a word, so each distinct word of a task is
aligned once and the words of a text are put together from these.  Which tokens can end together
follows from the vocabularies alone (one must be a suffix of the other), so the table of linked
tokens has a fixed bound and every task can hold it.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from capturelake.llm.stored import stored
from capturelake.llm.texts import Ragged, byte_alphabet, column, lists, map_texts
from capturelake.sources.tables import read_table

RESULT = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,groups:string,links:array<int>>"
SPACE = "▁"
#: Words whose alignment a task remembers; beyond it, only those of the texts at hand stay.
_KEPT_WORDS = 400_000
#: Words that the libraries encode at once: their results take a few thousand bytes a word until they are copied.
_ALIGNED_WORDS = 4_000
#: Words that are encoded as one text: a call for each costs more than the encoding, and long texts take longer again.
_WORDS_IN_ROW = 200
#: A text is cut before a space that follows a word and has more text behind it.
_WORDS = re.compile(r" \s*\S*(?:[^\S ]\s*\S*| \Z)*")


class TokenPairs:
    """Two vocabularies, the bytes of their tokens, and which of their tokens can end together.

    ``first`` is a byte-level vocabulary file of the library tokenizers, ``second`` a SentencePiece
    model that writes a space before each text.
    """

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        with open(first, encoding="utf-8") as file:
            self.first = file.read()
        with open(second, "rb") as file:
            self.second = file.read()
        alphabet = byte_alphabet()
        tokens = Tokenizer.from_str(self.first)
        names = [tokens.id_to_token(i) or "" for i in range(tokens.get_vocab_size())]
        self.a_bytes = [bytes(map(alphabet.__getitem__, t)) for t in names]
        pieces = SentencePieceProcessor(model_proto=self.second)
        self.single = [pieces.is_byte(i) for i in range(len(pieces))]
        names = [pieces.id_to_piece(i) for i in range(len(pieces))]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if byte else p.replace(SPACE, " ").encode() for p, byte in zip(names, self.single)]
        if any(re.search(r"\S ", t.decode("utf-8", "replace")) for t in self.a_bytes + self.b_bytes):
            raise ValueError("a token reaches over the start of a word")
        self.links = np.array(sorted(self._possible()), np.int64)

    def _possible(self) -> set[int]:
        """Pairs of tokens of which one is a suffix of the other, as ``a * size of the second vocabulary + b``."""
        size, ids_a, ids_b = len(self.b_bytes), {}, {}
        for tokens, ids in ((self.a_bytes, ids_a), (self.b_bytes, ids_b)):
            for i, token in enumerate(tokens):
                ids.setdefault(token, []).append(i)
        found = {a * size + b for a, token in enumerate(self.a_bytes) for k in range(len(token)) for b in ids_b.get(token[k:], ())}
        return found | {a * size + b for b, token in enumerate(self.b_bytes) for k in range(1, len(token)) for a in ids_a.get(token[k:], ())}


class Aligner:
    """Aligns the words of texts, and keeps what it found."""

    def __init__(self, pairs: TokenPairs):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Spark gives a task one core, so the library needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.pairs = pairs
        self.first = Tokenizer.from_str(pairs.first)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = SentencePieceProcessor(model_proto=pairs.second)
        self.single = np.array(pairs.single)
        self.a_data, self.b_data = (_ragged(tokens) for tokens in (pairs.a_bytes, pairs.b_bytes))
        #: Every id as text, followed by each of the three separators.
        self.spelled = _ragged([b"%d%c" % (i, c) for i in range(max(len(pairs.a_bytes), len(pairs.b_bytes))) for c in b",|;"])
        #: The number of each word in order of appearance, and at which place its alignment is kept.
        self.number, self.place = defaultdict(count().__next__), np.zeros(0, np.int64)
        self.sizes = np.zeros((0, 3), np.int64)
        self.groups, self.links = Ragged(np.uint8), Ragged(np.int32)

    def _forget_others(self, numbers: np.ndarray) -> np.ndarray:
        """Keep only the words with these numbers, and return their new numbers."""
        used, numbers = np.unique(numbers, return_inverse=True)
        words = list(self.number)
        self.number = defaultdict(count(len(used)).__next__, zip(map(words.__getitem__, used.tolist()), range(len(used))))
        known = self.place[used[used < len(self.place)]]
        self.place, self.sizes = np.arange(len(known)), self.sizes[known]
        self.groups, self.links = self.groups.only(known), self.links.only(known)
        return numbers

    def _learn(self, words: list[str]) -> None:
        """Align new words, which have the next numbers."""
        place = np.empty(len(words), np.int64)
        # Words can stand in a row as in a text.  But white space at the end would join the next word, and
        # a mark for a space changes the bytes, so words with these are texts of their own.
        joined, alone = [], []
        for i, word in enumerate(words):
            (alone if word[-1].isspace() or SPACE in word else joined).append(i)
        for numbers, in_row in ((joined, _WORDS_IN_ROW), (alone, 1)):
            for start in range(0, len(numbers), _ALIGNED_WORDS):
                part, before = np.array(numbers[start:start + _ALIGNED_WORDS]), len(self.sizes)
                left = self._align_words([words[i] for i in part.tolist()], in_row)
                alone += part[left].tolist()
                place[part[~left]] = np.arange(before, len(self.sizes))
        self.place = np.concatenate([self.place, place])

    def _align_words(self, words: list[str], in_row: int) -> np.ndarray:
        """Encode words, ``in_row`` of them at a time as one text, and keep their alignments.

        Returns which words are left out, as a tokenizer changed the bytes of their text.  Single words are
        never left out: those are kept without tokens.
        """
        texts = ["".join(words[i:i + in_row]) for i in range(0, len(words), in_row)]
        first = self.first.encode_batch(texts, add_special_tokens=False)
        second = self.second.encode([t[1:] for t in texts], return_type="offset_mapping", num_threads=1)
        whole = "".join(texts)
        # Where every character of the texts, put in a row, begins in bytes.
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        at = np.concatenate([[0], np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))])
        word_ends = at[np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
        begins = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        whole = whole.encode()
        kept, tokens = np.ones(len(texts), bool), []
        for ids, spans, data, shift in (([e.ids for e in first], [e.offsets for e in first], self.a_data, 0),
                                        ([e["ids"] for e in second], [e["offsets"] for e in second], self.b_data, 1)):
            lengths = np.fromiter(map(len, ids), np.int64, len(texts))
            text = np.repeat(np.arange(len(texts)), lengths)
            ids = np.fromiter(chain.from_iterable(ids), np.int64, len(text))
            span = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * len(text)).reshape(-1, 2)
            joined, ends = data.take(ids)
            bounds = ends[np.concatenate([[0], np.cumsum(lengths)])]
            joined = joined.tobytes()
            if joined != whole or (bounds != at[begins]).any():
                kept &= [joined[a:b] == whole[c:d] for a, b, c, d in zip(bounds[:-1], bounds[1:], at[begins[:-1]], at[begins[1:]])]
            coarse = at[np.minimum(begins[text] + span[:, 1] + shift, begins[text + 1])]
            fine = ends[1:] + (at[begins[:-1]] - bounds[:-1])[text]
            if shift:
                inside = self.single[ids]
            else:
                overlap = (text[1:] == text[:-1]) & (span[1:, 0] < span[:-1, 1])
                inside = np.concatenate([[False], overlap]) | np.concatenate([overlap, [False]])
            tokens.append((text, ids, np.where(inside, fine, coarse)))
        (a, a_end), (b, b_end) = ((ids, ends) if kept.all() else (ids[kept[text]], ends[kept[text]]) for text, ids, ends in tokens)
        ends_both = np.zeros((2, len(whole) + 1), bool)
        ends_both[0, a_end] = ends_both[1, b_end] = True
        a_last, b_last = ends_both[1, a_end], ends_both[0, b_end]
        # The tokens of a group stand together, those of the first vocabulary before those of the second.
        a_cuts, b_cuts = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (a_last, b_last))
        spelled = np.empty(len(a) + len(b), np.int64)
        spelled[np.arange(len(a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = 3 * a + a_last
        spelled[np.arange(len(b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = 3 * b + 2 * b_last
        left = ~np.repeat(kept | (in_row == 1), in_row)[:len(words)]
        word_ends = word_ends[~left]
        a_upto, b_upto, cuts_upto = (np.searchsorted(x, word_ends, "right") for x in (a_end, b_end, a_end[a_last]))
        sizes = np.diff(np.stack([a_upto, b_upto, cuts_upto], axis=1), axis=0, prepend=0)
        text, ends = self.spelled.take(spelled)
        self.groups.add(text, np.diff(ends[a_upto + b_upto], prepend=0))
        self.links.add(np.searchsorted(self.pairs.links, a[a_last] * len(self.pairs.b_bytes) + b[b_last]), sizes[:, 2])
        self.sizes = np.concatenate([self.sizes, sizes])
        return left

    def align(self, texts: pa.Array) -> pa.Array:
        """The alignment of each text, with links as places in the table of possible pairs."""
        rows = [_WORDS.findall(" " + t) if t else [] for t in texts.to_pylist()]
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(rows)), np.int64, sum(map(len, rows)))
        if len(self.number) > _KEPT_WORDS and len(self.place):
            numbers = self._forget_others(numbers)
        if len(self.number) > len(self.place):
            self._learn(list(islice(self.number, len(self.place), None)))
        numbers = self.place[numbers]
        row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
        changed = np.zeros(len(rows), bool)
        changed[row[self.sizes[numbers, 2] == 0]] = True
        row, numbers = row[~changed[row]], numbers[~changed[row]]
        cuts = np.searchsorted(row, np.arange(len(rows) + 1))
        totals = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(self.sizes[numbers], axis=0)])[cuts]
        (text, ends), (links, link_ends) = self.groups.take(numbers), self.links.take(numbers)
        text, at = text.tobytes(), ends[cuts].tolist()
        groups = [text[a:max(a, b - 1)].decode() for a, b in zip(at[:-1], at[1:])]
        return pa.StructArray.from_arrays([*(pa.array(np.diff(totals[:, k])) for k in range(3)), pa.array(groups, pa.string()),
                                           lists(links, link_ends[cuts])], ["n_a", "n_b", "n_groups", "groups", "links"])


def _ragged(values: list[bytes]) -> Ragged:
    found = Ragged(np.uint8)
    found.add(np.frombuffer(b"".join(values), np.uint8), np.array([len(v) for v in values]))
    return found


def aligned(documents: DataFrame, pairs: TokenPairs, name: str = "aligned", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add a struct ``name``: the aligned tokens of each text, with a space before it.

    ``groups`` lists the groups in order, separated by ``;``, each as token ids of the first vocabulary,
    ``|``, and those of the second (``a1,a2|b1;a3|b2,b3``).  ``links`` gives the last tokens of each
    group as a place in ``pairs.links``.  Null and empty texts have no tokens, nor have texts whose
    bytes one of the tokenizers changes.  Strings of special tokens count as text.  A column called
    ``name`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pairs)
    return map_texts(documents, text, name, StructType.fromDDL("r " + RESULT)[0].dataType, lambda: Aligner(shared.value).align, keep)


def with_link_counts(documents: DataFrame, pairs: TokenPairs, links: str = "links") -> DataFrame:
    """Add what the whole table says about each row's links: n_links, n_best and count_sum.

    The count of a linked pair is how often all rows together link its tokens.  ``n_best`` is the
    number of links whose count is the highest of their second token (ties included), and
    ``count_sum`` the sum of counts.  Columns of these names are replaced.  ``documents`` is read
    twice, so store it first.
    """
    size = len(pairs.b_bytes)
    counts = documents.select(F.explode(column(links)).alias("link")).groupBy("link").count().toArrow()
    count, highest = np.zeros(len(pairs.links), np.int64), np.zeros(size, np.int64)
    count[counts.column("link").to_numpy()] = counts.column("count").to_numpy()
    np.maximum.at(highest, pairs.links % size, count)
    shared = documents.sparkSession.sparkContext.broadcast((count, count == highest[pairs.links % size]))
    added = ["n_links", "n_best", "count_sum"]
    rest = documents.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (large.slice(start, 1000) for large in batches for start in range(0, len(large), 1000)):
            found = batch.column(batch.schema.names.index(links))
            bounds = np.concatenate([[0], np.cumsum(found.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)])
            sums = [np.concatenate([[0], np.cumsum(values[found.flatten().to_numpy()])]) for values in shared.value]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(bounds)), pa.array(np.diff(sums[1][bounds])),
                                              pa.array(np.diff(sums[0][bounds]))], names=[*batch.schema.names, *added])

    return rest.mapInArrow(run, StructType([*rest.schema, *(StructField(name, LongType()) for name in added)]))


def alignment_job(spark: SparkSession, tables_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are.

    ``first`` and ``second`` are the vocabulary files, by default byte_bpe_50k.json and
    piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    pairs = TokenPairs(first or os.path.join(folder, "byte_bpe_50k.json"), second or os.path.join(folder, "piece_bpe_32k.model"))
    found = aligned(read_table(spark, tables_dir, "documents"), pairs, keep=["doc_id"])
    digest = F.when(F.col("aligned.groups") == "", "").otherwise(F.sha2("aligned.groups", 256))
    found = stored(found.select(F.col("doc_id").cast("bigint").alias("doc_id"), "aligned.n_a", "aligned.n_b", "aligned.n_groups",
                                digest.alias("groups_sha256"), "aligned.links"), "alignment")
    return with_link_counts(found, pairs).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
