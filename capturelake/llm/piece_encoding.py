"""SentencePiece encoding and decoding of whole batches with a suffix array.

The distinct words of a batch are laid end to end and indexed by a suffix array.  A binary search
finds every vocabulary piece in it, each occurrence is an edge from where the piece begins to where
it ends, and the edges are relaxed in order of position.  For a byte-pair vocabulary an edge holds
if its piece can follow the piece before it, that is, if merging the characters of the two gives
those two pieces again.  Exactly one edge then holds at every position, and following them back
from the end of a word gives the encoding that merging the word's characters would give.
"""

from __future__ import annotations

import os
import re
from copy import copy
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from capturelake.llm.texts import map_texts
from capturelake.sources.tables import read_table

SPACE = "▁"
RESULT = "struct<tokens:array<int>,restored:boolean>"
#: Characters of text that are encoded together.
SLICE_CHARS = 1 << 20
#: New words that are indexed together.
_INDEXED_WORDS = 40_000
_CACHE_BITS = 21
#: Words whose tokens a task remembers; beyond it, it starts afresh.
_KEPT_WORDS = 250_000


@dataclass
class Vocabulary:
    """Pieces of a byte-pair model with their scores, and the tokens that stand for single bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_tokens: list[int]
    texts: list[bytes]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces, byte_tokens, texts = {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_tokens[int(piece[3:-1], 16)] = i
                texts.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                pieces[piece] = (i, model.get_score(i))
                texts.append(piece.replace(SPACE, " ").encode())
        return cls(pieces, byte_tokens, texts)

    def merged(self, text: str) -> list[str]:
        """The pieces left after merging neighbours, best score first and leftmost among equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = self.pieces.get(parts[i] + parts[i + 1])
                if found and (best is None or found[1] > best):
                    best, at = found[1], i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]


class Encoder:
    """Search tables for a vocabulary, and what is known of which pieces may follow each other."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        letters = sorted({c for c in vocabulary.pieces if len(c) == 1} - {SPACE})
        known = "".join(re.escape(c) for c in letters)
        inside = any(SPACE in p.lstrip(SPACE) for p in vocabulary.pieces)
        #: Pieces never reach over the start of a word, so words are encoded once each.
        self.words = re.compile(f"[{known}{SPACE}]+|[^{known}{SPACE}]" if inside else f"{SPACE}*[{known}]+|{SPACE}+|[^{known}{SPACE}]")
        self.code = {c: i + 1 for i, c in enumerate([SPACE, *letters])}
        whole = sorted(p for p in vocabulary.pieces if all(c in self.code for c in p) and vocabulary.merged(p) == [p])
        self.names = whole
        self.tokens = np.array([vocabulary.pieces[p][0] for p in whole], np.int32)
        self.sizes = np.array([len(p) for p in whole])
        self.longest = int(self.sizes.max())
        self.matrix = np.zeros((len(whole), self.longest), np.uint32)
        for row, p in enumerate(whole):
            self.matrix[row, :len(p)] = [self.code[c] for c in p]
        self.table = np.zeros(0x110000, np.uint32)
        for c, i in self.code.items():
            self.table[ord(c)] = i
        self.pairs = None
        self.forget()

    def for_task(self) -> Encoder:
        """An encoder with the same search tables, and a memory of its own that goes with it."""
        encoder = copy(self)
        encoder.pairs = np.full(1 << _CACHE_BITS, -1, np.int64)
        encoder.forget()
        return encoder

    def forget(self) -> None:
        """Drop the tokens of all words."""
        self.place, self.bounds, self.stored = {}, np.zeros(1, np.int64), np.zeros(0, np.int32)

    def follows(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging the characters of each two pieces gives these two pieces; answers are remembered."""
        pair = before.astype(np.int64) * len(self.names) + after
        slot = (pair * 0x9E3779B1 >> 7) & ((1 << _CACHE_BITS) - 1)
        kept = self.pairs[slot]
        missing = np.flatnonzero(kept >> 1 != pair)
        if len(missing):
            asked, place = np.unique(pair[missing], return_inverse=True)
            answers = np.zeros(len(asked), np.int64)
            for i, (a, b) in enumerate(zip((asked // len(self.names)).tolist(), (asked % len(self.names)).tolist())):
                answers[i] = self.vocabulary.merged(self.names[a] + self.names[b]) == [self.names[a], self.names[b]]
            kept = kept.copy()
            kept[missing] = asked[place] * 2 + answers[place]
            self.pairs[slot[missing]] = kept[missing]
        return (kept & 1).astype(bool)

    def suffix_array(self, codes: np.ndarray) -> np.ndarray:
        """Positions in order of the text that follows them, as far as the longest piece reaches."""
        rank, reach = codes.astype(np.uint64), 1
        while True:
            after = np.zeros(len(rank), np.uint64)
            after[:-reach] = rank[reach:] + np.uint64(1)
            keys = rank << np.uint64(32) | after
            order = np.argsort(keys)
            reach *= 2
            if reach >= self.longest:
                return order
            new = np.ones(len(keys), np.uint64)
            new[1:] = keys[order[1:]] != keys[order[:-1]]
            rank = np.empty(len(keys), np.uint64)
            rank[order] = np.cumsum(new)

    def occurrences(self, codes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece, the range of the suffix array whose suffixes begin with it."""
        ends = []
        for past in (False, True):
            low, high = np.zeros(len(self.names), np.int64), np.full(len(self.names), len(order))
            while True:
                open_ = np.flatnonzero(low < high)
                if not len(open_):
                    break
                middle = (low[open_] + high[open_]) // 2
                right, same = np.zeros(len(open_), bool), np.ones(len(open_), bool)
                for k in range(self.longest):
                    rows = np.flatnonzero(same & (k < self.sizes[open_]))
                    if not len(rows):
                        break
                    there, here = codes[order[middle[rows]] + k], self.matrix[open_[rows], k]
                    right[rows[there < here]] = True
                    same[rows[there != here]] = False
                right |= same & past
                low[open_[right]] = middle[right] + 1
                high[open_[~right]] = middle[~right]
            ends.append(low)
        return ends[0], ends[1]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in a row, and where each word's tokens begin and end."""
        text = "\0".join(words) + "\0" * (self.longest + 1)
        codes = self.table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes + 1) - sizes - 1
        order = self.suffix_array(codes)
        low, high = self.occurrences(codes, order)
        count = high - low
        piece = np.repeat(np.arange(len(count), dtype=np.int32), count)
        start = order[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
        origin = np.repeat(begins, sizes + 1)
        end = start + self.sizes[piece]
        offset = end - origin[start]
        by_place = np.argsort(offset.astype(np.uint16) if offset.max(initial=0) < 65536 else offset, kind="stable")
        start, piece, end = start[by_place], piece[by_place], end[by_place]
        cuts = np.searchsorted(offset[by_place], np.arange(1, offset.max(initial=0) + 2))
        last = np.full(len(codes) + 1, -1, np.int32)
        for a, b in zip(cuts[:-1], cuts[1:]):
            first = start[a:b] == origin[start[a:b]]
            holds = first.copy()
            later = np.flatnonzero(~first)
            later = later[last[start[a:b][later]] >= 0]
            holds[later] = self.follows(last[start[a:b][later]], piece[a:b][later])
            last[end[a:b][holds]] = piece[a:b][holds]
        return self._trace(last, begins, begins + sizes)

    def _trace(self, last: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the pieces back from the end of every word."""
        word, at, steps = np.arange(len(ends)), ends.copy(), []
        while len(word):
            piece = last[at]
            steps.append((word, piece, at))
            at = at - self.sizes[piece]
            more = at > begins[word]
            word, at = word[more], at[more]
        word, piece, at = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(at, kind="stable")
        return self.tokens[piece[order]], np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(ends)))])

    def _learn(self, words: list[str]) -> None:
        """Encode words and keep their tokens."""
        spelled = [w for w in words if w[0] in self.code]
        other = [w.encode("utf-8", "surrogatepass") for w in words if w[0] not in self.code]
        tokens, bounds = self.encode_words(spelled) if spelled else (np.zeros(0, np.int32), np.zeros(1, np.int64))
        spelt_out = np.array([self.vocabulary.byte_tokens[b] for b in b"".join(other)], np.int32)
        bounds = np.concatenate([bounds, bounds[-1] + np.cumsum([len(x) for x in other], dtype=np.int64)])
        for w in (*spelled, *(x.decode("utf-8", "surrogatepass") for x in other)):
            self.place[w] = len(self.place)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
        self.stored = np.concatenate([self.stored, tokens, spelt_out])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; characters outside the vocabulary become the tokens of their bytes."""
        rows = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = dict.fromkeys(chain.from_iterable(rows))
        new = [w for w in words if w not in self.place]
        if len(self.place) + len(new) > _KEPT_WORDS:
            new = list(words)
            self.forget()
        for start in range(0, len(new), _INDEXED_WORDS):
            self._learn(new[start:start + _INDEXED_WORDS])
        number = np.fromiter(map(self.place.__getitem__, chain.from_iterable(rows)), np.int64, sum(map(len, rows)))
        count = self.bounds[number + 1] - self.bounds[number]
        ends = np.concatenate([[0], np.cumsum(count)])
        tokens = self.stored[np.arange(ends[-1]) + np.repeat(self.bounds[number] - ends[:-1], count)]
        return np.split(tokens, ends[np.cumsum([len(r) for r in rows])[:-1]]) if rows else []

    def decode(self, tokens: np.ndarray) -> str:
        """The text of some tokens, without the space that encoding puts before the first word."""
        data = b"".join(map(self.vocabulary.texts.__getitem__, tokens.tolist()))
        return (data[1:] if data[:1] == b" " else data).decode("utf-8", "replace")


def with_tokens(documents: DataFrame, vocabulary: Vocabulary, name: str = "encoded", text: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """Add a struct ``name``: the tokens of each text, and whether decoding them restores it.

    A null or empty text has no tokens.  Only texts that contain the vocabulary's own space mark
    are not restored: it decodes as a space.  A column called ``name`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def prepare():
        encoder = shared.value.for_task()

        def function(texts: pa.Array) -> pa.Array:
            tokens, restored, group, size = [], [], [], 0
            for value in [*texts.fill_null(""), None]:
                if value is None or (group and size + len(value.as_py()) > SLICE_CHARS):
                    found = encoder.encode(group)
                    restored += [encoder.decode(x) == t for x, t in zip(found, group)]
                    tokens += found
                    group, size = [], 0
                if value is not None:
                    group.append(value.as_py())
                    size += len(group[-1])
            bounds = np.cumsum([0, *map(len, tokens)])
            flat = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32())),
                                               pa.array(restored, pa.bool_())], ["tokens", "restored"])
        return function

    return map_texts(documents, text, name, StructType.fromDDL("r " + RESULT)[0].dataType, prepare, keep)


def token_job(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, with a round-trip check.

    ``model`` is a byte-pair SentencePiece model file, by default piece_bpe_32k.model in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = with_tokens(read_table(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"])
    return found.selectExpr("doc_id", "cast(size(encoded.tokens) as bigint) as n_tokens", "encoded.tokens as tokens", "encoded.restored as restored")
