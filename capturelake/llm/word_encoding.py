"""Byte-level BPE encoding and decoding with a table of distinct words.

Such vocabularies merge characters inside a word only, so a text's tokens are those of its words in a
row.  Each task splits its texts and keeps a table of their distinct words.  A word is encoded when it
first occurs, and decoded again by looking its token ids up in the table of pieces.  The positions of
the words in the texts then take ids and bytes from the table.  Nothing is shuffled: most distinct
words are rare and occur in one task only, so a table for all tasks would move more data than it saves.
"""

from __future__ import annotations

import json
import os
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capturelake.llm.texts import Ragged, byte_alphabet, lists, map_texts
from capturelake.sources.tables import read_table

#: Distinct words that a task keeps; beyond it, the table starts afresh.
_KEPT_WORDS = 200_000
#: Words that the library encodes at once: its results take a few thousand bytes a word until they are copied.
_ENCODED_WORDS = 4_000


class WordVocabulary:
    """A byte-level vocabulary file of the library tokenizers, and how it splits texts into words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.model = file.read()
        rules = json.loads(self.model)
        split, added = rules["pre_tokenizer"], rules["added_tokens"]
        if (rules["normalizer"] or split["type"] != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level vocabularies can be encoded word by word")
        tokens = Tokenizer.from_str(self.model)
        self.added = {t["content"]: t["id"] for t in added}
        alphabet = byte_alphabet()
        names = [tokens.id_to_token(i) or "" for i in range(max(tokens.get_vocab().values()) + 1)]
        self.pieces = [name.encode() if name in self.added else bytes(map(alphabet.__getitem__, name)) for name in names]
        # The library may know fewer letters and digits than the module regex: those that it leaves with a "!" are symbols to it.
        signs = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
        words = tokens.pre_tokenizer.pre_tokenize_str("".join(" !" + c for c in signs))
        ends = {end for _, (_, end) in words}
        self.symbols = {c for i, c in enumerate(signs) if 3 * i + 2 not in ends}

    def splitter(self):
        """A function from a text to its words."""
        def words(letter: str, digit: str) -> regex.Pattern:
            return regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+")

        usual = words(r"\p{L}", r"\p{N}")
        # A class without thousands of characters is slow, so only texts that have some of them are split with it.
        exact = words(*(rf"[\p{{{kind}}}--[{''.join(self.symbols)}]]" for kind in "LN")) if self.symbols else usual
        mark = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")

        def split(text: str) -> list[str]:
            word = usual if text.isascii() or self.symbols.isdisjoint(text) else exact
            if not any(added in text for added in self.added):
                return word.findall(text)
            return [w for i, part in enumerate(mark.split(text)) for w in ([part] if i % 2 else word.findall(part))]
        return split


class WordTable:
    """The distinct words seen so far, with their token ids and the bytes that these decode to."""

    def __init__(self, vocabulary: WordVocabulary):
        from tokenizers import Tokenizer

        # Spark gives a task one core, so the library needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.split = vocabulary.splitter()
        self.model = Tokenizer.from_str(vocabulary.model)
        self.model.no_truncation()
        self.model.no_padding()
        self.pieces = Ragged(np.uint8)
        self.pieces.add(np.frombuffer(b"".join(vocabulary.pieces), np.uint8), np.array([len(p) for p in vocabulary.pieces]))
        self._forget()

    def _forget(self) -> None:
        self.place, self.tokens, self.data = {}, Ragged(np.int32), Ragged(np.uint8)

    def _learn(self, words: list[str]) -> None:
        ids = [e.ids for e in self.model.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.array([len(x) for x in ids])
        ids = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
        data, bounds = self.pieces.take(ids)
        self.tokens.add(ids, sizes)
        self.data.add(data, np.diff(bounds[np.concatenate([[0], np.cumsum(sizes)])]))
        for word in words:
            self.place[word] = len(self.place)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text, and the text that they decode to."""
        rows = [self.split(t) if t else [] for t in texts.to_pylist()]
        words = dict.fromkeys(chain.from_iterable(rows))
        new = [w for w in words if w not in self.place]
        if len(self.place) + len(new) > _KEPT_WORDS:
            self._forget()
            new = list(words)
        for start in range(0, len(new), _ENCODED_WORDS):
            self._learn(new[start:start + _ENCODED_WORDS])
        cuts = np.cumsum([0, *map(len, rows)])
        numbers = np.fromiter(map(self.place.__getitem__, chain.from_iterable(rows)), np.int64, cuts[-1])
        (tokens, token_ends), (data, data_ends) = self.tokens.take(numbers), self.data.take(numbers)
        data, at = data.tobytes(), data_ends[cuts].tolist()
        decoded = [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]
        spelled, at = memoryview(tokens.astype("<u4").tobytes()), (4 * token_ends[cuts]).tolist()
        digests = [sha256(spelled[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
        return pa.StructArray.from_arrays([lists(tokens, token_ends[cuts]), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                                          ["tokens", "digest", "decoded"])


def encoded_and_decoded(documents: DataFrame, vocabulary: WordVocabulary, name: str = "encoded", text: str = "text",
                        keep: list[str] | None = None) -> DataFrame:
    """Add a struct ``name``: the ``tokens`` of each text, their ``digest``, and the text that they are ``decoded`` to.

    The digest is the SHA-256 of the ids as little-endian 32-bit numbers, so encodings can be compared
    without reading the tokens.
    A null or empty text has no tokens and decodes to an empty text.  Strings of special tokens become
    these tokens, as the library does by default.  ``keep`` lists the columns to return beside the
    result (all by default); a column called ``name`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    result = StructType.fromDDL("r struct<tokens:array<int>,digest:string,decoded:string>")[0].dataType
    return map_texts(documents, text, name, result, lambda: WordTable(shared.value).encode, keep)


def word_encoding_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to.

    ``path`` is the vocabulary file, by default byte_bpe_50k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    vocabulary = WordVocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = encoded_and_decoded(read_table(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"])

    return found.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.size("encoded.tokens").cast("bigint").alias("n_tokens"),
                        F.col("encoded.digest").alias("ids_sha256"), F.sha2("encoded.decoded", 256).alias("decoded_sha256"))
