import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest

from capturelake.llm import word_encoding
from capturelake.llm.word_encoding import WordTable, WordVocabulary, encoded_and_decoded, word_encoding_job

PIECES = ["word", "Zürich", " ", "  ", "\n", "\t", "日本語", "🙂🙃", "𝔘𝔫", "…", "don't", "we'll", "<|endoftext|>", "<|endof", "x" * 40, "é", "\r\n",
          "\x00", "12345", "Ⅷ½", "　", "\x85", "࢏", "\U000323b0", "!?"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_and_texts_equal_those_of_the_library(spark, file, tmp_path):
    from tokenizers import Tokenizer

    pick = random.Random(7)
    texts = ["".join(pick.choices(PIECES, k=pick.randrange(1, 12))) for _ in range(800)]
    texts += [None, "", " ", "a  ", "  <|endoftext|>", "the cat sat", "the cat sat", "word " * 50_000, "y" * 5000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    rows.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(file)
    found = word_encoding_job(spark, str(tmp_path), file).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(texts)))
    for text, row in zip(texts, found):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                                  hashlib.sha256(decoded.encode()).hexdigest()), repr(text)[:200]


def test_extra_columns_stay_and_empty_tables_give_none(spark, file):
    vocabulary = WordVocabulary(file)
    rows = spark.createDataFrame([(1, "one two", "kept", 5), (1, "one two", "kept", 5)], "doc_id int, text string, `n.a` string, block int")
    found = encoded_and_decoded(rows, vocabulary).collect()
    assert len(found) == 2 and found[0] == found[1]
    assert (found[0]["n.a"], found[0]["block"], found[0]["text"], found[0]["encoded"]["decoded"]) == ("kept", 5, "one two", "one two")
    assert encoded_and_decoded(rows.limit(0), vocabulary).count() == 0


def test_a_full_word_table_starts_afresh(file, monkeypatch):
    monkeypatch.setattr(word_encoding, "_KEPT_WORDS", 3)
    table = WordTable(WordVocabulary(file))
    for text in ("one two", "two three four", "one two three four five", "five one"):
        found = table.encode(pa.array([text, text]))
        assert found.field("decoded").to_pylist() == [text, text]
        assert len(table.place) <= 5
