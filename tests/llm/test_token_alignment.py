import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from capturelake.llm import token_alignment
from capturelake.llm.texts import byte_alphabet
from capturelake.llm.token_alignment import Aligner, TokenPairs, alignment_job, aligned, with_link_counts

PIECES = ["word", "Zürich", " ", "  ", "\n", "\t", "日本語", "🙂🙃", "𝔘𝔫", "…", "don't", "<|endoftext|>", "</s>", " ", "x" * 40, "éé", "\r\n", "\x00",
          "12345", "a,b;c|d", "　", "ﬁ", "İ", "\U000323b0"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts, files):
    """Tokens of whole texts, with ends from the bytes of each token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, alphabet = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_alphabet()
    a.encode_special_tokens = True
    rows = []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        data = [[bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
                [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in data):
            rows.append(([], [], []))
            continue
        ends = [list(accumulate(map(len, x))) for x in data]
        groups, links, last = [], [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            now = [bisect_left(e, cut) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, ids[k][last[k]:now[k]])) for k in range(2)))
            links.append((ids[0][now[0] - 1], ids[1][now[1] - 1]))
            last = now
        rows.append((ids, groups, links))
    count = Counter(link for _, _, links in rows for link in links)
    best = {}
    for (_, second), n in count.items():
        best[second] = max(best.get(second, 0), n)
    return [(len(ids[0]) if ids else 0, len(ids[1]) if ids else 0, len(groups), len(links), sum(count[x] == best[x[1]] for x in links),
             sum(count[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for ids, groups, links in rows]


def test_alignment_equals_whole_texts_by_hand(spark, files, tmp_path):
    pick = random.Random(5)
    texts = ["".join(pick.choices(PIECES, k=pick.randrange(1, 12))) for _ in range(600)]
    texts += [None, "", " ", "a ", " a", "a  ", "a \n b", "with ▁ mark", "the cat sat on the mat", "the cat sat on the mat", "ab " * 30_000]
    texts += ["word,\nNext. end\n", "it's,don't", "a.\n\nb", "one,▁two. three", ",\na", "x\ny  z.\n "]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_links string")
    rows.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment_job(spark, str(tmp_path), *files).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(texts)))
    expected = by_hand(texts, files)
    for text, row, right in zip(texts, found, expected):
        assert tuple(row)[1:] == right, repr(text)[:200]
    assert sum(1 for r in expected if r[0]) > 500


def test_extra_columns_stay_and_empty_tables_give_none(spark, files):
    pairs = TokenPairs(*files)
    rows = spark.createDataFrame([(1, "one two", "kept")], "doc_id int, text string, `n.a` string")
    row = aligned(rows, pairs).first()
    assert row["n.a"] == "kept" and row["text"] == "one two" and row["aligned"]["n_groups"] == 2
    empty = aligned(rows.limit(0), pairs).select("doc_id", "aligned.links")
    assert with_link_counts(empty, pairs).count() == 0


@pytest.fixture
def learned(monkeypatch):
    """The words that aligners encode, in order."""
    words, learn = [], Aligner._learn

    def noted(self, new):
        words.extend(new)
        learn(self, new)

    monkeypatch.setattr(Aligner, "_learn", noted)
    return words


def test_words_at_hand_stay_when_the_memory_is_full(files, learned, monkeypatch):
    monkeypatch.setattr(token_alignment, "_KEPT_WORDS", 3)
    pairs = TokenPairs(*files)
    aligner = Aligner(pairs)
    aligner.align(pa.array(["one two three"]))
    found = aligner.align(pa.array(["two four five", "four"]))
    assert learned == [" one", " two", " three", " four", " five"]
    assert found.equals(Aligner(pairs).align(pa.array(["two four five", "four"])))
    assert aligner.align(pa.array(["three, one"])).equals(Aligner(pairs).align(pa.array(["three, one"])))
