"""The text operators on small rows, against direct Python readings of what they compute."""

import re
import zlib
from math import comb

import pytest
from pyspark.sql import functions as F

from capturelake.llm import (decontamination, near_duplicates, personal_data, quality_rules, sharding, site_quality,
                             toxicity)

WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts, **more):
    """Documents numbered from 0, with a column whose name an operator might use itself."""
    rows = [(i, t, "en", "s", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    extra = "".join(f", {k} string" for k in more)
    return spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string{extra}")


def by_id(rows, key="doc_id"):
    return {r[key]: r for r in rows.collect()}


def test_passages_are_found_across_blocks(spark):
    item = " ".join(WORDS[:14])
    docs = documents(spark, ["intro " + item.upper() + ". end", " ".join(WORDS[3:12]), None, "", "Odd, one? odd one", item + " " + item],
                     passages=list("abcdef"))
    items = spark.createDataFrame([(1, item), (1, item), (2, "odd one"), (3, None), (None, "end")], "item_id bigint, text string")
    want = {0: (16, 15, ["1"]), 1: (9, 0, []), 2: (0, 0, []), 3: (0, 0, []), 4: (4, 4, ["2"]), 5: (28, 28, ["1"])}
    for block_bytes in (1 << 20, 60):
        found = by_id(decontamination.find_test_passages(docs, items, "found", block_bytes=block_bytes))
        assert {k: (r["found"]["n_words"], sum(x["end"] - x["first"] for x in r["found"]["ranges"]), sorted(r["found"]["items"]))
                for k, r in found.items()} == want
    left = decontamination.without_test_passages(docs, items)
    assert left.columns == docs.columns and sorted(r["passages"] for r in left.collect()) == ["b", "c", "d"]
    assert decontamination.without_test_passages(docs, items.limit(0)).count() == 6


def brute_links(texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    return [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]


def test_near_duplicates_match_all_pairs(spark):
    base = WORDS[:120]
    edited = [base[:k] + ["x"] + base[k + 1:] for k in range(0, 110, 7)]
    texts = [" ".join(w) for w in (base, *edited, base, WORDS[200:260], WORDS[200:258], ["few", "words"], ["few", "words"])] + ["", None]
    links = brute_links(texts)
    found = by_id(near_duplicates.near_duplicates(documents(spark, texts)))
    assert [found[i]["n_links"] for i in range(len(texts))] == [len(x) for x in links]
    names = list(range(len(texts)))
    for _ in texts:
        names = [min([names[i], *(names[j] for j in x)]) for i, x in enumerate(links)]
    assert [found[i]["class_id"] for i in range(len(texts))] == names
    kept = near_duplicates.without_near_duplicates(documents(spark, texts, class_id=["c"] * len(texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(names))


def test_near_duplicates_of_odd_rows(spark):
    schema = "doc_id bigint, text string"
    rows = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], schema)
    assert sorted((r["class_id"] is None, r["n_links"]) for r in near_duplicates.near_duplicates(rows).collect()) == [
        (False, 2), (False, 2), (False, 2), (True, 0)]
    assert near_duplicates.without_near_duplicates(rows).count() == 2
    assert near_duplicates.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_near_duplicates_under_repeated_ids(spark):
    base = WORDS[:60]
    near, other, alone = (" ".join(w) for w in (base[:-1] + ["x"], base[:-1] + ["y"], WORDS[100:160]))
    rows = spark.createDataFrame([(3, " ".join(base)), (5, near), (5, alone), (6, near), (7, other), (7, other), (8, alone + " z"), (9, near), (9, other)],
                                 "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicates.without_near_duplicates(rows).collect())) == [(3, " ".join(base)), (5, alone)]
    twice = spark.createDataFrame([(5, near), (5, near), (6, other), (7, alone), (7, near)], "doc_id bigint, text string")
    assert sorted((r["doc_id"], r["n_links"]) for r in near_duplicates.near_duplicates(twice).collect()) == [(5, 3), (5, 3), (6, 3), (7, 0), (7, 3)]
    same_id = spark.createDataFrame([(1, near), (1, other)], "doc_id bigint, text string")
    assert near_duplicates.without_near_duplicates(same_id).count() == 1


def test_pruning_keeps_pairs_that_may_reach_the_threshold():
    limits = [near_duplicates.least_matches(n) for n in (25, 50, 100, 150)]
    assert limits == sorted(limits) and all(m < 0.8 * n for m, n in zip(limits, (25, 50, 100, 150))) and limits[-1] > 90


def test_pruning_misses_fewer_pairs_than_banding():
    step, rate, missed, left = near_duplicates.STEP, near_duplicates.SIMILARITY, 0.0, {0: 1.0}
    for compared in range(step, near_duplicates.BANDS * near_duplicates.ROWS + 1, step):
        after: dict[int, float] = {}
        for same, chance in left.items():
            for m in range(step + 1):
                after[same + m] = after.get(same + m, 0.0) + chance * comb(step, m) * rate ** m * (1 - rate) ** (step - m)
        least = near_duplicates.least_matches(compared)
        missed += sum(chance for same, chance in after.items() if same < least)
        left = {same: chance for same, chance in after.items() if same >= least}
    assert missed < (1 - rate ** near_duplicates.ROWS) ** near_duplicates.BANDS


PERSONAL = [  # invented addresses and numbers
    "write to a.b+c@mail.example.org_x@y.example or 10.0.0.300, 10.0.0.30.", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
    "call +1 (202) 555-0143 now", "account GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789; part 123-45-6789" + " " * 60,
    "é" * 5 + " ü@x.de 1.2.3.4.5.6.7.8", "7" * 5000 + " " + "x" * 50000, "", None]


def test_personal_data_spans_and_masks(spark):
    docs = documents(spark, PERSONAL, personal_data=["p"] * len(PERSONAL))
    found = {k: [(s["kind"], (PERSONAL[k] or "")[s["start"]:s["end"]]) for s in r["found"]]
             for k, r in by_id(personal_data.with_personal_data(docs, "found")).items()}
    assert found[0] == [("email", "a.b+c@mail.example.org"), ("email", "_x@y.example"), ("ip", "10.0.0.30")]
    assert found[1] == [("card", "4111 1111 1111 1111")] and found[2] == [("phone", "+1 (202) 555-0143")]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found[3] and len([s for s in found[3] if s[0] == "iban"]) == 1
    assert found[4][0] == ("national_id", "123-45-6789")
    assert found[5] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")] and found[6] == found[7] == found[8] == []
    masked = by_id(personal_data.mask_personal_data(docs))
    assert masked[2]["text"] == "call <phone> now" and masked[8]["text"] is None and masked[0]["personal_data"] == "p"


def test_account_numbers_end_where_their_country_says(spark):
    texts = [  # invented letters with well-known sample numbers
        "IBAN GB82WEST12345698765432 Please pay", "DE89 3704 0044 0532 0130 00 BIC COBADEFF", "to DE89 3704 0044 0532 0130 00 2024",
        "123-45-6789 is my SSN", "123-45-6789 is a part", "NO93 8601 1117 947 AND MORE", "GB82WEST123456987654321"]
    found = by_id(personal_data.with_personal_data(documents(spark, texts), "found"))
    spans = [[texts[i][s["start"]:s["end"]] for s in found[i]["found"] if s["kind"] in ("iban", "national_id")] for i in range(len(texts))]
    german = "DE89 3704 0044 0532 0130 00"
    assert spans == [["GB82WEST12345698765432"], [german], [german], ["123-45-6789"], [], ["NO93 8601 1117 947"], []]


def test_one_more_shard_only_takes_rows(spark):
    docs = documents(spark, [f"text {i}" for i in range(500)]).union(documents(spark, [None, "é", "é"])).union(documents(spark, [None]))
    rows = sharding.shard_slots(docs, 7).collect()
    assert len(rows) == 504 and {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {7}
    for shard in range(7):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 40 < len(slots) < 110
    assert [r["size"] for r in rows if r["text_crc32"] == zlib.crc32("é".encode())] == [18, 18]
    assert sharding.shard_slots(docs.limit(0), 7).count() == 0


def test_quality_rules_measure_and_judge(spark):
    good = "the cat and the dog is in a house that was for it with the bird of the man to the sea " * 1
    texts = [good + " ".join(WORDS[i:i + 40]) for i in range(0, 200, 10)]
    texts += ["<|> ** ## " * 30, "same words come again and again here now " * 9, "short", "a\n \na\nb", "", None]
    found = by_id(quality_rules.quality_verdicts(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    assert found[23]["n_dup_lines"] == 1 and all(found[i]["kept"] for i in range(20)) and not any(found[i]["kept"] for i in range(20, 26))
    assert quality_rules.quality_verdicts(documents(spark, ["x"]).limit(0)).count() == 0


def test_quality_rules_keep_clean_documents_of_any_language(spark):
    # invented word salad in several scripts
    common = "и в не на что он с как это по но из".split()
    russian = [" ".join(w for k in range(40) for w in (common[(i + k) % 12], "слово" + "абвгдежзик"[(i + k) % 10] + "клмнопрсту"[k // 4])) for i in range(12)]
    english = ["the cat and the dog is in a house that was for it with the bird of the man to the sea " + " ".join(WORDS[i:i + 40]) for i in range(12)]
    chinese = ["".join(chr(0x4E00 + (i * 37 + k * k) % 3000) for k in range(300)) + "。" for i in range(3)]
    noise = " ".join("<|>#%d**" % i for i in range(80))
    rows = [(t, lang) for texts, lang in ((russian, "ru"), (english, "en"), (chinese, "zh"), ([noise], "ru"), ([noise], "en"), ([english[0]], "ru")) for t in texts]
    for part in (rows, [x for x in rows if x[1] != "en"]):
        docs = spark.createDataFrame([(i, *x) for i, x in enumerate(part)], "doc_id bigint, text string, lang string")
        found = by_id(quality_rules.quality_verdicts(docs))
        dropped = [part[i] for i in range(len(part)) if not found[i]["kept"]]
        # Text without spaces is one word, which is too few.
        assert [x for x in dropped if x[0] != english[0]] == [x for x in part if x[0] in (noise, *chinese)]
        assert all(found[i]["base_failed"] for i, x in enumerate(part) if x[0] in chinese)
    assert len(found) == len(part)


def test_toxicity_on_held_out_documents(spark):
    texts = [" ".join([*WORDS[i:i + 30], *(["vile"] if i % 3 == 0 else []), *WORDS[i + 30:i + 50]]) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    docs = documents(spark, [*texts, "", None], toxicity=["t"] * 302)
    model = toxicity.train(docs, labels.where("doc_id < 200"))
    scores = by_id(toxicity.score(docs, model, "score"))
    assert all((scores[i]["score"] >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert scores[300]["score"] == scores[301]["score"] < 0.5 and len(model.features) < 100
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    untaught = toxicity.train(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score(docs, untaught, "score").collect()} == {0.5}


def test_site_quality_shrinks_small_sites(spark):
    texts = [" ".join(WORDS[i:i + 50]) if i % 4 else "## $$ ** " * 20 for i in range(200)] + [None]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") == 3, None).when(F.col("doc_id") % 4 == 0, "bad").otherwise("fine"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id bigint, quality int")
    found = by_id(site_quality.site_quality(docs, labels))
    assert len(found) == 201 and all(found[i]["kept"] == (i % 4 > 0) for i in range(200))
    assert found[8]["site_share"] < found[3]["site_share"] < found[1]["site_share"]
    assert {r["evidence"] for r in site_quality.site_quality(docs, labels.limit(0)).collect()} == {0.0}


@pytest.mark.parametrize("repeats", [1, 40])
def test_word_hashes_do_not_depend_on_slices(repeats):
    import numpy as np
    import pyarrow as pa

    from capturelake.llm import texts

    words = texts.Words(texts.WHITE_SPACE)
    long = ("alpha beta  gamma\n" * 4000 + "z" * 9000 + " ") * repeats
    (_, found, bounds), = words.slices(pa.array([long]))
    assert bounds[-1] == len(long.split()) and len(np.unique(found)) == 4


def test_sections_that_equal_their_site_shrink_fully_toward_it(spark):
    groups = spark.createDataFrame([(100.0, good, good / 100) for good in (5.0, 50.0, 95.0) for _ in range(20)], "n double, good double, parent double")
    assert site_quality.shrinkage(groups, F.col("parent")) == 1e4
    assert site_quality.shrinkage(groups, F.lit(0.5)) < 5
