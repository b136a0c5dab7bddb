"""Quality rules for documents, in built-in expressions only.

Length and repetition rules come first.  Then the document's distribution over character classes and
over frequent function words is compared with that of each language by Jensen-Shannon distance: text
that is far from every language is markup, shouting, tables or noise.  The language references are
the mean distributions of the documents marked with that language, so they fit any corpus.  The
frequent words of languages without a list here are counted in the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capturelake.llm.stored import stored
from capturelake.llm.texts import column
from capturelake.sources.tables import read_table

#: The most frequent function words of each language.
FUNCTION_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
}
#: Character classes; all other characters form one more.
CLASSES = (r"[a-z]", r"[A-Z]", r"[0-9]", r"[\x20\x09-\x0D]", r"[.,;:!?'()-]", r"[\x21-\x7E]")
SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = "[^#*$%&|<>]+"

LEAST_WORDS = 20
#: Words counted as frequent in a language without a list.
FREQUENT = 12
#: Percent of the words that may lie in repeated windows of eight words.
REPEATED_PERCENT = 30
WINDOW = 8
#: Largest distances to the nearest language.
CLASS_DISTANCE, WORD_DISTANCE = 0.24, 0.29
#: Documents with fewer characters, or words, are too short for that comparison.
CLASS_LEAST_CHARS, WORD_LEAST_WORDS = 100, 60


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE, -1), lambda w: w != "")


def class_counts(text: Column) -> Column:
    """Characters of each class, a character counting for the first class that has it, and then the rest."""
    left, counts = text, []
    for name in CLASSES:
        rest = F.regexp_replace(left, name + "+", "")
        counts.append(F.length(left) - F.length(rest))
        left = rest
    return F.array(*counts, F.length(left)).cast("array<double>")


def function_words() -> list[str]:
    return sorted({w for x in FUNCTION_WORDS.values() for w in x})


def _paired(values: Column, distance: int) -> Column:
    """Hashes of each value with the one ``distance`` further on."""
    count = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(F.slice(values, 1, count), F.slice(values, distance + 1, count), lambda a, b: F.xxhash64(a, b))


def text_measures(documents: DataFrame, keep: list[str], text: str = "text", more_words: str | None = None) -> DataFrame:
    """The columns ``keep`` and what the rules need to know of each text; a null text is empty.

    Windows of eight words are hashed by pairing hashes of one, two and four words.  Only texts in
    which a window recurs are then sorted by hash to find which words the repeated windows cover.
    ``more_words`` may name a column with words to count after the function words; null is none.
    """
    content = F.coalesce(column(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(content, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = documents.select(*[column(c).alias(c) for c in keep], content.alias("_text"), words_of(content).alias("_words"), lines.alias("_lines"),
                            *([F.coalesce(column(more_words), F.array().cast("array<string>")).alias("_more")] if more_words else []))
    # each step reads a column, since an expression inside a function over arrays is computed per element
    rows = rows.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("_two", _paired(F.col("_one"), 1)).withColumn("_four", _paired(F.col("_two"), 2)).withColumn("_windows", _paired(F.col("_four"), 4))
    names = function_words()
    wanted = (lambda w: w.isin(names) | F.array_contains("_more", w)) if more_words else (lambda w: w.isin(names))
    rows = rows.withColumn("_frequent", F.filter(F.transform("_words", F.lower), wanted))
    common = F.transform(F.concat(F.lit(names), "_more") if more_words else F.lit(names), lambda name: F.size("_frequent") - F.size(F.array_remove("_frequent", name)))
    recurs = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(recurs, placed).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    less = F.greatest(F.size("_placed") - 1, F.lit(0))
    same = F.zip_with(F.slice("_placed", 1, less), F.slice("_placed", 2, less),
                      lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    rows = rows.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(same))))
    less = F.greatest(F.size("_starts") - 1, F.lit(0))
    covered = F.aggregate(F.zip_with(F.slice("_starts", 1, less), F.slice("_starts", 2, less), lambda a, b: F.least(b - a, F.lit(WINDOW))),
                          F.lit(0), lambda n, x: n + x) + F.when(F.size("_starts") > 0, WINDOW).otherwise(0)
    long = lambda value, name: value.cast("long").alias(name)
    return rows.select(
        *[column(c) for c in keep], long(F.size("_words"), "n_words"), long(F.length(F.array_join("_words", "")), "word_chars"),
        long(F.length(F.regexp_replace("_text", NOT_SYMBOLS, "")), "n_symbols"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines")), "n_dup_lines"), long(covered, "n_repeat_words"),
        class_counts(F.col("_text")).alias("classes"), common.cast("array<double>").alias("common"))


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1.0)))


def distance(p: Column, q: list[float] | Column) -> Column:
    """Jensen-Shannon distance, from 0 (equal) to 1 (nothing in common), of two distributions over the same bins."""
    part = lambda x, mean: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    terms = F.zip_with(p, q if isinstance(q, Column) else F.lit(q), lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda n, x: n + x) / 2, F.lit(0.0)))


def language_references(measures: DataFrame, lang: str = "lang") -> dict[str, tuple[list[float], list[float]]]:
    """For each known language that occurs, the mean shares of character classes and of words."""
    known = measures.where(column(lang).isin(*FUNCTION_WORDS) & (F.col("n_words") >= LEAST_WORDS))
    mean = lambda name: F.array(*[F.avg(F.col(name)[i]) for i in range(_bins(name))]).alias(name)
    return {r[0]: (r[1], r[2]) for r in known.groupBy(column(lang)).agg(mean("classes_share"), mean("common_share")).collect()}


def frequent_words(documents: DataFrame) -> DataFrame:
    """(lang, words) for each language of ``documents`` (lang, text) that has no list: its most frequent words."""
    listed = function_words()
    words = documents.where(_unlisted()).select("lang", F.explode(F.transform(words_of(F.col("text").cast("string")), F.lower)).alias("word"))
    counts = words.where(~F.col("word").isin(listed)).groupBy("lang", "word").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("place", place).where(F.col("place") <= FREQUENT)
    return top.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("words"))


def own_references(measures: DataFrame) -> DataFrame:
    """(lang, own_classes, own_common) for each language without a list, from the shares in its documents.

    Character classes take the median, since a few documents in another script would move the mean
    of one that has nearly all characters in one class.
    """
    def typical(name: str, own: str, middle: Column) -> DataFrame:
        shares = measures.where(_unlisted() & (F.col("n_words") >= LEAST_WORDS)).select("lang", F.posexplode(name).alias("place", "share"))
        found = shares.groupBy("lang", "place").agg(middle.alias("share"))
        found = found.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "share"))), lambda x: x["share"]).alias("all"), F.sum("share").alias("total"))
        return found.select("lang", F.transform("all", lambda x: x / F.col("total")).alias(own))
    return typical("classes_share", "own_classes", F.percentile_approx("share", 0.5)).join(typical("all_share", "own_common", F.avg("share")), "lang")


def _unlisted() -> Column:
    """Whether a row is marked with a language that has no list of function words."""
    return F.col("lang").isNotNull() & (F.col("lang") != "") & ~F.col("lang").isin(*FUNCTION_WORDS)


def _bins(name: str) -> int:
    return 1 + len(CLASSES if name.startswith("classes") else function_words())


def quality_verdicts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Measures, distances and verdict for each document.

    ``base_failed``: too few words, or too many of them in repeated windows.  ``kept``: otherwise
    near enough in both distributions to its own language or one with a list.  A document passes a
    comparison for which it is too short, and both if its language has no reference, as no document
    marked with it has enough words.  One marked with no language is compared with those that have a
    list, and passes if none of them occurs.  A null text is empty.
    """
    renamed = documents.select(column(doc_id).alias("doc_id"), column(lang).alias("lang"), column(text).alias("text"))
    others = not renamed.where(_unlisted()).select("lang").isEmpty()
    if others:
        words = stored(frequent_words(renamed), "frequent-words").withColumnRenamed("lang", "of")
        renamed = renamed.join(F.broadcast(words), F.col("lang") == F.col("of"), "left").drop("of")
    rows = text_measures(renamed, ["doc_id", "lang"], more_words="words" if others else None)
    chars = F.aggregate("classes", F.lit(0.0), lambda n, x: n + x)
    rest = lambda counts: F.array(F.col("n_words") - F.aggregate(counts, F.lit(0.0), lambda n, x: n + x))
    share = lambda counts: _shares(F.concat(counts, rest(counts)), F.col("n_words").cast("double"))
    listed = F.slice("common", 1, len(function_words())) if others else F.col("common")
    rows = rows.withColumn("n_chars", chars).withColumn("classes_share", _shares(F.col("classes"), chars)).withColumn("common_share", share(listed))
    if others:
        rows = rows.withColumn("all_share", F.when(_unlisted(), share(F.col("common"))))
    rows = stored(rows.drop("classes", "common"), "quality")
    references = language_references(rows)
    nearest = lambda name, k: F.least(*[distance(F.col(name), r[k]) for r in references.values()], F.lit(1.0)) if references else F.lit(0.0)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("class_distance", nearest("classes_share", 0)).withColumn("word_distance", nearest("common_share", 1))
    unknown = F.lit(False)
    if others:
        own = own_references(rows).withColumnRenamed("lang", "of")
        rows = rows.join(F.broadcast(own), F.col("lang") == F.col("of"), "left")
        unknown = _unlisted() & F.col("of").isNull()
        for name, shares, reference in (("class_distance", "classes_share", "own_classes"), ("word_distance", "all_share", "own_common")):
            own_distance = distance(F.col(shares), F.col(reference))
            rows = rows.withColumn(name, F.when(F.col("of").isNull(), F.col(name)).otherwise(F.least(name, own_distance) if references else own_distance))
    unknown = F.coalesce(unknown, F.lit(False))
    near = unknown | ((F.col("n_chars") < CLASS_LEAST_CHARS) | (F.col("class_distance") <= CLASS_DISTANCE)) & (
        (F.col("n_words") < WORD_LEAST_WORDS) | (F.col("word_distance") <= WORD_DISTANCE))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & near).alias("kept"), "class_distance", "word_distance")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind each verdict."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
