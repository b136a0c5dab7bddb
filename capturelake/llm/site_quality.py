"""Quality classifier that combines a document's own evidence with what is known of its site.

A logistic model turns simple text measures into evidence for each document.  The share of good
documents is then estimated per site and per section of a site.  A group with few documents is
shrunk toward its parent: sections toward their site, sites toward the whole corpus.  How strongly
depends on how much groups differ, which is estimated from the data (empirical Bayes).  A document's
own evidence is left out of the share that it is judged with.
"""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.stored import stored
from capturelake.llm.texts import column
from capturelake.sources.tables import read_table

MEASURES = ("log_words", "word_length", "capitals", "symbols", "digits", "distinct_words", "repeated_lines")
SPACE = r"[\x20\x09-\x0D]+"


def measures(text: Column) -> list[Column]:
    """Simple measures of a text, each on a scale of about 0 to 10."""
    words = F.filter(F.split(text, SPACE, -1), lambda w: w != "")
    lines = F.split(text, "\n", -1)
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / chars
    count = F.greatest(F.size(words), F.lit(1))
    values = (F.log1p(F.size(words)), F.length(F.array_join(words, "")) / count, 10 * share("[^A-Z]+"), 10 * share("[^#*$%&|<>]+"),
              10 * share("[^0-9]+"), 10 * F.size(F.array_distinct(words)) / count, 10 * (1 - F.size(F.array_distinct(lines)) / F.size(lines)))
    return [v.cast("double").alias(name) for v, name in zip(values, MEASURES)]


def log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def shrinkage(groups: DataFrame, share: Column) -> float:
    """How many documents' worth of evidence the parent's share counts for.

    ``groups`` has the documents ``n`` and good documents ``good`` of each group, and ``share`` is that
    of its parent.  What the groups' shares vary around it beyond chance is the real variance, by the
    method of moments.
    """
    row = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - share, 2)), F.count("*"), F.sum("n"), F.avg(share * (1 - share))).first()
    chance = row[3] or 0.0
    between = (row[0] - (row[1] - 1) * chance) / max(row[2] - row[1], 1) if row[2] else 0
    return min(max(chance / between - 1, 1.0), 1e4) if between > 0 else 1e4


def site_quality(documents: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, evidence, site_share, section_share, score, kept) for each document.

    ``labels`` (doc_id, quality: 1 good, 0 bad) teach the text model.  ``evidence`` is the text's
    log-odds beyond the share of good labels, ``score`` the probability that the document is good.
    Null sites and sections are groups of their own, null texts are empty.  With no labels, or only
    one kind, texts carry no evidence and all scores are equal.
    """
    content = F.coalesce(column(text).cast("string"), F.lit(""))
    rows = stored(documents.select(column(doc_id).alias("doc_id"), column(site).cast("string").alias("site"),
                                   column(section).cast("string").alias("section"), *measures(content)), "measures")
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    taught = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(rows.join(known, "doc_id"))
    n, good = taught.agg(F.count("*"), F.sum("quality")).first()
    share = (good or 0) / n if n else 0.5
    if n and 0 < share < 1:
        model = LogisticRegression(labelCol="quality", regParam=0.001).fit(taught)
        weights = zip(MEASURES, model.coefficients.toArray().tolist())
        evidence = sum((F.col(name) * w for name, w in weights), F.lit(float(model.intercept) - log(share / (1 - share))))
    else:
        share, evidence = min(max(share, 0.01), 0.99), F.lit(0.0)
    rows = rows.withColumn("evidence", evidence).withColumn("own", 1 / (1 + F.exp(-F.col("evidence") - log(share / (1 - share)))))

    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("own").alias("good")).checkpoint()
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good")).checkpoint()
    total = sites.agg(F.sum("site_good") / F.sum("site_n")).first()[0] or share
    site_weight = shrinkage(sites.select(F.col("site_n").alias("n"), F.col("site_good").alias("good")), F.lit(float(total)))
    groups = sections.join(sites.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of"))).select(
        F.col("site").alias("g_site"), F.col("section").alias("g_section"), "n", "good", "site_n", "site_good")
    section_weight = shrinkage(groups, F.col("site_good") / F.col("site_n"))
    joined = rows.join(groups, F.col("site").eqNullSafe(F.col("g_site")) & F.col("section").eqNullSafe(F.col("g_section")))
    site_share = (F.col("site_good") - F.col("own") + site_weight * total) / (F.col("site_n") - 1 + site_weight)
    joined = joined.withColumn("site_share", site_share)
    section_share = (F.col("good") - F.col("own") + section_weight * F.col("site_share")) / (F.col("n") - 1 + section_weight)
    joined = joined.withColumn("section_share", section_share)
    score = 1 / (1 + F.exp(-F.col("evidence") - log_odds(F.col("section_share"))))
    return joined.select("doc_id", "evidence", "site_share", "section_share", score.alias("score"), (score >= 0.5).alias("kept"))


def site_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good, from its text, its source, and its language within the source."""
    return site_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
