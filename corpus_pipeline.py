"""From raw documents to training tokens, in five stages.

Toxic documents go, one document of each near-duplicate group stays, documents with passages of the
benchmark go, personal data is masked, and what is left is encoded.  Every stage reads the Parquet
files that the one before it wrote, so a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from capturelake.llm.decontamination import without_test_passages
from capturelake.llm.near_duplicates import without_near_duplicates
from capturelake.llm.personal_data import mask_personal_data
from capturelake.llm.piece_encoding import Vocabulary, with_tokens
from capturelake.llm.stored import stored
from capturelake.llm.toxicity import train, without_toxic
from capturelake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones does not find toxic."""
    return without_toxic(docs, train(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_test_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in place of texts, from the SentencePiece model in the folder that TOKENIZER_DIR names."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = with_tokens(docs, vocabulary, "encoded", keep=["doc_id", "lang", "source"])
    return found.select("doc_id", "lang", "source", "encoded.tokens", "encoded.restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
