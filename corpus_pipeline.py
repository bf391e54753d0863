"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept. ``run`` writes every stage's result to
the shared folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm.language_id import identify_language
from tremora.llm.packing import pack_documents
from tremora.llm.queries import tokenizer_file, toxicity_labels
from tremora.llm.shingle_join import near_duplicate_texts
from tremora.llm.tables import stored
from tremora.llm.toxicity import TOXIC, score_toxicity
from tremora.sources.tables import read_table


def _kept(docs: DataFrame, judge: Callable[[DataFrame, dict[str, str]], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` that ``judge`` finds good; it sees neutral names, so none can clash."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.toDF(*names.values()), names)
    return judged.where(condition).select(*names.values()).toDF(*names)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: without any letter, or unlike all languages that are labelled.

    Without labels there is nothing to compare with, and all documents with letters are kept.
    """

    def judge(rows: DataFrame, names: dict[str, str]) -> DataFrame:
        return identify_language(rows, names["doc_id"], names["text"], names["lang"], learn=F.lit(True))

    return _kept(docs, judge, "fits")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like those labelled toxic."""
    known = toxicity_labels(docs, read_table(spark, sf_dir, "labels"))

    def judge(rows: DataFrame, names: dict[str, str]) -> DataFrame:
        return score_toxicity(rows, names["doc_id"], names["text"], known)

    return _kept(docs, judge, f"score < {TOXIC}")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% or more of its 5-word sequences."""
    groups = near_duplicate_texts(docs, "doc_id", "text", width=5, percent=80)
    first = groups.where(F.col("id").eqNullSafe(F.col("component"))).select(F.col("id").alias("first_of_group")).distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["first_of_group"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 2,048 tokens."""
    return pack_documents(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=2048)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
