"""The operators of this subpackage, applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm.byte_bpe import decode_ids, encode_texts
from tremora.llm.language_id import identify_language
from tremora.llm.license_scan import scan_licenses
from tremora.llm.neardup_vectors import near_duplicate_vectors
from tremora.llm.packing import pack_documents
from tremora.llm.page_text import extract_main_text
from tremora.llm.shingle_join import near_duplicate_texts
from tremora.llm.token_counts import count_tokens
from tremora.llm.topk import top_inner_products
from tremora.llm.toxicity import TOXIC, score_toxicity
from tremora.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """The fourth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").where("not exists(embedding, x -> isnan(x) or abs(x) = double('infinity'))")
    scaled = vectors.select("vec_id", F.expr("transform(embedding, x -> cast(floor(256 * cast(x as double)) as bigint))").alias("scaled"))
    found = top_inner_products(scaled, "vec_id", "scaled", F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("neighbour").alias("vec_id"), "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, "text", ranks), "ids", ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_budgets(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds a context of ``limit`` tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(documents, "text", tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their 4-word sequences."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_texts(documents, "doc_id", "text", width=4, percent=85).toDF("doc_id", "n_shingles", "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=2048)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(documents, "doc_id", "text", "lang", learn=~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, "html").withColumn("n_chars", F.length("text").cast("bigint"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents name or quote."""
    return scan_licenses(read_table(spark, data_dir, "documents"), "doc_id", "text")


def toxicity_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, toxic) of the documents that are not held out; toxic is null without a label."""
    return documents.where(~held_out()).select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id", "left")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of documents that are not held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    known = toxicity_labels(documents, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(documents, "doc_id", "text", known)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; ``kept`` marks one of each group."""
    vectors = read_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(vectors, "vec_id", "embedding", least=0.95).toDF("vec_id", "n_links", "component_id", "kept")
