"""Corpus operators applied to the tables of a data folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import (
    byte_pairs,
    language,
    lexical_search,
    mixing,
    packing,
    private_data,
    quality,
    repeated_text,
    similarity_join,
    token_alignment,
    url_filter,
)
from lakemart.session import table_path


def _read(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The word tokenizer, or another file, in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of every document went in sequences of 2,048."""
    return packing.packing_report(_read(spark, sf_dir), tokenizer_file())


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return private_data.private_data_report(_read(spark, sf_dir))


def without_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the removed spans."""
    return repeated_text.remove_repeated_text(_read(spark, sf_dir))


def kept_by_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return quality.quality_report(_read(spark, sf_dir), _read(spark, sf_dir, "labels"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each web page's address is allowed, and by which rule."""
    return url_filter.page_verdicts(_read(spark, sf_dir, "pages"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    docs = _read(spark, sf_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    prototypes = language.language_prototypes(docs.filter(~held_out))
    return language.with_language(docs, prototypes, score="score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similarity_join.similar_groups(_read(spark, sf_dir))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document go into a mix with fixed source weights."""
    return mixing.mixed_documents_report(_read(spark, sf_dir))


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many byte-level tokens every document has, with digests of their ids and of the decoded text."""
    return byte_pairs.encoding_report(_read(spark, sf_dir), tokenizer_file(name="byte_bpe_50k.tiktoken"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_search(_read(spark, sf_dir), _read(spark, sf_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common their links are."""
    return token_alignment.alignment_report(
        _read(spark, sf_dir), tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model"))
