"""One ``(spark, tables_dir)`` entry point per corpus job.

Each job applies one operator with its production parameters to a whole
stored table (``documents``, ``pages`` or ``embeddings``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import (
    filter_audit, html_text, licenses, line_dedup, mixing, neighbours, ngram_join, packing, passages,
    quality, secrets, toxicity)
from salesmart.sources.tables import read_table


def ranks_file() -> str:
    """Token ranks of the packing tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and adaptive verdict for each document."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the mix."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), ranks_file())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, tables_dir, "pages"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line, exactly or within two edits."""
    return line_dedup.line_report(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of each document."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in each document."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents")).drop("base_spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that are left without passages seen earlier."""
    return passages.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by the classifier chain."""
    docs = read_table(spark, tables_dir, "documents")
    labelled = toxicity.labelled_rows(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs, labelled).select("doc_id", "p_junk", "p_toxic", "toxic")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0").select("vec_id"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.license_report(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes, in every order of the filters."""
    return filter_audit.filter_interactions(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "labels"))
