"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``sf_dir``
is the folder of the stored tables. The stages before the last return the
columns of ``documents``, so any of them can be left out or run again from
the written result of the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import line_dedup, mixing, ngram_join, packing, toxicity
from salesmart.llm.jobs import ranks_file
from salesmart.llm.storage import stored
from salesmart.llm.text import BLANK, SPACE_CHAR, word_count
from salesmart.operators.joins import split_by_keys
from salesmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not call toxic."""
    labelled = toxicity.labelled_rows(read_table(spark, sf_dir, "documents"),
                                      read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs, labelled)
    return scored.where(~F.col("toxic")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    cut = line_dedup.without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.

    Rows are told apart by a number of their own, as some may share a doc_id
    or have none; those without one come last.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = ngram_join.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(
        numbered.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first"))
    later = stored(members.join(first, "component_id").where(F.col("_row") != F.col("first._row"))
                   .select(F.col("_row").alias("_later")), "later-documents")
    # Only texts that may have to go are shuffled.
    kept, others = split_by_keys(numbered, "_row", later)
    others = others.join(later, F.col("_row") == F.col("_later"), "left_anti")
    return kept.unionByName(others).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and as far as the mix takes them.

    A document taken more than once has a row for each time; the last one may
    hold only the first words. Rows that share a doc_id, source and size are
    all taken as far as the least taken of them.
    """
    same = ["doc_id", "source", "_size"]
    mix = mixing.mix_sources(docs).withColumnRenamed("size", "_size")
    taken = (mix.groupBy(*same).agg(F.min("taken").alias("_taken")).where("_taken > 0")
             .select(*[F.col(c).alias(f"_of_{c}") for c in same], "_taken"))
    # Each piece is a word with the white space behind it, so line breaks stay.
    pieces = F.split(F.ltrim("text", F.lit(BLANK)), rf"(?<={SPACE_CHAR})(?!{SPACE_CHAR})")
    copies = F.explode(F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1))
    sized = docs.withColumn("_size", word_count("text"))
    matched = F.lit(True)
    for c in same:
        matched = matched & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    rows = (sized.join(taken, matched).withColumn("_copy", copies)
            .withColumn("_left", (F.col("_taken") - F.col("_copy") * F.col("_size")).cast("int")))
    text = F.when(F.col("_left") >= F.col("_size"), F.col("text")).otherwise(
        F.rtrim(F.array_join(F.slice(pieces, F.lit(1), F.greatest("_left", F.lit(0))), ""), F.lit(BLANK)))
    return (rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
