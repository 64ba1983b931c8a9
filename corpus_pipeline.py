"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last return only the
columns of `documents`. Handling of nulls, duplicates and empty tables is documented on each operator.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import DOCUMENT_COLUMNS, read_table
from starloom.llm.language import identify_language, train_language_model
from starloom.llm.line_chunks import remove_repeated_chunks
from starloom.llm.mixing import mix_sources
from starloom.llm.packing import assemble_sequences, pack_documents
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.tokenizer import token_count
from starloom.runtime import get_shared_dir
from starloom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identification model on the labelled documents and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. If no document is labelled, the result is empty.
    """
    return (
        identify_language(docs, train_language_model(docs))
        .filter("accepted")
        .select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first, and recompute `n_chars`. Drop documents that this leaves blank."""
    cleaned_df = remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance the sources at the same total token count. Upsampled documents repeat with the same id."""
    tokens_with_separator = token_count(spark, F.col("text")) + 1
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), tokens_with_separator).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their ids and positions."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    run_dir = f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences, as Parquet"
    )
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.source)).write.parquet(
        options.output
    )
