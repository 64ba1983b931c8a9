"""Query entry points. Each runs one operator on a full table in a corpus directory, as it would run in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table
from starloom.llm.language import identify_language, train_language_model
from starloom.llm.line_chunks import remove_repeated_chunks
from starloom.llm.mixing import mix_sources
from starloom.llm.neighbours import cluster_embeddings
from starloom.llm.packing import pack_documents
from starloom.llm.repeats import remove_repeated_substrings
from starloom.llm.simhash import simhash_groups
from starloom.llm.token_counts import count_section_tokens, default_sections
from starloom.llm.tokenizer import token_count
from starloom.llm.url_rules import RULE_SCHEMA, apply_url_rules
from starloom.operators.columns import create_literal_df

# Each rule is (host, path, verdict).
CRAWL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs.drop("lang"), model).drop("text")


def line_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the chunks of consecutive lines that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token training sequences and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether the crawl rules allow or block each page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_literal_df(spark, CRAWL_RULES, RULE_SCHEMA)
    ).drop("url")


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's first sentence, body and closing line."""
    return count_section_tokens(
        read_table(spark, sf_dir, "documents"), default_sections(F.col("text"))
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster, and whether it is kept as the representative."""
    return cluster_embeddings(read_table(spark, sf_dir, "embeddings"), threshold=0.95)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample documents to balance the sources, using the corpus's total token count as the budget."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, token_count(spark, F.col("text")) + 1).drop("text")


def repeated_substring_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the bytes removed from each document by substring deduplication, with a SHA-256 of the remainder.

    A substring is removed if it is at least 50 bytes long and occurs in an earlier document.
    """
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
