"""Queries that run the operators with production settings on the tables in a corpus directory.

Results contain hashes instead of long texts and token ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.decontamination import find_contamination
from threadmill.llm.html_extraction import extract_main_text
from threadmill.llm.packing import pack_pieces
from threadmill.llm.quality import score_quality
from threadmill.llm.secret_samples import generate_bootstrap_samples
from threadmill.llm.secret_scan import PATTERNS, fit_secret_model, scan_secrets
from threadmill.llm.simhash import find_near_duplicate_groups
from threadmill.llm.suffix_sort import remove_repeated_bytes
from threadmill.llm.suffix_trees import remove_repeated_passages
from threadmill.llm.tokenizing import tokenize_into_pieces
from threadmill.sources.inputs import InputTables

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
FOLDS = 5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus documents."""
    return InputTables(spark, folder).read("documents", needs=["doc_id", "text"])


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return InputTables(spark, folder).read("benchmark", needs=["item_id", "text"])


def read_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of documents labelled as high quality, excluding the held-out evaluation fold."""
    labels_df = InputTables(spark, folder).read("labels", needs=["doc_id", "quality"])
    return labels_df.filter((F.col("quality") == 1) & ~_is_held_out()).select("doc_id")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_into_pieces`` with the production vocabulary; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word n-gram with a benchmark item, allowing up to two substitutions."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        F.coalesce(F.array_max("overlaps.words"), F.lit(0)).alias(
            "longest_overlap_words"
        ),
        _listed(F.col("overlaps"), "item_id").alias("spans"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(
        InputTables(spark, data_dir).read("pages", needs=["page_id", "url", "html"])
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a hash of each remaining text."""
    deduplicated_df = remove_repeated_passages(read_documents(spark, data_dir))
    normalised_text = F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise all documents and pack the pieces into sequences of up to 1,024 tokens."""
    pieces = build_training_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a hash of those matched by the fixed patterns."""
    scanned_df = scan_secrets(
        read_documents(spark, data_dir),
        fit_secret_model(generate_bootstrap_samples(spark)),
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(_listed(filter_findings(*PATTERNS), "kind"), 256).alias("base_sha256"),
        _listed(F.col("findings"), "kind").alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the held-out fold."""
    scored_df = score_quality(
        read_documents(spark, data_dir), read_trusted(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus; return byte counts and a hash of each remaining text."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _listed(spans: Column, label: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )
