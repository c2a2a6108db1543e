"""Queries that run each operator on a full table with production parameters.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Large output values
are reported as digests. Vocabularies are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.byte_bpe import ByteBpe, encode_and_decode
from stridelake.llm.embedding_duplicates import find_embedding_duplicate_groups
from stridelake.llm.language import fit_language_model, identify_languages
from stridelake.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
)
from stridelake.llm.near_duplicates import find_near_duplicate_groups
from stridelake.llm.substrings import remove_repeats
from stridelake.llm.token_files import TextEncoder, read_token_files, write_token_files
from stridelake.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from stridelake.llm.wordpiece import PieceCounter, count_tokens, read_pieces
from stridelake.storage.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2


def packed_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = TextEncoder(
        vocabulary_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, END_ID
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, capped at three epochs per source."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    return plan_mix(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS)).allot(
        sizes
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return digests of the token ids and the decoded bytes."""
    tokenizer = ByteBpe(vocabulary_path(RANK_FILE, tokenizer_dir))
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose two-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model with a quarter of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        F.size("offending").alias("n_offending_sentences"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), cosine=0.93
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    counter = PieceCounter(
        read_pieces(vocabulary_path("piece_bpe_32k.model", tokenizer_dir))
    )
    return count_tokens(read_table(spark, data_dir, "documents"), counter)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier with a fifth of the documents held out, then predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once, and return a digest of the remaining words."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
