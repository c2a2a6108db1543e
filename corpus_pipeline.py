"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.byte_bpe import ByteBpe, encode_and_decode
from stridelake.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
)
from stridelake.llm.near_duplicates import drop_near_duplicates
from stridelake.llm.queries import (
    RANK_FILE,
    SOURCE_WEIGHTS,
    read_table,
    vocabulary_path,
)
from stridelake.llm.substrings import remove_repeats
from stridelake.llm.toxicity import drop_toxic, fit_toxicity_model
from stridelake.storage.workspace import materialize_result


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Rows are classified by text only, so duplicates get the same result. Null and empty texts are kept.
    """
    return drop_toxic(
        docs,
        fit_toxicity_model(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity on five-word shingles, keeping the lowest id.

    Rows with no words or a null id are kept. Rows with the same id are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word sequence, including those in duplicate rows, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that lose none, such as null texts, are unchanged.
    """
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row")),
        35,
        ["row"],
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return deduplicated.filter("n_removed = 0 OR n_removed < n_words").select(
        *(row[name].alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to give each source its target share of words.

    A null source is treated as a separate source, null texts have zero words, and duplicate rows each count.
    """
    sizes = compute_document_sizes(docs)
    return plan_mix(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS)).apply(
        docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, token count and round-trip check for every row, including duplicates.

    Null and empty texts produce no tokens.
    """
    tokenizer = ByteBpe(vocabulary_path(RANK_FILE))
    metadata_columns = ["doc_id", "lang", "source"]
    digest = F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("digest")
    return encode_and_decode(
        docs.select(*metadata_columns, "text", digest),
        tokenizer,
        [*metadata_columns, "digest"],
    ).select(
        *metadata_columns,
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (F.xxhash64("decoded") == F.col("digest")).alias("lossless"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
