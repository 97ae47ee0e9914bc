"""Queries that run each corpus operator on a data directory with its production settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from starmart.llm.embedding_dedup import EmbeddingDedupConfig
from starmart.llm.html_text import extract_main_text
from starmart.llm.mixing import plan_curriculum
from starmart.llm.near_dedup import NearDedupConfig
from starmart.llm.packing import CAPACITY, pack_pieces, with_phases
from starmart.llm.substring_dedup import remove_repeated_windows
from starmart.llm.suffix_dedup import remove_repeated_bytes
from starmart.llm.tasks import use_small_batches
from starmart.llm.tokens import tokenize_into_pieces
from starmart.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from starmart.llm.warc import Archive, resolve_revisits
from starmart.scratch import materialize, new_scratch_path

# Source weights start uniform and diverge during training, averaging 3, 1 and 2.
CURRICULUM = {
    "schedules": [(2, 3, 4), (2, 0.75, 0.5), (2, 2.25, 1.5)],
    "budget": 1.5,
    "max_epochs": 2,
}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Also configures the session, as every query starts here."""
    return use_small_batches(spark).read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for ids in the deterministic 25% test split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding held-out ids."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passage count."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive = Archive(spark, output or new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"))
    records_df = archive.records().withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )
    return resolve_revisits(
        materialize(records_df.drop("payload")), "payload_bytes"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_id").alias("refers_to"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the curriculum."""
    plan_df = plan_curriculum(
        read_table(spark, data_dir, "documents"), **CURRICULUM, keep=["doc_id"]
    )
    return plan_df.filter(coalesce("epoch", lit(0)) == 0).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("uses") * col("size")).alias("taken"),
        col("position").alias("first_position"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and output checksum."""
    return remove_repeated_windows(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.9 and its connected component."""
    return EmbeddingDedupConfig().components(read_table(spark, data_dir, "embeddings"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an alignment score >= 0.8."""
    return NearDedupConfig().classes(read_table(spark, data_dir, "documents"))


def packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, phases: int = 1
) -> DataFrame:
    """Return the sequence, offset and token id checksum of each packed document piece.

    If ``phases`` is greater than 1, the sequences follow the documents' storage order.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs, keep_cols = (
        (with_phases(docs, phases), ["phase"]) if phases > 1 else (docs, [])
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, CAPACITY, keep_cols
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CAPACITY, phases
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's counts and output checksum."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
