"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return the ``documents``
schema. Every stage is materialized as Parquet in the cluster's shared directory, so losing an
executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starmart.llm.mixing import mix_sources
from starmart.llm.near_dedup import NearDedupConfig
from starmart.llm.packing import PHASES
from starmart.llm.queries import (
    CURRICULUM,
    packing_manifest,
    read_table,
    train_toxicity_model,
)
from starmart.llm.suffix_dedup import remove_repeated_passages
from starmart.llm.toxicity import drop_toxic
from starmart.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return NearDedupConfig().drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 100+ bytes and recompute ``n_chars``."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, one row per use, dropping those with no words."""
    return mix_sources(docs, **CURRICULUM)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document occurrence into 4,096-token sequences that follow the source mix."""
    return packing_manifest(docs, phases=PHASES)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
