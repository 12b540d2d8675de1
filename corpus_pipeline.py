"""Pipeline that turns raw documents into token shards for training.

Each stage consumes the full output of the previous one. All stages except the last return
unmodified rows of the documents table. Null and empty texts pass the three filters, empty input
produces empty output, and extra columns are passed through up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.decontamination import decontaminate
from martwright.llm.jaccard_join import JaccardJoin
from martwright.llm.mixing import mix, cyclic_weights
from martwright.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    write_and_check_tokens,
)
from martwright.llm.tables import read_table
from martwright.llm.workspace import store
from martwright.session import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight. Repeated documents keep their id."""
    return mix(docs, cyclic_weights(SOURCE_WEIGHTS))


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and return its location and checksum, read back from the files."""
    return write_and_check_tokens(docs, store_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the last stage.

    Each stage writes a Parquet table named after it in ``output_dir``, next to the ``tokens``
    token store. ``output_dir`` defaults to a new path in the shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in upstream_stages:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return store(
        last_stage(spark, docs, sf_dir, f"{output_dir}/tokens"),
        f"{output_dir}/{last_name}",
    )
