"""Queries that apply the corpus operators, with production settings, to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.columns import text_or_empty
from martwright.llm.decontamination import find_contamination
from martwright.llm.html_wrappers import extract_main_text, induce_wrappers
from martwright.llm.jaccard_join import JaccardJoin
from martwright.llm.katz import KatzModel
from martwright.llm.license_templates import KEY_PHRASES
from martwright.llm.licenses import scan_licenses
from martwright.llm.line_frequency import remove_frequent_lines
from martwright.llm.mixing import plan_mix, cyclic_weights
from martwright.llm.tables import read_table
from martwright.llm.text_statistics import text_statistics
from martwright.llm.token_counts import count_tokens
from martwright.llm.token_ids import resolve_tokenizer_path
from martwright.llm.token_store import TokenStore
from martwright.llm.toxicity import ToxicityModel
from martwright.session import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"


def token_shards(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to binary token shards, then read back each document's offset and checksum."""
    return write_and_check_tokens(
        read_table(spark, data_dir, "documents"), store_dir, tokenizer_dir
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing its host's template boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, induce_wrappers(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mix(
    spark: SparkSession, data_dir: str, max_epochs: float = 3.0, seed: int = 0
) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, data_dir, "documents")
    planned_docs = plan_mix(
        docs, cyclic_weights(SOURCE_WEIGHTS), max_epochs=max_epochs, seed=seed
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return planned_docs.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses it mentions. The base columns cover key phrase matches only."""
    key_labels = [phrase.label for phrase in KEY_PHRASES]
    base_spans = F.filter("spans", lambda span: span["label"].isin(key_labels))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        _join_sorted_distinct(base_spans["label"]).alias("base_labels"),
        _join_sorted_distinct(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length ``limit``."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every document with a Katz backoff language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    model = KatzModel.train(
        docs.filter(~is_held_out),
        model_dir or new_scratch_path(spark, "language-model"),
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("add_one_score").alias("base_score"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity of their word shingles."""
    return JaccardJoin().groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_docs = train_toxicity_model(spark, data_dir).score(docs)
    return scored_docs.select(
        "doc_id", _is_held_out_label().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition, and remaining content after removing its source's frequent lines."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "counts", text_statistics(text_or_empty())
    )
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    base_failed = (n_words < 20) | (100 * n_repeat_words > 30 * n_words)
    return remove_frequent_lines(docs).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
        "remaining_share",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, holding out a third of the labels for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out_label())
    return ToxicityModel.from_documents(
        read_table(spark, data_dir, "documents"), labels
    )


def write_and_check_tokens(
    docs: DataFrame, store_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, by default to the shared scratch directory, and read every document back via its index."""
    spark = docs.sparkSession
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    store = TokenStore.write(
        docs,
        store_dir or new_scratch_path(spark, "tokens"),
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    stored_docs = store.lookup(store.keys(spark))
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy_no"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_held_out_label() -> Column:
    return _in_fold(1, of=3)


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
