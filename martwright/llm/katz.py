"""Word bigram language model with Katz backoff and Good-Turing discounting, stored in sharded tables.

    P(w | v) = d(c) c / total(v)    if the bigram was seen c times
             = backoff(v) P(w)      otherwise
    P(w)     = d(c) c / total       if the word was seen c times
             = the remaining mass   otherwise, as a single unknown word

The backoff weights normalize each context's probabilities to sum to exactly 1. Text is split on
ASCII whitespace, A to Z are lowercased, and words are compared by hash. Each text is terminated
by an end token, which also serves as the context of its first word.

A model is a directory of three Parquet tables: ``words`` holds the unigram counts, and ``pairs``
(bigrams) and ``contexts`` are stored as blocks by shard. Bigrams are sharded by context. Those of
a frequent context are salted across as many shards as needed, and the context's weights are
replicated to each of them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.blocks import BLOCK_SCHEMA, SHARD_ENTRIES, Sharding
from martwright.llm.columns import text_or_empty
from martwright.llm.good_turing import MAX_DISCOUNTED_COUNT, Discounts
from martwright.llm.katz_tasks import (
    CONTEXTS,
    LOG_UNIT,
    MIN_LONG,
    PAIRS,
    QUESTIONS,
    SUM_COLUMNS,
    Vocabulary,
    add_up_answers,
    answer_questions,
    count_pairs,
    count_words,
    deal_contexts,
    deal_questions,
    merge_pairs,
    sum_successors,
)
from martwright.llm.tasks import map_batches
from martwright.llm.workspace import Workspace, store
from martwright.operators.joins import enrich
from martwright.session import materialize, get_shuffle_partitions
from martwright.sources.filesystem import Folder


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model. Create one with :meth:`train` or load one with :meth:`open`."""

    spark: SparkSession
    path: str
    vocabulary: Broadcast[Vocabulary]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str,
        max_common_words: int = 1 << 22,
        shard_entries: int = SHARD_ENTRIES,
    ) -> KatzModel:
        """Count all unigrams and bigrams and write the model to ``path``, which must not already be in use.

        Words with a relative frequency of at least ``1 / max_common_words`` are broadcast; the
        rest are looked up with a join. A null or empty text consists of just the end token, and
        duplicate rows are each counted. A model trained on no texts contains only the unknown word.
        """
        spark = docs.sparkSession
        texts = docs.select(text_or_empty())
        partial_counts = map_batches(texts, count_words, "word long, count long")
        words = store(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            f"{path}/words",
        )
        sharding = Sharding.for_entries(
            spark, words.agg(F.sum("count")).first()[0] or 0, shard_entries
        )
        settings = {"shards": sharding.count, "max_common_words": max_common_words}
        model = cls(spark, path, _broadcast_vocabulary(words, **settings))

        blocks = map_batches(
            texts, partial(count_pairs, model.vocabulary), BLOCK_SCHEMA
        )
        store(
            sharding.apply(
                blocks, merge_pairs, f"{BLOCK_SCHEMA}, tokens long, seen array<long>"
            ),
            f"{path}/pairs",
        )
        with Workspace(spark, "katz") as workspace:
            contexts = model._normalized_contexts(workspace)
            blocks = map_batches(
                contexts, partial(deal_contexts, model.vocabulary), BLOCK_SCHEMA
            )
            store(sharding.route(blocks), f"{path}/contexts")
        Folder(spark, path).create_text("model.json", json.dumps(settings))
        return model

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load the model at ``path``. Fails if its training did not complete."""
        settings = json.loads(Folder(spark, path).read_text("model.json"))
        return cls(
            spark,
            path,
            _broadcast_vocabulary(spark.read.parquet(f"{path}/words"), **settings),
        )

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training data."""
        return self.vocabulary.value.tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and two log10 probabilities of the text for each integer ``doc_id``.

        ``score`` comes from this model, and ``add_one_score`` from a unigram baseline with add-one
        smoothing. A null or empty text consists of just the end token. Rows with the same id,
        including null, are treated as parts of one document and their results are summed.
        """
        vocab = self.vocabulary.value
        with Workspace(self.spark, "katz") as workspace:
            sums = [F.sum(name).alias(name) for name in SUM_COLUMNS]
            partial_scores = workspace.store(
                self._ask_shards(docs).groupBy("doc_id", "word").agg(*sums)
            )

            # Tokens that backed off to a rare word need an extra lookup in the words table.
            backed_off = partial_scores.where(F.col("word").isNotNull())
            with_counts = enrich(
                backed_off, self._table("words"), ["word"], probe=backed_off
            )
            log_probability = F.round(
                F.log10(vocab.probability(F.col("count"))) / LOG_UNIT
            ).cast("long")
            rare_scores = with_counts.select(
                "doc_id", (F.col("tokens") * log_probability).alias("log_probability")
            )
            all_scores = partial_scores.where(F.col("word").isNull()).unionByName(
                rare_scores, allowMissingColumns=True
            )

            log_smoothed_total = np.log10(vocab.tokens + vocab.distinct + 1)
            return materialize(
                all_scores.groupBy("doc_id")
                .agg(*sums)
                .select(
                    F.nullif("doc_id", F.lit(MIN_LONG)).alias("doc_id"),
                    F.col("tokens").alias("n_tokens"),
                    F.col("known").alias("n_known"),
                    (
                        F.col("log_counts") * LOG_UNIT
                        - F.col("tokens") * log_smoothed_total
                    ).alias("add_one_score"),
                    (F.col("log_probability") * LOG_UNIT).alias("score"),
                )
            )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _pair_discounts(self) -> Discounts:
        count_of_counts = (
            self._table("pairs")
            .agg(*[F.sum(F.col("seen")[i]) for i in range(MAX_DISCOUNTED_COUNT)])
            .first()
        )
        return Discounts.estimate([count or 0 for count in count_of_counts])

    def _normalized_contexts(self, workspace: Workspace) -> DataFrame:
        """Return each ``context`` with its ``count``, bigram denominator ``total`` and ``backoff`` weight."""
        summarize = partial(sum_successors, self.vocabulary, self._pair_discounts())
        schema = "context long, word long, count long, freed double, covered double"
        partial_sums = workspace.store(
            map_batches(self._table("pairs").select("block"), summarize, schema)
        )
        rare = partial_sums.select("context", "word").join(self._table("words"), "word")
        rare = rare.select(
            "context",
            self.vocabulary.value.probability(F.col("count")).alias("covered"),
        )
        partial_sums = partial_sums.where(F.col("word").isNull()).unionByName(
            rare, allowMissingColumns=True
        )
        sums = partial_sums.groupBy("context").agg(
            *[F.sum(name).alias(name) for name in ("count", "freed", "covered")]
        )

        # A context with no discounted counts leaves no mass for backoff, so give it a pseudocount of 1.
        pseudocount = (F.col("freed") == 0).cast("long")
        total = F.col("count") + pseudocount
        backoff = (F.col("freed") + pseudocount) / total / (1 - F.col("covered"))
        return sums.select(
            "context", "count", total.alias("total"), backoff.alias("backoff")
        )

    def _ask_shards(self, docs: DataFrame) -> DataFrame:
        """Shuffle each text's bigrams to their shards and stream them against the shard's lookup tables.

        A shard skewed by a very frequent bigram is replicated to spread the load. Each text gets
        results from nearly every shard, so the results are also shuffled in blocks.
        """
        n_shards = self.vocabulary.value.shards
        max_replica_load = 2 * self.train_tokens / get_shuffle_partitions(self.spark)
        loads = self._table("pairs").select(
            "shard", F.ceil(F.col("tokens") / max_replica_load).alias("lanes")
        )
        replicas = dict(loads.where("lanes > 1").collect())
        sharding = Sharding(n_shards * max(replicas.values(), default=1))

        texts = docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(MIN_LONG)).alias("doc_id"),
            text_or_empty(),
        )
        queries = map_batches(
            texts,
            partial(deal_questions, self.vocabulary, replicas, sharding),
            BLOCK_SCHEMA,
        )
        blocks = sharding.route(queries).withColumn("kind", F.lit(QUESTIONS))
        replica_count = F.from_json(F.lit(json.dumps(replicas)), "map<string, long>")[
            F.col("shard").cast("string")
        ]
        replica_ids = F.sequence(
            "shard", n_shards * F.coalesce(replica_count, F.lit(1)) - 1, F.lit(n_shards)
        )
        for kind, name in ((PAIRS, "pairs"), (CONTEXTS, "contexts")):
            blocks = blocks.union(
                self._table(name).select(F.explode(replica_ids), "block", F.lit(kind))
            )

        sorted_blocks = blocks.repartition("shard").sortWithinPartitions(
            "shard", "kind"
        )
        by_document = Sharding(get_shuffle_partitions(self.spark))
        run_queries = partial(
            answer_questions, self.vocabulary, self._pair_discounts(), by_document
        )
        results = map_batches(sorted_blocks, run_queries, BLOCK_SCHEMA)
        shuffled = (
            by_document.route(results)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        return map_batches(
            shuffled,
            add_up_answers,
            ", ".join(f"{name} long" for name in ("doc_id", "word", *SUM_COLUMNS)),
        )


def _broadcast_vocabulary(
    words: DataFrame, shards: int, max_common_words: int
) -> Broadcast[Vocabulary]:
    count = F.col("count")
    low_counts = range(1, MAX_DISCOUNTED_COUNT + 1)
    n_tokens, n_distinct, *count_of_counts = words.agg(
        F.coalesce(F.sum(count), F.lit(0)),
        F.count("*"),
        *[F.count_if(count == k) for k in low_counts],
    ).first()
    discounts = Discounts.estimate(count_of_counts)
    reserved_mass = float(
        np.dot(
            count_of_counts,
            np.array(low_counts) - discounts.apply(np.array(low_counts)),
        )
    )
    total = n_tokens if reserved_mass else n_tokens + 1

    common = words.where(count >= max(2, n_tokens / max_common_words)).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    counts = pd.Series(common["count"].to_numpy(), common["word"].to_numpy())
    vocabulary = Vocabulary(
        counts,
        n_tokens,
        n_distinct,
        discounts,
        total,
        (reserved_mass or 1) / total,
        shards,
    )
    return words.sparkSession.sparkContext.broadcast(vocabulary)
