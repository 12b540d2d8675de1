"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

The score of a sentence or document is the maximum over its words and phrases, where phrases are
overlapping multi-word sliding windows. Training is therefore a multiple-instance learning problem: every
word and phrase of a clean sentence must be classified as clean, while a toxic sentence needs only one
instance, its witness, to be classified as toxic. Words and phrases use separate SVMs.
"""

from __future__ import annotations

import functools
import pickle
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    StringCache,
    from_byte_buffers,
    flatten_words,
    split_words,
    to_byte_buffers,
)
from martwright.llm.columns import (
    restore_columns,
    find_words,
    stash_columns,
    text_or_empty,
)
from martwright.llm.string_kernel import KernelMachine
from martwright.llm.tasks import Batches, map_batches, schema_ddl, split_text_batches
from martwright.llm.word_windows import WordWindows
from martwright.llm.workspace import Workspace

# Longer words are split into overlapping pieces of this length.
_MAX_PIECE_LENGTH = 32
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_SENTENCE_END = r"[.!?]\s+|\n"
_STEM_LENGTHS = (4, 5, 6, 7)
# Sigmoid slope: a margin of 1 maps to a score of 0.98.
_SHARPNESS = 4.0
# Windows use far more memory than the source text, so batches are processed in slices of this size.
_WINDOW_BYTES = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and size limits, which bound all collected and broadcast data.

    Up to ``max_documents`` labelled documents are sampled by id hash. The word SVM is fitted on up to
    ``max_witnesses`` witnesses and the ``max_clean_words`` most frequent clean words. Each of the
    ``mining_passes`` then searches all clean words for up to ``max_clean_words`` hard negatives.

    Phrases have up to ``window_words`` words, and the phrase SVM uses the same limits. Texts contain so many
    phrases that some correlate with toxicity by chance, so a witness phrase needs a smoothed toxic rate
    of at least ``min_phrase_share``.
    """

    max_documents: int = 50_000
    max_suspects: int = 50_000
    max_witnesses: int = 1_000
    max_clean_words: int = 2_000
    mining_passes: int = 3
    landmarks: int = 768
    cost: float = 10.0
    window_words: int = 4
    min_phrase_share: float = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Create one with :meth:`from_sentences` or :meth:`from_documents`."""

    machine: KernelMachine
    phrase_machine: KernelMachine | None = None
    window_words: int = TrainingConfig.window_words

    @classmethod
    def from_sentences(
        cls, sentences: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> ToxicityModel:
        """Train on rows with a ``text`` and a ``toxic`` label of 0 or 1. Unlabelled rows are ignored.

        If no word or phrase occurs in more toxic than clean sentences, the model classifies everything as clean.
        """
        with Workspace(sentences.sparkSession, "toxicity") as workspace:
            labelled = sentences.select(
                F.xxhash64("text", "toxic").alias("unit"), text_or_empty(), "toxic"
            )
            phrases = _select_evidence_phrases(
                labelled, _count_words_by_label(labelled), config, workspace
            )
            machine = _train_on_words(
                labelled.join(phrases, "unit", "anti"), config, workspace
            )
            return cls(
                machine,
                _train_on_phrases(phrases, labelled, config),
                config.window_words,
            )

    @classmethod
    def from_documents(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on document-level ``labels`` with ``doc_id`` and ``toxic`` columns.

        Every sentence of a clean document is labelled clean. In a toxic document, the sentence
        containing the word most indicative of toxicity is labelled toxic and the rest are dropped;
        if a phrase is even more indicative, it becomes the document's witness instead.
        Null ids and labels are ignored; an id with conflicting labels is treated as toxic.
        """
        deduped_labels = (
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        sampled_labels = F.broadcast(
            deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                config.max_documents
            )
        )
        with Workspace(docs.sparkSession, "toxicity") as workspace:
            labelled = workspace.store(
                docs.select("doc_id", text_or_empty()).join(sampled_labels, "doc_id")
            )
            labelled = labelled.withColumnRenamed("doc_id", "unit")
            sentences = labelled.select(
                "unit", F.explode(F.split("text", _SENTENCE_END)).alias("text"), "toxic"
            )
            word_counts = workspace.store(_count_words_by_label(labelled))
            phrases = _select_evidence_phrases(labelled, word_counts, config, workspace)
            toxic_without_phrase = sentences.where("toxic = 1").join(
                phrases, "unit", "anti"
            )
            toxic_df = workspace.store(
                _select_evidence_words(toxic_without_phrase, word_counts, config)
            )
            clean_df = sentences.where("toxic = 0").select("text", "toxic")
            machine = _train_on_words(
                clean_df.union(toxic_df.select("text", F.lit(1))), config, workspace
            )
            return cls(
                machine,
                _train_on_phrases(phrases, labelled, config),
                config.window_words,
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its text. Does not shuffle.

        Words are scored both split on internal punctuation and with it removed, and consecutive single
        letters are merged into one word. Phrases ignore the separators between their words.
        Text that is null or has no letters or digits scores 0.
        """
        return self._scored(docs.select("doc_id", text_or_empty()))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored = self._scored(stash_columns(docs, text=text_or_empty()))
        return restore_columns(scored.where(F.col("score") < threshold), docs)

    def _scored(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``score`` column."""
        machine = df.sparkSession.sparkContext.broadcast(pickle.dumps(self.machine))
        phrase_machine = df.sparkSession.sparkContext.broadcast(self.phrase_machine)
        window_words = self.window_words
        passthrough_columns = [name for name in df.columns if name != "text"]

        def add_scores(batches: Batches) -> Batches:
            margin_cache = _get_margin_cache(machine.value)
            for batch in split_text_batches(batches):
                words, text_indices = _normalize_words(batch["text"])
                max_margins = np.full(len(batch), -np.inf)
                np.maximum.at(max_margins, text_indices, margin_cache(words).to_numpy())
                if phrase_machine.value is not None:
                    phrase_margins = [
                        windows.worst(phrase_machine.value)[0]
                        for _, windows in _iter_word_windows([batch], window_words)
                    ]
                    max_margins = np.maximum(
                        max_margins, np.concatenate(phrase_margins)
                    )
                yield batch.select(passthrough_columns).append_column(
                    "score", pa.array((1 + np.tanh(_SHARPNESS * max_margins / 2)) / 2)
                )

        return map_batches(
            df, add_scores, f"{schema_ddl(df, *passthrough_columns)}, score double"
        )


def _train_on_words(
    sentences: DataFrame, config: TrainingConfig, workspace: Workspace
) -> KernelMachine:
    word_counts = workspace.store(_count_words_by_label(sentences))
    toxic_df = sentences.where("toxic = 1").select(
        F.xxhash64("text").alias("unit"), "text"
    )
    witness_counts = (
        _select_evidence_words(toxic_df, word_counts, config).groupBy("word").count()
    )
    witnesses = Counter(
        dict(
            witness_counts.orderBy(F.desc("count"), "word")
            .limit(config.max_witnesses)
            .collect()
        )
    )
    if not witnesses:
        return KernelMachine(pd.Series([], np.empty(0, np.int64), float), -1.0)

    clean_words_df = word_counts.where("clean >= toxic").select("word", "clean")
    common_words = [
        row.word
        for row in clean_words_df.orderBy(F.desc("clean"), "word").take(
            config.max_clean_words
        )
    ]
    machine, hard_negatives = (
        _fit_kernel_machine(witnesses, common_words, [], config),
        [],
    )
    for _ in range(config.mining_passes):
        new_negatives = set(
            _find_hard_negatives(machine, clean_words_df, config.max_clean_words)
        ).difference(hard_negatives)
        if not new_negatives:
            break
        hard_negatives += sorted(new_negatives)
        ranked_negatives = [
            hard_negatives[index]
            for index in np.argsort(-machine.margins(hard_negatives), kind="stable")
        ]
        machine = _fit_kernel_machine(witnesses, common_words, ranked_negatives, config)
    return machine


def _train_on_phrases(
    phrases: DataFrame, labelled: DataFrame, config: TrainingConfig
) -> KernelMachine | None:
    """Fit the phrase SVM with the witnesses' individual words as negatives, then add hard negatives from clean texts."""
    witness_counts = (
        phrases.groupBy("phrase").count().orderBy(F.desc("count"), "phrase")
    )
    witnesses = dict(witness_counts.take(config.max_witnesses))
    if not witnesses:
        return None

    def fit(negatives: list[str]) -> KernelMachine:
        landmarks = [*list(witnesses)[: config.landmarks // 2], *negatives][
            : config.landmarks
        ]
        labels = np.repeat([1.0, -1.0], [len(witnesses), len(negatives)])
        costs = config.cost * np.concatenate(
            [list(witnesses.values()), np.ones(len(negatives))]
        )
        return KernelMachine.fit([*witnesses, *negatives], labels, costs, landmarks)

    def mine_hard_negatives(machine: KernelMachine) -> list[str]:
        def score_phrases(batches: Batches) -> Batches:
            for _, windows in _iter_word_windows(batches, config.window_words):
                margins, top_phrases = windows.worst(machine)
                yield pa.record_batch(
                    {"phrase": top_phrases, "margin": margins}
                ).filter(margins > -0.7)

        scored = map_batches(
            labelled.where("toxic = 0").select("text"),
            score_phrases,
            "phrase string, margin double",
        )
        top_rows = (
            scored.distinct()
            .orderBy(F.desc("margin"), "phrase")
            .take(config.max_clean_words)
        )
        return [row.phrase for row in top_rows if row.phrase not in witnesses]

    negatives = sorted({"", *" ".join(witnesses).split()})
    machine = fit(negatives)
    for _ in range(config.mining_passes):
        extended_negatives = list(
            dict.fromkeys([*mine_hard_negatives(machine), *negatives])
        )
        if len(extended_negatives) == len(negatives):
            break
        machine, negatives = fit(extended_negatives), extended_negatives
    return machine


def _select_evidence_phrases(
    labelled: DataFrame,
    word_counts: DataFrame,
    config: TrainingConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``phrase`` with the highest toxic rate per toxic ``unit``, if it outranks every word in that unit.

    Occurrences in clean texts are counted only for candidates that would qualify with a clean count of zero.
    """

    def explode_phrases(batches: Batches) -> Batches:
        for batch, windows in _iter_word_windows(batches, config.window_words):
            phrases, text_indices = windows.distinct()
            yield batch.select(["unit"]).take(text_indices).append_column(
                "phrase", phrases
            )

    def extract_phrases(texts: DataFrame) -> DataFrame:
        return map_batches(
            texts.select("unit", "text"),
            explode_phrases,
            f"{schema_ddl(texts, 'unit')}, phrase string",
        )

    toxic_df = labelled.where("toxic = 1")
    clean_df = labelled.where("toxic = 0")
    words = toxic_df.select("unit", _explode_distinct_words(F.col("text"))).join(
        word_counts.where("toxic > clean"), "word"
    )
    max_word_rates = words.groupBy("unit").agg(
        F.max(_smoothed_toxic_rate()).alias("word_share")
    )
    is_eligible = (_smoothed_toxic_rate() >= config.min_phrase_share) & (
        _smoothed_toxic_rate() > F.coalesce("word_share", F.lit(0))
    )

    toxic_counts = (
        extract_phrases(toxic_df)
        .groupBy("phrase")
        .agg(F.count("*").alias("toxic"), F.lit(0).alias("clean"))
    )
    toxic_counts = workspace.store(
        toxic_counts.where(_smoothed_toxic_rate() >= config.min_phrase_share)
    )
    candidates = (
        extract_phrases(toxic_df)
        .join(toxic_counts, "phrase")
        .join(max_word_rates, "unit", "left")
        .where(is_eligible)
    )
    candidates = workspace.store(candidates.drop("clean"))
    candidate_phrases = workspace.store(candidates.select("phrase").distinct())
    clean_counts = (
        extract_phrases(clean_df)
        .join(candidate_phrases, "phrase")
        .groupBy("phrase")
        .agg(F.count("*").alias("clean"))
    )

    eligible_df = (
        candidates.join(clean_counts, "phrase", "left")
        .fillna(0, "clean")
        .where(is_eligible)
    )
    top_phrase = F.max(F.struct(_smoothed_toxic_rate(), F.length("phrase"), "phrase"))[
        "phrase"
    ]
    return workspace.store(eligible_df.groupBy("unit").agg(top_phrase.alias("phrase")))


def _iter_word_windows(
    batches: Batches, window_words: int
) -> Iterator[tuple[pa.RecordBatch, WordWindows]]:
    for batch in split_text_batches(batches, _WINDOW_BYTES):
        words = pc.split_pattern_regex(
            pc.utf8_lower(batch["text"]), f"[^{_WORD_CHARS}]+"
        )
        yield batch, WordWindows(words, window_words, _MAX_PIECE_LENGTH)


def _smoothed_toxic_rate() -> Column:
    """Return the toxic rate, smoothed with a pseudocount of two clean texts to down-weight rare terms."""
    return F.col("toxic") / (F.col("toxic") + F.col("clean") + 2)


def _explode_distinct_words(text: Column) -> Column:
    return F.explode(
        F.array_distinct(
            find_words(F.lower(text), f"[{_WORD_CHARS}]{{1,{_MAX_PIECE_LENGTH}}}")
        )
    ).alias("word")


def _count_words_by_label(labelled: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word``."""
    words = labelled.select(
        F.col("toxic").alias("label"), _explode_distinct_words(F.col("text"))
    ).where("label IN (0, 1)")
    label = F.col("label")
    return words.groupBy("word").agg(
        F.count_if(label == 1).alias("toxic"), F.count_if(label == 0).alias("clean")
    )


def _select_evidence_words(
    texts: DataFrame, word_counts: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return the ``word`` most indicative of toxicity per ``unit``, along with the ``text`` that contains it.

    Words are ranked by their own toxic rate plus that of their stem, which is more informative for rare forms.
    """
    toxic_rate = _smoothed_toxic_rate()
    stems = F.explode(
        F.array_distinct(
            F.array(*[F.left("word", F.lit(length)) for length in _STEM_LENGTHS])
        )
    )
    stemmed = word_counts.withColumn("stem", stems)
    stem_counts = stemmed.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    mostly_toxic_words = stemmed.where("toxic > clean").join(
        stem_counts.select("stem", toxic_rate.alias("stem_share")), "stem"
    )
    evidence = mostly_toxic_words.groupBy("word").agg(
        F.max(toxic_rate + F.col("stem_share")).alias("evidence")
    )
    candidates = F.broadcast(
        evidence.orderBy(F.desc("evidence"), "word").limit(config.max_suspects)
    )

    words = texts.select("unit", "text", _explode_distinct_words(F.col("text"))).join(
        candidates, "word"
    )
    return (
        words.groupBy("unit")
        .agg(F.max(F.struct("evidence", "word", "text")).alias("best"))
        .select("best.*")
    )


def _fit_kernel_machine(
    witnesses: Counter[str],
    common_words: list[str],
    hard_negatives: list[str],
    config: TrainingConfig,
) -> KernelMachine:
    """Fit the word SVM, augmenting witnesses with low-weight single-character insertions to catch obfuscated spellings."""
    positives = [word for word, _ in witnesses.most_common()]
    obfuscated = [
        f"{word[:i]}\N{REPLACEMENT CHARACTER}{word[i:]}"
        for word in positives
        for i in range(1, len(word))
    ]
    negatives = list(dict.fromkeys([*hard_negatives, *common_words, ""]))
    landmarks = [*positives[: config.landmarks // 2], *negatives][: config.landmarks]

    labels = np.repeat([1.0, -1.0], [len(positives) + len(obfuscated), len(negatives)])
    weights = [
        np.sqrt([witnesses[word] for word in positives]),
        np.full(len(obfuscated), 0.05),
        np.ones(len(negatives)),
    ]
    return KernelMachine.fit(
        [*positives, *obfuscated, *negatives],
        labels,
        config.cost * np.concatenate(weights),
        landmarks,
    )


def _find_hard_negatives(
    machine: KernelMachine, clean_words_df: DataFrame, limit: int
) -> list[str]:
    """Return up to ``limit`` clean words with the largest margin violations."""

    def score_words(batches: Batches) -> Batches:
        for batch in batches:
            margins = machine.margins(batch["word"].to_pylist())
            yield batch.append_column("margin", pa.array(margins)).filter(
                margins > -0.7
            )

    scored = map_batches(
        clean_words_df.select("word"), score_words, "word string, margin double"
    )
    return [row.word for row in scored.orderBy(F.desc("margin"), "word").take(limit)]


def _normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words and their text indices, trimming outer punctuation and merging consecutive single letters."""
    words, text_indices = split_words(texts)
    words = pc.ascii_trim(words, string.punctuation)
    is_single_char = pc.utf8_length(words).to_numpy() <= 1
    is_word_start = np.ones(len(words) + 1, bool)
    is_word_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    data, offsets = to_byte_buffers(words)
    return (
        from_byte_buffers(data, offsets[is_word_start], pa.string()),
        text_indices[is_word_start[:-1]],
    )


@functools.lru_cache(maxsize=1)
def _get_margin_cache(pickled_machine: bytes) -> StringCache:
    """Return the per-process cache of word margins for an SVM, reused across tasks."""
    return StringCache(
        functools.partial(_max_variant_margins, pickle.loads(pickled_machine))
    )


def _max_variant_margins(machine: KernelMachine, words: pa.Array) -> pa.Array:
    parts = pc.split_pattern_regex(pc.utf8_lower(words), f"[^{_WORD_CHARS}]+")
    variants, word_indices = flatten_words(parts)
    multipart_indices = np.flatnonzero(
        np.bincount(word_indices, minlength=len(words)) > 1
    )
    variants = (
        variants.to_pylist()
        + pc.binary_join(parts.take(multipart_indices), "").to_pylist()
    )
    word_indices = [*word_indices.tolist(), *multipart_indices.tolist()]
    for index in [
        index
        for index, variant in enumerate(variants)
        if len(variant) > _MAX_PIECE_LENGTH
    ]:
        long_variant, variants[index] = (
            variants[index],
            variants[index][:_MAX_PIECE_LENGTH],
        )
        extra_pieces = [
            long_variant[start : start + _MAX_PIECE_LENGTH]
            for start in range(
                _MAX_PIECE_LENGTH // 2,
                len(long_variant) - _MAX_PIECE_LENGTH // 2,
                _MAX_PIECE_LENGTH // 2,
            )
        ]
        variants += extra_pieces
        word_indices += [word_indices[index]] * len(extra_pieces)

    max_margins = np.full(len(words), -np.inf)
    np.maximum.at(
        max_margins, np.array(word_indices, np.int64), machine.margins(variants)
    )
    return pa.array(max_margins)
