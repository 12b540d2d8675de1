"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Under a global token ordering, two sets with sufficient overlap have their first m common tokens
within prefixes that are m - 1 tokens longer than in standard prefix filtering. Each set picks its
own m by estimated cost. A pair is verified only if it shares at least as many prefix tokens as
the smaller m.

Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by hash. A
text shorter than the shingle size yields one shingle. A null or blank text yields none and never
matches anything, including its own duplicates.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.blocks import SHARD_ENTRIES
from martwright.llm.columns import restore_columns, row_key, stash_columns
from martwright.llm.components import label_components
from martwright.llm.shingle_index import ShingleIndex, build_index
from martwright.llm.workspace import Workspace
from martwright.operators.joins import enrich
from martwright.session import materialize, materialize_as_parquet


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    The other fields only affect how work is partitioned. A token is a hot key if it has more than
    ``crowd`` postings outside its largest known component. Each task compares about ``tile``
    postings against as many others.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    shard_entries: int = SHARD_ENTRIES
    crowd: int = 32
    tile: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        Pairs that are already connected are not compared, so a large cluster of near-duplicates
        takes linear work. Duplicate input rows each get an output row. ``component_id`` is null
        only if every id in the connected component is null.
        """
        with Workspace(docs.sparkSession, "jaccard") as workspace:
            grouped = self._grouped(self._index(docs, workspace), workspace)
            component_id = F.coalesce("component_id", "row_key.doc_id").alias(
                "component_id"
            )
            return materialize(
                grouped.select(
                    "row_key.doc_id", F.col("size").alias("n_shingles"), component_id
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest id in each group, nulls first. Rows with equal id and text collapse to one.

        The rows to drop are determined from the keys alone. Texts are shuffled only if there are
        too many dropped keys to broadcast, or if their row is duplicated.
        """
        keyed = stash_columns(docs, row_key=row_key())
        with Workspace(docs.sparkSession, "jaccard") as workspace:
            index = self._index(docs, workspace)
            is_retained = (F.col("row_key") == F.coalesce("keeper", "row_key")).alias(
                "stays"
            )
            keys = (
                self._grouped(index, workspace)
                .groupBy("row_key", is_retained)
                .agg(F.count("*").alias("copies"))
            )
            affected_keys = materialize_as_parquet(
                keys.filter("NOT stays OR copies > 1").drop("copies")
            )
            duplicate_keys = materialize_as_parquet(
                affected_keys.filter("stays").select("row_key")
            )
            unique_rows = enrich(
                keyed,
                affected_keys.select("row_key"),
                ["row_key"],
                "left_anti",
                probe=index.members,
            )
            duplicate_rows = enrich(
                keyed, duplicate_keys, ["row_key"], "left_semi", probe=index.members
            )
        return restore_columns(
            unique_rows.unionByName(duplicate_rows.dropDuplicates(["row_key"])), docs
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct shingle sets, and the mapping from rows to sets.

        The number of pairs can be quadratic. A set is identified by the smallest id among its
        documents. The first DataFrame has ``doc_id``, a larger ``other_id`` and their
        ``similarity``; the second has each row's ``doc_id`` and ``set_id``.
        """
        with Workspace(docs.sparkSession, "jaccard") as workspace:
            index = self._index(docs, workspace)
            postings = _build_postings(index.sets, None)
            filtered_postings = self._holders(
                postings, workspace.store(self._open_tokens(postings)), index.sets
            )
            edges = workspace.store(
                self._verify(
                    workspace.store(self._all_candidates(filtered_postings)), index.sets
                )
            )
            set_ids = workspace.store(
                index.members.groupBy("node").agg(
                    F.min("row_key.doc_id").alias("set_id")
                )
            )

            labeled_edges = enrich(edges, set_ids, ["node"], probe=edges)
            labeled_edges = enrich(
                labeled_edges, set_ids.toDF("other", "other_id"), ["other"], probe=edges
            )
            id_cols = [
                F.least("set_id", "other_id").alias("doc_id"),
                F.greatest("set_id", "other_id").alias("other_id"),
            ]
            members = enrich(
                index.members, set_ids, ["node"], probe=index.members
            ).select("row_key.doc_id", "set_id")
            return materialize(
                labeled_edges.select(*id_cols, "similarity")
            ), materialize(members)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _index(self, docs: DataFrame, workspace: Workspace) -> ShingleIndex:
        return build_index(
            docs, self.shingle_words, self._ratio, self.shard_entries, workspace
        )

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self._ratio.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def _grouped(self, index: ShingleIndex, workspace: Workspace) -> DataFrame:
        """Return the index members, with ``component_id`` and ``keeper`` set for groups of more than one row."""
        labels = self._components(index.sets, workspace)
        members = workspace.store(
            _with_components(index.members, labels, probe=index.members)
        )
        groups = members.groupBy("component").agg(
            F.min("row_key.doc_id").alias("component_id"),
            F.min("row_key").alias("keeper"),
            F.count("*").alias("rows"),
        )
        return enrich(
            members, groups.filter(F.col("rows") > 1), ["component"], probe=members
        )

    def _components(self, sets: DataFrame, workspace: Workspace) -> DataFrame:
        """Label connected components. Sets with a hot token are first compared only to its most central set,
        for as long as each pass halves the remaining pairs. The last pass compares all pairs not yet connected.
        """
        edges = None
        labels = None
        previous_pairs = math.inf
        while True:
            postings = _build_postings(sets, labels)
            tokens = workspace.store(self._open_tokens(postings))
            hot_tokens = tokens.filter(F.col("outsiders") > self.crowd)
            remaining_pairs = hot_tokens.agg(
                F.sum(F.col("outsiders").cast("double") * F.col("holders"))
            ).first()[0]
            is_last_pass = not remaining_pairs or remaining_pairs > previous_pairs / 2
            if is_last_pass:
                candidates = self._all_candidates(self._holders(postings, tokens, sets))
            else:
                candidates = self._central_candidates(
                    self._holders(postings, hot_tokens, sets)
                )
            new_edges = workspace.store(self._verify(workspace.store(candidates), sets))
            edges = new_edges if edges is None else edges.union(new_edges)
            labels = label_components(edges, workspace)
            previous_pairs = remaining_pairs
            if is_last_pass:
                return labels

    def _open_tokens(self, postings: DataFrame) -> DataFrame:
        """Return prefix tokens that span multiple components, with their largest component and most central set."""
        centrality = F.struct(
            (F.col("holder.room") / F.col("holder.size")).alias("share"), "holder"
        )
        per_component = postings.groupBy("token", "holder.component").agg(
            F.count("*").alias("holders"),
            F.min("holder.size").alias("min_size"),
            F.max(centrality).alias("central"),
        )
        tokens = per_component.groupBy("token").agg(
            F.sum("holders").alias("holders"),
            (F.sum("holders") - F.max("holders")).alias("outsiders"),
            F.max(F.struct("holders", "component"))["component"].alias("largest"),
            F.min("min_size").alias("min_size"),
            F.max("central")["holder"].alias("central"),
        )
        return tokens.filter(F.col("outsiders") > 0)

    def _holders(
        self, postings: DataFrame, tokens: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Return the postings for ``tokens``, pruning sets that cannot match even the token's smallest set."""
        joined = enrich(
            postings, tokens, ["token"], "inner", probe=_build_postings(sets, None)
        )
        return joined.filter(
            self._is_enough(
                F.col("holder.room"), F.col("holder.size"), F.col("min_size")
            )
        )

    def _central_candidates(self, postings: DataFrame) -> DataFrame:
        token_matches = postings.withColumnRenamed("central", "partner").filter(
            "holder.component != partner.component"
        )
        candidates = self._with_enough_matches(
            token_matches, F.col("holder.node"), F.col("partner.node")
        )
        return candidates.groupBy("node").agg(
            F.max(F.struct("shared", "other"))["other"].alias("other")
        )

    def _all_candidates(self, postings: DataFrame) -> DataFrame:
        """Join each token's postings outside its largest component to all its postings, tiled to avoid skew."""
        node = F.col("holder.node")
        n_tile_rows = F.ceil(F.col("outsiders") / self.tile)
        n_tile_cols = F.ceil(F.col("holders") / self.tile)
        left = postings.filter("holder.component != largest").select(
            "token",
            "holder",
            F.pmod(node, n_tile_rows).alias("tile_row"),
            F.explode(F.sequence(F.lit(0), n_tile_cols - 1)).alias("tile_column"),
        )
        right = postings.select(
            "token",
            "largest",
            F.col("holder").alias("partner"),
            F.explode(F.sequence(F.lit(0), n_tile_rows - 1)).alias("tile_row"),
            F.pmod(node, n_tile_cols).alias("tile_column"),
        )
        token_matches = left.join(right, ["token", "tile_row", "tile_column"])
        deduplicated = token_matches.filter(
            "partner.component = largest OR holder.component < partner.component"
        )
        return self._with_enough_matches(
            deduplicated,
            F.least(node, "partner.node"),
            F.greatest(node, "partner.node"),
        )

    def _with_enough_matches(
        self, token_matches: DataFrame, node: Column, other: Column
    ) -> DataFrame:
        max_overlap = F.least("holder.room", "partner.room")
        feasible = token_matches.filter(
            self._is_enough(max_overlap, F.col("holder.size"), F.col("partner.size"))
        )
        match_counts = feasible.groupBy(node.alias("node"), other.alias("other")).agg(
            F.sum(F.least("holder.weight", "partner.weight")).alias("shared"),
            F.min(F.least("holder.matches", "partner.matches")).alias("required"),
        )
        return match_counts.filter("shared >= required").drop("required")

    def _verify(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        pairs = candidates
        for side in ("node", "other"):
            side_sets = sets.select("node", "size", "tokens").toDF(
                side, f"{side}_size", f"{side}_tokens"
            )
            pairs = enrich(pairs, side_sets, [side], "inner", probe=candidates)
        overlap = F.col("overlap")
        size = F.col("node_size")
        other_size = F.col("other_size")
        common = F.map_zip_with(
            "node_tokens",
            "other_tokens",
            lambda _, left, right: F.when(left == right, left),
        )
        intersection_size = F.aggregate(
            F.array_compact(F.map_values(common)), F.lit(0).cast("long"), operator.add
        )
        # The explode blocks predicate pushdown, which would compute the intersection twice.
        with_overlap = pairs.withColumn(
            "overlap", F.explode(F.array(intersection_size))
        )
        similarity = overlap / (size + other_size - overlap)
        return with_overlap.filter(self._is_enough(overlap, size, other_size)).select(
            "node", "other", similarity.alias("similarity")
        )


def _with_components(
    df: DataFrame, labels: DataFrame | None, probe: DataFrame | None = None
) -> DataFrame:
    if labels is None:
        return df.withColumn("component", F.col("node"))
    return enrich(df, labels, ["node"], probe=probe).withColumn(
        "component", F.coalesce("component", "node")
    )


def _build_postings(sets: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Build an inverted index with one row per prefix ``token`` and set containing it (``holder``)."""
    prefixes = _with_components(sets.drop("tokens"), labels).select(
        "*", F.inline("prefix")
    )
    return prefixes.select(
        "token",
        F.struct("node", "component", "size", "matches", "weight", "room").alias(
            "holder"
        ),
    )
