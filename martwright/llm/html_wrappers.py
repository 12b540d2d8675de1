"""Extract the main text of web pages by wrapper induction.

Every page of a host is aligned with one exemplar page. Exemplar positions where most pages have
the same text, or one of a few recurring texts, belong to the template; positions that vary are
slots. Menus and ads can also vary freely, so slots whose markup identifies them as boilerplate are dropped too.
"""

from __future__ import annotations

import functools
import json
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.columns import text_or_empty
from martwright.llm.html_tree import (
    Block,
    Element,
    Page,
    digest,
    hash_label_paths,
    match_trees,
)
from martwright.llm.tasks import Batches, map_batches, schema_ddl
from martwright.llm.workspace import Workspace
from martwright.operators.joins import enrich
from martwright.session import materialize_as_parquet

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Minimum fraction of a host's pages (and at least two) that must have a text at a position for it to be recurring.
_RECURRING_SHARE = 0.02


def induce_wrappers(pages: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Induce a wrapper (an ``exemplar`` tree and its ``constants``) for each ``host`` that has a template.

    ``pages`` must have ``url`` and ``html`` columns. The exemplar is the smallest page with the host's most
    common layout. The recurring texts at a position are constants if together they appear on more than
    ``min_share`` of the host's pages. Pages are deduplicated by article so that duplicates are not mistaken
    for a template. Pages whose URL has no host are ignored.
    """
    with Workspace(pages.sparkSession, "wrappers") as workspace:
        host_pages = pages.select(_extract_host(), text_or_empty("html")).filter(
            "host IS NOT NULL"
        )
        summaries = map_batches(
            host_pages,
            _summarize_pages,
            "host string, article long, layout long, tree string",
        )
        canonical_page = F.min(F.struct("layout", "tree")).alias("page")
        trees = workspace.store(
            summaries.groupBy("host", "article")
            .agg(canonical_page)
            .select("host", "page.*")
        )

        smallest_tree = F.min(F.struct(F.length("tree"), "tree"))["tree"]
        layouts = trees.groupBy("host", "layout").agg(
            F.count("*").alias("pages"), smallest_tree.alias("tree")
        )
        most_common_tree = F.max(F.struct("pages", F.length("tree"), "tree"))["tree"]
        hosts = layouts.groupBy("host").agg(
            F.sum("pages").alias("pages"), most_common_tree.alias("exemplar")
        )
        hosts = workspace.store(hosts.filter("pages > 1"))

        tree_pairs = enrich(trees, hosts, ["host"], "inner", probe=trees)
        occurrences = map_batches(
            tree_pairs,
            _align_to_exemplars,
            "host string, pages long, place int, digest long",
        )
        text_counts = occurrences.groupBy("host", "pages", "place", "digest").count()
        recurring = text_counts.filter(
            F.col("count") >= F.greatest(F.col("pages") * _RECURRING_SHARE, F.lit(2))
        )
        share = F.sum("count").over(Window.partitionBy("host", "place")) / F.col(
            "pages"
        )
        template_texts = recurring.withColumn("share", share).filter(
            F.col("share") > min_share
        )
        constants_json = F.to_json(F.collect_list(F.array("place", "digest")))
        constants = template_texts.groupBy("host").agg(
            constants_json.alias("constants")
        )
        return materialize_as_parquet(hosts.join(constants, "host").drop("pages"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with one content block per line in document order.

    HTML entities are decoded and whitespace within a block is collapsed. Pages with no URL, or whose
    host has no wrapper, fall back to markup heuristics alone. Null or empty HTML yields an empty
    string, malformed HTML is parsed on a best-effort basis, and duplicate rows are preserved.
    """
    host_pages = pages.select("page_id", "url", _extract_host(), text_or_empty("html"))
    with_wrappers = enrich(
        host_pages, wrappers, ["host"], probe=pages.select(_extract_host())
    )
    return map_batches(
        with_wrappers,
        _extract_text_batches,
        f"{schema_ddl(pages, 'page_id', 'url')}, text string",
    )


def _extract_host() -> Column:
    return F.nullif(
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")


_load_tree = functools.lru_cache(maxsize=256)(json.loads)


@functools.lru_cache(maxsize=256)
def _load_constants(listed: str) -> set[tuple[int, int]]:
    return set(map(tuple, json.loads(listed)))


def _summarize_pages(batches: Batches) -> Batches:
    for batch in batches:
        articles, layouts, trees = [], [], []
        for source in batch["html"]:
            page = Page(source.as_py())
            articles.append(
                digest(_select_article_blocks(_select_content_blocks(page)))
            )
            layouts.append(
                xxhash.xxh32_intdigest(
                    json.dumps(sorted(hash_label_paths(page.tree))).encode()
                )
            )
            trees.append(json.dumps(page.tree, separators=(",", ":")))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "article": articles,
                "layout": layouts,
                "tree": trees,
            }
        )


def _align_to_exemplars(batches: Batches) -> Batches:
    for batch in batches:
        row_indices, positions, digests = [], [], []
        for row_index, (exemplar, tree) in enumerate(
            zip(batch["exemplar"].to_pylist(), batch["tree"].to_pylist())
        ):
            for (_, position, _), (_, _, text_digest) in match_trees(
                _load_tree(exemplar), json.loads(tree)
            )[1]:
                row_indices.append(row_index)
                positions.append(position)
                digests.append(text_digest)
        occurrences = batch.select(["host", "pages"]).take(
            pa.array(row_indices, pa.int64())
        )
        occurrences = occurrences.append_column(
            "place", pa.array(positions, pa.int32())
        )
        yield occurrences.append_column("digest", pa.array(digests, pa.int64()))


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in batches:
        texts = []
        for row in batch.select(["html", "exemplar", "constants"]).to_pylist():
            page, template = Page(row["html"]), set()
            if row["exemplar"]:
                constants = _load_constants(row["constants"])
                for (_, position, _), (_, leaf, text_digest) in match_trees(
                    _load_tree(row["exemplar"]), page.tree
                )[1]:
                    if (position, text_digest) in constants:
                        template.update(
                            block
                            for block in page.leaves[leaf]
                            if not _is_article_prose(block)
                        )
            texts.append(
                "\n".join(
                    block.text
                    for block in _select_content_blocks(page)
                    if block not in template
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _is_article_prose(block: Block) -> bool:
    """Check for a plain paragraph or heading of an article, which is content even if it recurs in other articles."""
    element = block.parent
    if element.label in ("p", "h1", "h2", "h3") and element.parent is not None:
        element = element.parent
    return element.tag == "article"


def _select_content_blocks(page: Page) -> list[Block]:
    """Return the non-boilerplate blocks of the article or main element, falling back to all non-link body blocks."""
    wrappers = _find_content_wrappers(page)
    # Cache of each element's innermost region: "frame" (boilerplate), "article", "main" or "body".
    regions: dict[Element | None, str] = {None: "body"}

    def resolve_region(element: Element | None) -> str:
        unresolved = []
        while element not in regions:
            unresolved.append(element)
            element = element.parent
        region = regions[element]
        for descendant in reversed(unresolved):
            if descendant.framing and descendant not in wrappers:
                region = "frame"
            elif descendant.tag in ("article", "main") and region in ("body", "main"):
                region = descendant.tag
            regions[descendant] = region
        return region

    for target_region in ("article", "main"):
        if blocks := [
            block
            for block in page.blocks
            if resolve_region(block.parent) == target_region
        ]:
            return blocks
    return [
        block
        for block in page.blocks
        if resolve_region(block.parent) == "body" and not block.linked
    ]


def _find_content_wrappers(page: Page) -> set[Element]:
    """Find non-header elements that contain both the headline and the longest block.

    These hold content even if they look like boilerplate, as a page-wide form does.
    """

    def get_ancestors(block: Block | None) -> set[Element]:
        ancestors, element = set(), block and block.parent
        while element is not None:
            ancestors.add(element)
            element = element.parent
        return ancestors

    headline = next((block for block in page.blocks if block.parent.tag == "h1"), None)
    longest = max(page.blocks, key=lambda block: len(block.text), default=None)
    return {
        element
        for element in get_ancestors(headline) & get_ancestors(longest)
        if element.tag != "header"
    }


def _select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Select the blocks used to deduplicate pages: the headline and those in the most prose-like container.

    Blocks are scored by squared length, because boilerplate can also contain a lot of text, but in short blocks.
    """
    scores = Counter()
    for block in blocks:
        scores[block.parent.parent] += len(block.text) ** 2
    best_container = max(scores, key=scores.get, default=None)
    return [
        block
        for block in blocks
        if block.parent.parent is best_container or block.parent.tag == "h1"
    ]
