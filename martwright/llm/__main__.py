"""Run a corpus query from the command line."""

from martwright.cli import main
from martwright.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.license_labels,
        queries.near_duplicate_groups,
        queries.benchmark_overlap,
        queries.language_model_scores,
        queries.source_mix,
        queries.token_counts,
        queries.token_shards,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
