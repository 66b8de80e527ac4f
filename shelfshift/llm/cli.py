"""CLI for the corpus jobs: one command per job, with the job's arguments exposed as options."""

from collections.abc import Sequence

from shelfshift.cli import run_command
from shelfshift.llm import jobs

_JOBS = (
    jobs.quality_scores,
    jobs.simhash_components,
    jobs.suffix_dedup,
    jobs.phrase_dedup,
    jobs.benchmark_leaks,
    jobs.source_mix,
    jobs.balanced_shards,
    jobs.token_counts,
    jobs.packed_tokens,
    jobs.similar_vectors,
    jobs.token_alignment,
    jobs.token_pairs,
    jobs.source_divergence,
    jobs.document_fingerprints,
    jobs.source_fingerprints,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the corpus job specified in `argv` and return the exit code."""
    return run_command(
        "shelfshift.llm",
        "Corpus preparation on Spark.",
        {job.__name__: job for job in _JOBS},
        argv,
    )
