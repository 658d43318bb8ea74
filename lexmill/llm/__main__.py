"""Training data CLI. Run with ``python -m lexmill.llm`` or pass this file to spark-submit."""

import sys

from lexmill.cli import main
from lexmill.llm import jobs

JOBS = (
    jobs.quality_verdicts,
    jobs.quality_rule_ablations,
    jobs.toxicity_scores,
    jobs.similar_documents,
    jobs.benchmark_contamination,
    jobs.language_model_scores,
    jobs.length_bucket_batches,
    jobs.url_verdicts,
    jobs.archive_pages,
    jobs.hard_negative_triples,
    jobs.piece_round_trips,
    jobs.benchmark_search_results,
)

sys.exit(main(catalog={job.__name__: job for job in JOBS}))
