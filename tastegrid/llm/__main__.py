"""Command-line entry point: ``python -m tastegrid.llm <job> --data-dir <folder> [options]``."""

from tastegrid.cli import main
from tastegrid.llm import queries

JOBS = [
    queries.minhash_near_dedup,
    queries.suffix_array_dedup,
    queries.benchmark_decontamination,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.license_scan,
    queries.html_main_text,
    queries.chat_perspectives,
    queries.byte_bpe_round_trip,
    queries.vantage_neighbours,
]

main(jobs={job.__name__: job for job in JOBS})
