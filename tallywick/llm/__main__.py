"""Command-line entry point for the corpus jobs: ``python -m tallywick.llm <job> <data> [options]``."""

from tallywick.cli import discover_jobs, main
from tallywick.llm import jobs

main(jobs=discover_jobs(jobs))
