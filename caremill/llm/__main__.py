"""Command-line entry point for corpus jobs: ``python -m caremill.llm JOB DATA_DIR [options]``."""

from caremill import cli
from caremill.llm import jobs

cli.main(jobs=cli.discover_jobs(jobs))
