"""CLI entry point for the corpus jobs: `python -m latentframe.llm <job> --data FOLDER`."""

from collections.abc import Sequence

from latentframe import cli
from latentframe.jobs import get_module_jobs
from latentframe.llm import jobs

JOBS = get_module_jobs(jobs)
TABLES = ("documents", "labels", "embeddings")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job, and show or write its result."""
    cli.run(JOBS, TABLES, argv)


if __name__ == "__main__":
    main()
