"""Entry point for ``python -m tillbook.llm``, which runs the corpus jobs."""

from tillbook.cli import main
from tillbook.jobs import discover_jobs
from tillbook.llm import queries

CORPUS_JOBS = {job.__name__: job for job in discover_jobs(queries)}

if __name__ == "__main__":
    main(jobs=CORPUS_JOBS)
