"""``python -m scorevane.llm JOB`` runs one corpus query."""

from scorevane.cli import discover_jobs, main
from scorevane.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
