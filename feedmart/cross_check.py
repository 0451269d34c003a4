"""Independent DuckDB reference queries for validating job output.

A job whose result can be reproduced exactly in SQL has a <job>.sql file in its directory. For other jobs, a
descriptively named file covers the exactly reproducible part. The queries refer to the input tables by name
and share the staging CTEs defined in typed_rows.sql.
"""

from __future__ import annotations

from pathlib import Path

from feedmart.jobs import discover_jobs

_PACKAGE = Path(__file__).parent


def with_staging_ctes(query: str) -> str:
    """Prepend the shared staging CTEs to a query to form a complete SQL statement."""
    return (
        f"{(_PACKAGE / 'typed_rows.sql').read_text('utf-8')}SELECT * FROM (\n{query})"
    )


def load_statements() -> dict[str, str]:
    """Load all reference queries, keyed by file stem."""
    return {
        path.stem: with_staging_ctes(path.read_text("utf-8"))
        for path in sorted(_PACKAGE.glob("*/**/*.sql"))
    }


def load_job_statements() -> dict[str, str]:
    """Load the reference queries that reproduce a job's full result, keyed by job name."""
    jobs = discover_jobs()
    return {
        name: statement for name, statement in load_statements().items() if name in jobs
    }
