"""Reference queries in DuckDB SQL, for validating job results on sample data."""

from importlib.resources import files


def sql_statement(job_name: str) -> str:
    """Load the reference SQL for a job in ``queries``. It is written for clarity, not scale."""
    return (files("riskloom.llm") / "sql" / f"{job_name}.sql").read_text("utf-8")
