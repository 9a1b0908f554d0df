"""End-to-end batch jobs.  Each job has a library form over DataFrames and a
``*_job(spark, tables_dir)`` form that reads the Parquet tables of a folder."""

from importlib import resources as _resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns over the same tables.

    Used by the test suite as an independent statement of each job's
    result; not every job has one.
    """
    return _resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = _resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
