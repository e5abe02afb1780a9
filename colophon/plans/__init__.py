"""End-to-end jobs.

Each module holds DataFrame-level pipelines (inputs are DataFrames, parameters
are arguments) and ``*_job(spark, tables_dir, ...)`` entry points that read the
tables of a folder with their declared schemas and run the pipeline.
"""

from importlib import resources


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named like the tables.

    Kept beside the job code as ``<name>.sql``; the tests compare each job with it.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
