"""Subject-area models, reports and end-to-end jobs."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what the query ``name`` returns, as shipped in ``plans/sql``."""
    return resources.files("martkit.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
