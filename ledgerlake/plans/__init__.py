"""The warehouse jobs. Each public job takes ``(spark, tables_dir, ...)``, reads the raw
tables it needs from ``tables_dir`` and returns a lazy DataFrame (sink jobs return what
they wrote, read back). The ``build_*`` functions hold the logic on DataFrames so they can
be reused on any source."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns, kept beside its code
    (``plans/<name>.sql``) and used by the tests as an independent oracle."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
