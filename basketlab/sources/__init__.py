"""Sources: parquet tables by name and line-numbered text exports of pairs."""

from basketlab.sources.tables import table

__all__ = ["table"]
