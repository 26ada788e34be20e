"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

* ``reviews``   - baskets, mining, two-pass chunks, probes and reports on reviews
* ``lines``     - ingestion and audit of exported ``user_id,business_id`` lines
* ``estimates`` - approximate counts, quantiles, heavy hitters and sampling
* ``orders``    - brand, part and order baskets from the order tables
* ``checkins``  - same-day visit baskets from check-ins
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """The DuckDB statement that states what the job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()
