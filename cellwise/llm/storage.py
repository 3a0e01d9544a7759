"""Bounded samples, and the library's intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.sources.intermediate import new_path, shared_folder, stored

__all__ = ["bounded_sample", "new_path", "shared_folder", "stored"]


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of a table, the same ones each time; all of them if there are no more.

    A row is in by the hash of its key, so the sample is drawn where the rows lie.
    """
    total = df.count()
    if total <= rows:
        return df
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return df.where(share < rows / total)
