"""Column selection by delivered names, which may hold spaces, dots, apostrophes or question marks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """The column called exactly ``name``; a dot is part of the name, not field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``mapping`` is delivered name -> new name.

    Values and row count are unchanged; columns not in ``mapping`` are
    dropped, and a missing one is an error.
    """
    return df.select(*[quoted(source).alias(target) for source, target in mapping.items()])
