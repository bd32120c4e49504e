"""Names for columns that an operator adds for a while, beside any that its input has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes not to be a column of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
