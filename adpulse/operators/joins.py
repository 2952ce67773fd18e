"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adpulse.session import shared_dir


def settled(lookup: DataFrame) -> DataFrame:
    """Store a derived lookup table before it is joined.

    Spark broadcasts it if its size allows.  A larger one is joined with a
    shuffle, in which adaptive execution can split a key that holds many rows
    of the other side, as neither side is computed inside the join's stage.
    """
    shared_dir(lookup.sparkSession)
    return lookup.checkpoint()
