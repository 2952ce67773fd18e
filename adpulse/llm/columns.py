"""Keeping a caller's columns apart from those an operator adds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but the ``used`` ones in a single one, and the selection that restores them."""
    others = [c for c in docs.columns if c not in used]
    kept = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("_kept")
    restored = [F.col("_kept")[c].alias(c) if c in others else F.col(c) for c in docs.columns]
    return docs.select(*used, kept), restored
