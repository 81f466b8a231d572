"""Let steps over documents use any names for their own columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def using(*columns: str) -> Callable[[Callable[[DataFrame], DataFrame]], Callable[[DataFrame], DataFrame]]:
    """Show a step only these columns, as far as there are any; the others go round it in one, whatever their names."""

    def over(step: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
        @wraps(step)
        def run(documents: DataFrame) -> DataFrame:
            names = documents.columns
            others = [F.col(f"`{c}`") for c in names if c not in columns]
            packed = F.struct(*others or [F.lit(None).alias("none")]).alias("_others")
            done = step(documents.select(*[c for c in names if c in columns], packed))
            return done.select(*[F.col(c) if c in columns else F.col("_others").getField(c).alias(c) for c in names])

        return run

    return over
