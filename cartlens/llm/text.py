"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes, split at spaces and the ASCII controls 9 to 13."""
    # bytes.split() knows exactly these six separators; str.split() knows more.
    return text.encode("utf-8", "surrogatepass").split() if text else []


def seeded_hash(column: Column, seed: int) -> Column:
    """A well mixed signed 64-bit hash of ``column`` that differs by ``seed``."""
    return F.xxhash64(column, F.lit(seed))


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def bounded_ids(ids: DataFrame, column: str, rows: int, seed: int = 17) -> DataFrame:
    """At most ``rows`` distinct non-null ids, chosen by hash: small enough to broadcast."""
    return (ids.where(F.col(column).isNotNull()).select(column).distinct()
            .orderBy(seeded_hash(F.col(column), seed), column).limit(rows))


def bound_batches(rows: int = 1000) -> None:
    """Let Arrow batches of the current session hold at most ``rows`` rows.

    Whole texts can be long, and Python workers keep the memory of their largest batch.
    """
    conf, name = SparkSession.active().conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, str(rows))


def map_text(text: Column, function: Callable, returns: str) -> Column:
    """``function`` of each whole text (None for null), exchanged with Python in Arrow batches."""
    bound_batches()

    @F.pandas_udf(returns)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([function(t) for t in texts], dtype=object)

    return run(text)
