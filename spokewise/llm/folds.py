"""Repeatable splits of a corpus by document id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: its id's CRC-32, as text, leaves ``fold`` by ``folds``.

    Documents without an id are never learned from.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(True))
