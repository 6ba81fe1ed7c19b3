"""Labels of documents, and the fold that no model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in so many is held out.
FOLDS = 5


def held_out(doc_id: str) -> Column:
    """Whether a document only serves for measuring; a missing id doesn't."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def clear_labels(labels: DataFrame, label: str, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the documents labelled without contradiction."""
    found = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id"))
    found = found.agg(F.min(label).cast("int").alias("label"), F.max(label).alias("most"))
    return found.filter("label = most and doc_id is not null").select("doc_id", "label")
