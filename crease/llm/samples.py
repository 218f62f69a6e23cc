"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import unit_hash


def held_out() -> Column:
    """Whether a document is kept for testing and never learned from: a quarter of all, by ``doc_id``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def class_shares(rows: DataFrame, label: str, most: int) -> dict[object, float]:
    """Share of each class to draw so that about ``most`` rows of it are drawn at most."""
    return {r[label]: min(1.0, most / r["count"]) for r in rows.groupBy(label).count().collect()}


def drawn(label: str, shares: dict[object, float], seed: int = 0) -> Column:
    """Whether a row is in the sample; depends on its ``doc_id`` and class alone."""
    share = F.lit(0.0)
    for value, part in shares.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(part)).otherwise(share)
    return unit_hash(F.col("doc_id"), seed=seed) < share
