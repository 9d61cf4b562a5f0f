"""Helpers shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.session import fresh_dir


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    The optimizer may copy an aliased expression into every filter and projection that
    uses it, and splits a JSON parse into one parse per extracted field. A generator's
    output cannot be copied that way, so an expensive expression (a JSON parse of a
    whole page or message) wrapped in a one-element ``inline`` runs once per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in columns.items()]))))


def materialize(df: DataFrame, purpose: str, scratch: str | None = None) -> DataFrame:
    """Write a derived table to the shared checkpoint folder and read it back.

    Used for small per-poll or per-slot tables that a large table is joined with: the
    written files give the planner a measured size, so it broadcasts the table only
    when it is below ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
    shuffle join beyond that. It also cuts the lineage, so a lost executor does not
    recompute the aggregate. ``scratch`` puts the table in a folder the caller removes
    when its job is done (one folder per streaming micro-batch, for example).
    """
    path = (f"{scratch}/{purpose}-{uuid.uuid4().hex[:12]}" if scratch
            else f"{fresh_dir(df.sparkSession, purpose)}/table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
