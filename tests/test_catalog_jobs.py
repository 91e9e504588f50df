"""Catalog audit, fill, snapshot and suggestion jobs on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators.features import keyed_side
from shelfwise.plans import catalog_jobs, inputs


def test_snapshot_merge_is_idempotent(spark, sf0001):
    accepted = inputs.accepted_catalog(spark, sf0001)
    snapshot = catalog_jobs.merge_snapshot(None, accepted)
    again = catalog_jobs.merge_snapshot(snapshot, accepted)
    assert sorted(snapshot.collect()) == sorted(again.collect())
    # Re-sent files carry older export times and never replace newer rows.
    resent = accepted.where(F.col("file_name").contains("-resent"))
    assert sorted(catalog_jobs.merge_snapshot(snapshot, resent).collect()) == sorted(snapshot.collect())
    assert snapshot.select("id").distinct().count() == snapshot.count()
