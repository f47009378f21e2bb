"""Refresh and nightly job on the smallest survey, run twice."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from litterscope.plans import refresh
from litterscope.plans.store import PublishedStore
from litterscope.sources.tables import load_tables


def test_store_writes_tables_side_by_side(spark, tmp_path, monkeypatch):
    """Each table waits until the other is being written too."""
    both, listed = threading.Barrier(2, timeout=60), PublishedStore._written

    def met(self, folder):
        both.wait()
        return listed(self, folder)

    monkeypatch.setattr(PublishedStore, "_written", met)
    store = PublishedStore(spark, str(tmp_path / "store"))
    store.write({name: spark.range(rows).select(F.col("id")) for name, rows in (("river", 3), ("segment", 5))})
    assert (store.read("river").count(), store.read("segment").count()) == (3, 5)


def test_new_segment_repeats_its_rivers_figures(spark, sf0001, tmp_path):
    """A segment added to a river that the second batch doesn't touch gets that river's published figures."""
    full = load_tables(spark, sf0001)
    store = PublishedStore(spark, str(tmp_path / "store"))
    pending = full.campaign.where(F.col("has_been_computed").isNull()).select(F.col("id").alias("campaign_id"))
    last = pending.agg(F.max("campaign_id")).first()[0]
    first_segments = full.segment.where(F.col("id") % 2 == 0)
    refresh.refresh(spark, full.replace(segment=first_segments), store, arrived=pending.where(F.col("campaign_id") != last))
    refresh.refresh(spark, full, store)
    rivers = {r.id: r for r in store.read("river").drop("feature_collection").collect()}
    rows = store.read("segment").where("id_ref_river_fk IS NOT NULL").drop("feature_collection").collect()
    assert {r.id for r in rows if r.id % 2} and any(r.count_trash_river for r in rows if r.id % 2)
    for r in rows:
        assert (r.count_trash_river, r.nb_campaign_river) == (rivers[r.id_ref_river_fk].count_trash, rivers[r.id_ref_river_fk].nb_campaign)


def rounded(value):
    if isinstance(value, (list, tuple)):
        return [rounded(v) for v in value]
    return round(value, 5) if isinstance(value, float) else value
