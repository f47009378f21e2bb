"""Streams over several files, stopped and started again, must end where a batch over all rows does."""

import os

import pytest
from pyspark.sql import functions as F

from litterscope.operators.admin import admin_labels
from litterscope.operators.staging import published_fixes
from litterscope.sources.tables import load_tables, read_table
from litterscope.streaming import fixes, refresh_stream, sightings


@pytest.fixture
def arriving(spark, sf0001, tmp_path):
    """A data folder whose streamed table arrives in parts; each part repeats rows of the one before."""
    root = tmp_path / "data"
    root.mkdir()
    for name in os.listdir(sf0001):
        os.symlink(os.path.join(sf0001, name), root / name)

    def arrive(name: str, part: int) -> str:
        folder = root / f"{name}.parquet"
        if part == 0:
            folder.unlink()
        rows = read_table(spark, sf0001, name).where(F.pmod(F.hash("id"), F.lit(4)).isin(part, part + 1))
        rows.coalesce(2).write.mode("append").parquet(str(folder))
        return root.as_uri()

    return arrive


def test_sightings_stream_equals_batch(spark, sf0001, arriving, tmp_path):
    for part in (0, 2):
        root = arriving("trash", part)
        counts = sightings.campaign_count_stream(spark, root, str(tmp_path / "counts"))
        days = sightings.daily_count_stream(spark, root, str(tmp_path / "days"))
        labels = sightings.label_stream(spark, root, str(tmp_path / "labels"))
    t = load_tables(spark, sf0001)
    every = t.trash.dropDuplicates(["id"])
    assert dict(counts.collect()) == dict(every.where("id_ref_campaign_fk IS NOT NULL").groupBy("id_ref_campaign_fk").count().collect())
    assert {r.day: r.n_sightings for r in days.collect()} == dict(every.groupBy(F.to_date("time")).count().collect())
    points = every.select("id", F.col("the_geom.x").alias("px"), F.col("the_geom.y").alias("py"))
    wanted = admin_labels(points, t.municipality, t.department, t.admin_state, t.country).select(*labels.columns)
    assert sorted(labels.collect(), key=lambda r: r.id) == sorted(wanted.collect(), key=lambda r: r.id)


@pytest.mark.parametrize("stream, sink", [(sightings.campaign_count_stream, "counts"), (sightings.label_stream, "labels"), (sightings.daily_count_stream, "sightings")])
def test_a_backlog_of_files_shares_a_micro_batch(spark, sf0001, arriving, tmp_path, stream, sink):
    for part in (0, 1, 2):
        root = arriving("trash", part)
    stream(spark, root, str(tmp_path / "work"))
    assert len(list((tmp_path / "work" / sink).glob("batch=*"))) == 1


def test_late_fixes_change_their_successors(spark, sf0001, arriving, tmp_path):
    for part in (0, 2):
        got = fixes.fix_metrics_stream(spark, arriving("trajectory_point", part), str(tmp_path / "fixes"))
    points = read_table(spark, sf0001, "trajectory_point").where("id_ref_campaign_fk IS NOT NULL")
    wanted = {r.id: r for r in published_fixes(points, None).select(*got.columns).collect()}
    rows = got.collect()
    assert len(rows) == len(wanted) > 0
    for r in rows:
        for value, right in zip(r, wanted[r.id]):
            assert value == (pytest.approx(right) if isinstance(right, float) else right)


def test_refresh_stream_reports_each_campaign_once(spark, sf0001, arriving, tmp_path, monkeypatch):
    """Stopped after the first files and started again for the rest; a third start finds nothing new.

    The refresh itself is replaced by one that puts every campaign on river 7.
    """
    runs = []

    def publish(spark, t, store, run_ts, arrived):
        runs.append({r.campaign_id for r in arrived.collect()})
        rows = arrived.select(F.col("campaign_id").alias("id_ref_campaign_fk"), F.lit(7).cast("long").alias("id_ref_river_fk"))
        store.write({name: rows for name in ("trajectory_point_river", "campaign_river", "trash_river")})

    monkeypatch.setattr(refresh_stream.rf, "refresh", publish)
    for part in (0, 2, None):
        root = root if part is None else arriving("campaign", part)
        rows = refresh_stream.refresh_stream(spark, root, str(tmp_path / "refresh")).collect()
    waiting = {r.id for r in read_table(spark, sf0001, "campaign").where("has_been_computed IS NULL").collect()}
    assert len(runs) == 2 and runs[0] | runs[1] == waiting
    assert sorted(map(tuple, rows)) == sorted((id, 7, 1, 1) for id in waiting)
