"""Incremental refresh of the published survey tables.

A run (1) enrols unprocessed campaigns into the work ledger, (2) takes the
pending ones as its batch, (3) computes their fact rows, (4) replaces the
batch campaigns' rows in the six fact tables, (5) recomputes the river and
segment rows the batch can change, from all published link rows (the history
of earlier batches included) and upserts them by id, (6) rebuilds the map
features, (7) marks the batch computed, and publishes one new store version.  Only buckets
that hold a changed row are written, and only features of changed rows rebuilt;
all other files stay as they are.  Replaying a batch or running with nothing pending changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.functions.joins import at_once, cut_lineage
from litterscope.operators import features
from litterscope.operators.coverage import monitored_area
from litterscope.plans.pipeline import DEFAULT_RUN_TS, FACT_TABLES, batch_report, dimension_metrics, run_batch
from litterscope.plans.store import PublishedStore
from litterscope.schemas import LEDGER
from litterscope.sources.tables import SurveyTables

FLAGS = "campaign_flags"
LEDGER_TABLE = "ledger"
SORT_KEYS = {"campaign_river": ["id_ref_campaign_fk", "distance"], "trajectory_point": ["id_ref_campaign_fk", "time", "id"]}


def effective_flags(campaign: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``id, has_been_computed``: the stored flag where the store knows the campaign, else the raw one."""
    raw = campaign.select("id", F.col("has_been_computed").alias("_raw"))
    if stored is None:
        return raw.select("id", F.col("_raw").alias("has_been_computed"))
    st = stored.select("id", F.col("has_been_computed").alias("_st"), F.lit(True).alias("_known"))
    j = raw.join(st, "id", "left")
    return j.select("id", F.when(F.col("_known"), F.col("_st")).otherwise(F.col("_raw")).alias("has_been_computed"))


def enrol(flags: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger plus every null-flag campaign it does not hold yet, with both flags null.

    The anti join only looks at non-null ledger ids, so a null id never blocks enrolment.
    """
    known = ledger.where(F.col("campaign_id").isNotNull()).select("campaign_id")
    new = (
        flags.where(F.col("has_been_computed").isNull())
        .select(F.col("id").alias("campaign_id"))
        .join(known, "campaign_id", "left_anti")
        .select("campaign_id", F.lit(None).cast("boolean").alias("campaign_has_been_computed"), F.lit(None).cast("boolean").alias("river_has_been_computed"))
    )
    return ledger.unionByName(new)


def pending(ledger: DataFrame) -> DataFrame:
    """Ledger ids whose two completion flags are both null."""
    return ledger.where(
        F.col("campaign_id").isNotNull() & F.col("campaign_has_been_computed").isNull() & F.col("river_has_been_computed").isNull()
    ).select("campaign_id").distinct()


def mark_computed(ledger: DataFrame, flags: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    b = batch.select("campaign_id", F.lit(True).alias("_in"))
    led = ledger.join(b, "campaign_id", "left").select(
        "campaign_id",
        F.when(F.col("_in"), True).otherwise(F.col("campaign_has_been_computed")).alias("campaign_has_been_computed"),
        F.when(F.col("_in"), True).otherwise(F.col("river_has_been_computed")).alias("river_has_been_computed"),
    )
    fl = flags.join(b.withColumnRenamed("campaign_id", "id"), "id", "left").select(
        "id", F.when(F.col("_in"), True).otherwise(F.col("has_been_computed")).alias("has_been_computed")
    )
    return led, fl


def _replace(old: DataFrame | None, fresh: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    if old is None:
        return fresh
    kept = old.join(batch.select(F.col("campaign_id").alias(key)), key, "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def _upsert(old: DataFrame | None, fresh: DataFrame) -> DataFrame:
    if old is None:
        return fresh
    kept = old.join(fresh.select("id"), "id", "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def empty_ledger(spark: SparkSession) -> DataFrame:
    # Rows from Python, even none, would start its workers first.
    return spark.range(0).select(*[F.lit(None).cast(column.dataType).alias(column.name) for column in LEDGER])


def refresh(
    spark: SparkSession, t: SurveyTables, store: PublishedStore, run_ts: dt.datetime = DEFAULT_RUN_TS, arrived: DataFrame | None = None
) -> DataFrame:
    """Publish every pending campaign; returns one report row per campaign of the run.

    ``arrived`` (column ``campaign_id``) limits which campaigns are enrolled; all
    others keep their flags.  With nothing pending, no version is written.
    """
    prev = {name: store.read(name) for name in [*FACT_TABLES, "river", "segment", FLAGS, LEDGER_TABLE]}
    flags = effective_flags(t.campaign, prev[FLAGS])
    candidates = flags if arrived is None else flags.join(arrived.select(F.col("campaign_id").alias("id")), "id", "left_semi")
    ledger = enrol(candidates, prev[LEDGER_TABLE] if prev[LEDGER_TABLE] is not None else empty_ledger(spark))
    ledger = cut_lineage(ledger)
    batch = cut_lineage(pending(ledger))
    if prev["river"] is not None and batch.isEmpty():
        return batch_report(batch, prev["trajectory_point_river"], prev["campaign_river"], prev["trash_river"])
    fresh = run_batch(t, batch, run_ts).facts()
    # All link rows, those of earlier batches included.
    links = {
        name: _replace(_strip_features(prev[name]), fresh[name], batch, FACT_TABLES[name])
        for name in ("trajectory_point_river", "campaign_river", "trash_river")
    }
    touched = cut_lineage(_touched_rivers(t, prev, fresh["trajectory_point_river"], batch))
    rivers_in = t.river.join(touched, "id", "left_semi")
    seg_in = t.segment.join(touched.withColumnRenamed("id", "id_ref_river_fk"), "id_ref_river_fk", "left_semi")
    if prev["segment"] is not None:
        seg_in = seg_in.unionByName(t.segment.join(prev["segment"].select("id"), "id", "left_anti")).dropDuplicates(["id"])
    else:
        seg_in = t.segment
    changed_geography = t.replace(river=rivers_in, segment=seg_in)
    surveyed = links["campaign_river"].select(F.col("id_ref_river_fk").alias("id"), "the_geom").join(touched, "id", "left_semi")
    (river_rows, segment_rows), ground = at_once(
        spark,
        [
            lambda: dimension_metrics(changed_geography, *links.values()),
            lambda: cut_lineage(monitored_area(surveyed, "id").select("id", "the_geom_monitored")),
        ],
    )
    fresh |= {"river": river_rows.join(ground, "id", "left"), "segment": segment_rows}
    own = links["trash_river"].join(touched.withColumnRenamed("id", "id_ref_river_fk"), "id_ref_river_fk", "left_semi")
    fresh = with_features(changed_geography, fresh, own)
    fresh[LEDGER_TABLE], fresh[FLAGS] = mark_computed(ledger, flags, batch)

    changed = {}
    by_campaign = store.buckets_of(batch)
    for name in FACT_TABLES:
        if prev[name] is not None:
            changed[name] = by_campaign
            fresh[name] = _replace(store.read(name, by_campaign), fresh[name], batch, FACT_TABLES[name])
    for name in ("river", "segment"):
        if prev[name] is not None:
            changed[name] = store.buckets_of(fresh[name].select("id"))
            fresh[name] = _upsert(store.read(name, changed[name]), fresh[name])
    if prev[LEDGER_TABLE] is not None:
        changed[LEDGER_TABLE] = by_campaign
    if prev[FLAGS] is not None:
        unknown = flags.join(prev[FLAGS].select("id"), "id", "left_anti").select(F.col("id").alias("campaign_id"))
        changed[FLAGS] = store.buckets_of(batch.unionByName(unknown))
    store.write(fresh, SORT_KEYS, changed)
    return batch_report(batch, *[store.read(name, by_campaign) for name in ("trajectory_point_river", "campaign_river", "trash_river")])


def _touched_rivers(t: SurveyTables, prev: dict[str, DataFrame | None], snapped: DataFrame, batch: DataFrame) -> DataFrame:
    """``id`` of the rivers a batch can change: matched now, matched by its campaigns before, never published, or with a new segment."""
    touched = snapped.select(F.col("id_ref_river_fk").alias("id"))
    if prev["trajectory_point_river"] is not None:
        own = batch.select(F.col("campaign_id").alias("id_ref_campaign_fk"))
        before = prev["trajectory_point_river"].join(own, "id_ref_campaign_fk", "left_semi")
        touched = touched.unionByName(before.select(F.col("id_ref_river_fk").alias("id")))
    if prev["river"] is None:
        return t.river.select("id").unionByName(touched).where(F.col("id").isNotNull()).distinct()
    # A segment that is new on a published river repeats that river's figures.
    new_segments = t.segment.join(prev["segment"].select("id"), "id", "left_anti")
    touched = touched.unionByName(t.river.select("id").join(prev["river"].select("id"), "id", "left_anti"))
    return touched.unionByName(new_segments.select(F.col("id_ref_river_fk").alias("id"))).where(F.col("id").isNotNull()).distinct()


def _strip_features(df: DataFrame | None) -> DataFrame | None:
    return None if df is None else df.drop("feature_collection")


def with_features(t: SurveyTables, tables: dict[str, DataFrame], sightings: DataFrame | None = None) -> dict[str, DataFrame]:
    """Add the GeoJSON ``feature_collection`` column to segment, river, trash_river and campaign_river.

    ``sightings`` are all assigned sightings of the rows' rivers, if ``tables`` holds only some.
    """
    out = dict(tables)
    base = {k: _strip_features(v) for k, v in tables.items()}
    by_type = cut_lineage(features.trash_by_type(base["trash_river"] if sightings is None else sightings, t.trash, t.trash_type))
    seg_f = features.segment_features(t.segment, base["segment"], base["river"], t.river, by_type)
    riv_f = features.river_features(t.river, base["river"], by_type)
    tr_f = features.trash_features(base["trash_river"], t.trash, t.trash_type, t.campaign, t.volunteer, t.river)
    cr_f = features.campaign_features(base["campaign_river"], t.campaign, t.volunteer, t.river, by_type)
    out["segment"] = base["segment"].join(seg_f.withColumnRenamed("feature", "feature_collection"), "id", "left")
    out["river"] = base["river"].join(riv_f.withColumnRenamed("feature", "feature_collection"), "id", "left")
    out["trash_river"] = base["trash_river"].join(
        tr_f.withColumnRenamed("trash_id", "id_ref_trash_fk").withColumnRenamed("feature", "feature_collection"),
        "id_ref_trash_fk",
        "left",
    )
    out["campaign_river"] = base["campaign_river"].join(
        cr_f.withColumnRenamed("campaign_id", "id_ref_campaign_fk").withColumnRenamed("feature", "feature_collection"),
        "id_ref_campaign_fk",
        "left",
    )
    return out


def reset(spark: SparkSession, t: SurveyTables, store: PublishedStore) -> DataFrame:
    """Clear every completion flag and empty the ledger; published tables are carried over unchanged.

    Returns ``id, has_been_computed`` after the reset (always null).
    """
    prev = {name: store.read(name) for name in [*FACT_TABLES, "river", "segment"]}
    flags = t.campaign.select("id", F.lit(None).cast("boolean").alias("has_been_computed"))
    tables = {k: v for k, v in prev.items() if v is not None}
    tables[FLAGS] = flags
    tables[LEDGER_TABLE] = empty_ledger(spark)
    store.write(tables)
    return store.read(FLAGS)


def campaign_status(campaign: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per campaign: complete when its flag is true and, if enrolled, both ledger flags are true."""
    led = ledger.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.bool_and(F.coalesce(F.col("campaign_has_been_computed") & F.col("river_has_been_computed"), F.lit(False))).alias("_led")
    )
    j = campaign.select("id", "has_been_computed").join(led.withColumnRenamed("campaign_id", "id"), "id", "left")
    computed = F.coalesce(F.col("has_been_computed"), F.lit(False)) & F.coalesce(F.col("_led"), F.lit(True))
    return j.select("id", computed.alias("computed"))
