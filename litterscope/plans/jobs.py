"""Runnable jobs: each takes ``(spark, data_root)`` and returns a DataFrame.

``data_root`` is the folder holding the raw tables as ``<name>.parquet``.
Jobs that read the published tables run the refresh into a fresh store under
the session's checkpoint folder once per process and data root, then read the
stored tables back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litterscope.functions.geometry import line_length
from litterscope.functions.joins import written
from litterscope.operators import admin, campaigns, coverage, delivery, features, hotspots, matching, staging, tracks, trends
from litterscope.operators.spatial import point_in_polygons
from litterscope.plans import refresh as rf
from litterscope.plans.pipeline import DEFAULT_RUN_TS
from litterscope.plans.store import PublishedStore
from litterscope.session import configure, scratch_path
from litterscope.sources.tables import load_tables, read_table

_STORES: dict[tuple[str, str], str] = {}


def published_store(spark: SparkSession, root: str, mode: str = "refresh") -> PublishedStore:
    """Store holding the published tables after a full refresh of the data at ``root``.

    ``mode`` 'refresh' processes the null-flag campaigns; 'recompute' resets
    every flag first and processes all campaigns.
    """
    configure(spark)
    key = (root, mode)
    if key not in _STORES:
        store = PublishedStore(spark, scratch_path(spark, f"store-{mode}"))
        t = load_tables(spark, root)
        if mode == "recompute":
            rf.reset(spark, t, store)
        rf.refresh(spark, t, store)
        _STORES[key] = store.root
    return PublishedStore(spark, _STORES[key])


def _published(spark, root, name, mode="refresh") -> DataFrame:
    return published_store(spark, root, mode).read(name)


# ---------------------------------------------------------------- published tables


def published_trajectory_point(spark: SparkSession, root: str) -> DataFrame:
    """Located fixes of the batch campaigns with step distance, time gap and speed."""
    from litterscope.operators.staging import PUBLISHED_FIX_COLUMNS

    return _published(spark, root, "trajectory_point").select(*PUBLISHED_FIX_COLUMNS)


def published_campaign(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per batch campaign."""
    return _published(spark, root, "campaign").select(*campaigns.CAMPAIGN_COLUMNS)


def published_trajectory_point_river(spark: SparkSession, root: str) -> DataFrame:
    """Fixes snapped onto the campaign's river within 500 m."""
    return _published(spark, root, "trajectory_point_river").select(
        "id_ref_trajectory_point_fk", "id_ref_campaign_fk", "id_ref_segment_fk", "id_ref_river_fk", "x", "y", "time"
    )


def published_campaign_river(spark: SparkSession, root: str) -> DataFrame:
    """Per matched campaign: snapped track, length, litter and density."""
    return _published(spark, root, "campaign_river").select(
        "id_ref_campaign_fk", "id_ref_river_fk", "the_geom", "distance", "trash_count", "trash_per_km"
    )


def published_trash_river(spark: SparkSession, root: str) -> DataFrame:
    """Sightings of matched campaigns on the nearest segment of the campaign's river."""
    return _published(spark, root, "trash_river").select(
        "id_ref_trash_fk", "id_ref_campaign_fk", "id_ref_segment_fk", "id_ref_river_fk", "x", "y"
    )


def published_trash(spark: SparkSession, root: str) -> DataFrame:
    """Sightings of the batch campaigns with WGS84 coordinates and administrative labels."""
    return _published(spark, root, "trash").select(*admin.TRASH_COLUMNS)


def published_river(spark: SparkSession, root: str) -> DataFrame:
    """Per river: monitored length, campaigns, litter and litter per monitored km."""
    from litterscope.operators.metrics import RIVER_COLUMNS

    return _published(spark, root, "river").select(*RIVER_COLUMNS)


def published_segment(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: its own and its river's figures."""
    from litterscope.operators.metrics import SEGMENT_COLUMNS

    return _published(spark, root, "segment").select(*SEGMENT_COLUMNS)


# ---------------------------------------------------------------- building blocks on raw tables


def nearest_segment_any_river(spark: SparkSession, root: str) -> DataFrame:
    """Nearest segment of any river to every located fix, with no distance limit."""
    t = load_tables(spark, root)
    fixes = staging.staged_fixes(t.trajectory_point)
    return matching.nearest_segment_any_river(fixes, t.segment)


def dominant_river(spark: SparkSession, root: str) -> DataFrame:
    """The river each campaign travelled, by majority vote of its fixes' nearest segments."""
    t = load_tables(spark, root)
    fixes = staging.staged_fixes(t.trajectory_point)
    return matching.dominant_river(fixes, matching.nearest_segment_any_river(fixes, t.segment))


def campaign_track(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's simplified line through its located fixes in time order."""
    t = load_tables(spark, root)
    return tracks.campaign_track(staging.staged_fixes(t.trajectory_point))


def reproject_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Lambert-93 and WGS84 coordinates of every fix, and where they came from."""
    return staging.reproject_fixes(read_table(spark, root, "trajectory_point"))


def line_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Planar length and number of parts of every river and segment line."""

    def lengths(df, kind):
        has = F.col("the_geom").isNotNull()
        return df.select(
            F.lit(kind).alias("kind"),
            "id",
            F.when(has, line_length(F.col("the_geom"))).alias("length_m"),
            F.when(has, F.size("the_geom")).cast("int").alias("n_parts"),
        )

    return lengths(read_table(spark, root, "river"), "river").unionByName(lengths(read_table(spark, root, "segment"), "segment"))


def campaigns_by_trash_density(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 campaigns by litter per kilometre travelled, over every campaign."""
    t = load_tables(spark, root)
    batch = staging.all_campaigns(t.campaign)
    fixes = staging.published_fixes(t.trajectory_point, batch)
    summary = campaigns.campaign_summary(t.campaign, t.trajectory_point, fixes, t.trash, batch, DEFAULT_RUN_TS)
    return campaigns.top_campaigns_by_density(summary, 20)


def validate_campaign_country(spark: SparkSession, root: str) -> DataFrame:
    """Flag campaigns whose located fixes are not all inside one single known country."""
    t = load_tables(spark, root)
    fixes = staging.staged_fixes(t.trajectory_point).select("id", "id_ref_campaign_fk", F.col("x").alias("px"), F.col("y").alias("py"))
    inside = point_in_polygons(fixes, t.country, pid=["id"], poly_id="code")
    j = fixes.join(inside, "id", "left")
    out = j.groupBy(F.col("id_ref_campaign_fk").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.countDistinct("code").alias("n_countries"),
        F.count_if(F.col("code").isNull()).alias("n_outside"),
    )
    return out.withColumn("valid", (F.col("n_countries") == 1) & (F.col("n_outside") == 0))


# ---------------------------------------------------------------- ledger and flags


def pending_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Enrol null-flag campaigns into an empty ledger, write it, and list the pending ids."""
    t = load_tables(spark, root)
    store = PublishedStore(spark, scratch_path(spark, "ledger"))
    ledger = rf.enrol(rf.effective_flags(t.campaign, None), rf.empty_ledger(spark))
    store.write({rf.LEDGER_TABLE: ledger})
    return rf.pending(store.read(rf.LEDGER_TABLE))


def campaigns_since(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Ids of campaigns created at or after ``cutoff``."""
    c = read_table(spark, root, "campaign")
    return c.where(F.col("createdon") >= F.lit(cutoff).cast("timestamp_ntz")).select("id")


def campaign_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each campaign's processing is complete (ledger empty here)."""
    return rf.campaign_status(read_table(spark, root, "campaign"), rf.empty_ledger(spark))


def reset_computed_flags(spark: SparkSession, root: str) -> DataFrame:
    """Make every campaign pending again: flags null, ledger empty."""
    t = load_tables(spark, root)
    store = PublishedStore(spark, scratch_path(spark, "reset"))
    return rf.reset(spark, t, store).select("id", "has_been_computed")


def late_rows_for_computed_campaigns(
    spark: SparkSession, root: str, last_run_ts: dt.datetime = dt.datetime(2026, 6, 30)
) -> DataFrame:
    """Processed campaigns that received fixes or sightings after the last run."""
    t = load_tables(spark, root)
    done = t.campaign.where(F.col("has_been_computed")).select(F.col("id").alias("campaign_id"))
    cut = F.lit(last_run_ts).cast("timestamp_ntz")
    lf = t.trajectory_point.where(F.col("createdon") > cut).groupBy(F.col("id_ref_campaign_fk").alias("campaign_id")).agg(
        F.countDistinct("id").alias("late_fixes")
    )
    ls = t.trash.where(F.col("createdon") > cut).groupBy(F.col("id_ref_campaign_fk").alias("campaign_id")).agg(
        F.countDistinct("id").alias("late_sightings")
    )
    out = done.join(lf, "campaign_id", "left").join(ls, "campaign_id", "left")
    out = out.where(F.col("late_fixes").isNotNull() | F.col("late_sightings").isNotNull())
    return out.select(
        "campaign_id",
        F.coalesce("late_fixes", F.lit(0)).cast("long").alias("late_fixes"),
        F.coalesce("late_sightings", F.lit(0)).cast("long").alias("late_sightings"),
    )


# ---------------------------------------------------------------- refresh jobs


def campaign_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish every pending campaign into a new store; one report row per campaign of the run."""
    t = load_tables(spark, root)
    store = PublishedStore(spark, scratch_path(spark, "refresh"))
    return rf.refresh(spark, t, store)


def full_recompute(spark: SparkSession, root: str) -> DataFrame:
    """Reset all completion state, then rebuild every published table from all campaigns."""
    t = load_tables(spark, root)
    store = PublishedStore(spark, scratch_path(spark, "recompute"))
    rf.reset(spark, t, store)
    return rf.refresh(spark, t, store)


# ---------------------------------------------------------------- map features


def trash_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Assigned sightings per litter type by segment, river and campaign."""
    t = load_tables(spark, root)
    return features.trash_by_type(_published(spark, root, "trash_river"), t.trash, t.trash_type)


def segment_features(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON feature per segment."""
    return _published(spark, root, "segment").select("id", F.col("feature_collection").alias("feature"))


def river_features(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON feature per river."""
    return _published(spark, root, "river").select("id", F.col("feature_collection").alias("feature"))


def trash_features(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON point feature per assigned sighting."""
    return _published(spark, root, "trash_river").select(
        F.col("id_ref_trash_fk").alias("trash_id"), F.col("feature_collection").alias("feature")
    )


def campaign_features(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON line feature per matched campaign."""
    return _published(spark, root, "campaign_river").select(
        F.col("id_ref_campaign_fk").alias("campaign_id"), F.col("feature_collection").alias("feature")
    )


def map_feature_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every map feature of the four published layers."""
    store = published_store(spark, root)
    t = load_tables(spark, root)
    tables = {name: store.read(name) for name in ("segment", "river", "trash_river", "campaign_river")}
    tables = rf.with_features(t, tables)
    layers = [
        tables["segment"].select(F.lit("segment").alias("layer"), F.col("id").cast("string").alias("feature_key"), "feature_collection"),
        tables["river"].select(F.lit("river").alias("layer"), F.col("id").cast("string").alias("feature_key"), "feature_collection"),
        tables["trash_river"].select(
            F.lit("trash").alias("layer"), F.col("id_ref_trash_fk").cast("string").alias("feature_key"), "feature_collection"
        ),
        tables["campaign_river"].select(
            F.lit("campaign").alias("layer"), F.col("id_ref_campaign_fk").alias("feature_key"), "feature_collection"
        ),
    ]
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out.withColumnRenamed("feature_collection", "feature")


# ---------------------------------------------------------------- reports over published tables


def river_coverage_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of each river's length monitored by surveys; null where either figure is."""
    r = read_table(spark, root, "river").select(
        F.col("id").alias("river_id"), F.when(F.col("the_geom").isNotNull(), line_length(F.col("the_geom"))).alias("length_m")
    )
    pr = _published(spark, root, "river", "recompute").select(F.col("id").alias("river_id"), "distance_monitored")
    j = r.join(pr, "river_id", "left")
    return j.withColumn("ratio", F.when(F.col("length_m") != 0, F.col("distance_monitored") / F.col("length_m"))).select("river_id", "length_m", "distance_monitored", "ratio")


def top_rivers_by_density(spark: SparkSession, root: str) -> DataFrame:
    """The ten rivers with the most litter per monitored kilometre."""
    pr = _published(spark, root, "river", "recompute").where(F.col("trash_per_km").isNotNull())
    top = pr.orderBy(F.col("trash_per_km").desc(), F.col("id")).limit(10)
    w = Window.orderBy(F.col("trash_per_km").desc(), F.col("id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("id").alias("river_id"),
        "name",
        "trash_per_km",
        "count_trash",
        "distance_monitored",
    )


def segment_density_rank_in_river(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each segment within its river by litter per monitored kilometre."""
    ps = _published(spark, root, "segment", "recompute").where(
        F.col("id_ref_river_fk").isNotNull() & F.col("trash_per_km").isNotNull()
    )
    w = Window.partitionBy("id_ref_river_fk").orderBy(F.col("trash_per_km").desc(), F.col("id"))
    return ps.select(
        F.col("id_ref_river_fk").alias("river_id"),
        F.col("id").alias("segment_id"),
        "trash_per_km",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def home_page_summary(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Contributors, monitored kilometres and litter per kilometre, also written as one JSON object."""
    c = read_table(spark, root, "campaign")
    pr = _published(spark, root, "river")
    contributors = c.agg(F.countDistinct("id_ref_user_fk").alias("contributors")).withColumn("_k", F.lit(1))
    totals = pr.agg(
        F.coalesce(F.sum("distance_monitored"), F.lit(0.0)).alias("_m"), F.coalesce(F.sum("count_trash"), F.lit(0)).alias("_n")
    ).withColumn("_k", F.lit(1))
    km = F.col("_m") / F.lit(1000.0)
    out = contributors.join(totals, "_k").select(
        F.col("contributors").cast("int").alias("contributors"),
        F.floor(km).cast("int").alias("coveredKm"),
        F.when(km == 0, F.lit(0)).otherwise(F.floor(F.col("_n") / km)).cast("int").alias("trashPerKm"),
    )
    path = output_path or scratch_path(spark, "home-page")
    out.coalesce(1).select(
        F.to_json(F.struct("contributors", "coveredKm", "trashPerKm")).alias("value")
    ).write.mode("errorifexists").text(path)
    return spark.read.text(path).select(
        F.from_json("value", "contributors int, coveredKm int, trashPerKm int").alias("j")
    ).select("j.*")


def monthly_litter_by_river(spark: SparkSession, root: str) -> DataFrame:
    """Assigned sightings per river and calendar month."""
    tr = _published(spark, root, "trash_river", "recompute")
    times = read_table(spark, root, "trash").select(F.col("id").alias("id_ref_trash_fk"), "time").dropDuplicates(["id_ref_trash_fk"])
    j = tr.join(times, "id_ref_trash_fk", "left").withColumn("month", F.trunc("time", "month"))
    return j.groupBy(F.col("id_ref_river_fk").alias("river_id"), "month").agg(
        F.countDistinct("id_ref_trash_fk").alias("n_sightings"), F.countDistinct("id_ref_campaign_fk").alias("n_campaigns")
    )


def volunteer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per volunteer: campaigns, river kilometres matched and litter reported."""
    t = load_tables(spark, root)
    cr = _published(spark, root, "campaign_river", "recompute")
    camp = t.campaign.select(F.col("id").alias("cid"), F.col("id_ref_user_fk").alias("volunteer_id"))
    n_camp = camp.groupBy("volunteer_id").agg(F.count(F.lit(1)).alias("n_campaigns"))
    km = camp.join(cr.select(F.col("id_ref_campaign_fk").alias("cid"), "distance"), "cid").groupBy("volunteer_id").agg(
        F.sum(F.col("distance") / 1000.0).alias("matched_km")
    )
    sights = camp.join(t.trash.select(F.col("id_ref_campaign_fk").alias("cid"), "id"), "cid").groupBy("volunteer_id").agg(
        F.countDistinct("id").alias("n_sightings")
    )
    v = t.volunteer.select(F.col("id").alias("volunteer_id"), "firstname")
    out = v.join(n_camp, "volunteer_id", "left").join(km, "volunteer_id", "left").join(sights, "volunteer_id", "left")
    return out.select(
        "volunteer_id",
        "firstname",
        F.coalesce("n_campaigns", F.lit(0)).cast("long").alias("n_campaigns"),
        F.coalesce("matched_km", F.lit(0.0)).alias("matched_km"),
        F.coalesce("n_sightings", F.lit(0)).cast("long").alias("n_sightings"),
    )


def unmatched_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns without a river match, with the reason."""
    t = load_tables(spark, root)
    store = published_store(spark, root, "recompute")
    fixes = store.read("trajectory_point")
    cr = store.read("campaign_river").select(F.col("id_ref_campaign_fk").alias("campaign_id"))
    chosen = matching.dominant_river(fixes, matching.nearest_segment_any_river(fixes, t.segment))
    located = fixes.groupBy(F.col("id_ref_campaign_fk").alias("campaign_id")).agg(F.countDistinct("id").alias("n_located"))
    out = (
        t.campaign.select(F.col("id").alias("campaign_id"))
        .join(cr, "campaign_id", "left_anti")
        .join(located, "campaign_id", "left")
        .join(chosen.select("campaign_id", F.col("river_id").alias("_river")), "campaign_id", "left")
    )
    reason = (
        F.when(F.col("n_located").isNull(), "no_position").when(F.col("_river").isNull(), "no_river").otherwise("too_far")
    )
    return out.select("campaign_id", reason.alias("reason"), F.coalesce("n_located", F.lit(0)).cast("long").alias("n_located"))


def monitored_area(spark: SparkSession, root: str) -> DataFrame:
    """The ground within 200 m of the surveys of each river and each segment, as a polygon with its area."""
    by_river = _published(spark, root, "campaign_river").select(F.col("id_ref_river_fk").alias("id"), "the_geom")
    snapped = _published(spark, root, "trajectory_point_river").withColumnRenamed("id_ref_trajectory_point_fk", "id")
    by_segment = tracks.simplified_tracks(snapped, ["id_ref_segment_fk", "id_ref_campaign_fk"]).select(
        F.col("id_ref_segment_fk").alias("id"), "the_geom"
    )
    return coverage.monitored_area(by_river, "id").select(F.lit("river").alias("level"), "*").unionByName(
        coverage.monitored_area(by_segment, "id").select(F.lit("segment").alias("level"), "*")
    )


def river_litter_trend(spark: SparkSession, root: str) -> DataFrame:
    """Litter per surveyed kilometre of each river by year, and its change since the last surveyed year."""
    snapped, links = _published(spark, root, "trajectory_point_river", "recompute"), _published(spark, root, "trash_river", "recompute")
    return trends.yearly_litter(snapped, links, read_table(spark, root, "trash"))


def camera_and_volunteer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Litter per kilometre counted by camera and by people on the rivers that both surveyed."""
    return trends.counts_by_observer(_published(spark, root, "campaign_river", "recompute"), read_table(spark, root, "campaign"))


def unique_litter_items(spark: SparkSession, root: str) -> DataFrame:
    """Sightings grouped by the piece of litter that they report."""
    return trends.litter_items(read_table(spark, root, "trash"))


def calibrate_camera_models(spark: SparkSession, root: str) -> DataFrame:
    """The confidence from which each camera model counts as much litter as people do."""
    links = [_published(spark, root, name, "recompute") for name in ("campaign_river", "trash_river")]
    return trends.camera_thresholds(*links, read_table(spark, root, "campaign"), read_table(spark, root, "trash"))


def litter_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The places where litter gathers, whatever river or segment they lie on."""
    return hotspots.hotspots(read_table(spark, root, "trash"))


def litter_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Surveys and sightings per web map tile at zoom levels 4 to 14."""
    return hotspots.map_tiles(read_table(spark, root, "trajectory_point"), read_table(spark, root, "trash"))


# ---------------------------------------------------------------- delivered rows


def quarantine_survey_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set unusable fixes and sightings aside; one row per id and reason.

    Writes ``out/clean``, a data folder with each sound row once, and
    ``out/quarantine`` with the other rows and their reasons.
    """
    out = out or scratch_path(spark, "delivery")
    t = load_tables(spark, root)
    checked = {
        "trajectory_point": delivery.checked_fixes(t.trajectory_point, t.campaign, t.country),
        "trash": delivery.checked_sightings(t.trash, t.campaign, t.country),
    }
    found = []
    for name, rows in checked.items():
        rows = written(rows, f"checked-{name}")
        rows.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out}/clean/{name}.parquet")
        rows.where(F.size("reasons") > 0).write.parquet(f"{out}/quarantine/{name}.parquet")
        aside = spark.read.schema(rows.schema).parquet(f"{out}/quarantine/{name}.parquet")
        found.append(aside.select(F.lit(name).alias("table_name"), "id", F.explode("reasons").alias("reason")))
    return found[0].unionByName(found[1])


def locate_sightings_by_time(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Positions of sightings delivered without one, from the fixes around their time.

    Writes all sightings to ``out``, with the positions found and marked as derived.
    """
    trash = read_table(spark, root, "trash")
    found = written(delivery.positions_by_time(trash, read_table(spark, root, "trajectory_point")), "derived-positions")
    delivery.with_derived_positions(trash, found).write.parquet(out or scratch_path(spark, "located-trash"))
    return found


# ---------------------------------------------------------------- administrative reports


def _labelled_sightings(t) -> DataFrame:
    s = t.trash.dropDuplicates(["id"])
    pts = s.select("id", F.col("the_geom.x").alias("px"), F.col("the_geom.y").alias("py"))
    labels = admin.admin_labels(pts, t.municipality, t.department, t.admin_state)
    return s.join(labels, "id", "left")


def litter_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Sightings, campaigns and volunteers per department."""
    t = load_tables(spark, root)
    s = _labelled_sightings(t).where(F.col("department_code").isNotNull())
    users = t.campaign.select(F.col("id").alias("id_ref_campaign_fk"), "id_ref_user_fk")
    j = s.join(users, "id_ref_campaign_fk", "left")
    return j.groupBy("department_code").agg(
        F.first("department_name").alias("department_name"),
        F.countDistinct("id").alias("n_sightings"),
        F.countDistinct("id_ref_campaign_fk").alias("n_campaigns"),
        F.countDistinct("id_ref_user_fk").alias("n_volunteers"),
    )


def approx_distinct_contributors_by_department(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct volunteers per department."""
    t = load_tables(spark, root)
    s = _labelled_sightings(t).where(F.col("department_code").isNotNull())
    users = t.campaign.select(F.col("id").alias("id_ref_campaign_fk"), "id_ref_user_fk")
    j = s.join(users, "id_ref_campaign_fk", "left")
    return j.groupBy("department_code").agg(F.approx_count_distinct("id_ref_user_fk", 0.01).alias("n_volunteers_est"))


def litter_by_state_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per administrative state and litter type name."""
    t = load_tables(spark, root)
    s = _labelled_sightings(t)
    tt = t.trash_type.select(F.col("id").alias("id_ref_trash_type_fk"), F.col("name").alias("_name"))
    j = s.join(tt, "id_ref_trash_type_fk", "left").withColumn("type_name", F.coalesce("_name", F.lit(features.NO_TYPE)))
    return j.groupBy("state_code", "type_name").agg(F.countDistinct("id").alias("n"))


# ---------------------------------------------------------------- named-river jobs


def _projected_fixes(t) -> DataFrame:
    from litterscope.operators.named_river import project_on_named_river

    fixes = (
        t.trajectory_point.where(
            F.col("the_geom.x").isNotNull() & F.col("the_geom.y").isNotNull() & F.col("id_ref_campaign_fk").isNotNull()
        )
        .dropDuplicates(["id"])
        .select("id", "id_ref_campaign_fk", "time", F.col("the_geom.x").alias("px"), F.col("the_geom.y").alias("py"))
    )
    proj = project_on_named_river(fixes.select("id", "px", "py"), t.river)
    return fixes.join(proj, "id")


def _projected_trash(t) -> DataFrame:
    from litterscope.operators.named_river import project_on_named_river

    s = (
        t.trash.where(F.col("the_geom.x").isNotNull() & F.col("the_geom.y").isNotNull())
        .dropDuplicates(["id"])
        .select("id", "id_ref_campaign_fk", F.col("the_geom.x").alias("px"), F.col("the_geom.y").alias("py"))
    )
    return s.join(project_on_named_river(s.select("id", "px", "py"), t.river), "id")


def project_points_on_named_river(spark: SparkSession, root: str) -> DataFrame:
    """Every fix projected onto the nearest named river."""
    p = _projected_fixes(load_tables(spark, root))
    return p.select("id", "id_ref_campaign_fk", "river_id", "river_name", "importance", "closest_x", "closest_y", "distance")


def project_trash_on_named_river(spark: SparkSession, root: str) -> DataFrame:
    """Every sighting projected onto the nearest named river."""
    p = _projected_trash(load_tables(spark, root))
    return p.select("id", "id_ref_campaign_fk", "river_id", "river_name", "closest_x", "closest_y", "distance")


def campaign_named_river_track(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and river name: the unsimplified line through the projected fixes."""
    from litterscope.operators.named_river import named_tracks

    return named_tracks(_projected_fixes(load_tables(spark, root)))


def named_river_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-name river metrics: covered length within 0.01 m of same-name tracks, sightings, density."""
    from litterscope.functions.joins import cut_lineage
    from litterscope.operators import named_river

    t = load_tables(spark, root)
    tr = cut_lineage(named_river.named_tracks(_projected_fixes(t)))
    return named_river.named_river_metrics(tr, _projected_trash(t), t.river)


def rivers_sharing_name(spark: SparkSession, root: str) -> DataFrame:
    """All rivers sharing the exact name of a river a batch campaign matched, once per visiting campaign."""
    t = load_tables(spark, root)
    cr = _published(spark, root, "campaign_river")
    batch = staging.unprocessed_campaigns(t.campaign)
    visited = cr.join(batch.select(F.col("campaign_id").alias("id_ref_campaign_fk")), "id_ref_campaign_fk", "left_semi").join(
        t.river.select(F.col("id").alias("id_ref_river_fk"), F.col("name").alias("_name")), "id_ref_river_fk"
    )
    same = t.river.where(F.col("name").isNotNull()).select(F.col("id").alias("river_id"), F.col("name").alias("_name"))
    return visited.where(F.col("_name").isNotNull()).join(same, "_name").select("river_id")
