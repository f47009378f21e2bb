"""The survey pipeline for one batch of campaigns, as lazy DataFrames.

Stages: stage fixes and sightings -> step metrics -> match campaigns to rivers
-> snap fixes -> matched tracks -> assign sightings -> campaign metrics ->
administrative labels.  River and segment metrics are computed afterwards over
the union of this batch's link rows and the history of earlier batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterscope.functions.joins import at_once, cut_lineage
from litterscope.operators import admin, campaigns, matching, metrics, staging, tracks
from litterscope.sources.tables import SurveyTables

# Published fact tables replaced per campaign, with the column naming the campaign.
FACT_TABLES = {
    "campaign": "id",
    "campaign_river": "id_ref_campaign_fk",
    "trajectory_point": "id_ref_campaign_fk",
    "trajectory_point_river": "id_ref_campaign_fk",
    "trash": "id_ref_campaign_fk",
    "trash_river": "id_ref_campaign_fk",
}
# Published dimension tables upserted by id.
DIM_TABLES = ("river", "segment")


@dataclass
class BatchResult:
    trajectory_point: DataFrame
    nearest: DataFrame
    chosen: DataFrame
    trajectory_point_river: DataFrame
    campaign_river: DataFrame
    trash_river: DataFrame
    campaign: DataFrame
    trash: DataFrame

    def facts(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in FACT_TABLES}


def run_batch(t: SurveyTables, batch: DataFrame, run_ts: dt.datetime, materialise: bool = True) -> BatchResult:
    """All per-campaign published tables for ``batch``.

    With ``materialise`` the tables are written to the checkpoint folder once, because several
    outputs read them, and those that don't need each other are computed side by side.
    """
    spark = batch.sparkSession
    cut = cut_lineage if materialise else lambda df: df
    fixes = cut(staging.published_fixes(t.trajectory_point, batch))
    trash_batch = staging.restrict_to_batch(t.trash, batch)

    def described() -> DataFrame:
        summary = campaigns.campaign_summary(t.campaign, t.trajectory_point, fixes, t.trash, batch, run_ts)
        track = tracks.campaign_track(fixes).select(F.col("campaign_id").alias("id"), "the_geom")
        return cut(summary.join(track, "id", "left"))

    def labelled() -> DataFrame:
        return cut(admin.published_trash(trash_batch, t.municipality, t.department, t.admin_state, t.country))

    def matched() -> tuple[DataFrame, ...]:
        nearest = matching.nearest_segment_any_river(fixes, t.segment)
        chosen = cut(matching.dominant_river(fixes, nearest))
        snapped = cut(matching.snap_fixes(fixes, chosen, t.segment))
        travelled = snapped.select("id_ref_campaign_fk", "id_ref_river_fk").distinct()
        lines, links = at_once(
            spark,
            [
                lambda: cut(matching.campaign_river_tracks(snapped)),
                lambda: cut(matching.assign_trash(trash_batch, travelled, t.segment)),
            ],
        )
        return nearest, chosen, snapped, cut(matching.campaign_river_metrics(lines, links)), links

    (nearest, chosen, snapped, campaign_river, trash_river), campaign, trash = at_once(spark, [matched, described, labelled])
    return BatchResult(
        trajectory_point=fixes,
        nearest=nearest,
        chosen=chosen,
        trajectory_point_river=snapped,
        campaign_river=campaign_river,
        trash_river=trash_river,
        campaign=campaign,
        trash=trash,
    )


def dimension_metrics(t: SurveyTables, snapped: DataFrame, campaign_river: DataFrame, trash_river: DataFrame):
    """(river, segment) metrics of every river and segment from complete link tables."""
    # Segments repeat their river's figures, so these are computed once for both.
    rivers, own = at_once(
        snapped.sparkSession,
        [
            lambda: cut_lineage(metrics.river_metrics(t.river, snapped, campaign_river, trash_river)),
            lambda: cut_lineage(metrics.own_segment_metrics(t.segment, snapped, trash_river)),
        ],
    )
    return rivers, metrics.with_river_figures(own, rivers)


def batch_report(batch: DataFrame, snapped: DataFrame, campaign_river: DataFrame, trash_river: DataFrame) -> DataFrame:
    """One row per batch campaign: matched river, snapped fixes and assigned sightings."""
    sn = snapped.groupBy(F.col("id_ref_campaign_fk").alias("campaign_id")).agg(F.count(F.lit(1)).alias("snapped_fixes"))
    tr = trash_river.groupBy(F.col("id_ref_campaign_fk").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("assigned_sightings")
    )
    cr = campaign_river.select(F.col("id_ref_campaign_fk").alias("campaign_id"), F.col("id_ref_river_fk").alias("river_id"))
    out = batch.select("campaign_id").distinct().join(cr, "campaign_id", "left").join(sn, "campaign_id", "left").join(
        tr, "campaign_id", "left"
    )
    return out.select(
        "campaign_id",
        "river_id",
        F.coalesce("snapped_fixes", F.lit(0)).cast("long").alias("snapped_fixes"),
        F.coalesce("assigned_sightings", F.lit(0)).cast("long").alias("assigned_sightings"),
    )


DEFAULT_RUN_TS = dt.datetime(2027, 1, 1)
