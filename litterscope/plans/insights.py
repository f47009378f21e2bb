"""Analytical jobs on top of the published figures: speed profiles, locomotion
prediction, and litter density estimates for unsurveyed segments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.operators import staging
from litterscope.sources.tables import load_tables


def _all_fixes(t) -> DataFrame:
    return staging.published_fixes(t.trajectory_point, staging.all_campaigns(t.campaign))


def _locomotion() -> F.Column:
    return F.lower(F.trim(F.col("locomotion")))


def approx_speed_quantiles_by_locomotion(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of step speed per way of travelling."""
    t = load_tables(spark, root)
    fixes = _all_fixes(t).where(F.col("speed").isNotNull())
    loco = t.campaign.select(F.col("id").alias("id_ref_campaign_fk"), _locomotion().alias("locomotion"))
    j = fixes.join(loco, "id_ref_campaign_fk", "left")
    return j.groupBy("locomotion").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("speed", 0.5, 10_000).alias("p50"),
        F.percentile_approx("speed", 0.9, 10_000).alias("p90"),
    )


def campaign_speed_profiles(fixes: DataFrame) -> DataFrame:
    """Per campaign with at least two located fixes: speed and step statistics used as features."""
    moving = F.col("distance") > 0
    return (
        fixes.groupBy("id_ref_campaign_fk")
        .agg(
            F.count(F.lit(1)).alias("n_fixes"),
            F.percentile_approx(F.when(moving, F.col("speed")), [0.1, 0.25, 0.5, 0.75, 0.9], 1000).alias("q"),
            F.avg(F.when(moving, F.col("speed"))).alias("mean_speed"),
            F.avg(F.when(moving, F.col("distance"))).alias("mean_step"),
            F.percentile_approx("time_diff_s", 0.5, 1000).alias("median_gap"),
            F.avg(F.when(F.col("speed") == 0, 1.0).otherwise(0.0)).alias("share_stopped"),
        )
        .where(F.col("n_fixes") >= 2)
        .select(
            F.col("id_ref_campaign_fk").alias("campaign_id"),
            *[F.coalesce(F.col("q")[i], F.lit(0.0)).alias(f"q{i}") for i in range(5)],
            F.coalesce("mean_speed", F.lit(0.0)).alias("mean_speed"),
            F.coalesce("mean_step", F.lit(0.0)).alias("mean_step"),
            F.coalesce("median_gap", F.lit(0.0)).alias("median_gap"),
            "share_stopped",
            F.log1p("n_fixes").alias("log_fixes"),
        )
    )


FEATURES = ["q0", "q1", "q2", "q3", "q4", "mean_speed", "mean_step", "median_gap", "share_stopped", "log_fixes"]


def locomotion_classifier(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Random forest over campaign speed profiles; predicts locomotion for every campaign with two fixes.

    Labelled campaigns whose id ends in hex digit 0, 1 or 2 are held out from training.
    """
    t = load_tables(spark, root)
    prof = campaign_speed_profiles(_all_fixes(t))
    labels = t.campaign.select(F.col("id").alias("campaign_id"), _locomotion().alias("label"))
    data = prof.join(labels, "campaign_id", "left").withColumn(
        "held_out", F.col("label").isNotNull() & F.substring(F.col("campaign_id"), -1, 1).isin("0", "1", "2")
    )
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip").fit(train)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=60, maxDepth=6, seed=seed),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
        ]
    ).fit(indexer.transform(train))
    return model.transform(data).select("campaign_id", "predicted", F.coalesce("held_out", F.lit(False)).alias("held_out"))


def unsurveyed_segment_density(spark: SparkSession, root: str) -> DataFrame:
    """Litter per km for segments no campaign monitored, estimated from neighbours and river figures.

    basis: 'surveyed' (own figure), 'neighbours' (mean over touching surveyed
    segments), 'river' (the river's own density), 'importance' (mean density
    of surveyed segments of the same importance), or 'none'.
    """
    from litterscope.operators.network import _edges_with_measure, edge_meetings
    from litterscope.plans.jobs import _published

    t = load_tables(spark, root)
    seg = _published(spark, root, "segment", "recompute")
    e = _edges_with_measure(t.segment.select(F.col("id").alias("segment_id"), "the_geom"), "segment_id")
    adj = edge_meetings(e, e).select(F.col("sid").alias("id"), F.col("osid").alias("nb")).distinct()
    surveyed = seg.where(F.col("trash_per_km").isNotNull()).select(F.col("id").alias("nb"), F.col("trash_per_km").alias("nb_tpk"))
    nb = adj.join(surveyed, "nb").groupBy("id").agg(F.avg("nb_tpk").alias("nb_est"))
    by_imp = seg.where(F.col("trash_per_km").isNotNull()).groupBy("importance").agg(F.avg("trash_per_km").alias("imp_est"))
    j = seg.join(nb, "id", "left").join(by_imp, "importance", "left")
    est = (
        F.when(F.col("trash_per_km").isNotNull(), F.col("trash_per_km"))
        .when(F.col("nb_est").isNotNull(), F.col("nb_est"))
        .when(F.col("trash_per_km_river").isNotNull(), F.col("trash_per_km_river"))
        .otherwise(F.col("imp_est"))
    )
    basis = (
        F.when(F.col("trash_per_km").isNotNull(), "surveyed")
        .when(F.col("nb_est").isNotNull(), "neighbours")
        .when(F.col("trash_per_km_river").isNotNull(), "river")
        .when(F.col("imp_est").isNotNull(), "importance")
        .otherwise("none")
    )
    return j.select(F.col("id").alias("segment_id"), "id_ref_river_fk", est.alias("estimated_trash_per_km"), basis.alias("basis"))
