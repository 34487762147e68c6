"""Workforce segmentation of the latest month, and persona names per segment.

Features are z-scored with the population deviation (MLlib's StandardScaler
uses the sample deviation), clustered with MLlib k-means from several seeded
starts (the lowest within-cluster cost wins), and segment ids are renumbered
by the order of the centroids so equal partitions give equal ids.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffmetrics.operators.ordered import latest_rows
from staffmetrics.operators.stats import column_medians
from staffmetrics.params import SegmentParams
from staffmetrics.sources.sinks import materialize

# Persona names, tested in this order; the first rule that holds names the segment.
RISING_STARS = "Rising Stars"
LOYAL_ANCHORS = "Loyal Anchors"
NEW_JOINERS = "New Joiners"
DISENGAGEMENT_WATCH = "Disengagement Watch"
CAPABILITY_BUILDERS = "Capability Builders"


def imputed_latest(risk: DataFrame, params: SegmentParams | None = None) -> DataFrame:
    """Latest-period risk rows with the features' NULLs set to that month's median."""
    p = params or SegmentParams()
    latest = latest_rows(risk, "period").filter(F.col("employee_id").isNotNull())
    latest = latest.withColumns({f: F.col(f).cast("double") for f in p.features})
    meds = column_medians(latest, p.features, "_m_")
    filled = latest.crossJoin(F.broadcast(meds)).withColumns(
        {f: F.coalesce(F.col(f), F.col(f"_m_{f}")) for f in p.features}
    )
    return filled.drop(*[f"_m_{f}" for f in p.features])


def standardize(imputed: DataFrame, params: SegmentParams | None = None) -> DataFrame:
    """(employee_id, z_<feature>...): (x - mean) / population deviation, 0 when constant."""
    p = params or SegmentParams()
    moments = imputed.agg(
        *[F.avg(f).alias(f"_mu_{f}") for f in p.features],
        *[F.stddev_pop(f).alias(f"_sd_{f}") for f in p.features],
    )
    z = {
        f"z_{f}": F.when(F.col(f"_sd_{f}") > 0, (F.col(f) - F.col(f"_mu_{f}")) / F.col(f"_sd_{f}"))
        .otherwise(F.lit(0.0))
        for f in p.features
    }
    return imputed.crossJoin(F.broadcast(moments)).select("employee_id", *[c.alias(n) for n, c in z.items()])


def best_kmeans(vectors: DataFrame, params: SegmentParams | None = None) -> KMeansModel:
    """Fit k-means from ``starts`` seeds and keep the lowest within-cluster cost, ties to the first seed.

    A fit is a chain of short jobs that leave most cores idle, so several run at the same time.
    """
    p = params or SegmentParams()
    if not 3 <= p.k <= 8:
        raise ValueError("the number of segments must be between 3 and 8")

    def fit(start: int) -> KMeansModel:
        return KMeans(k=p.k, seed=p.seed + start, featuresCol="features", predictionCol="_cluster").fit(vectors)

    with ThreadPoolExecutor(p.starts_at_once) as pool:
        # Each thread gets the caller's job group and other local properties.
        fits = [pool.submit(inheritable_thread_target(vectors.sparkSession)(fit), start) for start in range(p.starts)]
        return min((f.result() for f in fits), key=lambda model: model.summary.trainingCost)


@dataclass
class Segmentation:
    segments: DataFrame
    imputed: DataFrame


def workforce_segments(risk: DataFrame, params: SegmentParams | None = None) -> Segmentation:
    """Cluster latest-month employees; segment ids follow the sorted centroids."""
    p = params or SegmentParams()
    imputed = materialize(imputed_latest(risk, p))
    z = standardize(imputed, p)
    zcols = [f"z_{f}" for f in p.features]
    vectors = materialize(VectorAssembler(inputCols=zcols, outputCol="features").transform(z))
    if vectors.limit(1).count() == 0:
        raise ValueError("no employee in the latest period to segment")
    model = best_kmeans(vectors, p)
    # k centroids (at most 8) are sorted on the driver to fix the numbering.
    order = sorted(range(len(model.clusterCenters())), key=lambda i: tuple(model.clusterCenters()[i]))
    mapping = vectors.sparkSession.createDataFrame(
        [(old, new) for new, old in enumerate(order)], "_cluster int, segment_id int"
    )
    labelled = model.transform(vectors).join(F.broadcast(mapping), "_cluster")
    return Segmentation(segments=labelled.select("employee_id", "segment_id"), imputed=imputed)


def segment_profile(segments: DataFrame, imputed: DataFrame, params: SegmentParams | None = None) -> DataFrame:
    """Per segment: employees, unscaled feature means and mean risk score."""
    p = params or SegmentParams()
    return (
        segments.join(imputed.select("employee_id", *p.features, "risk_score"), "employee_id")
        .groupBy("segment_id")
        .agg(
            F.count(F.lit(1)).alias("employees"),
            *[F.avg(f).alias(f"avg_{f}") for f in p.features],
            F.avg("risk_score").alias("avg_risk_score"),
        )
    )


def personas(profile: DataFrame) -> DataFrame:
    """Persona per segment from its profile against the median segment; repeats numbered."""
    cols = ("avg_tenure_months", "avg_absence_days_12m", "avg_training_hours_12m", "avg_performance_score")
    med = column_medians(profile, cols, "_med_")
    perf, ten = F.col("avg_performance_score"), F.col("avg_tenure_months")
    absence, train = F.col("avg_absence_days_12m"), F.col("avg_training_hours_12m")
    m_perf, m_ten = F.col("_med_avg_performance_score"), F.col("_med_avg_tenure_months")
    m_abs, m_train = F.col("_med_avg_absence_days_12m"), F.col("_med_avg_training_hours_12m")
    name = (
        F.when((perf > m_perf) & (train > m_train) & (absence <= m_abs), F.lit(RISING_STARS))
        .when((ten > m_ten * 1.5) & (perf >= m_perf), F.lit(LOYAL_ANCHORS))
        .when(ten < F.greatest(F.lit(12.0), m_ten * 0.5), F.lit(NEW_JOINERS))
        .when((perf < m_perf) & (absence > m_abs), F.lit(DISENGAGEMENT_WATCH))
        .otherwise(F.lit(CAPABILITY_BUILDERS))
    )
    named = profile.crossJoin(F.broadcast(med)).withColumn("_name", name)
    nth = F.row_number().over(Window.partitionBy("_name").orderBy("segment_id"))
    return named.withColumn("_nth", nth).select(
        "segment_id",
        F.when(F.col("_nth") == 1, F.col("_name")).otherwise(F.concat(F.col("_name"), F.lit(" #"), F.col("_nth")))
        .alias("persona"),
    )


def segment_members(segments: DataFrame, persona_names: DataFrame, imputed: DataFrame,
                    params: SegmentParams | None = None) -> DataFrame:
    """Each segmented employee with segment, persona and the imputed, unscaled features."""
    p = params or SegmentParams()
    return (
        segments.join(F.broadcast(persona_names), "segment_id")
        .join(imputed.select("employee_id", *p.features), "employee_id")
        .select("employee_id", "segment_id", "persona", *p.features)
    )
