"""Attrition model: will an employee leave within six months?

The model table is the scored risk table: eleven numeric features per
employee-month, gaps filled with the whole-table median of each feature.  The
labelled rows (those with a known outcome) are split 75/25 within each class by
a seeded hash, so a split is reproducible without a sort of the whole table;
gradient-boosted trees are fitted on the train rows, and scoring, AUC and the
top-decile capture stay distributed DataFrame work.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmetrics.ml.boosting import BoostedTrees, feature_cuts, fit_boosted_trees
from staffmetrics.operators.stats import column_medians, exact_quantile, rank_cutoff
from staffmetrics.params import ModelParams
from staffmetrics.sources.sinks import checkpoint_dir, materialize

LABEL = "left_next_6m"

log = logging.getLogger(__name__)


def feature_medians(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """One row: the interpolated median of each feature (0 when a feature is all NULL).

    Every feature is a clipped transform of day counts, hours, month counts,
    half-point scores or a per-segment rate, so its distinct values stay few
    and ``percentile``'s value map is small.
    """
    meds = column_medians(df, features, "_m_")
    return meds.select(*[F.coalesce(F.col(f"_m_{f}"), F.lit(0.0)).alias(f"_m_{f}") for f in features])


def fill_with(df: DataFrame, medians: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Replace NULL features by the medians of a one-row table (broadcast)."""
    filled = df.crossJoin(F.broadcast(medians)).withColumns(
        {f: F.coalesce(F.col(f).cast("double"), F.col(f"_m_{f}")) for f in features}
    )
    return filled.drop(*[f"_m_{f}" for f in features])


def attrition_dataset(risk: DataFrame, params: ModelParams | None = None) -> DataFrame:
    """Model-ready rows: the eleven features filled, the label and a labelled flag."""
    p = params or ModelParams()
    feats = risk.select("employee_id", "period", *[F.col(f).cast("double").alias(f) for f in p.features], LABEL)
    filled = fill_with(feats, feature_medians(feats, p.features), p.features)
    return filled.select(
        "employee_id", "period", *p.features, F.col(LABEL).cast("int").alias(LABEL),
        F.col(LABEL).isNotNull().alias("labelled"),
    )


def check_classes(labelled: DataFrame, params: ModelParams | None = None) -> tuple[int, int]:
    """Count (positives, negatives) and fail when the model cannot be fitted."""
    p = params or ModelParams()
    row = labelled.agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg")
    ).first()
    pos, neg = int(row["pos"]), int(row["neg"])
    if pos < p.min_positives:
        raise ValueError(f"need at least {p.min_positives} positive labels to fit the model, found {pos}")
    if neg == 0:
        raise ValueError("need at least one negative label to fit the model")
    return pos, neg


def split_hash(seed: int) -> F.Column:
    """Seeded 64-bit hash of the row key that orders rows for the split."""
    return F.xxhash64(F.lit(seed), F.col("employee_id"), F.col("period"))


def stratified_split(dataset: DataFrame, params: ModelParams | None = None) -> DataFrame:
    """Labelled rows with ``split`` 'train' or 'test': the lowest-hash quarter of each class is test."""
    p = params or ModelParams()
    labelled = dataset.filter(F.col("labelled"))
    check_classes(labelled, p)
    hashed = labelled.withColumn("_h", split_hash(p.seed))
    cuts = rank_cutoff(hashed, "_h", LABEL, p.test_fraction)
    return (
        hashed.join(F.broadcast(cuts.select(LABEL, "cutoff")), LABEL, "left")
        .withColumn("split", F.when(F.col("_h") <= F.col("cutoff"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_h", "cutoff")
    )


def employee_split(dataset: DataFrame, params: ModelParams | None = None) -> DataFrame:
    """Labelled rows with ``split`` 'train' or 'test', the same for all months of an employee.

    Employees who leave and employees who stay are split apart, each by the
    lowest-hash quarter, so the model is tested on people it has never seen.
    """
    p = params or ModelParams()
    labelled = dataset.filter(F.col("labelled"))
    check_classes(labelled, p)
    people = labelled.groupBy("employee_id").agg(F.max(LABEL).alias("leaver")).withColumn(
        "_h", F.xxhash64(F.lit(p.seed), F.col("employee_id")))
    cuts = rank_cutoff(people, "_h", "leaver", p.test_fraction)
    parts = people.join(F.broadcast(cuts.select("leaver", "cutoff")), "leaver", "left").select(
        "employee_id", F.when(F.col("_h") <= F.col("cutoff"), F.lit("test")).otherwise(F.lit("train")).alias("split"))
    return labelled.join(parts, "employee_id")


def roc_auc(scored: DataFrame, score_col: str, label_col: str = LABEL) -> DataFrame:
    """One row: probability that a random positive outscores a random negative (ties half).

    MLlib's evaluator with ``numBins=0`` builds the exact ROC curve from a
    distributed sort of the distinct scores; trapezoids over it give the
    tie-aware AUC.  NULL without both classes.
    """
    data = scored.select(F.col(score_col).cast("double").alias("_score"),
                         F.col(label_col).cast("double").alias("_label")).filter(
        F.col("_score").isNotNull() & F.col("_label").isNotNull())
    counts = data.agg(F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg")).first()
    spark = scored.sparkSession
    if counts["pos"] == 0 or counts["neg"] == 0:
        return spark.createDataFrame([(None,)], "auc double")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return spark.createDataFrame([(float(evaluator.evaluate(data)),)], "auc double")


def top_decile_capture(scored: DataFrame, p_col: str, label_col: str = LABEL,
                       top_fraction: float = 0.10) -> DataFrame:
    """Rows at or above the interpolated (1 - top_fraction) quantile and the leavers among them."""
    thr = exact_quantile(scored, p_col, 1.0 - top_fraction, "threshold")
    rows = scored.select(F.col(p_col).cast("double").alias("_p"), F.col(label_col).alias("_y"))
    counts = rows.crossJoin(F.broadcast(thr)).groupBy("threshold").agg(
        F.count_if(F.col("_p") >= F.col("threshold")).cast("long").alias("top_rows"),
        F.count_if((F.col("_p") >= F.col("threshold")) & (F.col("_y") == 1)).cast("long").alias("captured_leavers"),
        F.count_if(F.col("_y") == 1).cast("long").alias("total_leavers"),
    )
    return counts.select(
        "threshold", "top_rows", "captured_leavers", "total_leavers",
        (F.col("captured_leavers") / F.greatest(F.col("total_leavers"), F.lit(1))).alias("capture_rate"),
    )


@dataclass
class AttritionModel:
    """A fitted model with the data it was fitted and judged on."""

    model: BoostedTrees
    dataset: DataFrame
    split: DataFrame
    features: tuple[str, ...]
    path: str | None

    def predict(self, rows: DataFrame | None = None) -> DataFrame:
        """Leave probability of each row (all dataset rows by default)."""
        return self.model.with_probability(rows if rows is not None else self.dataset, "attrition_probability")

    def test_scores(self) -> DataFrame:
        return self.predict(self.split.filter(F.col("split") == "test"))

    def metrics(self, params: ModelParams | None = None) -> DataFrame:
        """One row: train, test and positive counts, test AUC and top-decile capture rate."""
        p = params or ModelParams()
        counts = self.split.agg(
            F.count_if(F.col("split") == "train").cast("long").alias("train_rows"),
            F.count_if(F.col("split") == "test").cast("long").alias("test_rows"),
            F.count_if(F.col(LABEL) == 1).cast("long").alias("positive_rows"),
        )
        # Scored once: every measure below reads the scores several times.
        test = materialize(self.test_scores().select(LABEL, "attrition_probability"))
        auc = roc_auc(test, "attrition_probability").select(F.col("auc").alias("test_auc"))
        capture = top_decile_capture(test, "attrition_probability", LABEL, p.top_fraction).select(
            F.col("capture_rate").alias("top_decile_capture_rate")
        )
        return counts.crossJoin(auc).crossJoin(capture)

    def feature_importance(self) -> DataFrame:
        """One row per feature, importance >= 0 summing to 1, descending."""
        raw = [float(v) for v in self.model.importances()]
        total = sum(raw)
        rows = [(f, (v / total) if total > 0 else 1.0 / len(raw)) for f, v in zip(self.features, raw)]
        spark = self.dataset.sparkSession
        return spark.createDataFrame(rows, "feature string, importance double").orderBy(
            F.col("importance").desc(), F.col("feature").asc()
        )


def default_model_path(dataset: DataFrame) -> str | None:
    """A fresh folder under the session's checkpoint folder, or None without one."""
    folder = checkpoint_dir(dataset.sparkSession)
    if not folder:
        return None
    return f"{folder.rstrip('/')}/models/attrition-{uuid.uuid4().hex}"


def fit_partitions(train: DataFrame, params: ModelParams | None = None) -> DataFrame:
    """Spread the train rows over equally many partitions per core, of ``rows_per_fit_partition`` rows at most.

    Each boosting round is a few short Spark jobs over every partition, so on a
    small table extra partitions only add task overhead, while on a large one
    the partition count grows with the rows and every partition stays bounded.
    """
    p = params or ModelParams()
    rows = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    wanted = cores * max(1, -(-rows // (cores * p.rows_per_fit_partition)))
    current = train.rdd.getNumPartitions()
    if wanted < current:
        return train.coalesce(wanted)
    if wanted > current:
        return train.repartition(wanted)
    return train


def fit_attrition_model(dataset: DataFrame, params: ModelParams | None = None,
                        model_path: str | None = None, save: bool = True,
                        split_rows: Callable[[DataFrame, ModelParams], DataFrame] = stratified_split) -> AttritionModel:
    """Split, fit the boosted trees on the train rows and save the fitted model in a new folder.

    The dataset is checkpointed first: the split, the fit (many passes) and the
    scoring all re-read it.
    """
    p = params or ModelParams()
    data = materialize(dataset)
    split = materialize(split_rows(data, p))
    train = split.filter(F.col("split") == "train").select(*p.features, LABEL)
    model = fit_boosted_trees(fit_partitions(train, p), p.features, LABEL, feature_cuts(train, p.features),
                              p.trees, p.depth, p.step)
    path = None
    if save:
        path = model_path or default_model_path(data)
        if not path:
            raise ValueError("nowhere to save the model: pass model_path or set spark.checkpoint.dir")
        model.save(data.sparkSession, path)
    return AttritionModel(model=model, dataset=data, split=split, features=tuple(p.features), path=path)


def employee_holdout(dataset: DataFrame, params: ModelParams | None = None) -> DataFrame:
    """Every labelled row with its side of the employee split and the score of a model fitted on the train side.

    The log reports how well the model ranks the test rows.
    """
    p = params or ModelParams()
    fitted = fit_attrition_model(dataset, p, save=False, split_rows=employee_split)
    scored = materialize(fitted.predict(fitted.split).select(
        "employee_id", "period", LABEL, "split", "attrition_probability"))
    test = scored.filter(F.col("split") == "test")
    found = top_decile_capture(test, "attrition_probability", LABEL, p.top_fraction).first()
    top = found.asDict() if found else {"captured_leavers": 0, "total_leavers": 0}
    auc = roc_auc(test, "attrition_probability").first()["auc"]
    log.info("unseen employees: area under the ROC curve %s, %s of %s leavers in the top tenth of scores",
             auc, top["captured_leavers"], top["total_leavers"])
    return scored
