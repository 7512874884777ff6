"""Training, evaluation and comparison of risk models with MLlib.

The training recipe follows the application: a stratified 80/20 split;
zero-as-missing measurements filled with the row's own class median on
training rows and with the mean of the class medians on test rows;
z-scaling with training statistics; SMOTE when positives are under 40% of
the training rows; class-weighted gradient-boosted trees; sigmoid
calibration on the test rows. Fits are distributed over the rows; the
per-fit state (fills, scaling, calibration) is a handful of numbers.
Independent fits (folds, candidate models) run concurrently from a thread
pool, each as its own Spark jobs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import calibration, evaluation as ev, features as feat, sampling
from riskframe.operators.boosting import HistogramBooster
from riskframe.operators.scoring import ScoringModel
from riskframe.registry import DiseaseSpec, spec as disease_spec

KEY = "_key"
LABEL = "label"
#: Rows of a fit that are worth a task of their own, and the most that one task takes.
ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 1_000_000
#: Fits that run at the same time, that of this thread included.
_fits_at_once: ContextVar[int] = ContextVar("fits_at_once", default=1)


@dataclass(frozen=True)
class BoostPreset:
    """Boosted-tree settings.

    Trees grow level by level, so the depth is the greatest whose full tree
    has at most ``leaves`` leaves.
    """
    trees: int
    learning_rate: float
    leaves: int
    min_rows_per_leaf: int = 1
    feature_fraction: float = 1.0
    row_fraction: float = 1.0

    @property
    def depth(self) -> int:
        return max(1, int(math.log2(max(self.leaves, 2))))

    def classifier(self, weight_col: str | None = None, seed: int = sampling.SEED) -> HistogramBooster:
        subset = "all" if self.feature_fraction >= 1.0 else repr(float(self.feature_fraction))
        gbt = GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=self.trees,
                            stepSize=self.learning_rate, maxDepth=self.depth,
                            minInstancesPerNode=self.min_rows_per_leaf,
                            featureSubsetStrategy=subset, subsamplingRate=self.row_fraction,
                            seed=seed)
        if weight_col:
            gbt = gbt.setWeightCol(weight_col)
        return HistogramBooster(gbt)


# Presets: the library default, the per-disease registry models, and the tuned diabetes model.
DEFAULT = BoostPreset(trees=300, learning_rate=0.05, leaves=31)
REGISTRY = BoostPreset(trees=300, learning_rate=0.02, leaves=15, min_rows_per_leaf=20,
                       feature_fraction=0.7, row_fraction=0.7)
TUNED = BoostPreset(trees=340, learning_rate=0.019, leaves=10, min_rows_per_leaf=22,
                    feature_fraction=0.60, row_fraction=0.69)


def cohort_frame(df: DataFrame, key: str, features: Sequence[str], label: str) -> DataFrame:
    """(_key, features as doubles, label as int) from a cohort table."""
    return df.select(F.col(key).cast("bigint").alias(KEY),
                     *[F.col(c).cast("double").alias(c) for c in features],
                     F.col(label).cast("int").alias(LABEL))


@dataclass
class PreparedSplit:
    features: list[str]
    train: DataFrame
    test: DataFrame
    fills: feat.FillValues
    scaling: feat.Scaling
    n_train: int
    n_test: int
    oversampled: bool
    pos_weight: float
    zero_missing: list[str]

    def release(self) -> None:
        for d in (self.train, self.test):
            d.unpersist()


def _counts(df: DataFrame) -> tuple[int, int]:
    r = df.agg(F.count_if(F.col(LABEL) == 1).alias("p"), F.count_if(F.col(LABEL) == 0).alias("n")).first()
    return int(r["p"] or 0), int(r["n"] or 0)


def fill_and_scale(train: DataFrame, test: DataFrame, features: Sequence[str],
                   zero_missing: Sequence[str], class_impute_train: bool = True):
    """Learn fills and scaling on ``train``; apply them to both sides."""
    zm = list(zero_missing)
    if zm:
        fills = feat.fit_fill_values(train, zm, LABEL)
        train_f = feat.impute_by_class(train, zm, LABEL) if class_impute_train else fills.apply(train)
        test_f = fills.apply(test)
    else:
        fills, train_f, test_f = feat.FillValues({}), train, test
    scaling = feat.fit_scaling(train_f, features)
    return fills, scaling, scaling.apply(train_f, features), scaling.apply(test_f, features)


def prepare_split(cohort: DataFrame, features: Sequence[str], zero_missing: Sequence[str],
                  oversample_below: float | None = 0.4, weighted: bool = True,
                  class_impute_train: bool = True, split: DataFrame | None = None) -> PreparedSplit:
    """Split, fill, scale, maybe oversample and weight a (_key, features, label) frame."""
    features = list(features)
    s = split if split is not None else sampling.stratified_split(cohort, KEY, LABEL)
    s = s.persist(StorageLevel.MEMORY_AND_DISK)  # fills and scaling read it several times
    train = s.where(F.col("split") == "train").drop("split")
    test = s.where(F.col("split") == "test").drop("split")
    fills, scaling, train_s, test_s = fill_and_scale(train, test, features, zero_missing,
                                                     class_impute_train)
    train_s = train_s.persist(StorageLevel.MEMORY_AND_DISK)
    test_s = test_s.persist(StorageLevel.MEMORY_AND_DISK)
    n_pos, n_neg = _counts(train_s)
    n_test = test_s.count()
    s.unpersist()
    n_train = n_pos + n_neg
    over = oversample_below is not None and n_train > 0 and n_pos / n_train < oversample_below
    if over:
        grown = sampling.smote(train_s, KEY, features, LABEL).drop("synthetic", "source_id",
                                                                 "neighbour_id")
        grown = grown.persist(StorageLevel.MEMORY_AND_DISK)
        n_pos, n_neg = _counts(grown)
        train_s.unpersist()
        train_s = grown
    pos_weight = n_neg / max(n_pos, 1) if weighted else 1.0
    train_s = train_s.withColumn("weight", F.when(F.col(LABEL) == 1, F.lit(pos_weight))
                                 .otherwise(F.lit(1.0)))
    return PreparedSplit(features, train_s, test_s, fills, scaling, n_train, n_test, over,
                         pos_weight, list(zero_missing))


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features",
                           handleInvalid="keep").transform(df)


def fit_tasks(rows: int, cores: int, fits_at_once: int = 1) -> int:
    """Tasks of each boosting step: one a core once all cores have enough rows.

    Boosting runs over a thousand short jobs. More tasks than cores would add
    only their own cost and the reports that each one sends to the driver. Fits
    that run at the same time keep the cores busy together, so each needs that
    many times the rows for a further task.
    """
    return max(1, min(-(-rows // (ROWS_PER_TASK * fits_at_once)), cores), -(-rows // MOST_ROWS_PER_TASK))


def fit_trees(train: DataFrame, features: Sequence[str], preset: BoostPreset,
              weight_col: str | None = "weight"):
    """Fit boosted trees to the feature columns of ``train``."""
    data = train.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(LABEL).cast("double").alias(LABEL),
                        *([weight_col] if weight_col else [])).cache()
    cores = train.sparkSession.sparkContext.defaultParallelism
    sized = data.repartition(fit_tasks(data.count(), cores, _fits_at_once.get())).cache()
    model = preset.classifier(weight_col).fit(sized)
    sized.unpersist()
    data.unpersist()
    return model


def tree_scores(model, df: DataFrame, features: Sequence[str], out: str = "score") -> DataFrame:
    scored = model.transform(assemble(df, features))
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]) \
                 .drop("features", "rawPrediction", "probability", "prediction")


def metrics(scored: DataFrame, score: str = "score", threshold: float = 0.5) -> dict:
    """AUC (ties half), accuracy, precision, recall, F1 and Brier of one scored frame."""
    held = scored.select(LABEL, score).persist(StorageLevel.MEMORY_AND_DISK)
    auc = ev.roc_auc(held, [], LABEL, score).first()
    m = ev.with_metrics(ev.confusion(held, [], LABEL, score, threshold)).first()
    brier = ev.brier_score(held, [], LABEL, score).first()
    held.unpersist()
    return {"auc": auc["auc"], "accuracy": m["accuracy"], "precision": m["precision"],
            "recall": m["recall"], "f1": m["f1"], "brier": brier["brier"],
            "n": int(brier["n"] or 0)}


def platt(scored: DataFrame, score: str = "score") -> tuple[float, float] | None:
    fit = calibration.calibrate_platt(scored.withColumn("_g", F.lit(1)), ["_g"], LABEL, score).first()
    return (fit["a"], fit["b"]) if fit else None


def run_parallel(tasks: Sequence[Callable[[], object]], workers: int = 8) -> list:
    """Run independent fits concurrently; each submits its own Spark jobs."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    at_once = min(workers, len(tasks))
    with ThreadPoolExecutor(at_once, initializer=_fits_at_once.set, initargs=(at_once,)) as pool:
        return list(pool.map(lambda t: t(), tasks))


@dataclass
class TrainedDisease:
    model: ScoringModel
    split: PreparedSplit
    metrics: dict


def load_training_cohort(spark: SparkSession, folder: str, disease: str) -> tuple[DataFrame, DiseaseSpec]:
    """A disease's labelled cohort as (_key, features, label)."""
    from riskframe.operators import cleaning
    from riskframe.sources.tables import Tables
    t = Tables(spark, folder)
    s = disease_spec(disease)
    if disease == "diabetes":
        df, key, label = t.diabetes_cohort, "row_id", "Outcome"
    elif disease == "heart":
        df, key, label = t.heart_cohort, "row_id", "target"
    elif disease == "stroke":
        df, key, label = cleaning.prepare_stroke(t.stroke_raw), "id", "target"
    elif disease == "liver":
        df, key, label = cleaning.prepare_liver(t.liver_raw), "row_id", "target"
    elif disease == "ckd":
        df, key, label = cleaning.prepare_ckd(t.ckd_raw), "id", "target"
    elif disease == "breast_cancer":
        df, key, label = cleaning.prepare_breast_cancer(t.breast_cancer_raw), "row_id", "target"
    else:
        raise KeyError(disease)
    return cohort_frame(df, key, s.feature_names, label), s


def train_disease(cohort: DataFrame, s: DiseaseSpec, preset: BoostPreset = REGISTRY,
                  split: DataFrame | None = None) -> TrainedDisease:
    """Split, fill, scale, rebalance, boost and calibrate one disease's model."""
    ps = prepare_split(cohort, s.feature_names, s.zero_missing, split=split)
    trees = fit_trees(ps.train, s.feature_names, preset)
    raw = tree_scores(trees, ps.test, s.feature_names, "raw")
    ab = platt(raw, "raw")
    model = ScoringModel(disease=s.key, features=s.feature_names, fills=ps.fills.values,
                         scaling=ps.scaling, trees=trees, platt=ab)
    cal = raw.withColumn("score", model.calibrate(F.col("raw")))
    m = metrics(cal)
    return TrainedDisease(model, ps, m)


def stored_metrics(m: dict) -> dict:
    return {k: (round(m[k], 4) if m.get(k) is not None else None)
            for k in ("auc", "recall", "precision", "f1", "brier")}
