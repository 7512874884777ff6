"""Jobs that train, compare, save, load, explain and apply the risk models."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import calibration, evaluation as ev, explain, features as feat, sampling
from riskframe.operators import scoring
from riskframe.operators.followups import confirmed_cases
from riskframe.operators.tree_scoring import batch_scorer, staged_scores
from riskframe.plans.cohorts import output_location
from riskframe.plans.training import (DEFAULT, KEY, LABEL, REGISTRY, TUNED, BoostPreset,
                                      assemble, fit_trees, load_training_cohort, metrics, platt,
                                      prepare_split, run_parallel, stored_metrics, train_disease,
                                      tree_scores)
from riskframe.registry import DIABETES, DISEASES
from riskframe.sources import model_store as ms
from riskframe.sources.tables import Tables


def registry_store(spark: SparkSession, folder: str) -> ms.ModelStore:
    """Where the per-disease models trained from ``folder`` are kept and reused."""
    return ms.ModelStore(spark, output_location(spark, "model_store/registry", folder))


def _train_and_save(spark: SparkSession, folder: str, disease: str, store: ms.ModelStore,
                    preset: BoostPreset = REGISTRY):
    cohort, s = load_training_cohort(spark, folder, disease)
    td = train_disease(cohort, s, preset)
    version = store.save(td.model, stored_metrics(td.metrics),
                         n_original=td.split.n_train + td.split.n_test)
    td.split.release()
    return td, version


def current_models(spark: SparkSession, folder: str, diseases: list[str]) -> dict[str, scoring.ScoringModel]:
    """The current model of each disease, training (concurrently) those not yet trained."""
    store = registry_store(spark, folder)
    have = {d: store.load(d) for d in diseases}
    missing = [d for d, m in have.items() if m is None]
    run_parallel([lambda d=d: _train_and_save(spark, folder, d, store) for d in missing])
    for d in missing:
        have[d] = store.load(d)
    return have


def train_disease_model(spark: SparkSession, folder: str, disease: str = "diabetes",
                        preset: BoostPreset = REGISTRY) -> DataFrame:
    """Train, calibrate, evaluate and save one disease's model as a new version."""
    td, _ = _train_and_save(spark, folder, disease, registry_store(spark, folder), preset)
    m = td.metrics
    return spark.createDataFrame(
        [(disease, td.split.n_train, td.split.n_test, td.split.oversampled, m["auc"], m["f1"],
          m["recall"])],
        "disease string, n_train bigint, n_test bigint, oversampled boolean, auc double, "
        "f1 double, recall double")


def train_all_diseases(spark: SparkSession, folder: str, force_retrain: bool = False) -> DataFrame:
    """Load each disease's current stored model, or train it; one failure does not stop the rest."""
    stored = ms.model_versions(Tables(spark, folder).model_store).where("is_current") \
        .select("disease", "auc").collect()
    loaded = {r["disease"]: r["auc"] for r in stored}
    store = registry_store(spark, folder)
    to_train = [d for d in DISEASES if force_retrain or d not in loaded]

    def attempt(d):
        try:
            td, _ = _train_and_save(spark, folder, d, store)
            return d, "trained", td.metrics["auc"], None
        except Exception as exc:  # a disease whose data or fit fails is reported, not fatal
            return d, "failed", None, f"{type(exc).__name__}: {exc}"

    results = {d: r for d, *r in run_parallel([lambda d=d: attempt(d) for d in to_train])}
    rows = []
    for d in DISEASES:
        if d in results:
            status, auc, err = results[d]
            rows.append((d, status, auc, err))
        else:
            rows.append((d, "loaded", loaded[d], None))
    return spark.createDataFrame(rows, "disease string, status string, auc double, error string")


def _diabetes_split(spark: SparkSession, folder: str, **kw):
    cohort, s = load_training_cohort(spark, folder, "diabetes")
    return prepare_split(cohort, s.feature_names, s.zero_missing, **kw), s


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the prepared diabetes split: coefficients and test metrics."""
    ps, s = _diabetes_split(spark, folder, oversample_below=None, weighted=False)
    n = ps.n_train
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=1.0 / n,
                            elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12)
    fit = lr.fit(assemble(ps.train, s.feature_names).withColumn(LABEL, F.col(LABEL).cast("double")))
    scored = fit.transform(assemble(ps.test, s.feature_names))
    from pyspark.ml.functions import vector_to_array
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    m = metrics(scored)
    rows = [(f, float(c)) for f, c in zip(s.feature_names, fit.coefficients.toArray())]
    rows += [("intercept", float(fit.intercept)), ("auc", m["auc"]), ("accuracy", m["accuracy"]),
             ("recall", m["recall"])]
    ps.release()
    return spark.createDataFrame(rows, "feature string, value double")


def train_boosted_trees(spark: SparkSession, folder: str, preset: BoostPreset = DEFAULT) -> DataFrame:
    """Class-weighted boosted trees (default preset) on the prepared diabetes split; test quality."""
    ps, s = _diabetes_split(spark, folder, oversample_below=None, weighted=True)
    trees = fit_trees(ps.train, s.feature_names, preset)
    m = metrics(tree_scores(trees, ps.test, s.feature_names))
    ps.release()
    return spark.createDataFrame(
        [(ps.n_train, ps.n_test, ps.pos_weight, m["auc"], m["accuracy"], m["precision"],
          m["recall"], m["f1"])],
        "n_train bigint, n_test bigint, pos_weight double, auc double, accuracy double, "
        "precision double, recall double, f1 double")


def _fit_unit(train: DataFrame, s, preset: BoostPreset = TUNED) -> scoring.ScoringModel:
    """Label-free fills, scaling and trees fitted on ``train``: the reusable scoring unit."""
    fills = feat.fit_fill_values(train, list(s.zero_missing), LABEL)
    filled = fills.apply(train)
    scaling = feat.fit_scaling(filled, s.feature_names)
    trees = fit_trees(scaling.apply(filled, s.feature_names), s.feature_names, preset, None)
    return scoring.ScoringModel(disease=s.key, features=s.feature_names, fills=fills.values,
                                scaling=scaling, trees=trees, platt=None)


def fit_scoring_model(spark: SparkSession, folder: str, preset: BoostPreset = TUNED) -> DataFrame:
    """Fit the scoring unit on the training side and score every cohort row with it."""
    cohort, s = load_training_cohort(spark, folder, "diabetes")
    split = sampling.stratified_split(cohort, KEY, LABEL).cache()
    unit = _fit_unit(split.where(F.col("split") == "train"), s, preset)
    out = unit.raw_scores(split, "score").select(F.col(KEY).alias("row_id"), "split", "score")
    return out


def model_save_load(spark: SparkSession, folder: str, preset: BoostPreset = TUNED) -> DataFrame:
    """Save the scoring unit as a version, reload the current one, and score with both."""
    cohort, s = load_training_cohort(spark, folder, "diabetes")
    split = sampling.stratified_split(cohort, KEY, LABEL).cache()
    train = split.where(F.col("split") == "train")
    unit = _fit_unit(train, s, preset)
    test_scored = unit.raw_scores(split.where(F.col("split") == "test"), "score")
    m = metrics(test_scored)
    store = ms.ModelStore(spark, output_location(spark, "model_store/scoring", folder))
    version = store.save(unit, stored_metrics(m), n_original=split.count())
    loaded = store.load("diabetes")
    by_name = store.load("diabetes", version)
    if by_name.to_json() != loaded.to_json():
        raise RuntimeError("the current version differs from the version just saved")
    a = unit.raw_scores(cohort, "score_saved").select(KEY, "score_saved")
    b = loaded.raw_scores(cohort, "score_loaded").select(KEY, "score_loaded")
    return a.join(b, KEY).select(F.col(KEY).alias("row_id"), "score_saved", "score_loaded")


def cross_val_auc(spark: SparkSession, folder: str, k: int = 5, preset: BoostPreset = TUNED) -> DataFrame:
    """Stratified k-fold AUC of the scoring unit over the training split, refitting per fold."""
    cohort, s = load_training_cohort(spark, folder, "diabetes")
    split = sampling.stratified_split(cohort, KEY, LABEL)
    train = split.where(F.col("split") == "train").drop("split")
    folds = sampling.stratified_folds(train, KEY, LABEL, k).cache()

    def one(i):
        unit = _fit_unit(folds.where(F.col("fold") != i), s, preset)
        held = unit.raw_scores(folds.where(F.col("fold") == i), "score")
        m = metrics(held)
        return i, m["n"], m["auc"]

    res = run_parallel([lambda i=i: one(i) for i in range(1, k + 1)])
    total = sum(r[1] for r in res)
    aucs = [r[2] for r in res if r[2] is not None]
    rows = [(0, total, sum(aucs) / len(aucs) if aucs else None)] + [(i, n, a) for i, n, a in res]
    folds.unpersist()
    return spark.createDataFrame(rows, "fold int, n_rows bigint, auc double")


def compare_models(spark: SparkSession, folder: str, default: BoostPreset = DEFAULT,
                   tuned: BoostPreset = TUNED) -> DataFrame:
    """Logistic, default and tuned boosted trees, and the tuned model calibrated two ways, on one test split."""
    ps, s = _diabetes_split(spark, folder, oversample_below=None, weighted=True)
    feats = s.feature_names

    def logistic():
        lr = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=1.0 / ps.n_train,
                                standardization=False, maxIter=1000, tol=1e-12)
        plain = ps.train.drop("weight")
        fit = lr.fit(assemble(plain, feats).withColumn(LABEL, F.col(LABEL).cast("double")))
        from pyspark.ml.functions import vector_to_array
        return fit.transform(assemble(ps.test, feats)).withColumn(
            "score", vector_to_array("probability")[1]).select(KEY, LABEL, "score")

    def boosted(preset):
        return tree_scores(fit_trees(ps.train, feats, preset), ps.test, feats).select(KEY, LABEL, "score")

    lr_s, def_s, tun_s = run_parallel([logistic, lambda: boosted(default), lambda: boosted(tuned)])
    tun_s = tun_s.cache()
    ab = platt(tun_s)
    sig = tun_s.withColumn("score", 1.0 / (1.0 + F.exp(F.lit(ab[0]) * F.col("score") + F.lit(ab[1]))))
    # the fitted table has every score of these rows, so a join on the score applies it
    table = calibration.calibrate_isotonic(tun_s, [], LABEL, "score").select("score", "calibrated")
    iso = tun_s.join(table, "score").select(KEY, LABEL, F.col("calibrated").alias("score"))
    rows = []
    for name, df in (("logistic", lr_s), ("boosted_default", def_s), ("boosted_tuned", tun_s),
                     ("calibrated_sigmoid", sig), ("calibrated_isotonic", iso)):
        m = metrics(df)
        rows.append((name, m["n"], m["auc"], m["accuracy"], m["precision"], m["recall"], m["f1"],
                     m["brier"]))
    tun_s.unpersist()
    ps.release()
    return spark.createDataFrame(rows, "model string, n_test bigint, auc double, accuracy double, "
                                       "precision double, recall double, f1 double, brier double")


def compare_imbalance(spark: SparkSession, folder: str, preset: BoostPreset = DEFAULT) -> DataFrame:
    """Plain, weighted, oversampled and oversampled-with-old-weight boosted trees on one split."""
    ps, s = _diabetes_split(spark, folder, oversample_below=None, weighted=True)
    feats = s.feature_names
    old_weight = ps.pos_weight
    grown = sampling.smote(ps.train.drop("weight"), KEY, feats, LABEL).drop(
        "synthetic", "source_id", "neighbour_id").cache()
    n_grown = grown.count()

    def fit(train, weight):
        t = train.withColumn("weight", F.when(F.col(LABEL) == 1, F.lit(weight)).otherwise(1.0))
        return metrics(tree_scores(fit_trees(t, feats, preset), ps.test, feats))

    plain_train = ps.train.drop("weight")
    results = run_parallel([lambda: fit(plain_train, 1.0), lambda: fit(plain_train, old_weight),
                            lambda: fit(grown, 1.0), lambda: fit(grown, old_weight)])
    rows = [(name, n, m["auc"], m["recall"], m["precision"], m["f1"]) for (name, n), m in zip(
        [("plain", ps.n_train), ("weighted", ps.n_train), ("smote", n_grown),
         ("smote_weighted", n_grown)], results)]
    grown.unpersist()
    ps.release()
    return spark.createDataFrame(rows, "method string, n_train_rows bigint, auc double, "
                                       "recall double, precision double, f1 double")


def compare_feature_sets(spark: SparkSession, folder: str, k: int = 5,
                         preset: BoostPreset = DEFAULT) -> DataFrame:
    """Boosted trees on the 8 base features against 17 with engineered ones: test and CV quality."""
    cohort, s = load_training_cohort(spark, folder, "diabetes")
    split = sampling.stratified_split(cohort, KEY, LABEL).cache()
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    folds = sampling.stratified_folds(train, KEY, LABEL, k).cache()
    base = s.feature_names
    eng = [*base, *feat.ENGINEERED]

    def prepared(tr, te, cols):
        zm = list(s.zero_missing)
        fills = feat.fit_fill_values(tr, zm, LABEL)
        tr_f = feat.impute_by_class(tr, zm, LABEL)
        te_f = fills.apply(te)
        if cols is not base:
            tr_f, te_f = feat.add_diabetes_features(tr_f), feat.add_diabetes_features(te_f)
        scaling = feat.fit_scaling(tr_f, cols)
        tr_s, te_s = scaling.apply(tr_f, cols), scaling.apply(te_f, cols)
        n_pos, n_neg = (tr_s.agg(F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) == 0)).first())
        w = n_neg / max(n_pos, 1)
        tr_s = tr_s.withColumn("weight", F.when(F.col(LABEL) == 1, F.lit(w)).otherwise(1.0))
        return tr_s.cache(), te_s

    def evaluate(tr, te, cols):
        tr_s, te_s = prepared(tr, te, cols)
        m = metrics(tree_scores(fit_trees(tr_s, cols, preset), te_s, cols))
        tr_s.unpersist()
        return m

    tasks = []
    for cols in (base, eng):
        tasks.append(lambda cols=cols: evaluate(train, test, cols))
        for i in range(1, k + 1):
            tasks.append(lambda cols=cols, i=i: evaluate(
                folds.where(F.col("fold") != i).drop("fold"),
                folds.where(F.col("fold") == i).drop("fold"), cols))
    res = run_parallel(tasks, len(tasks))  # a second round of few fits would leave cores idle
    rows = []
    for j, (name, cols) in enumerate((("base_8", base), ("engineered_17", eng))):
        test_m = res[j * (k + 1)]
        cv = [r["auc"] for r in res[j * (k + 1) + 1:(j + 1) * (k + 1)] if r["auc"] is not None]
        rows.append((name, len(cols), test_m["auc"], sum(cv) / len(cv) if cv else None,
                     test_m["recall"], test_m["precision"], test_m["f1"]))
    folds.unpersist()
    split.unpersist()
    return spark.createDataFrame(rows, "feature_set string, n_features int, test_auc double, "
                                       "cv_auc double, recall double, precision double, f1 double")


# Search space of the boosted-tree tuning: (low, high) per setting; the learning rate is log-uniform.
SEARCH_SPACE = {"n_trees": (100, 1000), "learning_rate": (0.01, 0.3), "num_leaves": (10, 150),
                "min_rows_per_leaf": (5, 100), "feature_fraction": (0.5, 1.0),
                "row_fraction": (0.5, 1.0)}


def trial_settings(n_trials: int = 50, seed: int = 42, space: dict | None = None) -> list[dict]:
    """Seeded random draws over the boosted-tree search space."""
    sp = space or SEARCH_SPACE
    rng = random.Random(seed)
    out = []
    for t in range(1, n_trials + 1):
        lo, hi = sp["learning_rate"]
        out.append({"trial": t, "n_trees": rng.randint(*sp["n_trees"]),
                    "learning_rate": float(lo * (hi / lo) ** rng.random()),
                    "num_leaves": rng.randint(*sp["num_leaves"]),
                    "min_rows_per_leaf": rng.randint(*sp["min_rows_per_leaf"]),
                    "feature_fraction": rng.uniform(*sp["feature_fraction"]),
                    "row_fraction": rng.uniform(*sp["row_fraction"])})
    return out


def trial_history(trials: DataFrame) -> DataFrame:
    """Running best CV score by trial number, and the earliest trial reaching the overall best.

    The table has one row per trial, so a window over all of it is small.
    """
    running = Window.orderBy("trial").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = trials.withColumn("best_so_far", F.max("cv_auc").over(running))
    top = trials.agg(F.min(F.struct((-F.col("cv_auc")).alias("s"), F.col("trial").alias("t")))
                     .alias("b")).select(F.col("b.t").alias("_best"))
    return out.crossJoin(F.broadcast(top)).withColumn("is_best", F.col("trial") == F.col("_best")) \
              .drop("_best")


def tune_hyperparameters(spark: SparkSession, folder: str, n_trials: int = 50, seed: int = 42,
                         k: int = 5, space: dict | None = None) -> DataFrame:
    """Seeded random search maximising k-fold CV AUC; logs every trial and refits the best.

    Every (trial, fold) fit is independent, so they run concurrently.
    """
    cohort, s = load_training_cohort(spark, folder, "diabetes")
    split = sampling.stratified_split(cohort, KEY, LABEL)
    train = split.where(F.col("split") == "train").drop("split")
    folds = sampling.stratified_folds(train, KEY, LABEL, k).cache()
    settings = trial_settings(n_trials, seed, space)

    def preset_of(t):
        return BoostPreset(t["n_trees"], t["learning_rate"], t["num_leaves"],
                           t["min_rows_per_leaf"], t["feature_fraction"], t["row_fraction"])

    def fold_auc(t, i):
        unit = _fit_unit(folds.where(F.col("fold") != i), s, preset_of(t))
        return metrics(unit.raw_scores(folds.where(F.col("fold") == i), "score"))["auc"]

    tasks = [lambda t=t, i=i: (t["trial"], fold_auc(t, i)) for t in settings for i in range(1, k + 1)]
    per: dict[int, list] = {}
    for trial, auc in run_parallel(tasks):
        per.setdefault(trial, []).append(auc)
    rows = []
    for t in settings:
        aucs = [a for a in per[t["trial"]] if a is not None]
        rows.append((t["trial"], t["n_trees"], t["learning_rate"], t["num_leaves"],
                     t["min_rows_per_leaf"], t["feature_fraction"], t["row_fraction"],
                     sum(aucs) / len(aucs) if aucs else None))
    trials = spark.createDataFrame(rows, "trial int, n_trees int, learning_rate double, "
                                         "num_leaves int, min_rows_per_leaf int, "
                                         "feature_fraction double, row_fraction double, "
                                         "cv_auc double")
    history = trial_history(trials).cache()
    best = history.where("is_best").first()
    unit = _fit_unit(train, s, preset_of(settings[best["trial"] - 1]))
    store = ms.ModelStore(spark, output_location(spark, "model_store/tuned", folder))
    store.save(unit, {"auc": best["cv_auc"]}, n_original=train.count())
    folds.unpersist()
    return history


# Space of the staged search: settings drawn for each trial, and the numbers of trees at which each fit is read.
STAGED_SPACE = {"learning_rate": (0.05, 0.4), "num_leaves": (4, 16), "min_rows_per_leaf": (5, 100),
                "feature_fraction": (0.5, 1.0), "row_fraction": (0.5, 1.0)}
STAGES = (5, 10, 15, 20, 25, 30)


def tune_boosted_trees(spark: SparkSession, folder: str, n_trials: int = 8, seed: int = 42, k: int = 5,
                       space: dict | None = None, stages: tuple[int, ...] = STAGES) -> DataFrame:
    """Search boosted-tree settings by cross-validated AUC, reading each fit at several numbers of trees.

    A trial is fitted once per fold, with the most trees; its AUC with fewer
    trees comes from the same fit. After each fold the weaker half of the trials
    stops, by their best mean AUC so far, until two are left. One row per trial
    and number of trees: settings, ``folds`` fitted, mean ``cv_auc`` over these,
    ``stopped``, and ``is_best`` for the best of the trials that saw all folds
    (then fewer trees, then the earlier trial). The best settings are fitted to
    the whole training split and saved as a model version.
    """
    cohort, s = load_training_cohort(spark, folder, "diabetes")
    train = sampling.stratified_split(cohort, KEY, LABEL).where(F.col("split") == "train").drop("split")
    folds = sampling.stratified_folds(train, KEY, LABEL, k).cache()
    settings = {t["trial"]: t for t in trial_settings(n_trials, seed, {"n_trees": (max(stages),) * 2} | (space or STAGED_SPACE))}

    def preset_of(trial: int, n_trees: int) -> BoostPreset:
        t = settings[trial]
        return BoostPreset(n_trees, t["learning_rate"], t["num_leaves"], t["min_rows_per_leaf"],
                           t["feature_fraction"], t["row_fraction"])

    def staged_auc(trial: int, fold: int) -> dict[int, float | None]:
        unit = _fit_unit(folds.where(F.col("fold") != fold), s, preset_of(trial, max(stages)))
        scored = staged_scores(folds.where(F.col("fold") == fold), LABEL, batch_scorer(spark, unit), stages)
        return {r["n_trees"]: r["auc"] for r in ev.roc_auc(scored, ["n_trees"], LABEL, "score").collect()}

    seen: dict[tuple[int, int], list[float]] = {(t, n): [] for t in settings for n in stages}
    fitted = dict.fromkeys(settings, 0)

    def mean(trial: int, n_trees: int) -> float | None:
        aucs = seen[trial, n_trees]
        return sum(aucs) / len(aucs) if aucs else None

    racing = list(settings)
    for fold in range(1, k + 1):
        for trial, aucs in zip(racing, run_parallel([lambda t=t: staged_auc(t, fold) for t in racing])):
            fitted[trial] += 1
            for n in stages:
                if aucs.get(n) is not None:
                    seen[trial, n].append(aucs[n])
        racing.sort(key=lambda t: (-max(mean(t, n) or 0.0 for n in stages), t))
        if fold < k:
            racing = racing[:max(2, -(-len(racing) // 2))]
    folds.unpersist()
    best_trial, best_n = min(((t, n) for t in racing for n in stages), key=lambda c: (-(mean(*c) or 0.0), c[1], c[0]))
    store = ms.ModelStore(spark, output_location(spark, "model_store/tuned", folder))
    store.save(_fit_unit(train, s, preset_of(best_trial, best_n)), {"auc": mean(best_trial, best_n)}, n_original=train.count())
    rows = [(t, n, x["learning_rate"], x["num_leaves"], x["min_rows_per_leaf"], x["feature_fraction"], x["row_fraction"],
             fitted[t], mean(t, n), fitted[t] < k, (t, n) == (best_trial, best_n)) for t, x in settings.items() for n in stages]
    return spark.createDataFrame(rows, "trial int, n_trees int, learning_rate double, num_leaves int, min_rows_per_leaf int, "
                                       "feature_fraction double, row_fraction double, folds int, cv_auc double, "
                                       "stopped boolean, is_best boolean")


def retrain_from_followups(spark: SparkSession, folder: str, min_cases: int = 5,
                           triggered_by: str = "scheduler",
                           preset: BoostPreset = TUNED) -> DataFrame:
    """Retrain the diabetes model on the cohort plus three copies of each confirmed case.

    Skips with fewer than ``min_cases`` cases. All copies of a case land on
    the same side of the split. The new version becomes current, and an
    audit event records the run.
    """
    t = Tables(spark, folder)
    s = DIABETES
    cases = confirmed_cases(t.followups, t.patients, t.assessments).cache()
    n_cases = cases.select("followup_id").distinct().count()
    store = ms.ModelStore(spark, output_location(spark, "model_store/feedback", folder))
    audit_path = output_location(spark, "audit/retrain", folder)
    schema = ("status string, version string, n_original bigint, n_followup bigint, auc double, "
              "f1 double, recall double, precision double, brier double")
    if n_cases < min_cases:
        _audit_retrain(spark, audit_path, triggered_by, "skipped", f"n_followup={n_cases}")
        return spark.createDataFrame([("skipped", None, None, n_cases, None, None, None, None, None)],
                                     schema)
    base = t.diabetes_cohort.select((F.col("row_id") * 2).alias(KEY),
                                    *[F.col(c).cast("double").alias(c) for c in s.feature_names],
                                    F.col("Outcome").cast("int").alias(LABEL))
    fb = cases.select((F.col("followup_id") * 2 + 1).alias(KEY), *s.feature_names,
                      F.col("Outcome").cast("int").alias(LABEL))
    keys = base.unionByName(fb)
    split = sampling.stratified_split(keys, KEY, LABEL)
    tripled = split.withColumn("_copies", F.when(F.col(KEY) % 2 == 1, 3).otherwise(1)) \
        .withColumn("_c", F.explode(F.sequence(F.lit(1), F.col("_copies")))) \
        .withColumn(KEY, F.col(KEY) * 4 + F.col("_c")).drop("_copies", "_c")
    n_original = base.count()
    td = train_disease(keys, s, preset, split=tripled)
    version = store.save(td.model, stored_metrics(td.metrics), n_original=n_original,
                         n_followup=n_cases)
    td.split.release()
    _audit_retrain(spark, audit_path, triggered_by, "success", version)
    m = td.metrics
    return spark.createDataFrame([("trained", version.replace("model_v", ""), n_original, n_cases,
                                   m["auc"], m["f1"], m["recall"], m["precision"], m["brier"])],
                                 schema)


def _audit_retrain(spark: SparkSession, path: str, actor: str, status: str, detail: str) -> None:
    row = (dt.datetime.now(), actor, "user", "retrain", status, detail)
    spark.createDataFrame([row], "timestamp timestamp_ntz, actor string, actor_type string, "
                                 "action string, status string, detail string") \
        .coalesce(1).write.mode("append").parquet(path)


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return ms.model_versions(Tables(spark, folder).model_store)


def model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    reg = spark.createDataFrame([(d.key, d.feature_names) for d in DISEASES.values()],
                                "disease string, features array<string>")
    return ms.model_catalog(Tables(spark, folder).model_store, reg)


def validate_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.validate_ranges(Tables(spark, folder).score_requests)


def features_from_map(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.features_from_map(Tables(spark, folder).score_requests)


def risk_band(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.risk_band(Tables(spark, folder).assessments)


def risk_interpretation(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.risk_interpretation(Tables(spark, folder).assessments)


def score_by_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Route every distinct request to its disease's current model; unknown diseases are errors."""
    models = current_models(spark, folder, list(DISEASES))
    r = Tables(spark, folder).score_requests
    # copies of a request are identical rows and score identically, so repeated outputs are
    # removed (a hash aggregate) rather than repeated inputs carrying their feature maps
    return scoring.score_requests(r, {k: v for k, v in models.items() if v is not None}).distinct()


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score the diabetes requests with the current diabetes model."""
    models = current_models(spark, folder, [DIABETES.key])
    r = Tables(spark, folder).score_requests
    r = r.where(scoring.norm_key(F.col("disease")) == DIABETES.key)
    return scoring.score_requests(r, models).select(
        "request_id", "received_at", "risk_prob", "risk_level", "prediction", "error").distinct()


def _diabetes_explained(spark: SparkSession, folder: str):
    store = registry_store(spark, folder)
    model = current_models(spark, folder, [DIABETES.key])[DIABETES.key]
    version = store.current_version(DIABETES.key)
    nodes = explain.node_table(spark, f"{store.root}/{DIABETES.key}/{version}/trees")
    table = explain.build_tree_table(nodes, model.trees.treeWeights, len(model.features))
    return model, nodes, table


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    model, nodes, _ = _diabetes_explained(spark, folder)
    return explain.feature_importance(spark, nodes, model.features)


def _shap_wide(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    model, _, table = _diabetes_explained(spark, folder)
    feats = model.features
    cohort = Tables(spark, folder).diabetes_cohort.select(
        "row_id", *[F.col(c).cast("double").alias(c) for c in feats])
    filled = feat.FillValues(model.fills).apply(cohort)
    scaled = model.scaling.apply(filled.select("row_id", *feats,
                                               *[F.col(c).alias(f"v_{c}") for c in feats]), feats)
    wide = explain.shap_rows(scaled, "row_id", feats, [f"v_{c}" for c in feats], table)
    return wide, feats


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    wide, feats = _shap_wide(spark, folder)
    return explain.shap_values(wide, "row_id", feats)


def shap_global(spark: SparkSession, folder: str) -> DataFrame:
    return explain.shap_global(shap_values(spark, folder))


def shap_top_k(spark: SparkSession, folder: str, k: int | None = 3) -> DataFrame:
    wide, feats = _shap_wide(spark, folder)
    return explain.shap_top_k(wide, "row_id", feats, k)


def shap_dependence(spark: SparkSession, folder: str, top: int | None = 4) -> DataFrame:
    values = shap_values(spark, folder).cache()
    return explain.shap_dependence(values, "row_id", explain.shap_global(values), top)


def patient_report(spark: SparkSession, folder: str, top: int = 6) -> DataFrame:
    """Report rows per patient, with the diabetes model's strongest attributions for
    patients whose latest assessment is a diabetes one."""
    from riskframe.operators.ordering import latest_per_key
    from riskframe.operators.records import features_from_record
    from riskframe.operators.report import patient_report as report
    t = Tables(spark, folder)
    model, _, table = _diabetes_explained(spark, folder)
    feats = model.features
    latest = latest_per_key(t.assessments, ["patient_id"], ["created_at", "id"], []).select("id")
    rows = features_from_record(t.assessments.join(latest, "id", "left_semi"), t.patients)
    filled = feat.FillValues(model.fills).apply(rows)
    scaled = model.scaling.apply(filled.select("id", *feats,
                                               *[F.col(c).alias(f"v_{c}") for c in feats]), feats)
    wide = explain.shap_rows(scaled, "id", feats, [f"v_{c}" for c in feats], table)
    att = explain.shap_top_k(wide, "id", feats, top).select(
        F.col("id").alias("assessment_id"), "position", "feature", "value", "shap")
    return report(t.patients, t.assessments, t.followups, att)
