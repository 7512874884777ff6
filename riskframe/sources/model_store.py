"""The model store: saved model versions and a table of their metadata.

The table has the columns of the application's model store (filename,
disease, payload) where payload is JSON with trained_at, row counts,
metrics and feature names. Fitted trees are saved beside it with MLlib's
own writer; everything is written through Spark, so the store may live on
any file system the cluster shares.
"""

from __future__ import annotations

import datetime as dt
import json
import threading

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.features import Scaling
from riskframe.operators.scoring import ScoringModel
from riskframe.registry import DIABETES
from riskframe.session import path_exists

PAYLOAD_SCHEMA = ("struct<trained_at:string, n_original:bigint, n_followup:bigint, "
                  "metrics:struct<auc:double, recall:double, precision:double, f1:double, "
                  "brier:double>, feature_names:array<string>>")


def parsed_versions(store: DataFrame) -> DataFrame:
    """Store rows with their payload parsed; ``readable`` when it is a JSON object with trained_at."""
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    return store.select("filename", F.coalesce("disease", F.lit(DIABETES.key)).alias("disease"),
                        p.alias("p")).withColumn("readable", F.col("p.trained_at").isNotNull())


def model_versions(store: DataFrame) -> DataFrame:
    """Every version, newest file first, with metrics, the current one per disease marked."""
    v = parsed_versions(store)
    r = F.col("readable")
    cur = Window.partitionBy("disease", "readable").orderBy(F.col("p.trained_at").desc(),
                                                            F.col("filename").desc())
    v = v.withColumn("_n", F.row_number().over(cur))

    def field(c):
        return F.when(r, F.col(c))

    return v.select(
        "filename", "disease", field("p.trained_at").alias("trained_at"),
        field("p.n_original").alias("n_original"), field("p.n_followup").alias("n_followup"),
        *[field(f"p.metrics.{m}").alias(m) for m in ("auc", "recall", "precision", "f1", "brier")],
        F.when(~r, F.lit("cannot load")).alias("error"),
        F.when(r, F.col("_n") == 1).alias("is_current"),
        F.row_number().over(Window.orderBy(F.col("filename").desc())).alias("rank"))


def model_catalog(store: DataFrame, registry_features: DataFrame) -> DataFrame:
    """Diseases with a readable version: current version, registry features, metrics, version count."""
    v = parsed_versions(store).where("readable")
    agg = v.groupBy("disease").agg(
        F.max(F.struct(F.col("p.trained_at").alias("t"), "filename", "p")).alias("c"),
        F.count(F.lit(1)).alias("n_versions"))
    out = agg.join(F.broadcast(registry_features), "disease", "left")
    return out.select("disease", F.col("c.filename").alias("current_version"), "features",
                      *[F.col(f"c.p.metrics.{m}").alias(m)
                        for m in ("auc", "recall", "precision", "f1", "brier")], "n_versions")


# Saves from concurrent fits append to the same metadata table; one at a time keeps the
# file committer's temporary folders apart.
_SAVE_LOCK = threading.Lock()


def stamp(now: dt.datetime | None = None) -> str:
    return (now or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


class ModelStore:
    """Versions under ``root``: ``root/versions`` (the metadata table) and ``root/<disease>/<version>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def table_path(self) -> str:
        return f"{self.root}/versions"

    def table(self) -> DataFrame | None:
        if not path_exists(self.spark, self.table_path):
            return None
        return self.spark.read.schema("filename string, disease string, payload string") \
                   .parquet(self.table_path)

    def save(self, model: ScoringModel, metrics: dict, n_original: int, n_followup: int = 0,
             trained_at: str | None = None) -> str:
        with _SAVE_LOCK:
            return self._save(model, metrics, n_original, n_followup, trained_at)

    def _save(self, model: ScoringModel, metrics: dict, n_original: int, n_followup: int,
              trained_at: str | None) -> str:
        ts = trained_at or stamp()
        version = f"model_v{ts}"
        base = f"{self.root}/{model.disease}/{version}"
        n = 1
        while path_exists(self.spark, base):
            n += 1
            version = f"model_v{ts}_{n}"
            base = f"{self.root}/{model.disease}/{version}"
        model.trees.write().save(f"{base}/trees")
        meta = model.meta()
        meta.update({"trained_at": ts, "n_original": int(n_original),
                     "n_followup": int(n_followup), "metrics": metrics, "version": version})
        payload = json.dumps(meta)
        self.spark.createDataFrame([(payload,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{base}/meta")
        self.spark.createDataFrame([(version, model.disease, payload)],
                                   "filename string, disease string, payload string") \
            .coalesce(1).write.mode("append").parquet(self.table_path)
        return version

    def current_version(self, disease: str) -> str | None:
        t = self.table()
        if t is None:
            return None
        v = parsed_versions(t).where((F.col("disease") == disease) & F.col("readable"))
        row = v.orderBy(F.col("p.trained_at").desc(), F.col("filename").desc()).first()
        return row["filename"] if row else None

    def load(self, disease: str, version: str | None = None) -> ScoringModel | None:
        version = version or self.current_version(disease)
        if version is None:
            return None
        base = f"{self.root}/{disease}/{version}"
        meta = json.loads(self.spark.read.text(f"{base}/meta").first()[0])
        trees = GBTClassificationModel.load(f"{base}/trees")
        sc = meta["scaling"]
        platt = tuple(meta["platt"]) if meta.get("platt") else None
        info = {k: meta[k] for k in ("trained_at", "n_original", "n_followup", "metrics", "version")
                if k in meta}
        return ScoringModel(disease=meta["disease"], features=meta["feature_names"],
                            fills=meta.get("fills") or {},
                            scaling=Scaling(sc["means"], sc["stds"]), trees=trees, platt=platt,
                            info=info)
