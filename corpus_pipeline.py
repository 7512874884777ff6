"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.contamination import contamination
from riskframe.llm.jobs import GOOD_SCORE, held_out, tokenizer_file
from riskframe.llm.masking import mask_live_secrets
from riskframe.llm.near_dups import near_duplicates
from riskframe.llm.packing import pack_documents
from riskframe.llm.quality import fit_quality, quality_of
from riskframe.llm.storage import split_rows, stored, stored_alone
from riskframe.sources.tables import read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that only rows of equal ``doc_id`` and text share, and the key's name."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")), name


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality score is below ``GOOD_SCORE``."""
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality_of(docs["text"], fit_quality(docs, labels)) >= GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of rows that share at least 80 % of their five-word shingles, keep one: that with the smallest ``doc_id``.

    Rows without a ``doc_id`` count as the largest. Ids may repeat with other texts, so rows are told apart by both.
    """
    keyed, key = _keyed(docs)

    def groups() -> DataFrame:
        ids = keyed.groupBy(F.col(key).alias("row")).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
        found = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
        return ids.join(found.select(F.col("doc_id").alias("row"), "component_id").distinct(), "row")

    placed = stored_alone(groups)
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    gone = stored(placed.join(first.select("first.row"), "row", "left_anti").select("row"))
    touched, others = split_rows(keyed, key, gone.union(placed.where("n > 1").select("row")))
    left = touched.join(gone, touched[key] == gone["row"], "left_anti")
    # texts without words are no copies of each other, so each gets a key of its own
    own = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col(key)).otherwise(F.monotonically_increasing_id())
    return left.withColumn(key, own).dropDuplicates([key]).union(others).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up at least a twentieth."""
    keyed, key = _keyed(docs)
    rows = keyed.select(F.col(key).alias("doc_id"), "text")
    gone = stored_alone(lambda: contamination(rows, read_table(spark, folder, "benchmark"))
                        .where("contaminated").select(F.col("doc_id").alias("row")).distinct())
    touched, others = split_rows(keyed, key, gone)
    return touched.join(gone, touched[key] == gone["row"], "left_anti").union(others).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials that few sources hold; ``n_chars`` follows the text."""
    out = mask_live_secrets(docs, docs["source"], docs["source"])
    return out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is stored and read back."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
