"""Corpus jobs over a folder of tables: ``job(spark, tables_folder)`` returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.contamination import contamination
from riskframe.llm.language import learn_languages, predict_language
from riskframe.llm.near_dups import near_duplicates
from riskframe.llm.neighbours import nearest_vectors
from riskframe.llm.packing import pack_documents
from riskframe.llm.quality import fit_quality, quality_of
from riskframe.llm.repeated_spans import remove_repeated_spans
from riskframe.llm.secrets import find_secrets
from riskframe.llm.set_join import join_similar
from riskframe.llm.token_store import read_tokens, write_tokens
from riskframe.llm.vector_codes import fit_codes
from riskframe.llm.warc import read_archives, write_archives
from riskframe.session import new_output_path
from riskframe.sources.tables import read_table

#: One document in so many is kept out of training, by a checksum of its id.
HOLD_OUT = 5
#: Quality scores from here on count as good.
GOOD_SCORE = 0.3


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT == 0


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list what the archives hold."""
    path = new_output_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    digest = F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest")
    return read_archives(spark, path).select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of each document, learned from labels of documents not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    score = quality_of(F.col("text"), fit_quality(docs, labels.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document; a document's source stands for its repository and owner."""
    found = find_secrets(read_table(spark, folder, "documents"), F.col("source"), F.col("source"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"),
                        F.col("all_spans").alias("spans"), "n_owned", "n_live")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by at least 90 % of their three-word shingles, with no link left out."""
    return join_similar(read_table(spark, folder, "documents"), words=3, percent=90)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all vectors, with the coding error of each one and of its label."""
    coded, books = fit_codes(read_table(spark, folder, "embeddings"), "label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from documents not held out."""
    docs = read_table(spark, folder, "documents")
    found = predict_language(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def encoded_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files and list what the files hold."""
    path = new_output_path(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), 2, path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats benchmark passages, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents already have."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))
