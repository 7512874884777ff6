"""The corpus pipeline over the small tables: what each stage keeps, and that columns stay."""

from __future__ import annotations

import corpus_pipeline
from riskframe.llm.storage import stored


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir))
        assert docs.dtypes == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    packed = corpus_pipeline.pack(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_row_of_each_group_stays(spark):
    one, other = "a b c d e f g h", "q r s t u v w x"
    rows = [(3, one), (3, one), (None, one), (5, one), (5, other), (None, "k l m n o p"), (None, "k l m n o p"), (7, None), (7, None)]
    got = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(3, one), (5, other), (None, "k l m n o p"), (7, None), (7, None)], key=str)


def test_contaminated_rows_go_whatever_their_id(spark, odd_dir):
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet").where("length(text) > 100").select("text").first().text
    rows = [(1, items, 0), (1, "a clean text", 1), (None, items, 2), (None, "another clean text", 3), (2, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    got = corpus_pipeline.drop_benchmark_texts(spark, docs, odd_dir)
    assert got.columns == docs.columns and sorted(r._row for r in got.collect()) == [1, 3, 4]


def test_stages_take_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("doc_id < 0 and doc_id > 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd_dir))
        assert docs.isEmpty()
