"""Stages of the corpus pipeline on rows without ids of their own."""

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates


def test_rows_with_missing_or_repeated_ids_are_checked(spark, scratch_dir):
    # made-up texts
    copy = "the old mill by the river grinds corn for the whole valley every autumn"
    question = "which of the seven bridges over the river was built before the mill was opened"
    other = "a quiet street in the north has nine small shops and one large bakery"
    docs = spark.createDataFrame([(1, copy), (1, copy), (None, copy), (None, question), (2, other), (2, question)],
                                 "doc_id long, text string")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    single = drop_near_duplicates(spark, docs, scratch_dir)
    assert single.columns == docs.columns
    assert sorted(r.text for r in single.collect()) == sorted([copy, question, other])
    clean = drop_benchmark_leaks(spark, docs, scratch_dir)
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == [(0, copy), (1, copy), (1, copy), (2, other)]
