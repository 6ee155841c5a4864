"""The corpus pipeline on the smallest tables."""

import os

import corpus_pipeline
from civicpulse.llm.staging import staged, table


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        if name != "mixing":
            assert 0 < docs.count() <= before
            before = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` < 1024").count() <= 1


def test_packing_follows_the_mixed_order_across_files(spark, scratch):
    """Later files are larger, which Spark would read first."""
    docs = spark.createDataFrame([(i, "word " * (1 + i)) for i in range(400)], "doc_id long, text string")
    docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mixed")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "6000")
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{scratch}/mixed"), "").where("start = 0").collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.doc_id for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset))] == list(range(400))


def test_one_copy_keeps_other_texts_of_a_repeated_id(spark):
    """Made-up texts: id 1 has two, one of them with a copy under id 2."""
    first, second = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "ab")
    rows = [(1, first), (1, first), (1, second), (2, first), (3, None), (4, ""), (5, None)]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (1, second), (3, None), (4, ""), (5, None)], key=str)
