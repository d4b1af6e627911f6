"""Tests for histogram sort into shards balanced by byte size."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm import sharding
from riskloom.llm.queries import histogram_sharding
from riskloom.llm.sharding import shard_documents, write_shards
from riskloom.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


def assert_balanced(rows, num_shards, tolerance=0.001):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    mean_size = sum(row.size for row in rows) / num_shards
    max_deviation = max(tolerance * mean_size, *(row.size for row in rows))
    for shard in range(num_shards):
        assert (
            abs(sum(row.size for row in rows_by_shard[shard]) - mean_size)
            <= max_deviation
        )
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )


def test_spreads_skewed_duplicates_across_shards_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "task_count", lambda _: 20)
    text_expr = "IF(id % 3 = 0, repeat('é', 20), repeat(string(id), id % 17)) AS text"
    sharded_df = shard_documents(
        spark.range(30_000).selectExpr("id AS doc_id", text_expr), 5
    )
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.doc_id for row in rows) == list(range(30_000))
    assert_balanced(rows, 5)
    assert len({row.task for row in rows}) == 20
    assert get_physical_plan(sharded_df).count("Exchange") == 1


def test_colocates_small_duplicate_groups_regardless_of_input_order(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "md5(string(id % 2000)) AS text"
    )
    assignments = collect_by_id(
        shard_documents(docs_df, 4, tolerance=0.01), "shard", "slot"
    )
    assert all(
        assignments[doc_id][0] == assignments[doc_id % 2000][0]
        for doc_id in assignments
    )
    assert (
        collect_by_id(shard_documents(docs_df.repartition(3), 4, 0.01), "shard", "slot")
        == assignments
    )


def test_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "x"),
        (50, "long " * 100_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    written_df = write_shards(
        docs_df.withColumn("slot", F.lit("old")), str(tmp_path / "shards"), 16
    )
    assert written_df.drop("size", "shard", "slot").exceptAll(docs_df).isEmpty()
    rows = written_df.collect()
    assert sorted(row.size for row in rows) == sorted(
        len((text or "").encode()) + 1 for _, text in input_rows
    )
    assert_balanced(rows, 16)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(documents(spark, []), 16).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(documents(spark, []), 0)


def test_job_assigns_every_document_to_a_shard(spark, small_data):
    texts = collect_by_id(read_table(spark, small_data, "documents"), "text")
    sharded_df = histogram_sharding(spark, small_data)
    assert_balanced(sharded_df.collect(), 16)
    assert collect_by_id(sharded_df, "text_crc32", "law", "grown_shard") == {
        doc_id: (zlib.crc32(text.encode()), "bytes", None)
        for doc_id, (text,) in texts.items()
    }
