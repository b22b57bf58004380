"""Test that results stay complete when executors are lost during collection."""

import random
from collections import Counter

import numpy as np
import pytest
from funnelspark.llm import queries
from funnelspark.llm.packing import assemble_sequences, pack_by_retrieval
from tests.llm.support import make_documents_df, generate_text
from tests.llm.test_packing import unpack_token_ids, reference_token_ids


def chat_round_trip(spark, source_dir):
    return queries.chat_round_trip(
        queries.read_corpus_table(spark, source_dir, "conversations")
    )


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does for a lost executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def collect_with_executor_loss(df):
    """Read one partition, simulate executor loss, then read the remaining partitions."""
    row_iterator = df.toLocalIterator()
    first_row = next(row_iterator)
    simulate_executor_loss(df.sparkSession)
    return [first_row, *row_iterator]


def test_packs_each_token_exactly_once_when_retry_reorders_input(
    spark, set_conf, monkeypatch
):
    def permute_rows(batches):
        return (
            batch.take(np.random.default_rng().permutation(len(batch)))
            for batch in batches
        )

    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("funnelspark.llm.packing.MIN_TASK_WORDS", 2000)
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(5, 60)) for _ in range(200)]
    docs_df = make_documents_df(spark, enumerate(texts))
    pieces_df = pack_by_retrieval(
        docs_df.mapInArrow(permute_rows, docs_df.schema), sequence_tokens=64
    )

    sequences = collect_with_executor_loss(assemble_sequences(pieces_df, 64))
    token_counts = Counter(
        token
        for row in sequences
        for token in unpack_token_ids(row)[: sum(row.lengths)]
    )
    assert token_counts == Counter(
        token for ids in reference_token_ids(texts) for token in [*ids, 0]
    )
