import numpy as np
from pyspark.sql.functions import col, count_distinct, every

from jamgauge.llm.arrays import mix64
from jamgauge.llm.exchange import find_repeated_entries


def test_finds_duplicate_keys_with_and_without_skew(spark):
    def generate_entries(block):
        """Return three keys per document: one shared by all, one shared by two, and one unique."""
        ids = block.ids
        keys = np.concatenate([np.full(len(ids), -1), ids // 2, ids + 10**9])
        kinds = np.repeat([0, 1, 2], len(ids))
        return mix64(keys), {"doc_id": np.tile(ids, 3), "kind": kinds}

    docs = spark.range(8000, numPartitions=3).selectExpr("id AS doc_id", "'' AS text")
    duplicates_df = find_repeated_entries(
        docs, generate_entries, {"kind": "i1"}, expected_entries=5e6
    )
    summary_df = duplicates_df.groupBy("kind").agg(
        count_distinct("doc_id"),
        count_distinct("key"),
        count_distinct("holders"),
        every(col("key") < 0).alias("spread"),
    )
    assert sorted(summary_df.collect()) == [
        (0, 8000, 1, 1, True),
        (1, 8000, 4000, 4000, False),
    ]
