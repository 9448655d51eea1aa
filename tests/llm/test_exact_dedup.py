import random
from collections import defaultdict

from pyspark.sql import functions as F

from jamgauge.llm.exact_dedup import exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    assign_doc_ids,
    generate_text,
)

_LONG_TEXT = generate_text(random.Random(1), 50_000)
TEXTS = assign_doc_ids(
    [*EDGE_CASE_TEXTS, "K", "K", "k", "İ", "i", "ÉA", "Éa", "éa"]
    + [_LONG_TEXT + "x", _LONG_TEXT + "X", _LONG_TEXT + "y", "z" + _LONG_TEXT]
    + ["The same"] * 30
)


def expected(normalize, keep):
    groups = defaultdict(list)
    for doc_id, text in TEXTS.items():
        groups[normalize((text or "").encode())].append(doc_id)
    return {
        i: (i, keep(ids), len(ids), i == keep(ids))
        for ids in groups.values()
        for i in ids
    }


def test_ignores_only_ascii_case_and_keeps_max_id(spark):
    assert collect_by_id(exact_duplicates(frame(spark, TEXTS))) == expected(
        bytes.lower, max
    )


def test_case_sensitive_dedup_can_keep_min_id(spark, no_broadcasts):
    result_df = exact_duplicates(
        frame(spark, TEXTS), ignore_case=False, prefix_chars=1, keep=F.min
    )
    assert collect_by_id(result_df) == expected(bytes, min)
