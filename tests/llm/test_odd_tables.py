"""Test the contract shared by all operators and stages on synthetic dirty and empty tables."""

import pytest
from pyspark.sql.functions import col, lit

from corpus_pipeline import STAGES
from jamgauge.llm import bpe, perplexity, pitman_yor, queries
from jamgauge.llm.chunk_dedup import dedupe_chunks
from jamgauge.llm.decontamination import find_contamination
from jamgauge.llm.exact_dedup import exact_duplicates
from jamgauge.llm.jaccard_join import near_duplicates
from jamgauge.llm.line_dedup import dedupe_lines
from jamgauge.llm.quality import score_quality
from jamgauge.llm.suffix_dedup import remove_passages, remove_repeats
from jamgauge.llm.toxicity import score_toxicity
from tests.pooling import prefetch_test_results

SCHEMA = "doc_id long, text string, source string, label int"
DOCUMENTS = [
    (1, "b c", "web", 1),
    (2, None, None, None),
    (3, "", "web", 0),
    (4, "z\ny x", None, 0),
]
DIRTY_DOCUMENTS = [
    *DOCUMENTS,
    DOCUMENTS[0],
    (4, "a lesser text", "web", 0),
    (None, "no id", "web", 1),
]
# Input column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row place count spans lines key first data score ids n_tokens metadata a.b".split()
)


def language_model_scores(docs):
    return perplexity.score(docs, pitman_yor.train(docs, burn_in=0, samples=1))


def contamination(docs):
    return find_contamination(docs, docs.select(col("doc_id").alias("item_id"), "text"))


# Maps each name to (operator, output column, expected values for `DOCUMENTS`).
OPERATORS = {
    "near duplicates": (near_duplicates, "n_shingles", [1, 0, 0, 1]),
    "repeated strings": (remove_repeats, "kept", [b"b c", b"", b"", b"z\ny x"]),
    "repeated passages": (remove_passages, "kept", [b"b c", b"", b"", b"z\ny x"]),
    "repeated chunks": (dedupe_chunks, "text", ["b c", "", "", "z\ny x"]),
    "repeated lines": (dedupe_lines, "n_lines", [1, 1, 1, 2]),
    "exact duplicates": (exact_duplicates, "keep_id", [1, 3, 3, 4]),
    "contamination": (contamination, "n_hit", [2, 0, 0, 3]),
    "language model": (language_model_scores, "n_tokens", [3, 1, 1, 4]),
    "toxicity": (lambda docs: score_toxicity(docs, docs), "score", [0, 0, 0, 0]),
    "quality": (
        lambda docs: score_quality(docs, docs, ["source"], rounds=1),
        "score",
        pytest.approx([0.5] * 4, abs=0.5),
    ),
    "tokens": (
        lambda docs: bpe.encode(
            docs, queries.load_multilingual_vocabulary(), decoded=True
        ),
        "decoded",
        [b"b c", b"", b"", b"z\ny x"],
    ),
}


def table(spark, rows):
    """Create the input DataFrame in an isolated session so tests can run concurrently."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    docs = session.createDataFrame(session.sparkContext.parallelize(rows, 2), SCHEMA)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


@pytest.fixture(scope="module")
def operated(request, spark):
    def run_operator(name, empty):
        result_df = OPERATORS[name][0](table(spark, [] if empty else DIRTY_DOCUMENTS))
        return result_df.toArrow().sort_by("doc_id").to_pydict()

    yield from prefetch_test_results(request, run_operator)


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_document(operated, name, empty):
    result, (_, column, expected) = operated(name, empty), OPERATORS[name]
    assert result["doc_id"] == ([] if empty else [1, 2, 3, 4])
    assert result[column] == ([] if empty else expected)


@pytest.fixture(scope="module")
def staged(request, spark, small_data):
    def run_stage(name, empty):
        docs = table(spark, [] if empty else DIRTY_DOCUMENTS)
        return (
            dict(STAGES)[name](docs.sparkSession, docs, small_data)
            .toArrow()
            .sort_by("doc_id")
        )

    yield from prefetch_test_results(request, run_stage)


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", [name for name, _ in STAGES[:-1]])
def test_filtering_stages_pass_clean_documents_unchanged(staged, name, empty):
    result = staged(name, empty)
    assert result.column_names == [
        "doc_id",
        "text",
        "source",
        "label",
        *CONFLICTING_COLUMN_NAMES,
    ]
    expected = [] if empty else [(*row, *CONFLICTING_COLUMN_NAMES) for row in DOCUMENTS]
    assert [tuple(row.values()) for row in result.to_pylist()] == expected
