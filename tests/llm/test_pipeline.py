import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from jamgauge.llm import bpe, queries
from tests.llm.corpora import generate_text


def test_pipeline_removes_only_duplicate_toxic_and_contaminated_content(
    spark, tmp_path
):
    rng = random.Random(12)
    clean_texts = {
        i: "\n".join(generate_text(rng, 15) for _ in range(4)) for i in range(300)
    }
    # The insults and the benchmark question are synthetic.
    toxic_texts = {
        i: f"{generate_text(rng, 30)} blorg wixt {generate_text(rng, 30)}"
        for i in range(300, 350)
    }
    question = generate_text(rng, 20)
    unique_line = generate_text(rng, 30)
    injected_texts = {
        400: clean_texts[0],
        401: f"{clean_texts[1]}\n{unique_line}",
        402: clean_texts[2].replace("\n", " ") + " more",
        403: f"{generate_text(rng, 100)} {question}",
        404: f"{generate_text(rng, 1000)} {question}",
        405: None,
    }
    texts = clean_texts | toxic_texts | injected_texts
    labelled_ids = range(100, 340)
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(i in toxic_texts) for i in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_rows = bpe.decode(
        tokens_df, queries.load_multilingual_vocabulary()
    ).collect()
    expected = clean_texts | {401: unique_line, 404: injected_texts[404], 405: ""}
    assert {doc_id: text.decode() for doc_id, text in decoded_rows} == expected
