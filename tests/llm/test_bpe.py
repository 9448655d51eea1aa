import base64
import hashlib
import os
import random
from itertools import accumulate

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from jamgauge.llm import bpe, queries
from jamgauge.llm.merging import Vocabulary
from jamgauge.llm.pretokenizer import Pretokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_block,
    collect_by_id,
    read_column,
    frame,
    assign_doc_ids,
    generate_text,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'''strevmld S  \n\t\r\x1c\x85\xa0 !?.09²½éß日🙂́\x00"
PRETOKENIZER = Pretokenizer()


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)) as lines:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
        }
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), min_size=1, max_size=4))
def test_pretokenizer_matches_reference_regex(texts):
    block = make_text_block(texts)
    bounds = PRETOKENIZER.piece_bounds(block)
    pieces = [
        block.data[start:stop].decode() for start, stop in zip(bounds, bounds[1:])
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_ids_offsets_and_round_trip_match_tiktoken(spark, vocabulary, library):
    rng = random.Random(5)
    characters = [chr(code) for code in range(0x33000) if not 0xD800 <= code < 0xE000]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            "<|endoftext|>",
            "a" * 5001,
            " " * 300 + "x",
            "=" * 64,
            "=" * 65,
        ]
        + [
            generate_text(rng, 400_000),
            generate_text(rng, 2000).replace(" ", ""),
            "a".join(characters[::7]),
        ]
        + ["".join(rng.choices(EDGE_CASE_CHARS, k=60)) for _ in range(300)]
    )
    encoded_df = bpe.encode(
        frame(spark, texts), vocabulary, decoded=True, cached_pieces=50
    )
    actual = collect_by_id(encoded_df)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        ids = library.encode_ordinary(texts[doc_id] or "")
        offsets = list(
            accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0)
        )[:-1]
        assert row == (doc_id, len(ids), ids, offsets, (texts[doc_id] or "").encode())


@pytest.mark.parametrize("packed", [False, True])
def test_decode_restores_original_bytes(spark, vocabulary, packed):
    # Synthetic input that is deliberately invalid UTF-8.
    data = {1: b"\x80\xff caf\xc3", 2: b"\xa9 it's", 3: b"", 4: b"\xf7\xbf\xbf\xbf"}
    docs = spark.createDataFrame(data.items(), "doc_id long, text binary")
    encoded_df = bpe.encode(docs, vocabulary, packed=packed).select("doc_id", "ids")
    encoded_df = encoded_df.union(spark.createDataFrame([(5, None)], encoded_df.schema))
    assert dict(bpe.decode(encoded_df, vocabulary).collect()) == data | {5: b""}


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_query_digests(spark, small_data, library):
    actual = collect_by_id(queries.query_token_round_trip(spark, small_data))
    for doc_id, text in read_column(small_data, "documents", "text").items():
        ids = np.array(library.encode_ordinary(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        assert actual[doc_id] == (doc_id, len(ids), *digests)
