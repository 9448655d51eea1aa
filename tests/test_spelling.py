import random

import pytest

from jamgauge.operators import spelling
from jamgauge.session import ROWS_PER_BUCKET
from tests.comparing import assert_rows

LETTERS = "abé\U0001f6a6"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("rows_per_bucket", [1, 1000])
@pytest.mark.parametrize("edits", [1, 2])
def test_close_pairs_matches_brute_force(spark, configure, rows_per_bucket, edits):
    configure({ROWS_PER_BUCKET: rows_per_bucket})
    rng = random.Random(6)
    known = {"".join(rng.choices(LETTERS, k=rng.randrange(26))) for _ in range(150)}
    known |= {f"{number} of many with one long ending" for number in range(20)}
    unknown = {add_typos(rng, text) for text in sorted(known) for _ in range(3)}
    expected = [
        (a, b, distance)
        for a in unknown
        for b in known
        if abs(len(a) - len(b)) <= edits and (distance := edit_distance(a, b)) <= edits
    ]
    dfs = [
        spark.createDataFrame(list(zip(texts)), "text string")
        for texts in (unknown, known)
    ]
    assert_rows(spelling.close_pairs(*dfs, edits), expected)


def test_closest_pairs_uses_edit_distance_two_only_as_fallback(spark):
    unknown_df = spark.createDataFrame(
        [("rood 1",), ("raod 2",), ("lane",)], "text string"
    )
    known_df = spark.createDataFrame([("road 1",), ("road 2",)], "text string")
    expected = [("rood 1", "road 1", 1), ("raod 2", "road 2", 2)]
    assert_rows(spelling.closest_pairs(unknown_df, known_df), expected)
