"""Hard negatives equal those of scoring every pair; the summaries' bounds hold."""

from __future__ import annotations

import numpy as np
import pytest

from campaign_lens.llm.hard_negatives import hard_negatives, hard_negatives_job, summarize
from tests.helpers import rows_of

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute(rows: list[tuple], anchors: list[tuple]) -> list[tuple]:
    out = []
    for a, label, vector in anchors:
        scored = [(-int(np.dot(vector, v)), i, own) for i, own, v in rows if i != a and len(v) == len(vector)]
        for score, positive, _ in sorted(s for s in scored if s[2] == label)[:5]:
            near = sorted((s, i) for s, i, own in scored if own != label and 80 * -score <= 100 * -s <= 100 * -score)[:5]
            out += [(a, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("segments", [1, 4, 16])
def test_bounds_hold(segments):
    rng = np.random.default_rng(segments)
    a, b = rng.normal(size=(40, 10)) + 1, rng.normal(size=(50, 10)) * 3
    own, theirs = summarize(a, segments), summarize(b, segments)
    half = own.shape[1] // 2
    means, spreads = own[:, :half] @ theirs[:, :half].T, own[:, half:] @ theirs[:, half:].T
    assert (abs(a @ b.T - means) <= spreads + 1e-9).all()


@pytest.mark.parametrize("spread", [1, 40])
def test_equal_to_scoring_every_pair(spark, spread):
    """Made-up vectors around a few centres: with ties, repeated vectors, another length and a column named like the result's."""
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (6, 12))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.integers(-spread, spread + 1, 12)).tolist()) for i in range(700)]
    rows += [(700 + i, i % 3, rows[i % 5][2]) for i in range(60)] + [(900 + i, i % 2, [5, i]) for i in range(8)] + [(990, 0, [0] * 12)]
    anchors = [r for r in rows if r[0] % 20 == 0]
    table = spark.createDataFrame([(i, y, [float(x) for x in v], 1) for i, y, v in rows], "vec_id long, label int, vector array<double>, rank int")
    got = hard_negatives(table.repartition(5), table.where("vec_id % 20 = 0"))
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == brute(rows, anchors)


def test_stored_vectors_with_odd_rows(spark, tmp_dir):
    """Made-up rows without a label or a usable vector take no part; an empty table gives nothing."""
    rng = np.random.default_rng(1)
    good = [(i, rng.normal(size=8).tolist(), int(i % 3)) for i in range(400)]
    bad = [(1000, None, 1), (1100, [None] * 8, 1), (1200, [float("nan")] * 8, 1), (1300, [float("inf")] * 8, 2), (1400, [1.0] * 8, None), (1500, [], 1)]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, label int")
    table.write.parquet(f"{tmp_dir}/embeddings.parquet")
    rows = [(i, (y + 1) % 10 if i % 7 == 0 else y, np.floor(256 * np.array(v))) for i, v, y in good]
    assert rows_of(hard_negatives_job(spark, tmp_dir)) == rows_of(
        spark.createDataFrame(brute(rows, [r for r in rows if r[0] % 100 == 0]), ", ".join(f"{c} long" for c in COLUMNS)))
    table.limit(0).write.parquet(f"{tmp_dir}/none/embeddings.parquet")
    assert hard_negatives_job(spark, f"{tmp_dir}/none").count() == 0
