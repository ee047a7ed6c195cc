"""Sharding, resampling and hard negatives against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditdrift.llm import hard_negatives, resampling, sharding

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


# ---------------------------------------------------------------- sharding


def test_shards_hold_equal_mixtures(spark):
    rng = random.Random(4)
    sources = ["big"] * 700 + ["small"] * 30 + [None] * 101 + [f"one{k}" for k in range(40)]
    rng.shuffle(sources)
    rows = [(k, s, f"text {k}", k % 3, "clash") for k, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, rank int, row string")
    out = sharding.interleave(docs, 8).collect()
    assert sorted((r.doc_id, r.source, r.text, r.rank, r.row) for r in out) == sorted(rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts, cells = Counter(sources), Counter((r.source, r.shard) for r in out)
    assert all(abs(cells[s, k] - n / 8) <= 3 for s, n in counts.items() for k in range(8))
    again = sharding.interleave(docs.repartition(5), 8).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, out))


def test_shards_of_repeated_few_and_no_rows(spark):
    schema = "doc_id long, source string, shard string"
    same = spark.createDataFrame([(1, "a", "x")] * 50 + [(None, None, None)] * 3, schema)
    out = sharding.interleave(same, 24).collect()
    assert len(out) == 53 and max(Counter(r.shard for r in out).values()) == 3
    few = sharding.interleave(spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], schema), 24).collect()
    assert {r.slot for r in few} == {0} and len({r.shard for r in few}) == 2
    assert sharding.interleave(spark.createDataFrame([], schema)).count() == 0


# -------------------------------------------------------------- resampling


@pytest.mark.parametrize("longest", [1, 3])
def test_run_checksums_equal_those_of_the_runs(longest):
    texts = ["The cat, the CAT!", None, "", "  ...", "éa 山山 x" + "y" * 300, "a" * 70_000 + " b", "\x7f1 2"]
    want = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        want.append(Counter(zlib.crc32(" ".join(words[k : k + n]).encode()) for n in range(1, longest + 1) for k in range(len(words) - n + 1)))
    sums, counts, words = resampling.run_checksums(texts, longest)
    cuts = np.split(sums, np.cumsum(counts)[:-1])
    assert [Counter(c.tolist()) for c in cuts] == want
    assert words.tolist() == [len(WORD.findall((t or "").translate(LOWER))) for t in texts]


def _plain_draw(docs, target, share, least, buckets, seed):
    def features(text):
        return [zlib.crc32(w.encode()) % buckets for w in WORD.findall((text or "").translate(LOWER))]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    out = []
    for doc_id, text in docs:
        own = features(text)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        out.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0]))
    for k, r in enumerate(able[: share * len(able) // 100], 1):
        r[4] = k
    return sorted(map(tuple, out))


def test_resampling_equals_a_plain_version(spark):
    rng = random.Random(11)
    words = [f"w{k}" for k in range(60)] + ["Ärger", "山", "A-b"]
    docs = [(k, " ".join(rng.choices(words, k=rng.choice([0, 3, 20, 40])))) for k in range(300)] + [(300, None), (301, "w1 " * 50_000)]
    target = [" ".join(rng.choices(words[:15], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*d, 1.0, "clash") for d in docs], "doc_id long, text string, score double, features string")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(frame, aim, share_percent=30, min_words=5, buckets=97, seed=7)
    assert sorted(map(tuple, got.collect())) == _plain_draw(docs, target, 30, 5, 97, 7)
    # Without a target, and without documents.
    alone = resampling.resample(frame, aim.limit(0), share_percent=30, min_words=5, buckets=97, seed=7)
    assert sorted(map(tuple, alone.collect())) == _plain_draw(docs, [], 30, 5, 97, 7)
    assert resampling.resample(frame.limit(0), aim).count() == 0


# ---------------------------------------------------------- hard negatives


def _plain_negatives(rows, positives, negatives):
    kept = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        scaled = [math.floor(256 * x) for x in vector]
        kept[vec_id] = min(kept.get(vec_id, (label, scaled)), (label, scaled))

    def score(a, b):
        return sum(x * y for x, y in zip(kept[a][1], kept[b][1]))

    out = set()
    for anchor in (i for i in kept if i % 10 == 0):
        ranked = sorted((-score(anchor, i), i) for i in kept if i != anchor)
        for minus, positive in [(s, i) for s, i in ranked if kept[i][0] == kept[anchor][0]][:positives]:
            hard = [(s, i) for s, i in ranked if kept[i][0] != kept[anchor][0] and 30 * -minus <= 100 * -s <= 90 * -minus][:negatives]
            out |= {(anchor, positive, k, i, -minus, -s) for k, (s, i) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"sample": 300, "fan": 3, "leaf": 9, "chunk_rows": 20}])
def test_hard_negatives_equal_a_full_comparison(spark, sizes):
    rng = np.random.default_rng(13)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + rng.normal(size=8) * 0.3).tolist(), int(rng.integers(4))) for k in range(600)]
    rows += [(1000 + k, rows[7][1], k % 2) for k in range(150)]  # copies
    rows += [
        (2000, None, 1), (2010, [1.0] * 8, None), (2020, [float("nan")] * 8, 1), (2030, [None] * 8, 1), (2040, [0.0] * 8, 1),
        (2050, [1.0, 2.0], 2), (2060, [-3.0] * 8, 3), (None, [1.0] * 8, 3), (2070, [1.0] * 8, 3), (2070, [1.0] * 8, 3), (2080, [], 1),
    ]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, leaf string")
    got = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0, 3, 7, **sizes).collect()
    assert len(got) == len({(r.anchor_id, r.positive_id, r.rank) for r in got})
    assert set(map(tuple, got)) == _plain_negatives(rows, 3, 7)


def test_tree_leaves_out_subtrees_but_no_result():
    rng = np.random.default_rng(3)
    rows = np.concatenate([c + rng.normal(size=(200, 4)) for c in rng.normal(size=(12, 4)) * 40])
    tree = hard_negatives.Tree()
    tree.grow(rows[::4], 4, 20)
    tree.nearest, tree.farthest = tree.empty_ranges()
    leaf = tree.place(rows, tree.nearest, tree.farthest)
    queries = rows[::50]
    scores = queries @ rows.T
    low, high = np.quantile(scores, 0.97, axis=1), np.quantile(scores, 0.99, axis=1)
    found = tree.reachable(queries, low, high)
    inside = (scores >= low[:, None]) & (scores <= high[:, None])
    assert all(found[q, leaf[x]] for q, x in zip(*np.nonzero(inside)))
    assert found.mean() < 0.5


def test_hard_negatives_of_no_rows_and_no_anchors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert hard_negatives.mine(spark.createDataFrame([], schema), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], schema), F.lit(False)).count() == 0
