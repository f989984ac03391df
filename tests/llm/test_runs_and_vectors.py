"""Fingerprints, periodic runs and hard negatives against plain Python on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from txnflow.llm import hard_negatives, periodic, simhash


def _runs(words, least, times):
    """All runs (start, length, smallest period), by trying every period."""
    found, seen = [], set()
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, times * period) and (start, length) not in seen:
                seen.add((start, length))
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least, times", [(24, 3), (6, 2)])
def test_runs_are_those_of_all_periods(spark, least, times):
    chance = random.Random(least)
    texts = [None, "", " \n", "la " * 100, "a b " * 11 + "a a", "one", "é  é\t" * 30]
    for _ in range(150):
        words = []
        for _ in range(chance.randint(1, 5)):
            part = [chance.choice("abcdefgh"[: chance.randint(1, 8)]) for _ in range(chance.randint(1, 14))]
            words += (part * 9)[: chance.randint(1, 9 * len(part))]
        texts.append("  ".join(words))
    docs = spark.createDataFrame([(k % 150, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = sorted((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["kept_text"]) for r in periodic.find_runs(docs, least, times).collect())
    want = []
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = _runs(words, least, times)
        again = {p for start, length, period in runs for p in range(start + period, start + length)}
        want.append((k % 150, len(words), tuple(runs), " ".join(w for p, w in enumerate(words) if p not in again)))
    assert got == sorted(want)
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_fingerprints_tell_how_alike_texts_are(spark):
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefgh", k=5)) for _ in range(3000)]
    rows = []
    for k in range(60):
        text, other = chance.sample(words, 200), chance.sample(words, 200)
        rows.append((k, " ".join(text), " ".join(text[:100] + other[:100]), " ".join(other), " ".join(text[:99] + ["new"] + text[100:]).upper()))
    docs = spark.createDataFrame(rows, "doc_id long, text string, half string, other string, near string")
    marks = [simhash.fingerprint(c).alias(c) for c in ("text", "half", "other", "near")]
    like = docs.select(*marks).select(*[simhash.likeness("text", c).alias(c) for c in ("text", "half", "other", "near")]).collect()
    for r in like:
        assert r["text"] == 1 and r["near"] > 0.97 and 0.2 < r["half"] < 0.75 and r["other"] < 0.35 and r["half"] > r["other"]
    odd = spark.createDataFrame([(None,), ("",), (" ",), ("A b",), ("b a",)], "text string").select(simhash.fingerprint("text").alias("f"))
    assert [r["f"] == bytes(32) for r in odd.collect()] == [True, True, True, False, False]
    assert len({r["f"] for r in odd.collect()}) == 2


@pytest.mark.parametrize("radius, bucket_rows", [(7, 20_000), (7, 3), (12, 5), (2, 20_000), (0, 20_000)])
def test_near_fingerprints_are_those_of_all_pairs(spark, radius, bucket_rows):
    chance = random.Random(radius)
    prints = []
    for _ in range(12):
        centre = chance.getrandbits(256)
        for _ in range(chance.choice([1, 4, 30])):
            flips = sum(1 << b for b in chance.sample(range(256), chance.randint(0, radius)))
            prints += [centre ^ flips] * chance.choice([1, 1, 3])
    rows = [(p.to_bytes(32), k % 3 == 0) for k, p in enumerate(prints)] + [(None, True)]
    got = simhash.count_near(spark.createDataFrame(rows, "fingerprint binary, asked boolean").repartition(4), radius, bucket_rows).collect()
    want = {p: sum((p ^ q).bit_count() <= radius for q in prints) - 1 for k, p in enumerate(prints) if k % 3 == 0}
    assert {int.from_bytes(r["fingerprint"]): r["n_near"] for r in got} == want and len(got) == len(want)
    assert simhash.count_near(spark.createDataFrame(rows, "fingerprint binary, asked boolean").where(F.lit(False))).count() == 0


@pytest.mark.parametrize("tile_rows", [200_000, 40])
def test_hard_negatives_are_those_of_all_pairs(spark, tile_rows):
    chance = random.Random(tile_rows)
    rows = [(k, chance.randrange(4), [chance.choice([-1, 0, 0.25, 1]) * chance.random() + j % 2 * 0.3 for j in range(6)]) for k in range(300)]
    rows += [(k, r[1], r[2]) for k, r in enumerate(rows[:60], 300)]  # equal vectors tie
    rows += [(400, 1, [0.0] * 6), (401, 1, [0.5, 0.5]), (402, 5, [1.0] * 6)]
    odd = [(500, None, [1.0] * 6), (510, 1, None), (520, 1, [1.0, None] * 3), (530, 2, [float("nan")] * 6), (540, 2, [float("inf")] * 6), (None, 1, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, label int, embedding array<float>").repartition(3)
    whole = {r["id"]: (r["label"], r["parts"] + [0] * (6 - len(r["parts"]))) for r in hard_negatives.whole_vectors(vectors).collect()}
    assert set(whole) == {r[0] for r in rows}
    want = []
    for a in range(0, 403, 10):
        if a not in whole:
            continue
        score = {k: sum(x * y for x, y in zip(v, whole[a][1])) for k, (_, v) in whole.items() if k != a}
        order = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in order if whole[k][0] == whole[a][0]][:5]:
            inside = [k for k in order if whole[k][0] != whole[a][0] and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            want += [(a, p, n, k, score[p], score[k]) for n, k in enumerate(inside[:10], 1)]
    got = hard_negatives.mine_negatives(vectors, F.col("id") % 10 == 0, tile_rows=tile_rows)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 500
    assert hard_negatives.mine_negatives(vectors.where(F.lit(False)), F.col("id") % 10 == 0).count() == 0
