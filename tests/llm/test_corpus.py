"""Corpus operators against plain Python on small made-up texts, with odd rows among them."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

import corpus_pipeline
from txnflow.llm import decontamination, jaccard, line_rules, mixing, ranking, repeats, secret_scan, sharding, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FIELDS = "doc_id long, text string, lang string, source string, n_chars long, shard string, key string"


def _texts():
    chance = random.Random(4)
    words = ["".join(chance.choices("abcdeé", k=chance.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(chance.choices(words, k=n))
    shared = text(50)
    out = [text(chance.randint(0, 120)) for _ in range(40)]
    out += [text(20) + " " + shared + "\n" + text(9) for _ in range(6)]
    long = text(3000)
    out += [long, long + " end", out[3], out[3].upper(), "", None, " \n\t", "one", "ONE", "la " * 90, None]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Null ids, sources and texts, a repeated row, and columns whose names the operators use too."""
    rows = [(k, t, None, None if k % 7 == 0 else f"s{k % 3}", 0, "x", "y") for k, t in enumerate(_texts())]
    rows += [rows[45], (None, "no id " * 12, None, "s1", 0, "x", "y"), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, FIELDS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], FIELDS)


def _repeated(texts, size):
    counts = Counter(tuple(w[k : k + size]) for w in texts for k in range(len(w) - size + 1))
    return [{p for k in range(len(w) - size + 1) if counts[tuple(w[k : k + size])] > 1 for p in range(k, k + size)} for w in texts]


@pytest.mark.parametrize("bucket_rows", [20_000, 2])
def test_repeated_windows_go(docs, bucket_rows):
    rows = docs.collect()
    texts = [WORD.findall(r["text"] or "") for r in rows]
    gone = _repeated(texts, 35)
    want = Counter((r["doc_id"], len(w), len(g), " ".join(x for k, x in enumerate(w) if k not in g)) for r, w, g in zip(rows, texts, gone))
    got = repeats.remove_repeats(docs, bucket_rows=bucket_rows).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == want


def _near_by_all_pairs(docs, words, share):
    """Set size and component of each document."""
    sets = {}
    for r in docs.collect():
        w = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), r["text"] or ""))
        sets[r["doc_id"]] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    label, old = {k: k for k in sets}, None
    while label != old:
        old = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {k: (len(sets[k]), label[k]) for k in sets}


@pytest.mark.parametrize("words, share, region_rows", [(3, 0.9, 5000), (2, 0.5, 4)])
def test_near_duplicates_are_those_of_all_pairs(docs, words, share, region_rows):
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = jaccard.near_duplicates(known, words, share, region_rows).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _near_by_all_pairs(known, words, share)


@pytest.fixture(scope="module")
def variants(spark):
    """Texts of a few templates, each with some words replaced: few for most, so that they link up."""
    chance = random.Random(9)
    rows = []
    for k in range(600):
        words = [f"t{k % 3 if k % 5 else 0}w{j}" for j in range(200)]
        for _ in range(chance.choice([1, 2, 3, 5, 9])):
            words[chance.randrange(200)] = f"x{chance.randrange(10**6)}"
        rows.append((k, " ".join(words)))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("region_rows", [60, 5000])
def test_variants_of_a_template_are_joined_by_pivots(variants, region_rows):
    got = jaccard.near_duplicates(variants, 3, 0.9, region_rows).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _near_by_all_pairs(variants, 3, 0.9)


def test_large_regions_are_split_without_copies_to_every_part(variants):
    rows = variants.selectExpr("1L AS region", "xxhash64(doc_id) AS set_id", "text")
    split, links = jaccard._split_by_pivots(rows, 60, jaccard._set_distances(3, Fraction(9, 10)))
    assert split.count() < 2 * rows.count() and links.count() > 0
    assert split.groupBy("region").count().agg({"count": "max"}).first()[0] < rows.count() / 2


def test_lines_common_at_a_host_deplete_a_document(spark):
    own = lambda k: " ".join(f"w{k}x{j}" for j in range(30))
    menu = "home news  About contact " * 6
    rows = [(k, f"{menu}{k % 2 * ' '}\n{own(k)}", "h") for k in range(8)] + [(8, f"{menu}\n{' '.join('abcdefghij')}", "h"), (9, menu + own(9), "i")]
    docs = spark.createDataFrame([*rows, (10, None, None)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in line_rules.judge_documents(docs, min_documents=5, share=0.5, left_share=0.3).collect()}
    assert got[0]["common_chars"] == len(menu.replace(" ", ""))
    assert got[10]["base_failed"] and not got[10]["kept"] and got[9]["common_chars"] == 0


def test_kept_texts_lose_the_lines_common_at_their_host(spark):
    own = lambda k: " ".join(f"é{k}x{j}" for j in range(30))
    rows = [(k, f"Home  news{k % 2 * ' '}\n\n{own(k)}\nhome news\nlast {k}", "h") for k in range(8)] + [(8, "home news\n" + own(8), None), (9, "home news", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r["doc_id"]: (r["text"], r["source"]) for r in line_rules.keep_good(docs, min_documents=5, share=0.5).collect()}
    assert left == {k: (f"\n{own(k)}\nlast {k}", "h") for k in range(8)} | {8: ("home news\n" + own(8), None)}


def test_lines_are_common_at_hosts_of_any_size(spark):
    own = lambda k: " ".join(f"w{k}x{j}" for j in range(30))
    rows = [(k, f"{own(k)}\n\nall rights reserved" if k % 2 else own(k), "small" if k < 20 else "large") for k in range(220)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r["doc_id"]: r["common_chars"] for r in line_rules.judge_documents(docs).collect()}
    assert judged == {k: 17 * (k % 2) for k in range(220)}


def test_mix_reaches_targets_and_repeats_exactly(spark):
    chance = random.Random(2)
    rows = [(k, "w " * chance.randint(0, 40), None if k % 10 == 0 else "ab"[k % 10 > 7]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    weights = {"a": 1, "b": 2, None: 3}
    clamped, total = set(), sum(size.values())
    while True:
        level = (total - sum(3 * size[s] for s in clamped)) / sum(w for s, w in weights.items() if s not in clamped)
        more = {s for s, w in weights.items() if s not in clamped and w * level > 3 * size[s]}
        if not more:
            break
        clamped |= more
    mixed = mixing.mix_sources(docs)
    first, taken = Counter(mixed.select("doc_id").collect()), Counter()
    for r in mixed.collect():
        taken[r["source"]] += len(r["text"].split())
    for s in weights:
        assert abs(taken[s] - (3 * size[s] if s in clamped else weights[s] * level)) < 5
    assert max(first.values()) <= 3 and Counter(mixing.mix_sources(docs.repartition(5)).select("doc_id").collect()) == first


def test_a_long_document_does_not_end_a_source(spark):
    chance = random.Random(3)
    rows = [(k, f"s{k % 30:02}", 400 if k < 30 else chance.randint(5, 40), chance.getrandbits(62)) for k in range(1200)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, draw long")
    taken = mixing.with_copies(sized, mixing.plan_mix(sized, mixing.ranked_weights(sized))).collect()
    for source in {r["source"] for r in taken}:
        own = [r for r in taken if r["source"] == source]
        short = own[0]["target"] - sum(r["size"] * r["copies"] for r in own)
        assert 0 <= short < min(r["size"] for r in own if r["copies"] == r["whole"])


def test_shards_have_gapless_slots_and_grow_in_place(docs):
    got = sharding.assign_shards(docs, [1.0, 2.0, 1.0])
    slots = {}
    for r in got.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and got.count() == docs.count()
    old = {r["doc_id"]: r["shard"] for r in got.where("doc_id is not null").collect()}
    new = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, [1.0, 2.0, 1.0, 1.0]).where("doc_id is not null").collect()}
    assert all(new[k] in (old[k], 3) for k in old)


def test_secret_spans(spark):
    # made-up credentials for the test
    blob = "q7Zp2Lx9Vb4Nt8Kw3Rj6"
    text = f"é token=secret:abcdefgh1 API_key = 'abcdefgh' AKIA{'A1' * 6} {'0af3' * 8} {blob} 123e4567-e89b-12d3-a456-426614174000"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r["doc_id"]: [(secret_scan.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in r["secrets"]] for r in secret_scan.find_secrets(docs).collect()}
    assert got[2] == got[3] == []
    assert ("assign", "API_key = 'abcdefgh") in got[1] and ("access", "AKIA" + "A1" * 6) in got[1] and ("hex", "0af3" * 8) in got[1]
    assert ("entropy", blob) in got[1] and not any("token" in s or "-" in s for _, s in got[1])


def test_keys_are_found_beside_allowed_text(spark):
    # made-up credentials for the test
    blob = "q7Zp2Lx9Vb4Nt8Kw3Rj6"
    joined = [f"{'-' * 8}{blob}", f"{blob}{'=' * 9}{blob}", f"2026-02-03-{blob}", f"1987-06-25-{blob}", f"hooks/example-app/{blob}", f"example-{blob}", f"{blob}/example"]
    allowed = [f"{blob}EXAMPLEKEY", "123e4567-e89b-12d3-a456-426614174000", "2026-02-03T10-15-22Z-000123"]
    docs = spark.createDataFrame(list(enumerate(joined + allowed)), "doc_id long, text string")
    for r in secret_scan.find_secrets(docs).collect():
        assert any(blob in r["text"][s["start"] : s["end"]] for s in r["secrets"]) == (r["doc_id"] < len(joined)), r["text"]
        assert r["doc_id"] < len(joined) or not r["secrets"]


def test_benchmark_items_are_found_reworded(spark):
    chance = random.Random(6)
    words = ["".join(chance.choices("abcdefgh", k=5)) for _ in range(2000)]
    item = chance.sample(words, 30)
    reworded = [w if k % 6 else "other" for k, w in enumerate(item)]
    fill = lambda n: chance.choices(words, k=n)
    rows = [(1, " ".join(fill(80) + item + fill(50))), (2, " ".join(fill(33) + reworded + fill(9))), (4, None), (5, "")]
    rows += [(k, " ".join(fill(200))) for k in range(6, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item)), ("b", None), ("c", " ".join(fill(40)))], "item_id string, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} == {(1, "a"), (2, "a")}
    assert decontamination.drop_leaks(docs, items).count() == len(rows) - 2


def test_all_items_of_a_large_benchmark_are_found(spark):
    chance = random.Random(7)
    words = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(5000)]
    fill = lambda n: chance.choices(words, k=n)
    items = [fill(32) for _ in range(2000)]
    docs = spark.createDataFrame([(k, " ".join(fill(20) + x + fill(20))) for k, x in enumerate(items)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in range(2000)}


def test_items_are_found_without_their_rarest_words(spark):
    chance = random.Random(9)
    words = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(3000)]
    fill = lambda n: chance.choices(words, [1 / (k + 1) for k in range(len(words))], k=n)
    items = [fill(30) for _ in range(60)]
    rows = [fill(150) for _ in range(500)]
    for k, item in enumerate(items):
        rarest = sorted(range(30), key=lambda j: -words.index(item[j]))[:6]
        rows[k][40:40] = [f"new{k}x{j}" if j in rarest else w for j, w in enumerate(item)]
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(rows)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string"))
    assert {(k, k) for k in range(60)} <= {(r["doc_id"], r["item_id"]) for r in found.collect()}


def test_classifiers_learn_and_score_every_text(spark):
    chance = random.Random(8)
    fill = lambda: " ".join("".join(chance.choices("abcdef", k=4)) for _ in range(40))
    rows = [(k, fill() + (" nasty " if k % 3 == 0 else " ") + fill()) for k in range(150)]
    bad = [(k, t.upper().replace(" ", "!! ") if k % 4 == 0 else t) for k, t in rows]
    odd = [(900, None), (901, "")]
    fields = "doc_id long, text string"
    toxic = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(100)] + [(None, 1), (3, None)], "doc_id long, label int")
    good = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(100)], "doc_id long, label int")
    docs = spark.createDataFrame(rows + odd, fields)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, toxic)).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 == 0) for k in range(100, 150)) and 0 <= scores[900] == scores[901] <= 1
    docs = spark.createDataFrame(bad + odd, fields)
    scores = {r["doc_id"]: r["score"] for r in ranking.score_quality(docs, ranking.fit_quality(docs, good)).collect()}
    assert sum((scores[k] >= ranking.THRESHOLD) == (k % 4 != 0) for k in range(100, 150)) >= 48 and 0 <= scores[900] <= 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_and_odd_tables(spark, docs, empty, sf001, name, stage):
    assert stage(spark, empty, sf001).count() == 0
    assert set(docs.columns) - {"shard"} <= set(stage(spark, docs, sf001).columns)


def test_reworded_items_are_candidates_of_every_kind(spark):
    """At least nine in ten of the items that the comparison in order accepts, for each kind of rewording."""
    chance = random.Random(11)
    words = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(4000)]
    fill = lambda n: chance.choices(words, [1 / (k + 3) for k in range(len(words))], k=n)
    items = [fill(chance.randint(15, 60)) for _ in range(300)]

    def replaced(item, share, rarest):
        order = sorted(range(len(item) - 3), key=(lambda k: -words.index(item[k])) if rarest else (lambda k: chance.random()))
        gone = set(order[: int(share * len(item))])
        return [fill(1)[0] if k in gone else w for k, w in enumerate(item)]

    kinds = {
        "any words": lambda item: replaced(item, 0.35, False),
        "rarest words": lambda item: replaced(item, 0.35, True),
        "inserted": lambda item: [x for w in item for x in ([w] + fill(1) if chance.random() < 0.5 else [w])],
        "deleted": lambda item: [w for k, w in enumerate(item) if k >= len(item) - 3 or chance.random() < 0.75],
    }
    rows = [((kind, k), " ".join(fill(60) + change(item) + fill(70))) for kind, change in kinds.items() for k, item in enumerate(items)]
    docs = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(rows)], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    for kind in kinds:
        accepted = caught = 0
        for n, ((of, k), text) in enumerate(rows):
            if of != kind:
                continue
            near, item = text.split()[60:-70], items[k]
            places = {w: p for p, w in enumerate(dict.fromkeys(item + near))}
            common = lambda part: decontamination.common_subsequence(*(np.array([places[w] for w in x]) for x in (part, near))) / len(part)
            if common(item) >= 0.6 and common(item[-3:]) == 1:
                accepted, caught = accepted + 1, caught + ((n, k) in found)
        assert caught >= 0.9 * accepted > 100, (kind, caught, accepted)
