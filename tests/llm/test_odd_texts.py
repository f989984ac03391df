"""Long, broken and missing input of the classifiers and scans, and evidence about languages."""

import random
import re
import time
from collections import Counter

from txnflow.llm import language, ranking, secret_scan, toxicity

DOCS = "doc_id long, text string, lang string"


def _bits(part):
    from math import log2

    return -sum(n / len(part) * log2(n / len(part)) for n in Counter(part).values())


def test_random_windows_equal_plain_python(spark):
    chance = random.Random(1)
    joined = lambda alphabet, n: "".join(chance.choices(alphabet, k=n))
    texts = []
    for _ in range(60):  # made-up strings, some of which look like keys
        parts = [joined("ab1", chance.randint(0, 90)), joined("ABCDEFGHJKLMNPQRSTUVWXYZabcdefgh23456789", chance.randint(0, 150)), joined("x7=", chance.randint(0, 230))]
        chance.shuffle(parts)
        texts.append("é " + "".join(parts) + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["secrets"] if s["kind"] == 3] for r in secret_scan.find_secrets(docs, allowed=()).collect()}
    for k, text in enumerate(texts):
        want = []
        for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", text):
            word = m[0]
            if not (re.search("[0-9]", word) and re.search("[A-Za-z]", word)):
                continue
            least = 3.0 if re.fullmatch("[0-9a-f]+|[0-9A-F]+", word) else 3.8
            high = [i for i in range(len(word) - 19) if _bits(word[i : i + 20]) >= least - 1e-9]
            want += [(m.start() + high[0], m.start() + high[-1] + 20)] if high else []
        assert got[k] == want, text


def test_long_strings_take_seconds(spark):
    chance = random.Random(2)
    blob = "".join(chance.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefgh23456789", k=200_000))  # made up
    docs = spark.createDataFrame([(1, blob), (2, "=" * 1_000_000), (3, "z" * 1_000_000)], "doc_id long, text string").repartition(3)
    start = time.monotonic()
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {1: [(0, 3, 200_000)], 2: [], 3: []} and time.monotonic() - start < 60


def test_visible_text_of_broken_markup():
    page = "<html><!-- note --><STYLE>p {}</style><nav>menu</nav><p title='x'>One &amp; two<nav>three<script>var x"
    assert language.visible_text(page).split() == ["One", "two", "three"] and language.visible_text(None) == ""
    start = time.monotonic()
    for part in ("<", "<!--", "<nav>", "<script>", "</nav>", "<nav></nav", "&"):
        language.visible_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20


def test_each_kind_of_evidence_names_a_language(spark):
    chance = random.Random(3)
    made = lambda letters, n: " ".join("".join(chance.choices(letters, k=5)) for _ in range(n))
    letters = {"xx": "abcde", "yy": "fghij"}
    docs = spark.createDataFrame([(k, made(letters[lang], 60), lang) for k, lang in enumerate(["xx", "yy"] * 40)], DOCS)
    model = language.fit_text_model(docs)
    page = lambda text, lang=None: f"<html{f' lang={lang}' if lang else ''}><p>{text}</p></html>"
    rows = [(f"https://h{k % 5}.{lang}/p", page(made(letters[lang], 40), lang)) for k in range(40) for lang in letters]
    rows += [(f"https://www.big.org/{k}", page(made("fghij", 40))) for k in range(20)]
    odd = [
        ("https://new.com/a", page("12345", "yy"), "yy"),  # declared only
        ("https://new.yy/b", page("12345"), "yy"),  # suffix only
        ("https://www.big.org/c", page("12345"), "yy"),  # host only
        ("https://shop.big.org/d", page("12345"), "yy"),  # domain only
        ("https://h1.yy/e", page(made("abcde", 200), "yy"), "xx"),  # the text outweighs the others
    ]
    pages = spark.createDataFrame([(k, *r[:2]) for k, r in enumerate(rows + odd)] + [(999, None, None)] * 2, "page_id long, url string, html string")
    got = {r["page_id"]: r["lang"] for r in language.identify_languages(pages, model).collect()}
    assert [got[len(rows) + k] for k in range(4)] == [lang for _, _, lang in odd[:4]] and got[999] in letters
    assert language.identify_languages(pages, model).count() == len(rows) + len(odd) + 2


def test_nothing_to_learn_from(spark):
    none, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, label int")
    some = spark.createDataFrame([(1, "text", None), (2, None, None)], DOCS)
    pages = spark.createDataFrame([(1, "https://a.b/", "<html lang=de>x")], "page_id long, url string, html string")
    for docs in (none, some):
        model = language.fit_text_model(docs)
        assert [tuple(r) for r in language.identify_languages(pages, model).collect()] == [(1, None, None, None, "de", "a.b")]
        for score in (toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), ranking.score_quality(docs, ranking.fit_quality(docs, labels))):
            assert [0 <= r["score"] <= 1 for r in score.collect()] == [True] * docs.count()


def test_the_pass_mark_covers_unlabelled_documents(spark):
    chance = random.Random(4)
    good = lambda: " ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(60)) + "."
    bad = lambda: "!!! ".join([good().upper()[:20]] * 9)
    rows = [(k, good() if k % 2 else bad(), None) for k in range(200)] + [(k, good(), None) for k in range(200, 500)]
    docs = spark.createDataFrame(rows, DOCS)
    model = ranking.fit_quality(docs, spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, label int"), quantile=0.2)
    scores = {r["doc_id"]: r["score"] for r in ranking.score_quality(docs, model).collect()}
    assert [k for k in scores if scores[k] < ranking.THRESHOLD and (k % 2 or k >= 200)] == []
    assert sum(s < ranking.THRESHOLD for s in scores.values()) == 100
