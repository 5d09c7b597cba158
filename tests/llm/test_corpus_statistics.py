"""Filter audit and collocations against plain versions, over small texts made up here."""

import random
from collections import Counter
from itertools import permutations

import pytest

from tickerlake.llm import collocations, filter_audit

SCHEMA = "doc_id long, text string, source string, lang string, n int, part string, words long"


def made_up() -> list[tuple]:
    random.seed(6)
    plain, odd = [f"w{k}" for k in range(30)], ["A", "B|", "$5", "ÄÖ", "x y", "."]
    texts = [None, "", " \n\t", "ONE", "a" * 5000, "spam " * 3000]
    for _ in range(150):
        words = random.choices(plain, k=random.choice([10, 49, 50, 60, 200])) + random.choices(odd, k=random.choice([0, 0, 1, 20]))
        random.shuffle(words)
        texts.append("".join(w + random.choice([" ", " ", " ", ", ", "\n", "\t"]) for w in words))
    texts += random.choices(texts, k=80)
    return [
        (k * 37 % 1009, text, random.choice([None, "", "s1", "s1", "s1", "s2"]), random.choice(["en", "en", "de", None]), 1, "clash", 2)
        for k, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_filter_audit_matches_running_every_order(spark, docs, rows):
    labels = [(r[0], random.choice([0, 1, None]), random.choice([0, 1])) for r in rows[::2]] + [(None, 1, 1)]
    marks = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels}
    first: dict = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failing, parts = {}, {}
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = text.encode().split()
        failing[doc_id] = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id > first[text],
        }
        parts.setdefault(source or "", []).append(doc_id)
    expected, shapley = {}, Counter()
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if failing[i][letter]}
                fails = {i for i in ids if failing[i][letter]}
                left -= gone
                shapley[part, letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), len(fails - gone), sum(sum(failing[i].values()) == 1 for i in fails),
                    *[sum(marks.get(i, (0, 0))[m] for i in gone) for m in (0, 1)],
                ]
    frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit_filters(docs, frame).collect()}
    assert got == {key: [*values, shapley[key[0], key[1][key[2] - 1]]] for key, values in expected.items()}
    assert len(got) == 600 * len(parts)


def test_filter_audit_of_repeated_rows_and_of_none(spark, docs, rows):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    twice = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (2, "a", "s"), (None, "a", "s")], "doc_id long, text string, source string")
    got = filter_audit.audit_filters(twice, none).where("filter_order = 'EABCD' AND step = 1").first()
    assert (got["kept"], got["removed"]) == (2, 2)
    assert filter_audit.audit_filters(docs.limit(0), none).count() == 0


def phrases_of(text: str, size: int) -> list[tuple]:
    for mark in ",;:!?\n\x0b\x0c\r":
        text = text.replace(mark, ".")
    pieces = [piece.replace("\t", " ").split(" ") for piece in text.split(".")]
    pieces = [[w for w in piece if w] for piece in pieces]
    return [tuple(p[i : i + size]) for p in pieces for i in range(len(p) - size + 1)]


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


@pytest.mark.parametrize("best", [2000, 7])
def test_collocations_match_counting_every_phrase(docs, rows, best):
    counts: dict[str, Counter] = {}
    for _, text, _, lang, *_ in rows:
        for size in (1, 2, 3):
            counts.setdefault(lang or "und", Counter()).update(phrases_of(lower(text or ""), size))
    expected = []
    for lang, f in counts.items():
        found = []
        n = sum(times for phrase, times in f.items() if len(phrase) == 1)
        for phrase, a in f.items():
            if len(phrase) == 1 or a < 10:
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            longer = [f[p] for p in f if len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:])]
            if any(times >= 10 and 100 * times >= 50 * a for times in longer):
                continue
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    got = sorted(tuple(r) for r in collocations.collocations(docs, best=best).collect())
    assert got == sorted(expected) and len(got) > 10


def test_no_texts_have_no_collocations(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
