import random

import pytest

from rateflow.llm import decontamination

LETTERS = "abcdefghijklmnopqrstuvwxyz    "


def line(rng, n):
    return " ".join("".join(rng.choices(LETTERS, k=n)).split())


def edited(rng, text, edits):
    for _ in range(edits):
        k = rng.randrange(len(text))
        text = text[:k] + rng.choice(["", "q", "qz"]) + text[k + 1 :]
    return text


def slow_edits(item, text):
    """Fewest edits that turn ``item`` into some part of ``text``."""
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(cost[j] + 1, new[-1] + 1, cost[j - 1] + (a != b)))
        cost = new
    return min(cost)


def test_finds_all_that_a_full_alignment_finds(spark, documents):
    rng = random.Random(3)
    items = [line(rng, rng.randint(60, 220)) for _ in range(12)]
    texts = []
    for k, item in enumerate(items * 3):
        own = edited(rng, item, rng.randint(0, len(item) // 8))
        texts.append(f"{line(rng, 150)} {own} {line(rng, 150)}" if k % 4 else own)
    texts += [line(rng, 400) for _ in range(6)]
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            budget = min(int(len(item) * decontamination.EDIT_SHARE), (len(item) - decontamination.Q) // decontamination.Q)
            n = slow_edits(item, " ".join(text.split()))
            if n <= budget:
                expected[d, i] = n
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (4_000_000, 500):
        found = {(r.doc_id, r.item_id): r.edits for r in decontamination.matches(documents(texts), bench, block).collect()}
        assert found == expected
    assert len(expected) > 12
    kept = {r.doc_id for r in decontamination.without_matches(documents(texts), bench).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in expected}


def test_case_and_punctuation_do_not_hide_a_passage(spark, documents):
    bench = spark.createDataFrame([(9, "What is the boiling point of water at sea level?")], "item_id long, text string")
    docs = documents(["Quiz: WHAT is the boiling-point of\n water, at sea level", "Water boils sooner on high mountains."])
    assert [(r.doc_id, r.item_id, r.edits) for r in decontamination.matches(docs, bench).collect()] == [(0, 9, 0)]


def test_excerpts_of_long_items_are_found_wherever_they_start(spark, documents):
    rng = random.Random(4)
    item = line(rng, 1_200)
    docs = documents([f"{line(rng, 90)} {item[k : k + 430]} {line(rng, 90)}" for k in range(0, len(item) - 430, 35)])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontamination.matches(docs, bench).count() == docs.count()


@pytest.mark.parametrize("items", [[], [(1, None), (None, ""), (2, "short")], [(3, "long text long text long"), (3, "long text long text long")]])
def test_odd_rows(spark, odd_documents, items):
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.matches(odd_documents, bench).collect()
    assert {r.doc_id for r in found} == ({5} if (3, "long text long text long") in items else set())
    kept = decontamination.without_matches(odd_documents, bench)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count() - len({r.doc_id for r in found})


def test_blocks_find_what_one_index_finds(documents, spark):
    rng = random.Random(4)
    items = ["".join(rng.choices("abcdefgh ij", k=rng.choice([15, 60, 500]))) for _ in range(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents([f"before {item} after" if k % 3 else "something else" for k, item in enumerate(items)])
    every = lambda size: sorted(map(tuple, decontamination.matches(docs, benchmark, size).collect()))
    assert len(every(10_000_000)) >= 20 and every(10_000_000) == every(20_000)
    kept = lambda size: sorted(r.doc_id for r in decontamination.without_matches(docs, benchmark, size).collect())
    assert kept(20_000) == kept(10_000_000) == list(range(0, 30, 3))
