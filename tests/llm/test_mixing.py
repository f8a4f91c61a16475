from collections import defaultdict

import pytest

from rateflow.llm import mixing


def slow_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by handing out words until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    w = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    held = {}
    while True:
        left = share * sum(sizes.values()) - sum(held.values())
        open_ = [s for s in names if s not in held]
        over = [s for s in open_ if left * w[s] / sum(w[t] for t in open_) >= most * sizes[s]]
        if not over:
            return held | {s: left * w[s] / sum(w[t] for t in open_) for s in open_}
        held |= {s: most * sizes[s] for s in over}


def rows(n):
    return [(k, "w " * (k * 37 % 90 + 1), ["b", "a", None, "c", "d"][min(k % 7, 4)]) for k in range(n)]


@pytest.mark.parametrize("n", [40, 9_000])
def test_totals_come_near_the_targets(documents, n):
    given = rows(n)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in given:
        sizes[source] += text.count("w")
    want = slow_targets(sizes)
    got = mixing.copies(documents(given)).collect()
    assert sorted(r.doc_id for r in got) == list(range(n))
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        ratio = want[r.source] / sizes[r.source]
        assert int(ratio) <= r.copies <= min(int(ratio) + 1, 2)
        taken[r.source] += r.copies * r.size
    for source, total in taken.items():
        assert abs(total - want[source]) <= 90


def test_reruns_agree_and_use_no_python(documents):
    docs = documents(rows(500))
    first, again = mixing.copies(docs), mixing.copies(docs.repartition(7))
    key = lambda r: (r.doc_id, r.copies)
    assert sorted(map(key, first.collect())) == sorted(map(key, again.collect()))
    plan = first._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_mix_repeats_whole_documents(documents):
    docs = documents(rows(200))
    wanted = {r.doc_id: r.copies for r in mixing.copies(docs).collect() if r.copies}
    mixed = mixing.mix(docs).collect()
    got = defaultdict(list)
    for r in mixed:
        got[r.doc_id].append(r["copy"])
    assert {k: sorted(v) for k, v in got.items()} == {k: list(range(1, n + 1)) for k, n in wanted.items()}


def test_odd_rows(odd_documents):
    planned = mixing.copies(odd_documents)
    assert planned.count() == odd_documents.count()
    total = sum(r.copies for r in planned.collect())
    assert mixing.mix(odd_documents).count() == total
    assert mixing.copies(odd_documents.limit(0)).count() == 0
    assert mixing.mix(odd_documents.limit(0)).count() == 0


def test_mix_takes_the_planned_copies_of_rows_that_share_an_id(documents):
    rows = [(None, "word " * k, "a") for k in range(1, 31)] + [(7, "other " * k, None) for k in (3, 3, 5)]
    docs = documents(rows).withColumnRenamed("n_chars", "copies")
    planned = {}
    for r in mixing.copies(docs).collect():
        planned[r.doc_id, r.size] = planned.get((r.doc_id, r.size), 0) + r.copies
    got = {key: 0 for key in planned}
    for r in mixing.mix(docs).collect():
        got[r.doc_id, len(r.text.split())] += 1
    assert got == planned and sum(got.values()) > 30
