import random

import pytest
import xxhash

from rateflow.llm import simhash


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, max_bits):
    root = list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= max_bits:
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [top(i) for i in range(len(values))]


def test_fingerprints_match_a_plain_version():
    rng = random.Random(1)
    texts = ["", " \n", "One", "one TWO", "É é x", *(" ".join(rng.choices(["Red", "blue", "ÉA", "x"], k=n)) for n in range(3, 40))]
    assert [simhash.fingerprint(t.encode()) for t in texts] == [slow_fingerprint(t) for t in texts]


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("dense", [1, 500])
def test_links_connect_the_same_groups_as_all_pairs(spark, max_bits, dense):
    rng = random.Random(2)
    values = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(12):  # chains of values that differ in one to three bits
        at = rng.getrandbits(64)
        for _ in range(8):
            values.add(at)
            for b in rng.sample(range(64), rng.randint(1, 3)):
                at ^= 1 << b
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits, dense).collect()
    place = {v: k for k, v in enumerate(signed)}
    root = list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        low, high = sorted((top(place[a]), top(place[b])))
        root[high] = low
    assert [top(i) for i in range(len(values))] == slow_groups(values, max_bits)


def test_groups_and_kept_documents(documents):
    base = " ".join(f"w{k}" for k in range(400))
    texts = [base, "a text of its own entirely", base, base.upper(), None, "", base + " end"]
    docs = documents(texts)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert [found[k] for k in range(len(texts))] == slow_groups([slow_fingerprint(t) for t in texts], 2)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_odd_rows(odd_documents):
    groups = simhash.near_duplicates(odd_documents)
    assert groups.count() == odd_documents.count()
    texts = [r.text or "" for r in simhash.keep_one(odd_documents).collect()]
    # One row for all texts without words, one for each other text, whatever the ids.
    assert len(texts) == len({" ".join(t.split()) for t in texts}) == len({" ".join((r.text or "").split()) for r in odd_documents.collect()})
    assert simhash.keep_one(odd_documents.limit(0)).count() == 0


def test_no_text_is_lost_where_ids_repeat_or_are_missing(documents):
    one, two, three, four = (" ".join(f"{w}{k}" for k in range(40)) for w in ("red", "green", "blue", "grey"))
    docs = documents([(1, one, "a"), (4, one, "a"), (4, two, "a"), (None, three, "a"), (None, three, "b"), (None, one, "a"), (6, four, "a"), (6, four, "a")])
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted([("1", one), ("4", two), ("None", three), ("6", four)])


def test_texts_are_not_sorted_to_drop_copies(documents):
    kept = simhash.keep_one(documents(["one two three four", "one two three four", "something else entirely here"]))
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and kept.count() == 2
