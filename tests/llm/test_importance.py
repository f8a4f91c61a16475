import hashlib
import math
import random
import re
import zlib

import pytest

from rateflow.llm import importance


def slow(docs, target, percent, longest, buckets, least_words):
    def features(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    def total(texts):
        out = [0] * buckets
        for text in texts:
            for at in features(text)[1]:
                out[at] += 1
        return out

    s, t = total(d[1] for d in docs), total(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows, pool = {}, []
    for doc_id, text, _ in docs:
        words, found = features(text)
        weight = sum(gain[at] for at in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[doc_id] = [len(found), weight, score, None]
        if words >= least_words:
            pool.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(pool)[: len(pool) * percent // 100], 1):
        rows[doc_id][3] = rank
    return {(k, *v) for k, v in rows.items()}


@pytest.mark.parametrize(("longest", "size"), [(1, 5), (2, 5), (2, 100), (3, 8)])
def test_matches_a_plain_version_with_any_head(spark, documents, monkeypatch, longest, size):
    head = importance.head
    monkeypatch.setattr(importance, "head", lambda docs, longest: head(docs, longest, size))
    rng = random.Random(longest)
    vocabulary = ["The", "ÉTÉ", "été", "x-ray", "b2b", "naïve", "日本", "a_b", *"abcdefgh"]
    docs = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40))), "web") for k in range(80)] + [(90, None, "web"), (91, "", "web")]
    target = ["the b2b b2b", "naïve été a b c", None]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string")
    got = importance.resample(documents(docs), benchmark, percent=30, longest=longest, buckets=50, least_words=20)
    assert {tuple(r) for r in got.collect()} == slow(docs, target, 30, longest, 50, 20)


def test_odd_rows_keep_their_place_and_reruns_agree(spark, odd_documents):
    docs = odd_documents.withColumnRenamed("lang", "rank").withColumnRenamed("n_chars", "weight")
    target = spark.createDataFrame([], "item_id long, text string")
    first, again = (importance.resample(docs, target, percent=50, least_words=1).collect() for _ in range(2))
    key = str
    assert sorted(first, key=key) == sorted(again, key=key) and len(first) == docs.count()
    assert sorted(r["rank"] for r in first if r["rank"]) == list(range(1, 4))
    assert importance.resample(docs.limit(0), target).collect() == []
