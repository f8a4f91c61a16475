import random
from collections import Counter

from rateflow.llm import spelling
from rateflow.session import write_table


def one_apart(a, b):
    """Whether b is a with exactly one letter replaced, left out or added."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def slow(counts, ratio=10):
    form, near = {}, {w: [v for v in counts if one_apart(w, v)] for w in counts}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_near_pairs_match_all_pairs(spark):
    rng, words = random.Random(3), set()
    for size in [*range(1, 14), 40, 70, 150]:  # short words meet often; long ones take several edges
        for _ in range(12):
            word = [rng.choice("abé") for _ in range(size)]
            for _ in range(4):
                words.add("".join(word))
                at = rng.randrange(len(word) + 1)
                word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
                word = word or ["b"]
    words.discard("")
    found = spelling.near_pairs(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")).collect()
    assert len(found) == len(set(found))
    assert {(r.word, r.near) for r in found} == {(a, b) for a in words for b in words if one_apart(a, b)}
    assert all(r.n == len(r.word) and r.near_n == len(r.near) for r in found)


def test_words_are_never_broadcast(spark, capsys):
    words = write_table(spark.createDataFrame([("wonderful", 20), ("wonderfull", 2)], "word string, n long"), spark, "words")
    spelling._step(spelling._starts(words), write_table(spelling.edges(words), spark, "trie")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_forms_and_roots(spark, documents):
    # Invented words: each form is ten times as frequent as the word it corrects; ties go to the smaller one.
    counts = {"wonderful": 200, "wonderfull": 20, "wondrfull": 2, "telephone": 30, "telephane": 30, "telephine": 3, "singular": 5}
    words = [w for w, n in counts.items() for _ in range(n)] + ["lonesome", "short", "short"]
    random.Random(4).shuffle(words)
    docs = documents([" ".join(words[:100]).upper(), "; ".join(words[100:]), None, ""])
    got = spelling.variants(docs).collect()
    assert {tuple(r) for r in got} == slow(counts)
    assert {r.word: (r.form, r.root) for r in got}["wondrfull"] == ("wonderfull", "wonderful")
    assert {r.word: r.form for r in got}["telephine"] == "telephane"


def test_only_a_to_z_is_lowered_and_other_signs_part_words(spark, documents):
    docs = documents(["ÉTUDIANT ÉTUDIANT étudiant1étudiant étudiants_étudiants"])
    got = {r.word: r.n for r in spelling.variants(docs).collect()}
    assert got == Counter({"Étudiant": 2, "étudiant": 2, "étudiants": 2})


def test_odd_rows_very_long_words_and_no_words(spark, documents, odd_documents):
    assert spelling.variants(odd_documents.withColumnRenamed("lang", "word")).collect() == []
    long_ = "ab" * 100_000
    got = spelling.variants(documents([long_, long_, long_[:-1], long_[:-1] + " " + long_[1:], long_[1:]])).collect()
    assert sorted((len(r.word), r.n, r.n_near) for r in got) == [(199_999, 2, 1), (199_999, 2, 1), (200_000, 2, 2)]
