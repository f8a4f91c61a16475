import math
import random
from collections import Counter

import numpy as np
import pytest

from rateflow.llm import context_mixing

WORDS = "river stone bridge water falls under winter light slowly over".split()


def corpus(n, seed=8):
    """Texts in which two words can follow each word."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        at, words = rng.randrange(10), []
        for _ in range(rng.randint(5, 60)):
            words.append(WORDS[at])
            at = (at * 3 + rng.choice((1, 2))) % 10
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("frequent", [300_000, 3, 0])
def test_base_score_matches_word_counts(documents, frequent):
    train, held = corpus(60), ["River  STONE\tunknown é", "", None, "stone"]
    scored = {r.doc_id: r for r in context_mixing.score(documents(held), documents(train), frequent).collect()}
    tokens = Counter(w for t in train for w in t.split()) + Counter({"\n": len(train)})
    total = sum(tokens.values())
    for k, text in enumerate(held):
        own = [*(text or "").lower().split(), "\n"]
        row = scored[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in tokens for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((tokens[w] + 1) / (total + len(tokens) + 1)) for w in own))


def test_probabilities_of_all_next_bytes_add_up_to_one(documents):
    model = context_mixing.train(documents(corpus(200)))
    for context in (b"river", b"xyzzy", b"\n\n\n\n\n"):
        grams = np.array([int.from_bytes(context + bytes([b]), "little") for b in range(256)], np.uint64)
        assert (10 ** model.log10(grams)).sum() == pytest.approx(1)


def test_predicts_unseen_texts_better_than_word_counts(documents):
    scored = context_mixing.score(documents(corpus(80, seed=9) + ["qzx vkj wq " * 20]), documents(corpus(800))).collect()
    plain, noise = [r for r in scored if r.doc_id < 80], [r for r in scored if r.doc_id == 80][0]
    assert sum(r.score for r in plain) > sum(r.base_score for r in plain)
    assert max(r.bits_per_byte for r in plain if r.n_tokens > 20) < 1.5 < 4 < noise.bits_per_byte


def test_rare_contexts_keep_their_counts_in_a_varied_corpus(documents):
    rng = random.Random(3)
    varied = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=10_000)) for _ in range(60)]
    row = context_mixing.score(documents(["river stone bridge"]), documents([*varied, *["river stone bridge"] * 3])).first()
    assert row.bits_per_byte < 4  # a letter or digit nothing is known about takes over 5


def test_joined_grams_score_as_those_sent_to_every_task(documents):
    train, held = documents(corpus(60)), documents([*corpus(5, seed=9), "unknown words", None])
    sent, joined = ({r.doc_id: r.score for r in context_mixing.score(held, train, frequent_grams=n).collect()} for n in (1 << 20, 20))
    assert joined == pytest.approx(sent)


def test_mixer_learns_from_every_byte(documents):
    texts = corpus(500)
    assert context_mixing.train(documents(texts)).mixer.seen.sum() == 8 * sum(len(t) + 1 for t in texts)


def test_odd_rows(odd_documents):
    for training in (odd_documents, odd_documents.limit(0)):
        scored = context_mixing.score(odd_documents, training)
        assert scored.where("score <= 0 and not isnan(score) and base_score <= 0").count() == odd_documents.count()
    assert context_mixing.score(odd_documents.limit(0), odd_documents).count() == 0
