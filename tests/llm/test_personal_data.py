"""All addresses and numbers here are made up for the test."""

import hashlib
import random

import numpy as np

from rateflow.llm import char_tagger, personal_data


def test_well_formed_values():
    text = "Write to a.b+c@mail.example.org or +44 (20) 7946-0958, card 4111 1111 1111 1111, host 10.0.0.255, not 10.0.0.256 or x@y"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.well_formed(text)]
    assert found == [
        ("email", "a.b+c@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0958"),
    ]
    assert personal_data.well_formed("4111 1111 1111 1112 and +12 34") == []


def test_spans_count_code_points(documents):
    text = "é😀 me@example.org"
    row = personal_data.report(documents([text]), None).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 0)
    assert row.spans == "email:3:17" and row.base_sha256 == hashlib.sha256(b"email:3:17").hexdigest()


def test_texts_without_digits_or_at_signs_hold_nothing():
    tagger = char_tagger.train(["x"], np.zeros((1, char_tagger.WINDOW), np.int64), 9, steps=1)
    assert personal_data.find([], tagger) == []
    assert personal_data.find(["only words", ""], tagger) == [([], []), ([], [])]


def test_report_of_documents_without_digits_or_at_signs(documents):
    tagger = char_tagger.train(["x"], np.zeros((1, char_tagger.WINDOW), np.int64), 9, steps=1)
    rows = personal_data.report(documents(["only words", "", None]), tagger).collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in rows] == [(0, 0, 0, 0, "")] * 3


def _letters(rng, n):
    return "".join(rng.choices("abcdefghijklmnop", k=n))


def test_tagger_finds_values_that_the_patterns_miss(documents):
    rng = random.Random(6)
    texts = [f"{_letters(rng, 9)} mail {_letters(rng, 6)}@{_letters(rng, 7)}.org {_letters(rng, 12)} {rng.randint(1, 99)}" for _ in range(1_500)]
    tagger = personal_data.train(documents(texts))
    hidden = [f"{_letters(rng, 9)} mail {_letters(rng, 6)}@{_letters(rng, 4)}_{_letters(rng, 3)}.org {_letters(rng, 12)}" for _ in range(60)]
    found = personal_data.find(hidden, tagger)
    assert not any(base for base, _ in found)
    hits = sum(any(a <= t.index("@") < b for _, a, b in more) for t, (_, more) in zip(hidden, found, strict=True))
    assert hits >= 45
    for text, (base, more) in zip(texts, personal_data.find(texts, tagger), strict=True):
        assert len(base) == 1 and not any(a < base[0][2] and base[0][1] < b for _, a, b in more)


def test_spaced_addresses_are_found(documents):
    rng = random.Random(8)
    ip = lambda dot: dot.join(str(rng.randint(0, 255)) for _ in range(4))
    texts = [f"{_letters(rng, 9)} from {ip('.')} {_letters(rng, 12)} {rng.randint(1, 9999)} {_letters(rng, 5)}" for _ in range(1_500)]
    tagger = personal_data.train(documents(texts))
    hidden = [f"{_letters(rng, 9)} from {text} {_letters(rng, 12)}" for text in ["10 . 0 . 0 . 1", *(ip(" . ") for _ in range(59))]]
    found = [[t[a:b] for _, a, b in more] for t, (_, more) in zip(hidden, personal_data.find(hidden, tagger), strict=True)]
    assert found[0] == ["10 . 0 . 0 . 1"] and sum(len(f) == 1 for f in found) >= 50
    plain = [f"{_letters(rng, 9)} paid {rng.randint(1, 9999)} {_letters(rng, 12)}" for _ in range(100)]
    assert sum(bool(more) for _, more in personal_data.find(plain, tagger)) <= 2


def test_tagger_decodes_the_best_path():
    rng = np.random.default_rng(7)
    windows = ["".join(rng.choice(list("ab@ "), 64)) for _ in range(300)]
    tags = np.array([[int(c == "@") for c in w] for w in windows])
    weights = char_tagger.train(windows, tags, 2)
    assert (char_tagger.decode(weights, windows) == tags).mean() > 0.98


def test_mask_keeps_all_other_text(documents):
    docs = documents(["Ask me@example.org or 10.1.2.3.", "nothing here", None])
    rows = {r.doc_id: r for r in personal_data.mask(docs, None).collect()}
    assert rows[0].text == "Ask [EMAIL] or [IP]." and rows[0].n_chars == len(rows[0].text)
    assert rows[1].text == "nothing here" and rows[2].text is None


def test_odd_rows(odd_documents):
    assert personal_data.train(odd_documents) is None
    empty = hashlib.sha256(b"").hexdigest()
    assert personal_data.report(odd_documents, None).where(f"base_sha256 = '{empty}' and spans = ''").count() == odd_documents.count()
    assert personal_data.report(odd_documents.limit(0), None).count() == 0
