import random

from rateflow.llm import spans


def overlaps(a, b):
    return a[1] < b[2] and b[1] < a[2]


def test_overlaps_match_a_comparison_of_all_spans():
    rng = random.Random(8)
    for size in range(12):
        some, taken = ([(rng.choice("xyz"), a := rng.randint(0, 60), a + rng.randint(1, 9)) for _ in range(size)] for _ in range(2))
        assert spans.apart(some, taken) == [s for s in some if not any(overlaps(s, t) for t in taken)]
        between = spans.finder(taken)
        for low in range(0, 70, 7):
            assert between(low, low + 10) == [t for t in taken if overlaps(t, ("", low, low + 10))]


def test_hundreds_of_thousands_of_spans_take_little_time():
    many = [("x", 10 * k, 10 * k + 5) for k in range(300_000)]
    assert spans.apart(many, many[::2]) == many[1::2]
