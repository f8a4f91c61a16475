"""Laws the jobs must satisfy on real tables, independent of any reference SQL."""

import pytest

from rateflow.plans import distributions, exploration, modelling
from rateflow.sources.tables import read_user_ratings


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_split_conservation(spark, base):
    n = {r.split: r.n for r in modelling.split_audit(spark, base).collect()}
    assert n["dev"] + n["validation"] == n["all"]
    assert n["train"] + n["test"] + n["dropped"] == n["dev"]


def test_item_effect_weighted_mean_is_zero(spark, base):
    rows = modelling.item_effect(spark, base).collect()
    total = sum(r.n_i for r in rows)
    assert abs(sum(r.b_i * r.n_i for r in rows) / total) < 1e-5


def test_shrinkage_keeps_sign_and_shrinks(spark, base):
    for r in modelling.shrinkage_comparison(spark, base).collect():
        assert abs(r.regularized) <= abs(r.original) + 1e-9
        assert r.regularized * r.original >= 0
    reg = {}
    for r in modelling.item_effect_regularized(spark, base).collect():
        reg.setdefault(r.item_id, {})[r.lam] = r.b_i
    assert all(abs(v[5.0]) <= abs(v[2.5]) + 1e-9 for v in reg.values())


def test_tag_shares_sum_to_one(spark, base):
    rows = exploration.genre_tag_share(spark, base).collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0, abs=1e-4)
    assert [r.position for r in rows] == sorted(r.position for r in rows)


def test_bin_counts_sum_to_rows(spark, base):
    n_rows = read_user_ratings(spark, base).count()
    assert sum(r.n for r in distributions.histogram_by_width(spark, base).collect()) == n_rows
    by_year = exploration.ratings_by_release_year(spark, base).collect()
    after = sum(r.n for r in by_year if r.year_release is not None and r.year_release > 1970)
    assert sum(r.n for r in distributions.histogram_by_bins(spark, base).collect()) == after


def test_every_test_row_is_predicted_once(spark, base):
    n_test = {r.split: r.n for r in modelling.split_audit(spark, base).collect()}["test"]
    assert modelling.predict_ratings(spark, base).count() == n_test
    best = [r for r in modelling.model_leaderboard(spark, base).collect() if r.is_best]
    assert len(best) == 1
