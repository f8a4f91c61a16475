"""Jobs of the rating model: splits, fitted terms, scores and penalty searches.

Each job takes a SparkSession and the folder holding the ``user_ratings`` and
``catalogue`` tables and returns a DataFrame.  They share one
:class:`~rateflow.plans.study.RatingStudy` per folder, so the splits and the
model table are written once and read by every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateflow.functions.columns import nearest_sunday
from rateflow.operators.effects import effect_sums, prediction, rmse_summary, shrink
from rateflow.operators.joins import lookup, placed
from rateflow.operators.splits import stratified_split as split_rows
from rateflow.operators.tuning import mark_best, sweep_item_penalty, sweep_shared_penalty
from rateflow.plans.output import publish
from rateflow.plans.study import ITEM_LAMBDA, USER_LAMBDA, RatingStudy, study_for
from rateflow.session import write_table
from rateflow.sources.tables import read_user_ratings

RATING_COLS = ["user_id", "item_id", "rating", "ts"]
# Penalty grids searched: item alone 0 to 10 by 0.25; item and user shared 0 to 10 by 1.
ITEM_GRID = [i * 0.25 for i in range(41)]
SHARED_GRID = [float(i) for i in range(11)]


# ---- splits -------------------------------------------------------------
def stratified_split(spark: SparkSession, base_dir: str, salt: str = "1:holdout", d: int = 10) -> DataFrame:
    """Every rating with its rating-quartile stratum and whether the salted hash samples it."""
    return split_rows(read_user_ratings(spark, base_dir), salt, d).select(*RATING_COLS, "stratum", "sampled")


def holdout_with_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ratings labelled dev or validation; validation users and items all occur in dev."""
    st = study_for(spark, base_dir)
    return st.described(st.holdout_table).select(*RATING_COLS, "title", "genres", "split")


def tuning_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dev rows labelled train or test; test users and items all occur in train."""
    st = study_for(spark, base_dir)
    return st.described(st.tuning_table.where(F.col("split") != "dropped")).select(*RATING_COLS, "title", "genres", "split")


def holdout_repair_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled holdout rows returned to dev, with the reason: user, item or both unseen."""
    st = study_for(spark, base_dir)
    return st.holdout.where(F.col("reason").isNotNull()).select(*RATING_COLS, "reason")


def split_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per partition (all, dev, validation, train, test, dropped) to prove conservation."""
    st = study_for(spark, base_dir)
    total = st.ratings.agg(F.count(F.lit(1)).alias("all"))
    hold = st.holdout.agg(
        F.count_if(F.col("split") == "dev").alias("dev"),
        F.count_if(F.col("split") == "validation").alias("validation"),
    )
    tune = st.tuning.agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in ("train", "test", "dropped")]
    )
    names = ["all", "dev", "validation", "train", "test", "dropped"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return total.crossJoin(hold).crossJoin(tune).selectExpr(f"stack({len(names)}, {stack}) as (split, n)")


# ---- fitted terms ---------------------------------------------------------
def global_mean_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every test rating by the training mean: mu, n and test RMSE."""
    st = study_for(spark, base_dir)
    mu = st.mu
    score = rmse_summary(st.test, "rating", F.lit(mu))
    return publish(score.select(F.lit(mu).alias("mu"), "n", "rmse"))


def item_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unregularized item effect: mean training residual after mu, per item."""
    return publish(study_for(spark, base_dir).effects("item", "b_i", "n_i"))


def user_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unregularized user effect on the residual of mu and the item effect."""
    return publish(study_for(spark, base_dir).effects("user", "b_u", "n_u"))


def week_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week effect per nearest Sunday on the residual of mu, item and user effects."""
    return publish(study_for(spark, base_dir).effects("week", "b_t", "n_t"))


def genre_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre effect per whole genre string (null one group) after mu, item, user and week."""
    return publish(study_for(spark, base_dir).effects("genre", "b_g", "n_g"))


def item_effect_regularized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item effect shrunk by the penalties 2.5 and 5."""
    st = study_for(spark, base_dir)
    reg = st.effects("item_reg", "b_i", "n_i").withColumn("lam", F.lit(ITEM_LAMBDA))
    alt = st.effects("item_alt", "b_i", "n_i").withColumn("lam", F.lit(5.0))
    return publish(reg.unionByName(alt), ["item_id", "lam", "b_i", "n_i"])


def user_effect_regularized(spark: SparkSession, base_dir: str) -> DataFrame:
    """User effect shrunk by penalty 5 on the residual of the item effect at 2.5."""
    return publish(study_for(spark, base_dir).effects("user_reg", "b_u", "n_u"))


def fit_effect_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole model as one table: term, its key column, effect and n."""
    st = study_for(spark, base_dir)
    return publish(st.model.where(F.col("term") != "item_alt"))


def active_user_means(spark: SparkSession, base_dir: str, min_n: int = 100) -> DataFrame:
    """Plain mean rating of users with at least ``min_n`` training ratings."""
    return publish(active_users(study_for(spark, base_dir), min_n))


def active_users(st, min_n: int = 100) -> DataFrame:
    """Users with at least ``min_n`` training ratings: user_id, n, avg_rating (full precision)."""
    users = st.train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    return users.where(F.col("n") >= min_n)


# ---- scoring --------------------------------------------------------------
FULL_REGULARIZED = [("item_reg", "b_i"), ("user_reg", "b_u"), ("week", "b_t"), ("genre", "b_g")]


def item_user_test_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows and RMSE of mu plus unregularized item and user effects."""
    st = study_for(spark, base_dir)
    scored = st.attach(st.test.select("user_id", "item_id", "rating"), [("item", "b_i"), ("user", "b_u")])
    return publish(rmse_summary(scored, "rating", prediction(st.mu, ["b_i", "b_u"])).select("n", "rmse"))


def predict_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows scored by the full regularized model, unclipped; written as a table."""
    st = study_for(spark, base_dir)
    rows = st.test.select(*RATING_COLS, "genres").withColumn("week", nearest_sunday("ts"))
    scored = st.attach(rows, FULL_REGULARIZED).select(
        *RATING_COLS, prediction(st.mu, ["b_i", "b_u", "b_t", "b_g"]).alias("pred")
    )
    return publish(write_table(scored, spark, "test_predictions"))


LEADERBOARD = [
    ("mean", []),
    ("item", ["b_i"]),
    ("item_user", ["b_i", "b_u"]),
    ("item_user_week", ["b_i", "b_u", "b_t"]),
    ("item_user_week_genre", ["b_i", "b_u", "b_t", "b_g"]),
    ("item_reg5", ["b_i5"]),
    ("item_reg2.5", ["b_i25"]),
    ("item_reg2.5_user_reg5", ["b_i25", "b_u5"]),
    ("item_reg2.5_user_reg5_week", ["b_i25", "b_u5", "b_t"]),
    ("item_reg2.5_user_reg5_week_genre", ["b_i25", "b_u5", "b_t", "b_g"]),
]


def attach_variants(st: RatingStudy, rows: DataFrame) -> DataFrame:
    """``rows`` (with user_id, item_id, ts, genres) and every effect column that a leaderboard model uses."""
    return st.attach(
        rows.withColumn("week", nearest_sunday("ts")),
        [("item", "b_i"), ("item_alt", "b_i5"), ("item_reg", "b_i25"), ("user", "b_u"), ("user_reg", "b_u5"),
         ("week", "b_t"), ("genre", "b_g")],
    )


def leaderboard(st: RatingStudy) -> DataFrame:
    """position, method, rmse (unrounded) and is_best of the ten model variants.

    All terms are attached to the test rows once and the ten errors are
    summed in a single aggregation.
    """
    scored = attach_variants(st, st.test.select("user_id", "item_id", "rating", "ts", "genres"))
    aggs = []
    for k, (_, cols) in enumerate(LEADERBOARD):
        p = prediction(st.mu, cols)
        aggs += [F.avg(F.pow(F.col("rating") - p, 2)).alias(f"m{k}"), F.count_if(p.isNull()).alias(f"u{k}")]
    sums = scored.agg(*aggs)
    stack = ", ".join(
        f"{k + 1}, '{name}', if(u{k} = 0, sqrt(m{k}), cast(null as double))" for k, (name, _) in enumerate(LEADERBOARD)
    )
    board = sums.selectExpr(f"stack({len(LEADERBOARD)}, {stack}) as (position, method, rmse)")
    return mark_best(board.withColumn("position", F.col("position").cast("int")), "rmse", "position", digits=None)


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the ten model variants, in order, with the best marked."""
    return publish(leaderboard(study_for(spark, base_dir)), ["position", "method", "rmse", "is_best"])


def sweep_item_lambda(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of mu plus the item effect at 41 penalties 0, 0.25, ..., 10, best marked."""
    st = study_for(spark, base_dir)
    curve = sweep_item_penalty(st.train, st.test, st.mu, ITEM_GRID)
    return publish(mark_best(curve), ["lam", "rmse", "is_best"])


def sweep_joint_lambda(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of mu plus item and user effects sharing one penalty 0, 1, ..., 10, best marked."""
    st = study_for(spark, base_dir)
    curve = sweep_shared_penalty(st.train, st.test, st.mu, SHARED_GRID)
    return publish(mark_best(curve), ["lam", "rmse", "is_best"])


# ---- final model ------------------------------------------------------------
def final_effects(spark: SparkSession, st: RatingStudy) -> tuple[DataFrame, DataFrame]:
    """Item (2.5) and user (5) effects refitted on dev: (item_id, b_i) and (user_id, b_u)."""
    if not hasattr(st, "_final_effects"):
        mu = F.lit(st.mu)
        dev = st.dev.select("user_id", "item_id", "rating")
        items = effect_sums(dev, "item_id", F.col("rating") - mu).select("item_id", shrink("s", "n", ITEM_LAMBDA).alias("b_i"))
        items = write_table(items, spark, "final_item_effect")
        users = effect_sums(lookup(dev, placed(items), "item_id"), "user_id", F.col("rating") - mu - F.col("b_i"))
        users = users.select("user_id", shrink("s", "n", USER_LAMBDA).alias("b_u"))
        st._final_effects = items, write_table(users, spark, "final_user_effect")
    return st._final_effects


def _final_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation rows scored by the final effects.

    mu, the week and the genre effects stay those fitted on train.
    """
    st = study_for(spark, base_dir)
    if not hasattr(st, "_final_predictions"):
        items, users = final_effects(spark, st)
        rows = st.described(st.validation).select(*RATING_COLS, "genres").withColumn("week", nearest_sunday("ts"))
        rows = lookup(lookup(rows, placed(items), "item_id"), placed(users), "user_id")
        rows = st.attach(rows, [("week", "b_t"), ("genre", "b_g")])
        scored = rows.select(*RATING_COLS, prediction(st.mu, ["b_i", "b_u", "b_t", "b_g"]).alias("pred"))
        st._final_predictions = write_table(scored, spark, "final_predictions")
    return st._final_predictions


def final_holdout_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final model's validation RMSE (null when any row is unscored)."""
    preds = _final_predictions(spark, base_dir)
    score = rmse_summary(preds, "rating", F.col("pred"))
    return publish(write_table(score, spark, "final_score"), ["n", "n_unscored", "rmse"])


def final_model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-row validation predictions of the final model, written as a table."""
    return publish(_final_predictions(spark, base_dir), [*RATING_COLS, "pred"])


# ---- error analysis -----------------------------------------------------------
def largest_residuals(spark: SparkSession, base_dir: str, k: int = 40) -> DataFrame:
    """The ``k`` test rows that mu plus the raw item effect misses most, sign kept."""
    st = study_for(spark, base_dir)
    rows = st.attach(st.described(st.test).select(*RATING_COLS, "title"), [("item", "b_i")])
    rows = rows.withColumn("residual", F.col("rating") - (F.lit(st.mu) + F.col("b_i")))
    order = [F.abs("residual").desc(), F.col("user_id").asc(), F.col("item_id").asc(), F.col("ts").asc(),
             F.col("rating").asc()]
    top = rows.orderBy(*order).limit(k)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return publish(ranked, ["position", "user_id", "item_id", "ts", "title", "rating", "residual"])


def _extremes(st, effects: DataFrame, k: int) -> DataFrame:
    best = effects.orderBy(F.col("b_i").desc(), F.col("item_id").asc()).limit(k).withColumn("side", F.lit("best"))
    worst = effects.orderBy(F.col("b_i").asc(), F.col("item_id").asc()).limit(k).withColumn("side", F.lit("worst"))
    both = best.unionByName(worst)
    w = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "best", -F.col("b_i")).otherwise(F.col("b_i")), F.col("item_id")
    )
    both = both.withColumn("position", F.row_number().over(w).cast("int"))
    titled = lookup(both, st.catalogue.select("item_id", "title"), "item_id", "left")
    return publish(titled, ["side", "position", "item_id", "title", "b_i", "n"])


def extreme_items_raw(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten best and ten worst items by raw item effect, with training counts."""
    st = study_for(spark, base_dir)
    return _extremes(st, st.effects("item", "b_i", "n"), k)


def extreme_items_regularized(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten best and ten worst items by the item effect shrunk with penalty 5."""
    st = study_for(spark, base_dir)
    return _extremes(st, st.effects("item_alt", "b_i", "n"), k)


def shrinkage_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw against penalty-5 item effect for every training item, with sqrt(n)."""
    st = study_for(spark, base_dir)
    raw = st.effects("item", "original", "n")
    reg = st.effects("item_alt", "regularized", "n_reg").drop("n_reg")
    both = raw.join(reg, "item_id", "inner").withColumn("size", F.sqrt(F.col("n").cast("double")))
    return publish(both, ["item_id", "original", "regularized", "n", "size"])


def unscored_test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows whose week or whole genre string never occurs in training."""
    st = study_for(spark, base_dir)
    rows = st.test.select(*RATING_COLS, "genres").withColumn("week", nearest_sunday("ts"))
    rows = st.attach(rows, [("week", "b_t"), ("genre", "b_g")])
    missing = (
        F.when(F.col("b_t").isNull() & F.col("b_g").isNull(), F.lit("both"))
        .when(F.col("b_t").isNull(), F.lit("week"))
        .when(F.col("b_g").isNull(), F.lit("genre"))
    )
    out = rows.withColumn("missing", missing).where(F.col("missing").isNotNull())
    return out.select(*RATING_COLS, "week", "genres", "missing")
