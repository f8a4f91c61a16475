"""Mixes document sources to target weights with whole documents.

Each source gets a share of the words to take, so each of its documents should
appear r times, a number that is rarely whole.  Pivotal rounding makes it
whole without losing the total: two documents with fractional parts pass words
between them, in a random direction that leaves both expectations unchanged,
until one part is 0 or 1.  The other goes on to the next.  Documents are rounded
in small groups, and what is left of each group is rounded again one level up,
so the work forms a tree and no task sees a whole source.

Everything here is DataFrame code, without Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.ranking import global_position
from rateflow.session import write_table

#: Documents, or rests of groups, that are rounded together.
FAN_IN = 64

_WORD = "[^\\x20\\x09-\\x0D]+"


def targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size) with target, the words to take from each.

    Sources in code-point order, null last, get the weights in turn and divide
    ``share`` times all words by them.  A target stops at ``most`` times its
    source's size; the others share what is left by their weights.
    """
    turn = F.pmod(F.col("_position") - 1, F.lit(len(weights))) + 1
    named = global_position(sources, [F.col("source").asc_nulls_last()], "_position")
    weighted = write_table(
        named.withColumn("_w", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int"))).drop("_position"),
        sources.sparkSession,
        "source-weights",
    )
    size, w = F.col("source_size"), F.col("_w")
    level, held = 0.0, -1
    while True:  # words for each unit of weight; rises until no more sources reach their limit
        full = most * size <= level * w
        n, taken, words, rest = weighted.agg(
            F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, most * size)), F.lit(0.0)), F.sum(size), F.sum(F.when(~full, w))
        ).first()
        if n == held or not rest or not words:
            break
        level, held = (share * words - taken) / rest, n
    return weighted.withColumn("target", F.least(most * size, level * w)).drop("_w")


def _pair(state: Column, unit: Column) -> Column:
    """Round one of two units: the state's open one, or the next.

    A unit has part, the probability of one copy more, and size.  The state
    has open, a unit, and done, the units that are decided, each with up.
    """
    one = state["open"]
    up1, down1 = one["size"] * (1 - one["part"]), one["size"] * one["part"]
    up2, down2 = unit["size"] * (1 - unit["part"]), unit["size"] * unit["part"]
    to_one, to_two = F.least(up1, down2), F.least(down1, up2)
    # The number 0 to 1 depends on the two documents alone, so reruns agree.
    chance = F.pmod(F.xxhash64(one["doc_id"], unit["doc_id"], one["size"], unit["size"]), F.lit(1 << 30)) / float(1 << 30)

    def after(first_done: Column, up: Column, part: Column) -> Column:
        """One of the two is decided; the other stays open with its new part."""
        ended, left = F.when(first_done, one).otherwise(unit), F.when(first_done, unit).otherwise(one)
        return F.struct(
            F.concat(state["done"], F.array(ended.withField("up", up.cast("int")))).alias("done"),
            left.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))).alias("open"),
        )

    receive = after(
        up1 <= down2, up1 <= down2, F.when(up1 <= down2, unit["part"] - to_one / unit["size"]).otherwise(one["part"] + to_one / one["size"])
    )
    give = after(
        down1 <= up2, down1 > up2, F.when(down1 <= up2, unit["part"] + to_two / unit["size"]).otherwise(one["part"] - to_two / one["size"])
    )
    return F.when(chance * (to_one + to_two) < to_two, receive).otherwise(give)


def _close(group: Column) -> Column:
    """Decide a source's last open unit, and change one decided unit if that brings the total nearer."""
    last = group["open"]
    up = (last["part"] >= 0.5).cast("int")
    over = last["size"] * (up - last["part"])  # words taken beyond the target
    turned = lambda x: F.abs(over + x["size"] * (1 - 2 * x["up"]))
    best = F.array_min(F.transform(group["done"], turned))
    at = F.when(best < F.abs(over), F.array_position(F.transform(group["done"], turned), best)).otherwise(0)
    done = F.transform(group["done"], lambda x, i: x.withField("up", F.when(i + 1 == at, 1 - x["up"]).otherwise(x["up"])))
    return F.concat(done, F.array(last.withField("up", up)))


def copies(docs: DataFrame, **weighting) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text).

    Returns doc_id, source, row (1 to n among rows alike in doc_id, source and
    size), size in words, source_size, target and copies; ``weighting`` is
    passed to :func:`targets`.  Null texts have no words.  Documents without
    words count as the whole part of their source's ratio.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
    )
    alike = write_table(sized.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("n")), spark, "sizes")
    sources = alike.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.count("n").alias("_rows"))
    shares = write_table(targets(sources, **weighting), spark, "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Of n rows that are alike, pairing leaves one open at most.
    mass = F.col("n") * (F.col("_r") - F.floor("_r"))
    named = shares.withColumnRenamed("source", "_s")
    open_ = (
        alike.join(named, F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("_r", ratio)
        .select(
            "source",
            F.floor(F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("_rows") / FAN_IN))).alias("_g"),
            F.struct(
                "size", "doc_id", "n", "source_size", "target", F.floor("_r").alias("whole"),
                F.when(F.col("size") > 0, F.floor(mass)).otherwise(0).alias("full"),
                F.when(F.col("size") > 0, mass - F.floor(mass)).otherwise(0.0).alias("part"), F.lit(0).alias("up"),
            ).alias("unit"),
        )
    )
    settled = [open_.where("unit.part = 0").select("source", "unit")]
    open_ = open_.where("unit.part > 0")
    groups = -(-(shares.agg(F.max("_rows")).first()[0] or 1) // FAN_IN)
    while True:
        ordered = F.sort_array(F.collect_list("unit"), asc=False)
        folded = F.aggregate(
            F.slice("_u", F.lit(2), F.size("_u")),
            F.struct(F.slice("_u", 1, 0).alias("done"), F.element_at("_u", 1).alias("open")),
            _pair,
        )
        level = open_.groupBy("source", "_g").agg(ordered.alias("_u")).select("source", "_g", folded.alias("_f"))
        if groups == 1:
            settled.append(level.select("source", F.explode(_close(F.col("_f"))).alias("unit")))
            break
        level = write_table(level, spark, "rounded")
        settled.append(level.select("source", F.explode("_f.done").alias("unit")))
        open_ = level.select("source", F.floor(F.col("_g") / FAN_IN).alias("_g"), F.col("_f.open").alias("unit"))
        groups = -(-groups // FAN_IN)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    extra = F.when(F.col("row") <= F.col("unit.full"), 1).when(F.col("row") == F.col("unit.full") + 1, F.col("unit.up")).otherwise(0)
    return out.select("source", "unit", F.explode(F.sequence(F.lit(1).cast("long"), "unit.n")).alias("row")).select(
        "unit.doc_id", "source", "row", "unit.size", "unit.source_size", "unit.target", (F.col("unit.whole") + extra).alias("copies")
    )


def mix(docs: DataFrame, **weighting) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken, numbered by column copy from 1.

    Rows that share doc_id and source are told apart by their size and order.
    A column copy of ``docs`` is replaced; all others stay, whatever their names.
    """
    planned = write_table(copies(docs, **weighting), docs.sparkSession, "copies")
    repeated = planned.groupBy("doc_id", "source").count().where("count > 1").limit(1).count() > 0
    plan = planned.where("copies > 0").select(
        F.col("doc_id").alias("_d"), F.col("source").alias("_s"), F.col("row").alias("_n"), F.col("size").alias("_z"), F.col("copies").alias("_taken")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_d")) & F.col("source").eqNullSafe(F.col("_s"))
    columns = [c for c in docs.columns if c.lower() != "copy"]
    if repeated:
        size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
        order = Window.partitionBy("doc_id", "source", "_size").orderBy("text")
        docs = docs.withColumn("_size", size).withColumn("_row", F.row_number().over(order))
        same = same & (F.col("_row") == F.col("_n")) & (F.col("_size") == F.col("_z"))
    return docs.join(plan, same).select(*columns, F.explode(F.sequence(F.lit(1), F.col("_taken").cast("int"))).alias("copy"))
