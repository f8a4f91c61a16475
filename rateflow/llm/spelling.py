"""Groups spelling variants: rare words one letter away from a much more frequent one.

Words that differ by one inserted, deleted or replaced letter are found with
tries held as a table of edges.  A frontier of states (word, node, rest of the
word, edited or not) moves one edge down in every join.  A state that has not
used its edit may follow any edge; after it only the edge that spells the rest.
States that reach the end of another word with one edit make a pair.

Near the root every word would meet every letter, so no state starts there.  An
edit in a word's second half leaves the first half as it is: the state starts at
the node where that ends.  Tries of reversed words find edits in the first half.
Edits before the last three letters leave those alike, so such words only meet
in a trie of their own ending.  The frontier stays a small multiple of the words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.session import write_table

# Every table here grows with the distinct words and is far smaller in its files
# than in memory, so the joins ask for a merge: a broadcast, chosen by file size,
# would gather hundreds of megabytes in the driver.

LETTERS = "[A-Za-zÀ-ÿ]"

#: Distinct words a task gathers before it passes their counts on.
GATHERED = 200_000

#: Letters on the first edge that a word takes; every further one holds twice as
#: many as the one before, so the longest word takes few steps.
EDGE = 4

#: Letters at the end of a word that name the trie for edits before them.
ENDING = 3

#: Letters that are compared one by one.
COMPARED = 64


def word_counts(docs: DataFrame, least_letters: int = 7, text: str = "text") -> DataFrame:
    """How often each run of letters occurs in all texts: word (A-Z lower-cased), n.

    Only runs of ``least_letters`` or more count.  Null and empty texts hold none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, found = re.compile(f"{LETTERS}{{{least_letters},}}"), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                lowered = (value.as_py() or "").encode().lower().decode()
                found.update(runs.findall(lowered))
                if len(found) > GATHERED:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _begins(step: Column) -> Column:
    """How many letters the edges before the given step (from 0) hold together."""
    return (EDGE * (F.pow(F.lit(2), step) - 1)).cast("int")


def _node(letters: Column) -> Column:
    """The node that a word's first ``letters`` lead to in its trie."""
    return F.xxhash64("trie", "ending", F.left("spelt", letters))


def _spellings(words: DataFrame) -> DataFrame:
    """The four tries that hold each word, with what it spells there.

    Columns word, n, trie, ending, spelt, start (letters that a word of this
    length passes unedited) and above (the same for a word one letter shorter).
    """
    size, zero, ways = F.length("word"), F.lit(0), []
    for backwards in (False, True):
        whole = F.reverse("word") if backwards else F.col("word")
        half, shorter = (F.ceil(size / 2), F.floor(size / 2)) if backwards else (F.floor(size / 2), F.floor((size - 1) / 2))
        body = size - ENDING
        for name, ending, spelt, start, above in (
            ("before", F.right(whole, F.lit(ENDING)), F.left(whole, F.greatest(body, zero)), F.least(half, body), F.least(shorter, body - 1)),
            ("within", F.lit(""), whole, body, body - 1),
        ):
            ways.append(
                F.struct(
                    F.lit(f"{name} {backwards}").alias("trie"),
                    ending.alias("ending"),
                    spelt.alias("spelt"),
                    F.greatest(start, zero).cast("int").alias("start"),
                    F.greatest(above, zero).cast("int").alias("above"),
                )
            )
    return words.select("word", "n", F.inline(F.array(*ways)))


def edges(words: DataFrame) -> DataFrame:
    """The tries' edges: node, label, child, and near and near_n where a word ends.

    A word has edges wherever the states of words as long as it, or one letter
    shorter, come by.
    """
    left = F.length("spelt") - F.col("start")
    steps = F.length(F.bin(F.floor((left - 1) / EDGE) + 1)) - 1
    begins, ends = F.col("start") + _begins(F.col("step")), F.col("start") + _begins(F.col("step") + 1)
    last = ends >= F.length("spelt")
    return (
        _spellings(words)
        .withColumn("start", F.explode(F.array_distinct(F.array("start", "above"))))
        .where(left > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(0), steps)))
        .select(
            _node(begins).alias("node"),
            F.substring("spelt", begins + 1, ends - begins).alias("label"),
            F.when(~last, _node(ends)).alias("child"),
            F.when(last, F.col("word")).alias("near"),
            F.when(last, F.col("n")).alias("near_n"),
        )
        .distinct()
    )


def _starts(words: DataFrame) -> DataFrame:
    """The first state of every word in each of its tries."""
    rest = F.substring("spelt", F.col("start") + 1, F.length("spelt"))
    return _spellings(words).select("word", "n", _node(F.col("start")).alias("node"), rest.alias("rest"), F.lit(False).alias("edited"))


def _edits(longer: Column, shorter: Column) -> Column:
    """0 or 1 edits between texts of equal length or one letter apart in length, -1 for more.

    Long texts first lose the half that both share, again and again: comparing
    them letter by letter takes time in proportion to the square of their length.
    """

    def halve(pair: Column, _: Column) -> Column:
        a, b = pair["a"], pair["b"]
        half = F.floor(F.length(b) / 2).cast("int")
        rest = F.length(b) - half
        cut = F.length(a) - rest
        ahead = F.struct(F.substring(a, half + 1, F.length(a)).alias("a"), F.substring(b, half + 1, F.length(b)).alias("b"))
        behind = F.struct(F.left(a, cut).alias("a"), F.left(b, half).alias("b"))
        unlike = F.struct(F.lit("no").alias("a"), F.lit("").alias("b"))
        short = F.length(a) <= COMPARED
        halved = F.when(F.left(a, half) == F.left(b, half), ahead).when(F.right(a, rest) == F.right(b, rest), behind).otherwise(unlike)
        return F.when(short, pair).otherwise(halved)

    rounds = F.sequence(F.lit(1), F.length(F.bin(F.length(longer))))
    short = F.aggregate(rounds, F.struct(longer.alias("a"), shorter.alias("b")), halve)
    return F.when(F.length(longer) <= COMPARED, F.levenshtein(longer, shorter, 1)).otherwise(F.levenshtein(short["a"], short["b"], 1))


def _step(frontier: DataFrame, trie: DataFrame) -> DataFrame:
    """Every state one edge further down; near is set where another word has ended.

    Only letters replaced in a word or missing from it are looked for: a pair of
    unlike length is found from its shorter word.
    """
    size, rest, used = F.length("label"), F.col("rest"), F.col("used")
    # The edge spells as many letters of the word as it holds, or one fewer; all that are left where a word ends.
    left = F.length(rest)
    met = frontier.join(trie.hint("merge"), "node").where((left >= size - 1) & (F.col("near").isNull() | (left <= size)))
    moved = met.select("*", F.explode(F.array(size, size - 1)).alias("used")).where(left >= used)
    edits = _edits(F.col("label"), F.left("rest", used))
    moved = moved.select(
        "word",
        "n",
        F.col("child").alias("node"),
        F.substring("rest", used + 1, F.length(rest)).alias("rest"),
        "edited",
        edits.alias("edits"),
        "near",
        "near_n",
    )
    moved = moved.where(F.when(F.col("edited"), F.col("edits") == 0).otherwise(F.col("edits") >= 0))
    done = (F.col("edited") | (F.col("edits") > 0)) & (rest == "")
    # A word's end counts only where the state ends too, and a finished state goes no further.
    return moved.where(F.col("near").isNotNull() == done).withColumn("edited", F.col("edited") | (F.col("edits") > 0)).drop("edits")


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one letter apart, in both orders: word, n, near, near_n.

    ``words`` has one row per word: word (not null, not empty) and n.  Each step
    is written to the shared folder, so a lost executor costs one step.
    """
    spark = words.sparkSession
    trie = write_table(edges(words), spark, "trie")
    frontier, found = _starts(words), []
    while True:
        reached = write_table(_step(frontier, trie), spark, "frontier")
        found.append(reached.where("near is not null").select("word", "n", "near", "near_n"))
        frontier = reached.where("near is null").drop("near", "near_n")
        if frontier.isEmpty():
            break
    pairs = reduce(DataFrame.unionByName, found)
    # Nodes are hashes; the check makes the result independent of collisions.
    pairs = pairs.where(_edits(F.col("near"), F.col("word")) == 1)
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(back).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where following forms ends: word, root.  Each round doubles the distance covered."""
    spark = forms.sparkSession
    roots = write_table(forms.select("word", F.col("form").alias("root")), spark, "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = write_table(roots.join(on.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), spark, "roots")
        roots = moved.drop("further")
        if moved.where("further is not null").isEmpty():
            return roots


def variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The likely correct form of every word of the texts.

    Words are runs of Latin letters with at least ``least_letters`` of them and
    ``least_count`` occurrences.  Columns: word; form, the most frequent word
    one letter away (ties: the smallest), if it occurs at least ``ratio`` times
    as often, else null; root, the last form when forms are followed; n, the
    word's occurrences; n_near, the words one letter away; form_n, those of form.

    Null and empty texts hold no words, repeated rows count each time, and only
    the column text is read.  Without words the result is empty.
    """
    spark = docs.sparkSession
    words = write_table(word_counts(docs, least_letters).where(F.col("n") >= least_count), spark, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    takes = -F.col("best.less") >= F.col("n") * ratio
    judged = write_table(
        words.join(near.hint("merge"), "word", "left").select(
            "word",
            F.when(takes, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(takes, -F.col("best.less")).alias("form_n"),
        ),
        spark,
        "variants",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
