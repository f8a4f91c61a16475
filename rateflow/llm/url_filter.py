"""Judges urls by rules, and where none fits, by the words in their host and path.

Names such as ``cheappills`` are split into words by a unigram model: of all
ways to cut the name, the one whose words are most probable.  A multinomial
naive Bayes classifier then weighs the words of host and path.  It is trained on
the urls themselves, those with a word from a short list of unwanted topics as
one class and the rest as the other, so words that keep such company count too.
The words of both models are tables, joined to the names to be split and judged:
every word counts, however rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.batches import add_columns
from rateflow.session import write_table

#: Words of unwanted topics: gambling, adult content, dubious medicine and loans, spam and advertising.
UNWANTED = frozenset(
    "adult ads adserver bet bets betting bingo casino cheap cialis escort gambling jackpot loan loans lottery nude payday phishing pills poker porn "
    "replica sex slots spam tracker viagra warez xxx".split()
)

#: Everyday words that host names are made of, beside those that the pages use.
COMMON = "blog shop news mail home free best web site online store the my win farm track media tech world book games music video photo health".split()

#: Longest word that a name is split into.
LONGEST = 24


@dataclass(frozen=True)
class UrlModel:
    """Log10 probabilities of words for splitting, and log odds of words for judging; both tables hold every word."""

    words: DataFrame  # word, value
    unknown: float
    odds: DataFrame  # word, odds
    prior: float


def split(name: str, words: dict[str, float], unknown: float, longest: int = LONGEST) -> list[str]:
    """Cut a name into its most probable words; an unknown word costs more the longer it is."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            max(
                (best[start][0] + words.get(name[start:end], unknown - 1.5 * (end - start)), start)
                for start in range(max(0, end - longest), end)
            )
        )
    out, end = [], len(name)
    while end:
        start = best[end][1]
        out.append(name[start:end])
        end = start
    return out[::-1]


def parts(urls: DataFrame) -> DataFrame:
    """``urls`` with host (A-Z lower-cased) and path; both are empty for a null url and one without ``://``."""
    after = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(after(1), upper, upper.lower()), "path": after(2)})


def _split_all(names: DataFrame, words: DataFrame, unknown: float) -> DataFrame:
    """Distinct names (column piece) and the words that each is cut into.

    Every part of a name that may be a word is looked up in the table of words,
    so no task or driver needs to hold that table.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, name in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                for at in range(0, len(name), 4_096):
                    found = {name[i:j] for i in range(at, min(at + 4_096, len(name))) for j in range(i + 1, min(i + LONGEST, len(name)) + 1)}
                    yield pa.RecordBatch.from_arrays([pa.array([key] * len(found), pa.int64()), pa.array(list(found))], ["key", "word"])

    # Two names with one hash would only be offered each other's words, which they do not hold.
    keyed = names.select("piece", F.xxhash64("piece").alias("key"))
    held = keyed.mapInArrow(candidates, "key bigint, word string").join(words, "word")
    offered = held.groupBy("key").agg(F.collect_set(F.struct("word", "value")).alias("values"))

    def cut(part: pa.RecordBatch) -> list:
        values = [{v["word"]: v["value"] for v in row or ()} for row in part.column("values").to_pylist()]
        return [[split(name, known, unknown) for name, known in zip(part.column("piece").to_pylist(), values, strict=True)]]

    return add_columns(keyed.join(offered, "key", "left"), "piece", "tokens array<string>", cut).select("piece", "tokens")


def _tokened(located: DataFrame, words: DataFrame, unknown: float) -> DataFrame:
    """Distinct host and path, n (the urls that have them), and their tokens: all names split into words."""
    pieces = F.array_remove(F.split(F.lower(F.concat_ws(" ", "host", "path")), r"[^\p{L}]+"), "")
    urls = located.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    named = urls.select("host", "path", "n", F.explode_outer(pieces).alias("piece"))
    cut = _split_all(named.where("piece is not null").select("piece").distinct(), words, unknown)
    return named.join(cut, "piece", "left").groupBy("host", "path", "n").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))


def train(pages: DataFrame) -> UrlModel:
    """Fit both models to ``pages`` (url, html): word counts from all titles, classes from all urls."""
    spark = pages.sparkSession
    title = F.lower(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1))
    used = pages.select(F.explode(F.split(title, r"[^\p{L}]+")).alias("word")).where(f"length(word) between 1 and {LONGEST}")
    counts = write_table(used.groupBy("word").agg(F.count(F.lit(1)).alias("n")), spark, "title-words")
    typical = max(10, (counts.agg(F.sum("n")).first()[0] or 0) // 2_000)
    common = [(w, typical) for w in sorted({*UNWANTED, *COMMON, "example", "com", "net", "org", "www"})]
    raised = counts.unionByName(spark.createDataFrame(common, "word string, n bigint")).groupBy("word").agg(F.max("n").alias("n"))
    total = raised.agg(F.sum("n")).first()[0]
    words, unknown = raised.select("word", F.log10(F.col("n") / total).alias("value")), -math.log10(total) - 1

    unwanted = F.arrays_overlap("tokens", F.array(*map(F.lit, sorted(UNWANTED)))).alias("unwanted")
    marked = write_table(_tokened(parts(pages.select("url")), words, unknown).select("n", "tokens", unwanted), spark, "url-words")
    sizes = {r.unwanted: r.n for r in marked.groupBy("unwanted").agg(F.sum("n").alias("n")).collect()}
    times = lambda is_bad: F.sum(F.when(F.col("unwanted") == is_bad, F.col("n")).otherwise(0))
    seen = marked.select("n", "unwanted", F.explode("tokens").alias("word")).groupBy("word").agg(times(True).alias("bad"), times(False).alias("good"))
    seen = write_table(seen, spark, "url-word-counts")
    bad, good, size = (x or 0 for x in seen.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1)) + 1).first())
    odds = seen.select("word", (F.log((F.col("bad") + 1) / (bad + size)) - F.log((F.col("good") + 1) / (good + size))).alias("odds"))
    never_good = math.log((good + size) / (bad + size)) + 3  # no url that holds an unwanted word is in the other class
    unseen = spark.createDataFrame([(w, never_good) for w in sorted(UNWANTED)], "word string, odds double").join(seen, "word", "left_anti")
    return UrlModel(words, unknown, odds.unionByName(unseen), math.log((sizes.get(True, 0) + 1) / (sizes.get(False, 0) + 1)))


def judge(urls: DataFrame, model: UrlModel, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``urls`` with host, path, rule and verdict (allow or block).

    A rule is (verdict, host, path).  It fits its host and all subdomains if the
    url's path starts with the rule's, and the longest rule that fits decides.
    Urls that no rule fits have a null rule and the classifier's verdict.
    """
    located = parts(urls)
    tokens = _tokened(located, model.words, model.unknown).select("host", "path", F.explode("tokens").alias("word"))
    weighed = tokens.join(model.odds, "word").groupBy("host", "path").agg(F.sum("odds").alias("_odds"))
    judged = located.join(weighed, ["host", "path"], "left").select(*[located[c] for c in located.columns], "_odds")
    blocked = F.round(F.coalesce("_odds", F.lit(0.0)) + model.prior, 9) > 0  # whatever the order of the sum
    rule, verdict = F.lit(None).cast("string"), F.when(blocked, "block").otherwise("allow")
    for decision, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):  # a longer rule replaces shorter ones
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return judged.withColumns({"rule": rule, "verdict": verdict}).drop("_odds")
