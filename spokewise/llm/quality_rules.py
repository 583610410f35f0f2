"""Text quality rules combined by weak supervision.

Each rule looks at counts of a text and votes that it is good, votes that it is bad, or abstains.
No rule is trusted beforehand: expectation-maximisation estimates, from how the votes of all texts
agree, how often each rule votes each way on good and on bad texts. Bayes' theorem then turns a
text's votes into the probability that it is good, in place of a filter that every rule must pass.

Texts with the same votes are counted together, so the estimates see every text, yet need no more
than 3 to the power of the number of rules rows. A null text has no words. Repeated rows count each
time. Everything runs in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_WORDS = 50
GOOD, BAD = 1, -1


def _number_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measure(docs: DataFrame, text: str = "text", to: str = "measures") -> DataFrame:
    """The table with the text replaced by a struct of its counts.

    n_repeat_words counts words in three-word windows that the text holds twice or more; each word once.
    """
    text_ = F.coalesce(F.col("_text"), F.lit(""))
    out = docs.select(F.struct(*(F.col(c) for c in docs.columns if c not in (text, to))).alias("_row"), F.col(text).alias("_text"))
    trimmed = F.btrim(text_, F.lit(SPACES))
    out = out.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
    out = out.withColumn("_lines", F.filter(F.split(text_, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
    word = lambda k: F.get("_words", k)
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda k: F.xxhash64(word(k), word(k + 1), word(k + 2)))
    out = out.withColumn("_windows", F.when(F.size("_words") > 3, windows).otherwise(F.array().cast("array<long>")))
    # Windows in order of their hash stand beside their equals; most texts have none and skip the sort.
    placed = F.sort_array(F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    beside = lambda k: F.get("_sorted", k)["h"]
    twice = F.filter("_sorted", lambda w, k: F.coalesce(beside(k - 1) == w["h"], F.lit(False)) | F.coalesce(beside(k + 1) == w["h"], F.lit(False)))
    out = out.withColumn("_twice", F.sort_array(F.transform(twice, lambda w: w["at"])))
    covered = F.transform("_twice", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_twice", k + 1) - at, F.lit(3))))
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        (F.length(text_) - F.length(F.translate(text_, SPACES, ""))).alias("_spaces"),
        F.length(text_).alias("_length"),
        _number_of(text_, SYMBOLS).alias("n_symbols"),
        _number_of(text_, CAPITALS).alias("n_capitals"),
        F.length(F.regexp_replace(text_, r"[\p{L}\p{N}\s]+", "")).alias("n_marks"),
        _number_of(text_, "!?").alias("n_exclamations"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    out = out.select("_row", measures.alias("_m"))
    word_chars = (F.col("_m._length") - F.col("_m._spaces")).cast("long")
    return out.select("_row.*", F.col("_m").withField("word_chars", word_chars).dropFields("_length", "_spaces").alias(to))


def rules(m: Column) -> dict[str, Column]:
    """Each rule's vote on a struct of counts: ``GOOD``, ``BAD`` or 0."""
    words, characters = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))

    def vote(value: Column, good: float, bad: float) -> Column:
        """Good up to one share, bad from another on."""
        return F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(0)

    mean_length = characters / words
    return {
        "words": F.when(m["n_words"] >= 2 * LEAST_WORDS, GOOD).when(m["n_words"] < LEAST_WORDS / 2, BAD).otherwise(0),
        "word_length": F.when(mean_length.between(3, 9), GOOD).when(~mean_length.between(2, 14), BAD).otherwise(0),
        "symbols": vote(m["n_symbols"] / words, 0.02, 0.1),
        "marks": vote(m["n_marks"] / words, 0.25, 0.4),
        "capitals": vote(m["n_capitals"] / characters, 0.1, 0.3),
        "exclamations": vote(m["n_exclamations"] / words, 0.03, 0.2),
        "repeated_lines": F.when(m["n_lines"] < 2, 0).otherwise(vote(m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.1, 0.3)),
        "repeated_words": vote(m["n_repeat_words"] / words, 0.1, 0.3),
    }


def estimate(votes: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Log odds that a text is good, before any vote, and what each vote of each rule adds.

    ``votes`` counts texts by their votes. The first guess doubts texts with a bad vote. A rule is
    taken to be no worse than chance, so a vote never speaks for its opposite; abstaining says nothing.
    """
    good = {v: 0.95 if BAD not in v else 0.3 / v.count(BAD) for v in votes}
    prior, weights = 0.0, [{GOOD: 0.0, BAD: 0.0} for _ in next(iter(votes), ())]
    for _ in range(rounds):
        # Texts of each class, by vote; half a text more of each, so that no vote is ever certain.
        share = lambda v: (1 - good[v], good[v])
        total = [1 + sum(n * share(v)[side] for v, n in votes.items()) for side in (0, 1)]
        prior = math.log(total[1] / total[0])
        for k, weight in enumerate(weights):
            seen = {vote: [0.5 + sum(n * share(v)[side] for v, n in votes.items() if v[k] == vote) for side in (0, 1)] for vote in weight}
            voted = [seen[GOOD][side] + seen[BAD][side] for side in (0, 1)]
            for vote in weight:
                gain = math.log(seen[vote][1] / voted[1]) - math.log(seen[vote][0] / voted[0])
                weight[vote] = vote * max(vote * gain, 0)
        before = good
        odds = {v: prior + sum(w.get(x, 0) for w, x in zip(weights, v)) for v in votes}
        good = {v: 1 / (1 + math.exp(-max(-500, min(500, x)))) for v, x in odds.items()}
        if max((abs(good[v] - before[v]) for v in votes), default=0) < 1e-6:
            break
    return prior, weights


def judge(measured: DataFrame, measures: str = "measures", to: str = "probability") -> DataFrame:
    """The measured table with the probability that each text is good; an existing column of that name is replaced."""
    votes = rules(F.col(measures))
    counted = measured.select(*(v.alias(k) for k, v in votes.items())).groupBy(*votes).count().collect()
    prior, weights = estimate({tuple(r)[:-1]: r["count"] for r in counted})
    odds = F.lit(prior)
    for vote, weight in zip(votes.values(), weights):
        odds += F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(0.0)
    return measured.withColumn(to, 1 / (1 + F.exp(-odds)))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it is kept.

    Texts under 50 words, or with more than half of them in repeated windows, fail whatever the rules say.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = judge(measure(docs).checkpoint())
    m = F.col("measures")
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    counts = [m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("probability") >= 0.5)).alias("kept"), "probability")
