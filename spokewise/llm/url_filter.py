"""Allow or block URLs by explicit rules, and elsewhere by boosted trees that learn from them.

A rule names a host and a path, such as ``example.org/es/``. It fits URLs of that host and of all
its subdomains whose path starts with the rule's; the longest fitting rule decides. URLs that no
rule fits are judged by gradient-boosted trees over lexical features: length, depth, share of
digits, entropy, number of parameters, and how often learning URLs of the same host suffix, first
folder and file ending are allowed. The trees learn from the distinct URLs that rules decide, at
most about ``SAMPLE`` of them, chosen by a hash.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z
lower-cased; the path goes on up to ``?``, ``#`` or the end. A null URL, or one without ``://``,
has neither, and no rule fits it; the trees judge it as an empty URL. Where rules allow or block
everything they fit, that is the verdict for all; where they fit nothing, everything is allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 50_000
TREES = 20
DEPTH = 4
ALLOWED, BLOCKED = "allow", "block"
# Verdict by rule, as the page queries apply them.
RULES = {"org/": ALLOWED, "example.org/es/": BLOCKED, "example.org/en/1": BLOCKED, "com/fr/": ALLOWED, "com/de/": BLOCKED}

LETTERS = "abcdefghijklmnopqrstuvwxyz"
LEXICAL = ["length", "host_length", "depth", "digits", "entropy", "parameters", "hyphens"]
SHARES = ["suffix", "folder", "ending"]


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    return F.translate(host, LETTERS.upper(), LETTERS), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, folder = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + folder))
        out = F.when(fits, rule).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: (n - F.length(F.replace(text, c, F.lit("")))).cast("double"))
    total = F.aggregate(F.filter(counts, lambda x: x > 0), F.lit(0.0), lambda a, x: a + x * F.log2(x))
    return F.when(n > 0, F.log2(n.cast("double")) - total / n).otherwise(0.0)


def _features(df: DataFrame) -> DataFrame:
    """Columns of ``LEXICAL`` and the values that ``SHARES`` are looked up by, from url, host and path."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    n = F.greatest(F.length(url), F.lit(1))
    last = F.element_at(F.split(path, "/"), -1)
    values = {
        "length": F.length(url),
        "host_length": F.length(host),
        "depth": F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / n,
        "entropy": _entropy(url),
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")),
        "hyphens": F.length(F.regexp_replace(url, "[^-]", "")),
        "suffix_key": F.element_at(F.split(host, r"\."), -1),
        "folder_key": F.element_at(F.split(F.concat(path, F.lit("//")), "/"), 2),
        "ending_key": F.regexp_extract(last, r"\.([^.]*)$", 1),
    }
    return df.withColumns({k: v.cast("string" if k.endswith("_key") else "double") for k, v in values.items()})


class Filter:
    """Rules, and the trees and shares learned from what they decide."""

    def __init__(self, pages: DataFrame, url: str = "url", rules: dict[str, str] = RULES, sample: int = SAMPLE):
        self.rules = rules
        host, path = parts(F.col("url"))
        urls = pages.select(F.col(url).alias("url")).withColumns({"host": host, "path": path})
        decided = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).where("rule is not null").distinct()
        share = sample / max(decided.count(), 1)
        chosen = decided.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20))
        learned = _features(chosen).withColumn("label", self._allowed().cast("double")).checkpoint()
        self.mean = learned.agg(F.avg("label")).first()[0]
        self.mean = 1.0 if self.mean is None else self.mean
        self.shares: dict[str, DataFrame] = {}
        self.trees: GBTClassificationModel | None = None
        if 0 < self.mean < 1:
            for name in SHARES:
                # As if 10 more URLs with the mean label had each value.
                self.shares[name] = learned.groupBy(f"{name}_key").agg(((F.sum("label") + 10 * self.mean) / (F.count("*") + 10)).alias(name))
            assembled = self._assemble(learned).select("features", "label")
            self.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(assembled)

    def _allowed(self) -> Column:
        return F.col("rule").isin([r for r, verdict in self.rules.items() if verdict == ALLOWED])

    def _assemble(self, df: DataFrame) -> DataFrame:
        for name in SHARES:  # no more rows than learning URLs
            df = df.join(F.broadcast(self.shares[name]), f"{name}_key", "left").fillna(self.mean, [name])
        return VectorAssembler(inputCols=LEXICAL + SHARES, outputCol="features").transform(df)

    def judge(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """The table with columns host, path, rule, score (how likely it is allowed) and verdict.

        Existing columns of these names are replaced; other columns and repeated rows stay.
        """
        new = ["host", "path", "rule", "score", "verdict"]
        host, path = parts(F.col("url"))
        out = pages.select(F.struct(*(F.col(c) for c in pages.columns if c not in new)).alias("page"), F.col(url).alias("url"))
        out = out.withColumns({"host": host, "path": path}).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), self.rules))
        if self.trees is None:
            out = out.withColumn("score", F.lit(float(self.mean)))
        else:
            out = self.trees.transform(self._assemble(_features(out))).withColumn("score", vector_to_array("probability")[1])
        allowed = F.when(F.col("rule").isNull(), F.col("score") >= 0.5).otherwise(self._allowed())
        return out.withColumn("verdict", F.when(allowed, ALLOWED).otherwise(BLOCKED)).select("page.*", *new)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by which rule or, without one, by the trees."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return Filter(pages).judge(pages).select("page_id", "host", "path", "rule", "verdict", "score")
