"""Remove runs of lines that the corpus repeats.

A run is two lines or more that stand one after the other. A rolling hash over two lines finds it at
every line of every text, wherever it stands and whatever surrounds it: each pair of lines stays
where it first comes in its document of the smallest id, and the lines of all its other places are
removed. A line that also belongs to a pair kept at that very place stays. So whatever is removed still stands whole, line
after line, in the document that ``kept_in`` names.

Texts of a single line stay, as do pairs of white space, null texts and documents without an id. Rows
with one id count as one document: a pair that only they hold stays once. A document whose every line stands elsewhere is left empty.

Pairs are counted by their hashes, combined before the shuffle. The bytes of those that occur several
times are compared too; should two texts ever share a hash, neither is removed. So a passage found in
any share of all documents never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_pairs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, version, line, hash) of each line with the one after it; lines count from 1, ``version`` tells texts of one id apart."""
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), _lines(F.col(text)).alias("_lines")).where("doc_id is not null and size(_lines) >= 2")
    blank = lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) == ""
    hashed = lines.withColumn("_hashes", F.transform("_lines", lambda line: F.struct(F.xxhash64(line).alias("hash"), blank(line).alias("blank")))).drop("_lines")
    of = lambda k: F.get("_hashes", k)
    rolling = F.transform(F.sequence(F.lit(1), F.size("_hashes") - 1), lambda k: F.when(~(of(k - 1)["blank"] & of(k)["blank"]), F.xxhash64(of(k - 1)["hash"], of(k)["hash"])))
    return hashed.select("doc_id", "version", F.posexplode(rolling).alias("line", "hash")).where("hash is not null").withColumn("line", F.col("line") + 1)


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to remove: doc_id, version, first_line, n_lines and kept_in, the first document that has them. No two runs overlap."""
    pairs = line_pairs(docs, doc_id, text)
    place = F.struct("doc_id", "version", "line")
    repeated = pairs.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("kept")).where("n > 1").drop("n")
    found = pairs.join(repeated, "hash").distinct().checkpoint()
    # The texts of all places of a hash must be one.
    places = found.groupBy("doc_id", "version").agg(F.collect_list(F.struct("line", "hash")).alias("_places"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("_text")).join(places, ["doc_id", "version"])
    contents = texts.select(_lines(F.col("_text")).alias("_lines"), "_places").select("_lines", F.explode("_places").alias("p"))
    contents = contents.select("p.hash", F.array_join(F.slice("_lines", F.col("p.line"), 2), "\n").alias("content")).distinct()
    unlike = contents.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1")
    # Few hashes collide however many texts there are, so their broadcast stays small and spares a busy hash one task.
    sure = found.join(F.broadcast(unlike), "hash", "left_anti")
    # A pair shares each of its lines with a neighbour. It leaves the first to the pair before it, and both to kept pairs.
    rows = Window.partitionBy("doc_id", "version").orderBy("line")
    marked = sure.select("doc_id", "version", "line", "kept", (place == F.col("kept")).alias("stays"))
    before = F.lag(F.struct("line", "kept", "stays")).over(rows)
    after = F.lead(F.struct("line", "stays")).over(rows)
    marked = marked.withColumns({"before": F.when(before["line"] == F.col("line") - 1, before), "after": F.when(after["line"] == F.col("line") + 1, after)})
    gone = marked.where(~F.col("stays"))
    # Removed pairs make one run if they also stand one after the other where they are kept.
    kept = lambda of, line: F.struct(of["doc_id"], of["version"], line)
    joined = ~F.col("before.stays") & (kept(F.col("before.kept"), F.col("before.kept.line") + 1) == kept(F.col("kept"), F.col("kept.line")))
    runs = gone.withColumn("run", F.sum(F.when(joined, 0).otherwise(1)).over(rows))
    first, last = F.col("line") + F.col("before").isNotNull().cast("int"), F.col("line") + 1 - F.coalesce("after.stays", F.lit(False)).cast("int")
    spans = runs.groupBy("doc_id", "version", "run", F.col("kept.doc_id").alias("kept_in")).agg(F.min(first).alias("first_line"), F.max(last).alias("last"))
    return spans.select("doc_id", "version", "first_line", (F.col("last") + 1 - F.col("first_line")).alias("n_lines"), "kept_in").where("n_lines > 0")


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", to: str = "removed") -> DataFrame:
    """The table with repeated runs cut from its texts, and a column listing what was cut.

    ``to`` is an array of (first_line, n_lines, kept_in), null where nothing was; an existing column is replaced.
    """
    gone = repeated_runs(docs, doc_id, text).groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("first_line", "n_lines", "kept_in"))).alias("_gone"))
    names = [c for c in docs.columns if c != to]
    rows = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_version"), F.struct(*names).alias("_row"))
    rows = rows.join(gone.withColumnsRenamed({"doc_id": "_id", "version": "_version"}), ["_id", "_version"], "left")
    lines = _lines(F.col("_row")[text])
    # What stays: the lines between one removed run and the next.
    after = F.transform("_gone", lambda g: g["first_line"] + g["n_lines"])
    before = F.concat(F.transform("_gone", lambda g: g["first_line"]), F.array(F.size(lines) + 1))
    starts = F.concat(F.array(F.lit(1)), after)
    kept = lambda own: F.flatten(F.zip_with(starts, before, lambda a, b: F.slice(own, a, b - a)))
    # As the element of an array, a text is split once and not again for every piece.
    shorter = F.when(F.col("_gone").isNull(), F.col("_row")[text]).otherwise(F.array_join(F.transform(F.array(lines), kept)[0], "\n"))
    return rows.select(*(shorter.alias(c) if c == text else F.col("_row")[c].alias(c) for c in names), F.col("_gone").alias(to))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that other documents keep, and what was cut."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs)
