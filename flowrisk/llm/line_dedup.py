"""Delete repeated passages of whole lines, keeping the first copy of each.

The documents' lines form one long sequence in order of doc_id.  Lines that
occur once can be in no repeated passage and only separate what is left.  The
rest is ranked by prefix doubling, as when building a suffix array: the rank of
the 2n lines from a position comes from the ranks of its two halves.  A rank is
the first position with the same lines, so equal runs have equal ranks and the
rank also tells where the first copy stands.

Two ranks that overlap name a run of any length.  From every line, the shortest
run of at least ``min_words`` words forwards and backwards is looked up this
way; where runs overlap, they add up to the maximal repeated passages.
Everything is expressed in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowrisk.llm.common import document_key, store


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with text: their place ``at`` in the document, their number ``line`` without blank lines, a hash, words.

    Words are what single spaces separate.
    """
    lines = F.expr(
        r"""filter(transform(split(text, '\n'), (x, i) -> struct(i as at, trim(both ' \t\r' from x) as line)), x -> x.line != '')"""
    )
    # The key and the list are made before the list is opened, so once for each document.
    docs = docs.select("doc_id", document_key().alias("doc_key"), lines.alias("lines"))
    spaces = F.octet_length("x.line") - F.octet_length(F.replace("x.line", F.lit(" "), F.lit("")))
    return docs.select("doc_id", "doc_key", F.posexplode("lines").alias("line", "x")).select(
        "doc_id",
        "doc_key",
        "line",
        F.col("x.at").alias("at"),
        F.xxhash64("x.line").alias("hash"),
        F.crc32("x.line").alias("check"),
        (spaces + 1).cast("long").alias("words"),
    )


def _positions(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once, numbered over the whole corpus, with the runs that begin and end there.

    ``pos`` counts up within a document; ``left`` is the number of lines up to
    the next line that occurs once.  ``forward`` and ``backward`` are the
    lengths in lines of the shortest runs of ``min_words`` words from and up to
    the line, null where there are too few words.
    """
    lines = store(_lines(docs), "lines")
    # Stored on its own, so that the join can split the rows of a very common line over tasks.
    repeated = lines.groupBy("hash", "check").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = store(repeated, "repeated-hashes")
    document = ["doc_id", "doc_key"]
    # A repeated row of the input is the same document, so its lines count once.
    lines = lines.join(repeated, ["hash", "check"]).repartitionByRange(*document)
    lines = lines.dropDuplicates([*document, "line"]).sortWithinPartitions(*document, "line")
    lines = store(lines.withColumn("pos", F.monotonically_increasing_id()), "repeated-lines")
    by_line = Window.partitionBy(*document).orderBy("line")
    lines = lines.withColumn("stretch", F.col("line") - F.row_number().over(by_line))
    lines = lines.withColumn("stop", F.sum("words").over(by_line)).withColumn("start", F.col("stop") - F.col("words"))
    stretch = Window.partitionBy(*document, "stretch")
    ahead = stretch.orderBy("start").rangeBetween(0, min_words - 1)
    behind = stretch.orderBy("stop").rangeBetween(1 - min_words, 0)
    length = lambda window: F.when(F.sum("words").over(window) >= min_words, F.count("*").over(window))
    return lines.select(
        "doc_key",
        "at",
        "pos",
        "hash",
        "check",
        F.count("*").over(stretch.orderBy(F.desc("line"))).alias("left"),
        length(ahead).alias("forward"),
        length(behind).alias("backward"),
    )


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(pos, left, rank) of rows that share their keys with another row; the rank is the first such pos."""
    first = rows.groupBy(*keys).agg(F.min("pos").alias("rank"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(first, keys).select("pos", "left", "rank")


def _pairs(starts: DataFrame, ranks: DataFrame, step: F.Column) -> DataFrame:
    """``starts`` with the rank ``first`` at pos and the rank ``second`` at pos + step."""
    first = ranks.select("pos", F.col("rank").alias("first"))
    second = ranks.select(F.col("pos").alias("later"), F.col("rank").alias("second"))
    paired = starts.join(first, "pos") if "rank" not in starts.columns else starts.withColumnRenamed("rank", "first")
    return paired.withColumn("later", F.col("pos") + step).join(second, "later").drop("later")


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_key, removed): the line numbers, from 0, that belong to later copies of a passage."""
    lines = store(_positions(docs, min_words), "line-positions")
    forward = lines.where("forward is not null").select("pos", F.col("forward").alias("length"))
    backward = lines.where("backward is not null").select(
        (F.col("pos") - F.col("backward") + 1).alias("pos"), F.col("backward").alias("length")
    )
    runs = store(forward.unionByName(backward).distinct(), "line-runs")
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranks = store(_named(lines, ["hash", "check"]), "line-ranks")
    copies, size = None, 1
    while size <= longest:
        # Lengths from size to 2 * size - 1 are covered by two runs of the present size.
        some = runs.where(F.col("length").between(size, 2 * size - 1))
        found = _pairs(some, ranks, F.col("length") - size)
        copies = found if copies is None else copies.unionByName(found)
        if 2 * size <= longest:
            pairs = _pairs(ranks.where(F.col("left") >= 2 * size), ranks, F.lit(size))
            ranks = store(_named(pairs, ["first", "second"]), "line-ranks")
        size *= 2
    if copies is None:
        return lines.select("doc_key", F.array("at").alias("removed")).limit(0)
    copies = store(copies, "line-copies")
    keys = ["length", "first", "second"]
    origin = copies.groupBy(*keys).agg(F.min("pos").alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = copies.join(origin, keys).where("pos >= origin + length")
    covered = later.select(F.explode(F.expr("sequence(pos, pos + length - 1)")).alias("pos")).distinct()
    return lines.join(covered, "pos").groupBy("doc_key").agg(F.sort_array(F.collect_set("at")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``.

    A passage is a run of whole lines with at least ``min_words`` words
    together; white space at the ends of a line and blank lines between don't
    matter.  The first copy in order of doc_id stays; a copy that overlaps the
    first, as where one line repeats many times, goes only beyond it.  A
    document of nothing but later copies is dropped.  All other rows and all
    columns stay, also null and empty texts.  Repeated rows of one doc_id and
    text are one document, so they are changed or dropped alike.
    """
    # The whole row travels as one value, so no column of docs can clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc_key"))
    rows = rows.join(later_copies(docs, min_words), "doc_key", "left")
    # What is left are the slices between removed lines; bounds holds the numbers of those lines and of both ends.
    kept = F.expr(
        r"""concat_ws('\n', transform(array(struct(split(row.text, '\n') as lines,
                array_append(array_prepend(removed, -1), size(split(row.text, '\n'))) as bounds)),
            x -> concat_ws('\n', flatten(transform(sequence(1, size(x.bounds) - 1),
                i -> slice(x.lines, x.bounds[i - 1] + 2, x.bounds[i] - x.bounds[i - 1] - 1))))))"""
    )
    untouched = F.col("removed").isNull()
    text = F.when(untouched, F.col("row.text")).otherwise(kept)
    rows = rows.withColumn("row", F.col("row").withField("text", text))
    return rows.where(untouched | F.regexp_like("row.text", F.lit(r"\S"))).select("row.*")
