"""Mix sources of documents to target weights: no source beyond its most epochs, whole and fractional repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_kb.llm.text import stored
from capacity_kb.sources import read_table

#: Weights that sources in order of name take in turn, and how often a source may repeat at most.
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
SEED = 20240229

WORD = r"[^\x20\x09-\x0D]+"

#: Columns that the mix adds to documents; it replaces columns of these names.
ADDED = ["source_size", "target", "copies"]

_PART_BITS = 48  # a place's higher bits number its part of the source


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """Add ``place``: each row's place from 0 in order of a column, null last. Ranges of rows are sorted apart."""
    spark = rows.sparkSession
    parts = stored(spark, rows.repartitionByRange(F.asc_nulls_last(column)).withColumn("part", F.spark_partition_id()), "parts")
    before = parts.groupBy("part").count().withColumn("before", F.sum("count").over(Window.orderBy("part")) - F.col("count"))
    own = Window.partitionBy("part").orderBy(F.asc_nulls_last(column))
    return parts.join(before, "part").withColumn("place", F.col("before") + F.row_number().over(own) - 1).select(*rows.columns, "place")


def fill_targets(sources: DataFrame, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Share the total of ``source_size`` among sources by ``weight``: adds ``target``.

    Weights fill targets like water: all rise together, a source stops at ``most_epochs`` times its size, and what it
    can't take raises the others. Each round clamps the sources that are full at the present level. Only sums over
    all sources come to the caller, so there may be any number of sources.
    """
    most = F.col("source_size") * float(most_epochs)
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        full = most <= F.col("weight") * level
        n, taken, weight = sources.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == clamped or not weight:
            return sources.withColumn("target", F.least(most, F.col("weight") * level))
        clamped, level = n, (total - (taken or 0.0)) / weight


def _cuts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source (key, wanted) the place ``cut`` up to which its documents (key, place, size) add up to about
    the wanted words, half a document off at most.

    Sizes are first added up by part of the source, and documents are looked at only in the part where the sum is
    reached: one of 65,536, so that no task gets a whole source.
    """
    part = F.shiftright("place", _PART_BITS)
    in_order = Window.partitionBy("key").orderBy("part")
    parts = (docs.groupBy("key", part.alias("part")).agg(F.sum("size").alias("words")).join(wanted, "key")
             .withColumn("end", F.sum("words").over(in_order)))
    reached = parts.where("end > wanted AND end - words <= wanted").select("key", "part", (F.col("wanted") - F.col("end") + F.col("words")).alias("left"))
    by_place = Window.partitionBy("key").orderBy("place")
    inside = (docs.withColumn("part", part).join(reached, ["key", "part"]).groupBy("key", "place", "left").agg(F.sum("size").alias("words"))
              .withColumn("end", F.sum("words").over(by_place)).where("end - words / 2 <= left").groupBy("key").agg(F.max("place").alias("last")))
    start = F.shiftleft(F.col("part").cast("long"), _PART_BITS)
    whole = F.when(F.col("wanted") > 0, F.lit(2**63 - 1)).otherwise(F.lit(-2**63))
    return (wanted.join(reached.drop("left"), "key", "left").join(inside, "key", "left")
            .select("key", F.when(F.col("part").isNull(), whole).otherwise(F.coalesce("last", F.greatest(start, F.lit(1 - 2**63)) - 1)).alias("cut")))


def mix_sources(docs: DataFrame, weights: DataFrame, most_epochs: float = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often each document (doc_id, source, size) enters a mix as large as all of them: adds ``copies``.

    ``weights`` has a row (source, weight) for each source; null is a source too. A source whose target is 2.4 times
    its size gives every document twice, and once more those that come first in a seeded order and make up the other
    0.4. Documents above the source's mean size are drawn first, and the smaller ones make up for what these miss. So a
    source ends within half a mean document of its target, or half a large one where small ones hold too little. Equal seeds give equal mixes. Rows that repeat a doc_id and
    a size share their draw. Documents without words and sources without weight aren't taken. Also adds the
    source's ``source_size`` and ``target``; columns of these three names are replaced.
    """
    spark = docs.sparkSession

    def key() -> Column:  # joins null with null
        return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))

    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    sizes = docs.select(key().alias("key"), place.alias("place"), F.col("size").cast("long").alias("size"))
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean"))
    weights = weights.select(key().alias("key"), F.col("weight").cast("double").alias("weight"))
    sources = fill_targets(stored(spark, totals.join(weights, "key", "left").na.fill(0.0, ["weight"]), "sources"), most_epochs)
    epochs = F.floor(F.try_divide("target", "source_size"))
    sources = stored(spark, sources.withColumn("epochs", F.coalesce(epochs, F.lit(0)))
                     .withColumn("wanted", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")

    sizes = sizes.join(sources.select("key", "mean"), "key").withColumn("large", F.col("size") > F.col("mean")).drop("mean")
    large, small = sizes.where("large"), sizes.where("NOT large")
    share = large.groupBy("key").agg(F.sum("size").alias("words")).join(sources, "key").select(
        "key", (F.col("wanted") / F.col("source_size") * F.col("words")).alias("wanted"))
    large_cuts = stored(spark, _cuts(large, share), "large-cuts")
    drawn = large.join(large_cuts, "key").where("place <= cut").groupBy("key").agg(F.sum("size").alias("drawn"))
    rest = sources.join(drawn, "key", "left").select("key", (F.col("wanted") - F.coalesce("drawn", F.lit(0))).alias("wanted"))
    small_cuts = _cuts(small, rest)
    found = stored(spark, sources.join(large_cuts.withColumnRenamed("cut", "large_cut"), "key", "left").join(small_cuts, "key", "left"), "cuts")

    kept = [c for c in docs.columns if c not in ADDED]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), key().alias("key"), place.alias("place"),
                       F.col("size").alias("own"))
    cut = F.when(F.col("own") > F.col("mean"), F.col("large_cut")).otherwise(F.col("cut"))
    more = F.coalesce(F.col("place") <= cut, F.lit(False)).cast("long")
    copies = F.when((F.col("own") > 0) & (F.col("target") > 0), F.col("epochs") + more).otherwise(F.lit(0)).cast("long")
    return rows.join(found, "key").select("doc.*", "source_size", "target", copies.alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each copy of a document, numbered in ``copies`` from 1."""
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))


def turn_weights(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """A row (source, weight) for each source: in order of name, null last, they take the given weights in turn."""
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    return numbered(docs.select("source").distinct(), "source").select("source", turn.alias("weight"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words and how many of them, repeats counted, a mix of all sources takes."""
    docs = read_table(spark, root, "documents")
    docs = stored(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = mix_sources(docs, turn_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
