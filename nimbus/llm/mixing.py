"""Mixing sources to target weights along a curriculum.

Every source has a weight, and a schedule that says when in training its share is used. A source's documents
stand in a fixed random order on a line of words; its target says how far that line is read, from the start again
once it ends. The schedule's integral says how many of those words have been used at each time, so its
inverse gives each copy of a document its training position, and sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.exchange import saved

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: How much more often than on average a source of that weight is used at the start of training, and less at the end.
RAMPS = (0.5, 0.0, -0.5)
#: Words of the mix for each word of the input, and how often a text may be used at most.
TOTAL, REPEATS = 1.5, 2
#: Documents of one source that one window sorts.
BUCKET_DOCS = 10_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, given source and source_size; adds target and ramp.

    Sources share TOTAL times all words by weight. A target stops at REPEATS times the source's size and the
    excess is shared by the others: with sources sorted by the level at which they fill up, the common level is the first
    that the next source can bear.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(WEIGHTS)))
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), turn + 1)
    full = sizes.select("source", "source_size", pick(WEIGHTS).cast("double").alias("weight"), pick(RAMPS).alias("ramp"), (REPEATS * F.col("source_size")).alias("most"))
    by_level = everything.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    ordered = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = lambda name, total: total - F.coalesce(F.sum(name).over(ordered), F.lit(0))
    level = left("most", TOTAL * F.sum("source_size").over(everything)) / left("weight", F.sum("weight").over(everything))
    levels = full.withColumn("level", level).withColumn("rank", F.row_number().over(by_level))
    first = F.when(F.col("most") / F.col("weight") >= F.col("level"), F.col("rank"))
    common = F.min_by("level", first).over(everything)
    return levels.select("source", "source_size", "ramp", F.coalesce(F.least(F.col("most"), common * F.col("weight")), F.col("most")).cast("double").alias("target"))


def training_time(share: Column, ramp: Column) -> Column:
    """When a source has used this share of its words, if its rate falls in a line from 1 + ramp to 1 - ramp."""
    inverse = ((1 + ramp) - F.sqrt(F.pow(1 + ramp, F.lit(2)) - 4 * ramp * share)) / (2 * ramp)
    return F.when(ramp == 0, share).otherwise(inverse)


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, and when in training.

    docs needs doc_id, source and text; other columns are ignored. A document's size is its number of words, runs of
    characters other than ASCII white space; a null or empty text has size 0 and is never taken. Documents without a source
    form one of their own, named last. Equal input gives an equal mix.

    Returns doc_id, size, source_size, target, taken (repeats counted; the copy at which a source reaches its target
    is cut there) and positions, the time between 0 and 1 of each copy, sorted by the first.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")))
    n_buckets = max(1, sized.count() // BUCKET_DOCS)
    key = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    dealt = sized.withColumn("order", key).withColumn("bucket", F.floor((key / 2.0**64 + 0.5) * n_buckets))
    buckets = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    above = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(above), F.lit(0)))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")))
    known = saved(buckets.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")).select("b.source", "bucket", "before", "source_size", "target", "ramp"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    lined = dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
    placed = lined.join(known.alias("k"), F.expr("d.source <=> k.source and d.bucket = k.bucket"))
    copies = []
    for k in range(REPEATS):
        start = F.col("before") + F.col("inside") + k * F.col("source_size")
        part = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - start)).cast("long")
        copies.append(F.struct(part.alias("words"), training_time(F.try_divide(start, F.col("target")), F.col("ramp")).alias("position")))
    used = F.filter(F.array(*copies), lambda c: c["words"] > 0)
    taken = F.aggregate(used, F.lit(0).cast("long"), lambda total, c: total + c["words"])
    out = placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform(used, lambda c: c["position"]).alias("positions"))
    return out.orderBy(F.asc_nulls_last(F.try_element_at("positions", F.lit(1))), "doc_id")
