"""Mixing document sources to target weights by weighted sampling without replacement.

Each source gets a word target. Whole passes over the source come first; the
rest of the target is filled with documents in the order of exponential keys
scaled by quality (Efraimidis and Spirakis), so better documents tend to come
earlier. Only sums per source and key bucket are shuffled: the bucket in which
a source reaches its target is known from them, and only that bucket is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.words import saved

#: Key buckets per factor e; a bucket holds under 0.02 % of a source.
BUCKETS = 2048
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def clean_share(text: Column) -> Column:
    """A quality weight above 0 and up to 1: the squared share of characters that are no digits or symbols."""
    kept = F.length(F.translate(text, "0123456789#$%&*+/<=>@\\^_{|}~!", ""))
    share = F.coalesce(kept / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))
    return F.greatest(share * share, F.lit(0.01))


def targets(sources: DataFrame, weight: Column) -> DataFrame:
    """``(source, source_size, target)``: all words dealt over the sources by weight.

    ``sources`` has one row per ``source`` with its ``source_size``. No target
    exceeds ``MOST_EPOCHS`` times its source; what is left over goes to the
    others by weight. The common level is found in one pass over the sources
    sorted by how soon they fill up.
    """
    limit = F.col("source_size") * float(MOST_EPOCHS)
    every = Window.partitionBy()
    filling = every.orderBy("fills_at", F.col("source").asc_nulls_last())
    df = sources.withColumn("weight", weight).withColumn("fills_at", limit / F.col("weight"))
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("level", (F.sum("source_size").over(every) - full) / open_weight)
    # The level is that of the first source that does not fill up.
    unfilled = F.when(F.col("level") <= F.col("fills_at") * (1 + 1e-12), F.struct("fills_at", "level"))
    df = df.withColumn("level", F.min(unfilled).over(every)["level"])
    return df.select("source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))


def repeating_weights() -> Column:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    return (F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1.0


def mix_sources(documents: DataFrame, seed: int = 0, whole: bool = False, keep: list[str] | None = None, quality: Column | None = None) -> DataFrame:
    """The columns ``keep`` (``doc_id`` and ``source`` if not given) of every row, with ``size``, ``source_size``, ``target`` and ``taken``.

    Needs ``doc_id``, ``text`` and ``source``. ``taken`` counts the words that
    the mix takes from the document, repeats included. The document at which a
    source reaches its target gives as many words as are missing, or with
    ``whole`` all or none, whichever comes nearer. ``quality`` is a positive
    weight per document; ``clean_share`` of the text if not given. Keys come
    from a hash of id, text and ``seed``, so reruns agree, and repeated rows
    stand next to each other. Null sources form one source. Empty texts have no
    words to take.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    keyed = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or ["doc_id", "source"]]).alias("row"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        (-F.log(uniform) / (clean_share(F.col("text")) if quality is None else quality)).alias("key"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("digest"),
    )
    # Texts are measured once; all that follows reads these few columns.
    keyed = saved(keyed.withColumn("bucket", F.floor(F.log("key") * BUCKETS)), "mix-keys")

    sums = saved(keyed.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "mix-buckets")
    plan = targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), repeating_weights())
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = plan.withColumn("epochs", epochs).withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    reached = sums.withColumn("upto", F.sum("size").over(running)).alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source"))
    cut = reached.where("upto >= rest").groupBy("p.source", "source_size", "target", "epochs", "rest").agg(
        F.min(F.struct("bucket", (F.col("upto") - F.col("size")).alias("before"))).alias("cut")
    )
    # One row per source, written so that its size is known when the join is planned.
    cut = saved(cut.select("source", "source_size", "target", "epochs", "rest", "cut.bucket", "cut.before"), "mix-cuts")

    joined = keyed.alias("k").join(cut.alias("c"), F.expr("k.source <=> c.source"))
    edge = F.col("k.bucket") == F.col("c.bucket")
    columns = ["row", "k.size", "source_size", "target", "epochs", "rest"]
    sure = joined.where(~edge).select(*columns, F.when(F.col("k.bucket") < F.col("c.bucket"), F.col("size")).otherwise(0).alias("part"))
    order = Window.partitionBy("c.source").orderBy("k.key", "k.id", "k.digest")
    before = F.col("c.before") + F.sum("k.size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("k.size")
    missing = F.greatest(F.lit(0), F.least(F.col("k.size"), F.col("rest") - before))
    if whole:
        missing = F.when(missing * 2 > F.col("k.size"), F.col("k.size")).otherwise(0)
    last = joined.where(edge).select(*columns, missing.alias("part"))
    taken = (F.col("epochs") * F.col("size") + F.col("part")).cast("bigint")
    return sure.union(last).select("row.*", "size", "source_size", "target", taken.alias("taken"))
