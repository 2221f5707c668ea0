"""Mix sources to target weights, in equal blocks of words apportioned by Sainte-Lague.

Sizes and targets are words.  Each source is cut into shards by a seeded hash
of doc_id, and each shard into equal blocks.  A source's votes are the blocks
that its target would fill.  By Sainte-Lague's method all sources compete for
the blocks of the mix: a source with v votes wins its k-th block if the quotient
v / (2k - 1) is among the highest of all.  What a source won is dealt to its
shards in whole quotas.  Inside a shard, documents stand in seeded order and the
quota is spread evenly over the blocks from a seeded start.

Everything is DataFrame expressions; no row per block is ever made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning.llm.saved import saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
MOST_REPEATS = 3
#: Tables of one row per source are sent to every task up to so many rows.
BROADCAST_SOURCES = 100_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources by name, null last, take the weights in turn and share the words of all
    by them.  No target exceeds MOST_REPEATS times its source's size; what is above
    is shared out again by weight.  This is one level of words per weight, below
    which a source is full: with sources ordered by the level that fills them, it
    is the greatest of (words not in fuller sources) / (weight of the others).
    The table has one row per source, so one task orders it.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0))
    others = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sources
            .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("most", MOST_REPEATS * F.col("source_size"))
            .withColumn("level", left / others)
            .withColumn("level", F.max("level").over(everywhere))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def apportion(sources: DataFrame) -> DataFrame:
    """(source, won): the blocks each source wins by highest quotients.

    Takes one row per source (source, votes, most).  As many blocks are given out as
    there are votes, rounded; equal quotients go by source name, null last.  A source
    does not compete for more than ``most`` blocks, so if that binds, up to half a
    block per source may stay ungiven.

    Rounding v * (blocks -+ half the number of sources) / votes brackets what a source
    wins, so only the quotients between, two or three per source, have to be ranked.
    """
    everyone = Window.partitionBy()
    seats = F.round(F.sum("votes").over(everyone))
    margin = F.count("*").over(everyone) / 2 + 1
    rounded = lambda blocks: F.least("most", F.coalesce(F.floor(
        F.try_divide(F.col("votes") * F.greatest(blocks, F.lit(0.0)), F.sum("votes").over(everyone)) + 0.5), F.lit(0)))
    bracketed = (sources.withColumn("sure", rounded(seats - margin)).withColumn("possible", rounded(seats + margin))
                 .withColumn("open", seats - F.sum("sure").over(everyone)))
    contested = F.when(F.col("possible") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("possible")))
    by_quotient = Window.orderBy((F.col("votes") / (2 * F.col("k") - 1)).desc_nulls_last(), F.col("source").asc_nulls_last())
    return (bracketed.select("source", "votes", "sure", "open", F.explode_outer(contested).alias("k"))
            .withColumn("wins", F.col("k").isNotNull() & (F.row_number().over(by_quotient) <= F.col("open")))
            .groupBy("source").agg((F.first("sure") + F.count_if("wins")).alias("won")))


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), seed: int = 17, block: int = BLOCK_WORDS) -> DataFrame:
    """Add the mix's plan to rows (doc_id, source, size, ...); all columns stay.

    New columns: source_size, target, whole (times the document is taken entire),
    picked (words taken once more), and first_word, blocks, extra, start, from
    which :func:`extra_before` tells which words those are.  A document is taken at
    most three times.  Equal input gives equal results in every run.  Rows of size 0
    (null or empty texts) are never taken; a null source is a source like others.
    """
    shards = F.ceil(F.sqrt(F.sum("documents").over(Window.partitionBy())))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources, weights).withColumnRenamed("source", "name")
    targets = saved(sources.withColumn("shards", shards).select(F.col("source").alias("key"), "shards")
                    .join(targets, F.col("key").eqNullSafe(F.col("name"))).drop("name"), "targets")
    few = F.broadcast if targets.count() <= BROADCAST_SOURCES else lambda table: table
    placed = (sized.join(few(targets), F.col("source").eqNullSafe(F.col("key"))).drop("key")
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards")).cast("int")).drop("shards"))
    in_order = (Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    # one row per source and shard
    shard_rows = saved(placed.groupBy("source", "shard").agg(
        F.ceil(F.sum("size") / block).alias("blocks"), F.first("target").alias("t"), F.first("source_size").alias("s")), "shards")
    share = F.when(F.first("s") > 0, F.first("t") / F.first("s")).otherwise(0.0)
    won = apportion(shard_rows.groupBy("source").agg(
        (share * F.sum("blocks")).alias("votes"), (MOST_REPEATS * F.sum("blocks")).alias("most")))
    along = Window.partitionBy("of").orderBy("at")
    dealt = lambda blocks: F.floor(F.coalesce(F.try_divide(F.col("won") * blocks, F.sum("blocks").over(Window.partitionBy("of"))), F.lit(0)) + 0.5)
    upto = F.sum("blocks").over(along)
    quotas = (shard_rows.select(F.col("source").alias("of"), F.col("shard").alias("at"), "blocks")
              .join(won, F.col("of").eqNullSafe(F.col("source"))).drop("source")
              .select("of", "at", "blocks", (dealt(upto) - dealt(upto - F.col("blocks"))).alias("quota"))
              .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), "of", "at"), F.lit(1 << 20)) / (1 << 20)))
    planned = placed.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at"))).drop("of", "at")
    whole = F.when(F.col("blocks") > 0, F.floor(F.col("quota") / F.col("blocks"))).otherwise(0)
    return (planned.withColumn("first_word", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
            .withColumn("whole", whole)
            .withColumn("extra", F.col("quota") - F.col("whole") * F.col("blocks"))
            .withColumn("picked", extra_before(F.col("first_word") + F.col("size"), block) - extra_before(F.col("first_word"), block))
            .drop("shard", "quota"))


def _extra_blocks(number: Column) -> Column:
    """How many of a shard's first ``number`` blocks are taken once more."""
    return F.floor(F.col("start") + number * F.col("extra") / F.col("blocks")).cast("long")


def extra_before(word: Column, block: int = BLOCK_WORDS) -> Column:
    """How many of a shard's words before ``word`` lie in blocks taken once more."""
    number = F.floor(word / block)
    inside = (word - number * block) * (_extra_blocks(number + 1) - _extra_blocks(number))
    return F.when(F.col("blocks") > 0, _extra_blocks(number) * block + inside).otherwise(0).cast("long")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), seed: int = 17, block: int = 1024) -> DataFrame:
    """The mix itself: rows with the columns of ``documents``, each as often as it is taken.

    A document taken more than whole comes once more with the words of the picked
    blocks only (their own white space kept); n_chars, if there, is theirs.  Texts
    without words are never taken.
    """
    own = [F.col(f"`{c}`") for c in documents.columns]
    planned = plan_mix(documents.select(F.struct(*own).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size")),
                       weights, seed, block)
    text = F.col("row.text")
    piece = r"[\x20\x09-\x0D]*" + WORD
    block_of = lambda i: F.floor((F.col("first_word") + i) / block)
    chosen = F.filter(F.regexp_extract_all(text, F.lit(piece), F.lit(0)),
                      lambda word, i: _extra_blocks(block_of(i) + 1) > _extra_blocks(block_of(i)))
    part = F.when(F.col("picked") == F.col("size"), text).otherwise(F.ltrim(F.array_join(chosen, "")))
    copies = F.concat(F.array_repeat(text, F.col("whole").cast("int")),
                      F.when(F.col("picked") > 0, F.array(part)).otherwise(F.array().cast("array<string>")))
    new = {"text": F.col("taken"), "n_chars": F.length("taken").cast("long")}
    return planned.where("size > 0").select("row", F.explode(copies).alias("taken")).select(
        *[new[c].alias(c) if c in new else F.col(f"row.`{c}`").alias(c) for c in documents.columns])
