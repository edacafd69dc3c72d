"""Mixing sources to target weights, spread evenly at random over output shards.

Each source is dealt into blocks in random order. Its target says how many
blocks are drawn. A binary tree over the shards splits these quotas: how many of
a node's blocks of each source go left follows the multivariate hypergeometric
distribution, as if all blocks had been shuffled together, though only counts
are handled. The blocks themselves are then dealt to the shards by their place
in their source's random order, and shuffled within each shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realtyflow.session import shared_dir

WEIGHTS = (3, 1, 2)
# Words of the mix per word of the input, and the most passes over one source.
TOTAL_SHARE = 1.5
MAX_PASSES = 2
# Words of a block, unless a source then has more blocks than one task can put in order.
BLOCK_WORDS = 20_000
MOST_BLOCKS = 1_000_000
# The output has 2 to this power shards at least, and so many that none is expected to hold more than these words.
SHARD_LEVELS = 3
SHARD_WORDS = 1_000_000_000
SEED = 7


def _random(*parts: Column | str | int) -> Column:
    """A number from 0 to 1 that depends on its arguments and the seed only."""
    bits = F.xxhash64(F.lit(SEED), *[F.lit(p) if isinstance(p, int) else p for p in parts])
    return F.pmod(bits, F.lit(1 << 52)) / float(1 << 52)


def text_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_no, source_size, target) from documents (source, size).

    Sources in code point order, null last, weigh 3, 1, 2, repeating, and share
    150% of all words; what a source can't take within two passes goes to the
    others by weight. The table has one row per source.
    """
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    one = Window.partitionBy()
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(one.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", F.get(weights, F.col("source_no") % len(WEIGHTS)))
               .withColumn("most", F.col("source_size") * float(MAX_PASSES)))
    by_room = one.orderBy(F.col("most") / F.col("weight"), "source_no")
    # Words per unit of weight if this source and those with more room share what the others leave; the largest is the fixed point.
    level = ((F.sum("source_size").over(one) * TOTAL_SHARE - F.sum("most").over(by_room) + F.col("most"))
             / (F.sum("weight").over(one) - F.sum("weight").over(by_room) + F.col("weight")))
    return (sources.withColumn("level", level)
            .select("source", "source_no", "source_size", F.least("most", F.max("level").over(one) * F.col("weight")).alias("target")))


def _hypergeometric(total: Column, good: Column, draws: Column, u: Column) -> Column:
    """How many of the draws are good, by inverting the distribution at u.

    Only values within ten standard deviations of the mean are summed.
    """
    mean = draws * good / F.greatest(total, F.lit(1))
    reach = 10 + 10 * F.sqrt(mean * (total - good) / F.greatest(total, F.lit(1)))
    low = F.greatest(F.lit(0), draws - (total - good), F.floor(mean - reach)).cast("long")
    high = F.least(draws, good, F.ceil(mean + reach)).cast("long")
    values = F.sequence(low, F.greatest(low, high))

    def next_weight(p: Column, k: Column) -> Column:
        return p * (good - k) * (draws - k) / ((k + 1) * F.greatest(total - good - draws + k + 1, F.lit(1)))

    def fold(state: Column, k: Column) -> Column:
        return F.struct(next_weight(state["p"], k).alias("p"), F.concat(state["sums"], F.array(F.coalesce(F.try_element_at(state["sums"], F.lit(-1)), F.lit(0.0)) + state["p"])).alias("sums"))

    sums = F.aggregate(values, F.struct(F.lit(1.0).alias("p"), F.array().cast("array<double>").alias("sums")), fold, lambda s: s["sums"])
    below = F.transform(F.array(sums), lambda s: F.size(F.filter(s, lambda c: c <= u * F.try_element_at(s, F.lit(-1)))))[0]
    return F.least(low + below, F.greatest(low, high))


def shard_quotas(quotas: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """(source_no, ends) from (source_no, draws): where each shard's share of the source's drawn blocks ends."""
    counts = F.array_sort(F.collect_list(F.struct("source_no", F.col("draws").alias("n"))))
    nodes = quotas.groupBy().agg(counts.alias("counts")).select(F.lit(0).alias("node"), "counts")
    kind = "array<struct<source_no:int,n:bigint>>"
    for level in range(levels):
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"])

        def deal(state: Column, c: Column) -> Column:
            left = _hypergeometric(state["total"], c["n"], state["room"], _random(level, F.col("node"), c["source_no"]))
            # The draw is used three times, so it is made first.
            return F.transform(F.array(left), lambda x: F.struct(
                (state["total"] - c["n"]).alias("total"), (state["room"] - x).alias("room"),
                F.concat(state["left"], F.array(F.struct(c["source_no"].alias("source_no"), x.alias("n")))).alias("left")))[0]

        start = F.struct(total.alias("total"), F.floor((total + F.col("node") % 2) / 2).alias("room"), F.array().cast(kind).alias("left"))
        split = nodes.withColumn("left", F.aggregate("counts", start, deal, lambda s: s["left"]))
        right = F.zip_with("counts", "left", lambda c, x: F.struct(c["source_no"].alias("source_no"), (c["n"] - x["n"]).alias("n")))
        nodes = split.select(F.explode(F.array(F.struct((F.col("node") * 2).alias("node"), F.col("left").cast(kind).alias("counts")),
                                               F.struct((F.col("node") * 2 + 1).alias("node"), right.cast(kind).alias("counts")))).alias("half")).select("half.*")
    shares = nodes.select("node", F.explode("counts").alias("c")).groupBy("c.source_no").agg(F.array_sort(F.collect_list(F.struct("node", "c.n"))).alias("shares"))
    return shares.select("source_no", F.transform("shares", lambda x, i: F.aggregate(F.slice("shares", 1, i + 1), F.lit(0).cast("long"), lambda s, y: s + y["n"])).alias("ends"))


def plan_mix(sized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sources' targets, and which blocks of each go to which shards, from documents (doc_id, source, size).

    Blocks: (source_no, block, shards, part_shard, part): the shards that get the
    whole block, and the one that gets only the documents listed in part.
    """
    sources = source_targets(sized).withColumn("blocks", F.greatest(F.lit(1), F.least(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(MOST_BLOCKS)))).checkpoint()
    taken = sources.agg(F.sum("target")).first()[0] or 0
    levels = max(SHARD_LEVELS, math.ceil(math.log2(max(taken / SHARD_WORDS, 1))))
    placed = in_blocks(sized, sources).filter("size > 0")
    # Long documents are decided on first where the others can't fill the rest of the target without them.
    order = Window.partitionBy("source_no").orderBy(F.desc(F.col("needed") & (F.col("long_words") > 0)), _random(F.col("source_no"), F.col("block")), "block")
    passes = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)) + 1e-9)
    last_pass = F.col("target") - passes * F.col("source_size")
    long_words = F.sum(F.when(F.col("size") * 20 > last_pass, F.col("size")).otherwise(0))
    blocks = (placed.groupBy("source_no", "block").agg(F.sum("size").alias("words"), long_words.alias("long_words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
              .withColumn("passes", passes)
              .withColumn("needed", F.col("source_size") - F.sum("long_words").over(Window.partitionBy("source_no")) < last_pass)
              .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size") - F.sum("words").over(order) + F.col("words"))
              .withColumn("whole", F.col("passes") + (F.col("rest") >= F.col("words")).cast("long"))
              .withColumn("gap", F.when((F.col("rest") >= 0.5) & (F.col("rest") < F.col("words")), F.col("rest")))
              .withColumn("draws", F.col("whole") + F.col("gap").isNotNull().cast("long"))
              .withColumn("first", F.sum("draws").over(order) - F.col("draws")).withColumn("turn", F.row_number().over(order)).checkpoint())

    # What is left of a source's target is filled with documents that still fit, from the block it ends in and those
    # after it: in random order, but the small ones last and by size, so that they close the gap. Of documents of about
    # the same size only the blocks are searched that hold enough to fill the gap alone.
    ends = blocks.filter("gap is not null").select("source_no", "gap", "needed", (F.col("first") + F.col("whole")).alias("part_place"))
    open_documents = (placed.select("source_no", "block", "key", "size").join(blocks.filter("rest < words").select("source_no", "block", "turn"), ["source_no", "block"])
                      .join(F.broadcast(ends), "source_no").filter("size <= gap + 0.5").withColumn("scale", F.floor(F.log2("size") + 1e-9)))
    earlier = Window.partitionBy("source_no", "scale").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    searched = (open_documents.groupBy("source_no", "scale", "turn", "gap").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
                .filter(F.col("before") * F.pow(F.lit(2.0), "scale") <= F.col("gap")).select("source_no", "scale", "turn"))
    small = F.col("needed") | (F.col("size") * 20 < F.col("gap"))
    fits = F.aggregate(
        F.array_sort(F.collect_list(F.struct(small.alias("small"), F.when(small, -F.col("size")).otherwise(0).alias("by_size"), "key", "size", "block"))),
        F.struct(F.first("gap").alias("left"), F.array().cast("array<struct<block:bigint,key:bigint>>").alias("keys")),
        lambda s, d: F.when(d["size"] <= s["left"] + 0.5, F.struct((s["left"] - d["size"]).alias("left"), F.concat(s["keys"], F.array(F.struct(d["block"].cast("long").alias("block"), d["key"].alias("key")))).alias("keys"))).otherwise(s),
        lambda s: s["keys"])
    parts = (open_documents.join(searched, ["source_no", "scale", "turn"]).groupBy("source_no").agg(fits.alias("fits"))
             .select("source_no", F.explode("fits").alias("fit")).groupBy("source_no", "fit.block").agg(F.collect_list("fit.key").alias("part")))
    quotas = shard_quotas(blocks.groupBy("source_no").agg(F.sum("draws").alias("draws")), levels)
    shard = lambda place: F.size(F.filter("ends", lambda end: end <= place))
    dealt = F.when(F.col("whole") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("whole") - 1, F.lit(0))), lambda i: shard(F.col("first") + i))).otherwise(F.array().cast("array<int>"))
    return sources, (blocks.join(quotas, "source_no").join(parts, ["source_no", "block"], "left").join(F.broadcast(ends.select("source_no", "part_place")), "source_no", "left")
                     .filter("whole > 0 or part is not null")
                     .select("source_no", "block", dealt.alias("shards"), F.when(F.col("part").isNotNull(), shard(F.col("part_place"))).alias("part_shard"), "part"))


def in_blocks(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with their source's row, their random key and their block."""
    named = sources.withColumnRenamed("source", "__source")
    return (sized.join(named, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
            .withColumn("key", F.xxhash64(F.lit(SEED), "doc_id")).withColumn("block", F.pmod(F.shiftright("key", 8), F.col("blocks"))))


def in_shards(sized: DataFrame, sources: DataFrame, blocks: DataFrame) -> DataFrame:
    """Documents with the shards that get a copy each: an array, empty for those left out."""
    part = F.when(F.array_contains("part", F.col("key")), F.array("part_shard")).otherwise(F.array().cast("array<int>"))
    return (in_blocks(sized, sources).join(blocks, ["source_no", "block"], "left")
            .withColumn("shards", F.when((F.col("size") > 0) & F.col("shards").isNotNull(), F.concat("shards", F.coalesce(part, F.array().cast("array<int>")))).otherwise(F.array().cast("array<int>"))))


def mix_shares(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, shards) for every row of docs (doc_id, text, source, ...).

    size: words of the text. target: words that the mix should take from the
    row's source; taken: words it takes from the row, a whole number of copies,
    two at most. shards: the output shard of each copy. Reruns agree.

    Null and blank texts have size 0 and are never drawn. Null sources form one
    source. Rows that repeat a doc_id are drawn together. An empty table gives
    an empty result; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), text_words(F.col("text").cast("string")).alias("size")).checkpoint()
    return in_shards(sized, *plan_mix(sized)).select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: docs' columns and mix_shard, one row per copy, each shard in a partition of its own order.

    Defined for odd rows as ``mix_shares`` is. Columns of any name pass through;
    if mix_shard is among them, the shard's name ends in underscores.
    """
    shard_name = "mix_shard"
    while shard_name in map(str.lower, docs.columns):
        shard_name += "_"
    shared_dir(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(row, "doc_id", F.col("source").cast("string").alias("source"), text_words(F.col("text").cast("string")).alias("size"))
    small = sized.select("doc_id", "source", "size").checkpoint()
    copies = in_shards(sized, *plan_mix(small)).select("row", "key", F.posexplode("shards").alias("copy", "shard"))
    # Shards are cut further by key, so that none has to fit one task.
    return (copies.withColumn("place", _random(F.col("key"), F.col("copy"))).repartition("shard", F.floor(F.col("place") * 64))
            .sortWithinPartitions("shard", "place").select("row.*", F.col("shard").alias(shard_name)))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shares of every row of the documents table in the mix."""
    return mix_shares(spark.read.parquet(f"{sf_dir}/documents.parquet"))
