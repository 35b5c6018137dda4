"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``MOST`` copies. Among all rates that give each
source its target of tokens, and documents in the same proportion, the ones closest to an
even draw are an exponential tilt of each document's size; Newton steps on the convex dual
find the tilt, from sums over all documents. The rates are then rounded into whole copies
so that each source ends within about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.staging import staged
from vigil.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
TOLERANCE = 1e-6
BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target tokens per source: (``rank``, ``source``, ``source_size``, ``n``, ``target``).

    Sources in code point order, null last, weigh ``WEIGHTS`` in turn and share ``SHARE``
    times all tokens. A target stops at ``MOST`` times its source's size; the excess goes
    to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(order)  # one row per source
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ranked = sources.select("*", rank.alias("rank"),
                            F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank - 1) % len(WEIGHTS) + 1).alias("w"))
    limit = F.col("source_size") * MOST
    everything = Window.partitionBy()
    # Sources stop at their limit in the order of limit by weight.
    before = Window.orderBy(limit / F.col("w"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(SHARE)
    left = F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0))
    stopped = ranked.withColumn("stops", limit / F.col("w") <= (total - left) / weight).withColumn("total", total)
    level = ((F.col("total") - F.sum(F.when(F.col("stops"), limit).otherwise(0)).over(everything))
             / F.sum(F.when(F.col("stops"), 0).otherwise(F.col("w"))).over(everything))
    return stopped.select("rank", "source", "source_size", "n",
                          F.when(F.col("stops"), limit).otherwise(F.col("w") * level).cast("double").alias("target"))


def tilt(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Tilt of each source: (``rank``, ``a``, ``b``) for rates ``MOST * sigmoid(a + b * size / mean)``.

    ``sizes`` has ``rank`` and ``size``. Sources whose target is all they can give, or
    nothing, are left out.
    """
    spread = staged(sizes.groupBy("rank", "size").count(), "mix-sizes")
    share = F.col("target") / F.col("source_size") / MOST
    state = staged(targets.where((F.col("source_size") > 0) & (share < 1) & (share > 0))
                   .select("rank", (F.col("source_size") / F.col("n")).alias("mean"), (F.col("n") * share).alias("goal"),
                           F.lit(0.0).alias("a"), F.lit(0.0).alias("b"), F.lit(1.0).alias("off")), "mix-tilt")
    x, p, m = F.col("size") / F.col("mean"), F.col("p"), F.col("count")
    while not state.where(F.col("off") > TOLERANCE).isEmpty():
        curve = m * p * (1 - p)
        sums = (spread.join(state, "rank").withColumn("p", 1 / (1 + F.exp(-(F.col("a") + F.col("b") * x))))
                .groupBy("rank", "goal", "mean", "a", "b")
                .agg(F.sum(m * p).alias("g0"), F.sum(m * p * x).alias("g1"), F.sum(curve).alias("h0"),
                     F.sum(curve * x).alias("h1"), F.sum(curve * x * x).alias("h2"), F.sum(m * x * x).alias("xx"),
                     F.sum(m).alias("n")))
        # In units of the mean size, documents and tokens have the same goal.
        d0, d1 = F.col("goal") - F.col("g0"), F.col("goal") - F.col("g1")
        det = F.expr("h0 * h2 - h1 * h1")
        flat = det <= 1e-9 * F.col("h0") * F.col("h2")  # all documents are of one size
        step_a = F.when(flat, d0 / F.col("h0")).otherwise((F.col("h2") * d0 - F.col("h1") * d1) / det)
        step_b = F.when(flat, 0.0).otherwise((F.col("h0") * d1 - F.col("h1") * d0) / det)
        state = staged(sums.select("rank", "mean", "goal", (F.col("a") + step_a).alias("a"), (F.col("b") + step_b).alias("b"),
                                   (F.greatest(F.abs(d0), F.abs(d1)) / F.col("goal")).alias("off")), "mix-tilt")
    return state.select("rank", "mean", "a", "b")


def draw() -> Column:
    """A number from 0 to 1 that depends on ``doc_id`` alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 11) / F.lit(float(1 << 53))


def rounding_levels(rated: DataFrame, targets: DataFrame) -> DataFrame:
    """Level of each source at which whole copies meet its target: (``rank``, ``level``).

    A document takes its j-th copy once the level passes ``j - rate - u``, with ``u`` drawn
    from its id. The level is found by histograms, each over one bin of the one before.
    """
    steps = staged(rated.select("rank", "size", (F.col("rate") + draw()).alias("_sum"))
                   .select("rank", "size", F.explode(F.array(*(F.lit(j) - F.col("_sum") for j in range(1, MOST + 1)))).alias("at")),
                   "mix-steps")
    level = staged(targets.select("rank", "target", F.lit(-float(MOST)).alias("low"), F.lit(0.0).alias("below")), "mix-level")
    width = 2.0 * MOST
    for _ in range(4):
        width /= BINS
        counted = (steps.join(level, "rank").where((F.col("at") >= F.col("low")) & (F.col("at") < F.col("low") + width * BINS))
                   .groupBy("rank", "target", "low", "below", F.floor((F.col("at") - F.col("low")) / width).alias("bin"))
                   .agg(F.sum("size").alias("size")))
        up_to = F.col("below") + F.sum("size").over(Window.partitionBy("rank").orderBy("bin"))  # at most BINS rows
        crossing = (counted.withColumn("up_to", up_to).where(F.col("up_to") > F.col("target"))
                    .groupBy("rank", "target", "low")
                    .agg(F.min(F.struct("bin", "up_to", "size")).alias("first")))
        found = crossing.select("rank", "target", (F.col("low") + F.col("first.bin") * width).alias("low"),
                                (F.col("first.up_to") - F.col("first.size")).cast("double").alias("below"),
                                F.col("first.up_to").alias("up_to"))
        level = staged(found, "mix-level")
    # The last document counts if that brings the source closer to its target.
    return level.select("rank", (F.col("low") + F.when(F.col("up_to") - F.col("target") < F.col("target") - F.col("below"), width)
                                 .otherwise(0.0)).alias("level"))


def word_count() -> Column:
    """Words of ``text``; 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def rate() -> Column:
    """Copies of a document of ``size`` words before rounding, by the tilt of its source."""
    tilted = MOST / (1 + F.exp(-(F.col("a") + F.col("b") * F.col("size") / F.col("mean"))))
    return F.when(F.col("a").isNotNull(), tilted).otherwise(F.when(F.col("target") > 0, float(MOST)).otherwise(0.0))


def balance(sizes: DataFrame) -> DataFrame:
    """What decides the copies of each source's documents, one row per source.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. Returns ``key`` (the source), ``source_size``,
    ``target``, the tilt (``mean``, ``a``, ``b``) and the ``level`` of rounding.
    """
    targets = staged(source_targets(sizes), "mix-targets")
    known = targets.select("rank", F.col("source").alias("key"))
    ranked = staged(sizes.join(known, F.col("source").eqNullSafe(F.col("key"))).select("doc_id", "rank", "size"), "mix-ranked")
    tilted = staged(targets.join(tilt(ranked, targets), "rank", "left"), "mix-tilted")
    rated = staged(ranked.join(tilted, "rank").select("rank", "doc_id", "size", rate().alias("rate")), "mix-rates")
    return staged(tilted.join(rounding_levels(rated, targets), "rank", "left").withColumnRenamed("source", "key")
                  .drop("rank", "n"), "mix-sources")


def with_copies(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``rate``, ``copies`` and the columns of ``balance`` to each document.

    The copies follow from a document's own id and size and from its source's row, so the
    documents stay where they are as long as the short table of sources can be broadcast.
    """
    passed = F.floor(F.col("rate") + draw() + F.col("level"))
    return (sizes.join(sources, F.col("source").eqNullSafe(F.col("key"))).withColumn("rate", rate())
            .withColumn("copies", F.when(F.col("level").isNull(), F.round("rate"))
                        .otherwise(F.greatest(F.lit(0), F.least(F.lit(MOST), passed))).cast("int")))


def mix(docs: DataFrame) -> DataFrame:
    """Copies of each document in the mix, one row per document.

    Returns ``doc_id``, ``size`` (words; null text: 0), ``source_size``, ``target``, ``rate``,
    ``copies`` and ``taken`` (words of all copies). Other columns are ignored, a null source
    is a source of its own, and the same table always gives the same mix.
    """
    sizes = staged(docs.select("doc_id", "source", word_count().alias("size")), "mix-input")
    return with_copies(sizes, balance(sizes)).select("doc_id", "size", "source_size", "target", "rate", "copies",
                                                     (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it has copies, with all its columns.

    Rows with the same ``doc_id`` and size get the same number of copies each.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("doc"))
    sources = balance(staged(sized.drop("doc"), "mix-input"))
    return (with_copies(sized, sources).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each stored document, with the size and target of its source."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate")
