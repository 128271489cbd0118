"""Mix sources to target weights by Pareto order sampling, with DataFrame operations only.

A source whose target is ``r`` times its size gives every document ``floor(r)`` whole copies. The
remaining share is a sample without replacement: each document draws a random number ``u``, and
documents are taken by ``odds(u) / odds(inclusion)``, smallest first, until the words left to take
are used up; a document that is too long for what is left is passed over. The sample's size is thus
fixed, not random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.session import cut_lineage

SPACES = " \t\n\x0b\x0c\r"
# Ranks are first counted in bins, so that no task sorts a whole source.
BINS = 4096
# Tables with a row for each source are sent to every task if they have at most this many rows (some 100 bytes each).
SENT_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of runs without space, tab or line breaks; 0 for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all
    words. No target exceeds ``most`` times its source: in order of that limit per unit of weight,
    a source is held at its limit as long as the level of those after it lies above.
    """
    every = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rising = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    number = (F.row_number().over(order) - 1) % len(weights) + 1
    level = ((F.col("total") - F.coalesce(F.sum(F.when(F.col("held"), F.col("limit"))).over(every), F.lit(0.0)))
             / F.sum(F.when(~F.col("held"), F.col("weight"))).over(every))
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), number))
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("held", F.col("level") >= F.col("ratio"))
            .withColumn("target", F.when(F.col("held"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * level)))
            .select("source", "source_size", "target"))


def by_source(table: DataFrame, few: bool) -> DataFrame:
    """A table with a row for each source, as one side of a join with documents.

    ``few`` sources are sent to the documents, which stay where they are. With more, both sides are dealt out by source,
    and adaptive execution splits a source that is much larger than others.
    """
    return F.broadcast(table) if few else table


def take_in_order(ranked: DataFrame, few: bool = False) -> DataFrame:
    """``of, upto, short``: the rank up to which a source's documents fit into ``left`` words, and the words then missing.

    ``ranked`` has ``source, rank, bin, size, left``. Only the bin in which ``left`` is reached is sorted.
    """
    by_rank = Window.partitionBy("source").orderBy("bin")
    edges = (ranked.groupBy("source", "left", "bin").agg(F.sum("size").alias("words"))
             .withColumn("before", F.sum("words").over(by_rank) - F.col("words"))
             .where(F.col("before") <= F.col("left"))
             .groupBy("source").agg(F.max("bin").alias("edge"), F.max("before").alias("before"))
             .withColumnRenamed("source", "of"))
    last = (ranked.join(by_source(edges, few), F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("edge")))
            .withColumn("sum", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))))
    fits = F.col("sum") <= F.col("left")
    return last.groupBy(F.col("source").alias("of")).agg(
        F.coalesce(F.max(F.when(fits, F.col("rank"))), F.max("edge") / BINS).alias("upto"),
        (F.max("left") - F.coalesce(F.max(F.when(fits, F.col("sum"))), F.max("before"))).alias("short"))


def fill_gaps(ranked: DataFrame, cuts: DataFrame, few: bool = False) -> DataFrame:
    """``of, pick``: draws of the documents behind the first cut that fill what it left open.

    ``cuts`` is the first :func:`take_in_order` of ``ranked``. Documents longer than the gap are passed
    over and the others taken on in rank order, until none fits; then the one that best fits the gap is
    added, if that brings the source closer to its target.
    """
    here = F.col("source").eqNullSafe(F.col("of"))
    rest = cut_lineage(ranked.join(by_source(cuts, few), here).where(F.col("rank") > F.col("upto"))
                       .groupBy("source", "draw", "rank", "bin").agg(F.sum("size").alias("size")).where("size > 0"))
    # What each pass took: ranks above ``low`` up to ``high``, of documents no longer than ``room``.
    spans = F.array().cast("array<struct<low: double, high: double, room: double>>")
    state = cuts.select("of", "upto", "short", spans.alias("spans"))
    moved = True
    while moved:  # each pass takes a document or is the last
        fitting = (rest.join(by_source(state.drop("spans"), few), here).where((F.col("rank") > F.col("upto")) & (F.col("size") <= F.col("short")))
                   .select("source", "rank", "bin", "size", F.col("short").alias("left")))
        step = take_in_order(fitting, few).toDF("source", "high", "still")
        span = F.struct(F.col("upto").alias("low"), "high", F.col("short").alias("room"))
        state = cut_lineage(state.join(step, here, "left").select(
            "of", F.coalesce("high", "upto").alias("upto"), F.coalesce("still", "short").alias("short"),
            F.when(F.col("high").isNotNull(), F.concat("spans", F.array(span))).otherwise(F.col("spans")).alias("spans"),
            F.col("high").isNotNull().alias("moved")))
        moved = not state.where("moved").isEmpty()
    taken = F.exists("spans", lambda s: (F.col("rank") > s["low"]) & (F.col("rank") <= s["high"]) & (F.col("size") <= s["room"]))
    known = rest.join(by_source(state, few), here).withColumn("taken", taken)
    off = F.abs(F.col("size") - F.col("short"))
    best = (known.where(~F.col("taken") & (off < F.col("short"))).groupBy("of")
            .agg(F.min_by("draw", F.struct(off, F.col("rank"))).alias("pick")))
    return known.where("taken").select("of", F.col("draw").alias("pick")).unionByName(best)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Say how often each document goes into the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``. The result has a row for each input row with all
    its columns and ``size`` (words), ``source_size``, ``target`` (the source's words in the mix),
    ``copies`` and ``taken`` (``copies * size``); input columns with these names are replaced.

    Draws depend on ``doc_id`` and ``seed`` alone, so reruns agree; rows that share a ``doc_id`` are
    taken together. A null or blank text has size 0. A null source is a source of its own. Documents
    that are too long for the words left are passed over (:func:`fill_gaps`).
    """
    own = docs.drop("size", "source_size", "target", "copies", "taken")
    taken_names = {c: f"own_{i}" for i, c in enumerate(own.columns) if c not in ("doc_id", "text", "source")}
    own = own.withColumnsRenamed(taken_names)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + F.lit(0.5)) / F.lit(2.0**53)
    sized = own.withColumns({"size": word_count(F.col("text")), "draw": draw})
    # Sizes and draws are small beside the texts: kept once, they spare further passes over these.
    rows = cut_lineage(sized.select("source", "size", "draw"))

    plan = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = cut_lineage(plan.withColumn("whole", F.floor(times + 1e-12))
                       .withColumn("part", F.greatest(F.lit(0.0), times - F.col("whole")))
                       .withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))

    few = plan.count() <= SENT_ROWS

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["source"].eqNullSafe(b["source"])

    # odds(draw) / odds(part) = below / above, brought from (0, inf) to (0, 1).
    below, above = F.col("draw") * (1 - F.col("part")), (1 - F.col("draw")) * F.col("part")
    rank = below / (below + above)
    open_plan = plan.where("part > 0").select("source", "part", "left")
    ranked = (rows.join(by_source(open_plan, few), same(rows, open_plan)).drop(open_plan["source"])
              .withColumn("rank", rank).withColumn("bin", F.floor(F.col("rank") * BINS)))
    cuts = cut_lineage(take_in_order(ranked, few))
    picks = cut_lineage(fill_gaps(ranked, cuts, few))
    picks = by_source(picks, picks.count() <= SENT_ROWS)
    full = plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    chosen = F.coalesce((F.col("part") > 0) & ((rank <= F.col("upto")) | F.col("pick").isNotNull()), F.lit(False))
    return (sized.join(by_source(full, few), same(sized, full)).drop(full["source"])
            .join(picks, F.col("source").eqNullSafe(F.col("of")) & (F.col("draw") == F.col("pick")), "left")
            .withColumn("copies", F.col("whole") + chosen.cast("long"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*own.columns, "size", "source_size", "target", "copies", "taken")
            .withColumnsRenamed({inner: c for c, inner in taken_names.items()}))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns of ``docs``."""
    mix = mix_sources(docs, **options).where("copies > 0")
    return mix.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*docs.columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
