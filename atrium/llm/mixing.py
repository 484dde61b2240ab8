"""Mix sources to target weights by repeating and thinning whole documents.

Sizes are added up per source, each source's target and repetition rate follow from the totals,
and every document is emitted floor(rate) times plus one more time with a probability equal to
the rate's fraction.  That draw is a hash of the document's id and a seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atrium.llm.staging import WORD, free_name, read_documents, stage

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEEDS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (source, source_size): its ``target`` and repetition ``rate``.

    Sources in code-point order (null last) take the weights in turn.  They share
    ``total_share`` of all sizes by weight; a target stops at ``max_repeats`` times its source's
    size, and what it leaves goes to the others by weight.  With sources ordered by the level at
    which they fill up, running sums give the common level of the rest in one pass.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sizes.withColumn("w", weight).withColumn("full", full).withColumn("fills_at", F.col("full") / F.col("w"))
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(total_share) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    levelled = ranked.withColumn("level", left / F.sum("w").over(rest))
    # The first source that doesn't fill up sets the level for itself and all after it.
    common = F.first(F.when(F.col("level") <= F.col("fills_at"), F.col("level")), ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("full"), F.coalesce(F.col("w") * common, F.col("full")))
    return levelled.withColumn("target", target).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))))
        .otherwise(F.lit(0.0)).alias("rate"))


def _copies(key: Column, seed: Column, rate: Column) -> Column:
    """floor(rate), plus one if the hash draw of ``key`` under ``seed`` falls below the fraction."""
    draw = F.pmod(F.xxhash64(key, seed), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def repetitions(sized: DataFrame, id_col: str, source_col: str, size_col: str, seeds: int = SEEDS, **targets) -> DataFrame:
    """``sized`` with the columns source_size, target and copies (how often the mix holds the row).

    Of ``seeds`` hash seeds, each source uses the one whose draws bring its total nearest to its
    target; all are tried in a single aggregation.  A null source is a source of its own.
    Repeated rows with one id are drawn alike.  Documents without words count as size 0; a
    source of only such documents has target 0 and isn't taken.
    """
    rows = sized.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(size_col).alias("size"))
    plan = stage(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **targets), "targets")
    drawn = rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))).select("p.*", "id", "size")
    taken = [F.sum(F.col("size") * _copies(F.col("id"), F.lit(s), F.col("rate"))).alias(f"s{s}") for s in range(seeds)]
    tried = drawn.groupBy("source", "source_size", "target", "rate").agg(*taken)
    off = F.array_sort(F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed"))
                                 for s in range(seeds)]))
    chosen = stage(tried.select("source", "source_size", "target", "rate", off[0]["seed"].alias("seed")), "seeds")
    names = {c: free_name(sized, c) for c in ("source_size", "target", "copies")}
    return sized.alias("d").join(chosen.alias("p"), F.col(f"d.`{source_col}`").eqNullSafe(F.col("p.source"))).select(
        "d.*", F.col("p.source_size").alias(names["source_size"]), F.col("p.target").alias(names["target"]),
        _copies(F.col(f"d.`{id_col}`"), F.col("p.seed"), F.col("p.rate")).alias(names["copies"]))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                **options) -> DataFrame:
    """``docs`` as the mix holds them: rows left out, once, or repeated; columns unchanged."""
    size = free_name(docs, "_size")
    mixed = repetitions(docs.withColumn(size, word_count(F.col(text_col))), id_col, source_col, size, **options)
    copies = mixed.columns[-1]
    return mixed.filter(F.col(copies) > 0).withColumn(
        copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*[f"`{c}`" for c in docs.columns])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its size, its source's target and the words that the mix takes of it."""
    sized = stage(read_documents(spark, sf_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = repetitions(sized, "doc_id", "source", "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
