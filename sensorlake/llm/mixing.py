"""Source mixing to target weights by systematic sampling, using only DataFrame operations.

Each document has an expected copy count of ``target / source_size``. A running total of these
counts is computed per source from one random offset, and a document is sampled once for each
integer boundary the total crosses at that row. Documents are sorted by size, so short and long
documents are sampled proportionally and each source ends up close to its target.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    nullifzero,
    pmod,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sensorlake.llm.running_totals import salt, with_exclusive_running_total
from sensorlake.operators.joins import join_lookup
from sensorlake.scratch import checkpoint

# Fixed-point scale for expected copy counts, so that totals don't depend on summation order.
_PARTS_PER_COPY = 10**12
_SIZE_CLASSES_PER_DOUBLING = 8
_SOURCE_ROW_BYTES = 256


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("bigint")


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight in ``weights``, falling back to ``default``."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    return get(
        lit([float(weight) for weight in weights]), col("source_no") % len(weights)
    )


def plan_mixture(
    docs: DataFrame,
    size: Column,
    weight: Column,
    *,
    share: float = 1.0,
    most_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct, with ``size, source_size, target, copies``.

    A budget of ``share`` times the total ``size`` is allocated to sources by ``weight``, which must
    be non-negative and may reference ``source`` and its rank ``source_no``. Each target is capped
    at ``most_copies`` times the source's size, and the excess is redistributed by weight.

    Null is treated as a regular source. Documents of null or zero size are never sampled. Duplicate
    rows count as separate documents, and IDs may be null. The plan is deterministic given the rows
    and the seed. ``docs`` is scanned three times and ``size`` is evaluated twice, so materialize
    them first if they are expensive to compute.
    """
    rows_df = docs.select(
        struct("*").alias("doc"),
        col(source_column).alias("source"),
        zeroifnull(size).cast("bigint").alias("size"),
        xxhash64(lit(seed), id_column).alias("draw"),
    )
    sources_df = checkpoint(_index_sources(rows_df))
    n_sources = sources_df.count()
    size_class = floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    bucketed_df = join_lookup(
        rows_df, sources_df, ["source"], row_bytes=_SOURCE_ROW_BYTES, n_rows=n_sources
    )
    # Keep the join key non-nullable, or Spark would recompute each size for a null check.
    bucketed_df = bucketed_df.withColumns(
        {"size_class": zeroifnull(size_class), "salt": salt(col("draw"), col("n_docs"))}
    )

    bucket_keys = ["size_class", "salt"]
    is_nonempty = col("size") > 0
    bucket_stats_df = checkpoint(
        bucketed_df.groupBy("source_no", *bucket_keys).agg(
            F.sum("size").alias("size"), count_if(is_nonempty).alias("n_sized")
        )
    )
    source_sizes_df = bucket_stats_df.groupBy("source_no").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = checkpoint(
        _compute_targets(
            sources_df.join(source_sizes_df, "source_no"), weight, share, most_copies
        )
    )

    def with_expected_copies(df: DataFrame, n_nonempty: Column) -> DataFrame:
        sampling_rate = zeroifnull(try_divide("target", "source_size"))
        scaled_copies = (sampling_rate * _PARTS_PER_COPY).cast(
            "decimal(20,0)"
        ) * n_nonempty
        joined_df = join_lookup(df, targets_df, ["source_no"], n_rows=n_sources)
        return joined_df.withColumn("amount", scaled_copies)

    running_totals_df = with_exclusive_running_total(
        with_expected_copies(bucketed_df, is_nonempty.cast("int")),
        with_expected_copies(bucket_stats_df, col("n_sized")),
        "source_no",
        bucket_keys,
        ["size", "draw"],
    )
    start = col("before") + pmod(xxhash64(lit(seed), "source"), lit(_PARTS_PER_COPY))
    copies = _whole_copies(start + col("amount")) - _whole_copies(start)
    return running_totals_df.select(
        "doc", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mixture_plan(plan: DataFrame) -> DataFrame:
    """Return the documents in ``plan`` with their original columns, repeated ``copies`` times."""
    repeated = explode(array_repeat(lit(True), col("copies").cast("int")))
    return plan.select("doc", repeated).select("doc.*")


def _index_sources(df: DataFrame) -> DataFrame:
    source_no = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    counts_df = df.groupBy("source").agg(count("*").alias("n_docs"))
    return counts_df.withColumn("source_no", source_no)


def _compute_targets(
    sources_df: DataFrame, weight: Column, share: float, most_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling, so that ``target = min(cap, level * weight)``.

    Sources reach their caps in order of ``cap / weight``. Each possible number of capped sources
    gives a lower bound on the level that exhausts the budget, and the largest bound is exact.
    """
    cap = col("source_size") * most_copies
    weight = nullifzero(weight.cast("double"))
    global_window = Window.partitionBy()
    cumulative_window = Window.orderBy(
        asc_nulls_last(col("cap") / col("weight")), "source_no"
    )
    capped_total = F.sum("cap").over(cumulative_window) - col("cap")
    uncapped_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cumulative_window)
        + col("weight")
    )
    budget = F.sum("source_size").over(global_window) * share
    uncapped_target = zeroifnull(F.max("level").over(global_window) * col("weight"))
    return (
        sources_df.withColumns({"cap": cap, "weight": weight})
        .withColumn("level", (budget - capped_total) / uncapped_weight)
        .select(
            "source_no", "source_size", least("cap", uncapped_target).alias("target")
        )
    )


def _whole_copies(scaled_copies: Column) -> Column:
    return call_function("div", scaled_copies, lit(_PARTS_PER_COPY))
