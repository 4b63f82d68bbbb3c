"""Pack document pieces into as few training sequences as possible with best-two-fit bin packing.

A sequence is filled greedily with the longest pieces that fit. If a gap remains, its shortest piece
is swapped for the two unpacked pieces that best fill the freed space, provided the gap shrinks.

Pieces of equal length are interchangeable, so the algorithm runs on a length histogram whose size
is bounded by the capacity. The result matches packing all pieces on a single machine. Each piece
is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sensorlake.llm.frames import materialize
from sensorlake.llm.running_totals import salt, with_exclusive_running_total
from sensorlake.sources.tables import local_table

_SLOT_SCHEMA = (
    "slot_length bigint, first_rank bigint, n_slots bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint"
)


def pack_pieces(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, replacing any columns with those names.

    Each ``length`` must be between 1 and ``capacity``. Pieces in a sequence are contiguous from
    offset 0. The hash of ``keys`` determines slot assignment among pieces of equal length; keys
    may be null or duplicated. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    length = col("length")
    rows = materialize(pieces).select(
        struct("*").alias("piece"), length, xxhash64(*keys).alias("draw")
    )
    counts = dict(
        rows.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    counts.pop(capacity, None)
    layouts = list(best_two_fit(counts, capacity))

    # Both broadcast tables have only a few rows per length, regardless of the number of pieces.
    histogram = broadcast(
        local_table(spark, counts.items(), "length bigint, n_pieces bigint")
    )
    slots = broadcast(local_table(spark, _assign_slots(layouts), _SLOT_SCHEMA))
    salted = rows.where(length < capacity).join(histogram, "length")
    salted = salted.withColumn("salt", salt(col("draw"), col("n_pieces")))
    bucket_totals = salted.groupBy("length", "salt").agg(count("*").alias("amount"))
    with_amount = salted.withColumn("amount", lit(1))
    ranked = with_exclusive_running_total(
        with_amount, bucket_totals, "length", ["salt"], ["draw"]
    )
    idx = col("before") - col("first_rank")
    per_sequence = col("per_sequence")
    join_condition = (
        (length == col("slot_length")) & (idx >= 0) & (idx < col("n_slots"))
    )
    short_pieces = ranked.join(slots, join_condition).select(
        "piece",
        (col("first_sequence") + call_function("div", idx, per_sequence)).alias(
            "sequence_id"
        ),
        (col("first_offset") + idx % per_sequence * length).alias("offset"),
    )

    # A full-length piece fills a whole sequence, so it needs no shuffle.
    full_sequence_id = monotonically_increasing_id() + sum(
        repeats for _, repeats in layouts
    )
    full_pieces = rows.where(length == capacity).select(
        "piece", full_sequence_id, lit(0)
    )
    packed_piece = col("piece").withField("sequence_id", col("sequence_id"))
    packed_piece = packed_piece.withField("offset", col("offset"))
    return (
        short_pieces.union(full_pieces)
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and piece start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
            "pieces.offset",
        )
        .toDF("sequence_id", "ids", "offsets")
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each sequence layout (piece counts by length) and the number of sequences using it."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    lengths = np.flatnonzero(remaining)
    while len(lengths):
        greedy, gap = _fill_greedily(lengths, remaining, capacity)
        layout = needed = greedy
        if (
            gap
            and greedy.total() > 1
            and (pair := _find_better_pair(lengths, remaining, greedy, gap))
        ):
            needed = greedy + Counter(pair)
            layout = needed - Counter([min(greedy)])
        # The layout repeats as long as all pieces involved in choosing it are still available.
        repeats = min(
            int(remaining[size] - needed[size]) // n + 1 for size, n in layout.items()
        )
        yield layout, repeats
        remaining[list(layout)] -= repeats * np.array(list(layout.values()))
        lengths = lengths[remaining[lengths] > 0]


def _fill_greedily(
    lengths: np.ndarray, remaining: np.ndarray, gap: int
) -> tuple[Counter, int]:
    """Repeatedly select the longest piece that fits; return the selection and the leftover gap."""
    selected, n_eligible = Counter(), len(lengths)
    while n_eligible := int(np.searchsorted(lengths[:n_eligible], gap, "right")):
        n_eligible -= 1
        size = int(lengths[n_eligible])
        selected[size] = min(int(remaining[size]), gap // size)
        gap -= selected[size] * size
    return selected, gap


def _find_better_pair(
    lengths: np.ndarray, remaining: np.ndarray, selected: Counter, gap: int
) -> list[int]:
    """Find the best two unpacked pieces to replace the shortest selected one, if any fit better.

    Ties go to the most evenly sized pair, which saves the shortest pieces for later gaps.
    """
    shortest = min(selected)
    available = remaining[lengths]
    available[np.searchsorted(lengths, list(selected))] -= list(selected.values())
    candidates = np.repeat(lengths, np.minimum(available, 2))
    partner_idx = np.searchsorted(candidates, shortest + gap - candidates, "right") - 1
    smaller_idx = np.flatnonzero(partner_idx > np.arange(len(candidates)))[::-1]
    totals = candidates[smaller_idx] + candidates[partner_idx[smaller_idx]]
    if totals.max(initial=0) <= shortest:
        return []
    best_idx = smaller_idx[totals.argmax()]
    return [int(candidates[best_idx]), int(candidates[partner_idx[best_idx]])]


def _assign_slots(layouts: list[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield one row per layout and length, mapping a range of ranks to sequences and offsets."""
    next_rank, next_sequence = Counter(), 0
    for layout, repeats in layouts:
        offset = 0
        for size, n in sorted(layout.items(), reverse=True):
            yield size, next_rank[size], n * repeats, n, next_sequence, offset
            next_rank[size] += n * repeats
            offset += n * size
        next_sequence += repeats
