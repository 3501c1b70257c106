"""Pack tokenized documents into as few fixed-size training sequences as possible, using minimum bin slack.

Pieces of equal length are interchangeable, so sequences are planned from a histogram of piece
lengths, which has at most ``capacity`` rows regardless of corpus size. Spark then ranks the
pieces of each length and joins them to the planned placements. Packing is therefore global,
which avoids leaving a partially filled sequence in every partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.llm.expressions import let, record
from weighbridge.llm.tokenizing import ID_TYPE, token_ids
from weighbridge.operators.joins import lookup_join
from weighbridge.session import get_shuffle_partitions
from weighbridge.validation import require_columns, require_unreserved
from weighbridge.workspace import checkpoint, store

# (longest_first, tolerance) arguments for solve_subset_sum, in the order they are tried.
_PACKING_STRATEGIES = ((True, 0), (False, 0), (True, 2), (True, 8), (True, 32))
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "first_sequence",
    "per_sequence",
    "first_offset",
)
_PLACEMENT_SCHEMA = pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
_MIN_SLICES = 256


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` and ``length`` in tokens, and ``ids``.

    Only documents longer than ``capacity`` tokens are split; the first piece may be shorter and
    the rest are full. Null or empty text yields one piece containing ``end_id``. Duplicate rows
    are processed independently, and other columns are ignored regardless of their names.
    """
    require_columns(docs, ["doc_id", "text"])
    bytes_per_token = ID_TYPE.itemsize

    def split_into_pieces(ids):
        n_tokens = (F.length(ids) / bytes_per_token).cast("int")
        ends = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity))
        return F.transform(
            ends,
            lambda end, index: build_piece(
                ids, index, F.greatest(end - capacity, F.lit(0)), end
            ),
        )

    def build_piece(ids, index, start, end):
        piece_tokens = ids.substr(
            start * bytes_per_token + 1, (end - start) * bytes_per_token
        )
        return record(
            piece=index,
            start=start.cast("long"),
            length=(end - start).cast("long"),
            ids=piece_tokens,
        )

    tokenized = docs.select(
        "doc_id", token_ids("text", tokenizer_path, end_id).alias("ids")
    )
    return tokenized.select("doc_id", F.inline(let(F.col("ids"), split_into_pieces)))


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``; pieces are contiguous from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass
    through, and are rejected only if they collide with the two output columns. Pieces of equal length are
    ordered by a hash of id and piece, then by their columns, and are ranked in many independent hash
    buckets (slices). Duplicate pieces are each placed, and empty input yields no sequences.
    """
    require_columns(pieces, ["doc_id", "piece", "length"])
    require_unreserved(pieces.columns, ["sequence_id", "offset"])
    slice_id = F.pmod(
        F.xxhash64("doc_id", "piece"),
        max(get_shuffle_partitions(pieces.sparkSession), _MIN_SLICES),
    )
    bucketed = store(
        pieces.select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            slice_id.alias("slice"),
        )
    )
    slice_counts = checkpoint(bucketed.groupBy("length", "slice").count())
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(slice_counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in counts:
        raise ValueError(f"{counts[None]} piece(s) have no length from 1 to {capacity}")

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("row")) - 1
    )
    ranked = bucketed.join(
        slice_counts.withColumn("earlier", rank_offset), ["length", "slice"]
    ).select("row", "length", (F.col("earlier") + rank_in_slice).alias("rank"))
    placements = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            list(_plan_placements(counts, capacity)), _PLACEMENT_SCHEMA
        )
    )
    packed_row = F.col("row")
    packed_row = packed_row.withField(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    packed_row = packed_row.withField(
        "offset", F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    )
    return (
        lookup_join(ranked, placements, ["length"], "inner", spread_by=["rank"])
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (length combination, sequence count) pairs that cover every piece in ``counts``.

    Each sequence starts with the longest remaining piece and is filled as close to capacity as possible.
    That combination stays optimal until too few pieces of one of its lengths remain, so all its
    repeats are allocated at once.

    Exact fits can exhaust the short pieces too early. If the plan exceeds the lower bound, planning
    is retried with other strategies, including ones that allow a few tokens of extra slack
    (Fleszar and Hindi 2002). The first plan with the fewest sequences is returned.
    """

    def build_plan(
        longest_first: bool, tolerance: int
    ) -> Iterator[tuple[Counter, int]]:
        remaining = [counts.get(length, 0) for length in range(capacity + 1)]
        for longest in range(capacity, 0, -1):
            while remaining[longest]:
                remaining[longest] -= 1
                combination = solve_subset_sum(
                    remaining, capacity - longest, longest_first, tolerance
                )
                remaining[longest] += 1
                combination[longest] += 1
                repeats = min(
                    remaining[length] // n for length, n in combination.items()
                )
                for length, n in combination.items():
                    remaining[length] -= n * repeats
                yield combination, repeats

    lower_bound = -(-sum(length * n for length, n in counts.items()) // capacity)
    plans_by_size = {}
    for strategy in _PACKING_STRATEGIES:
        plan = list(build_plan(*strategy))
        plans_by_size.setdefault(sum(repeats for _, repeats in plan), plan)
        if lower_bound in plans_by_size:
            break
    return plans_by_size[min(plans_by_size)]


def solve_subset_sum(
    available: list[int], max_sum: int, longest_first: bool = True, tolerance: int = 0
) -> Counter:
    """Select lengths with the largest sum up to ``max_sum``, using each at most ``available[length]`` times.

    Reachable sums are tracked in a bitset, where bit ``s`` is set if the sum ``s`` is reachable. Among
    combinations within ``tolerance`` of the best sum, return the one with the longest pieces if
    ``longest_first``, otherwise the one whose shortest piece is longest.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    steps = []
    for length in sorted(
        filter(available.__getitem__, range(1, max_sum + 1)), reverse=not longest_first
    ):
        for _ in range(min(available[length], max_sum // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & sum_mask
    min_sum = max(reachable.bit_length() - 1 - tolerance, 0)
    targets = reachable >> min_sum << min_sum
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if (targets >> length) & prev_reachable and (
            longest_first or not targets & prev_reachable
        ):
            selected[length] += 1
            targets >>= length
    return selected


def _plan_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield one row per length in each combination, mapping a range of piece ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for combination, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, n in sorted(combination.items(), reverse=True):
            yield dict(
                zip(
                    _PLACEMENT_COLUMNS,
                    (length, next_rank[length], n * repeats, sequence_id, n, offset),
                )
            )
            next_rank[length] += n * repeats
            offset += n * length
        sequence_id += repeats
