"""Pack document pieces into training sequences with little padding by solving a cutting-stock problem.

Spark builds a histogram of piece lengths. A linear program over that histogram (see :mod:`loadcast.llm.cutting_stock`)
determines how many sequences use each pattern of lengths. Spark then ranks the pieces of each length, and a piece's
rank alone determines its pattern and sequence. The whole corpus is therefore packed as a single problem, while each
task processes only a small part of it.
"""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from loadcast.llm.cutting_stock import Pattern, plan_patterns
from loadcast.operators.joins import join_large
from loadcast.operators.ordered import with_row_number
from loadcast.sources.workspace import stage

_PLACEMENT_SCHEMA = "units long, places array<struct<first_rank: long, first_sequence: long, per_sequence: long>>"


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048, grain: int = 4) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and the ``offset`` within it to the output of ``tokenize_into_pieces``.

    For planning, each ``length`` is rounded up to a multiple of ``grain``, which limits the linear program to
    ``max_tokens / grain`` constraints; offsets use the actual lengths and leave no gaps. Pieces of the same length are
    ranked by a hash of ``doc_id`` and ``start`` to mix sources. Ties, such as from duplicate rows or null ids, get
    consecutive ranks.

    Raises ``ValueError`` if a length is null or outside 1 to ``max_tokens``. Empty input yields empty output. All other
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    if max_tokens % grain:
        raise ValueError("The grain must divide the sequence length")
    piece = struct("*").alias("piece")
    sort_hash = xxhash64("doc_id", "start", "length").alias("draw")
    rows = pieces.drop("sequence_id", "offset").select(piece, "length", sort_hash)
    rows = stage(rows.withColumn("row", monotonically_increasing_id()))
    piece_sizes = rows.select(
        "row", "length", "draw", ceil(col("length") / grain).alias("units")
    )

    valid_units = when(col("length").between(1, max_tokens), col("units"))
    histogram = dict(piece_sizes.groupBy(valid_units).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {max_tokens} tokens"
        )
    placements = pieces.sparkSession.createDataFrame(
        _plan_to_placements(plan_patterns(histogram, max_tokens // grain)),
        _PLACEMENT_SCHEMA,
    )

    # The plan is small enough to broadcast: a few patterns per distinct length, regardless of the number of pieces.
    ranked = with_row_number(piece_sizes, ["units"], ["draw", "row"], "rank").join(
        broadcast(placements), "units"
    )
    placement = element_at(
        F.filter("places", lambda candidate: candidate.first_rank <= col("rank")), -1
    )
    sequence_id = expr(
        "place.first_sequence + (rank - place.first_rank) DIV place.per_sequence"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("units"), "rank")
    layout = (
        ranked.withColumn("place", placement)
        .withColumn("sequence_id", sequence_id)
        .select(
            "row",
            "sequence_id",
            (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
        )
    )
    return join_large(rows.select("row", "piece"), layout, ["row"]).select(
        "piece.*", "sequence_id", "offset"
    )


def _plan_to_placements(
    plan: dict[Pattern, int],
) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Build ``_PLACEMENT_SCHEMA`` rows that map, for each length, rank ranges to each pattern's range of sequences."""
    placements = defaultdict(list)
    placed_counts = Counter()
    next_sequence_id = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for units, per_sequence in Counter(pattern).items():
            placements[units].append(
                (placed_counts[units] + 1, next_sequence_id, per_sequence)
            )
            placed_counts[units] += per_sequence * n_sequences
        next_sequence_id += n_sequences
    return list(placements.items())


def assemble_sequences(
    packed: DataFrame, pad_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Return one row per sequence from :func:`pack_pieces`, with its token ``ids`` padded to ``max_tokens``.

    ``doc_ids`` and ``lengths`` list the sequence's pieces in order, as required to build attention masks.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(4, "little") * max_tokens)
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            substring(concat(concatenated_ids, padding), 1, 4 * max_tokens).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
