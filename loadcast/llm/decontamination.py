"""Detect benchmark items in training documents, including edited or reworded copies, using seed-and-extend alignment.

1. Count the frequency of each benchmark word across the corpus. At each position of an item, select the shortest
   n-gram that is unlikely to occur by chance as a *seed*.
2. Scan the corpus again to find candidate documents that may contain a seed, and join their seed hits to the items.
3. Align the passage around the hits with the item using word-level Smith-Waterman. Only the alignment score
   determines whether an item has leaked.

Words are lowercased alphanumeric tokens, so matching ignores case, punctuation and whitespace.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    when,
    zeroifnull,
)

from loadcast.llm.corpus import (
    ColumnBatch,
    to_list_array,
    document_key,
    map_batches,
    text_or_empty,
    split_batches_by_bytes,
    join_findings,
)
from loadcast.llm.hashing import (
    HashedWords,
    alphanumeric,
    hash_ngrams_within_texts,
    split_words,
    offsets_to_text_indices,
)
from loadcast.operators.joins import attach, join_large, look_up
from loadcast.sources.workspace import materialize, stage

SEED_NGRAM_SIZES = (3, 5, 8)
MATCH, MISMATCH, GAP = 2, -1, -1

_BLOOM_NUM_HASHES = 6
_MAX_BLOOM_BITS = 1 << 28


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed_bits: float = 32.0,
    min_similarity: float = 0.5,
    min_words: int = 8,
    enough_words: int = 13,
) -> DataFrame:
    """Return one row per document and leaked item. ``benchmark`` must have the columns ``item_id`` and ``text``.

    The output columns are ``doc_id``, its join ``key``, ``item_id``, the best alignment's ``score``, its ``similarity``
    as a fraction of a perfect score, and the aligned word range ``start:end`` in the document. An item has leaked if it
    scores at least as high as ``enough_words`` exact word matches, or if it reaches both ``min_similarity`` and the
    score of ``min_words`` exact matches; items shorter than that must match in full. A seed's words have a joint
    probability of at most ``2 ** -seed_bits``, except that 8-grams always qualify. A seed is not disqualified for
    leaking often or for appearing in many items.

    Null or empty texts and items shorter than three words never match. Long texts are not truncated. Rows with the same
    id and text are reported once, and null ids are reported as null. Score ties are broken by the earliest passage. The
    result is empty if either input is empty. Other columns are ignored.
    """
    texts = documents.select(
        document_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    items = _prepare_benchmark_items(benchmark)
    seeds = _select_rare_seeds(items, texts, seed_bits)
    candidates = _find_candidate_documents(
        texts, _build_bloom_filter(seeds.select("seed"))
    )

    # Hits from the same copy cluster around one diagonal. Pad the passage by half the item length to allow insertions.
    # A seed can belong to any number of items, so avoid skew by distributing hits by position and alignments by item.
    hits = candidates.select("row", inline(arrays_zip("seed", "at")))
    diagonal = col("at") - col("position")
    item_size = col("size")
    passages = (
        attach(hits, seeds, ["seed"], spread=["row", "at"])
        .groupBy("row", "item", "size", floor(diagonal / item_size))
        .agg(F.min(diagonal).alias("low"), F.max(diagonal).alias("high"))
        .selectExpr(
            "row",
            "item",
            "greatest(low - size DIV 2, 0) AS first",
            "high + size + size DIV 2 AS stop",
        )
    )
    passages = join_large(passages, candidates.select("row", "key", "words"), ["row"])
    passages = passages.selectExpr(
        "key", "item", "first", "slice(words, first + 1, stop - first) AS passage"
    )
    pairs = look_up(
        materialize(passages),
        items.select("item", "item_id", "words"),
        ["item"],
        ["key"],
        "inner",
    )
    schema = "key struct<doc_id: long, text_hash: long>, item_id long, size long, score long, start long, end long"
    aligned = map_batches(pairs, _align_pairs, schema).withColumn(
        "similarity", col("score") / (MATCH * item_size)
    )

    score_in_words = col("score") / MATCH
    is_similar = (col("similarity") >= min_similarity) & (
        score_in_words >= least(item_size, lit(min_words))
    )
    best = min_by(
        struct("score", "similarity", "start", "end"),
        struct(-col("score"), "start", "size"),
    )
    leaks = (
        aligned.filter(is_similar | (score_in_words >= enough_words))
        .groupBy("key", "item_id")
        .agg(best.alias("best"))
    )
    return leaks.select("key.doc_id", "key", "item_id", "best.*")


def summarise_leaks_per_document(
    documents: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the top-scoring leak for each input row.

    ``leaks`` is the output of :func:`find_leaks`. Score ties are broken by the smallest ``item_id``. Uncontaminated
    rows have a score and similarity of 0.
    """
    best = min_by(
        struct("item_id", "score", "similarity", "start", "end"),
        struct(-col("score"), "item_id"),
    )
    summary = leaks.groupBy("key").agg(count("*").alias("n_items"), best.alias("best"))
    flagged = attach(
        documents.select(document_key(id_column, text_column)),
        summary,
        ["key"],
        "left",
        ["key"],
        salts=1,
    )
    report = flagged.select(
        "key.doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "best.*"
    )
    return report.fillna(0, ["n_items", "score", "similarity"])


def drop_contaminated(
    documents: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows for which :func:`find_leaks` found no leaks, preserving all columns."""
    contaminated_keys = leaks.select("key", lit(True).alias("leaks")).distinct()
    return (
        join_findings(documents, contaminated_keys, id_column, text_column)
        .filter(isnull("leaks"))
        .select("document.*")
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and the range ``start:end`` that it covers in the passage.

    Each cell packs its score into the high bits and its start position into the low bits, so taking a maximum also
    propagates the start. Gaps within a row are computed as a running maximum, so each row is fully vectorised.
    """
    columns = np.arange(len(passage) + 1)
    score_scale = 1 << 32
    row = columns
    best = columns
    gap_penalties = columns * GAP * score_scale
    for word in item:
        cells = np.maximum(row + GAP * score_scale, columns)
        np.maximum(
            cells[1:],
            row[:-1]
            + np.where(passage == word, MATCH * score_scale, MISMATCH * score_scale),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int((best // score_scale).argmax())
    return *divmod(int(best[end]), score_scale), end


def _split_normalised_words(texts: pa.Array) -> HashedWords:
    return split_words(pc.utf8_lower(texts), alphanumeric)


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return each distinct item with a surrogate key ``item``, its hashed ``words`` and its n-grams per seed size."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in split_batches_by_bytes(batches):
            words = _split_normalised_words(batch["text"])
            sizes = np.diff(words.offsets)
            columns = {
                "item_id": batch["item_id"],
                "words": to_list_array(words.hashes.view(np.int64), sizes),
            }
            for n in SEED_NGRAM_SIZES:
                ngrams, _ = hash_ngrams_within_texts(
                    words.hashes, offsets_to_text_indices(words.offsets), n
                )
                columns[f"grams_{n}"] = to_list_array(
                    ngrams.view(np.int64), np.maximum(sizes - n + 1, 0)
                )
            yield columns

    texts = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text").alias("text")
    ).distinct()
    schema = ", ".join(
        [
            "item_id long, words array<long>",
            *(f"grams_{n} array<long>" for n in SEED_NGRAM_SIZES),
        ]
    )
    return stage(
        map_batches(texts, hash_items, schema).withColumn(
            "item", monotonically_increasing_id()
        )
    )


def _build_bloom_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter from a single-column DataFrame of hashes and return a lookup function for use in tasks.

    The function returns the indices of the values that may be present, with no false negatives. The bits are computed
    in Spark and the broadcast is capped at 32 MB, so the false positive rate rises beyond about 20 million hashes.
    """
    hashes = hashes.toDF("hash")
    n_bits = min(1 << (128 * hashes.count() + 64).bit_length(), _MAX_BLOOM_BITS)
    low = col("hash").bitwiseAND(2**32 - 1)
    high = shiftrightunsigned("hash", 32)
    set_bits = hashes.select(
        explode(
            array(*((low + n * high) % n_bits for n in range(_BLOOM_NUM_HASHES)))
        ).alias("bit")
    )
    bitmasks = (
        set_bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    broadcast_bitset = hashes.sparkSession.sparkContext.broadcast(bitset)

    def find_possible_matches(values: np.ndarray) -> np.ndarray:
        indices = np.arange(len(values))
        for n in range(_BLOOM_NUM_HASHES):
            bit = ((values + n * (values >> 32)) & (n_bits - 1)).view(np.int64)
            remaining = np.flatnonzero(
                broadcast_bitset.value[bit >> 6] >> (bit & 63) & 1
            )
            indices = indices[remaining]
            values = values[remaining]
        return indices

    return find_possible_matches


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, seed_bits: float
) -> DataFrame:
    """Return each ``seed`` with its ``item``, the item's ``size`` in words and the seed's ``position`` in the item."""
    zipped = arrays_zip(
        col("words").alias("word"), *(f"grams_{n}" for n in SEED_NGRAM_SIZES)
    )
    positions = items.select(
        "item", size("words").alias("size"), posexplode(zipped).alias("position", "at")
    )
    positions = positions.select("item", "size", "position", "at.*")
    word_filter = _build_bloom_filter(positions.select("word"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            total_words, matches = 0, [np.empty(0, np.uint64)]
            for chunk in split_batches_by_bytes([batch]):
                hashes = _split_normalised_words(chunk["text"]).hashes
                total_words += len(hashes)
                matches.append(hashes[word_filter(hashes)])
            words, counts = np.unique(
                np.concatenate(matches).view(np.int64), return_counts=True
            )
            yield {"word": words, "count": counts}
            yield {"word": [None], "count": [total_words]}

    counts = map_batches(texts.select("text"), count_words, "word long, count long")
    counts = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    total_words = counts.filter(isnull("word")).agg(F.sum("count")).first()[0] or 0
    # Smooth the total so that a tiny corpus does not make all of its words look common.
    surprisal = log2((total_words + 100_000) / (zeroifnull("count") + 1))

    def ngram_if_rare(n: int) -> Column:
        bits = F.sum(surprisal).over(
            Window.partitionBy("item").orderBy("position").rowsBetween(0, n - 1)
        )
        return when(bits >= seed_bits, col(f"grams_{n}"))

    seed = coalesce(
        *map(ngram_if_rare, SEED_NGRAM_SIZES[:-1]), col(f"grams_{SEED_NGRAM_SIZES[-1]}")
    )
    with_counts = attach(positions, counts.dropna(), ["word"], "left", spread=["item"])
    return materialize(
        with_counts.select("item", "size", "position", seed.alias("seed")).dropna()
    )


def _find_candidate_documents(
    texts: DataFrame, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return the documents that may contain a seed.

    Each has a surrogate key ``row``, its hashed ``words``, and parallel arrays of hits (``seed``) and offsets (``at``).
    """

    def scan_for_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in split_batches_by_bytes(batches):
            words = _split_normalised_words(batch["text"])
            seeds = []
            positions = []
            text_indices = offsets_to_text_indices(words.offsets)
            for n in SEED_NGRAM_SIZES:
                ngrams, starts = hash_ngrams_within_texts(words.hashes, text_indices, n)
                matches = seed_filter(ngrams)
                seeds.append(ngrams[matches].view(np.int64))
                positions.append(starts[matches])
            order = np.argsort(np.concatenate(positions))
            seeds = np.concatenate(seeds)[order]
            positions = np.concatenate(positions)[order]
            matched_rows, counts = np.unique(
                text_indices[positions], return_counts=True
            )
            yield {
                "key": batch["key"].take(matched_rows),
                "words": to_list_array(
                    words.hashes.view(np.int64), np.diff(words.offsets)
                ).take(matched_rows),
                "seed": to_list_array(seeds, counts),
                "at": to_list_array(
                    positions - words.offsets[text_indices[positions]], counts
                ),
            }

    schema = "key struct<doc_id: long, text_hash: long>, words array<long>, seed array<long>, at array<long>"
    return stage(
        map_batches(texts, scan_for_seeds, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        pairs = zip(batch["words"], batch["passage"])
        alignments = [
            smith_waterman(item.values.to_numpy(), passage.values.to_numpy())
            for item, passage in pairs
        ]
        (scores, starts, ends), offsets = (
            np.array(alignments, np.int64).reshape(-1, 3).T,
            batch["first"].to_numpy(),
        )
        columns = {
            "key": batch["key"],
            "item_id": batch["item_id"],
            "size": pc.list_value_length(batch["words"]),
        }
        yield {
            **columns,
            "score": scores,
            "start": offsets + starts,
            "end": offsets + ends,
        }
