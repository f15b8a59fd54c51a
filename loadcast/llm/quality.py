"""An NBSVM text classifier: an SVM with naive Bayes features (Wang and Manning, "Baselines and Bigrams", 2012).

Each text is represented by hashed binary features: word unigrams and bigrams, and word shape n-grams of length one to
three. A word shape encodes case, trailing punctuation and whether the word repeats the previous one, so it generalises
to unseen words and languages. Features are scaled by their log-count ratio between the classes, and a linear model
with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    xxhash64,
)

from loadcast.llm.corpus import (
    ColumnBatch,
    to_list_array,
    select_id_and_text,
    map_batches,
    text_or_empty,
    split_batches_by_bytes,
)
from loadcast.llm.hashing import (
    HashedWords,
    hash_ngrams_within_texts,
    mix64,
    split_words,
    offsets_to_text_indices,
)
from loadcast.operators.joins import attach
from loadcast.sources.workspace import stage

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

# The first features are text length buckets, one per power of two. Shapes and words hash into separate ranges after
# them, so that the many words of a long text cannot collide with shape features.
_FIRST_SHAPE, _FIRST_WORD = 64, 1 << 15

# Character class of each byte in a word shape: uppercase, digit, any other letter, or the byte itself.
_BYTE_CLASSES = np.frombuffer(
    b"".join(
        (
            b"A"
            if byte.isupper()
            else (
                b"0"
                if byte.isdigit()
                else b"a" if byte.islower() or not byte.isascii() else byte
            )
        )
        for byte in map(int.to_bytes, range(256))
    ),
    np.uint8,
).astype(np.uint64)

# With this slope, a text on the SVM margin scores 0.95 or 0.05.
_SIGMOID_SLOPE = 3.0


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model of fixed size, with a ratio and a weight for each of the ``NUM_FEATURES`` features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return a score from 0 to 1 that increases with the margin of the full text. Scores >= 0.5 predict label 1.

        Null text is scored as empty, and identical texts get identical scores. No other column is read.
        """
        broadcast_model = spark.sparkContext.broadcast((self.ratios, self.weights))
        bias = self.bias

        @arrow_udf("double")
        def classifier_score(texts: pa.Array) -> pa.Array:
            (ratios, weights), margins = broadcast_model.value, [np.empty(0)]
            for batch in split_batches_by_bytes([pa.record_batch({"text": texts})]):
                text_indices, feature_ids = extract_binary_features(batch["text"])
                values = ratios[feature_ids]
                norms = np.sqrt(np.bincount(text_indices, values**2))
                margins.append(
                    np.bincount(text_indices, values * weights[feature_ids])
                    / np.maximum(norms, 1e-12)
                )
            return pa.array(
                0.5
                + 0.5 * np.tanh(_SIGMOID_SLOPE / 2 * (np.concatenate(margins) + bias))
            )

        return classifier_score(text_or_empty(text_column))


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature id) pairs as two arrays. Every text has at least one feature."""
    words = split_words(texts)
    text_indices = offsets_to_text_indices(words.offsets).astype(np.int64)
    keys = [np.arange(len(texts)) << FEATURE_BITS | np.frexp(np.diff(words.offsets))[1]]
    for hashes, max_n, start, stop in (
        (_hash_word_shapes(words, text_indices), 3, _FIRST_SHAPE, _FIRST_WORD),
        (words.hashes, 2, _FIRST_WORD, NUM_FEATURES),
    ):
        for n in range(1, max_n + 1):
            ngrams, positions = hash_ngrams_within_texts(hashes, text_indices, n)
            keys.append(
                (text_indices[positions] << FEATURE_BITS)
                + start
                + ((ngrams >> 32) * (stop - start) >> 32).view(np.int64)
            )
    pairs = np.sort(
        np.concatenate(keys).astype(np.min_scalar_type(len(texts) << FEATURE_BITS))
    )
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])].astype(np.int64)
    return pairs >> FEATURE_BITS, pairs & (NUM_FEATURES - 1)


def _hash_word_shapes(words: HashedWords, text_indices: np.ndarray) -> np.ndarray:
    shapes = (
        _BYTE_CLASSES[words.data[words.starts]] << 16
        | _BYTE_CLASSES[words.data[words.ends - 1]] << 8
    )
    shapes[1:] |= (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return mix64(shapes)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    cost: float = 1.0,
    sample_rows: int = 20_000,
    sample_features: int = 12_000_000,
) -> TextClassifier:
    """Train a classifier to predict a 0/1 column of ``labels`` from the text of ``documents``, joined on id.

    Spark computes the log-count ratios over all labelled rows. The SVM, whose hinge loss is weighted by ``cost``, is
    fitted on a hash-based sample of at most ``sample_rows`` texts and ``sample_features`` active features in total.
    The model does not depend on row order or partitioning.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are dropped. Duplicate labels count once, but
    every row of a duplicated document counts towards the ratios. Null text is treated as empty. With no labelled rows
    every score is 0.5; with a single class, that class is always predicted. Other columns are ignored.
    """
    label = col(label_column).cast("int")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(col(id_column).cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    texts = select_id_and_text(documents, id_column, text_column)
    labelled = attach(texts, consistent_labels, ["doc_id"], spread=["doc_id"], salts=1)
    counts_df = stage(
        map_batches(
            _prepare_examples(labelled),
            _count_features,
            "draw long, cell int, count long",
        )
    )

    counts = _collect_class_counts(counts_df)
    if not counts.any(axis=1).all():
        return TextClassifier(
            np.zeros(NUM_FEATURES),
            np.zeros(NUM_FEATURES),
            float(counts[1].any()) - float(counts[0].any()),
        )
    # Smooth each class in proportion to its size, so that a feature seen in neither class has a log-count ratio of 0.
    frequencies = (
        counts / counts.sum(axis=1, keepdims=True) + 1 / counts.sum(axis=1).min()
    )
    ratios = np.log(frequencies[1] / frequencies[0])
    examples, targets = _sample_examples(texts, counts_df, sample_rows, sample_features)
    return TextClassifier(
        ratios, *dual_coordinate_descent(examples, targets, ratios, cost)
    )


def _prepare_examples(labelled: DataFrame) -> DataFrame:
    return labelled.select("text", "label", xxhash64("text", "label").alias("draw"))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield each text's feature count by ``draw`` (sampling hash), then row counts by ``cell`` (class, feature).

    The features are larger than the texts, so they are aggregated within the task and only the counts are emitted.
    """
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    for batch in split_batches_by_bytes(batches):
        text_indices, feature_ids = extract_binary_features(batch["text"])
        np.add.at(
            counts,
            batch["label"].to_numpy()[text_indices] * NUM_FEATURES + feature_ids,
            1,
        )
        yield {
            "draw": batch["draw"],
            "cell": pa.nulls(len(batch)),
            "count": np.bincount(text_indices),
        }
    cells = np.flatnonzero(counts)
    yield {"draw": pa.nulls(len(cells)), "cell": cells, "count": counts[cells]}


def _collect_class_counts(counts_df: DataFrame) -> np.ndarray:
    """Return the document frequency of each feature in each class."""
    totals = (
        counts_df.filter(isnotnull("cell"))
        .groupBy("cell")
        .agg(F.sum("count").alias("rows"))
        .toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["rows"].to_numpy(), 2 * NUM_FEATURES
    ).reshape(2, NUM_FEATURES)


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in split_batches_by_bytes(batches):
        text_indices, feature_ids = extract_binary_features(batch["text"])
        features = to_list_array(
            feature_ids.astype(np.int32), np.bincount(text_indices)
        )
        yield {"draw": batch["draw"], "label": batch["label"], "features": features}


def _sample_examples(
    texts: DataFrame, counts_df: DataFrame, max_rows: int, max_features: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the features and -1/+1 targets of the distinct examples with the lowest hashes, up to both limits."""
    lowest_hashes = (
        counts_df.filter(isnotnull("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample_size = max(
        1,
        np.count_nonzero(np.cumsum(lowest_hashes["count"].to_numpy()) <= max_features),
    )
    # The hash covers both text and label, so broadcasting at most ``max_rows`` hashes avoids rejoining the labels.
    sample_hashes = broadcast(
        texts.sparkSession.createDataFrame(
            lowest_hashes.select(["draw"]).slice(0, sample_size)
        )
    )
    candidates = _prepare_examples(texts.withColumn("label", explode(lit([0, 1]))))
    sample_df = candidates.join(sample_hashes, "draw", "left_semi").dropDuplicates(
        ["draw"]
    )
    sample_table = map_batches(
        sample_df, _featurise, "draw long, label int, features array<int>"
    ).toArrow()
    order = np.argsort(sample_table["draw"].to_numpy())
    examples = [features.values.to_numpy() for features in sample_table["features"]]
    return [examples[i] for i in order], sample_table["label"].to_numpy()[
        order
    ] * 2.0 - 1


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    targets: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|weights|² + bias²) / 2 + cost * hinge loss``.

    Each example is an array of feature ids. Feature values are taken from ``ratios`` and L2-normalised so that long
    texts do not dominate.
    """
    scales = [
        1 / max(np.sqrt(np.square(ratios[features]).sum()), 1e-12)
        for features in examples
    ]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            features = examples[i].astype(np.intp)
            values = ratios[features] * scales[i]
            gradient = targets[i] * ((weights[features] * values).sum() + bias) - 1
            # Including the constant bias feature, an example's squared norm is 2.
            step = min(max(duals[i] - gradient / 2, 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * targets[i] * values
                bias += step * targets[i]
                max_step = max(max_step, abs(step))
        if 2 * max_step < tolerance:
            break
    return weights, float(bias)
