"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row block key spans score count digest start document others label sequence_id shard _salt a.b".split()


def words(seed, count):
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mé",
        "tur",
        "shi",
        "an",
        "ße",
        "vo",
        "ri",
        "pen",
        "dul",
        "ox",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed, count):
    return " ".join(words(seed, count))


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for i, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(f"edit {seed}", n_edits)
    ):
        tokens[i] = word + "x"
    return " ".join(tokens)


def make_edge_case_rows():
    """Return rows with null, empty and blank text, null and duplicate IDs, a duplicate row, and very long text and words."""
    duplicate_text = make_text("repeated", 80)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (None, None),
        (None, make_text("unnamed", 70)),
        (None, duplicate_text),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, make_text("same id", 60)),
        (-9005, "😀 \u00a0é\x00\u2003 <|endoftext|>  x\x0b"),
        (9006, make_text("long", 40_000)),
        (9007, "".join(words("one word", 5_000))),
    ]


def table(spark, rows, schema):
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(schema.values())
    ]
    df = spark.createDataFrame(pa.table(columns, names=list(schema))).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in schema}
    )


def make_documents_df(spark, rows):
    return table(spark, rows, {"doc_id": pa.int64(), "text": pa.string()})


def assert_rows_equal(actual, expected):
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def brute_force_components(ids, has_edge):
    """Return each row's minimum connected-component ID and its degree. ``has_edge`` takes two row indices."""
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and has_edge(node, other)}
        for node in nodes
    ]
    results = []
    for node in nodes:
        visited, frontier = {node}, {node}
        while (
            frontier := set().union(*(neighbours[other] for other in frontier))
            - visited
        ):
            visited |= frontier
        results.append(
            (
                min((ids[i] for i in visited if ids[i] is not None), default=None),
                len(neighbours[node]),
            )
        )
    return results
