"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All but the last preserve
the input columns, including extra columns with any name. Rows with null ids and duplicate rows are valid input, null
texts are treated as empty, long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadcast.llm.corpus import read_corpus_table
from loadcast.llm.decontamination import drop_contaminated, find_leaks
from loadcast.llm.jaccard_join import drop_near_duplicates
from loadcast.llm.packing import pack_pieces
from loadcast.llm.pii import find_pii, redact
from loadcast.llm.queries import tokenize_with_checksums, fit_quality_model
from loadcast.sources.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Keep all rows if it has no labels."""
    return docs.filter(fit_quality_model(docs, sf_dir).score(spark) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    return redact(docs, find_pii(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its ``offset`` in a 2,048-token sequence."""
    packed = pack_pieces(tokenize_with_checksums(docs))
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written to shared storage and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
