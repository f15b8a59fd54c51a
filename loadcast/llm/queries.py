"""Queries that run each operator over a full table in a data directory and reduce large outputs to checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from loadcast.llm import pii, sharding
from loadcast.llm.corpus import read_corpus_table
from loadcast.llm.decontamination import find_leaks, summarise_leaks_per_document
from loadcast.llm.embedding_dedup import cluster_embeddings
from loadcast.llm.html_extraction import extract_main_text
from loadcast.llm.jaccard_join import cluster_by_jaccard
from loadcast.llm.packing import pack_pieces
from loadcast.llm.quality import TextClassifier, fit_classifier
from loadcast.llm.substring_dedup import remove_repeated_words, normalise_whitespace
from loadcast.llm.suffix_dedup import remove_repeated_bytes
from loadcast.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from loadcast.sources.workspace import resolve_output_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of at most 2,048 tokens, each with the CRC-32 of its ``ids``."""
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return pack_pieces(
        tokenize_with_checksums(
            read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def held_out() -> Column:
    """Return whether a document is in the test split, a third of the ids chosen by hash. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_quality_model(documents: DataFrame, data_dir: str) -> TextClassifier:
    """Fit the classifier to the quality labels of the documents that are not held out."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_classifier(documents.filter(~held_out()), labels.filter(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = fit_quality_model(documents, data_dir).score(spark)
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings, linking same-label vectors with cosine similarity >= 0.98, and flag the ones to keep."""
    clusters = cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: span counts by base kind, a base span checksum, all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = read_corpus_table(spark, data_dir, "documents")
    return pii.get_spans_per_document(documents, pii.find_pii(documents)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_PATTERNS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _removed_count() -> Column:
    total = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return total.alias("n_removed")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and return per-document removal counts and a checksum of the remainder."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        _removed_count(),
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains an exact or edited benchmark item, and its best alignment with one."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return summarise_leaks_per_document(
        documents,
        find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark")),
    )


def shard_layout(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a position in 40 size-balanced shards. Rebalances the map stored in ``map_dir`` if given."""
    records = sharding.measure_records(read_corpus_table(spark, data_dir, "documents"))
    return sharding.build_shard_index(
        records,
        sharding.rebalance(records, resolve_output_dir(spark, map_dir), NUM_SHARDS),
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a checksum of the remainder."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        _removed_count(),
        sha2(normalise_whitespace(col("text")), 256).alias("kept_sha256"),
    )
