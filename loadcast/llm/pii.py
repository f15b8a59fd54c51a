"""Detect PII with fixed rules, then bootstrap further identifiers from the contexts of the matches, all in Spark SQL.

1. *Seeds* are the emails, IP addresses, card and phone numbers that pass the rules, explicit credentials, and any
   known identifiers. *Candidates* are all other tokens that look like an identifier.
2. Each mention yields context *patterns*: the one or two words before it, and the two words after it.
3. A pattern qualifies as a *cue* only if a sufficient share of its occurrences in the corpus are next to an identifier.
   This excludes "the ...", which precedes many identifiers only because it is so common.
4. Patterns and distinct values form a bipartite graph. Each iteration scores patterns from the scores of their values,
   and candidates by their best pattern. High-confidence patterns discover values, which support further patterns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_remove,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    split,
    stack,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from loadcast.llm.corpus import document_key, text_or_empty, join_findings
from loadcast.operators.joins import attach, join_large, look_up, prefilter_by_keys
from loadcast.sources.workspace import materialize

# Regexes for the four base kinds. Possessive quantifiers and lookbehinds do not change the leftmost matches, but keep
# matching linear in time and avoid deep recursion on long runs of letters or digits.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
PII_KINDS = (*BASE_PATTERNS, DISCOVERED_KIND)

# A candidate is an explicit credential if it matches a published access key format or is assigned to a secret name.
_ACCESS_KEY_PATTERN = (
    r"^(?:A[KS]IA[0-9A-Z]{16}|gh[opsu]_\w{36}|[rs]k_live_\w{24,}|xox[bp]-[\w-]{24,})$"
)
_SECRET_NAME_PATTERN = r"(?<!\p{L})(?i:password|passwd|secret|token|(?:access|api|secret)[ _-]?key)[\"']? ?[:=] ?[\"']?"

# A secret may contain any symbol. It extends to its closing quote, or else to whitespace, minus trailing punctuation.
_SECRET_VALUE_PATTERN = (
    rf"(?<=[:=][ \"']{{0,2}})(?<={_SECRET_NAME_PATTERN})"
    r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|(?:(?<==[ \"']{0,2})|(?=\S{0,64}[0-9_@]))[^\s\"']*[^\s\"'.,;)])"
)

# Any other candidate is an alphanumeric token, optionally joined by single separators. It must contain a digit, an
# underscore or an at sign, start with an access key prefix, or follow an equals sign.
_TOKEN_PATTERN = (
    r"(?:(?=(?:[\p{L}./+-]{0,64}+|(?:\p{L}++[./+-]?+)++)[0-9_@]|A[KS]IA)|(?<==[ \"']{0,2}))"
    r"@?+[\p{L}\p{N}_]++(?:[./+@-][\p{L}\p{N}_]++)*+"
)

# Candidates never start inside a token, which keeps matching linear in time. Java lookbehinds step by whole code points
# only if the regex itself contains a non-BMP character.
_NON_BMP_LETTER = "\U00010000"
_CANDIDATE_PATTERN = rf"(?<![\p{{L}}\p{{N}}_@])(?<![\p{{L}}\p{{N}}{_NON_BMP_LETTER}][./+-])(?:{_SECRET_VALUE_PATTERN}|{_TOKEN_PATTERN})"
_MIN_CANDIDATE_CHARS = 6

# Longer values are compared by digest to keep the graph's rows small.
_MAX_UNHASHED_CHARS = 128

_CONTEXT_CHARS = 64
_WORD_SEPARATOR_PATTERN = r"\P{L}++"

# Weight of an unlabelled value as evidence against a pattern; a known negative example has weight 1.
_CONFIDENCE_SMOOTHING = 0.1

_SPANS_PER_CHUNK = 256


def find_pii(
    documents: DataFrame,
    known_identifiers: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_cue_share: float = 0.2,
) -> DataFrame:
    """Return the join ``key`` and the ``spans`` (``kind``, ``start``, ``end``) of each document that contains PII.

    Offsets are in code points, end exclusive. Spans are sorted by start, then in ``PII_KINDS`` order. Base spans are
    the leftmost matches of each regex that pass validation; spans of different kinds may overlap. A discovered value is
    flagged wherever it occurs, except inside a base span. ``known_identifiers`` is a single column of values that are
    flagged and also used as seeds. The same applies to credentials, but only where they are explicit, so that a single
    ``password=example`` does not flag that word across the corpus. Such secrets are flagged in full if they have at
    least six characters, whatever symbols they contain. Numbers formatted like an IP address or a card that fail
    validation are negative examples and are never flagged.

    Null and empty texts have no spans, and long texts are scanned in full. Null ids are valid keys. Duplicate rows
    share a key, and each value counts once in the graph regardless of its frequency. Empty input yields empty output.
    Other columns are ignored.
    """
    texts = documents.select(
        document_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    mentions = _extract_mentions(texts)
    if known_identifiers is not None:
        known_values = (
            known_identifiers.toDF("value")
            .select(_hash_long_value())
            .distinct()
            .withColumn("listed", lit(True))
        )
        mentions = attach(mentions, known_values, ["value"], "left", spread=["key"])
        mentions = mentions.withColumn("is_seed", coalesce("is_seed", "listed")).drop(
            "listed"
        )
    mentions = materialize(mentions)

    discovered = _bootstrap_identifiers(
        _build_cue_edges(mentions, texts, min_cue_share), iterations, min_confidence
    )
    discovered_mentions = attach(
        mentions.filter(isnull("is_seed")),
        discovered.select("value"),
        ["value"],
        spread=["key"],
    )
    pii_mentions = mentions.filter("is_seed").unionByName(discovered_mentions)
    sorted_spans = array_sort(collect_list(struct("start", "kind", "end")))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            lit([*PII_KINDS])[span.kind].alias("kind"), *_span_bounds(span)
        ),
    )
    return pii_mentions.groupBy("key").agg(spans.alias("spans"))


def get_spans_per_document(
    documents: DataFrame,
    findings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``spans`` from :func:`find_pii`, with an empty array if it has none."""
    keys = documents.select(document_key(id_column, text_column))
    joined = attach(keys, findings, ["key"], "left", spread=["key"], salts=1)
    return joined.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def redact(
    documents: DataFrame,
    findings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each span from :func:`find_pii` with a tag such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged under the tag of the first. Texts without spans, including nulls, are unchanged.
    """
    text = col("document")[text_column]
    document = col("document").withField(
        f"`{text_column}`", coalesce(_replace_spans_with_tags(text, col("spans")), text)
    )
    return (
        join_findings(documents, findings, id_column, text_column)
        .select(document.alias("row"))
        .select("row.*")
    )


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Return the text with its sorted spans replaced by tags, or null if there are no spans.

    Seeking in or appending to a string is linear in its length, so the text is sliced once per chunk of spans and each
    span is replaced within its chunk's excerpt.
    """

    def make_state(offset: Column, output: Column, *extra_fields: Column) -> Column:
        return struct(offset.alias("upto"), output.alias("text"), *extra_fields)

    def replace_chunk(acc: Column, chunk: Column) -> Column:
        def replace_span(chunk_acc: Column, span: Column) -> Column:
            gap = chunk_acc.excerpt.substr(
                chunk_acc.upto - acc.upto + 1, span.start - chunk_acc.upto
            )
            tagged = when(
                span.start >= chunk_acc.upto, format_string("%s[%S]", gap, span.kind)
            ).otherwise("")
            return make_state(
                greatest(chunk_acc.upto, span.end),
                concat(chunk_acc.text, tagged),
                chunk_acc.excerpt.alias("excerpt"),
            )

        excerpt = text.substr(acc.upto + 1, array_max(chunk.end) - acc.upto).alias(
            "excerpt"
        )
        initial_chunk_state = make_state(acc.upto, lit(""), excerpt)
        return aggregate(
            chunk,
            initial_chunk_state,
            replace_span,
            lambda chunk_acc: make_state(
                chunk_acc.upto, concat(acc.text, chunk_acc.text)
            ),
        )

    chunk_starts = when(
        size(spans) > 0, sequence(lit(1), size(spans), lit(_SPANS_PER_CHUNK))
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice(spans, start, _SPANS_PER_CHUNK)
    )
    initial_state = make_state(lit(0).cast("long"), lit(""))
    return aggregate(
        chunks,
        initial_state,
        replace_chunk,
        lambda acc: concat(acc.text, substr(text, acc.upto + 1)),
    )


def _span_bounds(span: Column) -> tuple[Column, Column]:
    return span.start.alias("start"), span.end.alias("end")


def _hash_long_value() -> Column:
    """Replace a long ``value`` with its digest, prefixed with a newline so that it cannot collide with any match."""
    value = col("value").cast("string")
    digest = concat(lit("\n"), sha2(value, 256))
    return (
        when(length(value) > _MAX_UNHASHED_CHARS, digest)
        .otherwise(value)
        .alias("value")
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(digits), lit("[0-9]"), 0), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return every regex match with its ``kind`` (an index into ``PII_KINDS``), offsets and surrounding context.

    The gaps between matches provide both the contexts and, through a running sum, the offsets. A match is ``announced``
    if it is assigned to a secret name, which may itself be the previous match.
    """
    matches_by_kind = array(
        *(
            struct(
                regexp_extract_all("text", lit(regex), 0).alias("values"),
                split("text", regex).alias("gaps"),
            )
            for regex in (*BASE_PATTERNS.values(), _CANDIDATE_PATTERN)
        )
    )
    n_matches = size("form.values")
    gaps = (
        F.slice("form.gaps", 1, n_matches).alias("before"),
        F.slice("form.gaps", 2, n_matches).alias("after"),
    )
    matches = (
        texts.filter(col("text").rlike("[0-9_@=]|A[KS]IA|: ?[\"']"))
        .select("key", posexplode(matches_by_kind).alias("kind", "form"))
        .select(
            "key",
            "kind",
            posexplode(arrays_zip(col("form.values").alias("value"), *gaps)).alias(
                "n", "at"
            ),
        )
        .select(
            "key",
            "kind",
            "n",
            "at.value",
            (length("at.before") + length("at.value")).alias("advance"),
            right("at.before", lit(_CONTEXT_CHARS)).alias("before"),
            left("at.after", lit(_CONTEXT_CHARS)).alias("after"),
        )
    )
    deduplicated = matches.groupBy(*matches.columns).agg(count("*").alias("copies"))
    match_window = Window.partitionBy("key", "kind").orderBy("n")
    left_context = right(
        concat_ws("", lag("value").over(match_window), "before"), lit(_CONTEXT_CHARS)
    )
    follows_secret_name = left_context.rlike(rf"{_SECRET_NAME_PATTERN}\z")
    with_end_offsets = deduplicated.withColumns(
        {"end": F.sum("advance").over(match_window), "announced": follows_secret_name}
    )
    return with_end_offsets.withColumn("start", col("end") - length("value")).drop(
        "n", "advance"
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return mentions labelled by ``is_seed``: true for seeds, false for negative examples and null for candidates."""
    is_kind = {kind: col("kind") == index for index, kind in enumerate(PII_KINDS)}
    digits = regexp_replace("value", "[^0-9]", "")
    n_chars = length("value")
    has_valid_length = (
        when(is_kind["card"], length(digits).between(14, 19))
        .when(is_kind["phone"], length(digits).between(10, 15))
        .when(is_kind[DISCOVERED_KIND], n_chars >= _MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )
    is_seed = (
        when(
            is_kind["ip"],
            forall(split("value", r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(is_kind["card"], _passes_luhn(digits))
        .when(
            ~is_kind[DISCOVERED_KIND]
            | col("value").rlike(_ACCESS_KEY_PATTERN)
            | col("announced"),
            True,
        )
    )
    document_window = Window.partitionBy("key").orderBy("start", "kind")
    max_base_span_end = F.max(when(~is_kind[DISCOVERED_KIND], col("end"))).over(
        document_window
    )
    return (
        _extract_matches(texts)
        .filter(has_valid_length)
        .withColumns({"is_seed": is_seed, "covered_to": zeroifnull(max_base_span_end)})
        .filter(~is_kind[DISCOVERED_KIND] | (col("end") > col("covered_to")))
        .drop("covered_to", "announced")
        .withColumn("value", _hash_long_value())
    )


def _split_words(column_name: str) -> Column:
    return array_remove(split(lower(column_name), _WORD_SEPARATOR_PATTERN), "")


def _build_cue_edges(
    mentions: DataFrame, texts: DataFrame, min_cue_share: float
) -> DataFrame:
    """Return the graph's edges: each cue ``pattern`` paired with each adjacent ``value`` and its ``is_seed`` label."""
    contexts = mentions.select(
        "value",
        "is_seed",
        "copies",
        reverse(_split_words("before")).alias("before"),
        _split_words("after").alias("after"),
    )

    def build_pattern(side: str, *positions: int) -> Column:
        phrase = xxhash64(*(get(side, position) for position in positions))
        return when(
            size(side) >= len(positions),
            struct(lit(side).alias("side"), phrase.alias("phrase")),
        )

    patterns = array_compact(
        array(
            build_pattern("before", 0),
            build_pattern("before", 1, 0),
            build_pattern("after", 0, 1),
        )
    )
    edges = materialize(
        contexts.withColumn("pattern", explode(patterns))
        .groupBy("pattern", "value")
        .agg(F.max("is_seed").alias("is_seed"), F.sum("copies").alias("mentions"))
    )
    # A pattern can discover a value only if it has a candidate and at least one other value to support it.
    eligible_patterns = materialize(
        edges.groupBy("pattern")
        .agg(
            F.sum("mentions").alias("mentions"),
            count("*").alias("values"),
            count("is_seed").alias("settled"),
        )
        .filter("values > 1 AND values > settled")
        .select("pattern", "pattern.phrase", "mentions")
    )
    pattern_counts = join_large(
        eligible_patterns,
        _count_phrases(texts, eligible_patterns.select("phrase")),
        ["phrase"],
    )
    cues = pattern_counts.filter(
        col("mentions") >= min_cue_share * col("count")
    ).select("pattern")
    return materialize(
        attach(edges.drop("mentions"), cues, ["pattern"], spread=["value"])
    )


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the occurrences of the given unigrams and bigrams across the whole corpus."""
    words = texts.select(explode(array(_split_words("text"))).alias("word"))
    bigrams = words.select(
        inline(arrays_zip("word", F.slice("word", 2, size("word")).alias("next")))
    )
    ngram_hashes = bigrams.select(
        stack(
            lit(2), xxhash64("word"), when(isnotnull("next"), xxhash64("word", "next"))
        )
    )
    return (
        prefilter_by_keys(ngram_hashes.toDF("phrase").dropna(), phrases)
        .groupBy("phrase")
        .count()
    )


def _bootstrap_identifiers(
    edges: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """Return the discovered values with their ``score``.

    A pattern's confidence is ``support / (support + penalty + 1)``. Seeds add 1 to the support and discovered values
    add their score. Negative examples add 1 to the penalty and other values add a small amount. The extra 1 guards
    against chance co-occurrences.
    """
    candidate_edges = edges.filter(isnull("is_seed"))
    discovered = edges.sparkSession.createDataFrame([], "value string, score double")
    n_discovered = 0
    for _ in range(iterations):
        scored_edges = (
            look_up(edges, discovered, ["value"], ["pattern"])
            if n_discovered
            else edges.withColumn("score", lit(0.0))
        )
        support = coalesce(col("is_seed").cast("double"), "score", lit(0.0))
        penalty = coalesce(
            (~col("is_seed")).cast("double"), _CONFIDENCE_SMOOTHING * (1 - support)
        )
        confident_patterns = (
            scored_edges.groupBy("pattern")
            .agg((F.sum(support) / (F.sum(support + penalty) + 1)).alias("confidence"))
            .filter(col("confidence") >= min_confidence)
        )
        accepted_edges = attach(
            candidate_edges, confident_patterns, ["pattern"], spread=["value"]
        )
        discovered = materialize(
            accepted_edges.groupBy("value").agg(F.max("confidence").alias("score"))
        )
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return discovered
