"""Extract the main text of web pages using a minimum cut over each page's block graph.

A classifier assigns each block its log-odds of being content, based on its text features and the page zone it belongs
to. These are the capacities to the source (content) or the sink (boilerplate). Consecutive and sibling blocks are
connected by edges, weighted by their proximity in the DOM tree. The minimum cut is the lowest-cost labelling, so a
short line or a single link inside an article is kept, while a long sentence surrounded by menus is dropped.

The classifier is weakly supervised by the pages themselves: many identify their zones in their markup, and Spark counts
the blocks in those zones per feature bin.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, xxhash64

from loadcast.llm.corpus import ColumnBatch, map_batches, text_or_empty
from loadcast.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_blocks
from loadcast.llm.min_cut import minimum_cut

# Log-odds added to a block according to its zone. The main zone is "article" if the markup declares one, and otherwise
# "likeliest", the most likely container of the main text. "furniture" is boilerplate such as menus and sidebars.
ZONE_LOG_ODDS = {
    "article": 3.0,
    "likeliest": 2.5,
    "beside_likeliest": -3.5,
    "beside_article": -5.0,
    "furniture": -12.0,
}

# A block's feature bin combines its length bucket, its link density bucket, and whether it ends a sentence.
_FEATURE_BIN_SHAPE = (6, 3, 2)
_SENTENCE_TERMINATORS = tuple('.!?…。"”')

# The prior log-odds of each feature bin, and the weight of the prior as a number of blocks.
_PRIOR_LOG_ODDS = np.fromfunction(
    lambda length_bin, link_bin, ends_sentence: 0.6 * length_bin
    - 2.2 * link_bin
    + 0.7 * ends_sentence
    - 1.2,
    _FEATURE_BIN_SHAPE,
).ravel()
_PRIOR_PSEUDOCOUNT = 200

# Labels are noisy, since articles contain link lists and boilerplate contains prose. Clip the fitted log-odds so that a
# link-heavy block is kept only with support from its neighbours, and no other text feature outweighs a block's zone.
_HIGH_LINK_DENSITY_MASK = np.indices(_FEATURE_BIN_SHAPE)[1].ravel() == 2
_LEAST_ODDS = np.where(_HIGH_LINK_DENSITY_MASK, -4.0, -1.5)
_MOST_ODDS = np.where(_HIGH_LINK_DENSITY_MASK, -3.5, 2.0)

# Elements that structure part of a larger text rather than contain a standalone one.
_TEXT_CONTAINER_TAGS = {"blockquote", "dl", "ol", "section", "ul"}

_CAPACITY_SCALE = 1000


def fit_block_classifier(
    pages: DataFrame, html_column: str = "html", sample_pages: int = 10_000
) -> list[float]:
    """Fit the content log-odds of each feature bin on a hash-based sample of about ``sample_pages`` pages.

    Blocks inside a declared article are positive examples, and blocks inside declared boilerplate are negative ones.
    Bins with few examples (all bins, if the input is empty) stay close to the prior.
    """

    def count_feature_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        counts = {
            zone: np.zeros(len(_PRIOR_LOG_ODDS), np.int64)
            for zone in ("article", "furniture")
        }
        for html in (html for batch in batches for html in batch["html"]):
            blocks, elements = parse_blocks(html.as_py())
            for block, zone in zip(blocks, _assign_zones(blocks, elements)):
                if zone in counts:
                    counts[zone][_get_feature_bin(block)] += 1
        yield {"look": np.arange(len(_PRIOR_LOG_ODDS)), **counts}

    sample_modulus = max(1, math.ceil(pages.count() / sample_pages))
    sample = pages.select(text_or_empty(html_column).alias("html")).filter(
        xxhash64("html") % sample_modulus == 0
    )
    bin_counts = map_batches(
        sample, count_feature_bins, "look long, article long, furniture long"
    )
    content_counts = _PRIOR_PSEUDOCOUNT / (1 + np.exp(-_PRIOR_LOG_ODDS))
    boilerplate_counts = _PRIOR_PSEUDOCOUNT - content_counts
    for feature_bin, n_content, n_boilerplate in (
        bin_counts.groupBy("look").sum("article", "furniture").collect()
    ):
        content_counts[feature_bin] += n_content
        boilerplate_counts[feature_bin] += n_boilerplate
    return np.clip(
        np.log(content_counts / boilerplate_counts), _LEAST_ODDS, _MOST_ODDS
    ).tolist()


def classify_blocks(
    html: Column, bin_log_odds: Sequence[float], smoothness: float = 1.0
) -> Column:
    """Return a page's blocks in order, each with its ``text``, ``log_odds`` and min-cut label ``is_content``.

    ``smoothness`` is the penalty, in log-odds, for labelling two adjacent siblings differently. At 0, labels depend on
    the classifier alone.
    """
    block_type = pa.struct(
        {"text": pa.string(), "log_odds": pa.float64(), "is_content": pa.bool_()}
    )

    def label_page(page: str) -> list[tuple[str, float, bool]]:
        blocks, elements = parse_blocks(page)
        log_odds = [
            bin_log_odds[_get_feature_bin(block)] + ZONE_LOG_ODDS[zone]
            for block, zone in zip(blocks, _assign_zones(blocks, elements))
        ]
        edges = (
            (u, v, round(smoothness * weight * _CAPACITY_SCALE))
            for u, v, weight in _build_edges(blocks)
        )
        labels = minimum_cut(
            [round(score * _CAPACITY_SCALE) for score in log_odds], edges
        )
        return [
            (block.text, score, label)
            for block, score, label in zip(blocks, log_odds, labels)
        ]

    @arrow_udf("array<struct<text: string, log_odds: double, is_content: boolean>>")
    def label_blocks(pages: pa.Array) -> pa.Array:
        chunks = (
            pages.slice(start, 256).to_pylist()
            for start in range(0, len(pages) + 1, 256)
        )
        labelled = (
            pa.array([label_page(page or "") for page in chunk], pa.list_(block_type))
            for chunk in chunks
        )
        return pa.concat_arrays(list(labelled))

    return label_blocks(html)


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    bin_log_odds: Sequence[float] | None = None,
    smoothness: float = 1.0,
) -> DataFrame:
    """Replace the HTML column with ``text``: the content blocks in page order, joined by two newlines.

    Character references are decoded and whitespace within a block is collapsed to a single space. If ``bin_log_odds``
    is omitted, the classifier is first fitted on ``pages``.

    Null or empty HTML and pages without content yield an empty string. Long, deeply nested and malformed pages are
    parsed in full. Duplicate pages yield identical text. A block is dropped if keeping and dropping it cost the same.
    Empty input yields empty output. All rows and all other columns are preserved, including nulls, except that an
    existing ``text`` column is overwritten.
    """
    bin_log_odds = (
        fit_block_classifier(pages, html_column)
        if bin_log_odds is None
        else list(bin_log_odds)
    )
    blocks = classify_blocks(text_or_empty(html_column), bin_log_odds, smoothness)
    content = F.filter("text", lambda block: block.is_content)["text"]
    extracted = pages.withColumn("text", blocks).withColumn(
        "text", array_join(content, "\n\n")
    )
    return extracted if html_column == "text" else extracted.drop(html_column)


def _get_feature_bin(block: TextBlock) -> int:
    length_bin = min((len(block.text) // 16).bit_length(), _FEATURE_BIN_SHAPE[0] - 1)
    link_bin = (block.link_share > 0.33) + (block.link_share > 0.66)
    return (length_bin * _FEATURE_BIN_SHAPE[1] + link_bin) * _FEATURE_BIN_SHAPE[
        2
    ] + block.text.endswith(_SENTENCE_TERMINATORS)


def _build_edges(blocks: Sequence[TextBlock]) -> Iterator[tuple[int, int, float]]:
    """Yield an edge from each block to its predecessor, and a weaker one to an earlier sibling with the same tag."""
    last_sibling = {}
    for index, block in enumerate(blocks):
        if index:
            u = block.element
            v = blocks[index - 1].element
            distance = 0
            while u is not v and distance < 8:
                u, v = (u.parent, v) if u.depth > v.depth else (v.parent, u)
                distance += 1
            yield index - 1, index, 0.5 ** max(distance - 2, 0)
        sibling_key = (block.element.parent, block.element.tag)
        if last_sibling.get(sibling_key, index) < index - 1:
            yield last_sibling[sibling_key], index, 0.5
        last_sibling[sibling_key] = index


def _assign_zones(
    blocks: Sequence[TextBlock], elements: Sequence[Element]
) -> list[str]:
    """Return the zone of each block, as a key of ``ZONE_LOG_ODDS``."""
    prose_chars = Counter()
    contains_h1 = {element for element in elements if element.tag == "h1"}
    contains_main = set()
    for block in blocks:
        if block.element.tag not in HEADING_TAGS:
            prose_chars[block.element] += len(block.text) * (1 - block.link_share)
    subtree_chars = prose_chars.copy()
    for element in reversed(elements[1:]):
        subtree_chars[element.parent] += subtree_chars[element]
        if element in contains_h1:
            contains_h1.add(element.parent)
        if (
            element in contains_main
            or element.tag == "main"
            or element.tag == "article"
            and element in contains_h1
        ):
            contains_main |= {element, element.parent}

    boilerplate = set()
    enclosing_article = {}
    declared_content = set()
    for element in elements[1:]:
        is_boilerplate = (
            element.role == "furniture"
            or element.role == "header"
            and element.parent not in declared_content
        )
        # Some pages wrap everything in a form, or in an element whose name mentions its sidebar or comments.
        wraps_page = (
            element in contains_main
            or element in contains_h1
            and 2 * subtree_chars[element] > subtree_chars[elements[0]]
        )
        if (
            element.parent in boilerplate
            or is_boilerplate
            and not (wraps_page and element.role == "furniture")
        ):
            boilerplate.add(element)
            continue
        if (
            element.tag == "article"
            or element.role == "content"
            or element.parent in declared_content
        ):
            declared_content.add(element)
        if element.tag == "article" or element.parent in enclosing_article:
            enclosing_article[element] = enclosing_article.get(element.parent, element)

    main = (
        _find_main_element(prose_chars, boilerplate, enclosing_article, contains_h1)
        or elements[0]
    )
    main_elements = {main}
    for element in elements:
        # An article interrupted by ads or images continues in siblings with the same tag and role.
        is_continuation = main.role and (element.parent, element.tag, element.role) == (
            main.parent,
            main.tag,
            main.role,
        )
        if (
            element.parent in main_elements
            or is_continuation
            and main not in contains_h1
        ):
            main_elements.add(element)
    main_start = next(
        (index for index, block in enumerate(blocks) if block.element in main_elements),
        0,
    )
    if main not in contains_h1:
        main_elements.update(
            block.element
            for block in blocks[max(main_start - 3, 0) : main_start]
            if block.element.tag == "h1"
        )
    main_zone, outer_zone = (
        ("article", "beside_article")
        if main.tag == "article"
        else ("likeliest", "beside_likeliest")
    )
    block_elements = (block.element for block in blocks)
    return [
        (
            "furniture"
            if element in boilerplate
            else main_zone if element in main_elements else outer_zone
        )
        for element in block_elements
    ]


def _find_main_element(
    prose_chars: Counter,
    boilerplate: set[Element],
    enclosing_article: dict[Element, Element],
    contains_h1: set[Element],
) -> Element | None:
    """Return the element whose paragraphs have the most non-link text, favouring an ``h1`` and content markup."""
    scores = Counter({article: 0 for article in enclosing_article.values()})
    for element, chars in prose_chars.items():
        if element in enclosing_article:
            scores[enclosing_article[element]] += chars
        elif element not in boilerplate:
            container = (
                element if element.role == "content" else element.parent or element
            )
            scores[container] += chars
            if container.parent:
                scores[container.parent] += chars * (
                    1 if container.tag in _TEXT_CONTAINER_TAGS else 0.5
                )

    def ranking_key(element: Element) -> tuple[bool, float, int]:
        is_declared_content = element.tag == "article" or element.role == "content"
        weight = (1 + 2 * is_declared_content) * (
            1 + (element in contains_h1 and element.depth > 1)
        )
        return (
            element.tag == "article" and element in contains_h1,
            scores[element] * weight,
            element.depth,
        )

    return max(scores, key=ranking_key, default=None)
