"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Words have positive scores and tags have negative scores. A linear scan finds the span with the largest
sum (Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation",
2009). The weight of each word and tag type is learned from labelled pages.

Pages are never truncated. Duplicate rows get identical results, empty input produces empty output,
and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    chunked_udf,
    aggregate_counts,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.markup import (
    BLOCK_BREAK,
    BORDER,
    FURNITURE,
    INNER,
    LINK,
    MARK,
    PLAIN,
    PROSE,
    Feature,
    Page,
    Token,
    read_page,
)

# Prior probability that a token belongs to the article, by word role or tag kind.
_WORD_PRIORS = {PLAIN: 0.99, LINK: 0.02, FURNITURE: 0.001}
_PROSE_PRIORS = _WORD_PRIORS | {LINK: 0.5}
_TAG_PRIORS = {INNER: 0.999, BORDER: 0.3, MARK: 0.001}
# Strength of the priors, as a pseudocount of labelled tokens.
_PRIOR_TOKENS = 200
# Penalty for a tag that never appears in an article, in units of words that always do. One word outweighs dozens of
# inner tags, a sentence the boundary tags between two containers, and a long paragraph an explicit end-of-article tag.
_TAG_COSTS = {INNER: 0.02, BORDER: 8.0, MARK: 64.0}

_COUNT_KEY_FIELDS = (
    "kind string",
    "role string",
    "is_tag boolean",
    "name string",
    "inside boolean",
)


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature counts of labelled tokens inside and outside articles. There are a few hundred features."""

    inside: Mapping[Feature, int] = field(default_factory=dict)
    outside: Mapping[Feature, int] = field(default_factory=dict)

    def of(self, feature: Feature) -> float:
        """Return the score of a single word (positive) or tag (negative)."""
        kind, role, is_tag, name = feature
        prior = (
            _TAG_PRIORS[kind]
            if is_tag
            else (_PROSE_PRIORS if name == PROSE else _WORD_PRIORS)[role]
        )
        inside_count = self.inside.get(feature, 0)
        outside_count = self.outside.get(feature, 0)
        probability = (inside_count + prior * _PRIOR_TOKENS) / (
            inside_count + outside_count + _PRIOR_TOKENS
        )
        return _TAG_COSTS[kind] * (probability - 1) if is_tag else probability


def fit_token_weights(
    pages: DataFrame, html: str = "html", label: str | None = None
) -> TokenWeights:
    """Fit token weights by counting the tokens in all labelled pages.

    The ``label`` column holds the ground-truth main text. Pages without a label are labelled from their
    semantic markup, such as ``<article>`` or ``<main>``, and are skipped if they have none. If no page is
    labelled, the weights fall back to the priors.
    """
    ground_truth = F.col(label) if label else F.lit(None)
    training_df = pages.select(
        sanitize_text(html).alias("html"), ground_truth.cast("string").alias("label")
    )
    count_rows = aggregate_counts(
        training_df, _count_tokens, ", ".join(_COUNT_KEY_FIELDS)
    ).collect()
    class_counts = (
        {
            Feature(*feature): count
            for *feature, is_inside, count in count_rows
            if is_inside == target
        }
        for target in (True, False)
    )
    return TokenWeights(*class_counts)


def with_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html"
) -> DataFrame:
    """Add ``text``: the highest-scoring span of each page, excluding ads, forms and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    separated by a blank line. Null pages and pages with no article yield an empty string. Ties go to the
    first span. If a page marks up its article, the span includes that article's first words and may extend
    beyond the article on either side. No shuffle is required.
    """

    def extract_text(htmls: pa.Array) -> list[list[str]]:
        get_weight, texts = cache(weights.of), []
        for tokens, article_mask in map(read_page, htmls.to_pylist()):
            scores = [get_weight(feature) * size for feature, size, _ in tokens]
            if article_mask:
                # Force this token into the result: the total token size is an upper bound on any span's score.
                scores[_find_first_marked_words(tokens, article_mask)] += sum(
                    [size for _, size, _ in tokens]
                )
            texts.append(_render_text(tokens[find_max_subarray(scores)]))
        return [texts]

    return with_struct_fields(
        pages,
        chunked_udf(pages.sparkSession, extract_text, "text string")(
            sanitize_text(html)
        ),
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_slice


def _find_first_marked_words(
    tokens: Sequence[Token], article_mask: Sequence[bool]
) -> int:
    plain_indices = (
        i
        for i, (feature, size, _) in enumerate(tokens)
        if size and not feature.is_tag and feature.role == PLAIN
    )
    return next(i for i in plain_indices if article_mask[i])


def _render_text(tokens: Sequence[Token]) -> str:
    content = "".join(
        [
            text
            for feature, _, text in tokens
            if feature.is_tag or feature.role != FURNITURE
        ]
    )
    return "\n\n".join(
        [
            " ".join(words)
            for words in map(str.split, content.split(BLOCK_BREAK))
            if words
        ]
    )


def _label_tokens(page: Page, label: str | None) -> list[bool]:
    """Return a boolean mask of the tokens that belong to the article."""
    if label is None:
        return page.marked
    article = " ".join(label.split())
    in_label = [
        feature.role != FURNITURE and " ".join(text.split()) in article
        for feature, _, text in page.tokens
    ]
    # A menu entry may also appear in the label by chance, so use only the highest-scoring span of matching words.
    word_counts = (0 if token.feature.is_tag else token.size for token in page.tokens)
    scores = (
        size if is_match else -size / 4
        for size, is_match in zip(word_counts, in_label, strict=True)
    )
    article_span = range(len(in_label))[find_max_subarray(scores)]
    return [
        i in article_span and (token.feature.is_tag or in_label[i])
        for i, token in enumerate(page.tokens)
    ]


def _count_tokens(htmls: pa.Array, labels: pa.Array) -> list[list]:
    counts: Counter[tuple[Feature, bool]] = Counter()
    for html, label in zip(htmls.to_pylist(), labels.to_pylist(), strict=True):
        page = read_page(html, as_example=True)
        if label is not None or page.marked:
            for token, is_inside in zip(
                page.tokens, _label_tokens(page, label), strict=True
            ):
                counts[token.feature, is_inside] += token.size
    rows = [
        (*feature, is_inside, count) for (feature, is_inside), count in counts.items()
    ]
    return [
        [row[column] for row in rows] for column in range(len(_COUNT_KEY_FIELDS) + 1)
    ]
