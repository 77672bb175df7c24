"""Detect license notices in documents using only built-in Spark functions.

The model classifies every paragraph. If it predicts a family, the paragraph is compared with that family's templates.
The model's few hundred n-grams are inlined as literals, so a scan is a single projection with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exp,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from tillstone.functions.text import quote_name
from tillstone.llm import license_notices
from tillstone.llm.expressions import nested_literal, let
from tillstone.llm.license_model import (
    MAX_NGRAM_LENGTH,
    UNKNOWN,
    LicenseModel,
    extract_ngrams,
    standard_model,
    extract_words,
)

# A newline ends a paragraph unless it is a line wrap: a line of 40 to 120 characters ends mid-sentence, and the next
# line, after any comment markers, continues with a word that is not a label such as "License:".
_AFTER_WRAPPED_LINE = r"(?<=(?:^|\n)[^\n]{39,119}[^.!?\s][ \t\r]{0,3}\n)"
_BEFORE_MORE_WORDS = r"[^\n\p{L}\p{N}]*+(?![\w-]++:)[\p{L}\p{N}]"
PARAGRAPH_BREAK = rf"\n(?!{_AFTER_WRAPPED_LINE}{_BEFORE_MORE_WORDS})"


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    model: LicenseModel | None = None,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_probability: float = 0.5,
    min_template_share: float = 0.7,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Add `notices` (paragraphs classified into a license family) and `licenses` (the sorted confirmed families).

    Each notice has a zero-based `paragraph` index, `family`, `probability` and `template_share`: the largest fraction
    of any template's bigrams found in the paragraph. It is `confirmed` if that is at least `min_template_share`.
    Text is split into paragraphs on the `paragraph_break` regex. Ties between families go to the first in the model.
    "All rights reserved" at the start of a BSD license is reported as a notice but does not mark the text proprietary.

    Returns one row per input row. Null or empty text yields empty arrays. Columns with the same names are overwritten.
    """
    model = model or standard_model()
    templates = templates or {
        name: license_notices.build_templates(family)
        for name, family in license_notices.LICENSE_FAMILIES.items()
    }
    bigrams = {
        name: [sorted(extract_ngrams(extract_words(text), 2)) for text in texts]
        for name, texts in templates.items()
    }
    template_bigrams = nested_literal(bigrams, "map<string, array<array<string>>>")

    def detect_notice(paragraph: Column, index: Column) -> Column:
        def classify_and_match(words: Column) -> Column:
            def match_templates(prediction: Column) -> Column:
                def build_notice(overlap: Column) -> Column:
                    return struct(
                        index.alias("paragraph"),
                        prediction["family"].alias("family"),
                        prediction["probability"].alias("probability"),
                        overlap.alias("template_share"),
                        (overlap >= min_template_share).alias("confirmed"),
                    )

                overlap = _max_template_overlap(
                    _grams(words, 2),
                    try_element_at(template_bigrams, prediction["family"]),
                )
                is_notice = (prediction["family"] != UNKNOWN) & (
                    prediction["probability"] >= min_probability
                )
                return when(is_notice, let(overlap, build_notice))

            return let(_classify(words, model), match_templates)

        return let(_extract_words(paragraph), classify_and_match)

    paragraphs = split(coalesce(col(quote_name(text_column)), lit("")), paragraph_break)
    confirmed_families = let(
        F.filter("notices", lambda notice: notice["confirmed"]), _drop_bsd_reservations
    )["family"]
    docs_with_notices = docs.withColumn(
        "notices", array_compact(transform(paragraphs, detect_notice))
    )
    return docs_with_notices.withColumn(
        "licenses", sort_array(array_distinct(confirmed_families))
    )


def _drop_bsd_reservations(notices: Column) -> Column:
    """Drop proprietary notices whose next notice is BSD and within four paragraphs, counting empty ones."""

    def should_keep(notice: Column, index: Column) -> Column:
        next_notice = get(notices, index + 1)
        precedes_bsd = (next_notice["family"] == "BSD") & (
            next_notice["paragraph"] - notice["paragraph"] <= 4
        )
        return (
            (notice["family"] != "proprietary") | next_notice.isNull() | ~precedes_bsd
        )

    return F.filter(notices, should_keep)


def _extract_words(paragraph: Column) -> Column:
    """Tokenize a paragraph column the same way as `extract_words`."""
    normalized = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _grams(words: Column, length: int) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - length + 1, lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(" ", word, *(words[i + n] for n in range(1, length))),
    )


def _classify(words: Column, model: LicenseModel) -> Column:
    """Return a struct of the most likely `family` and its `probability`."""
    weights = nested_literal(model.weights, "map<string, array<double>>")
    # Only extend an n-gram if it is a prefix of a model feature, which rules out most words.
    feature_prefixes = sorted(
        {
            " ".join(ngram.split()[:n])
            for ngram in model.weights
            for n in range(1, MAX_NGRAM_LENGTH)
        }
    )

    def expand_ngrams(prefix: Column, start: Column, length: int = 1) -> Column:
        if length == MAX_NGRAM_LENGTH:
            return array(prefix)
        extended = concat(prefix, lit(" "), get(words, start + length))
        longer_ngrams = let(
            extended, lambda ngram: expand_ngrams(ngram, start, length + 1)
        )
        return when(
            prefix.isin(feature_prefixes), array_append(longer_ngrams, prefix)
        ).otherwise(array())

    def predict(logits: Column) -> Column:
        def build_prediction(max_logit: Column) -> Column:
            family = element_at(
                lit(model.classes), array_position(logits, max_logit).cast("int")
            )
            sum_exp = aggregate(
                logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
            )
            return struct(family.alias("family"), (1 / sum_exp).alias("probability"))

        return let(array_max(logits), build_prediction)

    def add_feature(logits: Column, ngram: Column) -> Column:
        return zip_with(logits, weights[ngram], lambda logit, weight: logit + weight)

    ngrams = flatten(transform(words, lambda word, i: expand_ngrams(word, i)))
    features = array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights)))
    )
    return aggregate(
        features, nested_literal(model.bias, "array<double>"), add_feature, predict
    )


def _max_template_overlap(bigrams: Column, templates: Column) -> Column:
    def compute_overlaps(paragraph_bigrams: Column) -> Column:
        return transform(
            templates,
            lambda template: try_divide(
                size(array_intersect(paragraph_bigrams, template)), size(template)
            ),
        )

    return coalesce(array_max(let(bigrams, compute_overlaps)), lit(0.0))
