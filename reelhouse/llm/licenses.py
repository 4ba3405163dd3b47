"""License detection by diagonal voting, using only DataFrame operations.

Each word trigram in a document is joined on its hash to the template trigrams. A match votes for a
*diagonal*: the position in the document minus the position in the template. A verbatim copy puts
all its votes on one diagonal, while each inserted or deleted word shifts later votes to an adjacent
one. Nearby diagonals are merged into a span, which is verified against its template.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.expressions import (
    indices,
    let,
    literal_rows,
    text_or_empty,
    extract_words,
)
from reelhouse.llm.license_texts import BASE_PHRASES, NAMES, NOTICES, Template

NGRAM_SIZE = 3
# Matches runs of digits, a to z and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_COLUMNS = ["doc_id", "text_key", "n_words"]
_TEMPLATE_COLUMNS = ["template", "label", "template_words", "min_score"]


def scan(
    docs: DataFrame,
    base_templates: Sequence[Template] = BASE_PHRASES,
    extra_templates: Sequence[Template] = NAMES + NOTICES,
) -> DataFrame:
    """Summarize the licenses named or quoted in each of `docs` (doc_id, text).

    `n_base` counts verbatim matches of `base_templates`. `first_word` and `last_word` are their
    minimum and maximum start positions (null if none), and `base_labels` lists their labels.
    `labels` also covers `extra_templates`. `score` is the highest span score, or 0 with no spans.

    Returns one row per distinct id and text. A null id is treated like any other id, and null text
    as empty. Texts are not truncated. Other columns are ignored; empty input gives an empty result.
    """
    is_base = F.col("verbatim") & (F.col("template") < len(base_templates))

    def concat_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    return (
        _match_spans(docs, [*base_templates, *extra_templates])
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
            concat_labels(F.when(is_base, F.col("label"))).alias("base_labels"),
            concat_labels(F.col("label")).alias("labels"),
            F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
        )
        .drop("text_key")
    )


def find_spans(
    docs: DataFrame, templates: Sequence[Template] = BASE_PHRASES + NAMES + NOTICES
) -> DataFrame:
    """Return all verified spans: doc_id, label, first_word, last_word (0-based), score, verbatim.

    The score is the number of template words matched, divided by the length of the span or the
    template, whichever is longer. Nulls and duplicate rows are handled as in `scan`.
    """
    spans = _match_spans(docs, templates).where(F.col("template").isNotNull())
    return spans.select(
        "doc_id", "label", "first_word", "last_word", "score", "verbatim"
    )


def _match_spans(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return the verified spans, plus one sentinel row per document with a null template."""
    is_verbatim = F.size("places") == F.col("template_words") - NGRAM_SIZE + 1
    diagonals = (
        _match_ngrams(docs, templates)
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal")
        .agg(F.collect_set("place").alias("places"))
        .withColumn("verbatim", is_verbatim)
        .repartition(*_DOCUMENT_COLUMNS)
    )

    # Each verbatim match is its own span. To allow for edits, other diagonals are merged when they
    # are at most a quarter of the template length apart.
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template", "verbatim").orderBy(
        "diagonal"
    )
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    is_span_start = F.col("verbatim") | (4 * gap > F.col("template_words"))
    spans = (
        diagonals.withColumn("opens", is_span_start)
        .withColumn("span", F.count_if("opens").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "verbatim", "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("places") + NGRAM_SIZE - 1).alias(
                "last_word"
            ),
            F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
        )
    )

    matched_positions = F.flatten(
        F.transform("places", lambda pos: F.sequence(pos, pos + NGRAM_SIZE - 1))
    )
    length = F.greatest("template_words", F.col("last_word") - F.col("first_word") + 1)
    is_fuzzy_match = (F.col("min_score") < 1) & (F.col("score") >= F.col("min_score"))
    scored = spans.withColumn(
        "score", F.size(F.array_distinct(matched_positions)) / length
    )
    return scored.where(F.col("template").isNull() | F.col("verbatim") | is_fuzzy_match)


def _match_ngrams(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return one row per n-gram match.

    A null n-gram is prepended to each document, so a single scan also retains unmatched documents.
    """
    text = text_or_empty()
    doc_ngrams = docs.select(
        "doc_id", F.xxhash64(text).alias("text_key"), _extract_ngrams(text)
    ).select(
        *_DOCUMENT_COLUMNS,
        F.posexplode(F.array_prepend("grams", None)).alias("number", "gram"),
    )
    same_hash = F.xxhash64("gram") == F.xxhash64("template_gram")
    template_ngrams = F.broadcast(_build_template_ngrams(docs.sparkSession, templates))
    return (
        doc_ngrams.join(template_ngrams, same_hash, "left")
        .where(F.col("gram").eqNullSafe(F.col("template_gram")))
        .withColumn("diagonal", (F.col("number") - 1 - F.col("place")).cast("long"))
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if not templates or any(
        len(re.findall(WORD, t.text.lower())) < NGRAM_SIZE for t in templates
    ):
        raise ValueError(
            f"Give at least one template, each of {NGRAM_SIZE} words or more"
        )
    rows = [
        {"template": template_id, **t._asdict()}
        for template_id, t in enumerate(templates)
    ]
    return (
        literal_rows(spark, rows)
        .select("*", _extract_ngrams(F.col("text")))
        .withColumnRenamed("n_words", "template_words")
        .select(
            *_TEMPLATE_COLUMNS, F.posexplode("grams").alias("place", "template_gram")
        )
    )


def _extract_ngrams(text: Column) -> Column:
    """Return the columns `n_words` and `grams` (`NGRAM_SIZE`-word n-grams, ASCII-lowercased)."""

    def build_ngrams(words: Column) -> Column:
        ngrams = F.transform(
            indices(F.size(words) - NGRAM_SIZE + 1),
            lambda start: F.concat_ws(
                " ", *[words[start + k] for k in range(NGRAM_SIZE)]
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), ngrams.alias("grams")
        )

    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.inline(F.array(let(extract_words(lowercased, WORD), build_ngrams)))
