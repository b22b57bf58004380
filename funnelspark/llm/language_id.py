"""Language identification by Bayesian fusion of text, HTML markup and URL features.

    posterior(language) ~ P(text | language) * P(declared | language) * P(language | host)

The last two terms are estimated from the input rows by summing their text-only probabilities.
The host prior is smoothed hierarchically: host towards domain, domain towards suffix, and suffix
towards the whole corpus. To avoid double counting, each level excludes the rows of its child level,
and the host level excludes the current row (leave-one-out).
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.columns import array_literal
from funnelspark.llm.batches import add_text_features
from funnelspark.llm.expressions import let
from funnelspark.llm.language_model import LanguageModel
from funnelspark.llm.urls import extract_host
from funnelspark.operators.joins import broadcast_if_fits, lookup
from funnelspark.session import materialize

MIN_CONFIDENCE = 0.5
# Pseudo-count: the weight, in rows, of the parent level's prior when smoothing a child level.
SMOOTHING_ROWS = 5.0
# Prior probability that a declared language is correct, before observing the corpus.
DECLARATION_ACCURACY_PRIOR = 0.8
# Probability floor, so that neither the host nor the declaration can rule out a language.
MIN_PROBABILITY = 1e-3

_HOST_LEVELS = ("suffix", "domain", "host")
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_URL_OR_EMAIL_PATTERN = r"(?<!\S)(?=\S*?(?:@|://))\S++"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Replace `url` and `html` with the `host`, visible `text` and `declared` language."""
    declared = F.nullif(
        F.lower(F.regexp_extract("html", _HTML_LANG_PATTERN, 1)), F.lit("")
    )
    text = F.regexp_replace("html", _BOILERPLATE_PATTERN, " ")
    features = {"text": text, "host": extract_host(F.col("url")), "declared": declared}
    return pages.withColumns(features).drop("url", "html")


def extract_document_features(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select features for plain-text documents, using `source` as `host` and a null `declared`."""
    null_string = F.lit(None).cast("string")
    return docs.select(
        *extra_cols,
        "text",
        F.col("source").alias("host"),
        null_string.alias("declared"),
    )


def identify_languages(
    df: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace `text` with the predicted `language`, its `confidence` and an `accepted` flag.

    The input must also have `host` and `declared` columns; null values contribute no evidence.
    URLs and email addresses in the text are ignored. The language is null if the remaining text has
    no letters (confidence 0) or matches none of the model's languages. A row is accepted if its
    language is non-null and its confidence is at least `min_confidence`.

    Texts are read once, in full, and are not shuffled. Ties between languages are broken
    alphabetically. Duplicate rows count separately and get identical results. Empty input produces
    empty output. Other columns pass through unless they share a name with an added column.
    """
    other_cols = df.drop("text", "language", "confidence", "accepted").columns
    packed = df.select(
        F.struct(*(f"`{name}`" for name in other_cols)).alias("row"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("host", "declared")),
        _strip_urls_and_emails(F.col("text")).alias("text"),
    )
    field = "scores array<double>"
    scored = add_text_features(
        packed, field, lambda texts: [model.log_likelihoods(texts)], keep_text=False
    )
    scored = materialize(
        scored.withColumn("own", _softmax(F.col("scores"))).drop("scores")
    )
    context_counts = _aggregate_context_counts(scored, len(model.languages) + 1)
    posteriors = lookup(scored, context_counts, ["host", "declared"]).select(
        "row",
        _normalise(
            _multiply_elementwise(
                F.col("own"), _multiply_elementwise(*_compute_priors(model))
            )
        ).alias("posterior"),
    )
    confidence = F.array_max("posterior")
    best_idx = F.array_position("posterior", confidence).cast("int") - 1
    language = F.get(array_literal(model.languages, "string"), best_idx)
    return posteriors.select(
        "row.*",
        language.alias("language"),
        F.coalesce(confidence, F.lit(0.0)).alias("confidence"),
        (language.isNotNull() & (confidence >= min_confidence)).alias("accepted"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the documents accepted as one of `languages` (default: any language), unchanged."""
    # Ids may be null or duplicated, so use a composite key. Rows sharing it get the same prediction.
    join_key = F.concat_ws(
        ":", "doc_id", F.xxhash64("text"), F.xxhash64("source")
    ).alias("key")
    predictions = identify_languages(
        extract_document_features(docs, join_key), model, min_confidence
    )
    is_allowed = F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    rejected_keys = materialize(
        predictions.where(~(F.col("accepted") & is_allowed)).select("key").distinct()
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    return lookup(keyed_docs, broadcast_if_fits(rejected_keys), ["key"], "anti").select(
        "row.*"
    )


def _strip_urls_and_emails(text: Column) -> Column:
    has_url_or_email = text.contains("@") | text.contains("://")
    return F.when(
        has_url_or_email, F.regexp_replace(text, _URL_OR_EMAIL_PATTERN, "")
    ).otherwise(text)


def _aggregate_context_counts(scored: DataFrame, n_classes: int) -> DataFrame:
    """Compute expected language counts (`in_corpus`, `in_host`, etc.) per host and declaration."""
    class_sums = F.array(
        *(F.coalesce(F.sum(F.col("own")[i]), F.lit(0.0)) for i in range(n_classes))
    )
    groups = materialize(
        scored.groupBy("host", "declared")
        .agg(class_sums.alias("own"))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )
    contexts = groups.drop("own")
    for level in (*_HOST_LEVELS, "declared"):
        contexts = lookup(
            contexts,
            groups.groupBy(level).agg(class_sums.alias(f"in_{level}")),
            [level],
        )
    return contexts.withColumn(
        "in_corpus", array_literal(groups.agg(class_sums).first()[0], "double")
    )


def _compute_priors(model: LanguageModel) -> tuple[Column, Column]:
    """Compute P(language | host) and P(declared | language) from a row's context counts."""
    n_classes = len(model.languages) + 1
    text_probs = F.col("own")
    corpus_counts = F.col("in_corpus")
    level_counts = [
        F.when(F.col("host") != "", F.col(f"in_{name}")).otherwise(text_probs)
        for name in _HOST_LEVELS
    ]
    host_prior = array_literal([1 / n_classes] * n_classes, "double")
    for parent, child in pairwise([corpus_counts, *level_counts, text_probs]):
        host_prior = _normalise(
            _smooth_counts(_subtract_counts(parent, child), host_prior)
        )

    declaration_prior = F.transform(
        array_literal([*model.languages, None], "string"),
        lambda language: F.when(F.col("declared") == "", 1.0)
        .when(F.col("declared") == language, DECLARATION_ACCURACY_PRIOR)
        .otherwise((1 - DECLARATION_ACCURACY_PRIOR) / n_classes),
    )
    declaration_likelihood = F.zip_with(
        _smooth_counts(
            _subtract_counts(F.col("in_declared"), text_probs), declaration_prior
        ),
        _subtract_counts(corpus_counts, text_probs),
        lambda declared_count, total_count: declared_count
        / (total_count + SMOOTHING_ROWS),
    )
    return tuple(
        F.transform(probs, lambda prob: prob + MIN_PROBABILITY)
        for probs in (host_prior, declaration_likelihood)
    )


def _subtract_counts(counts: Column, excluded_counts: Column) -> Column:
    return F.zip_with(
        counts, excluded_counts, lambda a, b: F.greatest(a - b, F.lit(0.0))
    )


def _smooth_counts(counts: Column, prior: Column) -> Column:
    return F.zip_with(counts, prior, lambda count, prob: count + SMOOTHING_ROWS * prob)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(sum_expr, lambda total: F.transform(values, lambda x: x / total))

    return let(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    exp_scores = let(
        F.array_max(scores),
        lambda max_score: F.transform(scores, lambda x: F.exp(x - max_score)),
    )
    return _normalise(exp_scores)
