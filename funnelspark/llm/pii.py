"""Weakly supervised PII detection using only native column expressions.

Format, gazetteer and context labellers vote on each candidate span. The first pass counts evidence
patterns in the corpus. From those counts, expectation-maximisation estimates each labeller's
accuracy per PII kind, and the posterior labels are used to train a span classifier. The second pass
applies the classifier's weights. Neither pass shuffles text or runs Python on the executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.columns import array_literal
from funnelspark.llm.expressions import let, prefix_scan, substrings
from funnelspark.llm.pii_rules import PII_KINDS, LABELLER_ACCURACIES
from funnelspark.llm.weak_labels import (
    SparseFeatures,
    estimate_accuracies,
    fit_linear_scorer,
    posteriors,
)

CONTEXT_CHARS = 40
MIN_PROBABILITY = 0.6
L2_PENALTY = 0.02

# Evidence consists of the votes (shifted by +1) and three span features, each with up to four values.
_VOTES = len(LABELLER_ACCURACIES)
_EVIDENCE = len(LABELLER_ACCURACIES) + 3
_VALUES = 4


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeller accuracies and one weight per evidence value, for each PII kind."""

    accuracies: dict[str, dict[str, float]]
    weights: list[list[float]]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on all candidate spans, collecting at most 4,000 patterns per PII kind.

    A labeller's positive and negative votes come from different rules, so their accuracies are
    estimated separately. Candidates on which all labellers abstain are labelled as non-PII. A kind
    with no candidates gets zero weights, and so adds nothing to the base spans.
    """
    candidates = docs.select(
        F.explode(_extract_candidates(F.col("text"))).alias("candidate")
    )
    pattern_counts = sorted(
        candidates.groupBy("candidate.kind", "candidate.evidence").count().collect()
    )
    rule_names = [
        f"{name} {polarity}"
        for polarity in ("for", "against")
        for name in LABELLER_ACCURACIES
    ]
    priors = np.tile(list(LABELLER_ACCURACIES.values()), 2)
    accuracies = {}
    weights = []
    for kind_id, kind in enumerate(PII_KINDS):
        kind_rows = [
            [*evidence, count]
            for row_kind, evidence, count in pattern_counts
            if row_kind == kind_id
        ]
        table = np.array(kind_rows, int).reshape(-1, _EVIDENCE + 1)
        evidence, votes, counts = table[:, :-1], table[:, :_VOTES] - 1, table[:, -1]
        votes = np.hstack([votes.clip(min=0), votes.clip(max=0)])
        kind_accuracies = estimate_accuracies(votes, counts, priors)
        targets = posteriors(votes, kind_accuracies) * votes.any(axis=1)
        feature_ids = (evidence + np.arange(_EVIDENCE) * _VALUES).ravel()
        features = SparseFeatures(
            np.arange(len(table) + 1) * _EVIDENCE,
            feature_ids,
            np.ones(len(feature_ids)),
        )
        kind_weights = fit_linear_scorer(
            features, _EVIDENCE * _VALUES, targets, counts, L2_PENALTY
        )
        accuracies[kind.name] = dict(
            zip(rule_names, kind_accuracies.tolist(), strict=True)
        )
        weights.append(kind_weights.tolist())
    return SpanClassifier(accuracies, weights)


def find_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add `pii_spans`, sorted by start: `kind`, `start`, exclusive `end` (code points) and `base`.

    Base spans are all e-mail addresses, plus the IP addresses, card numbers and international phone
    numbers that pass validation; they may overlap. Other candidates are included if the classifier
    accepts them and they are not contained in an earlier span.

    Null or empty texts have no spans, and long texts are scanned without truncation. Rows are
    processed independently, so duplicates and null ids have no effect. Empty input produces empty
    output. Other columns pass through, but an existing `pii_spans` column is overwritten.
    """
    return docs.withColumn(
        "pii_spans", _detect_spans(F.col("text"), classifier, min_probability)
    )


def redact_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace the spans detected by `find_pii` with placeholders such as '<EMAIL>'.

    Overlapping spans share the first span's placeholder. Everything else, including null texts,
    is unchanged.
    """
    text = F.col("text")

    def redact_spans(spans: Column, max_ends: Column) -> Column:
        gap_starts = F.array_prepend(max_ends, 0)
        gap_ends = F.array_append(spans["start"], F.length(text))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )
        placeholders = F.zip_with(
            spans,
            gap_starts,
            lambda span, prev_max_end: F.when(
                span["start"] >= prev_max_end,
                F.format_string("<%s>", F.upper(span["kind"])),
            ),
        )
        segments = F.zip_with(
            substrings(text, gaps), placeholders, lambda a, b: F.concat_ws("", a, b)
        )
        return F.array_join(segments, "")

    def redact_if_needed(spans: Column) -> Column:
        redacted = let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: redact_spans(spans, max_ends),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        "text", let(_detect_spans(text, classifier, min_probability), redact_if_needed)
    )


def _detect_spans(
    text: Column, classifier: SpanClassifier, min_probability: float
) -> Column:
    weights = array_literal(classifier.weights, "array<double>")
    kind_names = array_literal([kind.name for kind in PII_KINDS], "string")

    def is_pii(span: Column) -> Column:
        feature_weights = F.transform(
            span["evidence"],
            lambda value, i: weights[span["kind"]][i * _VALUES + value],
        )
        logit = F.aggregate(
            feature_weights, F.lit(0.0), lambda acc, weight: acc + weight
        )
        return span["base"] | (1 / (1 + F.exp(-logit)) >= min_probability)

    def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return span["base"] | (i == 0) | (span["end"] > F.get(max_ends, i - 1))

        return F.filter(spans, should_keep)

    def format_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "base"))
        return F.struct(kind_names[span["kind"]].alias("kind"), *fields)

    pii_spans = let(
        F.sort_array(F.filter(_extract_candidates(text), is_pii)),
        lambda spans: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: drop_nested_spans(spans, max_ends),
        ),
    )
    return F.transform(pii_spans, format_span)


def _extract_candidates(text: Column) -> Column:
    """Extract all candidate spans as structs of `start`, `kind` id, `end`, `base` and `evidence`."""
    prefilters = list(dict.fromkeys(kind.needs for kind in PII_KINDS))

    def scan_kind(kind_id: int, prefilter_hits: Column) -> Column:
        """Return a kind's regex matches and the gaps around them, or null if nothing matches."""
        kind = PII_KINDS[kind_id]
        scan = F.struct(
            F.lit(kind_id).alias("kind"),
            F.regexp_extract_all(text, F.lit(kind.pattern), 0).alias("matches"),
            F.split(text, kind.pattern).alias("gaps"),
        )
        return F.when(
            prefilter_hits[prefilters.index(kind.needs)] & text.rlike(kind.pattern),
            scan,
        )

    def locate_matches(scan: Column) -> Column:
        matches, gaps = scan["matches"], scan["gaps"]
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            prefix_scan(segment_lengths),
            lambda end, i: F.struct(
                scan["kind"].alias("kind"),
                end.alias("end"),
                matches[i].alias("text"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    scans = let(
        F.array(*(text.rlike(prefilter) for prefilter in prefilters)),
        lambda prefilter_hits: F.array(
            *(scan_kind(kind_id, prefilter_hits) for kind_id in range(len(PII_KINDS)))
        ),
    )
    matches = F.flatten(
        F.transform(F.filter(scans, lambda scan: scan.isNotNull()), locate_matches)
    )
    return F.transform(matches, _add_evidence)


def _add_evidence(match: Column) -> Column:
    kind_id, text, before, after = (
        match[name] for name in ("kind", "text", "before", "after")
    )
    has_validator = array_literal(
        [kind.check is not None for kind in PII_KINDS], "boolean"
    )
    span_features = F.array(
        F.least((F.length(text) / 10).cast("int"), F.lit(3)),
        F.when(before.rlike(r"(^|\n|[.!?] )\z"), 0)
        .when(before.rlike(r"[:=\"'] ?\z"), 1)
        .otherwise(2),
        F.when(after.rlike(r"^(\z|\n)"), 0).when(after.startswith(" "), 1).otherwise(2),
    )

    def build_candidate(votes: Column) -> Column:
        return F.struct(
            (match["end"] - F.length(text)).alias("start"),
            kind_id.alias("kind"),
            match["end"].alias("end"),
            (has_validator[kind_id] & (votes[0] > 0)).alias("base"),
            F.concat(F.transform(votes, lambda vote: vote + 1), span_features).alias(
                "evidence"
            ),
        )

    votes_by_kind = (
        F.when(kind_id == i, kind.votes(text, before, after))
        for i, kind in enumerate(PII_KINDS)
    )
    return let(F.coalesce(*votes_by_kind), build_candidate)
