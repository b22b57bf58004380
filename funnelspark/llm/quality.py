"""Document quality scoring with weak supervision from heuristic labelling functions."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelspark.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    offsets_to_row_ids,
    row_sums,
    splitmix64,
)
from funnelspark.llm.batches import add_text_features, sample_training_rows
from funnelspark.llm.weak_labels import (
    SparseFeatures,
    estimate_accuracies,
    fit_linear_scorer,
    posteriors,
    sigmoid,
)
from funnelspark.llm.words import WHITE_SPACE, split_words

HASHED_FEATURES = 2**18
TRAINING_DOCUMENTS = 5000
EXPECTED_ACCURACY = 0.8
L2_PENALTY = 0.5

# Common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

# Bit flags for token properties. A token's shape is the bitmask of the flags that apply.
_PLAIN, _NOISY, _CAPITALS, _CAPITALISED, _FUNCTION_WORD, _ENDS_SENTENCE, _REPEATS = (
    1 << bit for bit in range(7)
)


@dataclass(frozen=True)
class TextProfile:
    """Per-text token counts and ratios used as input to the labelling functions."""

    tokens: np.ndarray
    plain: np.ndarray
    noisy: np.ndarray
    capitals: np.ndarray
    function_words: np.ndarray
    sentence_ends: np.ndarray
    repeats: np.ndarray
    most_used: np.ndarray
    distinct_pairs: np.ndarray


# Labelling functions as name -> (vote, predicate). Each abstains when its predicate is false.
LABELLERS: dict[str, tuple[int, Callable[[TextProfile], np.ndarray]]] = {
    "fluent": (1, lambda p: (p.function_words > 0.1) & (p.distinct_pairs > 0.6)),
    "sentences": (
        1,
        lambda p: (p.sentence_ends > 0.02) & (p.plain > 0.85) & (p.repeats < 0.1),
    ),
    "varied": (
        1,
        lambda p: (p.most_used + p.repeats < 0.2) & (p.noisy + p.capitals < 0.1),
    ),
    "too_short": (-1, lambda p: p.tokens < 5),
    "shouting": (-1, lambda p: (p.capitals > 0.3) & (p.tokens >= 5)),
    "symbols": (-1, lambda p: p.noisy > 0.15),
    "few_plain_words": (-1, lambda p: p.plain < 0.7),
    "no_function_words": (-1, lambda p: (p.function_words < 0.04) & (p.tokens >= 30)),
    "no_sentences": (-1, lambda p: (p.sentence_ends < 0.005) & (p.tokens >= 100)),
    "stutter": (-1, lambda p: p.repeats > 0.2),
    "one_token_dominates": (-1, lambda p: (p.most_used > 0.3) & (p.tokens >= 20)),
    "loops": (-1, lambda p: p.distinct_pairs < 0.4),
}


@dataclass(frozen=True)
class QualityModel:
    """Estimated labelling function accuracies and the trained scorer's weights."""

    accuracies: dict[str, float]
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> QualityModel:
    """Estimate labelling function accuracies from votes on all documents, then train the scorer.

    The scorer is a logistic regression on hashed tokens and token shape bigrams. It is trained on
    the posterior labels of at most `training_documents` distinct, untruncated texts. For empty
    input, the accuracies stay at their prior and all weights are 0.
    """
    texts = docs.select("text")
    votes_df = add_text_features(
        texts, "votes array<int>", _compute_votes, keep_text=False
    )
    patterns = votes_df.groupBy("votes").count().toArrow()
    priors = np.full(len(LABELLERS), EXPECTED_ACCURACY)
    accuracies = estimate_accuracies(
        _vote_matrix(patterns), patterns["count"].to_numpy(), priors
    )

    schema = "votes array<int>, columns array<int>, values array<float>"
    sample_df = sample_training_rows(texts, training_documents)
    examples = add_text_features(
        sample_df, schema, _build_training_examples, keep_text=False
    ).toArrow()
    features = SparseFeatures(
        lengths_to_offsets(pc.list_value_length(examples["columns"]).to_numpy()),
        pc.list_flatten(examples["columns"]).to_numpy().astype(np.intp),
        pc.list_flatten(examples["values"]).to_numpy(),
    )
    targets = posteriors(_vote_matrix(examples), accuracies)
    weights = fit_linear_scorer(
        features, HASHED_FEATURES, targets, np.ones(len(targets)), L2_PENALTY
    )
    return QualityModel(dict(zip(LABELLERS, accuracies.tolist(), strict=True)), weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a `quality_score` in [0, 1] and a `keep` flag for scores at or above `threshold`.

    Null or blank text scores 0. Features are normalised by token count, so long and short texts are
    comparable. Rows are scored independently, and identical texts get identical scores. Empty input
    gives an empty result. Other columns are preserved unless an added column has the same name.
    """
    weights = model.weights.astype(np.float32)

    def score_batch(texts: pa.Array) -> list:
        tokens = _Tokens(texts)
        scores = np.where(
            tokens.counts > 0, sigmoid(tokens.features().margins(weights)), 0.0
        )
        return [scores, scores >= threshold]

    return add_text_features(docs, "quality_score double, keep boolean", score_batch)


def _compute_votes(texts: pa.Array) -> list:
    return [_Tokens(texts).votes()]


def _build_training_examples(texts: pa.Array) -> list:
    tokens = _Tokens(texts)
    features = tokens.features()
    columns = features.columns.astype(np.int32)
    values = features.values.astype(np.float32)
    return [
        tokens.votes(),
        *(np.split(flat, features.offsets[1:-1]) for flat in (columns, values)),
    ]


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(LABELLERS))


class _Tokens:
    """Whitespace-delimited tokens and their shape bitmasks for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = self._words = split_words(texts, WHITE_SPACE)
        self.counts = words.lengths()
        self._rows = offsets_to_row_ids(words.offsets)
        vocab = words.vocabulary
        flag_masks = {
            _PLAIN: pc.match_substring_regex(
                vocab, r"^\pP?\pL+([-'’]\pL+)*[.,;:!?]?[\"')”»]?$"
            ),
            _NOISY: pc.match_substring_regex(vocab, r"[#$%&*+<=>@\\^_{|}~]|[!?]{2}"),
            _CAPITALS: pc.utf8_is_upper(vocab),
            _CAPITALISED: pc.utf8_is_title(vocab),
            _FUNCTION_WORD: pc.is_in(pc.utf8_lower(vocab), pa.array(FUNCTION_WORDS)),
            _ENDS_SENTENCE: pc.match_substring_regex(vocab, r"[\pL\pN][.!?]$"),
        }
        shapes = sum(
            flag * mask.to_numpy(zero_copy_only=False)
            for flag, mask in flag_masks.items()
        )
        self._shapes = shapes[words.ids] + _REPEATS * (
            words.ids == self._previous(words.ids)
        )

    def votes(self) -> list[np.ndarray]:
        """Return one array of labelling function votes per text."""
        profile = self._profile()
        votes = [vote * predicate(profile) for vote, predicate in LABELLERS.values()]
        return list(np.stack(votes, axis=1).astype(np.int32))

    def features(self) -> SparseFeatures:
        """Return hashed token, shape and shape bigram features as sqrt(relative frequency)."""
        shape_bigrams = (self._previous(self._shapes) + 2) << 8 | self._shapes
        shape_columns = (
            splitmix64(np.arange(2**16, dtype=np.uint64)) % HASHED_FEATURES
        ).astype(int)
        token_columns = (self._words.hashes() % HASHED_FEATURES).astype(int)
        columns = [
            token_columns[self._words.ids],
            *shape_columns[[self._shapes, shape_bigrams]],
        ]
        rows, columns, freqs = count_pairs(
            np.tile(self._rows, 3), np.concatenate(columns)
        )
        offsets = np.searchsorted(rows, np.arange(len(self.counts) + 1))
        return SparseFeatures(offsets, columns, np.sqrt(freqs / self.counts[rows]))

    def _profile(self) -> TextProfile:
        words = self._words
        token_counts = np.maximum(self.counts, 1)

        def compute_ratio(flag: int) -> np.ndarray:
            return row_sums(self._shapes & flag, words.offsets) / (flag * token_counts)

        rows, _, freqs = words.counts()
        max_freqs = np.zeros(len(token_counts), np.int64)
        np.maximum.at(max_freqs, rows, freqs)
        bigrams = (
            self._previous(words.ids).astype(np.int64) * len(words.vocabulary)
            + words.ids
        )
        bigram_rows, _, _ = count_pairs(self._rows, bigrams % (2**31 - 1))
        return TextProfile(
            tokens=self.counts,
            plain=compute_ratio(_PLAIN),
            noisy=compute_ratio(_NOISY),
            capitals=compute_ratio(_CAPITALS),
            function_words=compute_ratio(_FUNCTION_WORD),
            sentence_ends=compute_ratio(_ENDS_SENTENCE),
            repeats=compute_ratio(_REPEATS),
            most_used=max_freqs / token_counts,
            distinct_pairs=np.bincount(bigram_rows, minlength=len(token_counts))
            / token_counts,
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one token, using -1 for the first token of each text."""
        previous = np.roll(values, 1)
        previous[self._words.offsets[:-1][self.counts > 0]] = -1
        return previous
