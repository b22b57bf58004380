"""A naive Bayes model over byte n-grams for language identification."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelspark.errors import DataQualityError
from funnelspark.llm.arrays import offsets_to_row_ids, row_sums
from funnelspark.llm.batches import BATCH_BYTES, rebatch_by_bytes
from funnelspark.llm.words import NON_ALPHABETIC, Words, split_words, text_bytes
from funnelspark.sources.raw import create_literal_df

TRAINING_DOCUMENTS = 5000
MAX_LANGUAGES = 256
BUCKET_BITS = 16
# Smoothing weight: the fraction of n-grams in each language assumed to be uniform noise.
NOISE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and n-gram bucket, relative to a uniform baseline."""

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> list[np.ndarray | None]:
        """Return each text's score per language, followed by 0 for the unknown-language class.

        Texts without letters yield None. Repeated words count once per text.
        """
        words = _words(texts)
        buckets, word_offsets = _ngram_buckets(words)
        row_ids, word_ids, _ = words.counts()
        row_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for language_idx, log_ratios in enumerate(self.log_ratios):
            # The three n-grams at each byte overlap, so average them into one observation.
            word_scores = row_sums(log_ratios[buckets].mean(axis=0), word_offsets)
            scores[:, language_idx] = row_sums(word_scores[word_ids], row_offsets)
        return [
            row if n_words else None
            for row, n_words in zip(scores, words.lengths(), strict=True)
        ]


def fit_language_model(
    labelled_docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> LanguageModel:
    """Fit a model on at most `training_documents` distinct (`lang`, `text`) rows, using full texts.

    The sample is split evenly across languages, so rare ones are covered despite class imbalance.
    Rows with a null in either column are ignored. If no rows remain, the model has no languages.
    Raises `DataQualityError` if the number of languages exceeds `MAX_LANGUAGES` or the sample size.
    """
    sample = _sample_per_language(
        labelled_docs.select("lang", "text").dropna(), training_documents
    )
    counts = (
        sample.mapInArrow(_count_ngrams, "lang string, bucket long, uses double")
        .groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages, language_idx = np.unique(counts["lang"].to_numpy(), return_inverse=True)
    count_matrix = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
    count_matrix[language_idx, counts["bucket"].to_numpy()] = counts["uses"].to_numpy()
    ratios = (1 - NOISE) * count_matrix / count_matrix.mean(
        axis=1, keepdims=True
    ) + NOISE
    return LanguageModel(languages.tolist(), np.log(ratios))


def _sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Take a deterministic, hash-based sample of distinct texts, stratified by language.

    Only about `sample_size` rows are shuffled. Sampling rates use distinct counts, since a language
    with many duplicates would otherwise be undersampled.
    """
    max_languages = min(MAX_LANGUAGES, sample_size)
    hashed = labelled_docs.withColumn("draw", F.xxhash64("text"))
    text_counts = dict(
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise DataQualityError(f"the labels name more than {max_languages} languages")
    quotas = create_literal_df(
        labelled_docs.sparkSession,
        (
            (lang, text_counts[lang], quota)
            for lang, quota in _allocate_quotas(text_counts, sample_size)
        ),
        StructType.fromDDL("lang string, texts long, quota long"),
    )
    return (
        hashed.join(F.broadcast(quotas), "lang")
        .where("pmod(draw, texts) < quota")
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where("place <= quota")
        .select("lang", "text")
    )


def _allocate_quotas(
    text_counts: Mapping[str, int], budget: int
) -> Iterator[tuple[str, int]]:
    """Split `budget` evenly across languages, reallocating unused quota to those with more texts."""
    for i, lang in enumerate(
        sorted(text_counts, key=lambda lang: (text_counts[lang], lang))
    ):
        quota = min(text_counts[lang], budget // (len(text_counts) - i))
        budget -= quota
        yield lang, quota


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        for language in batch["lang"].unique():
            words = _words(batch["text"].filter(pc.equal(batch["lang"], language)))
            buckets, word_offsets = _ngram_buckets(words)
            doc_freqs = np.bincount(words.counts()[1])
            counts = np.bincount(
                buckets.ravel(), np.tile(doc_freqs[offsets_to_row_ids(word_offsets)], 3)
            )
            bucket_ids = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(bucket_ids)),
                bucket_ids,
                counts[bucket_ids].astype(float),
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "uses"])


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), NON_ALPHABETIC)


def _ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return unigram, bigram and trigram hash buckets per vocabulary byte, and the word offsets."""
    data, word_offsets = text_bytes(words.vocabulary)
    current = data.astype(np.uint32)
    before = np.roll(current, 1)
    after = np.roll(current, -1)
    before[word_offsets[:-1]] = after[word_offsets[1:] - 1] = ord(" ")
    ngrams = np.stack(
        [current, current | before << 8, current | before << 8 | after << 16]
    )
    # Fibonacci hashing: the multiplier is 2**32 divided by the golden ratio.
    return (ngrams * np.uint32(0x9E3779B9) >> (32 - BUCKET_BITS)).astype(
        np.intp
    ), word_offsets
