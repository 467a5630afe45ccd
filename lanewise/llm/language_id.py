"""Word-based language identification with character n-gram backoff for unknown words.

A word seen in any training language is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its longest known character n-grams, backing off
to single characters (Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for
language identification", 2016). The language with the highest total over all words is predicted.

Features are counted in Spark on a size-limited sample, which also bounds the model size. The model
is broadcast, so prediction reads each text once and needs no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.llm.batches import iter_chunks
from lanewise.llm.documents import (
    assign_fold,
    materialize_and_join,
    null_to_empty,
    read_corpus,
)
from lanewise.storage import materialize

UNDETERMINED = "und"
TRAINING_BYTES = 16_000_000

_MAX_NGRAM_LENGTH = 5
# A feature's kind is its n-gram length, or this sentinel for a whole word.
_WHOLE_WORD = 0
# Smoothing: the relative frequency assigned to a feature never seen in a language.
_UNSEEN_FREQUENCY = 1e-8


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into lowercase runs of letters, returning the words and their row indices."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    row_ids = pc.list_parent_indices(token_lists).filter(is_word)
    return tokens.filter(is_word).dictionary_encode(), row_ids.to_numpy()


def _extract_features(word: str, kind: int) -> list[str]:
    if kind == _WHOLE_WORD:
        return [word]
    padded = f" {word} " if kind > 1 else word
    return [padded[start : start + kind] for start in range(len(padded) - kind + 1)]


def _sum_rows_by_group(
    values: np.ndarray, row_ids: np.ndarray, group_ids: np.ndarray, n: int
) -> np.ndarray:
    """Add row ``row_ids[i]`` of ``values`` to row ``group_ids[i]`` of a result with ``n`` rows."""
    return np.stack(
        [np.bincount(group_ids, column[row_ids], n) for column in values.T], axis=1
    )


@dataclass(frozen=True)
class _FrequencyTable:
    """Features of one kind and their per-language gains: log frequency over the unseen baseline."""

    features: pa.Array
    gains: np.ndarray

    def mean_gains(self, features: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's mean gains over known features, and a mask of lists that have any."""
        feature_lists = pa.array(features, pa.list_(pa.string()))
        feature_ids = pc.index_in(feature_lists.flatten(), value_set=self.features)
        list_ids = (
            pc.list_parent_indices(feature_lists)
            .filter(feature_ids.is_valid())
            .to_numpy()
        )
        n_known = np.bincount(list_ids, minlength=len(features))
        sums = _sum_rows_by_group(
            self.gains, feature_ids.drop_null().to_numpy(), list_ids, len(features)
        )
        return sums / np.maximum(n_known, 1)[:, None], n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted ``languages`` and a frequency table per kind, in backoff order."""

    languages: list[str]
    frequencies: dict[int, _FrequencyTable]

    def _word_gains(self, words: list[str]) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        pending = np.arange(len(words))
        for kind, table in self.frequencies.items():
            means, is_known = table.mean_gains(
                [_extract_features(words[i], kind) for i in pending]
            )
            gains[pending] = means
            pending = pending[~is_known]
        return gains

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and a confidence score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words, row_ids = _tokenize(texts)
        gains = self._word_gains(words.dictionary.to_pylist())
        word_ids = words.indices.to_numpy()
        best_lang_ids = _sum_rows_by_group(gains, word_ids, row_ids, len(texts)).argmax(
            axis=1
        )
        posteriors = np.exp(gains) / np.exp(gains).sum(axis=1, keepdims=True)
        prob_sums = np.bincount(
            row_ids, posteriors[word_ids, best_lang_ids[row_ids]], len(texts)
        )
        confidence = prob_sums / np.bincount(row_ids, minlength=len(texts)).clip(1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.where(
            has_letter, np.array(self.languages)[best_lang_ids], UNDETERMINED
        )
        return labels, confidence * has_letter


def _sample_training_texts(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct texts in deterministic hash order, with an equal byte budget per language."""
    labelled_df = docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8(null_to_empty()).alias("text")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        "*",
        F.octet_length("text").alias("size"),
        (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53).alias("draw"),
    )
    distinct_df = labelled_df.select("lang", "size", "draw").distinct()
    lang_stats_df = distinct_df.groupBy("lang").agg(
        F.sum("size").alias("total"), F.min("draw").alias("least")
    )
    lang_stats_df = materialize(lang_stats_df, "languages")
    bytes_per_lang = max_bytes / max(lang_stats_df.count(), 1)

    # Downsample to about twice the budget first, so no single task processes an entire language.
    is_candidate = F.col("draw") <= F.greatest(
        "least", 2 * bytes_per_lang / F.col("total")
    )
    candidates_df = (
        materialize_and_join(labelled_df, lang_stats_df, ["lang"])
        .filter(is_candidate)
        .distinct()
    )
    preceding_rows = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_df = candidates_df.withColumn(
        "before", F.zeroifnull(F.sum("size").over(preceding_rows))
    )
    return ranked_df.filter(F.col("before") < bytes_per_lang).select("lang", "text")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        for lang in chunk["lang"].unique().to_pylist():
            words, _ = _tokenize(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            word_counts = list(
                zip(words.dictionary.to_pylist(), np.bincount(words.indices).tolist())
            )
            for kind in range(_MAX_NGRAM_LENGTH + 1):
                counts = Counter()
                for word, n in word_counts:
                    for feature in _extract_features(word, kind):
                        counts[feature] += n
                if size := len(counts):
                    columns = [
                        [lang] * size,
                        [kind] * size,
                        list(counts),
                        list(counts.values()),
                    ]
                    yield pa.record_batch(
                        columns, names=["lang", "kind", "feature", "n"]
                    )


def _build_frequency_table(counts: pa.Table, languages: list[str]) -> _FrequencyTable:
    features = counts["feature"].combine_chunks().dictionary_encode()
    lang_ids = pc.index_in(
        counts["lang"], value_set=pa.array(languages, pa.string())
    ).to_numpy()
    n = counts["n"].to_numpy()
    frequency = n / np.bincount(lang_ids, n)[lang_ids]
    gains = np.zeros((len(features.dictionary), len(languages)), np.float32)
    gains[features.indices.to_numpy(), lang_ids] = np.log1p(
        frequency / _UNSEEN_FREQUENCY
    )
    return _FrequencyTable(features.dictionary, gains)


def train(docs: DataFrame, max_bytes: int = TRAINING_BYTES) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    The ``max_bytes`` sampling budget is split evenly across languages. Texts are never truncated,
    so each language may exceed its budget by one text. Duplicate texts are counted once.
    """
    partial_counts_df = _sample_training_texts(docs, max_bytes).mapInArrow(
        _count_features, "lang string, kind long, feature string, n long"
    )
    counts = (
        partial_counts_df.groupBy("lang", "kind", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    backoff_order = [_WHOLE_WORD, *range(_MAX_NGRAM_LENGTH, 0, -1)]
    return LanguageModel(
        languages,
        {
            kind: _build_frequency_table(
                counts.filter(pc.field("kind") == kind), languages
            )
            for kind in backoff_order
        },
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1 for each row.

    The score is the mean per-word posterior probability of the predicted language, so it is low
    for mixed-language texts.

    Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts
    if the model is empty. Ties go to the language that sorts first. Null and duplicate ids pass
    through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts_df = docs.select("doc_id", F.make_valid_utf8(null_to_empty()).alias("text"))
    schema = (
        StructType([texts_df.schema[0]])
        .add("lang_pred", "string")
        .add("score", "double")
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            columns = [chunk["doc_id"], *broadcast_model.value.predict(chunk["text"])]
            yield pa.record_batch(columns, names=schema.names)

    return texts_df.mapInArrow(predict, schema)


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_corpus(spark, data_dir)
    predictions_df = identify_language(docs, train(docs.filter(assign_fold(3) != 1)))
    held_out = assign_fold(3).eqNullSafe(1).alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")
