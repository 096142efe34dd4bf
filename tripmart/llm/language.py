"""Language identification by word-first backoff (HeLI; Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. Other words
are padded with a space on both sides and back off to the mean log frequency of their character
n-grams, using the largest n with a match. A language that lacks a feature gets a low floor value.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.llm import arrays
from tripmart.llm.cluster import save, distribute_library
from tripmart.llm.frames import uniform, unique_column_name
from tripmart.llm.tokens import CHUNK_BYTES, Tokens
from tripmart.sources.workspace import temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
# Feature level for whole words. Level n > 0 holds the character n-grams.
_WORD_LEVEL = 0
_COUNTS_SCHEMA = "language int, level int, feature long, count long"
_COUNT_CHUNK_BYTES = 2 << 20


class _FeatureLevel:
    """Inverted index from one level's features to per-language log frequencies above the floor."""

    def __init__(
        self, features: np.ndarray, languages: np.ndarray, gains: np.ndarray
    ) -> None:
        order = np.lexsort((languages, features))
        self._starts, self._counts = arrays.find_runs(features[order])
        self._features = pd.Index(features[order[self._starts]])
        self._languages = languages[order]
        self._gains = gains[order]

    def find(self, features: np.ndarray) -> np.ndarray:
        """Return the index of each feature, or -1 if it is out of vocabulary."""
        return self._features.get_indexer(features)

    def add(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        indices: np.ndarray,
        weights: np.ndarray,
    ):
        """Add the weighted gains of the features at `indices` to their rows of `scores`."""
        counts = self._counts[indices]
        entries = arrays.concat_ranges(self._starts[indices], counts)
        flat_indices = (
            np.repeat(rows * scores.shape[1], counts) + self._languages[entries]
        )
        gains = self._gains[entries] * np.repeat(weights, counts)
        scores += np.bincount(flat_indices, gains, scores.size).reshape(scores.shape)


@dataclass(frozen=True)
class LanguageModel:
    """Trained HeLI model. `languages` is sorted by descending frequency, which breaks ties."""

    languages: tuple[str, ...]
    levels: tuple[_FeatureLevel, ...]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and a confidence score from 0 to 1."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        tokens = Tokens(texts, words_only=True)
        scores = np.zeros((len(texts), len(self.languages)))
        unscored = np.arange(len(tokens.starts))
        for level in (_WORD_LEVEL, *range(len(self.levels) - 1, 0, -1)):
            features, words = _features(tokens, unscored, level)
            indices = self.levels[level].find(features)
            indices, words = indices[indices >= 0], words[indices >= 0]
            hits = np.bincount(words, minlength=len(unscored))
            self.levels[level].add(
                scores, tokens.rows[unscored[words]], indices, 1 / hits[words]
            )
            unscored = unscored[hits == 0]

        # Words within a text are highly correlated, so divide by the square root of the word count.
        scores /= np.sqrt(
            np.maximum(np.bincount(tokens.rows, minlength=len(texts)), 1)
        )[:, None]
        confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        language_ids = np.where(tokens.has_letter, scores.argmax(axis=1), -1)
        labels = np.array([*self.languages, UNDETERMINED], object)
        return labels[language_ids], confidence * (
            tokens.has_letter & scores.any(axis=1)
        )


def train_language_model(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    longest_ngram: int = 5,
    sample_per_language: int = 20_000,
    max_entries: int = 2_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on word and character n-gram counts per language, ignoring null labels and texts.

    Languages with more than `sample_per_language` documents are deterministically downsampled to
    that expected size. The model is broadcast, so it is capped at `max_entries` frequencies: each
    language and level gets an equal quota, filled with its most frequent features.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    labelled = docs.select(
        F.col(label_col).cast("string").alias("name"),
        F.col(text_col).cast("string").alias("text"),
        uniform(seed, id_col, text_col).alias("draw"),
    ).where("name IS NOT NULL AND text IS NOT NULL")
    doc_counts = labelled.groupBy("name").count().orderBy(F.desc("count"), "name")
    sizes = doc_counts.take(MAX_LANGUAGES + 1)
    if len(sizes) > MAX_LANGUAGES:
        raise ConfigError(
            f"'{label_col}' holds more than {MAX_LANGUAGES} different languages"
        )
    if not sizes:
        return LanguageModel((), ())

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for chunk in arrays.chunk_texts([texts], _COUNT_CHUNK_BYTES):
                    yield from _count_features(chunk, language.as_py(), longest_ngram)

    languages = tuple(name for name, _ in sizes)
    language_id = (
        F.array_position(F.lit(list(languages)), F.col("name")).cast("int") - 1
    )
    fraction = F.get(
        F.lit([sample_per_language / size for _, size in sizes]), language_id
    )
    sample = labelled.where(F.col("draw") < fraction).select(
        language_id.alias("language"), "text"
    )
    counts = sample.mapInArrow(count_partition_features, _COUNTS_SCHEMA).groupBy(
        "language", "level", "feature"
    )
    with temporary_tables():
        counts = save(counts.agg(F.sum("count").alias("count")), "language-counts")
        max_features = max_entries // (len(languages) * (longest_ngram + 1))
        entries = _select_top_features(counts, max_features).toArrow()
    levels = (
        entries.filter(pc.field("level") == level) for level in range(longest_ngram + 1)
    )
    return LanguageModel(languages, tuple(map(_build_feature_level, levels)))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add columns for the document-level language prediction and its confidence from 0 to 1.

    Null texts and texts without letters get "und" with confidence 0, as do all texts if the model
    is empty. Texts with only out-of-vocabulary letters get the most frequent language with
    confidence 0. Existing columns with the output names are overwritten.
    """
    distribute_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.chunk_texts(batches, CHUNK_BYTES):
            labels, scores = broadcast_model.value.predict(texts.to_pylist())
            columns = [pa.array(labels, pa.string()), pa.array(scores)]
            yield pa.StructArray.from_arrays(columns, ["language", "score"])

    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it a second time.
    pred_col = unique_column_name(docs, "language_verdict")
    predict_udf = predict.asNondeterministic()
    outputs = {
        language_col: F.col(pred_col)["language"],
        score_col: F.col(pred_col)["score"],
    }
    predictions = docs.withColumn(pred_col, predict_udf(F.col(text_col).cast("string")))
    return predictions.withColumns(outputs).drop(pred_col)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose language is identified with confidence >= `min_score`."""
    language_col = unique_column_name(docs, "lang_pred")
    score_col = unique_column_name(docs, "score")
    scored = identify_language(
        docs, model, text_col=text_col, language_col=language_col, score_col=score_col
    )
    is_confident = (F.col(language_col) != UNDETERMINED) & (
        F.col(score_col) >= min_score
    )
    return scored.where(is_confident).drop(language_col, score_col)


def _features(
    tokens: Tokens, words: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given words' feature hashes at one level, and each hash's index into `words`."""
    starts = tokens.starts[words]
    ends = tokens.ends[words]
    if level == _WORD_LEVEL:
        return tokens.hash_spans(starts, ends), np.arange(len(words))
    # Unigrams are not padded, because a space on its own carries no signal.
    padding = int(level > 1)
    counts = np.maximum(ends - starts + 2 * padding - level + 1, 0)
    ngram_starts = arrays.concat_ranges(starts - padding, counts)
    return tokens.hash_spans(ngram_starts, ngram_starts + level), arrays.segment_ids(
        counts
    )


def _count_features(
    texts: pa.Array, language_id: int, max_level: int
) -> Iterator[pa.RecordBatch]:
    """Count features once per distinct whitespace-delimited string, weighted by its frequency."""
    strings, string_counts = (
        pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
    )
    tokens = Tokens(strings.to_pylist(), words_only=True)
    weights = arrays.to_numpy(string_counts)[tokens.rows]
    for level in range(max_level + 1):
        features, words = _features(tokens, np.arange(len(weights)), level)
        codes, unique_features = pd.factorize(features)
        yield pa.record_batch(
            {
                "language": np.full(len(unique_features), language_id, np.int32),
                "level": np.full(len(unique_features), level, np.int32),
                "feature": unique_features.view(np.int64),
                "count": np.bincount(codes, weights[words]).astype(np.int64),
            }
        )


def _select_top_features(counts: DataFrame, max_features: int) -> DataFrame:
    """Keep up to `max_features` features per language and level, with the unpruned `total` count.

    The minimum count threshold is derived from a histogram of the counts, which avoids ranking
    the features themselves in a single task.
    """
    window = Window.partitionBy("language", "level")
    histogram = counts.groupBy("language", "level", "count").agg(
        F.count("*").alias("features")
    )
    histogram = histogram.withColumn(
        "so_far", F.sum("features").over(window.orderBy(F.desc("count")))
    )
    thresholds = histogram.groupBy("language", "level").agg(
        F.min(F.when(F.col("so_far") <= max_features, F.col("count"))).alias("least"),
        F.sum(F.col("count") * F.col("features")).alias("total"),
    )
    # The thresholds are small enough to broadcast: one row per language and level.
    return counts.join(F.broadcast(thresholds), ["language", "level"]).where(
        "count >= least"
    )


def _build_feature_level(entries: pa.Table) -> _FeatureLevel:
    features, languages, counts, totals = (
        arrays.to_numpy(entries[name])
        for name in ("feature", "language", "count", "total")
    )
    log_freqs = np.log(counts / totals)
    floor = log_freqs.min(initial=0) - math.log(2)
    return _FeatureLevel(
        features.view(np.uint64), languages, (log_freqs - floor).astype(np.float32)
    )
