"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Target text and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the target and raw models. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample of k documents without replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.llm import arrays
from tripmart.llm.cluster import save, save_with_count, distribute_library
from tripmart.llm.frames import uniform
from tripmart.llm.tokens import CHUNK_BYTES, Tokens
from tripmart.sources.workspace import temporary_tables

# Approximate quantiles narrow the search for the k-th largest key to at most this many candidates.
_MAX_RANKED_KEYS = 10_000
_QUANTILE_ERROR = 0.001


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = 10_000,
    *,
    text_col: str = "text",
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in `target_df` to that in `raw_df`.

    The target model is smoothed towards the raw one, so without target text all log ratios are zero.
    """
    if num_buckets < 1:
        raise ConfigError(f"expected a positive number of buckets, got {num_buckets}")
    distribute_library(raw_df.sparkSession)
    raw_counts = _bucket_counts(raw_df, text_col, num_buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = (
        _bucket_counts(target_df, text_col, num_buckets) + num_buckets * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs)


def resample(
    docs_df: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Sample k documents and return every row's id, `log_weight`, `gumbel_key` and `selected` flag.

    Null texts and texts without tokens have a log weight of 0. The noise is derived from the seed,
    id and text, so results are reproducible, null ids are allowed, and duplicate rows count as one
    document and get the same flag. If there are fewer than k documents, all are selected.
    """
    distribute_library(docs_df.sparkSession)
    log_ratios_bc = docs_df.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf("double")
    def compute_log_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.chunk_texts(batches, CHUNK_BYTES):
            features, row_indices = _features(texts, len(log_ratios_bc.value))
            yield pa.array(
                np.bincount(row_indices, log_ratios_bc.value[features], len(texts)),
                pa.float64(),
            )

    weighted_df = docs_df.select(
        F.col(id_col).alias("id"),
        compute_log_weights(F.col(text_col).cast("string")).alias("log_weight"),
        (-F.log(-F.log(uniform(seed, id_col, text_col)))).alias("noise"),
    )
    gumbel_key = F.col("log_weight") + F.col("noise")
    materialized_df = save(weighted_df, "weights")
    is_selected = gumbel_key >= kth_largest(
        materialized_df.select(gumbel_key.alias("key")), k
    )
    return materialized_df.select(
        F.col("id").alias(id_col),
        "log_weight",
        gumbel_key.alias("gumbel_key"),
        is_selected.alias("selected"),
    )


def kth_largest(
    keys_df: DataFrame, k: int, ranked_keys: int = _MAX_RANKED_KEYS
) -> float:
    """Return the exact k-th largest distinct `key`, for any k, without a global sort.

    Returns infinity if k < 1, and negative infinity if there are fewer than k distinct keys.
    """
    with temporary_tables():
        keys_df, num_keys = save_with_count(keys_df.select("key").distinct(), "keys")
        if not 1 <= k <= num_keys:
            return float("inf") if k < 1 else float("-inf")
        while num_keys > ranked_keys:
            quantile, margin = 1 - k / num_keys, 2 * _QUANTILE_ERROR + 2 / num_keys
            probabilities = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
            low, high = keys_df.approxQuantile("key", probabilities, _QUANTILE_ERROR)
            in_range = F.col("key").between(low, high)
            num_above, num_keys = keys_df.agg(
                F.count_if(F.col("key") > high), F.count_if(in_range)
            ).first()
            keys_df, k = keys_df.filter(in_range), k - num_above
        return keys_df.orderBy(F.desc("key")).limit(k).agg(F.min("key")).first()[0]


def _features(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram.

    All repeated-token bigrams share a bucket, since each alone is too rare to detect repetitive spam.
    """
    tokens = Tokens(texts.to_pylist())
    unigrams = tokens.hashes()
    row_indices = tokens.rows
    is_same_row = row_indices[1:] == row_indices[:-1]
    left_hashes = unigrams[:-1][is_same_row]
    right_hashes = unigrams[1:][is_same_row]
    bigrams = arrays.mix64(left_hashes * 3 + right_hashes) * (
        left_hashes != right_hashes
    )
    features = np.concatenate([unigrams, bigrams]) % num_buckets
    return features.view(np.int64), np.concatenate(
        [row_indices, row_indices[1:][is_same_row]]
    )


def _bucket_counts(docs_df: DataFrame, text_col: str, num_buckets: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for texts in arrays.chunk_texts((batch[0] for batch in batches), CHUNK_BYTES):
            counts += np.bincount(
                _features(texts, num_buckets)[0], minlength=num_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    texts_df = docs_df.select(F.col(text_col).cast("string"))
    partial_counts_df = texts_df.mapInArrow(count_features, "bucket long, count long")
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(*map(arrays.to_numpy, totals.columns), minlength=num_buckets)
