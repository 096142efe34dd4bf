"""Queries that run the operators with production parameters on a directory's full standard tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.functions.names import quote_identifier
from tripmart.llm import (
    bpe,
    extraction,
    importance,
    language,
    mixing,
    multi_index,
    nn_descent,
    repeats,
    simhash,
    toxicity,
)
from tripmart.llm.vocabulary import Vocabulary
from tripmart.sources.files import read_table
from tripmart.sources.workspace import prepare_lookup_table, temporary_tables

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
REPEAT_BYTES = 50
# Source weights at the start, middle and end of training, averaging 5, 2 and 1 overall: the bulk
# sources are downweighted over time, and the rarest are concentrated in the second half.
SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 2.0, 3.0), (0.5, 0.5, 2.5))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0
NEAREST_CODES = 10
NEAREST_VECTORS = 20
# Selects the rows of `embeddings` to use as search queries.
IS_QUERY = "vec_id % 20 = 0"
VOCABULARY_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents.parquet")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Build the ordered training mix and report each document's word count and position in it."""
    docs = read_documents(spark, source)
    with temporary_tables() as scope:
        plan = standard_mix(docs)
        mix = mixing.apply_mix(docs, plan, position_col="position", origin_col="origin")
        return scope.keep(mixing.measure_mix(mix, plan)).drop("key", "copy")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, source)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_sign_codes(spark: SparkSession, source: str) -> DataFrame:
    """Find the exact 10 nearest neighbours of every 20th embedding by sign-code Hamming distance."""
    vectors = read_table(spark, source, "embeddings.parquet")
    codes = vectors.select("vec_id", multi_index.sign_code("embedding").alias("code"))
    return multi_index.find_nearest_codes(codes, codes.filter(IS_QUERY), NEAREST_CODES)


def quality_sample(spark: SparkSession, source: str) -> DataFrame:
    """Importance-resample documents, weighted by similarity to those labelled high quality.

    The sampling fraction is the fraction of labels that are high quality, or 1.0 without labels.
    """
    docs = read_documents(spark, source)
    labels = read_table(spark, source, "labels.parquet")
    is_high_quality = F.col("quality") == 1
    with temporary_tables():
        high_quality_ids = prepare_lookup_table(
            labels.filter(is_high_quality).select("doc_id"), "good"
        )
        log_ratios = importance.fit_log_ratios(
            docs.join(high_quality_ids, "doc_id", "left_semi"), docs
        )
    fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()[0]
    return importance.resample(docs, log_ratios, round(fraction * docs.count()))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every 20th embedding by inner product."""
    vectors = read_table(spark, source, "embeddings.parquet")
    with temporary_tables() as scope:
        graph = nn_descent.build_graph(vectors)
        return scope.keep(
            nn_descent.search_graph(graph, vectors.filter(IS_QUERY), NEAREST_VECTORS)
        )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extraction.extract_main_text(read_table(spark, source, "pages.parquet"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining bytes."""
    docs_with_spans = repeats.find_repeats(read_documents(spark, source), REPEAT_BYTES)
    return docs_with_spans.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(repeats, 0L, (n, span) -> n + span.end - span.start)").alias(
            "n_removed"
        ),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeats.bytes_outside_spans("text", "repeats"), 256).alias(
            "kept_sha256"
        ),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained on a 75% split."""
    docs = read_documents(spark, source)
    predictions = language.identify_language(docs, standard_language_model(docs))
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity with a model trained on an 80% split."""
    docs = read_documents(spark, source)
    is_holdout = _in_fold(0, 5)
    labels = read_table(spark, source, "labels.parquet")
    model = toxicity.train_toxicity_model(
        docs.filter(~is_holdout), labels.filter(~is_holdout)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, and hash the token ids and the decoded text."""
    return tokenize(read_documents(spark, source).select("doc_id", "text")).drop("ids")


def standard_mix(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        docs, mixing.Curriculum.in_rotation(SCHEDULES), MIX_BUDGET, MAX_EPOCHS
    )


def standard_language_model(docs: DataFrame) -> language.LanguageModel:
    return language.train_language_model(docs.filter(~_is_language_holdout()))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace `text` with its token count, checksums of the ids and decoded text, and the `ids`."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ConfigError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    vocabulary = Vocabulary(Path(vocabulary_dir) / VOCABULARY_FILE)
    return bpe.round_trip(docs, bpe.build_lexicon(docs, vocabulary)).select(
        *(quote_identifier(name) for name in docs.columns if name != "text"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _in_fold(fold: int, fold_count: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)


def _is_language_holdout() -> Column:
    return _in_fold(2, 4)
