"""Pipeline that turns raw documents into token IDs in training order.

Each stage writes its output as Parquet to the cluster's shared checkpoint directory, and the next
stage reads it back. Every stage handles nulls, empty and very long texts, duplicate rows, empty
input and extra columns of any name. All stages but the last pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import language, mixing, queries, repeats, simhash
from tripmart.llm.cluster import save
from tripmart.llm.frames import with_row_position
from tripmart.sources.workspace import release, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or do not confidently match a labelled language.

    The model is trained on `docs` itself, so the result is empty if no row has a `lang` label.
    """
    return language.filter_by_language_score(
        docs, queries.standard_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar texts, keeping the row with the smallest ID per group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and recompute `n_chars`, keeping all rows."""
    deduplicated_df = repeats.remove_repeats(docs, queries.REPEAT_BYTES)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents per the curriculum and sort them into training order."""
    return mixing.apply_mix(docs, queries.standard_mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and add its `position` in the stored mix."""
    indexed_df = with_row_position(docs, "position")
    return queries.tokenize(indexed_df.select("doc_id", "position", "text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the last stage's table is kept."""
    docs = queries.read_documents(spark, sf_dir)
    with temporary_tables() as pipeline_scope:
        for name, stage in STAGES:
            with temporary_tables() as stage_scope:
                result_df = stage_scope.keep(save(stage(spark, docs, sf_dir), name))
            release(docs)
            docs = result_df
        return pipeline_scope.keep(docs)
