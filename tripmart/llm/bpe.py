"""BPE encoding and decoding, with a finite-state transducer as a cache of frequent words.

Spark counts words across the corpus and precomputes the BPE merges of the most frequent ones. The
results are compiled into a minimal acyclic transducer, which every executor memory-maps. Encoding
looks up each word in the transducer and falls back to the exact merge algorithm on a miss. The
lexicon therefore affects only performance, never the output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import arrays
from tripmart.llm.cluster import distribute_file, distribute_library
from tripmart.llm.frames import unique_column_name
from tripmart.llm.transducer import MAX_WORD_BYTES, Transducer, compile_transducer
from tripmart.llm.vocabulary import Vocabulary

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Lexicon:
    """A broadcast vocabulary and the `SparkFiles` name of its compiled transducer."""

    vocabulary: Broadcast
    file_name: str


def build_lexicon(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    max_words: int = 250_000,
    *,
    text_col: str = "text",
) -> Lexicon:
    """Compile the `max_words` most frequent words. An empty corpus produces an empty lexicon."""
    spark = docs_df.sparkSession
    distribute_library(spark)
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in arrays.chunk_texts(
            (batch[0] for batch in batches), 2 * _CHUNK_BYTES
        ):
            strings, frequencies = (
                pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
            )
            words = vocabulary_bc.value.split(strings)
            columns = {
                "word": words.flatten(),
                "n": frequencies.take(words.value_parent_indices()),
            }
            counts = (
                pa.table(columns)
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from counts.to_batches()

    @F.arrow_udf("array<int>")
    def apply_merges(words: pa.Array) -> pa.Array:
        return vocabulary_bc.value.merge(words)

    top_words = (
        docs_df.select(F.col(text_col).cast("string"))
        .mapInArrow(count_words, "word binary, n_sum long")
        .filter(F.length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n_sum").alias("count"))
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
        .repartition(spark.sparkContext.defaultParallelism)
        .select("word", apply_merges("word").alias("ids"))
        .toArrow()
    )
    entries = dict(
        zip(top_words["word"].to_pylist(), top_words["ids"].to_pylist(), strict=True)
    )
    return Lexicon(
        vocabulary_bc,
        distribute_file(spark, "lexicon.fst", compile_transducer(entries)),
    )


def encode(
    docs_df: DataFrame,
    lexicon: Lexicon,
    *,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each row's full text, matching the `tokenizers` library.

    Special tokens are not added, but those that appear in the text are encoded. Null, empty and
    blank texts produce no ids. Row order is preserved, and an existing `output_col` is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = Transducer(SparkFiles.get(lexicon.file_name))
        for texts in arrays.chunk_texts(batches, _CHUNK_BYTES):
            yield _encode(texts, lexicon.vocabulary.value, transducer)

    # Mark the UDF nondeterministic so Spark does not rerun it for each expression using the ids.
    encode_udf = encode_batches.asNondeterministic()
    return docs_df.withColumn(output_col, encode_udf(F.col(text_col).cast("string")))


def decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of space-joined tokens, matching how `tokenizers` decodes such a vocabulary.

    Special tokens are kept. Null or unknown ids are skipped; rows without ids get an empty string.
    """
    distribute_library(docs_df.sparkSession)
    tokens_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = arrays.to_numpy(batch.value_lengths().fill_null(0))
            for chunk in arrays.chunk_slices(lengths, _CHUNK_BYTES // 4):
                yield _decode(batch[chunk], tokens_bc.value)

    return docs_df.withColumn(
        output_col, decode_batches(F.col(ids_col).cast("array<int>"))
    )


def round_trip(
    docs_df: DataFrame,
    lexicon: Lexicon,
    *,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = Transducer(SparkFiles.get(lexicon.file_name))
        for texts in arrays.chunk_texts(batches, _CHUNK_BYTES):
            ids = _encode(texts, lexicon.vocabulary.value, transducer)
            decoded = _decode(ids, lexicon.vocabulary.value.tokens)
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    struct_col = unique_column_name(docs_df, "round_trip")
    round_trip_udf = encode_and_decode.asNondeterministic()
    output_cols = {
        ids_col: F.col(struct_col)["ids"],
        decoded_col: F.col(struct_col)["decoded"],
    }
    result_df = docs_df.withColumn(
        struct_col, round_trip_udf(F.col(text_col).cast("string"))
    )
    return result_df.withColumns(output_cols).drop(struct_col)


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = arrays.to_numpy(id_lists.flatten().fill_null(-1))
    token_exists = np.append(arrays.to_numpy(tokens.is_valid()), False)
    is_known = token_exists[np.clip(ids, -1, len(tokens))]
    bounds = arrays.offsets(arrays.to_numpy(id_lists.value_lengths().fill_null(0)))
    counts = np.diff(arrays.offsets(is_known)[bounds])
    return pc.binary_join(arrays.to_lists(tokens.take(ids[is_known]), counts), " ")


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, transducer: Transducer
) -> pa.ListArray:
    """Encode texts, processing each distinct whitespace-delimited string and word only once."""
    strings = pc.ascii_split_whitespace(texts)
    distinct_strings = strings.flatten().dictionary_encode()
    words = vocabulary.split(distinct_strings.dictionary)
    distinct_words = words.flatten().dictionary_encode()
    word_ids = _encode_words(distinct_words.dictionary, vocabulary, transducer)
    string_ids = _concat_list_groups(word_ids.take(distinct_words.indices), words)
    return _concat_list_groups(string_ids.take(distinct_strings.indices), strings)


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, transducer: Transducer
) -> pa.ListArray:
    cached_ids, counts = transducer.lookup(*arrays.from_binary(words))
    is_miss = counts == 0
    fallback_ids, counts[is_miss] = arrays.from_lists(
        vocabulary.merge(words.filter(is_miss))
    )
    is_fallback = np.repeat(is_miss, counts)
    ids = np.empty(len(is_fallback), np.int32)
    ids[~is_fallback] = cached_ids
    ids[is_fallback] = fallback_ids
    return arrays.to_lists(ids, counts)


def _concat_list_groups(lists: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate consecutive `lists`, using the list lengths in `groups` as the group sizes."""
    return pa.ListArray.from_arrays(lists.offsets.take(groups.offsets), lists.values)
