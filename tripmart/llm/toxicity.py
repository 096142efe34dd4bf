"""Toxicity scoring with weak supervision (Ratner et al., 2017).

1. Lexicon and regex labeling functions (*voters*) flag texts. Some are handwritten. Additional
   lexicons are mined from any available labels, to cover languages without a curated word list.
2. A generative label model estimates the voters' accuracies and correlations from the votes on all
   training documents, and converts each document's votes into a posterior label.
3. A logistic regression over words and stems is trained on those posterior labels. Only this
   classifier scores documents, so scores also reflect words that co-occur with the voters' terms.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.llm import arrays
from tripmart.llm.cluster import (
    save,
    save_with_count,
    save_with_metrics,
    distribute_library,
)
from tripmart.llm.frames import uniform
from tripmart.llm.label_model import LabelModel, fit_label_model
from tripmart.sources.workspace import prepare_lookup_table, temporary_tables

# Bounds the number of distinct vote patterns, whose counts are collected to the driver.
MAX_VOTERS = 20
_MAX_MINED_TERMS = 1_000
_MAX_CLASSIFIER_TERMS = 4_000
_STEM_LENGTHS = (3, 4, 5)
# Minimum log-likelihood ratio against the null hypothesis that a term is uninformative.
_MIN_EVIDENCE = 8.0
_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}]+")
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Voter:
    """A labeling function that flags texts containing one of its `terms` or matching `pattern`.

    A term is a lowercase word, or a lowercase stem followed by "*". Patterns use RE2 syntax.
    """

    name: str
    terms: frozenset[str] = frozenset()
    pattern: str | None = None

    @classmethod
    def lexicon(cls, name: str, terms: str) -> "Voter":
        return cls(name, frozenset(terms.split()))


# Common abusive language in English. Individual voters can be noisy; the label model weights them.
STANDARD_VOTERS = (
    Voter.lexicon(
        "stupidity", "cretin dimwit dumb idiot idiot* imbecile moron moron* stupid"
    ),
    Voter.lexicon(
        "name_calling", "bastard coward creep freak jerk loser scum scumbag vermin"
    ),
    Voter.lexicon(
        "contempt", "despicable disgusting filthy pathetic repulsive vile worthless"
    ),
    Voter.lexicon(
        "profanity", "asshole bitch bitch* bullshit fuck fuck* motherfucker shit shitty"
    ),
    Voter(
        "attack",
        pattern=r"(?i)\byou(?:'re| are)? (?:such an?|an? \w+ing|nothing but)\b",
    ),
    Voter(
        "dismissal", pattern=r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b"
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(?:(?:kill|hurt|beat) (?:you|yourself)|hope you die)\b",
    ),
    Voter(
        "masked_abuse",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|1d10t)",
    ),
    Voter("shouting", pattern=r"(?:\b[A-Z]{3,}[ ,!]+){3}[A-Z]{3,}!"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, along with the voters and label model used to train it."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    weights: dict[str, float]
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = STANDARD_VOTERS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 40_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on `docs`, with optional 0/1 `labels` for some of the document ids.

    The label model is fitted on all documents. Lexicon mining and classifier training use
    deterministic samples with an expected size of at most `sample_rows`, deduplicated by text.
    Label rows with a null label or id are ignored, and conflicting labels resolve to 1. Null texts
    are treated as empty. If `docs` is empty, the model gives every text the same low score.
    """
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ConfigError(f"expected 1 to {MAX_VOTERS} voters, got {len(voters)}")
    distribute_library(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    texts = docs.select(F.col(id_col).alias("id"), text)
    if labels is None:
        labels = docs.select(id_col, F.lit(0).alias(label_col)).limit(0)
    label = (F.col(label_col).cast("int") > 0).cast("double").alias("label")
    labels = labels.select(F.col(id_col).alias("id"), label).dropna().groupBy("id")

    with temporary_tables():
        labels, num_labels = save_with_count(
            labels.agg(F.max("label").alias("label")), "labels"
        )
        examples = _build_training_examples(
            texts, _sample(labels, num_labels, sample_rows, seed)
        )
        mined_terms = _mine_toxic_terms(
            *examples, least_precision=0.8, limit=_MAX_MINED_TERMS
        )
        voters = (
            *voters,
            *_build_lexicon_voters(mined_terms, MAX_VOTERS - len(voters)),
        )

        doc_votes = texts.select("id", _vote_bitmask(voters).alias("votes")).join(
            labels, "id", "left"
        )
        doc_votes, num_docs = save_with_count(doc_votes, "votes")
        vote_patterns = (
            doc_votes.groupBy("votes", "label")
            .count()
            .orderBy("votes", "label")
            .toArrow()
        )
        votes, known_labels, counts = map(arrays.to_numpy, vote_patterns.columns)
        label_model = fit_label_model(
            _unpack_votes(votes, len(voters)), counts, known_labels
        )

        posterior = F.coalesce("label", _posterior(label_model)).alias("label")
        weak_labels = _sample(doc_votes, num_docs, sample_rows, seed + 1).select(
            "id", posterior
        )
        examples = _build_training_examples(
            texts, weak_labels.groupBy("id").agg(F.max("label").alias("label"))
        )
        terms = _mine_toxic_terms(
            *examples, least_precision=0.5, limit=_MAX_CLASSIFIER_TERMS
        )
        terms = sorted({*terms}.union(*(voter.terms for voter in voters)))
        return ToxicityModel(voters, label_model, *_fit_classifier(*examples, terms))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add or replace `output_col` with the probability that each row's full text is toxic.

    Each term counts once per text, so text length neither dilutes nor inflates the score. Null and
    empty texts get the same score as any text with no known terms.
    """
    distribute_library(docs.sparkSession)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = broadcast_weights.value
        find_terms = _TermFinder(weights)
        for texts in arrays.chunk_texts(batches, _CHUNK_BYTES):
            sums = [
                math.fsum(map(weights.get, find_terms(text)))
                for text in texts.to_pylist()
            ]
            yield pa.array((1 + np.tanh((np.array(sums) + intercept) / 2)) / 2)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every dependent expression.
    return docs.withColumn(
        output_col, score.asNondeterministic()(F.col(text_col).cast("string"))
    )


def _extract_words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(" ".join(set(text.lower().split()))))


def _with_stems(words: set[str]) -> set[str]:
    return words | {
        f"{word[:n]}*" for n in _STEM_LENGTHS for word in words if len(word) > n
    }


class _TermFinder:
    """Finds the given terms in a text, stemming only the words that share a prefix with a term."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._terms = frozenset(terms)
        self._beginnings = {term[: _STEM_LENGTHS[0]] for term in terms}

    def __call__(self, text: str) -> frozenset[str]:
        prefixes = self._beginnings
        prefix_len = _STEM_LENGTHS[0]
        return self._terms & _with_stems(
            {w for w in _extract_words(text) if w[:prefix_len] in prefixes}
        )


def _sample(df: DataFrame, num_rows: int, sample_size: int, seed: int) -> DataFrame:
    return df.filter(uniform(seed, "id") * num_rows < sample_size)


def _build_training_examples(
    texts: DataFrame, labels: DataFrame
) -> tuple[DataFrame, int, float]:
    """Return distinct texts with their mean `label`, their count and the smoothed positive rate."""
    grouped_by_text = texts.join(prepare_lookup_table(labels, "sample"), "id").groupBy(
        "text"
    )
    examples, metrics = save_with_metrics(
        grouped_by_text.agg(F.avg("label").alias("label")),
        "examples",
        n="count(*)",
        toxic="sum(label)",
    )
    return examples, metrics["n"], ((metrics["toxic"] or 0) + 0.1) / (metrics["n"] + 1)


def _mine_toxic_terms(
    examples: DataFrame,
    num_examples: int,
    base_rate: float,
    least_precision: float,
    limit: int,
) -> dict[str, int]:
    """Select the terms whose toxicity rate most significantly exceeds `base_rate`.

    Returns a mapping from term to document frequency.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freq, toxic_freq = Counter(), Counter()
            for text, label in zip(
                batch["text"], batch["label"].to_pylist(), strict=True
            ):
                terms = _with_stems(_extract_words(text.as_py()))
                doc_freq.update(terms)
                toxic_freq.update(terms if label >= 0.5 else ())
            columns = [
                list(doc_freq),
                list(doc_freq.values()),
                [toxic_freq.get(term, 0) for term in doc_freq],
            ]
            yield pa.record_batch(columns, schema=schema)

    schema = pa.schema({"term": pa.string(), "texts": pa.int64(), "toxic": pa.int64()})
    counts = examples.mapInArrow(
        count_terms, "term string, texts long, toxic long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("texts").alias("texts"), (F.sum("toxic") / F.sum("texts")).alias("p")
    )
    p = F.col("p")
    kl_divergence = p * F.log(p / base_rate) + F.zeroifnull(
        (1 - p) * F.log((1 - p) / (1 - base_rate))
    )
    evidence = F.col("texts") * kl_divergence
    significant_terms = counts.filter(
        (p >= max(least_precision, base_rate)) & (evidence >= _MIN_EVIDENCE)
    )
    return {
        row.term: row.texts
        for row in significant_terms.orderBy(evidence.desc(), "term").take(limit)
    }


def _build_lexicon_voters(doc_freq: dict[str, int], max_voters: int) -> list[Voter]:
    """Assign terms round-robin to at most `max_voters` voters, so distinct words vote separately.

    A word is grouped with any of its stems that occur in exactly the same texts.
    """
    term_groups = defaultdict(set)
    for term, num_docs in doc_freq.items():
        term_groups[term[: _STEM_LENGTHS[0]], num_docs].add(term)
    assignments = (
        list(term_groups.values())[offset::max_voters] for offset in range(max_voters)
    )
    return [
        Voter(f"mined_{n}", frozenset().union(*groups))
        for n, groups in enumerate(assignments)
        if groups
    ]


def _vote_bitmask(voters: Sequence[Voter]) -> Column:
    """Return a bitmask with one bit per voter, set if that voter flags the row's `text`."""

    @F.arrow_udf("long")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_terms = _TermFinder([term for voter in voters for term in voter.terms])
        for texts in arrays.chunk_texts(batches, _CHUNK_BYTES):
            matched_terms = list(map(find_terms, texts.to_pylist()))
            votes = np.zeros(len(texts), np.int64)
            for bit, voter in enumerate(voters):
                is_flagged = ~np.fromiter(
                    map(voter.terms.isdisjoint, matched_terms), bool
                )
                if voter.pattern:
                    is_flagged |= arrays.to_numpy(
                        pc.match_substring_regex(texts, voter.pattern)
                    )
                votes[is_flagged] |= 1 << bit
            yield pa.array(votes)

    return vote("text")


def _unpack_votes(votes: np.ndarray, num_voters: int) -> np.ndarray:
    return ((votes[:, None] >> np.arange(num_voters)) & 1).astype(np.int8)


def _posterior(model: LabelModel) -> Column:
    @F.arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(
            model.posterior(_unpack_votes(arrays.to_numpy(votes), len(model.parents)))
        )

    return posterior("votes")


def _fit_classifier(
    examples: DataFrame, num_examples: int, base_rate: float, terms: Sequence[str]
) -> tuple[dict[str, float], float]:
    """Fit a logistic regression and return its term weights and intercept.

    A soft label p counts as a positive example with weight p and a negative one with weight 1 - p.
    """
    if not terms or not 0.5 < base_rate * num_examples < num_examples - 0.5:
        return {}, math.log(base_rate / (1 - base_rate))
    find_terms = _TermFinder(terms)
    term_to_index = {term: n for n, term in enumerate(terms)}

    @F.arrow_udf("array<int>")
    def find_term_indices(texts: pa.Array) -> pa.Array:
        indices = (
            sorted(map(term_to_index.get, find_terms(text.as_py()))) for text in texts
        )
        return pa.array(indices, pa.list_(pa.int32()))

    @F.udf(VectorUDT(), useArrow=False)
    def as_vector(indices: list[int]) -> SparseVector:
        return SparseVector(len(terms), indices, [1.0] * len(indices))

    # Most texts contain none of the terms, so grouping leaves few rows for training to iterate over.
    train_df = examples.select(
        find_term_indices("text").alias("terms"), "label"
    ).groupBy("terms")
    train_df = train_df.agg(
        F.array(F.sum(1 - F.col("label")), F.sum("label")).alias("weights")
    )
    train_df = train_df.select(
        "terms", F.posexplode("weights").alias("label", "weight")
    )
    train_df = train_df.filter("weight > 0").select(
        as_vector("terms").alias("features"), "label", "weight"
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=0.1 / num_examples,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(save(train_df, "features"))
    return (
        dict(zip(terms, model.coefficients.toArray().tolist(), strict=True)),
        model.intercept,
    )
