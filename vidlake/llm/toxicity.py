"""Train a toxicity classifier with weak supervision and a small labelled set.

1. Mine additional lexicons from the labelled documents, in any language, to use as labelling functions.
2. Apply the labelling functions to every document, and fit a label model to the vote counts to estimate
   each function's reliability.
3. Train a logistic regression on the label model's posteriors. It selects its own terms, so it also learns
   words that no labelling function covers. See Ratner et al., "Data Programming" (2016).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from vidlake.llm.label_model import LabelModel, fit_label_model
from vidlake.llm.rows import hash_to_uniform
from vidlake.llm.terms import count_terms, select_discriminative_terms, sanitize_text
from vidlake.llm.texts import make_batch_udf
from vidlake.llm.voters import (
    ENGLISH_LABELLING_FUNCTIONS,
    Lexicon,
    LabellingFunctionSet,
    Pattern,
)
from vidlake.operators.joins import skew_join
from vidlake.workspace import (
    checkpointed,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
)

EXAMPLES_PER_CLASS = 10_000
MAX_TERMS = 2048
N_MINED_LEXICONS = 4
MIN_EVIDENCE = 12
MIN_LEXICON_LIFT = 40
MIN_FEATURE_LIFT = 20
REG_PARAM = 0.02
TRAINING_ITERATIONS = 1000


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts classifier features from text: a bias term, length, pattern matches and term counts."""

    patterns: Sequence[Pattern]
    terms: Sequence[str]

    def __len__(self) -> int:
        return 2 + len(self.patterns) + len(self.terms)

    def of(self, texts: pa.Array) -> Iterator[list[tuple[int, float]]]:
        """Yield a sparse feature vector for each text, as (index, value) pairs."""
        pattern_matches = [pattern.fires(texts) for pattern in self.patterns]
        for row, (n_words, counts) in enumerate(count_terms(texts, self.terms)):
            yield [
                (0, 1.0),
                (1, math.log10((n_words + 100) / 500)),
                *(
                    (2 + index, 1.0)
                    for index, matches in enumerate(pattern_matches)
                    if matches[row]
                ),
                *(
                    (2 + len(pattern_matches) + index, math.log2(1 + count))
                    for index, count in counts.items()
                ),
            ]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the labelling functions and label model used to train it."""

    panel: LabellingFunctionSet
    label_model: LabelModel
    features: FeatureExtractor
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability, based only on the full text. Null is treated as an empty string."""
        extractor = self.features
        weights = self.weights.tolist()

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = [
                sum(weights[index] * value for index, value in row)
                for row in extractor.of(texts)
            ]
            return pa.array(_sigmoid(np.array(logits, float)))

        return make_batch_udf(score_batch, "DOUBLE")(sanitize_text(text))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lfs: LabellingFunctionSet = ENGLISH_LABELLING_FUNCTIONS,
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``. ``labels`` has ``doc_id, toxic`` and may be sparse or empty.

    Votes are counted over all documents. Lexicons and the classifier are fitted on samples of up to roughly
    ``examples_per_class`` distinct texts per class. Sampling is hash-based, so runs are reproducible.

    Labels with a null field or a value other than 0 or 1 are ignored. A document with several labels is toxic
    if any of them is 1. Documents with a null id are unlabelled. Without training data, all scores are 0.5.
    """
    gold_labels = labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1)).groupBy(
        "doc_id"
    )
    gold_labels, label_counts = checkpoint_with_metrics(
        gold_labels.agg((F.max("toxic") == 1).alias("is_positive")).withColumn(
            "doc_id", col("doc_id").cast("bigint")
        ),
        clean=count_if(~col("is_positive")),
        toxic=count_if("is_positive"),
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    rates = _sampling_rates(
        [label_counts["clean"], label_counts["toxic"]], examples_per_class
    )
    sampled_labels = checkpoint_lookup_table(
        gold_labels.filter(hash_to_uniform("doc_id") < _class_sampling_rate(rates))
    )
    lfs = _with_mined_lexicons(lfs, skew_join(texts, sampled_labels, ["doc_id"]))

    label_model, class_sizes = _fit_label_model(texts, gold_labels, lfs)
    examples = _sample_weakly_labelled(
        texts, lfs, label_model, _sampling_rates(class_sizes, examples_per_class)
    )
    selected_terms = select_discriminative_terms(
        examples, MIN_EVIDENCE, MIN_FEATURE_LIFT, MAX_TERMS
    )
    extractor = FeatureExtractor(lfs.patterns, sorted({*lfs.terms, *selected_terms}))
    return ToxicityModel(lfs, label_model, extractor, _fit_weights(examples, extractor))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 to every row, including duplicates. Identical texts get the same score."""
    return docs.withColumn("score", model.score("text"))


def _with_mined_lexicons(
    lfs: LabellingFunctionSet, labelled_docs: DataFrame
) -> LabellingFunctionSet:
    """Split mined toxic terms round-robin into new lexicons, and add hit-count and density lexicons over all terms."""
    mined_terms = select_discriminative_terms(
        labelled_docs, MIN_EVIDENCE, MIN_LEXICON_LIFT, MAX_TERMS
    )
    mined_lexicons = [
        Lexicon(f"mined {i}", tuple(mined_terms[i::N_MINED_LEXICONS]))
        for i in range(N_MINED_LEXICONS)
    ]
    all_terms = (*lfs.terms, *mined_terms)
    combined_lexicons = [
        Lexicon("repeated", all_terms, min_hits=2),
        Lexicon("dense", all_terms, min_share=0.005),
    ]
    return LabellingFunctionSet(
        [*lfs.lexicons, *mined_lexicons, *combined_lexicons], lfs.patterns
    )


def _fit_label_model(
    texts: DataFrame, gold_labels: DataFrame, lfs: LabellingFunctionSet
) -> tuple[LabelModel, np.ndarray]:
    """Fit the label model to the votes on all documents, and return it with the predicted clean and toxic counts."""
    doc_votes = skew_join(
        texts.select("doc_id", lfs.votes("text").alias("votes")),
        gold_labels,
        ["doc_id"],
        "left",
    )
    vote_counts = (
        doc_votes.groupBy("votes", col("is_positive").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = lfs.vote_matrix(vote_counts["votes"].to_numpy())
    counts = vote_counts["count"].to_numpy()
    model = fit_label_model(votes, counts, vote_counts["label"].to_numpy())
    return model, np.bincount(model.posteriors(votes) > 0.5, counts, minlength=2)


def _sample_weakly_labelled(
    texts: DataFrame, lfs: LabellingFunctionSet, model: LabelModel, rates: list[float]
) -> DataFrame:
    """Return a stratified sample of distinct texts, with their ``posterior`` and inverse-probability ``weight``."""

    def compute_posteriors(votes: pa.Array) -> pa.Array:
        return pa.array(model.posteriors(lfs.vote_matrix(votes.to_numpy())))

    return checkpointed(
        texts.select("text", hash_to_uniform("text").alias("draw"))
        .filter(col("draw") < max(rates))
        .withColumn(
            "posterior", make_batch_udf(compute_posteriors, "DOUBLE")(lfs.votes("text"))
        )
        .withColumn("is_positive", col("posterior") > 0.5)
        .filter(col("draw") < _class_sampling_rate(rates))
        .distinct()
        .withColumn("weight", 1 / _class_sampling_rate(rates))
    )


def _fit_weights(examples: DataFrame, extractor: FeatureExtractor) -> np.ndarray:
    """Fit an L2-regularised logistic regression to the posteriors with Nesterov accelerated gradient descent."""
    entry_type = pa.struct({"position": pa.int32(), "value": pa.float64()})

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(extractor.of(texts), pa.list_(entry_type))

    entries = make_batch_udf(
        extract_features, "ARRAY<STRUCT<position: INT, value: DOUBLE>>"
    )(sanitize_text("text"))
    sample = (
        examples.select("draw", "posterior", "weight", entries.alias("entries"))
        .toArrow()
        .sort_by("draw")
    )
    weights = lookahead = np.zeros(len(extractor))
    if not len(sample):
        return weights
    rows = pc.list_parent_indices(sample["entries"]).to_numpy()
    columns, values = (
        field.to_numpy() for field in pc.list_flatten(sample["entries"]).flatten()
    )
    targets = sample["posterior"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    sample_weights = sample_weights / sample_weights.mean()
    # An upper bound on the curvature gives each feature a step size that cannot overshoot.
    row_bounds = sample_weights * np.bincount(rows, np.abs(values)) / 4
    curvature = (
        np.bincount(columns, np.abs(values) * row_bounds[rows], len(extractor))
        + REG_PARAM
    )
    for step in range(TRAINING_ITERATIONS):
        errors = sample_weights * (
            _sigmoid(np.bincount(rows, lookahead[columns] * values)) - targets
        )
        gradient = (
            np.bincount(columns, errors[rows] * values, len(extractor))
            + REG_PARAM * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _sampling_rates(
    class_sizes: Sequence[float], examples_per_class: int
) -> list[float]:
    return [min(1.0, examples_per_class / max(float(size), 1)) for size in class_sizes]


def _class_sampling_rate(rates: list[float]) -> Column:
    return when(col("is_positive"), rates[1]).otherwise(rates[0])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
