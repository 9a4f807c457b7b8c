"""Lexicon-based toxicity scoring with fuzzy matching. Quoted terms are weighted lower than direct abuse.

`lexicon` learns the terms, `levenshtein` matches them by edit distance, `abuse_evidence` weights each match by its
context, and logistic regression converts the total and density of that evidence into a probability.

Each row is scored independently from its text alone, so duplicate rows and null ids are preserved. Null or empty text
scores the same as any text without evidence. Training ignores null labels and labels with no matching document, and
treats a document with conflicting labels as toxic. With no labels, the seed terms and default coefficients are used.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    struct,
    xxhash64,
)

from tillwise.frames.scratch import materialize_with_aggregates
from tillwise.llm.abuse_evidence import EVIDENCE_SCHEMA, Term, weigh_evidence
from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.documents import doc_id, map_texts, text
from tillwise.llm.lexicon import SEED_TERMS, learn_lexicon
from tillwise.llm.words import Words

# Prior coefficients for the intercept, total evidence and evidence density. Fitting is regularized towards them.
_DEFAULT_COEFFICIENTS = np.array([-4.0, 3.0, 1.5])
_MAX_ITERATIONS = 200

_SHINGLE_WORDS = 5


class ToxicityModel(NamedTuple):
    """A lexicon and the logistic regression coefficients (`curve`)."""

    lexicon: tuple[Term, ...]
    curve: tuple[float, ...]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` hash-sampled documents that have a `toxic` label of 0 or 1 in `labels`."""
    train_df, num_examples, num_toxic = materialize_with_aggregates(
        _select_training_examples(docs, labels, max_examples),
        count("*"),
        count_if("toxic"),
    )
    lexicon = learn_lexicon(
        train_df, min((num_toxic + 1) / (num_examples + 2), 0.9), seeds
    )
    train_table = (
        _with_evidence(train_df, lexicon)
        .select(col("toxic").cast("double"), *_features())
        .toArrow()
    )
    targets, *features = (column.to_numpy() for column in train_table.columns)
    return ToxicityModel(
        lexicon,
        tuple(
            _fit_logistic_regression(np.column_stack(features), targets)
            .round(6)
            .tolist()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per document: `doc_id`, `score` from 0 to 1, `n_matches` and `n_quoted` (quoted matches)."""
    logit = sum(
        coefficient * feature for coefficient, feature in zip(model.curve, _features())
    )
    evidence_df = _with_evidence(docs.select(doc_id(), text()), model.lexicon)
    return evidence_df.select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), "n_matches", "n_quoted"
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, whose rare words would otherwise be learned as lexicon terms."""
    is_toxic = bool_or(col("toxic").cast("boolean")).alias("toxic")
    doc_labels_df = (
        labels.select(doc_id(), "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )
    texts_df = docs.select(doc_id(), text())
    sample_df = texts_df.join(
        broadcast(
            doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        ),
        "doc_id",
    )

    deduped_df = map_texts(
        sample_df, _min_max_shingle_hashes, "least long, greatest long"
    )
    for hash_col in ("least", "greatest"):
        first_row = F.min(struct(*deduped_df.columns)).alias("first")
        deduped_df = (
            deduped_df.groupBy(hash_col, "toxic").agg(first_row).select("first.*")
        )
    return texts_df.join(
        broadcast(deduped_df.select("doc_id", "toxic").distinct()), "doc_id"
    ).select("toxic", "text")


def _min_max_shingle_hashes(texts: pa.Array) -> dict:
    """Return each text's minimum and maximum shingle hash. Near-duplicates are likely to share at least one."""
    shingles, lengths = Words.of(texts).shingles(_SHINGLE_WORDS)
    hashes = shingles.view(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    return {
        "least": np.minimum.reduceat(hashes, starts),
        "greatest": np.maximum.reduceat(hashes, starts),
    }


def _with_evidence(df: DataFrame, lexicon: tuple[Term, ...]) -> DataFrame:
    return map_texts(df, partial(weigh_evidence, lexicon=lexicon), EVIDENCE_SCHEMA)


def _features() -> list[Column]:
    per_hundred_tokens = 100 * col("evidence") / greatest("n_tokens", lit(1))
    return [lit(1.0), log1p("evidence"), log1p(per_hundred_tokens)]


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit logistic regression with a unit-variance Gaussian prior, using Newton steps clipped to unit norm."""
    coefficients = _DEFAULT_COEFFICIENTS.copy()
    for _ in range(_MAX_ITERATIONS):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (targets - probs) - (
            coefficients - _DEFAULT_COEFFICIENTS
        )
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + np.eye(len(coefficients)),
            gradient,
        )
        coefficients += step / max(np.linalg.norm(step), 1)
        if np.linalg.norm(step) < 1e-8:
            return coefficients
    raise ArithmeticError("The toxicity curve did not converge")
