"""Document classification by co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another its metadata (:mod:`.quality_views`). In each
round, both score the whole corpus, and the confident predictions of one become pseudo-labelled
examples for the other. Their calibrated log-odds are then combined, with weights fitted on
held-out predictions. This is done for each label, such as quality and toxicity.

Features are computed once and materialised. Only a bounded number of examples is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillbook.llm.logistic import Classifier, calibrate, fit_calibrated, probability
from tillbook.llm.quality_views import VIEWS, view_inputs, extract_view_features
from tillbook.llm.tasks import (
    MEGABYTE,
    Batches,
    map_blocks,
    materialize_and_release_shuffles,
    with_computed,
)
from tillbook.operators.joins import lookup_join

DESIRED_LABEL_VALUES = {"quality": True, "toxic": False}
METADATA_COLUMNS = ("source", "lang")
MAX_LABELLED = 8000
N_CO_TRAINING_ROUNDS = 3
PSEUDO_LABEL_BATCH_SIZE = 50
MIN_CONFIDENCE = 0.95

_FEATURE_POOL_SCHEMA = "doc_id long, lot long, content array<int>, metadata array<int>"
_POOL_BLOCK_BYTES = 8 * MEGABYTE
_N_CANDIDATE_BUCKETS = 1024


@dataclass(frozen=True)
class _ViewEnsemble:
    """The two view classifiers of one label, with the weights and bias that combine them."""

    classifiers: Mapping[str, Classifier]
    weights: np.ndarray
    bias: float

    def scores(self, features: Mapping[str, pa.ListArray]) -> list[np.ndarray]:
        """Return the combined probability, followed by the probability from each view."""
        log_odds = [self.classifiers[view].log_odds(features[view]) for view in VIEWS]
        combined = self.bias + sum(
            weight * odds for weight, odds in zip(self.weights, log_odds)
        )
        return [probability(odds) for odds in (combined, *log_odds)]


@dataclass(frozen=True)
class QualityModel:
    """The model fitted by :func:`co_train`. Applying it takes one pass and no shuffle."""

    judges: Mapping[str, _ViewEnsemble]
    wanted: Mapping[str, bool]
    metadata_columns: Sequence[str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep`` and three probabilities per label for every row.

        ``<label>_score`` combines ``<label>_by_content`` and ``<label>_by_metadata``. A document is
        kept unless the undesired value of some label has a probability above 0.5, so ties are kept.
        Null text is treated as empty and null metadata as its own category. Rows are scored
        independently on their full text, regardless of id. An empty table gives an empty result.
        """
        suffixes = ["score", *(f"by_{view}" for view in VIEWS)]
        score_columns = [
            f"{label}_{suffix}" for label in self.judges for suffix in suffixes
        ]

        def predict(texts: pa.Array, tags: pa.Array) -> pa.Array:
            keep, scores = self._judge(texts, tags)
            return pa.StructArray.from_arrays([keep, *scores], ["keep", *score_columns])

        result_type = f"struct<keep: boolean, {', '.join(f'`{name}`: double' for name in score_columns)}>"
        scored = with_computed(
            docs, "verdict", result_type, predict, *view_inputs(self.metadata_columns)
        )
        return scored.select("doc_id", "verdict.*")

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that :meth:`score` marks as ``keep``, preserving all columns."""
        text, tags = view_inputs(self.metadata_columns)
        rows = docs.select(
            struct("*").alias("row"), text.alias("text"), tags.alias("tags")
        )

        def predict_keep(texts: pa.Array, tags: pa.Array) -> pa.Array:
            return pa.array(self._judge(texts, tags)[0])

        flagged = with_computed(rows, "keep", "boolean", predict_keep, "text", "tags")
        return flagged.filter("keep").select("row.*")

    def _judge(
        self, texts: pa.Array, tags: pa.Array
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        features = extract_view_features(texts, tags)
        keep, all_scores = np.ones(len(texts), bool), []
        for label, ensemble in self.judges.items():
            scores = ensemble.scores(features)
            keep &= scores[0] >= 0.5 if self.wanted[label] else scores[0] <= 0.5
            all_scores += scores
        return keep, all_scores


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    desired_values: Mapping[str, bool] = DESIRED_LABEL_VALUES,
    metadata_columns: Sequence[str] = METADATA_COLUMNS,
    max_labelled: int = MAX_LABELLED,
    n_exchanges: int = N_CO_TRAINING_ROUNDS,
    batch_size: int = PSEUDO_LABEL_BATCH_SIZE,
    confidence: float = MIN_CONFIDENCE,
) -> QualityModel:
    """Fit a model for the 0/1 columns of ``labels`` that are named in ``desired_values``.

    ``desired_values`` maps each label to the value that a good document has. At most
    ``max_labelled`` labelled documents are sampled by hash, and the rest are treated as unlabelled.
    In each of up to ``n_exchanges`` rounds, each view pseudo-labels up to ``batch_size`` new
    documents per label and class, sampled by hash from those to which it assigns a probability of
    at least ``confidence``.

    Null labels and labels of unknown or null ids are ignored. Repeated labels are resolved by
    majority vote, and a tie counts as unlabelled. Examples are deduplicated by text. Without any
    labels, or on an empty table, every probability is 0.5 and all documents are kept. Metadata
    columns missing from ``docs`` are skipped, and its other columns are ignored.
    """
    metadata_columns = [name for name in metadata_columns if name in docs.columns]
    pool = _build_feature_pool(docs, metadata_columns)
    labelled = _sample_labelled(pool, labels, list(desired_values), max_labelled)
    learners = {}
    for label, votes in zip(desired_values, labelled["votes"].flatten()):
        has_majority = pc.not_equal(votes, 0.5)
        targets = pc.greater(votes, 0.5).filter(has_majority).to_numpy().astype(bool)
        for view in VIEWS:
            learners[label, view] = _ViewLearner(
                view, labelled.filter(has_majority), targets
            )
    for _ in range(n_exchanges):
        if not _exchange_pseudo_labels(pool, learners, batch_size, confidence):
            break

    def build_ensemble(label: str) -> _ViewEnsemble:
        view_learners = [learners[label, view] for view in VIEWS]
        held_out_log_odds = np.column_stack(
            [learner.unseen_log_odds for learner in view_learners]
        )
        classifiers = {learner.view: learner.classifier for learner in view_learners}
        return _ViewEnsemble(
            classifiers,
            *calibrate(
                held_out_log_odds, view_learners[0].labels[: len(held_out_log_odds)]
            ),
        )

    return QualityModel(
        {label: build_ensemble(label) for label in desired_values},
        dict(desired_values),
        metadata_columns,
    )


class _ViewLearner:
    """The classifier and training set for one label and view. Ground-truth examples come first."""

    def __init__(self, view: str, examples: pa.Table, labels: np.ndarray) -> None:
        self.view = view
        self.examples = examples.select(["lot", view])
        self.labels = labels
        self._n_given = len(labels)
        self._fit()

    def learn(self, examples: pa.Table, labels: np.ndarray) -> None:
        new_examples = examples.select(["lot", self.view]).cast(self.examples.schema)
        self.examples = pa.concat_tables([self.examples, new_examples])
        self.labels = np.concatenate([self.labels, labels])
        self._fit()

    def _fit(self) -> None:
        features = self.examples[self.view].combine_chunks()
        self.classifier, self.unseen_log_odds = fit_calibrated(
            features, self.labels, self._n_given
        )


def _build_feature_pool(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Materialise both views of every document, with a text hash (``lot``) used for sampling."""

    def extract_features(block: pa.RecordBatch) -> Batches:
        features = extract_view_features(block["text"], block["tags"])
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "lot": block["lot"], **features}
        )

    doc_id = col("doc_id").cast("long")
    inputs = docs.select(doc_id, xxhash64("text"), *view_inputs(metadata_columns))
    return materialize_and_release_shuffles(
        map_blocks(
            inputs.toDF("doc_id", "lot", "text", "tags"),
            extract_features,
            _FEATURE_POOL_SCHEMA,
        )
    )


def _sample_labelled(
    pool: DataFrame, labels: DataFrame, label_columns: list[str], size: int
) -> pa.Table:
    label_means = struct(
        *(avg(col(name).cast("double")).alias(name) for name in label_columns)
    )
    votes = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        label_means.alias("votes")
    )
    first_doc = min_by(struct("doc_id", "votes"), "doc_id").alias("first")
    labelled = lookup_join(pool.select("doc_id", "lot"), votes, "doc_id")
    candidates = labelled.groupBy("lot").agg(first_doc).select("lot", "first.*")
    sample = broadcast(candidates.orderBy("lot").limit(size))
    return (
        pool.join(sample, ["doc_id", "lot"])
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )


def _exchange_pseudo_labels(
    pool: DataFrame,
    learners: Mapping[tuple[str, str], _ViewLearner],
    batch_size: int,
    confidence: float,
) -> bool:
    """Refit each learner with pseudo-labels from the other view. Return whether any were added."""
    other_view = dict(zip(VIEWS, reversed(VIEWS)))
    teachers = [
        (
            other_view[view],
            learners[label, other_view[view]].classifier,
            learner.examples["lot"],
        )
        for (label, view), learner in learners.items()
    ]

    def select_candidates(block: pa.RecordBatch) -> Batches:
        text_hashes, rows = np.unique(block["lot"].to_numpy(), return_index=True)
        for learner_index, (view, classifier, known_hashes) in enumerate(teachers):
            positive_prob = probability(classifier.log_odds(block[view]))[rows]
            is_new = ~np.isin(text_hashes, known_hashes.to_numpy())
            for label, class_prob in (
                (True, positive_prob),
                (False, 1 - positive_prob),
            ):
                batch = block.take(
                    rows[is_new & (class_prob >= confidence)][:batch_size]
                )
                batch = batch.append_column(
                    "pupil", pa.repeat(learner_index, len(batch))
                )
                yield batch.append_column("label", pa.repeat(label, len(batch)))

    def limit_per_group(df: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("pupil", "label", *keys).orderBy("lot")
        )
        return (
            df.withColumn("place", rank)
            .filter(col("place") <= batch_size)
            .drop("place", *keys)
        )

    candidates = map_blocks(
        pool,
        select_candidates,
        f"{_FEATURE_POOL_SCHEMA}, pupil long, label boolean",
        _POOL_BLOCK_BYTES,
    )
    # Take the top N in two stages, so that no task reads the candidates of the whole corpus.
    bucketed = candidates.withColumn(
        "shortlist", spark_partition_id() % _N_CANDIDATE_BUCKETS
    )
    pseudo_labelled = (
        limit_per_group(limit_per_group(bucketed, "shortlist")).toArrow().sort_by("lot")
    )
    for learner_index, learner in enumerate(learners.values()):
        if examples := pseudo_labelled.filter(pc.field("pupil") == learner_index):
            learner.learn(examples, examples["label"].to_numpy())
    return len(pseudo_labelled) > 0
