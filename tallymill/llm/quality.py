"""Score document quality with a factorisation machine.

The features are hashed words, text structure statistics and hashed metadata, with pairwise
interactions between all of them. The model is trained on a bounded sample of labelled documents,
then scores all documents in a single pass without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import map_arrow_batches, build_list_array
from tallymill.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from tallymill.llm.tables import sanitise_text
from tallymill.llm.words import hash_words

WORD_FEATURES = 1 << 16
METADATA_FEATURES = 1 << 12
MAX_EXAMPLES = 10_000

# Character classes whose proportion of a text is used as a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`|~",
    string.whitespace,
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(b) in chars for chars in _CHARACTER_CLASSES] for b in range(256)], float
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 4
_NUM_FEATURES = _NUM_STATISTICS + METADATA_FEATURES + WORD_FEATURES

# Lower bound on the standard deviation, so scaling does not inflate near-constant statistics.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its metadata columns and standardisation parameters."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]
    centres: np.ndarray
    spreads: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = MAX_EXAMPLES,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model to predict `labels.quality` from `text` and categorical `metadata`.

    Documents and labels are joined on `doc_id`. At most `max_examples` documents are sampled by id
    hash, so the model does not depend on partitioning or row order. Labels other than 0 and 1, null
    ids and unmatched rows are ignored. Duplicate ids are reduced to one example with the mean label
    and the lexicographically greatest text. With no examples, the model scores everything 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    content = F.struct(
        sanitise_text().alias("text"), _hash_metadata(metadata).alias("metadata")
    )
    examples = (
        docs.select("doc_id", content.alias("content"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("content").alias("content"))
    )
    rows, targets = _collect_training_data(examples)
    statistics = rows.values[rows.features < _NUM_STATISTICS].reshape(
        -1, _NUM_STATISTICS
    )
    means = np.zeros(_NUM_STATISTICS)
    scales = np.ones(_NUM_STATISTICS)
    if len(targets):
        means = statistics.mean(axis=0)
        scales = statistics.std(axis=0).clip(_MIN_SCALE)
    scaled = _standardise(rows, means, scales)
    fm = FactorisationMachine.fit(scaled, targets, _NUM_FEATURES, config)
    return QualityModel(fm, metadata, means, scales)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep: Sequence[str] = ("doc_id",),
    output_col: str = "score",
) -> DataFrame:
    """Return the `keep` columns of every row and a quality score from 0 to 1 in `output_col`.

    An existing column of that name is replaced. Texts are never truncated. Null text is scored as
    an empty string, and null metadata is its own category. Duplicate rows get the same score, and
    empty input returns an empty DataFrame.
    """
    broadcast_fm = docs.sparkSession.sparkContext.broadcast(model.machine)
    means, scales = model.centres, model.spreads

    def score_batch(texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
        return [
            broadcast_fm.value.chances(
                _standardise(_extract_features(texts, metadata), means, scales)
            )
        ]

    return map_arrow_batches(
        docs,
        keep,
        [sanitise_text(), _hash_metadata(model.metadata)],
        score_batch,
        f"{output_col} double",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, with all columns unchanged."""
    temp_col = "score" + "_" * max(map(len, docs.columns))
    scored = score_quality(docs, model, docs.columns, temp_col)
    return scored.filter(F.col(temp_col) >= threshold).drop(temp_col)


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = [F.xxhash64(F.lit(idx), column) for idx, column in enumerate(metadata)]
    return F.array(*[F.pmod(h, F.lit(METADATA_FEATURES)) for h in hashes]).cast(
        "array<int>"
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse rows of text statistics, hashed metadata and an L2-normalised bag of words."""
    num_docs = len(texts)
    hashes, doc_idx = hash_words(texts)
    word_counts = np.bincount(doc_idx, minlength=num_docs).clip(1)
    doc_word_keys = doc_idx * WORD_FEATURES + (
        hashes % np.uint64(WORD_FEATURES)
    ).astype(np.int64)
    doc_word_keys, term_counts = np.unique(doc_word_keys, return_counts=True)
    word_rows, word_features = np.divmod(doc_word_keys, WORD_FEATURES)
    term_freqs = term_counts / word_counts[word_rows]

    repeated_word_rows = doc_idx[1:][
        (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    ]
    statistics = np.column_stack(
        [
            np.log(word_counts),
            np.bincount(word_rows, minlength=num_docs) / word_counts,
            np.bincount(repeated_word_rows, minlength=num_docs) / word_counts,
            np.sqrt(np.bincount(word_rows, term_freqs**2, minlength=num_docs)),
            _character_class_ratios(texts),
        ]
    )
    categories = metadata.flatten().to_numpy()
    coo_blocks = [
        (*np.indices(statistics.shape).reshape(2, -1), statistics.ravel()),
        (
            pc.list_parent_indices(metadata),
            _NUM_STATISTICS + categories,
            np.ones(len(categories)),
        ),
        (
            word_rows,
            _NUM_STATISTICS + METADATA_FEATURES + word_features,
            np.sqrt(term_freqs),
        ),
    ]
    rows, features, values = map(np.concatenate, zip(*coo_blocks, strict=True))
    order = np.argsort(rows, kind="stable")
    return SparseRows(np.bincount(rows), features[order], values[order])


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
    )
    return counts @ _BYTE_CLASS_MATRIX / counts.sum(axis=1, keepdims=True).clip(1)


def _standardise(rows: SparseRows, means: np.ndarray, scales: np.ndarray) -> SparseRows:
    """Convert statistics to z-scores, then apply arcsinh so outliers grow only logarithmically."""
    values = rows.values.astype(np.float64)
    is_statistic = rows.features < _NUM_STATISTICS
    z_scores = (values[is_statistic].reshape(-1, _NUM_STATISTICS) - means) / scales
    values[is_statistic] = np.arcsinh(z_scores).ravel()
    return SparseRows(rows.lengths, rows.features, values)


def _collect_training_data(examples: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Featurise the bounded sample on the executors and collect features and labels in id order."""

    def featurise_batch(texts: pa.Array, metadata: pa.Array) -> list[pa.Array]:
        rows = _extract_features(texts, metadata)
        downcast_arrays = rows.features.astype(np.int32), rows.values.astype(np.float32)
        return [build_list_array(array, rows.lengths) for array in downcast_arrays]

    inputs = [F.col("content.text"), F.col("content.metadata")]
    schema = "features array<int>, amounts array<float>"
    table = map_arrow_batches(
        examples, ["doc_id", "label"], inputs, featurise_batch, schema
    ).toArrow()
    table = table.sort_by("doc_id")
    lengths = pc.list_value_length(table["features"]).to_numpy()
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "amounts")
    )
    return SparseRows(lengths, features, values), table["label"].to_numpy()
