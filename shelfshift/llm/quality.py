"""Document quality classifier using gradient-boosted trees on features computed from the full text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.cluster import stage
from shelfshift.llm import boosting
from shelfshift.llm.arrays import change_mask, segment_sums
from shelfshift.llm.boosting import BoostSettings, TreeEnsemble
from shelfshift.llm.frames import project, text_bytes
from shelfshift.llm.text import WordBatch, flatten, batched_text_udf

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "lower_share": string.ascii_lowercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "line_break_share": b"\n",
    "sentence_end_share": b".",
    "exclamation_share": b"!?",
    "pause_share": b",;:",
    "symbol_share": b"#$%&*+/<=>@\\^_`{|}~",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}

FEATURE_NAMES = (
    "bytes",
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "mean_line_bytes",
    "distinct_line_share",
    "top_line_share",
)

_MODEL_SCHEMA = "tree int, base double, statistics array<string>, thresholds array<double>, leaves array<double>"


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: BoostSettings = BoostSettings(),
) -> TreeEnsemble:
    """Train a classifier to predict `quality` (1 or 0) from the documents whose `doc_id` appears in `labels`.

    Training runs on the driver, on at most `max_examples` documents sampled by a hash of their ids.
    Only the sampled ids are broadcast, and only their features are collected.

    Other label values, null ids and ids with no matching document are ignored. Duplicate labels and documents
    count once, and conflicting labels are averaged. With no training examples, every score is 0.5.
    """
    id_hash = F.xxhash64("doc_id")
    valid_labels = labels.filter(F.col("quality").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = stage(
        valid_labels.groupBy("doc_id").agg(
            F.avg(F.col("quality").cast("int")).alias("label")
        )
    )
    # Downsample first so that each task doesn't send a full sample to the task that applies the final limit.
    sample_fraction = 2 * max_examples / max(doc_labels.count(), 1)
    sampled_labels = (
        doc_labels.filter(id_hash / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )

    labelled_docs = project(docs, "doc_id", text=text_bytes()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_udf = batched_text_udf(_extract_feature_lists, "array<double>")
    examples = project(
        labelled_docs, "doc_id", "label", statistics=features_udf("text")
    ).distinct()
    sample = (
        examples.orderBy(id_hash, "doc_id", "statistics").limit(max_examples).toArrow()
    )
    features = (
        pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    return boosting.fit(features, sample["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `score`, the predicted probability that a document's quality is 1. Requires no shuffle.

    The score depends only on the text. Null and empty texts are scored with all features set to 0.
    """
    return docs.withColumn("score", _score(model))


def keep_good(docs: DataFrame, model: TreeEnsemble, min_score: float) -> DataFrame:
    """Return the documents whose score is at least `min_score`."""
    return docs.filter(_score(model) >= min_score)


def save_model(spark: SparkSession, model: TreeEnsemble, path: str) -> None:
    """Write a classifier to a new Parquet table, one row per tree, so that later corpora are scored consistently."""
    split_features = np.array(FEATURE_NAMES)[model.features]
    trees = zip(
        split_features.tolist(), model.thresholds.tolist(), model.leaves.tolist()
    )
    rows = [(tree_id, model.base, *tree) for tree_id, tree in enumerate(trees)]
    spark.createDataFrame(rows, _MODEL_SCHEMA).repartition(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> TreeEnsemble:
    """Load a classifier written by `save_model`."""
    _, base_scores, split_features, thresholds, leaves = zip(
        *sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
    )
    feature_indices = [
        [FEATURE_NAMES.index(name) for name in tree] for tree in split_features
    ]
    return TreeEnsemble(
        base_scores[0],
        np.array(feature_indices),
        np.array(thresholds),
        np.array(leaves),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order."""
    features = _byte_features(texts) | _word_features(texts) | _line_features(texts)
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _score(model: TreeEnsemble) -> Column:
    return batched_text_udf(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )(text_bytes())


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    feature_lists = pa.FixedSizeListArray.from_arrays(
        extract_text_features(texts).ravel(), len(FEATURE_NAMES)
    )
    return feature_lists.cast(pa.list_(pa.float64()))


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten(texts)
    sizes = np.diff(offsets)
    bin_ids = np.repeat(np.arange(len(texts)) << 8, sizes)
    bin_ids |= data
    counts = np.bincount(bin_ids, minlength=len(texts) << 8).reshape(-1, 256)
    totals = np.maximum(sizes, 1)
    features = {
        name: counts[:, list(byte_class)].sum(axis=1) / totals
        for name, byte_class in _BYTE_CLASSES.items()
    }
    entropy = (
        np.log2(totals) - (counts * np.log2(np.maximum(counts, 1))).sum(axis=1) / totals
    )
    return features | {"bytes": sizes, "byte_entropy": entropy}


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordBatch(texts)
    counts = np.diff(words.bounds)
    per_word = {
        "mean_word_bytes": words.lengths,
        "short_word_share": words.lengths <= 3,
        "long_word_share": words.lengths > 20,
    }
    features = {
        name: segment_sums(values, words.bounds) / np.maximum(counts, 1)
        for name, values in per_word.items()
    }
    features["distinct_word_share"], features["top_word_share"] = _diversity_ratios(
        words.ids, counts
    )
    bigrams = np.delete(
        np.roll(words.ids, 1) * len(words.ids) + words.ids,
        words.bounds[:-1][counts > 0],
    )
    features["distinct_pair_share"], features["top_pair_share"] = _diversity_ratios(
        bigrams, np.maximum(counts - 1, 0)
    )
    return features | {"words": counts}


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), b"\n")
    sizes = pc.binary_length(line_lists.flatten()).to_numpy()
    offsets = line_lists.offsets.to_numpy()
    lines = line_lists.flatten().filter(sizes > 0)
    counts = segment_sums(sizes > 0, offsets)
    distinct_ratio, top_ratio = _diversity_ratios(
        lines.dictionary_encode().indices.to_numpy(), counts
    )
    mean_bytes = segment_sums(sizes, offsets) / np.maximum(counts, 1)
    return {
        "mean_line_bytes": mean_bytes,
        "distinct_line_share": distinct_ratio,
        "top_line_share": top_ratio,
    }


def _diversity_ratios(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each contiguous segment's distinct-value ratio and the relative frequency of its most common value."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    run_starts = np.flatnonzero(
        change_mask(np.sort(segment_ids * (int(values.max(initial=0)) + 1) + values))
    )
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(
        max_counts, segment_ids[run_starts], np.diff(run_starts, append=len(values))
    )
    return np.bincount(segment_ids[run_starts], minlength=len(sizes)) / np.maximum(
        sizes, 1
    ), max_counts / np.maximum(sizes, 1)
