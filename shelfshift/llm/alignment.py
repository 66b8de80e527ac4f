"""Token alignment between two tokenizers over a corpus, for transferring logits or embeddings.

Each text is split into groups at the byte offsets where both tokenizers have a token boundary. Within a
group, every A token is linked to every B token. The corpus is deduplicated by shuffling on the full text,
so each distinct text is tokenised and aligned once. Its token id pairs are then weighted by its number of
copies, and its metrics are joined back to the documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import stage
from shelfshift.llm.arrays import change_mask, segment_sums
from shelfshift.llm.frames import (
    attach,
    make_batch_builder,
    cache_per_worker,
    project,
    pre_aggregate_batches,
    temp_column_name,
    valid_text,
)
from shelfshift.llm.text import split_batches
from shelfshift.llm.token_groups import ID_BITS, ID_MASK, TokenAligner, TokenGroups

_TEXT_BYTES, _CELL_BYTES = 1 << 22, 1 << 21
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SCORE_COLUMNS = ("n_best", "count_sum")

# To limit join skew, the most duplicated texts are salted into buckets of about `_COPIES_PER_PART` documents.
_HOT_TEXTS, _COPIES_PER_PART = 10_000, 500


@dataclass(frozen=True)
class Alignment:
    """The token alignment of a corpus, stored as two staged tables.

    `texts` has the `digest`, number of `copies` and `cells` (see `token_groups`) of each distinct text.
    `pairs` has each linked `a_id` and `b_id`, the pair's document frequency (`documents`), and whether that
    frequency is the maximum for its `a_id` (`is_best`).
    """

    texts: DataFrame
    pairs: DataFrame


def align_corpus(docs: DataFrame, a_path: str, b_path: str) -> Alignment:
    """Align the tokens of the byte-level tokenizer at `a_path` with those of the SentencePiece model at `b_path`.

    Tokenizer A encodes the text with a leading space, and tokenizer B encodes it as is. The files are only
    needed on the driver. Special token strings are treated as plain text. A text has no tokens if it is null
    or empty, or if its bytes fail to round-trip through either tokenizer. Every row counts as a document,
    including duplicates, and document ids are ignored. All pairs tied for an `a_id`'s maximum are `is_best`.
    """
    tokenizer_data = Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes()
    TokenAligner(*tokenizer_data)
    get_aligner = cache_per_worker(docs.sparkSession, TokenAligner, *tokenizer_data)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES):
            yield batch.drop_columns("text").append_column(
                "cells", get_aligner().align(batch["text"])
            )

    distinct_texts = (
        project(docs, text=valid_text())
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )
    aligned = distinct_texts.withColumn("digest", _text_digest()).mapInArrow(
        align_batches, "copies long, digest binary, cells binary"
    )
    texts = stage(aligned, compression="zstd")

    pair_counts = stage(
        _count_token_pairs(texts)
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
    )
    id_cols = dict(
        a_id=F.shiftright("pair", ID_BITS).cast("int"),
        b_id=F.col("pair").bitwiseAND(ID_MASK).cast("int"),
    )
    pair_counts = project(pair_counts, "documents", **id_cols)
    # Small enough to broadcast: at most one row per id in A's vocabulary.
    max_counts = F.broadcast(
        pair_counts.groupBy("a_id").agg(F.max("documents").alias("most"))
    )
    pairs = project(
        pair_counts.join(max_counts, "a_id"),
        *id_cols,
        "documents",
        is_best=F.col("documents") == F.col("most"),
    )
    return Alignment(texts, stage(pairs))


def add_alignment_metrics(
    docs: DataFrame,
    alignment: Alignment,
    groups: Callable[[Column], Column] = lambda col: col,
    broadcast_pairs: int = 2_000_000,
) -> DataFrame:
    """Add the token counts `n_a` and `n_b`, plus `n_groups`, `n_links` and `groups`, to each aligned document.

    Also adds `n_best`, the number of links whose pair `is_best`, and `count_sum`, the sum of `documents` over
    all links. The `groups` column lists token ids in the format `a1,a2|b1;a3|b2,b3`. It is several times the
    size of the text, so the `groups` callable can be used to shrink it before the join. A text with no tokens
    gets zeros and an empty `groups` string.

    Up to `broadcast_pairs` of the most frequent pairs are broadcast. The remaining pairs contain no hot keys
    and are looked up with a join.
    """
    threshold = _get_frequency_threshold(alignment.pairs, broadcast_pairs)
    metrics = _score_frequent_links(
        alignment.texts,
        alignment.pairs.where(F.col("documents") >= threshold).toArrow(),
    )
    metrics = stage(metrics.withColumn("groups", groups(F.col("groups"))))
    if threshold > 1:
        metrics = stage(
            _add_rare_link_scores(
                metrics, alignment.pairs.where(F.col("documents") < threshold)
            )
        )
    return _join_by_text(docs, metrics.drop("rare"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(valid_text(), 256))


def _count_token_pairs(texts: DataFrame) -> DataFrame:
    """Return partial document counts for each token id pair, pre-aggregated within each task."""
    schema = "pair long, documents long"
    make_batch = make_batch_builder(schema)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CELL_BYTES):
            pairs, text_idx = TokenGroups(batch["text"]).distinct_pairs()
            offsets = np.append(np.flatnonzero(change_mask(pairs)), len(pairs))
            yield make_batch(
                pair=pairs[offsets[:-1]],
                documents=segment_sums(batch["copies"].to_numpy()[text_idx], offsets),
            )

    cells = project(texts, "copies", text=F.col("cells"))
    return cells.mapInArrow(
        lambda batches: pre_aggregate_batches(count_pairs(batches), "documents"), schema
    )


def _get_frequency_threshold(pairs: DataFrame, capacity: int) -> int:
    """Return the smallest power-of-two document frequency that at most `capacity` pairs meet or exceed."""
    histogram = pairs.groupBy(F.length(F.bin("documents")).alias("bits")).count()
    for bits, count in sorted(histogram.collect(), reverse=True):
        if (capacity := capacity - count) < 0:
            return 1 << bits
    return 1


def _score_frequent_links(texts: DataFrame, frequent_pairs: pa.Table) -> DataFrame:
    """Compute per-text metrics, scoring the links in `frequent_pairs` and collecting the rest in `rare`."""
    metric_fields = ", ".join(
        f"{name} long" for name in (*_COUNT_COLUMNS, *_SCORE_COLUMNS)
    )
    schema = f"digest binary, copies long, {metric_fields}, groups string, rare array<struct<pair long, times long>>"
    make_batch = make_batch_builder(schema)
    a_id, b_id, doc_counts, is_best = (
        frequent_pairs[name].to_numpy()
        for name in ("a_id", "b_id", "documents", "is_best")
    )
    # A lookup miss returns index -1, which selects the zero sentinel appended to each score array.
    get_lookup = cache_per_worker(
        texts.sparkSession,
        lambda pairs, *scores: (pd.Index(pairs), scores),
        a_id.astype(np.int64) << ID_BITS | b_id,
        np.append(is_best, False),
        np.append(doc_counts, 0),
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index, scores = get_lookup()
        for batch in split_batches(batches, _CELL_BYTES):
            groups = TokenGroups(batch["text"])
            text_range = np.arange(len(batch) + 1)
            totals = np.zeros((len(scores), len(batch)), np.int64)
            rare_chunks = [np.empty((3, 0), np.int64)]
            for links in groups.links():
                positions, offsets = pair_index.get_indexer(
                    links.pair
                ), np.searchsorted(links.text, text_range)
                totals += [
                    segment_sums(score[positions] * links.times, offsets)
                    for score in scores
                ]
                misses = np.flatnonzero(positions < 0)
                rare_chunks.append([values[misses] for values in links])
            text_idx, pair_keys, link_counts = np.concatenate(rare_chunks, axis=1)
            rare_links = pa.StructArray.from_arrays(
                [pair_keys, link_counts], ["pair", "times"]
            )
            yield make_batch(
                **{name: batch[name] for name in ("digest", "copies")},
                **groups.counts() | dict(zip(_SCORE_COLUMNS, totals)),
                groups=groups.listed(),
                rare=pa.ListArray.from_arrays(
                    np.searchsorted(text_idx, text_range).astype(np.int32), rare_links
                ),
            )

    return project(texts, "digest", "copies", text=F.col("cells")).mapInArrow(
        score_batches, schema
    )


def _add_rare_link_scores(metrics: DataFrame, pairs: DataFrame) -> DataFrame:
    pairs = pairs.withColumn(
        "pair", F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")
    )
    links = metrics.select("digest", F.inline("rare")).join(pairs, "pair")
    scores = zip(_SCORE_COLUMNS, (F.col("is_best").cast("long"), F.col("documents")))
    deltas = links.groupBy("digest").agg(
        *(F.sum(F.col("times") * score).alias(f"+{name}") for name, score in scores)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"+{name}", F.lit(0)) for name in _SCORE_COLUMNS
    }
    return (
        metrics.drop("rare")
        .join(deltas, "digest", "left")
        .withColumns(totals)
        .drop(*deltas.columns[1:])
    )


def _join_by_text(docs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join metrics on text digest, salting hot keys. An unsalted key has at most 1/`_HOT_TEXTS` of the rows."""
    digest_col = temp_column_name()
    num_salts_col = temp_column_name()
    hot_keys = (
        metrics.where(F.col("copies") > _COPIES_PER_PART)
        .orderBy(F.desc("copies"), "digest")
        .limit(_HOT_TEXTS)
    )
    hot_keys = F.broadcast(
        project(
            hot_keys,
            "digest",
            **{num_salts_col: F.ceil(F.col("copies") / _COPIES_PER_PART)},
        )
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    salted_metrics = metrics.join(hot_keys, "digest", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    keyed_docs = attach(
        docs.withColumn(digest_col, _text_digest()),
        hot_keys,
        {"digest": F.col(digest_col)},
    )
    join_keys = {
        "digest": F.col(digest_col),
        "part": F.pmod(F.xxhash64("doc_id"), num_salts),
    }
    return attach(
        keyed_docs, salted_metrics.drop(num_salts_col, "copies"), join_keys
    ).drop(digest_col, num_salts_col)
