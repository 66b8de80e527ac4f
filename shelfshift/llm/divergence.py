"""Measure how each source's term distribution diverges from other sources and from its language overall."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshift.cluster import stage, get_num_partitions
from shelfshift.llm.frames import make_batch_builder, project
from shelfshift.llm.vocabulary import (
    GROUP_KEY,
    Vocabulary,
    build_vocabulary,
    count_terms,
    select_labelled_texts,
)

# Probabilities are fixed-point integers (billionths), so sums are exact regardless of aggregation order.
SCALE = 10**9


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    tile: tuple[int, int] = (64, 4096),
) -> DataFrame:
    """For each `lang` and `source`, rank the other sources by distance and the terms by overrepresentation.

    A language's vocabulary is the V terms that occur in at least `min_documents` of its documents. In a source with
    N occurrences of those terms, a term that occurs `count` times has the smoothed probability
    1 + floor(SCALE * (count + smoothing) / (N + smoothing * V)). The same formula applies to the language as a whole.
    Returns `lang`, `source`, `part`, `item`, `value` and `rank`:

    - Part 'pair' lists every other source in the language, with the L1 distance between the term distributions.
    - Part 'term' lists the `top_terms` terms in the source whose probability most exceeds that in the language.

    Items are ranked by descending value, with ties broken by UTF-8 byte order. A null text, language or source is
    treated as an empty string. Duplicate rows are counted, and other columns are ignored. A source with no terms is
    still compared, and a language with an empty vocabulary has distances of 0. Empty input produces empty output.

    `tile` is (sources, terms): each task compares two bands of that many sources over a block of that many terms.
    """
    if min(min_documents, smoothing, top_terms, *tile) < 1:
        raise ValueError(
            "The least documents, the smoothing, the top terms and the tile must all be at least 1."
        )
    vocabulary = build_vocabulary(docs, min_documents)
    counts = stage(count_terms(docs, vocabulary))
    groups = stage(
        _group_totals(select_labelled_texts(docs), counts, vocabulary, smoothing)
    )
    term_probs = counts.join(groups, GROUP_KEY).withColumn(
        "share", _smoothed_probability("count", "total", smoothing)
    )
    pairs = _pairwise_distances(
        term_probs,
        groups.withColumn("unseen", _smoothed_probability("0", "total", smoothing)),
        *tile,
    )
    ranked = (
        _add_rank(pairs, "pair", "item"),
        _overrepresented_terms(term_probs, counts, vocabulary, smoothing, top_terms),
    )
    return DataFrame.union(
        *(df.select(*GROUP_KEY, "part", "item", "value", "rank") for df in ranked)
    )


def _smoothed_probability(count: str, total: str, smoothing: int) -> Column:
    return F.expr(
        f"1 + CAST({count} + {smoothing} AS DECIMAL(20, 0)) * {SCALE} DIV nullif({total}, 0)"
    )


def _group_totals(
    texts: DataFrame, counts: DataFrame, vocabulary: Vocabulary, smoothing: int
) -> DataFrame:
    """Return each group's smoothed `total` with its language's `lang_total`, `sources`, `terms` and `first` ordinal."""
    vocab_stats = vocabulary.terms.groupBy("lang").agg(
        F.count("*").alias("terms"), F.min("ordinal").alias("first")
    )
    padded_counts = project(texts, *GROUP_KEY, count=F.lit(0)).unionByName(
        counts.drop("ordinal")
    )
    group_counts = (
        padded_counts.groupBy(*GROUP_KEY)
        .agg(F.sum("count").alias("count"))
        .join(vocab_stats, "lang", "left")
        .fillna(0)
    )
    lang_window = Window.partitionBy("lang")
    pseudocounts = smoothing * F.col("terms")
    return project(
        group_counts,
        *GROUP_KEY,
        "terms",
        "first",
        total=F.col("count") + pseudocounts,
        lang_total=F.sum("count").over(lang_window) + pseudocounts,
        sources=F.count("*").over(lang_window),
    )


def _pairwise_distances(
    term_probs: DataFrame,
    groups: DataFrame,
    sources_per_band: int,
    terms_per_block: int,
) -> DataFrame:
    """Compute the L1 distance (`value`) from each source to every other (`item`). Missing terms default to `unseen`."""
    schema = "lang string, source string, item string, value long"
    make_batch = make_batch_builder(schema)

    def compute_tile_distances(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang, _, low, high = (value.as_py() for value in key)
        entries = table["held"].combine_chunks()
        sources = table["source"].combine_chunks()
        term_idx, probs = (values.to_numpy() for values in entries.flatten().flatten())
        matrix = np.repeat(
            table["unseen"].fill_null(0).to_numpy()[:, None],
            table["width"][0].as_py(),
            axis=1,
        )
        matrix[
            np.repeat(np.arange(len(entries)), entries.value_lengths().fill_null(0)),
            term_idx,
        ] = probs
        left, right = (
            np.flatnonzero(table["band"].to_numpy() == band) for band in (low, high)
        )
        right_matrix = matrix[right]
        distances = np.array(
            [np.abs(right_matrix - matrix[row]).sum(axis=1) for row in left], np.int64
        ).ravel()
        left, right = np.repeat(left, len(right)), np.tile(right, len(left))
        pair_columns = dict(source=sources.take(left), item=sources.take(right))
        batch = make_batch(
            lang=pa.repeat(lang, len(distances)), **pair_columns, value=distances
        )
        return pa.table(batch.filter((left < right) | (low < high)))

    term_idx = F.col("ordinal") - F.col("first")
    block = F.expr(f"(ordinal - first) DIV {terms_per_block}").alias("block")
    entry = F.struct(
        (term_idx % terms_per_block).cast("int"), F.col("share").cast("int")
    )
    sparse_vectors = term_probs.groupBy(*GROUP_KEY, block).agg(
        F.collect_list(entry).alias("held")
    )
    blocks = groups.withColumn(
        "block",
        F.expr(f"explode(sequence(0L, greatest(terms - 1, 0) DIV {terms_per_block}))"),
    )
    n_bands = F.ceil(F.col("sources") / sources_per_band)
    banded = project(
        blocks.join(sparse_vectors, [*GROUP_KEY, "block"], "left"),
        *GROUP_KEY,
        "block",
        "unseen",
        "held",
        width=F.least(
            F.col("terms") - F.col("block") * terms_per_block, F.lit(terms_per_block)
        ),
        band=F.pmod(F.xxhash64("source"), n_bands),
        partner=F.explode(F.sequence(F.lit(0), n_bands - 1)),
    )
    tiled = banded.withColumns(
        {"low": F.least("band", "partner"), "high": F.greatest("band", "partner")}
    )
    tile_key = ["lang", "block", "low", "high"]
    tile_distances = (
        tiled.repartition(get_num_partitions(term_probs.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compute_tile_distances, schema)
    )
    symmetric_pairs = tile_distances.selectExpr(
        "lang", "stack(2, source, item, item, source) AS (source, item)", "value"
    )
    return symmetric_pairs.groupBy(*GROUP_KEY, "item").agg(
        F.sum("value").alias("value")
    )


def _overrepresented_terms(
    term_probs: DataFrame,
    counts: DataFrame,
    vocabulary: Vocabulary,
    smoothing: int,
    top_terms: int,
) -> DataFrame:
    """Rank each source's overrepresented terms. Ordinals break ties, so only the top terms need a string lookup."""
    lang_counts = counts.groupBy("ordinal").agg(F.sum("count").alias("lang_count"))
    prob_diff = F.col("share") - _smoothed_probability(
        "lang_count", "lang_total", smoothing
    )
    overrepresented = project(
        term_probs.join(lang_counts, "ordinal"), *GROUP_KEY, "ordinal", value=prob_diff
    ).filter("value > 0")
    top_ranked = _add_rank(overrepresented, "term", "ordinal").filter(
        F.col("rank") <= top_terms
    )
    return top_ranked.join(
        project(vocabulary.terms, "ordinal", item=F.col("term")), "ordinal"
    )


def _add_rank(df: DataFrame, part: str, tie_breaker: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_KEY).orderBy(F.desc("value"), tie_breaker)
    )
    return df.withColumns({"part": F.lit(part), "rank": rank})
