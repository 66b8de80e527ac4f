"""Mix corpus sources according to target weights, with a cap on the number of epochs per source."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import stage
from shelfshift.llm.frames import (
    attach,
    project,
    running_totals,
    text_bytes,
    temp_column_name,
)


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a data mix.

    `weights` is either a mapping from source to weight, where unlisted sources are excluded, or a sequence
    cycled over the sources in code point order, nulls last. The total budget is `scale` times the corpus
    word count, and each source is capped at `max_epochs` times its own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.scale, self.max_epochs)
        ):
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative or infinite."
            )


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each document's `doc_id`, `source`, `size` in words, its source's `source_size` and `target`, and `repeats`.

    Targets are computed by capped water-filling: a source that would exceed its cap is set to the cap, and the
    excess is redistributed by weight until no source exceeds its cap. If all are capped, the mix is under budget.

    Every document in a source is included once per full epoch. For the remaining partial epoch, documents are
    sampled in a seeded order until the target is met, to within half a document. The result is therefore
    deterministic and independent of partitioning.

    A null source is treated as a regular source. A null text has size 0, and sources with no words are not
    sampled. Duplicate rows are all counted and share the same sampling key.
    """
    doc_sizes_df = _measure_documents(docs, settings)
    plan_df = attach(
        doc_sizes_df,
        _compute_quotas(doc_sizes_df, settings),
        {"source": F.col("source")},
    )
    repeats = _repeat_count(F.col("draw"), F.col("epochs"), F.col("last_draw"))
    return project(
        plan_df, "doc_id", "source", "size", "source_size", "target", repeats=repeats
    )


def mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Repeat each document the number of times given by `plan_mix`."""
    quota_col = temp_column_name()
    copy_col = temp_column_name()
    quotas_df = project(
        _compute_quotas(_measure_documents(docs, settings), settings),
        "source",
        **{quota_col: F.struct("epochs", "last_draw")},
    )
    repeats = _repeat_count(
        _sampling_key(settings),
        F.col(quota_col)["epochs"],
        F.col(quota_col)["last_draw"],
    )
    joined_df = attach(docs, quotas_df, {"source": F.col("source").cast("string")})
    return joined_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), repeats))
    ).drop(quota_col, copy_col)


def _sampling_key(settings: MixSettings) -> Column:
    return F.xxhash64(
        F.lit(settings.seed).cast("long"), F.col("doc_id").cast("long"), text_bytes()
    )


def _repeat_count(sampling_key: Column, epochs: Column, cutoff_key: Column) -> Column:
    return (epochs + F.when(sampling_key <= cutoff_key, 1).otherwise(0)).cast("int")


def _measure_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    word_count = F.regexp_count(
        text_bytes().cast("string"), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    return stage(
        project(
            docs,
            "doc_id",
            source=F.col("source").cast("string"),
            size=word_count,
            draw=_sampling_key(settings),
        )
    )


def _compute_quotas(doc_sizes_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's `source_size`, `target`, full `epochs` and partial-epoch sampling cutoff (`last_draw`)."""
    source_order = F.col("source").asc_nulls_last()
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = _add_source_weights(
        running_totals(
            source_sizes_df,
            [source_order],
            place=F.lit(1),
            source_start=F.col("source_size"),
        ),
        settings,
    )
    cap = F.col("source_size") * float(settings.max_epochs)
    sources_df = sources_df.withColumn(
        "target",
        F.least(cap, F.col("weight") * _water_level(sources_df, cap, settings.scale)),
    )
    sources_df = sources_df.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )

    key_sizes_df = doc_sizes_df.groupBy("source", "draw").agg(
        F.sum("size").alias("size")
    )
    cumulative_df = running_totals(
        key_sizes_df, [source_order, "draw"], before=F.col("size")
    )
    cumulative_df = attach(cumulative_df, sources_df, {"source": F.col("source")})
    midpoint = F.col("before") - F.col("source_start") + F.col("size") / 2
    in_partial_epoch = midpoint < F.col("target") - F.col("epochs") * F.col(
        "source_size"
    )
    by_source = cumulative_df.groupBy("source", "source_size", "target", "epochs")
    return stage(
        by_source.agg(F.max(F.when(in_partial_epoch, F.col("draw"))).alias("last_draw"))
    )


def _add_source_weights(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    if isinstance(settings.weights, Mapping):
        weight_rows = [
            (source, float(weight)) for source, weight in settings.weights.items()
        ]
        weights_df = sources_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return attach(sources_df, weights_df, {"source": F.col("source")}).fillna(
            0.0, ["weight"]
        )
    weight_cycle = F.lit([float(weight) for weight in settings.weights])
    return sources_df.withColumn(
        "weight", weight_cycle[(F.col("place") % len(settings.weights)).cast("int")]
    )


def _water_level(sources_df: DataFrame, cap: Column, scale: float) -> float:
    """Compute the words per unit of weight for uncapped sources. The level increases as more sources are capped."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (scale * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level
