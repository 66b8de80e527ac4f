"""Build sorted per-language vocabularies of frequent terms and compile them into transducers for term counting.

A term is a maximal run of ASCII letters and non-ASCII characters, with A-Z lowercased. The sorted terms
are split into shards of bounded size, whose transducers are built in parallel. An additional transducer
per language indexes the first term of each shard and routes terms to their shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import stage, get_num_partitions
from shelfshift.llm import transducer
from shelfshift.llm.arrays import sizes_to_offsets, change_mask, find_segment_ids
from shelfshift.llm.frames import (
    make_batch_builder,
    cache_per_worker,
    project,
    running_totals,
    pre_aggregate_batches,
    valid_text,
)
from shelfshift.llm.text import split_batches, flatten, unflatten
from shelfshift.llm.transducer import Arcs, Transducer
from shelfshift.operators.batches import concat_ranges

GROUP_KEY = ["lang", "source"]

_CHUNK_BYTES = 1 << 22
_NUM_SALTS = 16

# Lowercases ASCII letters, preserves non-ASCII bytes, and maps all other bytes (term delimiters) to 0.
_CASE_FOLD_TABLE = bytes(
    byte | 0x20 if bytes([byte]).isalpha() else byte * (byte > 0x7F)
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """Two materialized tables: `terms` (`lang`, `term`, `ordinal`) and `shards`, which holds their transducers.

    Ordinals are assigned by language, then by term in byte order. Each shard row has `lang`, `first_term`, that
    term's ordinal `first`, and the fields of `Arcs`.
    """

    terms: DataFrame
    shards: DataFrame


def select_labelled_texts(docs: DataFrame) -> DataFrame:
    """Select each document's `lang`, `source` and `text`, replacing nulls with empty strings."""
    labels = {
        name: F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in GROUP_KEY
    }
    return project(docs, **labels, text=valid_text())


def build_vocabulary(
    docs: DataFrame, min_documents: int, shard_bytes: int = 1 << 19
) -> Vocabulary:
    """Build a vocabulary of terms with a per-language document frequency of at least `min_documents`.

    Every row counts as a separate document.
    """
    schema = "lang string, term binary, documents long"
    make_batch = make_batch_builder(schema)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            terms = _TermSpans(batch["text"])
            encoded = terms.spelled(slice(None)).dictionary_encode()
            term_doc_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(batch) + terms.text_of
            )
            doc_counts = np.bincount(
                term_doc_keys[change_mask(term_doc_keys)] // len(batch)
            )
            yield make_batch(
                lang=pa.repeat(lang, len(doc_counts)),
                term=encoded.dictionary,
                documents=doc_counts,
            )

    partial_counts = (
        select_labelled_texts(docs)
        .drop("source")
        .mapInArrow(
            lambda batches: pre_aggregate_batches(
                count_doc_freqs(batches), "documents"
            ),
            schema,
        )
    )
    doc_freqs = partial_counts.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents")
    )
    frequent_terms = stage(
        doc_freqs.filter(F.col("documents") >= min_documents).drop("documents")
    )
    terms = running_totals(
        frequent_terms, ["lang", "term"], ordinal=F.lit(1), before=F.length("term") + 1
    )
    sharded_terms = project(
        terms, "lang", "term", "ordinal", shard=F.floor(F.col("before") / shard_bytes)
    )
    return Vocabulary(
        project(terms, "lang", "ordinal", term=F.col("term").cast("string")),
        stage(_compile_shards(sharded_terms)),
    )


def count_terms(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_arcs: int = 2_000_000
) -> DataFrame:
    """Return the occurrence `count` of each term `ordinal`, grouped by `lang` and `source`.

    Shards are broadcast up to a total of `broadcast_arcs` arcs, and their terms are looked up map-side.
    Terms in the remaining shards are pre-aggregated and shuffled to their shard instead. Every task receives
    the first term of each shard; these act as range partition boundaries.
    """
    shards = vocabulary.shards
    arc_budget = broadcast_arcs
    cutoff = None
    shard_metadata = sorted(
        shards.select("first", "lang", "first_term", F.size("labels")).collect()
    )
    for first_ordinal, _, _, n_arcs in shard_metadata:
        if (arc_budget := arc_budget - n_arcs) < 0:
            cutoff = first_ordinal
            break
    broadcast_shards = (
        shards if cutoff is None else shards.filter(F.col("first") < cutoff)
    )
    counts = _count_with_broadcast_shards(
        select_labelled_texts(docs),
        [entry[:3] for entry in shard_metadata],
        broadcast_shards.toArrow(),
    )
    if cutoff is not None:
        counts = stage(counts)
        unresolved_terms = counts.filter("term IS NOT NULL").withColumnRenamed(
            "ordinal", "first"
        )
        shuffled_counts = _count_with_shuffled_shards(
            unresolved_terms, shards.filter(F.col("first") >= cutoff)
        )
        counts = counts.filter("term IS NULL").drop("term").unionByName(shuffled_counts)
    return counts.groupBy(*GROUP_KEY, "ordinal").agg(F.sum("count").alias("count"))


class _TermSpans:
    """Term offsets for a batch of texts. Each term spans `folded[start:stop]` and is followed by a NUL byte."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten(texts)
        self.folded = np.insert(
            np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8),
            offsets,
            0,
        )
        term_boundaries = np.flatnonzero(change_mask(self.folded > 0))[1:]
        self.starts = term_boundaries[::2].copy()
        self.stops = term_boundaries[1::2]
        self.text_of = find_segment_ids(offsets + np.arange(len(offsets)), self.starts)

    def spelled(self, selection: np.ndarray | slice) -> pa.Array:
        sizes = (self.stops - self.starts)[selection]
        byte_selector = (
            self.folded > 0
            if len(sizes) == len(self.starts)
            else concat_ranges(self.starts[selection], sizes)
        )
        return unflatten(self.folded[byte_selector], sizes_to_offsets(sizes)).view(
            pa.large_binary()
        )


class _ShardIndex:
    """Executor-side vocabulary index holding the shard boundaries and the broadcast transducers."""

    def __init__(
        self, shard_metadata: list[tuple[int, str, bytes]], broadcast_shards: pa.Table
    ):
        self.languages = {}
        for lang, entries in groupby(shard_metadata, lambda entry: entry[1]):
            first_ordinals, _, first_terms = zip(*entries)
            self.languages[lang] = first_ordinals, Transducer(
                transducer.build_transducer(map(bytes, first_terms))
            )
        self.resident = {
            ordinal: _load_transducer(broadcast_shards, i)
            for i, ordinal in enumerate(broadcast_shards["first"].to_pylist())
        }

    def route(self, lang: str, terms: _TermSpans) -> Iterator[tuple[int, np.ndarray]]:
        """Group terms by shard of `lang`, yielding each shard's first ordinal and the indices of its terms."""
        if lang in self.languages:
            first_ordinals, router = self.languages[lang]
            ranks, is_first_term = router.walk(terms.folded, terms.starts)
            shard_ids = (ranks + is_first_term).astype(
                np.min_scalar_type(len(first_ordinals))
            )
            order = np.argsort(shard_ids, kind="stable")
            offsets = sizes_to_offsets(
                np.bincount(shard_ids, minlength=len(first_ordinals) + 1)
            )
            for i in np.flatnonzero(np.diff(offsets)[1:]):
                yield first_ordinals[i], order[offsets[i + 1] : offsets[i + 2]]


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], _CHUNK_BYTES
            ):
                yield lang, chunk


def _compile_shards(terms: DataFrame) -> DataFrame:
    schema = "lang string, first long, first_term binary, " + ", ".join(
        f"{name} array<int>" for name in Arcs._fields
    )
    make_batch = make_batch_builder(schema)

    def compile_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("ordinal")
        arcs = transducer.build_transducer(shard["term"].to_pylist())
        head = shard[:1].to_pydict()
        arc_columns = {name: [values] for name, values in arcs._asdict().items()}
        return pa.table(
            make_batch(
                lang=head["lang"],
                first=head["ordinal"],
                first_term=head["term"],
                **arc_columns,
            )
        )

    repartitioned = terms.repartition(
        get_num_partitions(terms.sparkSession), "lang", "shard"
    )
    return repartitioned.groupBy("lang", "shard").applyInArrow(compile_shard, schema)


def _load_transducer(shards: pa.Table | pa.RecordBatch, row_idx: int) -> Transducer:
    return Transducer(
        Arcs(*(shards[name][row_idx].values.to_numpy() for name in Arcs._fields))
    )


def _count_with_broadcast_shards(
    texts: DataFrame,
    shard_metadata: list[tuple[int, str, bytes]],
    broadcast_shards: pa.Table,
) -> DataFrame:
    """Count terms by ordinal using map-side lookups in `broadcast_shards`.

    Terms in other shards are emitted unresolved, with `term` populated and `ordinal` set to the shard's first ordinal.
    """
    schema = "lang string, source string, ordinal long, term binary, count long"
    make_batch = make_batch_builder(schema)
    get_shard_index = cache_per_worker(
        texts.sparkSession, _ShardIndex, shard_metadata, broadcast_shards
    )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            terms = _TermSpans(batch["text"])
            sources = batch["source"].dictionary_encode()
            source_ids = sources.indices.to_numpy().astype(np.int64)[terms.text_of]
            for first_ordinal, term_indices in get_shard_index().route(lang, terms):
                if shard := get_shard_index().resident.get(first_ordinal):
                    local_ordinals, is_match = shard.walk(
                        terms.folded, terms.starts[term_indices]
                    )
                    keys, counts = np.unique_counts(
                        (source_ids[term_indices] << 32 | local_ordinals)[is_match]
                    )
                    term_columns = dict(
                        ordinal=first_ordinal + (keys & 0xFFFFFFFF),
                        term=pa.nulls(len(keys)),
                    )
                else:
                    encoded = terms.spelled(term_indices).dictionary_encode()
                    keys, counts = np.unique_counts(
                        source_ids[term_indices] << 32 | encoded.indices.to_numpy()
                    )
                    term_columns = dict(
                        ordinal=np.full(len(keys), first_ordinal),
                        term=encoded.dictionary.take(keys & 0xFFFFFFFF),
                    )
                group_columns = dict(
                    lang=pa.repeat(lang, len(keys)),
                    source=sources.dictionary.take(keys >> 32),
                )
                yield make_batch(**group_columns, **term_columns, count=counts)

    return texts.mapInArrow(count_partition_terms, schema)


def _count_with_shuffled_shards(
    unresolved_terms: DataFrame, shards: DataFrame
) -> DataFrame:
    """Count `unresolved_terms` by ordinal by co-partitioning them with their shards.

    Terms are salted. Each shard row is replicated per salt and sorted ahead of the terms that need it.
    """
    schema = "lang string, source string, ordinal long, count long"
    make_batch = make_batch_builder(schema)

    def resolve_ordinals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            starts = np.union1d(0, np.flatnonzero(batch["term"].is_null()))
            for rows in (
                batch[start:stop]
                for start, stop in zip(starts, [*starts[1:], len(batch)])
            ):
                if not rows["term"][0].is_valid:
                    shard, rows = _load_transducer(rows, 0), rows[1:]
                terms = _TermSpans(rows["term"])
                local_ordinals, is_match = shard.walk(terms.folded, terms.starts)
                columns = {name: rows[name] for name in (*GROUP_KEY, "count")}
                yield make_batch(
                    **columns, ordinal=rows["first"].to_numpy() + local_ordinals
                ).filter(is_match)

    term_counts = unresolved_terms.groupBy(*GROUP_KEY, "first", "term").agg(
        F.sum("count").alias("count")
    )
    salted_shards = project(
        shards,
        "first",
        *Arcs._fields,
        salt=F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))),
    )
    combined = term_counts.withColumn(
        "salt", F.pmod(F.hash("term"), _NUM_SALTS)
    ).unionByName(salted_shards, allowMissingColumns=True)
    repartitioned = combined.repartition(
        get_num_partitions(unresolved_terms.sparkSession), "first", "salt"
    )
    return repartitioned.sortWithinPartitions(
        "first", "salt", F.col("term").isNotNull()
    ).mapInArrow(resolve_ordinals, schema)
