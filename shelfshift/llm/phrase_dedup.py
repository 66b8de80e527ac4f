"""Deduplicate repeated passages with Aho-Corasick matching, keeping the first occurrence."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm import pieces
from shelfshift.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    find_segment_ids,
    slices_by_size,
    rolling_reduce,
)
from shelfshift.llm.frames import project
from shelfshift.llm.text import WordBatch
from shelfshift.operators.batches import Arrays, GroupBatch, map_groups, concat_ranges

# Extends each passage with its text (`phrase`) and the location of its first occurrence in the corpus (`home_*`).
_PHRASES_SCHEMA = f"{pieces.PASSAGES_SCHEMA}, phrase binary, home_doc long, home_version long, home_start int"

_CHUNK_BATCH_SIZE = 500
_LETTERS_PER_WORD = 3

# Small automata fit in the CPU cache. Long texts use larger automata to limit the number of passes.
_WORDS_PER_AUTOMATON = 1 << 12
_SHARE_OF_LONGEST_TEXT = 0.25


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shard_words: int = 50_000
) -> DataFrame:
    """Remove every word covered by an n-gram of `window` words that also occurs earlier in the corpus.

    Adds `n_words`, `n_removed`, `removed` (maximal word spans, as `start` and `stop`) and `kept` (the remaining
    words joined by single spaces). An occurrence is earlier if it is in a document with a smaller id, or starts
    earlier in the same document. Words are not normalized, and n-grams are evaluated on the original input.

    Repeated passages are first verified word by word within each anchor's group of chunks (see `pieces`), which
    is limited to `shard_words`. A single automaton for all passages would not fit on one machine, so automata are
    sharded with the documents: each passage is routed to the documents that may contain it. Each task compiles its
    documents' candidate passages and scans their full texts. Only matches from that scan are removed.

    A null or empty text has no words, and a text shorter than `window` keeps all its words. Rows with the same
    id and text are treated as one document and get the same result.
    """
    chunking = pieces.Cutting(
        WordBatch, window, anchor=max(window // 3, 1), group_units=shard_words
    )
    candidates_df = pieces.locate(
        docs, chunking, partial(_find_repeated_phrases, window=window)
    ).where(~F.col("earliest"))
    is_earliest_doc = (F.col("doc") == F.col("home_doc")) & (
        F.col("version") == F.col("home_version")
    )
    candidate = F.struct(
        "phrase",
        F.when(is_earliest_doc, F.col("home_start")).otherwise(-1).alias("after"),
    )
    deduped_df = pieces.find_and_remove_spans(
        docs,
        project(candidates_df, "doc", "version", lead=candidate),
        _find_phrase_matches,
        WordBatch,
        "n_words",
    )
    return deduped_df.withColumn("kept", F.col("kept").cast("string"))


def _find_repeated_phrases(distinct: DataFrame, window: int) -> DataFrame:
    def verify_passages(batch: GroupBatch) -> Iterator[Arrays]:
        words = WordBatch(batch.table["text"].combine_chunks())
        passage_ids, starts, lengths = _find_repeated_passages(
            words, batch["copies"], window
        )
        if not len(starts):
            return
        chunk_idx = find_segment_ids(words.bounds, starts)
        chunk_columns = {name: batch[name][chunk_idx] for name in pieces.CHUNK_COLUMNS}
        starts_in_chunk = starts - words.bounds[chunk_idx]
        starts_in_doc = chunk_columns["base"] + starts_in_chunk
        order = np.lexsort(
            (starts_in_doc, chunk_columns["version"], chunk_columns["doc"], passage_ids)
        )
        earliest_idx = order[change_mask(passage_ids[order])][passage_ids]
        yield chunk_columns | {
            "first": starts_in_chunk,
            "stop": starts_in_chunk + lengths,
            "earliest": earliest_idx == np.arange(len(earliest_idx)),
            "phrase": np.fromiter(words.slices(starts, starts + lengths), object),
            "home_doc": chunk_columns["doc"][earliest_idx],
            "home_version": chunk_columns["version"][earliest_idx],
            "home_start": starts_in_doc[earliest_idx],
        }

    return map_groups(
        distinct, ["anchor"], [], verify_passages, _PHRASES_SCHEMA, _CHUNK_BATCH_SIZE
    )


def _find_repeated_passages(
    words: WordBatch, chunk_frequencies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the zero-based passage id, start offset and length in words of each repeated passage occurrence.

    A passage is a maximal run of n-grams that always occur together. Each repeated n-gram therefore belongs to
    one passage and occurs exactly where that passage does.
    """
    ngrams_per_chunk = np.diff(words.bounds) - window + 1
    ngram_starts = concat_ranges(words.bounds[:-1], ngrams_per_chunk)
    chunk_idx = np.repeat(np.arange(len(ngrams_per_chunk)), ngrams_per_chunk)
    ngram_ids = rolling_reduce(words.ids, window, _factorize_pairs)[ngram_starts]
    is_repeated_ngram = (
        np.bincount(ngram_ids, chunk_frequencies[chunk_idx])[ngram_ids] > 1
    )

    ngram_counts = np.bincount(ngram_ids)[ngram_ids]
    successor_idx = np.flatnonzero(~change_mask(chunk_idx))
    pair_ids = _factorize_pairs(ngram_ids[successor_idx - 1], ngram_ids[successor_idx])
    pair_counts = np.bincount(pair_ids)[pair_ids]
    is_run_start = np.ones(len(ngram_starts), bool)
    is_run_start[successor_idx] = (pair_counts < ngram_counts[successor_idx - 1]) | (
        pair_counts < ngram_counts[successor_idx]
    )

    run_starts = np.flatnonzero(is_run_start)
    lengths = np.diff(run_starts, append=len(ngram_starts)) + window - 1
    is_repeated_run = is_repeated_ngram[run_starts]
    return (
        pd.factorize(ngram_ids[run_starts[is_repeated_run]])[0],
        ngram_starts[run_starts[is_repeated_run]],
        lengths[is_repeated_run],
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct (left, right) pair."""
    return pd.factorize(left << 32 | right)[0]


def _find_phrase_matches(texts: pa.Array, leads: pa.ListArray) -> pa.ListArray:
    """Return each text's `start:stop` word spans that match a candidate `phrase` and start past its `after` offset."""
    candidates = leads.flatten()
    words = WordBatch(
        pa.concat_arrays([texts, candidates.field("phrase").cast(texts.type)])
    )
    text_bounds = words.bounds[: len(texts) + 1]
    phrase_bounds = words.bounds[len(texts) :]
    candidate_text_idx = np.repeat(
        np.arange(len(texts)), leads.value_lengths().fill_null(0)
    )
    phrase_lengths = np.diff(phrase_bounds)
    phrase_ids = (
        candidates.field("phrase")
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )

    encoded = _encode_word_ids(words.ids)
    matches = [np.empty((0, 2), np.int64)]
    for shard in slices_by_size(
        phrase_lengths,
        max(
            _WORDS_PER_AUTOMATON,
            int(_SHARE_OF_LONGEST_TEXT * np.diff(text_bounds).max()),
        ),
    ):
        automaton = _build_automaton(
            encoded, phrase_bounds[shard.start : shard.stop + 1], phrase_ids[shard]
        )
        start, stop = (
            _LETTERS_PER_WORD
            * text_bounds[
                [
                    candidate_text_idx[shard.start],
                    candidate_text_idx[shard.stop - 1] + 1,
                ]
            ]
        )
        hits = np.fromiter(
            chain.from_iterable(automaton.iter(encoded[start:stop])), np.int64
        )
        matches.append(hits.reshape(-1, 2) + (start, 0))
    last_char_idx, matched_phrase_ids = np.concatenate(matches).T

    # Only count matches in texts that the phrase was routed to; elsewhere a match may be its first occurrence.
    stops = last_char_idx // _LETTERS_PER_WORD + 1
    text_idx = find_segment_ids(text_bounds, stops - 1)
    candidate_idx = pd.Index(candidate_text_idx << 32 | phrase_ids).get_indexer(
        text_idx << 32 | matched_phrase_ids
    )
    stops -= text_bounds[text_idx]
    starts = stops - phrase_lengths[candidate_idx]
    is_duplicate = (candidate_idx >= 0) & (
        starts > candidates.field("after").to_numpy()[candidate_idx]
    )
    spans = pa.StructArray.from_arrays(
        [starts[is_duplicate], stops[is_duplicate]], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(
            np.bincount(text_idx[is_duplicate], minlength=len(texts))
        ).astype(np.int32),
        spans,
    )


def _build_automaton(
    encoded: str, bounds: np.ndarray, phrase_ids: np.ndarray
) -> ahocorasick.Automaton:
    """Build an automaton that maps phrases to their ids. Consecutive word offsets in `bounds` delimit each phrase."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, (start, stop) in zip(
        phrase_ids.tolist(), pairwise((_LETTERS_PER_WORD * bounds).tolist())
    ):
        automaton.add_word(encoded[start:stop], phrase_id)
    automaton.make_automaton()
    return automaton


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id as a short fixed-width string, which halves the automaton size and keeps node fan-out low.

    Each character position uses a disjoint alphabet, so a match cannot start in the middle of a word.
    """
    vocab_size = word_ids.max(initial=0) + 1
    base = math.ceil(vocab_size ** (1 / _LETTERS_PER_WORD)) + 1
    positions = np.arange(_LETTERS_PER_WORD)
    code_points = (
        np.arange(vocab_size)[:, None] // base**positions % base + base * positions + 1
    )
    return code_points.astype("<u4")[word_ids].tobytes().decode("utf-32-le")
