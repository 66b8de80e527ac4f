"""Test transducer minimality and term ordinals, and compare the source audit with its reference implementation."""

import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfshift.llm import divergence
from shelfshift.llm.arrays import sizes_to_offsets
from shelfshift.llm.divergence import audit_sources
from shelfshift.llm.transducer import Transducer, build_transducer
from shelfshift.llm.vocabulary import build_vocabulary, count_terms
from tests.llm.brute_force import source_audit, extract_terms
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows

words = st.lists(st.sampled_from([1, 63, 64, 97, 128, 255]), max_size=5).map(bytes)


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, source string, text string")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    sources = [None, "", "web", "Web", "é", "￮", "🙂", *"abcd"]
    rows = [
        (
            rng.choice(["en", "en", "de", None]),
            rng.choice(sources),
            generate_text(n, n % 50),
        )
        for n in range(150)
    ]
    rows += [
        ("en", source, text)
        for source in ("odd", "web", "a")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        ("en", "silent", "12 34"),
        ("rare", "one", "alone"),
        ("rare", "two", None),
        ("lone", "only", "a b a"),
    ] * 2
    return rows + rows[:9]


@settings(deadline=None, max_examples=200)
@given(st.sets(words, min_size=1, max_size=30), st.lists(words, max_size=30))
def test_transducer_is_minimal_and_returns_lexicographic_ordinals(terms, extra_queries):
    terms = sorted(terms)
    arcs = build_transducer(terms)
    queries = terms + extra_queries
    buffer = np.frombuffer(b"".join(word + b"\0" for word in queries), np.uint8)
    ordinals, found = Transducer(arcs).walk(
        buffer, sizes_to_offsets([len(word) + 1 for word in queries])[:-1]
    )
    assert list(zip(ordinals, found)) == [
        (bisect_left(terms, word), word in terms) for word in queries
    ]

    terminated = [term + b"\0" for term in terms]
    prefixes = {term[:size] for term in terminated for size in range(len(term) + 1)}
    suffix_sets = {
        frozenset(term[len(prefix) :] for term in terminated if term.startswith(prefix))
        for prefix in prefixes
    }
    assert len(arcs.degrees) == len(suffix_sets)


@pytest.mark.parametrize("terms", [[], [b"b", b"a"], [b"a", b"a"], [b"a\0b"]])
def test_transducer_rejects_invalid_terms(terms):
    with pytest.raises(ValueError):
        build_transducer(terms)


def test_term_counts_match_reference_for_any_broadcast_limit(
    spark, corpus, many_partitions
):
    docs_df = create_labelled_df(spark, corpus)
    vocabulary = build_vocabulary(docs_df, min_documents=3, shard_bytes=300)
    terms = [
        (row.lang, row.term.encode())
        for row in vocabulary.terms.orderBy("ordinal").collect()
    ]
    doc_freq = Counter(
        (lang or "", term)
        for lang, _, text in corpus
        for term in set(extract_terms(text))
    )
    assert (
        terms == sorted(key for key, count in doc_freq.items() if count >= 3)
        and vocabulary.shards.count() > 10
    )

    ordinals = {key: i for i, key in enumerate(terms)}
    occurrences = [
        (lang or "", source or "", term)
        for lang, source, text in corpus
        for term in extract_terms(text)
    ]
    expected = Counter(
        (lang, source, ordinals[lang, term])
        for lang, source, term in occurrences
        if (lang, term) in ordinals
    )
    for broadcast_limit in (10**6, 300, 0):
        assert {
            row[:3]: row[3]
            for row in count_terms(docs_df, vocabulary, broadcast_limit).collect()
        } == expected


@pytest.mark.parametrize("tile", [(64, 4096), (3, 50)])
def test_audit_matches_reference(spark, corpus, many_partitions, tile):
    extra_columns_df = create_labelled_df(spark, corpus).selectExpr(
        "*", *(f"1 AS {name}" for name in "count term item rank".split())
    )
    audit_df = audit_sources(extra_columns_df, min_documents=3, top_terms=7, tile=tile)
    assert_same_rows(audit_df.collect(), source_audit(corpus, 3, 7))


def test_ties_break_by_utf8_order_and_long_texts_and_terms_are_not_truncated(spark):
    long_term = "ab" * 3000
    tied = f"🙂 ￮ Z é {long_term}"
    corpus = [
        ("x", "one", tied),
        ("x", "one", tied),
        ("x", "two", f"{generate_text(1, 700_000)} end"),
        ("x", "two", "end"),
    ]
    rows = audit_sources(create_labelled_df(spark, corpus), min_documents=2).collect()
    assert_same_rows(rows, source_audit(corpus, 2))
    ranked_terms = sorted(
        (row.rank, row.item)
        for row in rows
        if (row.source, row.part) == ("one", "term")
    )
    assert [item for _, item in ranked_terms] == [long_term, "z", "é", "￮", "🙂"]


def test_smoothed_probability_is_exact_when_intermediates_exceed_64_bits(spark):
    count, total = 3 * 10**15 - 6, 9 * 10**15
    (probability,) = (
        spark.range(1)
        .select(divergence._smoothed_probability(f"{count}L", f"{total}L", 5))
        .first()
    )
    assert probability == 1 + 10**9 * (count + 5) // total
