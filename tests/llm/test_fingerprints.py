"""Test fingerprint correctness, paragraph order invariance, incremental updates and aggregation."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfshift.llm.fingerprints import (
    apply_edits,
    aggregate_fingerprints,
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    splice_fingerprint,
)
from tests.llm.brute_force import multiset_fingerprint
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


def generate_paragraphs(*seeds):
    return "\n".join(generate_text(seed, 9) for seed in seeds)


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n\n",
        generate_paragraphs(1, 2, 2),
        generate_paragraphs(*range(9000)),
        generate_text(1, 300_000),
        "a\n" * 70_000,
    ]
    docs = [*enumerate(texts), (0, None), (None, "one")]
    rows = (
        fingerprint_documents(documents(spark, docs))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert_same_rows(
        rows, [(doc_id, multiset_fingerprint(text)) for doc_id, text in docs]
    )


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    equivalent = [
        generate_paragraphs(1, 2, 3),
        generate_paragraphs(3, 1, 2),
        f"\n{generate_paragraphs(2)}\n\n{generate_paragraphs(3, 1)}\n",
    ]
    distinct = [
        generate_paragraphs(1, 2, 3, 3),
        generate_paragraphs(1, 2),
        generate_paragraphs(1, 2, 3) + " ",
        "a\n" * 2**16,
        "",
    ]
    fingerprints = [
        row.fingerprint
        for row in fingerprint_documents(
            documents(spark, enumerate(equivalent + distinct))
        ).collect()
    ]
    assert len(set(fingerprints[:3])) == 1 and len(set(fingerprints)) == 1 + len(
        distinct
    )


def test_splice_matches_fingerprint_of_edited_text(spark):
    rng = random.Random(2)
    fragments = [None, "", "\n", "a", "é\nb", "\nc\n", "d\n\ne\nf"]
    edits = [tuple(rng.choices(fragments, k=4)) for _ in range(400)]
    edits_df = spark.createDataFrame(
        edits, "before string, old string, new string, after string"
    )
    old_fingerprint = fingerprint(F.concat_ws("", "before", "old", "after"))
    actual = [
        row[0]
        for row in edits_df.select(
            splice_fingerprint(old_fingerprint, *map(F.col, edits_df.columns))
        ).collect()
    ]
    assert actual == [
        multiset_fingerprint(f"{before or ''}{new or ''}{after or ''}")
        for before, _, new, after in edits
    ]


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    pairs = [
        (
            generate_paragraphs(*range(40)),
            generate_paragraphs(*range(shift, shift + 40)),
        )
        for shift in range(0, 41, 4)
    ]
    pairs += [(None, ""), ("", "a"), ("a", "a\na")]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarity_df = pairs_df.select(
        estimate_similarity(fingerprint(pairs_df.a), fingerprint(pairs_df.b))
    )
    *estimates, both_empty, one_empty, duplicated = (
        row[0] for row in similarity_df.collect()
    )
    assert (
        estimates == pytest.approx([1 - step / 10 for step in range(11)], abs=0.15)
        and estimates[0] == 1
    )
    assert (both_empty, one_empty, duplicated) == (1, 0, math.nextafter(1, 0))


def test_aggregated_fingerprint_matches_concatenated_documents(spark, many_partitions):
    rows = [
        (
            [None, "", "hot", "hot", f"s{n % 7}"][n % 5],
            n % 2,
            generate_paragraphs(n % 40, n % 9),
        )
        for n in range(25_000)
    ]
    docs_df = fingerprint_documents(
        spark.createDataFrame(rows, "source string, part int, text string")
    )
    texts_by_key = defaultdict(list)
    for *key, text in rows:
        texts_by_key[*key].append(text)
    expected = [
        (*key, multiset_fingerprint("\n".join(texts)))
        for key, texts in texts_by_key.items()
    ]
    assert_same_rows(
        aggregate_fingerprints(docs_df, ["source", "part"]).collect(), expected
    )
    assert aggregate_fingerprints(docs_df.limit(0), ["source"]).collect() == []


def test_apply_edits_updates_fingerprints_without_original_text(spark):
    docs = [
        (1, generate_paragraphs(1, 2, 3)),
        (2, generate_paragraphs(4)),
        (3, None),
        (None, generate_paragraphs(5)),
    ]
    edits = [
        (1, generate_paragraphs(6), None),
        (1, generate_paragraphs(2), generate_paragraphs(6, 7)),
        (None, generate_paragraphs(5), None),
    ]
    edits += [
        (3, None, generate_paragraphs(8)),
        (3, None, generate_paragraphs(8)),
        (9, None, "unknown document"),
    ]
    fingerprints_df = fingerprint_documents(documents(spark, docs)).selectExpr(
        "doc_id", "fingerprint", "'own' AS inserted"
    )
    updated_df = apply_edits(
        fingerprints_df,
        spark.createDataFrame(edits, "doc_id long, deleted string, inserted string"),
    )
    edited_texts = {
        1: generate_paragraphs(1, 7, 3),
        2: generate_paragraphs(4),
        3: generate_paragraphs(8, 8),
        None: "",
    }
    assert_same_rows(
        updated_df.collect(),
        [
            (doc_id, multiset_fingerprint(text), "own")
            for doc_id, text in edited_texts.items()
        ],
    )
