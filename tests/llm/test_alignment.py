"""Test token alignment against a reference that encodes each full text with the tokenizer libraries."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfshift.llm import alignment, token_groups
from shelfshift.llm.alignment import align_corpus, add_alignment_metrics
from shelfshift.llm.token_groups import ID_BITS, TokenAligner, TokenGroups
from tests.llm.brute_force import alignment_measures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_documents,
    generate_text,
    tokenizer_file,
)
from tests.support import assert_same_rows

ALIGNMENT_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
]


@pytest.fixture(scope="module")
def paths():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@pytest.mark.parametrize("cuts_words", [True, False])
def test_token_groups_match_reference_on_random_edge_cases(paths, cuts_words):
    rng = random.Random(4)
    fragments = [
        *" " * 6,
        *"ab'.,1\n\t\r\xa0\x85\x00é汉🙂ж　�",
        "the",
        "'s",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)),
    ]
    aligner = TokenAligner(Path(paths[0]).read_text(), Path(paths[1]).read_bytes())
    assert aligner.cuts_words
    aligner.cuts_words = cuts_words
    expected, _ = alignment_measures(list(enumerate(texts)))
    assert TokenGroups(aligner.align(pa.array(texts))).listed().to_pylist() == [
        row[-1] for row in expected
    ]
    for unalignable_texts in ([None, ""], ["▁"]):
        assert not any(
            aligner.align(pa.array(unalignable_texts, pa.string())).to_pylist()
        )


def test_large_group_cost_scales_with_distinct_token_ids(monkeypatch):
    monkeypatch.setattr(token_groups, "_LINKS_AT_ONCE", 2)
    packed_ids = 2 * np.array([*[7, 8] * 500_000, 7, *[3] * 999_999, 4], np.uint32)
    packed_ids[[1_000_000, -1]] += 1
    groups = TokenGroups(pa.array([b"", packed_ids.tobytes()]))
    links = {
        divmod(pair, 1 << ID_BITS): count
        for batch in groups.links()
        for _, pair, count in zip(*batch)
    }
    assert links == {
        (7, 3): 500_001 * 999_999,
        (7, 4): 500_001,
        (8, 3): 500_000 * 999_999,
        (8, 4): 500_000,
    }
    assert groups.counts()["n_links"].tolist() == [0, 1_000_001 * 10**6]
    assert groups.distinct_pairs()[1].tolist() == [1] * 4


def test_metrics_match_reference_for_any_broadcast_limit(
    spark, paths, many_partitions, monkeypatch
):
    monkeypatch.setattr(alignment, "_COPIES_PER_PART", 7)
    docs = generate_overlapping_documents(2, 60)
    docs += [
        docs[0],
        (docs[1][0], "other"),
        (None, docs[2][1]),
        (None, None),
        *((n, "hot text") for n in range(40)),
    ]
    docs += [
        (-90 - n, f"x{pattern * 700} y")
        for n, pattern in enumerate(["=", "ab", "-", "a", "ha", "\n", " ", "0"])
    ]
    expected, doc_freq = alignment_measures(docs)
    docs_df = documents(spark, docs)
    aligned = align_corpus(docs_df, *paths)
    assert aligned.texts.count() == len({text or "" for _, text in docs})
    assert {
        (row.a_id, row.b_id): row.documents for row in aligned.pairs.collect()
    } == doc_freq
    for broadcast_limit in (10**6, 150, 0):
        assert_same_rows(
            add_alignment_metrics(docs_df, aligned, broadcast_pairs=broadcast_limit)
            .select(ALIGNMENT_COLUMNS)
            .collect(),
            expected,
        )


def test_tied_pairs_all_count_as_best_and_duplicate_document_breaks_tie(spark, paths):
    for texts, expected_best in (
        (["12"], [3]),
        (["12", "12", "12"], [3, 3, 3]),
        (["x", "x", "xq"], None),
    ):
        docs_df = documents(spark, enumerate(texts))
        rows = sorted(
            add_alignment_metrics(docs_df, align_corpus(docs_df, *paths))
            .select(ALIGNMENT_COLUMNS)
            .collect()
        )
        assert rows == alignment_measures(list(enumerate(texts)))[0]
        assert (
            expected_best is None
            or [row.n_best for row in rows]
            == [row.n_links for row in rows]
            == expected_best
        )


def test_aligns_long_text_without_truncation(spark, paths):
    docs = [(1, generate_text(1, 150_000)), (2, "z" * 20_000)]
    docs_df = documents(spark, docs)
    metrics_df = add_alignment_metrics(docs_df, align_corpus(docs_df, *paths))
    assert_same_rows(
        metrics_df.select(ALIGNMENT_COLUMNS).collect(), alignment_measures(docs)[0]
    )


def test_rejects_non_byte_level_tokenizer(spark, paths):
    with pytest.raises(ValueError, match="byte-level"):
        align_corpus(
            documents(spark, []), tokenizer_file("word_bpe_49k.json"), paths[1]
        )
