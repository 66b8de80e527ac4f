"""Test that multi-block leak detection matches the single-block result and scans the corpus only once."""

import pytest

from shelfshift.llm import leak_routing
from shelfshift.llm.decontamination import LeakSettings, find_leaks, mark_leaks
from shelfshift.llm.frames import document_key, project
from tests.llm.brute_force import weighted_containment
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def run_leak_routing(spark, docs, items, part_bytes):
    """Route documents with one block per benchmark item, and collect the routed rows and their partitions."""
    signatures_df = leak_routing.select_signature_shingles(
        create_benchmark_df(spark, items).withColumnRenamed("item_id", "block"), 5, 0.8
    )
    routed_df, partitions_df = leak_routing.route(
        project(documents(spark, docs), "text", **document_key()),
        signatures_df,
        part_bytes,
    )
    return routed_df.collect(), partitions_df.collect()


@pytest.mark.parametrize("share, slots", [(0.8, 1 << 21), (0.5, 1)])
def test_single_pass_routing_matches_broadcast_for_edited_and_reordered_items(
    spark, monkeypatch, share, slots
):
    """The single-slot case simulates a filter saturated by a very large benchmark."""
    monkeypatch.setattr(leak_routing, "MOST_FILTER_SLOTS", slots)
    items = {i: generate_text(i, 20 + i % 61).split() for i in range(300)}
    docs = {}
    for i, words in items.items():
        pos = i * 7 % len(words)
        inserted = generate_text(i + 0.25, 1 + i % 15).split()
        variants = (
            words[:pos] + inserted + words[pos:],
            words[pos:] + words[:pos],
            words[:pos] + words[pos + len(inserted) :],
        )
        docs[i] = [*generate_text(i + 0.5, 25).split(), *variants[i % 3], "end"]
    docs_df = documents(spark, ((i, " ".join(words)) for i, words in docs.items()))
    benchmark_df = create_benchmark_df(
        spark, ((i, " ".join(words)) for i, words in items.items())
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    multi_block_settings = LeakSettings(
        min_similarity=share, block_bytes=20_000, part_bytes=20_000
    )
    leaks = find_leaks(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        benchmark_df,
        multi_block_settings,
    ).collect()
    assert rows_read.value == len(docs)
    assert sorted(leaks) == sorted(
        find_leaks(docs_df, benchmark_df, LeakSettings(min_similarity=share)).collect()
    )

    reference = {
        (i, i, weighted_containment(items[i], docs[i])) for i in docs if i % 3 != 1
    }
    expected = {leak for leak in reference if leak[2] >= share}
    assert {
        (row.doc_id, row.item_id, row.similarity)
        for row in leaks
        if row.doc_id % 3 != 1
    } == expected
    assert len(leaks) > len(expected) > 100


def test_routes_documents_only_to_matching_blocks_ignoring_common_prefix(spark):
    prefix = "Considering everything aforementioned, determine whichever alternative"
    items = {block: f"{prefix} {generate_text(block, 40)}" for block in range(6)}
    docs = {
        1: items[1],
        2: f"{items[2]} {generate_text(10, 50)} {items[5]}",
        3: f"{prefix} {generate_text(11, 90)}",
        4: None,
    }
    routed_rows, partitions = run_leak_routing(
        spark, docs.items(), items.items(), part_bytes=1 << 20
    )
    assert sorted((row.doc, row.block) for row in routed_rows) == [
        (1, 1),
        (2, 2),
        (2, 5),
    ]
    assert sorted(partitions) == [(1, 0), (2, 0), (5, 0)]


def test_splits_skewed_block_into_multiple_partitions(spark):
    item = generate_text(1, 30)
    routed_rows, partitions = run_leak_routing(
        spark, enumerate([item] * 400), [(0, item)], part_bytes=50 * len(item.encode())
    )
    sizes = [
        sum(row.part == partition for row in routed_rows) for _, partition in partitions
    ]
    assert len(sizes) == 8 and sum(sizes) == 400 and max(sizes) < 100


def test_handles_edge_cases_and_items_shorter_than_shingle_or_longer_than_block(
    spark, many_partitions
):
    item = generate_text(1, 25)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, None),
            (3, ""),
            (4, "?!"),
            (5, "Two words"),
        ],
    )
    rows = [
        (None, item),
        (50, item),
        (50, item),
        (50, "clean"),
        (51, f"{generate_text(2, 200_000)} {item}"),
    ]
    docs_df = documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)])
    docs_df = docs_df.withColumns(
        {name: docs_df.doc_id for name in ("block", "part", "side", "prints", "size")}
    )

    marked = mark_leaks(docs_df, benchmark_df, LeakSettings(block_bytes=40)).collect()
    assert len(marked) == len(rows) + len(EDGE_CASE_TEXTS) and all(
        row.block == row.doc_id for row in marked
    )
    contaminated = [(row.doc_id, row.n_items) for row in marked if row.contaminated]
    assert sorted(contaminated, key=repr) == [
        (5, 1),
        (50, 2),
        (50, 2),
        (51, 2),
        (None, 2),
    ]


@pytest.mark.parametrize(
    "texts, item", [([], "some words of an item"), (["some words"], "?! ... ?!")]
)
def test_returns_no_leaks_for_empty_corpus_or_punctuation_only_benchmark(
    spark, texts, item
):
    docs_df = documents(spark, enumerate(texts))
    assert (
        find_leaks(
            docs_df,
            create_benchmark_df(spark, [(1, item)]),
            LeakSettings(block_bytes=4),
        ).collect()
        == []
    )
