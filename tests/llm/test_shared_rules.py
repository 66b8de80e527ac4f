"""Tests for the contract shared by all operators: pass through extra columns and tolerate malformed input."""

import pytest
from pyspark.sql import functions as F

from shelfshift.llm.alignment import align_corpus, add_alignment_metrics
from shelfshift.llm.decontamination import decontaminate, mark_leaks
from shelfshift.llm.fingerprints import fingerprint_documents
from shelfshift.llm.frames import running_totals
from shelfshift.llm.jobs import write_and_list_tokens
from shelfshift.llm.mixing import MixSettings, mix
from shelfshift.llm.phrase_dedup import remove_repeated_passages
from shelfshift.llm.quality import fit_quality, score_quality
from shelfshift.llm.sharding import assign_shards, add_size_and_hash
from shelfshift.llm.simhash import drop_near_duplicates, mark_near_duplicates
from shelfshift.llm.suffix_dedup import remove_repeated_strings
from shelfshift.llm.token_counts import count_tokens
from tests.llm.corpus import generate_text, tokenizer_file

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """anchor base before component_id contaminated copies doc draw epochs fingerprint first item_id kept
    label n_bytes n_items n_removed n_tokens n_words part quality rank removed root row score shard similarity size
    slot start stop target text_hash version weight _task cells count_sum digest groups n_a n_b n_best n_groups
    n_links rare""".split()


def items(docs):
    schema = "item_id long, text string, doc int, doc_id int"
    return docs.sparkSession.createDataFrame([(1, generate_text(9, 20), 1, 1)], schema)


def labels(docs):
    return docs.sparkSession.createDataFrame(
        [(1, 1, "x"), (2, 0, "x")], "doc_id long, quality int, text string"
    )


def aligned(docs):
    paths = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return add_alignment_metrics(docs, align_corpus(docs, *paths))


OPERATORS = {
    "n_a n_b n_groups n_links n_best count_sum groups": aligned,
    "fingerprint": fingerprint_documents,
    "n_bytes n_removed removed kept": remove_repeated_strings,
    "n_words n_removed removed kept": remove_repeated_passages,
    "fingerprint component_id": lambda docs: mark_near_duplicates(
        drop_near_duplicates(docs)
    ),
    "n_items similarity contaminated": lambda docs: mark_leaks(
        decontaminate(docs, items(docs)), items(docs)
    ),
    "size text_hash shard slot": lambda docs: assign_shards(
        add_size_and_hash(docs), ["source", "weight"], shards=2
    ),
    "n_tokens": lambda docs: count_tokens(
        mix(docs, MixSettings((1,))), tokenizer_file("piece_bpe_32k.model")
    ),
    "score": lambda docs: score_quality(docs, fit_quality(docs, labels(docs))),
}


@pytest.fixture(scope="module")
def cluttered(spark):
    # The second document deliberately contains invalid UTF-8.
    rows = [
        (1, generate_text(1, 90).encode(), "web"),
        (2, b"caf\xe9 \xff\xfe" + generate_text(2, 90).encode(), "web"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text binary, source string")
    extra_cols = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    } | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    return docs.withColumn("text", F.col("text").cast("string")).withColumns(extra_cols)


@pytest.mark.parametrize("results", OPERATORS)
def test_extra_columns_pass_through_and_outputs_overwrite_conflicting_columns(
    cluttered, results
):
    result_df = OPERATORS[results](cluttered)
    assert sorted(result_df.columns) == sorted(cluttered.columns)
    rows = (
        result_df.drop("text")
        .withColumn("kept", F.make_valid_utf8(F.col("kept").cast("string")))
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == [1, 2]
    assert all(
        {name for name in CONFLICTING_COLUMN_NAMES if row[name] != name}
        == set(results.split())
        for row in rows
    )


def test_token_files_ignore_extra_columns(cluttered):
    assert sorted(row.doc_id for row in write_and_list_tokens(cluttered).collect()) == [
        1,
        2,
    ]


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rows = running_totals(
        spark.range(25_000), [F.desc("id")], place=F.lit(1), total=F.col("id")
    ).collect()
    assert all(
        (row.place, row.total) == (24_999 - row.id, row.place * (25_000 + row.id) // 2)
        for row in rows
    )
    assert len(rows) == 25_000
