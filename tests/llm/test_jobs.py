"""Test the jobs and the pipeline on the sample corpus and on empty tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from shelfshift.cluster import stage
from shelfshift.llm import jobs
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, tokenizer_file, split_words
from tests.support import assert_same_rows, get_sample_folder

SCHEMAS = {
    jobs.suffix_dedup: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,"
    "has_repeat:boolean",
    jobs.benchmark_leaks: "doc_id:bigint,contaminated:boolean,n_items:bigint,similarity:double",
    jobs.simhash_components: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    jobs.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    jobs.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    jobs.packed_tokens: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.similar_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.phrase_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    jobs.token_alignment: "doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,"
    "count_sum:bigint,groups_sha256:string",
    jobs.token_pairs: "a_id:int,b_id:int,documents:bigint,is_best:boolean",
    jobs.source_divergence: "lang:string,source:string,part:string,item:string,value:bigint,rank:int",
    jobs.document_fingerprints: "doc_id:bigint,fingerprint:binary",
    jobs.source_fingerprints: "source:string,fingerprint:binary",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
}


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return sorted(table(folder, "documents", "doc_id", "text"))


def table(folder, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def compute_expected_token_rows(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = []
    offset = 0
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        rows.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    return rows


def test_suffix_dedup(spark, folder, docs):
    reference = zip(
        brute_force.remove_duplicate_substrings(docs, 400),
        brute_force.has_duplicate_ngrams(docs, 51),
    )
    expected = [
        (
            *row[:3],
            len(row[3]),
            hashlib.sha256(row[4]).hexdigest(),
            row[2] > 0 or has_duplicate,
        )
        for row, has_duplicate in reference
    ]
    assert_same_rows(jobs.suffix_dedup(spark, folder).collect(), expected)


def test_phrase_dedup(spark, folder, docs):
    reference = brute_force.remove_duplicate_passages(docs, 20)
    expected = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest()) for row in reference
    ]
    assert_same_rows(jobs.phrase_dedup(spark, folder).collect(), expected)


def test_benchmark_leaks(spark):
    folder = get_sample_folder("sf0.01")
    items = [text.casefold() for (text,) in table(folder, "benchmark", "text")]
    docs = table(folder, "documents", "doc_id", "text")
    expected = {
        doc_id: sum(item in text.casefold() for item in items) for doc_id, text in docs
    }
    assert {
        row.doc_id: row.n_items for row in jobs.benchmark_leaks(spark, folder).collect()
    } == expected
    assert any(expected.values())


def test_simhash_components(spark, folder, docs):
    hashes = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.connected_components(hashes, 4).items()
    ]
    assert_same_rows(jobs.simhash_components(spark, folder).collect(), expected)


def test_balanced_shards(spark, folder, docs):
    rows = jobs.balanced_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert np.abs(shard_sizes - np.mean(shard_sizes)).max() <= max(
        row.size for row in rows
    )


def test_token_counts(spark, folder, docs):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in docs
    ]
    assert_same_rows(
        jobs.token_counts(spark, folder).collect(),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_source_mix(spark, folder, docs):
    rows = jobs.source_mix(spark, folder).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in docs
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.03
    )


def test_packed_tokens(spark, folder, docs):
    assert_same_rows(
        jobs.packed_tokens(spark, folder).collect(), compute_expected_token_rows(docs)
    )


def test_quality_scores_accuracy_on_held_out_labels(spark):
    folder = get_sample_folder("sf0.01")
    labels = dict(table(folder, "labels", "doc_id", "quality"))
    rows = jobs.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_similar_vectors_recall(spark):
    folder = get_sample_folder("sf0.1")
    ids, vectors = zip(*sorted(table(folder, "embeddings", "vec_id", "embedding")))
    vectors = np.array(vectors)
    queries = [idx for idx, vec_id in enumerate(ids) if vec_id % 50 == 0]
    expected = {
        (ids[query], ids[idx])
        for query in queries
        for idx, _ in brute_force.nearest(vectors, query, 5)
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.similar_vectors(spark, folder).collect()
    }
    assert len(actual & expected) >= 0.9 * len(expected) and len(actual) == len(
        expected
    )


def test_token_alignment(spark, folder, docs):
    reference, _ = brute_force.alignment_measures(docs)
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in reference
    ]
    assert_same_rows(jobs.token_alignment(spark, folder).collect(), expected)


def test_source_divergence(spark):
    folder = get_sample_folder("sf0.01")
    expected = brute_force.source_audit(
        table(folder, "documents", "lang", "source", "text")
    )
    assert_same_rows(jobs.source_divergence(spark, folder).collect(), expected)


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    stage_dfs = [jobs.read_table(spark, folder, "documents")]
    for _, transform in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], folder)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, filtered, deduped, decontaminated, mixed = (
        sorted(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    low_quality_ids = {
        doc_id
        for doc_id, quality in table(folder, "labels", "doc_id", "quality")
        if not quality
    }
    assert len(low_quality_ids & {doc_id for doc_id, _ in filtered}) <= 0.2 * len(
        low_quality_ids
    ) and len(filtered) > 0.8 * len(raw)
    components = brute_force.connected_components(
        {doc_id: brute_force.simhash(text) for doc_id, text in filtered}, 4
    )
    assert [doc_id for doc_id, _ in deduped] == sorted(set(components.values()))
    items = [text.casefold() for (text,) in table(folder, "benchmark", "text")]
    assert decontaminated == [
        row for row in deduped if not any(item in row.text.casefold() for item in items)
    ]
    assert len(raw) > len(filtered) > len(deduped) > len(decontaminated)
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert_same_rows(
        corpus_pipeline.run(spark, folder).collect(), compute_expected_token_rows(mixed)
    )


def test_each_pipeline_stage_handles_edge_cases_and_column_name_collisions(
    spark, folder, docs
):
    texts = [
        *(text for _, text in docs[:60]),
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
    ]
    rows = [
        (doc_id, text, None, [None, "web"][doc_id % 2], None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [*rows[:9], (None, texts[0], None, None, None), (None,) * 5]
    input_df = spark.createDataFrame(
        rows, jobs.read_table(spark, folder, "documents").schema
    )
    input_df = input_df.selectExpr(
        "*",
        *(
            f"'own' AS {name}"
            for name in ("score", "fingerprint", "doc", "size", "start")
        ),
    )
    input_counts = Counter(input_df.collect())

    filtered, deduped, decontaminated, mixed, encoded = (
        transform(spark, input_df, folder).collect()
        for _, transform in corpus_pipeline.STAGES
    )
    for output_rows in (filtered, decontaminated):
        assert len(output_rows) > 50 and all(
            input_counts[row] == count for row, count in Counter(output_rows).items()
        )
    assert (
        set(deduped) <= set(input_counts)
        and len({row.text or "" for row in deduped}) == len(deduped) > 50
    )
    assert len(mixed) > len(rows) and all(
        count <= 2 * input_counts[row] for row, count in Counter(mixed).items()
    )
    assert Counter(row.doc_id for row in encoded) == Counter(row[0] for row in rows)


@pytest.mark.parametrize("job", SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, folder, tmp_path, job):
    for name in ("documents", "benchmark", "labels", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result_df = job(spark, str(tmp_path))
    assert (result_df.schema.simpleString(), result_df.collect()) == (
        f"struct<{SCHEMAS[job]}>",
        [],
    )
