"""Test the exact deduplication jobs and the source audit against their reference SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfshift.llm import definitions, jobs
from tests.llm.corpus import generate_overlapping_documents
from tests.support import assert_same_rows, get_sample_folder

REFERENCE_SQL_BY_JOB = {
    jobs.suffix_dedup: definitions.TEXT_WITHOUT_REPEATED_STRINGS,
    jobs.phrase_dedup: definitions.TEXT_WITHOUT_REPEATED_PASSAGES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_dedup_job_matches_reference_sql(spark, tmp_path, job):
    path = tmp_path / "documents.parquet"
    pq.write_table(
        pa.table(
            list(zip(*generate_overlapping_documents(11, 120))), ["doc_id", "text"]
        ),
        path,
    )
    conn = duckdb.connect()
    conn.read_parquet(str(path)).create_view("documents")
    result_df = job(spark, str(tmp_path))
    expected = conn.sql(REFERENCE_SQL_BY_JOB[job])
    assert result_df.columns == expected.columns
    rows = result_df.collect()
    assert_same_rows(rows, expected.fetchall())
    assert any(0 < row.n_removed < row[1] for row in rows)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_source_divergence_matches_reference_sql(spark, size):
    conn = duckdb.connect()
    conn.read_parquet(f"{get_sample_folder(size)}/documents.parquet").create_view(
        "documents"
    )
    result_df = jobs.source_divergence(spark, get_sample_folder(size))
    expected = conn.sql(definitions.SOURCE_DIVERGENCE)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
