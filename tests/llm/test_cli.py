"""Test the command-line interface for the corpus jobs."""

from shelfshift.llm.cli import main
from shelfshift.llm.token_files import TokenFolder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def test_cli_writes_tokens_and_manifest(spark, tmp_path):
    documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_dir = str(tmp_path / "tokens")
    manifest_dir = str(tmp_path / "listing")
    assert (
        main(
            [
                "packed_tokens",
                f"--data-dir={tmp_path}",
                f"--token-dir={token_dir}",
                f"--save-to={manifest_dir}",
            ]
        )
        == 0
    )
    rows = spark.read.parquet(manifest_dir).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert sum(row.n_tokens for row in rows) == len(TokenFolder(spark, token_dir))


def test_cli_reports_missing_input_table(spark, tmp_path, capsys):
    assert main(["similar_vectors", f"--data-dir={tmp_path}"]) == 2
    assert (
        f"Required input not found: {tmp_path}/embeddings.parquet"
        in capsys.readouterr().err
    )
