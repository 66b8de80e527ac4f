"""Jobs that run each corpus operator with production settings on a directory of Parquet tables.

The jobs return per-document counts and digests, which are small enough to store and compare across
runs. The underlying operators return the full texts, spans and files.
"""

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.cluster import new_shared_path
from shelfshift.llm import sharding
from shelfshift.llm.alignment import Alignment, align_corpus, add_alignment_metrics
from shelfshift.llm.boosting import TreeEnsemble
from shelfshift.llm.decontamination import mark_leaks
from shelfshift.llm.divergence import audit_sources
from shelfshift.llm.fingerprints import aggregate_fingerprints, fingerprint_documents
from shelfshift.llm.frames import project, text_bytes
from shelfshift.llm.mixing import MixSettings, plan_mix
from shelfshift.llm.neighbours import nearest_neighbours
from shelfshift.llm.phrase_dedup import remove_repeated_passages
from shelfshift.llm.quality import fit_quality, score_quality
from shelfshift.llm.simhash import mark_near_duplicates
from shelfshift.llm.suffix_dedup import remove_repeated_strings
from shelfshift.llm.token_counts import count_tokens
from shelfshift.llm.token_files import write_tokens
from shelfshift.sources.files import child
from shelfshift.sources.tables import InputError

log = logging.getLogger(__name__)

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
MIN_SCORE = 0.3
DEFAULT_MIX_SETTINGS = MixSettings(weights=(5, 2, 1), scale=1.5, max_epochs=2)
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from the data directory."""
    path = child(data_dir, f"{table_name}.parquet")
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise InputError(f"Required input not found: {path}") from error


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining text.

    `has_repeat` also flags documents that retain a repeated passage of over 50 words because it is under 400 bytes.
    """
    deduped_df = remove_repeated_strings(
        read_table(spark, data_dir, "documents"), length=400, passage_words=51
    )
    summary_cols = {
        "n_spans": F.size("removed").cast("long"),
        "kept_sha256": F.sha2("kept", 256),
    }
    return project(
        deduped_df,
        "doc_id",
        "n_bytes",
        "n_removed",
        **summary_cols,
        has_repeat=F.col("has_repeat"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and similarity score."""
    flagged_df = mark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select("doc_id", "contaminated", "n_items", "similarity")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate component."""
    components_df = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DISTANCE
    )
    return components_df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, stratified by source, language and size."""
    sized_df = sharding.add_size_and_hash(read_table(spark, data_dir, "documents"))
    metadata_df = project(
        sized_df,
        "doc_id",
        "source",
        "lang",
        "size",
        "text_hash",
        text_crc32=F.crc32(text_bytes()),
    )
    return sharding.assign_shards(
        metadata_df, ["source", "lang", "size"], shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    model_path = _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    return project(
        count_tokens(read_table(spark, data_dir, "documents"), model_path),
        "doc_id",
        n_bytes=F.length(text_bytes()).cast("long"),
        n_tokens=F.col("n_tokens"),
        over_limit=F.col("n_tokens") > CONTEXT_TOKENS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), DEFAULT_MIX_SETTINGS)
    return project(
        plan_df,
        "doc_id",
        "size",
        "source_size",
        "target",
        taken=F.col("size") * F.col("repeats"),
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    token_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as packed token ids, then read back each document's offset, length and checksum."""
    return write_and_list_tokens(
        read_table(spark, data_dir, "documents"), token_dir, tokenizer_dir
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return project(
        score_quality(docs, train_quality_model(docs, data_dir)),
        "doc_id",
        held_out=_is_held_out(),
        score=F.col("score"),
        predicted=(F.col("score") >= MIN_SCORE).cast("int"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 50 == 0), count=5
    )


def phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus and return per-document counts and a digest of the kept text."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    return project(
        deduped_df, "doc_id", "n_words", "n_removed", kept_sha256=F.sha2("kept", 256)
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document alignment metrics for two tokenizers: token groups, links and corpus-wide link frequency."""
    docs = read_table(spark, data_dir, "documents")

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    metrics_df = add_alignment_metrics(
        docs, _build_alignment(docs, tokenizer_dir), groups=hash_groups
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return project(metrics_df, "doc_id", *count_cols, groups_sha256=F.col("groups"))


def token_pairs(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return aligned token id pairs with their document counts, as a mapping table between two tokenizers."""
    return _build_alignment(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).pairs


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its 50 most overrepresented terms, by language."""
    return audit_sources(
        read_table(spark, data_dir, "documents"),
        min_documents=30,
        smoothing=5,
        top_terms=50,
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint of each document's paragraphs, which can be updated incrementally without the full text."""
    return fingerprint_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fingerprint of all paragraphs per source, for verifying that a copy of the corpus is complete."""
    return aggregate_fingerprints(
        fingerprint_documents(read_table(spark, data_dir, "documents")), ["source"]
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> TreeEnsemble:
    """Train the quality classifier on the labels in `data_dir`, excluding the 20% held out for testing."""
    return fit_quality(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def write_and_list_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, to the shared directory by default, and read back a checksum of each document's token ids."""
    path = path or new_shared_path(docs.sparkSession, "tokens")
    log.info("Tokens go to %s", path)
    token_store = write_tokens(
        docs, path, _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), end_id=0
    )
    return project(
        token_store.documents(), "doc_id", "start", "n_tokens", ids_crc32=F.crc32("ids")
    )


def _build_alignment(docs: DataFrame, tokenizer_dir: str | None) -> Alignment:
    filenames = "byte_bpe_50k.json", "piece_bpe_32k.model"
    return align_corpus(
        docs, *(_tokenizer_file(tokenizer_dir, filename) for filename in filenames)
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError(
            f"Give the folder that holds {filename}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)
