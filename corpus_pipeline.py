"""Turn raw documents into packed training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the full output of the previous one. Null text is treated as empty, a null source is treated
as a separate source, and null ids sort last. Duplicate rows are removed from the second stage onward. Extra
columns pass through to the last stage unchanged, regardless of name, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from shelfshift.cli import run_command
from shelfshift.cluster import stage
from shelfshift.llm import jobs
from shelfshift.llm.decontamination import decontaminate
from shelfshift.llm.mixing import mix
from shelfshift.llm.quality import keep_good
from shelfshift.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return keep_good(docs, jobs.train_quality_model(docs, sf_dir), jobs.MIN_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return decontaminate(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Repeated documents keep their ids."""
    return mix(docs, jobs.DEFAULT_MIX_SETTINGS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the packed token ids and return each document's offset, length and checksum."""
    return jobs.write_and_list_tokens(docs, token_dir)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Tokens are written to the new directory `token_dir`, or by default to a logged path in the shared directory.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, encode) = STAGES
    for _, preprocess in preprocessing_stages:
        docs = stage(preprocess(spark, docs, sf_dir))
    return stage(encode(spark, docs, sf_dir, token_dir))


if __name__ == "__main__":
    sys.exit(run_command("corpus_pipeline", __doc__, {"run": run}))
