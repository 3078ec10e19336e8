"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the output of the previous stage and ``sf_dir`` is the
input table directory. Every stage except the last preserves its input columns, regardless of their names.
Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from stationlake.llm.cascade import drop_low_quality
from stationlake.llm.decontamination import drop_contaminated
from stationlake.llm.packing import tokenize_and_split, pack_pieces
from stationlake.llm.queries import read_corpus_table
from stationlake.llm.simhash import drop_near_duplicates
from stationlake.llm.substring_dedup import drop_repeated_passages
from stationlake.sources.storage import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including empty ones. Each row is evaluated independently."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest doc_id in each cluster (nulls last)."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur under a smaller doc_id, and drop documents left empty.

    Rows with a null doc_id pass through unchanged. ``n_chars``, if present, is recomputed from the text.
    """
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split each document, then assign each piece an offset in a 1,024-token sequence.

    Each piece includes its token ids, which ``assemble_sequences`` uses to build the training sequences.
    """
    return pack_pieces(tokenize_and_split(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = source_df = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for name, stage in cleaning_stages:
            previous_df, docs = docs, scratch.materialize(
                stage(spark, docs, sf_dir), name
            )
            if previous_df is not source_df:
                scratch.release(previous_df)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
