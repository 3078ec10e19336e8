"""Queries that run each operator with production parameters. Each takes (spark, data_dir) and reads Parquet tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
)

from stationlake.functions.evaluation import prevent_pushdown
from stationlake.llm import quality_rules
from stationlake.llm.cascade import first_rejection, plan_cascade
from stationlake.llm.chat import rotate_perspectives
from stationlake.llm.decontamination import scan_for_contamination
from stationlake.llm.html_extraction import extract_main_text
from stationlake.llm.licenses import scan_licenses
from stationlake.llm.packing import tokenize_and_split, pack_pieces
from stationlake.llm.pseudo_likelihood import score_documents, train_masked_model
from stationlake.llm.simhash import find_near_duplicate_groups
from stationlake.llm.substring_dedup import remove_duplicate_passages


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table: documents (doc_id, text), benchmark (item_id, text), pages (page_id, url, html) or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def masked_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood under a model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, train_masked_model(docs))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a hash of the remaining text."""
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduplicated_df = remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as a training example from each participant's perspective."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-word benchmark windows and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return scan_for_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of the four base phrases, which are never suppressed."""

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    base_detections = F.filter(
        "detections", lambda detection: detection["kind"] == "base"
    )
    active_detections = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & (detection["kind"] != "denial"),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(concat(base_detections, active_detections)).alias("labels"),
        coalesce(array_max(active_detections["confidence"]), lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces_df = tokenize_and_split(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its connected component (Hamming distance <= 2)."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it passes the quality rules, and whether it is abusive.

    The base rules reuse the metrics, which are reported for every row; the style rules run as a cascade.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    first_style_rejection = partial(
        first_rejection, plan_cascade(docs, quality_rules.STYLE_RULES)
    )

    def build_report(text: quality_rules.TokenizedText, n_repeated: Column) -> Column:
        n_words = quality_rules.word_count(text)
        base_failed = (
            n_words < quality_rules.MIN_WORDS
        ) | quality_rules.is_too_repetitive(n_repeated, n_words)
        return struct(
            n_words.alias("n_words"),
            quality_rules.word_chars(text).alias("word_chars"),
            quality_rules.symbol_count(text).alias("n_symbols"),
            quality_rules.duplicate_lines(text).alias("n_dup_lines"),
            n_repeated.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & isnull(first_style_rejection(text))).alias("kept"),
            quality_rules.ABUSIVE_RULE.rejects(text).alias("abusive"),
        )

    report_col = quality_rules.apply_to_text(
        col("text"),
        lambda text: quality_rules.let(
            quality_rules.repeated_word_count(text), partial(build_report, text)
        ),
    )
    return docs.select("doc_id", prevent_pushdown(report_col).alias("report")).select(
        "doc_id", "report.*"
    )
