"""Runs one training-data job. Input is Parquet unless stated otherwise, and the output directory must not exist."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stationlake.llm import packing, positional_index, simhash, substring_dedup
from stationlake.llm.cascade import drop_low_quality
from stationlake.llm.chat import rotate_perspectives
from stationlake.llm.decontamination import drop_contaminated
from stationlake.llm.html_extraction import extract_main_text
from stationlake.llm.licenses import scan_licenses
from stationlake.llm.pseudo_likelihood import (
    read_model,
    score_documents,
    train_masked_model,
    write_model,
)
from stationlake.llm.quality_rules import ABUSIVE_RULE, DEFAULT_RULES
from stationlake.llm.warc import read_warc
from stationlake.llm.warc_derivatives import write_derivatives
from stationlake.session import build_session


def derive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate WAT (metadata) and WET (plain text) files from WARC files."""
    write_derivatives(read_warc(spark, args.input), args.output)


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract article text from pages (page_id, url, html) into documents (doc_id, url, text)."""
    articles_df = extract_main_text(spark.read.parquet(args.input))
    articles_df.withColumnRenamed("page_id", "doc_id").write.parquet(args.output)


def filter_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the documents that pass every quality rule."""
    rules = (*DEFAULT_RULES, ABUSIVE_RULE) if args.drop_abusive else DEFAULT_RULES
    drop_low_quality(spark.read.parquet(args.input), rules).write.parquet(args.output)


def deduplicate_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove exact and near-duplicate documents, keeping the first of each group."""
    docs_df = spark.read.parquet(args.input)
    simhash.drop_near_duplicates(
        docs_df, args.shingle_words, args.max_distance
    ).write.parquet(args.output)


def deduplicate_passages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove passages that already appear in an earlier document."""
    docs_df = spark.read.parquet(args.input)
    substring_dedup.drop_repeated_passages(docs_df, args.passage_words).write.parquet(
        args.output
    )


def decontaminate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop documents that quote a benchmark item."""
    docs_df = spark.read.parquet(args.input)
    benchmark_df = spark.read.parquet(args.benchmark)
    drop_contaminated(docs_df, benchmark_df, args.quote_words).write.parquet(
        args.output
    )


def find_licenses(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the license notices in each document, with their positions."""
    scan_licenses(spark.read.parquet(args.input)).write.parquet(args.output)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a masked language model on all documents and save it."""
    write_model(
        spark,
        train_masked_model(spark.read.parquet(args.input), epochs=args.epochs),
        args.output,
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each document's fluency with a saved model."""
    score_documents(
        spark.read.parquet(args.input), read_model(spark, args.model)
    ).write.parquet(args.output)


def rotate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Render dialogues (conv_id, turn, text and a speaker) once per participant, with loss masks."""
    rotate_perspectives(spark.read.parquet(args.input), args.speaker).write.parquet(
        args.output
    )


def pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tokenize the documents and pack them into training sequences."""
    pieces_df = packing.tokenize_and_split(
        spark.read.parquet(args.input), args.tokenizer, args.tokens, args.end_id
    )
    packing.assemble_sequences(
        packing.pack_pieces(pieces_df, args.tokens)
    ).write.parquet(args.output)


_OPTIONS = {
    "--drop-abusive": {
        "action": "store_true",
        "help": "also reject documents with insults",
    },
    "--shingle-words": {
        "type": int,
        "default": simhash.SHINGLE_WORDS,
        "help": "the words in a shingle",
    },
    "--max-distance": {
        "type": int,
        "default": simhash.MAX_DISTANCE,
        "help": "the bits in which near copies differ",
    },
    "--passage-words": {
        "type": int,
        "default": substring_dedup.WINDOW_WORDS,
        "help": "the shortest passage to cut",
    },
    "--benchmark": {"required": True, "help": "the items (item_id, text)"},
    "--quote-words": {
        "type": int,
        "default": positional_index.WINDOW_WORDS,
        "help": "the shortest quotation",
    },
    "--epochs": {"type": int, "default": 1, "help": "the passes over the documents"},
    "--model": {"required": True, "help": "the output of train"},
    "--speaker": {"default": "role", "help": "the column that names who speaks"},
    "--tokenizer": {
        "help": "a byte-level BPE file; by default the one in TOKENIZER_DIR"
    },
    "--tokens": {
        "type": int,
        "default": packing.MAX_SEQUENCE_LENGTH,
        "help": "the length of a sequence",
    },
    "--end-id": {
        "type": int,
        "default": packing.EOS_TOKEN_ID,
        "help": "the id that ends a document",
    },
}

_COMMANDS = {
    "derive": (derive, ()),
    "extract": (extract, ()),
    "filter": (filter_quality, ("--drop-abusive",)),
    "dedup-documents": (deduplicate_documents, ("--shingle-words", "--max-distance")),
    "dedup-passages": (deduplicate_passages, ("--passage-words",)),
    "decontaminate": (decontaminate, ("--benchmark", "--quote-words")),
    "licenses": (find_licenses, ()),
    "train": (train, ("--epochs",)),
    "score": (score, ("--model",)),
    "rotate": (rotate, ("--speaker",)),
    "pack": (pack, ("--tokenizer", "--tokens", "--end-id")),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(prog="stationlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input")
        subparser.add_argument("output")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.job(spark or build_session(f"stationlake {args.command}"), args)
