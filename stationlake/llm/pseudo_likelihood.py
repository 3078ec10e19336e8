"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020) using a network trained on the corpus.

Each word is predicted from its left and right context, and a document's score is the sum of those
log-probabilities. Counting and training use the full corpus, with federated averaging (McMahan et al., 2017):
each task trains a copy of the network on its own partition, and the weights are averaged after each round.

Text is split on ASCII whitespace, with A-Z lowercased. The most frequent words get their own tokens. Any other
word maps to a shape token based on its suffix and length, and gets a fraction of that token's probability:
word count / (token count + 1). The extra count reserves probability for words not seen in training. Null or
wordless text scores 0 and has null perplexity. Every row is scored, including duplicates and rows with a null doc_id.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from stationlake.llm.arrays import from_binary_array, slice_batches
from stationlake.llm.documents import texts
from stationlake.llm.window_network import (
    VOCAB_SIZE,
    Network,
    Trainer,
    initialize_weights,
)
from stationlake.llm.words import LOWERCASE_WHITESPACE_SPLIT_TABLE, split_words
from stationlake.sources.storage import exists, materialize

ROUNDS_PER_EPOCH = 3
LEARNING_RATE = 0.02

_NUM_SHAPE_BUCKETS = 1024
_WEIGHTS_PER_CHUNK = 512

# Logarithms are summed in fixed point, as integer multiples of this unit, so sums do not depend on row order.
_LOG_UNIT = 2.0**-28


class TokenModel(NamedTuple):
    """The part of the model that is broadcast to every task: the vocabulary and network weights."""

    frequent_words: pa.Array
    tokens: np.ndarray
    """Token ids for the word shape buckets, followed by those for the frequent words."""
    log_shares: np.ndarray
    """Per token, the log fraction of its probability assigned to a word seen once; 0 for frequent words."""
    weights: np.ndarray


class MaskedModel(NamedTuple):
    """A trained model. Word counts grow with the corpus, so they are kept in a DataFrame."""

    token_model: TokenModel
    word_counts: DataFrame
    """One row (word, uses) per distinct word in the corpus."""


def train_masked_model(
    docs: DataFrame,
    rounds: int = ROUNDS_PER_EPOCH,
    epochs: int = 1,
    learning_rate: float = LEARNING_RATE,
    seed: int = 0,
) -> MaskedModel:
    """Train on every document once per epoch. Each epoch has ``rounds`` rounds, each on a disjoint shard."""
    corpus_df = texts(docs)
    partial_counts_df = corpus_df.mapInArrow(
        _count_words, "word binary, shape int, uses long"
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("word", "shape").agg(F.sum("uses").alias("uses")),
        "words",
    )
    model = _init_model(word_counts_df, seed)
    for step in range(rounds * epochs):
        shard_df = corpus_df.filter(
            pmod(xxhash64("doc_id", lit(step // rounds)), lit(rounds)) == step % rounds
        )
        decayed_rate = learning_rate * (1 - step / (rounds * epochs))
        model = model._replace(
            weights=_train_round(shard_df, model, decayed_rate, seed + step)
        )
    return MaskedModel(model, word_counts_df.select("word", "uses"))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return (doc_id, n_tokens, pseudo_log_likelihood, pseudo_perplexity) per document, using natural logarithms."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model.token_model))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_model = TokenModel(*broadcast_model.value)
        network = Network(token_model.weights)
        for batch in slice_batches(batches):
            words = split_words(batch["text"], LOWERCASE_WHITESPACE_SPLIT_TABLE)
            vocabulary, word_ids = words.vocabulary()
            tokens, is_rare = (
                values[word_ids] for values in _lookup_tokens(token_model, vocabulary)
            )
            text_idx = np.repeat(np.arange(len(batch)), words.counts)
            log_probs = (
                network.log_probabilities(tokens, words.bounds)
                + token_model.log_shares[tokens]
            )
            totals = np.bincount(text_idx, log_probs, len(batch)).astype(float)
            rare_counts = _count_words_per_text(
                vocabulary, word_ids[is_rare], text_idx[is_rare], len(batch)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts,
                    "total": totals,
                    "rare": rare_counts,
                }
            )

    schema = "doc_id long, n_tokens long, total double, rare array<struct<word: binary, times: int>>"
    # Materialize so that both sides of the join below see the same row ids, even if a task is retried.
    with_row_id_df = (
        texts(docs)
        .mapInArrow(score_partition, schema)
        .withColumn("row", monotonically_increasing_id())
    )
    scored_df = materialize(with_row_id_df, "token-scores")

    # Rare words were scored with a count of 1, so only those seen more than once in training need an adjustment.
    log_count = rint(log("uses") / _LOG_UNIT).cast("long").alias("log_uses")
    log_counts_df = model.word_counts.filter("uses > 1").select("word", log_count)
    rare_words_df = scored_df.select("row", inline("rare")).join(log_counts_df, "word")
    adjustments_df = rare_words_df.groupBy("row").agg(
        F.sum(col("times") * col("log_uses")).alias("gain")
    )
    log_likelihood = col("total") + coalesce("gain", lit(0)) * _LOG_UNIT
    perplexity = exp(try_divide(-log_likelihood, "n_tokens"))
    sorted_df = (
        scored_df.drop("rare").join(adjustments_df, "row", "left").orderBy("row")
    )
    return sorted_df.select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        perplexity.alias("pseudo_perplexity"),
    )


def write_model(spark: SparkSession, model: MaskedModel, path: str) -> None:
    """Write a model to a new directory as two Parquet tables, so later crawls can be scored on the same scale."""
    if exists(spark, path):
        raise FileExistsError(path)
    fields = model.token_model._replace(
        frequent_words=model.token_model.frequent_words.cast(pa.binary())
    )
    columns = [
        pa.ListArray.from_arrays([0, len(values)], pa.array(values))
        for values in fields
    ]
    model.word_counts.write.parquet(f"{path}/words")
    spark.createDataFrame(pa.table(columns, TokenModel._fields)).write.parquet(
        f"{path}/network"
    )


def read_model(spark: SparkSession, path: str) -> MaskedModel:
    """Load a model saved by ``write_model``."""
    table = spark.read.parquet(f"{path}/network").select(*TokenModel._fields).toArrow()
    frequent_words, *numeric_fields = (column[0].values for column in table.columns)
    token_model = TokenModel(
        frequent_words.cast(pa.large_binary()),
        *(values.to_numpy() for values in numeric_fields),
    )
    return MaskedModel(token_model, spark.read.parquet(f"{path}/words"))


def _init_model(word_counts_df: DataFrame, seed: int) -> TokenModel:
    top_words = (
        word_counts_df.filter("length(word) <= 64")
        .orderBy(desc("uses"), "word")
        .limit(VOCAB_SIZE - _NUM_SHAPE_BUCKETS)
        .toArrow()
    )
    token_counts = np.zeros(VOCAB_SIZE, np.int64)
    for shape, shape_count in (
        word_counts_df.groupBy("shape").agg(F.sum("uses")).collect()
    ):
        token_counts[shape] = shape_count
    np.subtract.at(
        token_counts, top_words["shape"].to_numpy(), top_words["uses"].to_numpy()
    )
    log_shares = -np.log1p(token_counts)
    token_counts[_NUM_SHAPE_BUCKETS : _NUM_SHAPE_BUCKETS + len(top_words)] = top_words[
        "uses"
    ].to_numpy()

    # Assign token ids in descending order of frequency.
    freq_order = np.argsort(-token_counts, kind="stable")
    vocabulary = top_words["word"].combine_chunks().cast(pa.large_binary())
    tokens = np.argsort(freq_order).astype(np.int16)
    return TokenModel(
        vocabulary,
        tokens,
        log_shares[freq_order],
        initialize_weights(token_counts[freq_order], seed),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=6 << 20):
        vocabulary, word_ids = split_words(
            batch["text"], LOWERCASE_WHITESPACE_SPLIT_TABLE
        ).vocabulary()
        columns = {
            "word": vocabulary.cast(pa.binary()),
            "shape": _hash_word_shapes(vocabulary),
            "uses": np.bincount(word_ids),
        }
        yield pa.record_batch(columns)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's last two bytes and binned length into a shape bucket."""
    data, offsets = from_binary_array(words)
    last_byte = data[offsets[1:] - 1]
    second_last_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    shape = (
        np.minimum(np.diff(offsets) // 4, 4) * 256 + last_byte
    ) * 256 + second_last_byte
    return ((shape * 0x9E3779B1 >> 20) % _NUM_SHAPE_BUCKETS).astype(np.int32)


def _lookup_tokens(model: TokenModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's token id and a mask of the rare words, which fall back to their shape token."""
    vocab_idx = pc.index_in(words, model.frequent_words).fill_null(-1).to_numpy()
    return (
        model.tokens[
            np.where(
                vocab_idx < 0, _hash_word_shapes(words), vocab_idx + _NUM_SHAPE_BUCKETS
            )
        ],
        vocab_idx < 0,
    )


def _tokenize(model: TokenModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(column, LOWERCASE_WHITESPACE_SPLIT_TABLE)
    vocabulary, word_ids = words.vocabulary()
    return _lookup_tokens(model, vocabulary)[0][word_ids], words.bounds


def _count_words_per_text(
    vocabulary: pa.Array, word_ids: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group ``word_ids`` by ``text_idx`` and return each text's distinct words with their counts."""
    packed_keys, counts = np.unique(text_idx << 32 | word_ids, return_counts=True)
    columns = [
        vocabulary.take(packed_keys & 0xFFFFFFFF).cast(pa.binary()),
        pa.array(counts, pa.int32()),
    ]
    offsets = pa.array(
        np.searchsorted(packed_keys >> 32, np.arange(n_texts + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["word", "times"])
    )


def _train_round(
    shard_df: DataFrame, model: TokenModel, learning_rate: float, seed: int
) -> np.ndarray:
    """Train one round and return the token-weighted mean of all tasks' weights, aggregated by chunk on the executors."""
    broadcast_model = shard_df.sparkSession.sparkContext.broadcast(tuple(model))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = TokenModel(*broadcast_model.value)
        network = Network(initial_model.weights)
        trainer, n_tokens = Trainer(network, learning_rate, seed), 0
        for batch in slice_batches(batches):
            tokens, doc_offsets = _tokenize(initial_model, batch["text"])
            trainer.learn(tokens, doc_offsets)
            n_tokens += len(tokens)
        chunk_offsets = range(
            0, len(initial_model.weights) if n_tokens else 0, _WEIGHTS_PER_CHUNK
        )
        yield _chunks_to_batch(
            {
                offset: (
                    n_tokens,
                    network.weights[offset : offset + _WEIGHTS_PER_CHUNK],
                )
                for offset in chunk_offsets
            }
        )

    schema = "first long, tokens long, weights binary"
    weights = model.weights.copy()
    for offset, _, chunk in (
        shard_df.mapInArrow(train_partition, schema)
        .repartition("first")
        .mapInArrow(_average_weights, schema)
        .collect()
    ):
        weights[offset : offset + _WEIGHTS_PER_CHUNK] = np.frombuffer(chunk, np.float32)
    broadcast_model.unpersist()
    return weights


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for offset, n_tokens, chunk in zip(*batch.to_pydict().values()):
            acc_tokens, acc_weights = sums.get(offset, (0, 0.0))
            sums[offset] = (
                acc_tokens + n_tokens,
                acc_weights + n_tokens * np.frombuffer(chunk, np.float32).astype(float),
            )
    yield _chunks_to_batch(
        {
            offset: (n_tokens, weighted_sum / n_tokens)
            for offset, (n_tokens, weighted_sum) in sums.items()
        }
    )


def _chunks_to_batch(chunks: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "first": pa.array(list(chunks), pa.int64()),
            "tokens": pa.array(
                [n_tokens for n_tokens, _ in chunks.values()], pa.int64()
            ),
            "weights": pa.array(
                [chunk.astype(np.float32).tobytes() for _, chunk in chunks.values()],
                pa.binary(),
            ),
        }
    )
