"""A supervised, fastText-style quality classifier using subword embeddings.

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, which
a softmax layer maps to label probabilities (Joulin et al., 2016). Each task runs stochastic gradient descent
(SGD) on its shard of the examples, and the resulting models are averaged after every epoch.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadloom.llm.frames import bounded_sample, text_or_empty, with_struct_fields
from roadloom.llm.tasks import PerWorker, map_text_groups, make_text_udf
from roadloom.llm.text import WHITESPACE, TextBuffer, as_bytes, counts_to_offsets
from roadloom.sources.storage import materialize

CHARACTER_NGRAMS = (3, 4, 5)

_EXAMPLES_PER_TASK = 2500
_MAX_TASKS = 16
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MODEL_SHARDS = 16
_WEIGHTS_SCHEMA = pa.schema(
    {"piece": pa.int64(), "share": pa.int64(), "weights": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` labelled rows are sampled, by a hash of their id and label.

    The embedding table has 2 ** `bucket_bits` vectors of `dimensions` floats (4 MB by default).
    """

    max_examples: int = 20_000
    bucket_bits: int = 17
    dimensions: int = 8
    epochs: int = 4
    embedding_rate: float = 100.0
    output_rate: float = 0.02
    seed: int = 0


@dataclass
class QualityModel:
    """Model weights: one embedding per hash bucket, and a softmax layer whose last row is the bias."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `score`, the probability of label 1 for the full text. Text without words is scored by the bias alone."""
        # Mean pooling and the output layer are both linear, so each embedding reduces to a scalar log-odds weight.
        logit_weights = (self.output[:, 1] - self.output[:, 0]).astype(np.float64)
        bucket_weights = self.embeddings @ logit_weights[:-1]
        bias = logit_weights[-1]
        bits = len(self.embeddings).bit_length() - 1
        cached_weights = PerWorker(docs.sparkSession, lambda: bucket_weights)

        def quality_score(column: pa.Array) -> dict:
            totals = np.zeros(len(column))
            counts = np.zeros(len(column))
            for buckets, offsets in _hash_features(column, bits):
                sizes = np.diff(offsets)
                totals[sizes > 0] += np.add.reduceat(
                    cached_weights.get().take(buckets), offsets[:-1][sizes > 0]
                )
                counts += sizes
            return {
                "score": 0.5
                + 0.5 * np.tanh((totals / np.maximum(counts, 1) + bias) / 2)
            }

        return with_struct_fields(
            docs,
            make_text_udf(quality_score, pa.struct({"score": pa.float64()}))(
                text_or_empty(text)
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        serialized = pa.table(
            {
                "embeddings": [self.embeddings.tobytes()],
                "output": [self.output.tobytes()],
            }
        )
        spark.createDataFrame(serialized).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        embeddings, output = (
            np.frombuffer(serialized, np.float32)
            for serialized in spark.read.parquet(path).first()
        )
        return QualityModel(
            embeddings.reshape(-1, len(output) // 2 - 1), output.reshape(-1, 2)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a binary classifier on text features only. Training is deterministic, regardless of partitioning.

    Labels other than 0 and 1, null ids and labels without a document are ignored. Rows are deduplicated, and a
    document with both labels is an example of each class. With no examples, the model scores every text 0.5.
    """
    label_rows = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")
    )
    sampled_labels = bounded_sample(
        label_rows.filter("id IS NOT NULL AND label IN (0, 1)"), config.max_examples
    )
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text).alias("text"))
    examples = materialize(
        texts.join(F.broadcast(sampled_labels), "id").distinct(), "examples"
    )

    output = np.random.default_rng(config.seed).normal(
        0, config.dimensions**-0.5, (config.dimensions + 1, 2)
    )
    output[-1] = 0
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    model = QualityModel(embeddings, output.astype(np.float32))
    num_examples = examples.count()
    for epoch in range(config.epochs if num_examples else 0):
        model = _train_epoch(model, examples, num_examples, config, epoch)
    return model


def _train_epoch(
    model: QualityModel,
    examples: DataFrame,
    num_examples: int,
    config: TrainingConfig,
    epoch: int,
) -> QualityModel:
    num_tasks = min(math.ceil(num_examples / _EXAMPLES_PER_TASK), _MAX_TASKS)
    # Repeat small training sets so that SGD gets enough steps.
    repeat_index = F.explode(
        F.sequence(
            F.lit(1), F.lit(math.ceil(_EXAMPLES_PER_TASK / max(num_examples, 50)))
        )
    )
    sort_key = F.xxhash64(
        "id", "label", "text", "showing", F.lit(epoch), F.lit(config.seed)
    )
    epoch_examples = examples.withColumn("showing", repeat_index).select(
        sort_key.alias("order"), "label", "text"
    )
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(
        (model.embeddings, model.output)
    )
    decay = 1 - epoch / config.epochs
    learning_rates = config.embedding_rate * decay, config.output_rate * decay

    def run_sgd(task_examples: Iterator[tuple]) -> Iterator[dict]:
        embeddings, output = (weights.copy() for weights in broadcast_weights.value)
        for row, (buckets, frequencies) in task_examples:
            _sgd_step(
                embeddings, output, buckets, frequencies, row["label"], *learning_rates
            )
        for shard_id, weights in enumerate(
            np.array_split(np.append(embeddings, output), _MODEL_SHARDS)
        ):
            yield {"piece": shard_id, "share": row["share"], "weights": weights}

    featurize = functools.partial(_feature_bags, bits=config.bucket_bits)
    epoch_examples = epoch_examples.withColumn(
        "share", F.pmod("order", F.lit(num_tasks))
    )
    task_weights = map_text_groups(
        epoch_examples, ["share"], ["order"], featurize, run_sgd, _WEIGHTS_SCHEMA
    )
    averaged = (
        task_weights.groupBy("piece")
        .applyInArrow(_average_shard_weights, "piece bigint, weights array<float>")
        .toArrow()
    )
    broadcast_weights.destroy()
    embeddings, output = np.split(
        _concat_weights(averaged, "piece"), [model.embeddings.size]
    )
    return QualityModel(
        embeddings.reshape(model.embeddings.shape), output.reshape(model.output.shape)
    )


def _average_shard_weights(versions: pa.Table) -> pa.Table:
    """Average the weights of one model shard across tasks."""
    mean = _concat_weights(versions, "share").reshape(len(versions), -1).mean(axis=0)
    return pa.table({"piece": versions["piece"][:1], "weights": [mean]})


def _concat_weights(shards: pa.Table, order_by: str) -> np.ndarray:
    return np.concatenate(shards.sort_by(order_by)["weights"].to_numpy())


def _sgd_step(
    embeddings: np.ndarray,
    output: np.ndarray,
    buckets: np.ndarray,
    frequencies: np.ndarray,
    label: int,
    embedding_rate: float,
    output_rate: float,
) -> None:
    """Apply an in-place SGD update for one example's cross-entropy loss."""
    vectors = embeddings.take(buckets, axis=0)
    hidden = np.append(frequencies @ vectors, np.float32(1))
    logits = hidden @ output
    grad_logits = np.exp(logits - logits.max())
    grad_logits /= grad_logits.sum()
    grad_logits[label] -= 1
    # Cap the learning rate: it suits the usual thousands of distinct features and would overshoot with only a few.
    capped_rate = embedding_rate / max(
        1.0, embedding_rate * float(frequencies @ frequencies) / 4
    )
    embeddings[buckets] = vectors - np.outer(
        frequencies, capped_rate * (output[:-1] @ grad_logits)
    )
    output -= output_rate * np.outer(
        hidden / max(1.0, float(np.linalg.norm(hidden))), grad_logits
    )


def _feature_bags(
    column: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    key_prefixes = np.arange(len(column) + 1) << bits
    keys = [
        np.repeat(key_prefixes[:-1], np.diff(offsets)) | buckets
        for buckets, offsets in _hash_features(column, bits)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    for start, end in itertools.pairwise(np.searchsorted(keys, key_prefixes)):
        yield keys[start:end] & (2**bits - 1), (
            counts[start:end] / counts[start:end].sum()
        ).astype(np.float32)


def _hash_features(
    column: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield a flat array of hash buckets and each text's offset into it."""
    texts = TextBuffer(column)
    words = texts.words()
    hashes = texts.hashes(words)
    yield (hashes >> (64 - bits)).view(np.int64), words.firsts

    # Hash a bigram as the difference of its word hashes, so all immediate word repeats share one embedding.
    bigram_starts = np.flatnonzero(np.diff(words.owners()) == 0)
    yield (np.diff(hashes)[bigram_starts] >> (64 - bits)).view(
        np.int64
    ), np.searchsorted(bigram_starts, words.firsts)

    # Character n-grams never span words. A space marks the start or end of a word.
    padded = [
        " " + value.translate(_WHITESPACE_TO_SPACE).decode(errors="replace")
        for value in as_bytes(column)
    ]
    code_points = np.frombuffer(
        "".join([*padded, " " * max(CHARACTER_NGRAMS)]).encode("utf-32-le"), np.uint32
    )
    offsets = counts_to_offsets([len(value) for value in padded])
    is_word_char = code_points != ord(" ")
    ngram_hashes = (
        code_points[:-1] * _HASH_MULTIPLIER ^ code_points[1:]
    ) * _HASH_MULTIPLIER
    is_within_word = np.ones(len(code_points) - 1, bool)
    for length in range(3, max(CHARACTER_NGRAMS) + 1):
        ngram_hashes = (
            ngram_hashes[:-1] ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        is_within_word = is_within_word[:-1] & is_word_char[length - 2 : -1]
        if length in CHARACTER_NGRAMS:
            starts = np.flatnonzero(is_within_word)
            yield ngram_hashes.take(starts) >> (32 - bits), np.searchsorted(
                starts, offsets
            )
