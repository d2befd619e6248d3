"""Text quality scoring with random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector (Kanerva et al. 2000). A single pass over the
corpus sums the index vectors of each word's neighbours, so words used in similar contexts get
similar vectors. A document's word vectors are pooled, and the network scores the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, xxhash64

from tillhouse.llm.batches import (
    chunked_udf,
    iter_chunk_slices,
    to_list_array,
    sizes_to_offsets,
    use_small_batches,
)
from tillhouse.llm.documents import materialize_and_clean_shuffle, sanitize_text
from tillhouse.llm.network import Network, fit_network
from tillhouse.llm.words import all_characters, find_words

# Words are hashed into this many buckets, which fixes the model size at 12 MB for any corpus.
WORD_BUCKETS = 1 << 15
EMBEDDING_DIM = 96
INDEX_VECTOR_NONZEROS = 4
CONTEXT_WORDS = 2
POOLED_DIM = EMBEDDING_DIM + CONTEXT_WORDS + 1
POOLING_CHUNK_SIZE = 1 << 16


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: Network


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Train one vector per word hash bucket on the full `text` of all rows, without labels.

    Tokens are case-sensitive and include runs of symbols, since both help distinguish junk from
    prose. Each word's own index vector is added to its context vector, so that words with similar
    contexts remain distinguishable.
    """
    use_small_batches()
    sum_contexts = partial(_context_sums, _character_kinds())
    partial_sums = docs.select(sanitize_text()).mapInArrow(
        sum_contexts, "slot long, context array<long>"
    )
    sums = array(*(F.sum(col("context")[dim]) for dim in range(EMBEDDING_DIM)))
    contexts = (
        partial_sums.groupBy("slot")
        .agg(sums.cast("array<float>").alias("context"))
        .toArrow()
    )

    vectors = np.zeros((WORD_BUCKETS, EMBEDDING_DIM), np.float32)
    vectors[contexts["slot"].to_numpy()] = _to_matrix(
        contexts["context"], EMBEDDING_DIM
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for dims, signs in _index_entries():
        vectors[np.arange(WORD_BUCKETS), dims] += signs / INDEX_VECTOR_NONZEROS**0.5
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 30_000
) -> QualityModel:
    """Train word vectors on all `docs`, and the network on `labels` (`doc_id`, `quality`).

    The network is fitted on at most `max_examples` labelled documents, sampled by id hash. Labels
    are ignored if they are not 0 or 1, have no matching document, or conflict for the same id.
    Duplicate rows count once. With no valid labels, the model scores every text 0.5.
    """
    word_vectors = train_word_vectors(docs)
    quality = col("quality").try_cast("double")
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    pool = partial(_pool_features, _character_kinds(), word_vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            pool(texts).astype(np.float32).ravel(), np.full(len(texts), POOLED_DIM)
        )

    features = chunked_udf(lambda: extract_features, "array<float>")(sanitize_text())
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(materialize_and_clean_shuffle(sampled_labels)), "doc_id"
    )
    examples = (
        labelled_docs.select(id_hash.alias("order"), features.alias("vector"), "label")
        .distinct()
        .orderBy("order", "vector")
        .limit(max_examples)
        .toArrow()
    )
    network = fit_network(
        _to_matrix(examples["vector"], POOLED_DIM), examples["label"].to_numpy()
    )
    return QualityModel(word_vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the calibrated probability that the full `text` would be labelled 1.

    No other column is read. Null texts and texts with no words are scored as the zero vector.
    """
    pool = partial(_pool_features, _character_kinds(), model.word_vectors)

    def score_batch(texts: pa.Array) -> pa.Array:
        # Round because a matrix product's last digits vary with the row's position in the batch.
        return pa.array(model.network.probabilities(pool(texts)).round(9))

    return docs.withColumn(
        "score", chunked_udf(lambda: score_batch, "double")(sanitize_text())
    )


def _character_kinds() -> np.ndarray:
    characters = all_characters()
    kinds = np.select(
        [np.strings.isspace(characters), np.strings.isalnum(characters)], [0, 1], 2
    )
    return kinds.astype(np.uint8)


def _index_entries() -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (dimensions, signs) arrays, by word bucket, for each non-zero index vector entry."""
    rng = np.random.RandomState(0)
    dims_per_entry = EMBEDDING_DIM // INDEX_VECTOR_NONZEROS
    return [
        (
            i * dims_per_entry + rng.randint(dims_per_entry, size=WORD_BUCKETS),
            rng.choice([-1, 1], WORD_BUCKETS),
        )
        for i in range(INDEX_VECTOR_NONZEROS)
    ]


def _hash_words(kinds: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts.to_pylist(), kinds)
    return words.text_no, (words.hash % WORD_BUCKETS).astype(np.int64)


def _context_sums(kinds: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator:
    """Yield a partition's context vector sums: at most one row per word bucket for any input size."""
    entries = _index_entries()
    sums = np.zeros(WORD_BUCKETS * EMBEDDING_DIM, np.int64)
    for (texts,) in batches:
        for chunk in iter_chunk_slices(texts):
            text_indices, bucket_ids = _hash_words(kinds, texts[chunk])
            for lag in range(1, CONTEXT_WORDS + 1):
                same_text = text_indices[:-lag] == text_indices[lag:]
                left = bucket_ids[:-lag][same_text]
                right = bucket_ids[lag:][same_text]
                for row_offsets, neighbours in (
                    (left * EMBEDDING_DIM, right),
                    (right * EMBEDDING_DIM, left),
                ):
                    for dims, signs in entries:
                        np.add.at(
                            sums, row_offsets + dims[neighbours], signs[neighbours]
                        )
    contexts = sums.reshape(WORD_BUCKETS, EMBEDDING_DIM)
    nonzero_buckets = np.flatnonzero(contexts.any(axis=1))
    context_array = to_list_array(
        contexts[nonzero_buckets].ravel(), np.full(len(nonzero_buckets), EMBEDDING_DIM)
    )
    yield pa.record_batch({"slot": nonzero_buckets, "context": context_array})


def _pool_features(
    kinds: np.ndarray, word_vectors: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return each text's mean word vector, mean similarity of nearby words, and mean vector's norm.

    The similarity and norm features detect repetitive text, which the mean alone cannot.
    """
    text_indices, bucket_ids = _hash_words(kinds, texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    sums = np.zeros((len(texts), EMBEDDING_DIM))
    similarities = np.zeros((len(texts), CONTEXT_WORDS))
    lags = np.arange(1, CONTEXT_WORDS + 1)
    for i, text_buckets in enumerate(
        np.split(bucket_ids, sizes_to_offsets(word_counts)[1:-1])
    ):
        for start in range(0, len(text_buckets), POOLING_CHUNK_SIZE):
            vectors = word_vectors.take(
                text_buckets[start:][: POOLING_CHUNK_SIZE + CONTEXT_WORDS], axis=0
            )
            sums[i] += vectors[:POOLING_CHUNK_SIZE].sum(axis=0)
            shifted_vectors = (vectors[lag : lag + POOLING_CHUNK_SIZE] for lag in lags)
            similarities[i] += [
                np.vdot(vectors[: len(shifted)], shifted) for shifted in shifted_vectors
            ]
    means = sums / np.maximum(word_counts[:, None], 1)
    similarities /= np.maximum(word_counts[:, None] - lags, 1)
    return np.column_stack([means, similarities, np.linalg.norm(means, axis=1)])


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, width)
