"""Language identification with per-language spans for multilingual text.

A word's script determines its candidate languages, which are scored by naive Bayes over character
n-grams. Viterbi decoding then finds the sequence of word labels with the highest total score,
applying a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm.batches import (
    CHUNK_SIZE,
    chunked_udf,
    iter_chunk_slices,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    use_small_batches,
)
from tillhouse.llm.documents import (
    materialize_and_clean_shuffle,
    sanitize_text,
    with_struct_fields,
)
from tillhouse.llm.scripts import NUM_SCRIPTS, build_script_lookup
from tillhouse.llm.words import (
    HASH_BASE,
    WordSpans,
    to_code_points,
    find_words,
    mix_bits,
)

UNDETERMINED = "und"
NGRAM_BUCKETS = 1 << 17
MAX_NGRAM_LENGTH = 4
# The model is shipped to every task and takes 0.5 MB per language.
MAX_LANGUAGES = 256
# A language is a candidate for a script if at least this fraction of its letters use that script.
MIN_SCRIPT_FRACTION = 0.02
# Fraction of a language's probability mass distributed uniformly to cover unseen n-grams.
SMOOTHING = 0.01
# Per-word penalties against a language: the cap if the script matches, and the cost if it doesn't.
MAX_WORD_COST = 8.0
WRONG_SCRIPT_COST = 1000.0

_RESULT_SCHEMA = "struct<lang_pred:string,score:double,spans:array<struct<start:long,end:long,lang:string>>>"


class LanguageModel(NamedTuple):
    languages: list[str]
    # Log probabilities, indexed by language and n-gram hash bucket.
    grams: np.ndarray
    # Boolean mask indexed by script and language: true if the language is written in that script.
    candidates: np.ndarray


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams and scripts in the full `text` of all rows with a `lang`.

    Rows are not deduplicated. Labels whose texts contain no letters are omitted from the model.
    """
    texts = labelled_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    use_small_batches()
    count_partition = partial(_count_ngrams, build_script_lookup())
    partial_counts = texts.mapInArrow(
        count_partition, "lang string, slot long, count long"
    )
    totals = materialize_and_clean_shuffle(
        partial_counts.groupBy("lang", "slot").agg(F.sum("count").alias("count"))
    )
    labels = totals.select("lang").distinct().limit(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in labels.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    table = totals.toArrow()
    counts = np.zeros((len(languages), NGRAM_BUCKETS + NUM_SCRIPTS))
    lang_ids = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[lang_ids, table["slot"].to_numpy()] = table["count"].to_numpy()
    ngram_probs, script_probs = (
        part / part.sum(1, keepdims=True) for part in np.hsplit(counts, [NGRAM_BUCKETS])
    )
    smoothed = (1 - SMOOTHING) * ngram_probs + SMOOTHING / NGRAM_BUCKETS
    return LanguageModel(
        languages, np.log(smoothed, dtype="f4"), script_probs.T >= MIN_SCRIPT_FRACTION
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and the `spans` of each language in code points.

    Only `text` is read. The prediction is the language whose spans have the most letters, with ties
    broken alphabetically. The score is that language's fraction of all letters, multiplied by the
    model's confidence in those spans.

    Null texts and texts without letters get `und`, score 0 and no spans, as does every text if the
    model has no languages. Letters in a script that no known language uses lower the score, so a
    text with only such letters gets the first language with score 0.
    """
    scripts = build_script_lookup()
    # The score matrix is words x languages, so use smaller chunks when there are many languages.
    chunk_size = min(CHUNK_SIZE, 8 * CHUNK_SIZE // max(len(model.languages), 1))
    identify_udf = chunked_udf(
        lambda: partial(_identify_batch, model, scripts, switch_penalty),
        _RESULT_SCHEMA,
        chunk_size,
    )
    return with_struct_fields(docs, identify_udf(sanitize_text()))


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi label for each row of `scores`.

    The rows form consecutive sequences of the given `lengths`. Decoding is vectorized across
    sequences, one position per step.
    """
    longest_first = np.argsort(-lengths)
    starts = sizes_to_offsets(lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = np.empty_like(scores)
    step_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, n_active in enumerate(active_counts):
        rows = starts[:n_active] + step
        step_scores = np.maximum(step_scores[:n_active], -penalty) + scores[rows]
        step_scores -= step_scores.max(axis=1, keepdims=True)
        path_scores[rows] = step_scores
    path = path_scores.argmax(axis=1)
    for step in reversed(range(len(active_counts) - 1)):
        rows = starts[: active_counts[step + 1]] + step
        next_labels = path[rows + 1]
        path[rows] = np.where(
            path_scores[rows, next_labels] >= -penalty, next_labels, path[rows]
        )
    return path


def _build_vocabulary(
    texts: list[str], scripts: np.ndarray
) -> tuple[WordSpans, list[str], np.ndarray]:
    """Return the words that contain a letter, the vocabulary, and each word's vocabulary index."""
    words = find_words(texts, scripts)
    encoded = pa.array(words.hash).dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    sample_indices = np.empty(len(encoded.dictionary), np.int64)
    sample_indices[vocab_ids] = np.arange(len(vocab_ids))
    span_fields = (
        field[sample_indices].tolist()
        for field in (words.text_no, words.start, words.end)
    )
    vocab = [
        texts[text_no][start:end]
        for text_no, start, end in zip(*span_fields, strict=True)
    ]
    has_letter = [word[0].isalpha() or any(map(str.isalpha, word)) for word in vocab]
    keep_mask = np.array(has_letter, bool)[vocab_ids]
    return (
        WordSpans(*(field[keep_mask] for field in words)),
        vocab,
        vocab_ids[keep_mask],
    )


def _iter_ngrams(vocab: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-grams' vocabulary indices and buckets. Words are space-padded."""
    code_points = to_code_points(" ".join(["", *vocab, ""]).lower())
    is_space = code_points == ord(" ")
    word_ids = np.cumsum(is_space) - 1
    hashes = code_points.astype(np.uint64)
    in_word = ~is_space
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        yield word_ids[: len(hashes)][in_word], (
            mix_bits(hashes[in_word]) % NGRAM_BUCKETS
        ).astype(np.int64)
        hashes = hashes[:-1] * HASH_BASE + code_points[length:]
        in_word = word_ids[: len(hashes)] == word_ids[length - 1 : -1]


def _count_ngrams(scripts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = np.zeros(NGRAM_BUCKETS + NUM_SCRIPTS, np.int64)
            for chunk in iter_chunk_slices(texts):
                words, vocab, vocab_ids = _build_vocabulary(
                    texts[chunk].to_pylist(), scripts
                )
                word_counts = np.bincount(vocab_ids, minlength=len(vocab))
                for word_ids, buckets in _iter_ngrams(vocab):
                    np.add.at(counts, buckets, word_counts[word_ids])
                np.add.at(counts[NGRAM_BUCKETS:], words.kind, words.end - words.start)
            slots = np.flatnonzero(counts)
            columns = {
                "lang": pa.repeat(lang, len(slots)),
                "slot": slots,
                "count": counts[slots],
            }
            yield pa.record_batch(columns)


def _score_words(
    model: LanguageModel, vocab: list[str], script_ids: np.ndarray
) -> np.ndarray:
    """Return log likelihoods by word and language, relative to each word's best candidate."""
    scores = np.zeros((len(vocab), len(model.languages)), np.float32)
    for word_ids, buckets in _iter_ngrams(vocab):
        for lang_id, log_probs in enumerate(model.grams):
            scores[:, lang_id] += (
                np.bincount(word_ids, log_probs[buckets], len(vocab)) / MAX_NGRAM_LENGTH
            )
    is_candidate = model.candidates[script_ids]
    best_scores = scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    script_penalty = -WRONG_SCRIPT_COST * is_candidate.any(axis=1, keepdims=True)
    return np.where(
        is_candidate, np.maximum(scores - best_scores, -MAX_WORD_COST), script_penalty
    ).astype("f4")


def _identify_batch(
    model: LanguageModel, scripts: np.ndarray, switch_penalty: float, texts: pa.Array
) -> pa.Array:
    lang_names = pa.array([*model.languages, UNDETERMINED])
    n_languages = len(model.languages)
    words, vocab, vocab_ids = _build_vocabulary(
        texts.to_pylist() if n_languages else [], scripts
    )
    lengths = np.bincount(words.text_no, minlength=len(texts))
    predictions = np.full(len(texts), n_languages)
    text_scores = np.zeros(len(texts))
    labels = np.zeros(0, np.int64)
    if len(vocab_ids):
        script_ids = np.zeros(len(vocab), np.int64)
        script_ids[vocab_ids] = words.kind
        word_scores = _score_words(model, vocab, script_ids)[vocab_ids]
        labels = viterbi_decode(word_scores, lengths, switch_penalty)

        word_lengths = words.end - words.start
        has_words = lengths > 0
        word_offsets = sizes_to_offsets(lengths)[:-1][has_words]
        letter_counts = np.bincount(
            words.text_no * n_languages + labels,
            word_lengths * model.candidates[words.kind, labels],
            len(texts) * n_languages,
        ).reshape(len(texts), n_languages)[has_words]
        predictions[has_words] = letter_counts.argmax(axis=1)
        word_scores[labels != predictions[words.text_no]] = 0
        logits = np.add.reduceat(word_scores, word_offsets, dtype=np.float64)
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        text_scores[has_words] = (
            confidence
            * letter_counts.max(axis=1)
            / np.add.reduceat(word_lengths, word_offsets)
        )

    is_boundary = (
        np.diff(words.text_no * n_languages + labels, prepend=-1, append=-1) != 0
    )
    is_span_start = is_boundary[:-1]
    is_span_end = is_boundary[1:]
    spans = to_struct_array(
        start=words.start[is_span_start],
        end=words.end[is_span_end],
        lang=lang_names.take(labels[is_span_start]),
    )
    span_counts = np.bincount(words.text_no[is_span_start], minlength=len(texts))
    return to_struct_array(
        lang_pred=lang_names.take(predictions),
        score=text_scores,
        spans=to_list_array(spans, span_counts),
    )
