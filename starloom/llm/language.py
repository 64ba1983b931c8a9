"""Language identification using a softmax classifier on averaged hashed subword embeddings, with calibrated scores."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, segment_sums, chunk_texts
from starloom.llm.corpus import unpack_rows

UNDETERMINED_LANGUAGE = "und"
BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 4
EXCERPT_LENGTHS = (12, 1024)
EXCERPTS_PER_DOCUMENT = 3
MAX_LANGUAGES = 1000

_WORD_BREAK = 0
_NO_SUBWORD = 1 << BUCKET_BITS
_CHUNK_SIZE = 1 << 16
_PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size is fixed by the bucket count and does not grow with the corpus.

    The logits of a text with n subwords are scaled by `sharpness * n ** length_power`, which calibrates the softmax
    probabilities. If a text's vocabulary coverage (the fraction of its subwords seen in training) is below
    `least_familiarity`, it is treated as an unknown language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    least_familiarity: float = 0.0


def train_language_model(
    labelled_df: DataFrame,
    max_documents: int = 6000,
    dimensions: int = 16,
    steps: int = 30_000,
    seed: int = 42,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, sampling at most `max_documents` rows split evenly across languages.

    Each sampled document contributes a few excerpts of varying position and length, so the training set includes
    short, ambiguous examples. A fifth of the documents is held out from training to calibrate the scores.
    Rows with no label or no letters are ignored; if no rows remain, the model has no languages.
    """
    sample = _sample_excerpts(labelled_df, max_documents, seed)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    excerpts = np.array(sample["excerpt"].to_pylist(), object)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[labels == label] = (
            np.arange(np.sum(labels == label)) // EXCERPTS_PER_DOCUMENT % 5 == 4
        )
    weights = _train_sgd(
        excerpts[~is_holdout],
        labels[~is_holdout],
        len(languages),
        dimensions,
        steps,
        seed,
    )
    model = LanguageModel(tuple(languages), *weights)
    if not is_holdout.any():
        return model
    return LanguageModel(
        tuple(languages),
        *weights,
        *_calibrate(model, excerpts[is_holdout], labels[is_holdout]),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Add `lang_pred`, its calibrated `score` and `accepted`, using only each row's full `text` and no shuffle.

    A prediction is rejected if its score is below `min_score` or too few of the text's subwords were seen in training;
    `lang_pred` still holds the most likely language. If the text is null or has no letters, or the model has no
    languages, the prediction is "und" with score 0 and is rejected. Ties are broken alphabetically. All input rows and
    columns are preserved, except that existing columns with the three output names are overwritten.
    """
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        (_build_char_map(), *_build_inference_tables(model))
    )
    lang_codes = np.array([*model.languages, UNDETERMINED_LANGUAGE], object)
    logit_scale = model.sharpness
    length_power = model.length_power
    min_coverage = model.least_familiarity

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        results = [
            _score_texts(texts[chunk].to_pylist(), *tables_bc.value)
            for chunk in chunk_texts(texts, _CHUNK_SIZE)
        ]
        logits, coverage, subword_counts = map(np.concatenate, zip(*results))
        probs = _softmax(logits * (logit_scale * subword_counts**length_power)[:, None])
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & (len(lang_codes) > 1)
        score = np.where(is_scorable, probs.max(axis=1), 0.0)
        language = pa.array(
            lang_codes[np.where(is_scorable, probs.argmax(axis=1), -1)], pa.string()
        )
        accepted = is_scorable & (score >= min_score) & (coverage >= min_coverage)
        return pa.StructArray.from_arrays(
            [language, score, accepted], ["lang_pred", "score", "accepted"]
        )

    prediction = predict_language("text", F.coalesce(_has_letter(), F.lit(False)))
    scored_df = docs.select(F.struct("*").alias("row"), prediction.alias("verdict"))
    return unpack_rows(
        scored_df,
        {name: F.col("verdict")[name] for name in ("lang_pred", "score", "accepted")},
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_excerpts(labelled_df: DataFrame, max_documents: int, seed: int) -> pa.Table:
    """Sample labelled excerpts, in a deterministic order that does not depend on the input partitioning."""
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    counts = dict(valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has over {MAX_LANGUAGES} values; it should hold language codes."
        )
    if not counts:
        return pa.table({"lang": [], "excerpt": []})

    def hash_uniform(*keys: Column | str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 53)) / (1 << 53)

    rows_in_language = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )[F.col("lang")]
    ranked_df = valid_df.withColumn("place", hash_uniform("text") * rows_in_language)
    sampled_df = ranked_df.filter(F.col("place") < max_documents / len(counts))
    min_len, max_len = EXCERPT_LENGTHS
    lengths = [
        min_len * F.pow(max_len / min_len, hash_uniform("place", F.lit(n)))
        for n in range(EXCERPTS_PER_DOCUMENT)
    ]
    starts = [
        1 + hash_uniform(length) * F.greatest(F.length("text") - length, F.lit(0))
        for length in lengths
    ]
    excerpts = F.array(
        *(
            F.substring("text", start.cast("int"), n.cast("int"))
            for start, n in zip(starts, lengths)
        )
    )
    excerpts_df = (
        sampled_df.select("place", "lang", excerpts.alias("excerpts"))
        .distinct()
        .orderBy("place", "lang")
    )
    return (
        excerpts_df.limit(max_documents)
        .select("lang", F.explode("excerpts").alias("excerpt"))
        .toArrow()
    )


@cache
def _build_char_map() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks, and maps everything else to a word break."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _WORD_BREAK
            for c in characters
        ),
        "u4",
    )


def _normalize_texts(
    texts: Sequence[str | None], char_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of all texts as one flat array, along with the text offsets."""
    padded = [f" {text or ''}" for text in texts]
    code_points = np.frombuffer(
        "".join([*padded, " " * MAX_SUBWORD_LENGTH]).encode("utf-32-le"), "<u4"
    )
    return char_map.take(code_points), lengths_to_offsets(list(map(len, padded)))


def _subword_buckets(chars: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash bucket at each position, per subword length. Word breaks may only start or end a subword."""
    count = len(chars) - MAX_SUBWORD_LENGTH
    in_word = chars != _WORD_BREAK
    hashes = np.ones(count, np.uint32)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (hashes ^ (hashes >> 15) ^ chars[offset : offset + count]) * np.uint32(
            0x9E3779B1
        )
        if offset < 2:
            valid = in_word[:count] | in_word[offset : offset + count]
        else:
            valid = valid & in_word[offset - 1 : offset - 1 + count]
        yield np.where(valid, hashes >> (32 - BUCKET_BITS), _NO_SUBWORD)


def _build_inference_tables(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return a per-bucket embedding table and the weights that map mean embeddings to logits.

    The table's last column flags buckets seen in training. Softmax depends only on differences between logits, so the
    embeddings are projected onto the subspace that affects those differences.
    """
    weight_diffs = model.softmax - model.softmax[:, :1]
    basis = np.linalg.qr(weight_diffs[:, 1:]).Q
    embedding_table = np.column_stack(
        [model.embeddings @ basis, model.embeddings.any(axis=1)]
    )
    return (
        np.pad(embedding_table, ((0, 1), (0, 0))).astype(np.float32),
        basis.T @ weight_diffs,
    )


def _score_texts(
    texts: Sequence[str | None],
    char_map: np.ndarray,
    embedding_table: np.ndarray,
    output_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logits, vocabulary coverage and subword count."""
    chars, offsets = _normalize_texts(texts, char_map)
    totals = np.zeros((len(texts), embedding_table.shape[1]))
    counts = np.zeros(len(texts))
    for start in range(0, offsets[-1], _CHUNK_SIZE):
        by_length = list(
            _subword_buckets(chars[start : start + _CHUNK_SIZE + MAX_SUBWORD_LENGTH])
        )
        chunk_offsets = np.clip(offsets - start, 0, _CHUNK_SIZE)
        totals += segment_sums(
            sum(embedding_table.take(buckets, axis=0) for buckets in by_length),
            chunk_offsets,
        )
        counts += segment_sums(
            sum((buckets != _NO_SUBWORD).view(np.uint8) for buckets in by_length),
            chunk_offsets,
            np.int32,
        )
    means = totals / np.maximum(counts, 1)[:, None]
    return means[:, :-1] @ output_weights, means[:, -1], counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    texts: Sequence[str],
    labels: np.ndarray,
    num_languages: int,
    dimensions: int,
    steps: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by SGD, one excerpt per step, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_NO_SUBWORD, dimensions), np.float32)
    output_weights = rng.normal(size=(dimensions, max(num_languages, 1))).astype(
        np.float32
    )
    examples = []
    for text, label in zip(texts, labels):
        all_buckets = np.concatenate(
            list(_subword_buckets(_normalize_texts([text], _build_char_map())[0]))
        )
        buckets, counts = np.unique(
            all_buckets[all_buckets != _NO_SUBWORD], return_counts=True
        )
        if len(buckets):
            examples.append(
                (buckets, (counts / counts.sum()).astype(np.float32), label)
            )
    for step, example_index in enumerate(
        rng.integers(len(examples), size=steps) if examples else ()
    ):
        buckets, frequencies, label = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ output_weights)
        error[label] -= 1
        error *= 0.5 * (1 - step / steps)
        embeddings[buckets] = vectors - frequencies[:, None] * (output_weights @ error)
        output_weights -= 0.1 * mean[:, None] * error
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, texts: Sequence[str], labels: np.ndarray
) -> tuple[float, float, float]:
    """Return the logit scale and length power that minimise holdout log loss, and the minimum vocabulary coverage.

    The minimum coverage is half the first percentile of coverage among the holdout excerpts.
    """
    logits, coverage, subword_counts = _score_texts(
        texts, _build_char_map(), *_build_inference_tables(model)
    )
    # Label smoothing keeps the scale finite when every holdout excerpt is classified correctly.
    targets = (np.eye(logits.shape[1])[labels] * len(labels) + 1 / logits.shape[1]) / (
        len(labels) + 1
    )

    def log_loss(params: tuple[float, float]) -> float:
        probs = _softmax(logits * (params[0] * subword_counts ** params[1])[:, None])
        return -np.sum(targets * np.log(probs + 1e-12))

    grid = [
        (float(scale), power)
        for scale in np.geomspace(0.02, 8, 27)
        for power in (0, 0.125, 0.25, 0.375, 0.5)
    ]
    return (
        *min(grid, key=log_loss),
        float(np.quantile(np.where(subword_counts > 0, coverage, 1), 0.01)) / 2,
    )
