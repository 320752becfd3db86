"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit is predicted by a logistic classifier over hashed byte
n-grams. Decoding is loss-weighted (Escalera et al., 2010): each bit's loss for a language is
weighted by its classifier's accuracy on that language. A prediction is ambiguous when the two
nearest codewords score about the same.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    stratified_sample,
    pack_documents,
    unpack_documents,
    text_or_empty,
)
from holdfast.llm.tasks import map_elements
from holdfast.runtime.scratch import materialize

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 1_500
MIN_MARGIN = 0.1

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 15
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_DOCUMENTS_PER_TASK = 1_000
_EPOCHS = 4
_LEARNING_RATE = 0.5
_EXCERPT_LENGTHS = (20, 80)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``codewords`` (+1/-1) and ``reliability`` have shape (languages, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return the log-odds of each codeword bit."""
        ngrams, values = _extract_ngram_features(text)
        return values @ self.weights.take(ngrams, axis=0)

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the most likely language, its softmax score and its margin over the runner-up."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        likelihoods = np.exp((losses.min() - losses) * self._sharpness)
        second_score, top_score = np.sort([0.0, *likelihoods / likelihoods.sum()])[
            -2:
        ].tolist()
        return self.languages[losses.argmin()], top_score, top_score - second_score

    def predict(self, text: str) -> tuple[str, float, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        return self.decode(self.margins(text))

    @cached_property
    def _sharpness(self) -> float:
        """Inverse temperature that scales a loss difference to the differing bits' mean log-odds."""
        return self.codewords.shape[1] / max(1, _min_hamming_distance(self.codewords))


def codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or pick the best-separated random code for many."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    shape = (n_languages, math.ceil(10 * math.log2(n_languages)))
    rng = np.random.default_rng(0)
    return max(
        (rng.choice([-1.0, 1.0], shape) for _ in range(100)), key=_min_hamming_distance
    )


def train_language_model(
    labelled_docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``documents_per_language`` rows per language.

    Rows with a null label or no letters are excluded. Each task fits a roughly equal shard of the
    sample, and the weights are averaged. The model is independent of row order and partitioning.
    """
    valid_docs = labelled_docs.select(
        "doc_id", F.make_valid_utf8("text").alias("text"), "lang"
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = materialize(
        stratified_sample(
            valid_docs,
            F.xxhash64("doc_id", "text"),
            F.col("lang"),
            documents_per_language,
        )
    )
    lang_counts = dict(sorted(sample.groupBy("lang").count().collect()))
    code = codewords(len(lang_counts))
    untrained = LanguageModel(
        [*lang_counts],
        code,
        np.zeros((2**_HASH_BITS, code.shape[1]), np.float32),
        np.ones_like(code),
    )
    if len(lang_counts) < 2:
        return untrained
    trained = replace(untrained, weights=_fit(sample, untrained, lang_counts))
    return replace(trained, reliability=_compute_bit_reliability(sample, trained))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` columns, predicted from each row's full text.

    Text that is null or has no letters is `UNDETERMINED` with score 0, as is all text if the model
    has no languages. A prediction is ambiguous if its score exceeds the runner-up's by less than
    ``min_margin``, which includes undetermined predictions. Ties are broken by language name. Only
    the text is used, so duplicate rows get the same prediction. Empty input returns no rows.
    """
    return_type = "struct<lang: string, score: double, lead: double>"
    packed_docs = pack_documents(
        docs,
        guess=map_elements(
            F.make_valid_utf8(text_or_empty()), model.predict, return_type
        ),
    )
    lang, score, margin = (F.col("guess")[field] for field in ("lang", "score", "lead"))
    return unpack_documents(
        packed_docs,
        {"lang_pred": lang, "score": score, "ambiguous": margin < min_margin},
    )


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's n-gram hashes and their log-scaled, L2-normalized counts."""
    letters = text.lower().encode().translate(_NON_LETTER_TO_SPACE)
    text_bytes = np.frombuffer(b" ".join([b"", *letters.split(), b""]), np.uint8)
    hashes = np.zeros(len(text_bytes) + 1, np.uint32)
    hashes_by_order = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + text_bytes[offset:]) * _HASH_MULTIPLIER
        hashes_by_order.append(hashes >> (32 - _HASH_BITS))
    ngrams, counts = np.unique(np.concatenate(hashes_by_order), return_counts=True)
    values = np.log1p(counts, dtype=np.float32)
    return ngrams, values / np.linalg.norm(values)


def _min_hamming_distance(code: np.ndarray) -> float:
    distances = (code.shape[1] - code @ code.T) / 2
    return distances[np.triu_indices(len(code), 1)].min(initial=code.shape[1])


def _fit(
    sample: DataFrame, model: LanguageModel, lang_counts: dict[str, int]
) -> np.ndarray:
    """Train all bit classifiers together with AdaGrad, adding excerpts to handle short texts."""
    targets = dict(
        zip(model.languages, model.codewords.astype(np.float32), strict=True)
    )
    class_weights = {
        lang: math.sqrt(max(lang_counts.values()) / count)
        for lang, count in lang_counts.items()
    }
    bit_columns = [f"bit_{i}" for i in range(model.codewords.shape[1])]

    def fit_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by([("text", "ascending"), ("lang", "ascending")]).to_pylist()
        weights = model.weights.copy()
        squared_grad_sums = np.full_like(model.weights, 1e-4)
        rng = np.random.default_rng(0)
        for row_index in np.concatenate(
            [rng.permutation(len(rows)) for _ in range(_EPOCHS)]
        ):
            text = rows[row_index]["text"]
            lang = rows[row_index]["lang"]
            for length in (len(text), *_EXCERPT_LENGTHS):
                start = rng.integers(max(len(text) - length, 0) + 1)
                ngrams, values = _extract_ngram_features(text[start : start + length])
                active_weights = weights.take(ngrams, axis=0)
                errors = (np.tanh(values @ active_weights / 2) - targets[lang]) / 2
                gradient = np.outer(values, errors * class_weights[lang])
                squared_grad_sums[ngrams] = updated_sums = (
                    squared_grad_sums.take(ngrams, axis=0) + gradient**2
                )
                weights[ngrams] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                    updated_sums
                )
        return pa.table([np.arange(len(weights)), *weights.T], ["ngram", *bit_columns])

    n_shards = math.ceil(sum(lang_counts.values()) / _DOCUMENTS_PER_TASK)
    shard_id = F.pmod(F.hash("doc_id", "text"), F.lit(n_shards)).alias("share_no")
    shards = sample.select(shard_id, "text", "lang").groupBy("share_no")
    shard_weights = shards.applyInArrow(
        fit_shard, f"ngram long, {' float, '.join(bit_columns)} float"
    )
    mean_weights = (
        shard_weights.groupBy("ngram").avg(*bit_columns).toArrow().sort_by("ngram")
    )
    return np.column_stack(mean_weights.columns[1:]).astype(np.float32)


def _compute_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit classifier's accuracy per language, normalized to sum to 1 for each language."""
    predicted_bits = map_elements(
        F.col("text"), lambda text: np.sign(model.margins(text)), "array<float>"
    )
    signs = sample.select("lang", predicted_bits.alias("bits")).select(
        "lang", F.posexplode("bits")
    )
    mean_sign = np.zeros_like(model.codewords)
    for lang, bit, mean in signs.groupBy("lang", "pos").avg("col").collect():
        mean_sign[model.languages.index(lang), bit] = mean
    accuracy = np.maximum((1 + mean_sign * model.codewords) / 2, 0.01)
    return accuracy / accuracy.sum(axis=1, keepdims=True)
