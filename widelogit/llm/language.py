"""Language identification with string kernels (Ionescu, Popescu and Cahill, 2016).

The kernel of two passages is the cosine-normalized count of character n-grams, up to a maximum
length, that occur in both. A sufficiently long text contains nearly every n-gram, so texts are
split into windows and the kernel is averaged over all window pairs. This makes scores independent
of text length.

One kernel ridge regression per language is fitted in the span of a few landmark texts (the Nyström
approximation). The kernel is an inner product of presence vectors, so the landmarks reduce to one
weight matrix and a batch of texts is scored with a single matrix product, without a shuffle.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.llm.arrays import GOLDEN_RATIO_64, iter_text_chunks
from widelogit.llm.batching import limit_arrow_batch_bytes
from widelogit.llm.expressions import text_or_empty
from widelogit.llm.reports import observe_metrics
from widelogit.llm.sampling import draw_sample, text_summary_columns

UNDETERMINED = "und"
# Texts per matrix product, kept small so that their vectors fit in the CPU cache.
BATCH_TEXTS = 16
# Bytes of text that a task decodes at once.
CHUNK_BYTES = 4 << 20
# Maximum characters per window. In any alphabet, its n-grams fill at most 1/8 of a vector.
WINDOW_CHARS = 1024
# No letter has a code point beyond Unicode's fourth plane.
_LETTER_LIMIT = 0x40000

logger = logging.getLogger(__name__)


class NgramVectorizer:
    """Hash n-grams of 1 to ``longest`` characters into presence vectors of size ``2 ** bits``.

    An extra hash bit gives each n-gram a sign, so collisions cancel out in the kernel on average.
    """

    def __init__(self, longest: int = 4, bits: int = 15):
        self._longest, self._bits = longest, bits
        characters = map(chr, range(_LETTER_LIMIT))
        self._folded = np.array(
            [ord(c.lower()[0]) * c.isalpha() for c in characters], np.uint32
        )

    def vectors(self, texts: Sequence[str]) -> np.ndarray:
        """Vectorize each text as the mean of its windows' unit vectors, weighted by letter count.

        A text with no letters yields a zero vector. All non-letter characters are equivalent.
        """
        vectors = np.zeros((len(texts), 1 << self._bits), np.float32)
        for vector, text in zip(vectors, texts):
            padded, total_letters = f" {text} ", 0
            n_windows = math.ceil(len(padded) / WINDOW_CHARS)
            for start, stop in pairwise(
                len(padded) * i // n_windows for i in range(n_windows + 1)
            ):
                signs, n_letters = self._signs(padded[start : stop + self._longest - 1])
                vector += signs * np.float32(
                    n_letters / math.sqrt(np.count_nonzero(signs) or 1)
                )
                total_letters += n_letters
            vector *= 1 / max(total_letters, 1)
        return vectors

    def batches(
        self, texts: Sequence[str], batch_size: int = BATCH_TEXTS
    ) -> Iterator[np.ndarray]:
        """Lazily vectorize texts in batches of ``batch_size``."""
        return (
            self.vectors(texts[i : i + batch_size])
            for i in range(0, len(texts), batch_size)
        )

    def _signs(self, text: str) -> tuple[np.ndarray, int]:
        """Return the text's signed n-gram presence vector and its letter count."""
        present = np.zeros(2 << self._bits, np.int8)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        letters = self._folded.take(code_points, mode="clip").astype(np.uint64)
        hashes = np.ones(len(letters) + 1, np.uint64)
        for offset in range(self._longest):
            hashes = hashes[:-1]
            hashes += letters[offset:]
            hashes *= GOLDEN_RATIO_64
            present[(hashes >> (63 - self._bits)).view(np.int64)] = 1
        return np.subtract(*present.reshape(2, -1)), int(np.count_nonzero(letters))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier based on kernel ridge regression.

    ``weights`` has one column per language: the landmark vectors times their coefficients.
    """

    spectrum: NgramVectorizer
    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[str],
        landmarks: int = 384,
        ridge: float = 0.03,
    ) -> "LanguageModel":
        """Fit on the texts plus one short excerpt of each, so the model handles short inputs."""
        vectorizer = NgramVectorizer()
        languages = sorted(set(labels))
        if not texts:
            return cls(vectorizer, [], vectorizer.vectors([]).T)
        rng = np.random.default_rng(0)
        examples = [
            example for text in texts for example in (text, _sample_excerpt(text, rng))
        ]
        targets = np.repeat(np.equal.outer(labels, languages), 2, axis=0)
        # Select landmarks round-robin by language so that rare languages get as many as possible.
        rank_in_language = (targets.cumsum(axis=0) * targets).sum(axis=1)
        landmark_indices = np.argsort(rank_in_language, kind="stable")[:landmarks]
        basis = vectorizer.vectors([examples[index] for index in landmark_indices]).T

        blocks = [batch @ basis for batch in vectorizer.batches(examples, 256)]
        kernel = np.vstack(blocks, dtype=float)
        normal_matrix = kernel.T @ kernel + ridge * kernel[landmark_indices]
        coefficients = np.linalg.lstsq(normal_matrix, kernel.T @ targets, rcond=1e-10)[
            0
        ]
        return cls(vectorizer, languages, basis @ coefficients.astype(np.float32))

    def classify(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its regression score, clipped to [0, 1]."""
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for i, vectors in enumerate(
            self.spectrum.batches(texts) if self.languages else ()
        ):
            batch, outputs = (
                slice(i * BATCH_TEXTS, (i + 1) * BATCH_TEXTS),
                vectors @ self.weights,
            )
            has_letter = [
                output.any() or vector.any() for output, vector in zip(outputs, vectors)
            ]
            label_indices[batch] = np.where(has_letter, outputs.argmax(axis=1), -1)
            scores[batch] = outputs.max(axis=1).clip(0, 1)
        return np.array([*self.languages, UNDETERMINED], object)[label_indices], scores

    def predict(self, column: str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed on the full text.

        The prediction is ``und`` with score 0 if the text is null or has no letters, or if the
        model had no training data. Ties go to the language that sorts first. In mixed-language
        text, each language's score is roughly its share of the letters.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            labels = np.empty(len(texts), object)
            scores = np.empty(len(texts))
            for chunk in iter_text_chunks(texts, CHUNK_BYTES):
                labels[chunk], scores[chunk] = self.classify(texts[chunk].to_pylist())
            fields = [pa.array(labels, pa.string()), scores]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        limit_arrow_batch_bytes(SparkSession.active())
        return predict_language(F.make_valid_utf8(text_or_empty(column)))


def fit_language_model(
    documents: DataFrame, max_rows: int = 2400, max_bytes: int = 24 << 20, **fit_kwargs
) -> LanguageModel:
    """Fit a ``lang`` classifier on up to ``max_rows`` full labelled texts from ``draw_sample``.

    Every language is included regardless of text length. Empty input produces a model with no
    languages.
    """
    labelled = documents.filter(F.isnotnull("lang"))
    candidates = labelled.select(
        *text_summary_columns(), F.col("lang").cast("string").alias("label")
    )
    sample = draw_sample(labelled, candidates, max_rows, max_bytes)
    return LanguageModel.fit(sample.texts, sample.labels, **fit_kwargs)


def filter_by_language(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows whose text is in one of the model's languages, preserving all columns.

    A row is dropped if its text has no letters or no language reaches ``min_score``. Text in a
    known language scores about 1 at any length, and text in an unknown script about 0. If the model
    had no training data, every text containing a letter is kept. Rows are evaluated independently,
    so ids may be null or duplicated.

    Reports dropped row counts as the ``letterless`` and ``unrecognized`` metrics, and a ``kept``
    count per language.
    """
    if model.languages:
        prediction = model.predict()
    else:
        logger.warning("no language was learned, so every text with a letter is kept")
        language = F.when(text_or_empty().rlike(r"\p{L}"), "").otherwise(UNDETERMINED)
        prediction = F.struct(language.alias("lang_pred"), F.lit(1.0).alias("score"))
    language = F.col("found.lang_pred")
    has_letter = language != UNDETERMINED
    is_confident = F.col("found.score") >= min_score
    kept_counts = [
        F.count_if(is_confident & (language == name)) for name in model.languages
    ]
    scored = observe_metrics(
        documents.select(F.struct("*").alias("doc"), prediction.alias("found")),
        letterless=F.count_if(~has_letter),
        unrecognized=F.count_if(has_letter & ~is_confident),
        **{f"kept {name}": count for name, count in zip(model.languages, kept_counts)},
    )
    return scored.filter(has_letter & is_confident).select("doc.*")


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    """Sample 1 to 32 consecutive words, favouring short excerpts."""
    words = text.split()
    length = int(2 ** rng.uniform(0, 5))
    start = rng.integers(max(len(words) - length, 0) + 1)
    return " ".join(words[start : start + length])
