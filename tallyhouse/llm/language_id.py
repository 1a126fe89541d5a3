"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts per language within each partition and then across the cluster.
The model is a fixed-width matrix of log-probabilities that is broadcast to the workers.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.llm.batches import (
    MEGABYTE,
    WorkerBroadcast,
    lengths_to_offsets,
    iter_text_chunks,
)

UNDETERMINED = "und"
CHUNK_BYTES = MEGABYTE // 8
# 2^32 divided by the golden ratio, the standard multiplicative hashing constant.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercase character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 16

    @property
    def buckets(self) -> int:
        return 2**self.bits

    def sparse_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the count matrix in CSR form: bucket indices per occurrence and offsets per text.

        N-grams that cross a text boundary are assigned to a padding bucket at index ``buckets``.
        """
        padded_texts = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        offsets = lengths_to_offsets(np.fromiter(map(len, padded_texts), np.int64))
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        bucket_ids = np.empty((len(code_points), self.longest), np.intp)
        hashes = np.zeros_like(code_points)
        boundary_indices = np.zeros(0, np.int64)
        for shift in range(self.longest):
            hashes = (hashes ^ np.roll(code_points, -shift)) * HASH_MULTIPLIER
            bucket_ids[:, shift] = hashes >> (32 - self.bits)
            bucket_ids[boundary_indices, shift] = self.buckets
            boundary_indices = np.concatenate(
                [boundary_indices, np.maximum(offsets[1:] - 1 - shift, 0)]
            )
        return bucket_ids.ravel(), offsets * self.longest


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes log-priors and n-gram log-probabilities per language, sorted by language name."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: NgramHasher

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and its ``score`` for each text."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            bucket_ids, offsets = self.ngrams.sparse_rows(texts.filter(has_letters))
            log_likelihoods = [
                np.add.reduceat(row.take(bucket_ids), offsets[:-1])
                for row in self.log_probabilities
            ]
            log_joint = np.transpose(log_likelihoods) + self.log_priors
            label_ids[has_letters] = log_joint.argmax(axis=1)
            # N-grams of different lengths are correlated, so rescale to avoid overconfidence.
            odds = np.exp(
                (log_joint - log_joint.max(axis=1, keepdims=True)) / self.ngrams.longest
            )
            scores[has_letters] = self._beats_chance(
                log_likelihoods, bucket_ids, offsets
            ) / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _beats_chance(
        self,
        log_likelihoods: list[np.ndarray],
        bucket_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Check whether each text is more likely under some language than under a uniform baseline.

        Without this check, text in an unseen script would get a high score for whichever known
        language fits best.
        """
        n_ngrams = np.add.reduceat(
            bucket_ids < self.ngrams.buckets, offsets[:-1], dtype=np.int64
        )
        return np.max(log_likelihoods, axis=0) > -n_ngrams * np.log(self.ngrams.buckets)


def train_language_model(
    training_data: DataFrame,
    ngrams: NgramHasher = NgramHasher(),
    smoothing: float = 0.5,
    most_languages: int = 200,
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` label of each row where both are non-null.

    Rows with empty text are skipped, and duplicate rows count once per occurrence. If there are no
    usable rows, the model has no languages. More than ``most_languages`` distinct labels raises
    ValueError. At four bytes per language and bucket, this caps the model at 52 MB by default.
    """
    examples = training_data.select("lang", "text").filter(
        "lang IS NOT NULL AND text != ''"
    )
    doc_counts = dict(examples.groupBy("lang").count().take(most_languages + 1))
    if len(doc_counts) > most_languages:
        raise ValueError(f"The labels name more than {most_languages} languages")
    languages = sorted(doc_counts)
    n_bins = ngrams.buckets + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(int)
        for batch, texts in iter_text_chunks(batches, 4 * CHUNK_BYTES):
            label_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for label_id in np.unique(label_ids).tolist():
                bucket_ids, _ = ngrams.sparse_rows(texts.filter(label_ids == label_id))
                counts_by_label[label_id] += np.bincount(bucket_ids, minlength=n_bins)
        for label_id, counts in counts_by_label.items():
            nonzero = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                {"cell": label_id * ngrams.buckets + nonzero, "n": counts[nonzero]}
            )

    sparse_counts = (
        examples.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full((len(languages), ngrams.buckets), float(smoothing))
    counts.flat[sparse_counts[0].to_numpy()] += sparse_counts[1].to_numpy()
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        tuple(languages), log_priors, np.pad(log_probs, [(0, 0), (0, 1)]), ngrams
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its ``score`` (0 to 1).

    The score is that language's probability among the model's languages, or 0 if the text resembles
    none of them.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name in ascending order. Texts can be any length,
    and identical texts get identical results. Only ``text`` is read. Existing ``lang_pred`` and
    ``score`` columns are overwritten and all other columns are preserved. Empty input produces
    empty output.
    """
    predictions = documents.withColumn(
        "lang_pred", _build_prediction_column(documents.sparkSession, model)
    )
    output_cols = {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    return predictions.withColumns(output_cols)


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all of the model's languages. A model
    with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))

    def is_accepted(prediction: Column) -> Column:
        is_target_language = prediction["lang_pred"].isin(
            *(languages or model.languages)
        )
        return is_target_language & (prediction["score"] >= min_score)

    return documents.filter(
        let(_build_prediction_column(documents.sparkSession, model), is_accepted)
    )


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = WorkerBroadcast(spark, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        return pa.concat_arrays(
            [broadcast_model.value.classify(chunk) for _, chunk in chunks]
        )

    return predict_language("text")
