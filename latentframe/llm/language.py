"""Language identification with a nearest-centroid classifier on character n-gram TF-IDF vectors.

Each language has several centroids to cover dissimilar writing styles. A text is rejected if it
is much farther from its nearest centroid than training texts of a similar size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col

from latentframe.functions.arrow import to_matrix, pack_matrix
from latentframe.llm import arrays
from latentframe.llm.directions import spherical_kmeans
from latentframe.llm.expressions import sanitize_utf8
from latentframe.llm.sampling import sample_training_texts
from latentframe.llm.texts import Texts, chunks, to_code_points

UNDETERMINED = "und"
FEATURE_BITS = 16
N_FEATURES = 2**FEATURE_BITS
# Texts are bucketed into size bands by the bit length of their distinct n-gram count.
N_SIZE_BANDS = FEATURE_BITS + 2
PREDICTION_SCHEMA = "lang string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training parameters for the language identification model.

    Centroids are fitted on at most `max_texts` texts and `max_bytes` per language; document
    frequencies and rejection thresholds use all examples. A text is rejected if its cosine
    similarity is at most `min_closeness` times the mean for that language and size band.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    centroids: int = 4
    min_closeness: float = 0.4
    max_texts: int = 500
    max_bytes: int = 4 * 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    `centroids` holds one unit vector per column, and `centroid_language` maps each to its language.
    `floors` holds the cosine similarity rejection thresholds by language and size band.
    """

    orders: tuple[int, ...]
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    centroid_language: np.ndarray
    floors: np.ndarray

    def nearest(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language index (-1 if no letters), cosine similarity and size band."""
        language_ids = np.full(len(texts), -1)
        bands = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for i, (features, weights) in enumerate(_vectors(texts, self.orders, self.idf)):
            if len(features) and self.languages:
                similarities = weights @ self.centroids.take(features, axis=0)
                best = similarities.argmax()
                language_ids[i], scores[i] = (
                    self.centroid_language[best],
                    similarities[best],
                )
                bands[i] = len(features).bit_length()
        return language_ids, scores.clip(0, 1), bands


def fit_language_model(
    examples: DataFrame,
    label_col: str = "lang",
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
) -> LanguageModel:
    """Fit a model that predicts the language in `label_col` from the `text` column.

    Rows with a null label or no letters are ignored. If no rows remain, the model classifies
    every text as undetermined. The model uses 256 KB per centroid.
    """
    examples = examples.select(
        sanitize_utf8(), col(label_col).cast("string").alias("label")
    )
    examples = examples.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = _compute_idf(examples, config.orders)

    def fit_group_centroids(sample: pa.Table) -> pa.Table:
        centroids = _fit_centroids(sample["text"].combine_chunks().sort(), idf, config)
        labels = pa.repeat(sample["label"][0], len(centroids))
        return pa.table({"label": labels, "centroid": pack_matrix(centroids)})

    sample = sample_training_texts(
        examples, "label", config.max_texts, config.max_bytes
    )
    fitted = sample.groupBy("label").applyInArrow(
        fit_group_centroids, "label string, centroid binary"
    )
    fitted = fitted.toArrow().sort_by("label")
    labels = fitted["label"].combine_chunks().dictionary_encode()
    model = LanguageModel(
        orders=config.orders,
        idf=idf,
        languages=labels.dictionary.to_pylist(),
        centroids=np.ascontiguousarray(to_matrix(fitted["centroid"], np.float32).T),
        centroid_language=labels.indices.to_numpy(),
        floors=np.zeros((len(labels.dictionary), N_SIZE_BANDS)),
    )
    return replace(
        model, floors=config.min_closeness * _compute_mean_cosines(examples, model)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column of `lang`, `score` and `rejected`, predicted from each row's full `text`.

    `lang` is the nearest language even if rejected, with ties broken by name, and `score` is its
    cosine similarity. A text that is null or has no letters is 'und', scores 0 and is rejected.
    An existing column named `output_col` is replaced.
    """
    return docs.withColumn(output_col, _predict_language(docs, model))


def filter_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that `identify_language` does not reject, unchanged."""
    return docs.filter(~_predict_language(docs, model)["rejected"])


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        language_ids, scores, bands = broadcast_model.value.nearest(texts)
        names = np.array([*broadcast_model.value.languages, UNDETERMINED], object)
        thresholds = np.vstack(
            [broadcast_model.value.floors, np.full(N_SIZE_BANDS, np.inf)]
        )
        columns = [
            pa.array(names[language_ids], pa.string()),
            scores,
            scores <= thresholds[language_ids, bands],
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    return predict(sanitize_utf8())


def _iter_ngram_counts(
    texts: Texts, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the distinct hashed n-grams, their counts and per-text offsets for each batch of texts.

    Texts are lowercased and padded with spaces, and each run of non-letters becomes one separator.
    """
    for text_slice in chunks(texts):
        lowercased = pc.utf8_lower(texts[text_slice]).cast(pa.string()).fill_null("")
        code_points, offsets = to_code_points(
            pc.binary_join_element_wise(" ", lowercased, " ", "")
        )
        is_letter = np.strings.isalpha(code_points.view("U1"))
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        text_prefixes = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
        code_points = (code_points * is_letter)[keep_mask]
        char_prefixes = np.repeat(text_prefixes[:-1], np.diff(offsets))[keep_mask]
        ngrams = []
        for order in orders:
            hashes = arrays.rolling_hashes(code_points + order, order) >> np.uint64(
                64 - FEATURE_BITS
            )
            start_prefixes = char_prefixes[: len(hashes)]
            end_prefixes = char_prefixes[order - 1 :]
            ngrams.append(
                (start_prefixes | hashes.astype(np.uint32))[
                    start_prefixes == end_prefixes
                ]
            )
        ngrams = np.sort(np.concatenate(ngrams))
        run_offsets = arrays.find_run_offsets(ngrams)
        distinct = ngrams[run_offsets[:-1]]
        yield distinct % N_FEATURES, np.diff(run_offsets), np.searchsorted(
            distinct, text_prefixes
        )


def _vectors(
    texts: Texts, orders: tuple[int, ...], idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature indices and L2-normalized TF-IDF weights, using sublinear TF."""
    for features, counts, offsets in _iter_ngram_counts(texts, orders):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        norms = np.sqrt(arrays.reduce_segments(np.add, weights**2, offsets))
        for start, end, norm in zip(offsets, offsets[1:], norms):
            yield features[start:end], weights[start:end] / norm


def _compute_idf(examples: DataFrame, orders: tuple[int, ...]) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature over all examples.

    The total document count is accumulated in an extra slot after the last feature.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for features, _, _ in _iter_ngram_counts(batch["text"], orders):
                doc_freqs[:-1] += np.bincount(features, minlength=N_FEATURES)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(N_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_centroids(
    texts: Texts, idf: np.ndarray, config: LanguageTrainingConfig
) -> np.ndarray:
    """Fit centroids to one language's sample with spherical k-means."""
    vectors = list(_vectors(texts, config.orders, idf))
    active_features = np.unique(np.concatenate([features for features, _ in vectors]))
    matrix = np.zeros((len(vectors), len(active_features)), np.float32)
    for row, (features, weights) in zip(
        np.random.default_rng(0).permutation(len(matrix)), vectors
    ):
        matrix[row, np.searchsorted(active_features, features)] = weights
    compact_centroids = spherical_kmeans(matrix, config.centroids)
    centroids = np.zeros((len(compact_centroids), N_FEATURES), np.float32)
    centroids[:, active_features] = compact_centroids
    return centroids


def _compute_mean_cosines(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the mean cosine similarity of all examples by nearest language and size band.

    Empty bands between observed ones are interpolated. Below the smallest observed band, the
    similarity scales with the square root of the n-gram count, as it does for an excerpt.
    """
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = broadcast_model.value.nearest(batch["text"])
            yield pa.record_batch(list(columns), ["language", "cosine", "band"])

    texts = examples.select("text")
    scored = texts.mapInArrow(score_batches, "language long, cosine double, band long")
    grouped = scored.filter(col("language") >= 0).groupBy("language", "band")
    mean_cosines = np.zeros_like(model.floors)
    bands = np.arange(N_SIZE_BANDS)
    for language_id, band, mean in grouped.agg(
        avg(col("cosine").cast("decimal(7, 6)"))
    ).collect():
        mean_cosines[language_id, band] = mean
    for means in mean_cosines:
        if len(observed_bands := np.flatnonzero(means)):
            scale = np.sqrt(2.0 ** np.minimum(bands - observed_bands[0], 0))
            means[:] = np.interp(bands, observed_bands, means[observed_bands]) * scale
    return mean_cosines
