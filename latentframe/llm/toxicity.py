"""Toxicity scoring with a string-kernel support vector machine (SVM).

A sentence's toxicity is that of its highest-scoring *span*: a word stripped of non-letters, or a
sequence of spaced-out letters. The SVM is trained on labelled sentences with that span as the latent
witness (Andrews et al., 2002). The kernel matches gapped subsequences, so a toxic word keeps most of
its score when obfuscated with inserted characters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from latentframe.llm import arrays
from latentframe.llm.expressions import sanitize_utf8
from latentframe.llm.sampling import sample_training_texts
from latentframe.llm.string_kernel import StringSvm, SubsequenceKernel
from latentframe.llm.texts import (
    Texts,
    WordTokens,
    chunks,
    to_code_points,
    dictionary_encode_incremental,
)

SENTENCE_END_PATTERN = r"[.!?]\s+|\n"
SCORING_BATCH_BYTES = 4 * 1024 * 1024
MAX_SPAN_LENGTH = 24
MIN_SPACED_LETTERS = 4
TOP_K_SPANS = 2
# At this margin, a single span is sufficient evidence without a second span to confirm it.
CONFIDENT_MARGIN = 1.5

CUE_LENGTHS = range(4, 10)
CUE_Z_SCORE = 3.0
MIN_CUE_SCORE_RATIO = 0.6
N_AUGMENTATIONS = 4
WITNESSES_PER_ROUND = 1500


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. `max_texts` and `max_bytes` cap the training sample per label."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    cost: float = 8.0
    rounds: int = 3
    max_texts: int = 3000
    max_bytes: int = 6 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A span-level SVM with logistic calibration weights (bias last) for the top span margins."""

    svm: StringSvm | None
    calibration: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the estimated probability that each text is toxic."""
        features = np.zeros((len(texts), TOP_K_SPANS))
        seen_spans = pa.array([], pa.string())
        margins = np.zeros(0)
        for chunk in chunks(texts, SCORING_BATCH_BYTES) if self.svm else ():
            spans = _Spans.of(texts[chunk])
            cache_indices, new_spans = dictionary_encode_incremental(
                spans.vocabulary, seen_spans
            )
            seen_spans = pa.concat_arrays([seen_spans, new_spans])
            margins = np.append(margins, self.svm.margins(new_spans))
            features[chunk] = _propagate_confident_margins(
                _get_top_margins(margins[cache_indices][spans.ids], spans.offsets)
            )
        return _sigmoid(
            (features * self.calibration[:-1]).sum(axis=1) + self.calibration[-1]
        )


def fit_toxicity_model(
    examples: DataFrame,
    label: str = "toxic",
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the sentences or whole documents in `text`, labelled 1 (toxic) or 0 (clean).

    Every sentence of a clean text is a negative example. A sentence of a toxic text is a positive
    example if it contains a cue (a character n-gram predictive of toxicity), and is otherwise unused.

    Rows with missing text or a missing or invalid label are ignored, and the rest are deduplicated.
    Unless both classes have text containing letters, the model gives a constant score of at most 0.5.
    """
    labelled = examples.select(sanitize_utf8(), col(label).cast("int").alias("label"))
    labelled = labelled.filter(col("label").isin(0, 1))
    sample = sample_training_texts(
        labelled, "label", config.max_texts, config.max_bytes
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    return _fit_local_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, config
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace `output_col` with a toxicity score from 0 to 1 for each row's full `text`.

    Null texts and texts without letters are scored as clean. Identical texts get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return docs.withColumn(output_col, toxicity(sanitize_utf8()))


@dataclass(frozen=True)
class _Spans:
    """Dictionary-encoded spans. Text `i` contains `vocabulary[ids[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Spans":
        words = WordTokens(texts)
        normalized = _normalize_words(words.vocabulary)
        spans = (
            cls(normalized, words.ids, words.offsets)._with_spaced_words()._in_pieces()
        )
        encoded = spans.vocabulary.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[spans.ids], spans.offsets
        )

    def _with_spaced_words(self) -> "_Spans":
        """Replace the first letter of each spaced-out word with the joined word."""
        is_single_letter = (pc.utf8_length(self.vocabulary).to_numpy() == 1)[self.ids]
        letter_positions = np.flatnonzero(is_single_letter)
        text_ids = np.searchsorted(self.offsets, letter_positions, "right")
        run_offsets = arrays.find_run_offsets(
            letter_positions - np.arange(len(letter_positions)), text_ids
        )
        is_word = np.diff(run_offsets) >= MIN_SPACED_LETTERS
        letters = pa.ListArray.from_arrays(
            run_offsets, self.vocabulary.take(self.ids[letter_positions])
        )
        joined_words = pc.binary_join(letters.filter(is_word), "")
        ids = self.ids.copy()
        ids[letter_positions[run_offsets[:-1][is_word]]] = len(
            self.vocabulary
        ) + np.arange(len(joined_words))
        return _Spans(
            pa.concat_arrays([self.vocabulary, joined_words]), ids, self.offsets
        )

    def _in_pieces(self) -> "_Spans":
        """Drop empty spans and split long ones into windows with 50% overlap."""
        code_points, offsets = to_code_points(self.vocabulary)
        lengths = np.diff(offsets)
        stride = MAX_SPAN_LENGTH // 2
        window_counts = np.maximum((lengths - 1) // stride, lengths > 0)
        window_offsets = arrays.lengths_to_offsets(window_counts)
        span_ids = arrays.owners(window_offsets)
        starts = offsets[span_ids] + stride * (
            np.arange(len(span_ids)) - window_offsets[span_ids]
        )
        sizes = np.minimum(offsets[span_ids + 1] - starts, MAX_SPAN_LENGTH)
        windows = _code_points_to_strings(
            code_points[arrays.expand_ranges(starts, sizes)],
            arrays.lengths_to_offsets(sizes),
        )
        ids = arrays.expand_ranges(window_offsets[self.ids], window_counts[self.ids])
        return _Spans(
            windows,
            ids,
            arrays.lengths_to_offsets(window_counts[self.ids])[self.offsets],
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove non-letter characters."""
    code_points, offsets = to_code_points(pc.utf8_lower(words.cast(pa.string())))
    is_letter = np.strings.isalpha(code_points.view("U1"))
    return _code_points_to_strings(
        code_points[is_letter], arrays.lengths_to_offsets(is_letter)[offsets]
    )


def _code_points_to_strings(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decode the code points of letters into strings delimited by `offsets`."""
    joined = np.insert(code_points, offsets[1:], ord(" ")).tobytes().decode("utf-32-le")
    return pc.split_pattern(pa.array([joined]), " ").flatten()[:-1]


def _fit_local_model(
    texts: pa.Array, is_toxic: np.ndarray, config: ToxicityTrainingConfig
) -> ToxicityModel:
    sentences = pc.split_pattern_regex(texts, SENTENCE_END_PATTERN)
    spans = _Spans.of(sentences.flatten())
    spans_by_text = _Spans(
        spans.vocabulary, spans.ids, spans.offsets[sentences.offsets.to_numpy()]
    )
    if len(set(is_toxic[np.diff(spans_by_text.offsets) > 0])) < 2:
        prior_odds = min((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1), 1)
        return ToxicityModel(None, np.append(np.zeros(TOP_K_SPANS), np.log(prior_odds)))

    cue_scores, span_has_cue = _find_cues(spans_by_text, is_toxic)
    in_toxic_text = is_toxic[pc.list_parent_indices(sentences).to_numpy()]
    sentence_has_cue = arrays.reduce_segments(
        np.logical_or, span_has_cue[spans.ids], spans.offsets
    )
    is_toxic_sentence = in_toxic_text & sentence_has_cue
    is_clean_sentence = ~in_toxic_text & (np.diff(spans.offsets) > 0)

    margins, clean_ids = cue_scores, np.zeros(0, np.int64)
    for _ in range(config.rounds):
        witness_ids = _argmax_per_segment(margins, spans.ids, spans.offsets)
        toxic_counts, clean_counts = (
            np.bincount(witness_ids[mask], minlength=len(margins))
            for mask in (is_toxic_sentence, is_clean_sentence)
        )
        toxic_ids = _select_top_spans(np.flatnonzero(toxic_counts), toxic_counts)
        hard_negatives = _select_top_spans(
            np.setdiff1d(np.flatnonzero(clean_counts), clean_ids), margins
        )
        clean_ids = np.concatenate([hard_negatives, clean_ids])
        svm = _fit_witness_svm(
            spans.vocabulary, toxic_ids, toxic_counts, clean_ids, clean_counts, config
        )
        margins = svm.margins(spans.vocabulary)
    features = _get_top_margins(margins[spans.ids], spans_by_text.offsets).clip(max=1)
    return ToxicityModel(svm, _calibrate(features, is_toxic))


def _find_cues(spans: _Spans, is_toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the score of each span's most predictive character n-gram, and whether it is a cue.

    A cue scores nearly as high as the best n-gram of the median toxic text, or higher. Texts
    mislabelled as toxic usually have no cue, so they contribute no positive examples.
    """
    n_spans = len(spans.vocabulary)
    pair_keys = np.sort(arrays.owners(spans.offsets) * n_spans + spans.ids)
    text_ids, span_ids = np.divmod(
        pair_keys[arrays.find_run_offsets(pair_keys)[:-1]], n_spans
    )
    toxic_doc_freq = np.bincount(span_ids, is_toxic[text_ids], n_spans)
    doc_freq = np.bincount(span_ids, None, n_spans)

    code_points, offsets = to_code_points(
        pc.binary_join_element_wise("^", spans.vocabulary, "$", "")
    )
    cue_scores = np.zeros(n_spans)
    for length in CUE_LENGTHS:
        ngram_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        parent_ids = np.repeat(np.arange(n_spans), ngram_counts)
        hashes = arrays.rolling_hashes(code_points, length)[
            arrays.expand_ranges(offsets[:-1], ngram_counts)
        ]
        ngram_ids = np.unique(hashes, return_inverse=True)[1]
        ngram_scores = _wilson_lower_bound(
            np.bincount(ngram_ids, toxic_doc_freq[parent_ids]),
            np.bincount(ngram_ids, doc_freq[parent_ids]),
        )
        np.maximum.at(cue_scores, parent_ids, ngram_scores[ngram_ids])

    max_scores = arrays.reduce_segments(
        np.maximum, cue_scores[spans.ids], spans.offsets
    )[is_toxic]
    median_score = np.median(max_scores)
    tolerance = (1 - MIN_CUE_SCORE_RATIO) * max(
        median_score - is_toxic[text_ids].mean(), 0
    )
    return cue_scores, cue_scores >= median_score - tolerance


def _wilson_lower_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the Wilson interval's lower bound, which discounts proportions from small samples."""
    spread = np.sqrt(successes * (1 - successes / trials.clip(1)) + CUE_Z_SCORE**2 / 4)
    return (successes + CUE_Z_SCORE**2 / 2 - CUE_Z_SCORE * spread) / (
        trials + CUE_Z_SCORE**2
    )


def _fit_witness_svm(
    vocabulary: pa.Array,
    toxic_ids: np.ndarray,
    toxic_counts: np.ndarray,
    clean_ids: np.ndarray,
    clean_counts: np.ndarray,
    config: ToxicityTrainingConfig,
) -> StringSvm:
    """Fit the SVM on witness spans (most important first) and obfuscated copies of the toxic ones."""
    toxic_spans = vocabulary.take(toxic_ids)
    clean_spans = vocabulary.take(clean_ids)
    toxic_weights = np.sqrt(toxic_counts[toxic_ids])
    clean_weights = np.sqrt(clean_counts[clean_ids].clip(1))
    n_copies = np.ceil(
        toxic_weights * min(N_AUGMENTATIONS, WITNESSES_PER_ROUND / toxic_weights.sum())
    )
    augmented = _with_inserted_letter(
        toxic_spans.take(arrays.owners(arrays.lengths_to_offsets(n_copies)))
    )
    strings = pa.concat_arrays([toxic_spans, augmented, clean_spans])
    labels = np.where(
        np.arange(len(strings)) < len(toxic_spans) + len(augmented), 1.0, -1.0
    )
    weights = np.concatenate(
        [toxic_weights, np.full(len(augmented), 1 / N_AUGMENTATIONS), clean_weights]
    )
    landmarks = pa.concat_arrays([toxic_spans[: config.landmarks // 2], clean_spans])
    landmarks = landmarks[: config.landmarks]
    return StringSvm.fit(
        config.kernel, landmarks, strings, labels, config.cost * weights
    )


def _with_inserted_letter(words: pa.Array) -> pa.Array:
    rng = np.random.default_rng(0)
    fractions = rng.random(len(words))
    letters = rng.integers(ord("a"), ord("z") + 1, len(words))
    augmented = []
    for word, fraction, letter in zip(words.to_pylist(), fractions, letters):
        position = 1 + int(fraction * (len(word) - 1))
        augmented.append(word[:position] + chr(letter) + word[position:])
    return pa.array(augmented, pa.string())


def _select_top_spans(span_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return span_ids[np.argsort(-scores[span_ids], kind="stable")[:WITNESSES_PER_ROUND]]


def _argmax_per_segment(
    values: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the id with the highest value in each non-empty segment."""
    order = np.argsort(values, kind="stable")
    return order[arrays.reduce_segments(np.maximum, np.argsort(order)[ids], offsets)]


def _get_top_margins(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's top `TOP_K_SPANS` margins, floored at -1 and padded with -1."""
    top_margins = np.full((len(offsets) - 1, TOP_K_SPANS), -1.0)
    candidates = np.flatnonzero(margins > -1)
    text_ids = np.searchsorted(offsets, candidates, "right") - 1
    sorted_margins = margins[candidates][np.lexsort((-margins[candidates], text_ids))]
    rank = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    is_top_k = rank < TOP_K_SPANS
    top_margins[text_ids[is_top_k], rank[is_top_k]] = sorted_margins[is_top_k]
    return top_margins


def _propagate_confident_margins(top_margins: np.ndarray) -> np.ndarray:
    """Cap margins at 1, and raise a text's other margins when its top span is confidently toxic.

    Otherwise, a model trained on texts with several insults each would score a single one as clean.
    """
    return top_margins.clip(
        np.interp(top_margins[:, :1], (1, CONFIDENT_MARGIN), (-1, 1)), 1
    )


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method, with weak L2 regularization for separable data."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])
    l2_penalty = 0.5 * np.eye(design_matrix.shape[1])
    for _ in range(25):
        probs = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
            + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - is_toxic) + l2_penalty @ weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
