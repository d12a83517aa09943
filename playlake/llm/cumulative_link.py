"""L1-regularized cumulative-logit (ordinal) regression on a bounded sample of sparse binary feature rows."""

from __future__ import annotations

import numpy as np

from playlake.llm.words import RaggedArray

# Maximum features added to the active set per phase. The strongest few make many correlated features redundant.
_NEW_FEATURES_PER_PHASE = (8, 16, 32, 64, 128, 256, 512, 512)
_STEPS_PER_PHASE = 60
_ROW_BATCH_SIZE = 1_000
_FEATURE_BATCH_SIZE = 1 << 18
_MIN_THRESHOLD_GAP = 1e-3


def fit_cumulative_link(
    rows: RaggedArray, labels: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit zero-based ordinal ``labels`` and return the selected features, their weights and the ascending thresholds.

    Most weights end up at zero, so this uses an active-set method. Each phase adds the features whose
    gradient most exceeds the penalty, then optimizes over the active features only.
    """
    feature_counts = _sum_by_feature(rows, np.ones(len(labels)))
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    features = np.zeros(0, np.int64)
    weights = np.zeros(0)
    thresholds = np.log(label_cdf / (1 - label_cdf))
    scores = np.zeros(len(labels))
    for top_k in _NEW_FEATURES_PER_PHASE:
        score_grad = compute_loss_and_gradients(scores, thresholds, labels)[1]
        features = np.concatenate(
            (
                features,
                _select_top_violators(
                    rows, score_grad, feature_counts, features, l1_penalty, top_k
                ),
            )
        )
        weights = np.pad(weights, (0, len(features) - len(weights)))

        projected_rows = _project_features(rows, features, len(feature_counts))
        weights, thresholds = _run_proximal_gradient(
            projected_rows, labels, weights, thresholds, l1_penalty
        )
        scores = projected_rows.sums(weights[projected_rows.values])
        features = features[weights != 0]
        weights = weights[weights != 0]
    return features, weights, thresholds


def compute_loss_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and the thresholds."""
    cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower_margin = scores - cutpoints[labels]
    upper_margin = cutpoints[labels + 1] - scores
    gaps = np.diff(cutpoints)
    # sigmoid(a) - sigmoid(-b) = sigmoid(a) * sigmoid(b) * (1 - exp(-a - b)), which avoids catastrophic cancellation.
    lower_loss = np.logaddexp(0, -lower_margin)
    upper_loss = np.logaddexp(0, -upper_margin)
    loss = (lower_loss + upper_loss - np.log(-np.expm1(-gaps))[labels]).sum()

    lower_grad = -np.expm1(-lower_loss)
    upper_grad = -np.expm1(-upper_loss)
    gap_term = (1 / np.expm1(gaps))[labels]
    lower_grad_sums = np.bincount(labels, lower_grad + gap_term, len(gaps))
    upper_grad_sums = np.bincount(labels, upper_grad + gap_term, len(gaps))
    return loss, upper_grad - lower_grad, lower_grad_sums[1:] - upper_grad_sums[:-1]


def _select_top_violators(
    rows: RaggedArray,
    score_grad: np.ndarray,
    feature_counts: np.ndarray,
    active_set: np.ndarray,
    l1_penalty: float,
    top_k: int,
) -> np.ndarray:
    """Return up to ``top_k`` inactive features, ranked by their frequency-scaled gradient excess over the penalty."""
    gradient = _sum_by_feature(rows, score_grad)
    top_features = np.zeros(0, np.int64)
    gradient[active_set] = 0
    for start in range(0, len(gradient), _FEATURE_BATCH_SIZE):
        excess = np.abs(gradient[start : start + _FEATURE_BATCH_SIZE]) - l1_penalty
        candidates = np.concatenate((top_features, start + np.flatnonzero(excess > 0)))
        violation_scores = (np.abs(gradient[candidates]) - l1_penalty) / np.sqrt(
            feature_counts[candidates]
        )
        top_features = candidates[np.argsort(-violation_scores, kind="stable")[:top_k]]
    return top_features


def _run_proximal_gradient(
    rows: RaggedArray,
    labels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run accelerated proximal gradient descent, dividing each parameter's step by the number of rows it affects."""
    n_weights = len(weights)
    row_indices = rows.owners()
    scales = 1 / np.concatenate(
        (
            np.bincount(rows.values, minlength=n_weights),
            np.full(len(thresholds), len(labels)),
        )
    )

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(row_indices, params[rows.values], len(labels))
        loss, score_grad, threshold_grad = compute_loss_and_gradients(
            scores, params[n_weights:], labels
        )
        return loss, np.concatenate(
            (
                np.bincount(rows.values, score_grad[row_indices], n_weights),
                threshold_grad,
            )
        )

    def apply_proximal_step(
        params: np.ndarray, gradient: np.ndarray, step_sizes: np.ndarray
    ) -> np.ndarray:
        raw_weights, cutpoints = np.split(params - step_sizes * gradient, [n_weights])
        shrunk_weights = np.sign(raw_weights) * np.maximum(
            np.abs(raw_weights) - step_sizes[:n_weights] * l1_penalty, 0
        )
        spacing = _MIN_THRESHOLD_GAP * np.arange(len(cutpoints))
        return np.concatenate(
            (shrunk_weights, np.maximum.accumulate(cutpoints - spacing) + spacing)
        )

    params = lookahead = np.concatenate((weights, thresholds))
    learning_rate, momentum_steps = 1.0, 0
    for _ in range(_STEPS_PER_PHASE):
        loss, gradient = evaluate(lookahead)
        while True:
            next_params = apply_proximal_step(
                lookahead, gradient, learning_rate * scales
            )
            delta = next_params - lookahead
            if (
                evaluate(next_params)[0]
                <= loss
                + gradient @ delta
                + delta @ (delta / scales) / (2 * learning_rate)
                + 1e-9
            ):
                break
            learning_rate /= 2
        momentum_steps = (
            0 if (delta / scales) @ (next_params - params) < 0 else momentum_steps + 1
        )
        lookahead = next_params + (next_params - params) * momentum_steps / (
            momentum_steps + 3
        )
        if np.any(np.diff(lookahead[n_weights:]) < _MIN_THRESHOLD_GAP):
            lookahead = next_params
        params, learning_rate = next_params, min(learning_rate * 1.1, 100.0)
    return params[:n_weights], params[n_weights:]


def _sum_by_feature(rows: RaggedArray, row_values: np.ndarray) -> np.ndarray:
    """Sum ``row_values`` over the rows containing each feature. Rows are batched to limit memory use."""
    sums = np.zeros(rows.values.max(initial=0) + 1, np.float32)
    offsets = rows.offsets()
    for start in range(0, len(row_values), _ROW_BATCH_SIZE):
        end = min(start + _ROW_BATCH_SIZE, len(row_values))
        repeated_values = np.repeat(
            row_values[start:end].astype(np.float32), rows.sizes[start:end]
        )
        np.add.at(sums, rows.values[offsets[start] : offsets[end]], repeated_values)
    return sums


def _project_features(
    rows: RaggedArray, features: np.ndarray, dimension: int
) -> RaggedArray:
    """Restrict ``rows`` to ``features``, remapping each feature id to its index in that array."""
    index_by_feature = np.full(dimension, -1, np.int16)
    index_by_feature[features] = np.arange(len(features))
    selected = np.concatenate(
        [
            start
            + np.flatnonzero(
                index_by_feature[rows.values[start : start + _FEATURE_BATCH_SIZE]] >= 0
            )
            for start in range(0, len(rows.values) + 1, _FEATURE_BATCH_SIZE)
        ]
    )
    return RaggedArray(
        index_by_feature[rows.values[selected]].astype(np.int64),
        np.diff(np.searchsorted(selected, rows.offsets())),
    )
