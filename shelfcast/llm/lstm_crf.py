"""A character-level bidirectional LSTM-CRF (Lample et al. 2016), in NumPy.

Equal-length windows are processed as a batch. Arrays have time on the first axis and the batch on
the last. Tag 0 marks a character outside any span.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

EMBEDDING, HIDDEN = 8, 12
LEARNING_RATE, MAX_GRADIENT = 0.03, 5.0


class Network(NamedTuple):
    """BiLSTM-CRF parameters.

    For each direction, `gates` maps the hidden state, the input and a constant 1 for the bias to
    the input, forget and output gates and the cell candidate.
    """

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_symbols: int, n_tags: int, seed: int = 0) -> "Network":
        rng = np.random.default_rng(seed)
        gates = rng.normal(0, 0.25, (2, 4 * HIDDEN, HIDDEN + EMBEDDING + 1))
        gates[:, HIDDEN : 2 * HIDDEN, -1] = 0.5
        params = (
            rng.normal(0, 0.3, (EMBEDDING, n_symbols)),
            gates,
            rng.normal(0, 0.1, (2, n_tags, HIDDEN)),
            4 * np.eye(n_tags, 1),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def run(
        self, symbols: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning emission scores and each direction's per-step inputs."""
        n_steps, n_windows = symbols.shape
        step_inputs = np.empty(
            (n_steps + 1, 2, HIDDEN + EMBEDDING + 1, n_windows), self.gates.dtype
        )
        embedded = self.embedding.take(symbols, axis=1).swapaxes(0, 1)
        step_inputs[:-1, 0, HIDDEN:-1], step_inputs[:-1, 1, HIDDEN:-1] = (
            embedded,
            embedded[::-1],
        )
        step_inputs[0, :, :HIDDEN], step_inputs[:, :, -1] = 0, 1
        cell = np.zeros_like(step_inputs[0, :, :HIDDEN])
        for step in range(n_steps):
            gates = self.gates @ step_inputs[step]
            np.tanh(gates, out=gates)
            # A rescaled tanh is a sigmoid, so one call covers all three gates and the candidate.
            gates[:, : 3 * HIDDEN] *= 0.5
            gates[:, : 3 * HIDDEN] += 0.5
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, HIDDEN, -1
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            np.multiply(output_gate, tanh_cell, out=step_inputs[step + 1, :, :HIDDEN])
            if cache is not None:
                cache.append(
                    (
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        prev_cell,
                        tanh_cell,
                    )
                )
        scores = self.emission[0] @ step_inputs[1:, 0, :HIDDEN]
        scores += self.emission[1] @ step_inputs[:0:-1, 1, :HIDDEN]
        scores += self.tag_bias
        return scores, step_inputs

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window."""
        scores, _ = self.run(symbols)
        # Skip Viterbi where tag 0 always leads by more than two transitions could offset,
        # since the all-zero path is then optimal.
        margin = 2 * (self.transitions.max() - self.transitions[0, 0])
        needs_viterbi = (scores[:, 1:].max(axis=1) - scores[:, 0]).max(
            axis=0
        ) >= -margin
        tags = np.zeros(symbols.shape, np.int8)
        if needs_viterbi.any():
            tags[:, needs_viterbi] = viterbi(
                scores[:, :, needs_viterbi], self.transitions
            )
        return tags

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean negative log-likelihood of the tagged windows and its gradients."""
        cache = []
        scores, step_inputs = self.run(symbols, cache)
        loss, d_scores, d_transitions = _crf_gradients(scores, self.transitions, tags)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = self.emission.swapaxes(1, 2) @ d_scores

        d_gates = np.empty(
            (len(cache), 2, 4 * HIDDEN, tags.shape[1]), step_inputs.dtype
        )
        d_step_inputs = np.zeros_like(step_inputs)
        d_cell = 0
        for step in reversed(range(len(cache))):
            input_gate, forget_gate, output_gate, candidate, prev_cell, tanh_cell = (
                cache[step]
            )
            d_hidden = d_states[step] + d_step_inputs[step + 1, :, :HIDDEN]
            d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell * tanh_cell)
            gate_grads = (
                d_cell * candidate * 2 * input_gate * (1 - input_gate),
                d_cell * prev_cell * 2 * forget_gate * (1 - forget_gate),
                d_hidden * tanh_cell * 2 * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate * candidate),
            )
            d_step_inputs[step] = self.gates.swapaxes(1, 2) @ np.concatenate(
                gate_grads, 1, out=d_gates[step]
            )
            d_cell = d_cell * forget_gate

        d_embedded = (
            d_step_inputs[:-1, 0, HIDDEN:-1] + d_step_inputs[-2::-1, 1, HIDDEN:-1]
        )
        d_embedding = [
            np.bincount(
                symbols.ravel(), d_embedded[:, dim].ravel(), self.embedding.shape[1]
            )
            for dim in range(EMBEDDING)
        ]
        return loss, Network(
            np.array(d_embedding),
            (d_gates @ step_inputs[:-1].swapaxes(2, 3)).sum(axis=0),
            (d_scores @ step_inputs[1:, :, :HIDDEN].swapaxes(2, 3)).sum(axis=0),
            d_scores[:, 0].sum(axis=(0, 2))[:, None],
            d_transitions,
        )


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the tag sequences that maximise the sum of emission and transition scores."""
    path_scores = np.array(scores, order="C")
    for step in range(1, len(path_scores)):
        path_scores[step] += (
            path_scores[step - 1, :, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = np.empty(path_scores[:, 0].shape, np.intp)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for step in reversed(range(len(path_scores) - 1)):
        tags[step] = (path_scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients with the scaled forward-backward algorithm."""
    n_steps, n_tags, n_windows = scores.shape
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(float)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty((n_steps, 1, n_windows))
    for step in range(n_steps):
        unscaled = exp_scores[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scales[step] = unscaled.sum(axis=0)
        forward[step] = unscaled / scales[step]
    exp_scores /= scales
    for step in reversed(range(1, n_steps)):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot = tags[:, None] == np.arange(n_tags)[:, None]
    transition_ids = (tags[:-1].astype(int) * n_tags + tags[1:]).ravel()
    observed_counts = np.bincount(transition_ids, minlength=n_tags**2).reshape(
        n_tags, n_tags
    )
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - shifted[one_hot].sum()
        - (observed_counts * transitions).sum()
    )
    d_scores = ((forward * backward - one_hot) / n_windows).astype(scores.dtype)
    return loss / n_windows, d_scores, (expected_counts - observed_counts) / n_windows


def train(
    network: Network, batches: Iterable[tuple[np.ndarray, np.ndarray]], n_steps: int
) -> Network:
    """Train on `n_steps` batches of symbols and tags with Adam, decaying the learning rate to zero."""
    params = [param.copy() for param in network]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step, (symbols, tags) in zip(range(1, n_steps + 1), batches):
        _, gradients = Network(*params).gradients(symbols, tags)
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (n_steps + 1)))
        for param, m, v, gradient in zip(
            params, first_moments, second_moments, gradients
        ):
            gradient = gradient * (MAX_GRADIENT / max(norm, MAX_GRADIENT))
            m += 0.1 * (gradient - m)
            v += 0.02 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.98**step)) + 1e-8)
            )
    return Network(*params)
