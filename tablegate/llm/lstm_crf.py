"""A bidirectional LSTM with a linear-chain CRF output layer (Lample et al., 2016), in NumPy.

Arrays are laid out as (time, ..., sequence), so each time step is vectorized over whole rows. Gates
and cells use clipping as their activation, because sigmoid and tanh would dominate the runtime.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Batch = tuple[np.ndarray, np.ndarray]


class Network(NamedTuple):
    """Model weights. Tag 0 is the background tag, assumed before and after every sequence."""

    embedding: np.ndarray  # (symbol, feature)
    gates: np.ndarray  # (direction, 4 x hidden, features + 1 + hidden)
    readout: np.ndarray  # (direction, tag, 1 + hidden)
    transitions: np.ndarray  # (from tag, to tag)

    @classmethod
    def random(
        cls, n_symbols: int, n_features: int, n_hidden: int, n_tags: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        gates = rng.normal(0, 0.08, (2, 4 * n_hidden, n_features + 1 + n_hidden))
        gates[:, :, n_features] = np.repeat([0.4, 0.75, 0.6, 0.0], n_hidden)
        embedding = rng.normal(0, 0.5, (n_symbols, n_features))
        readout = rng.normal(0, 0.3, (2, n_tags, 1 + n_hidden))
        params = embedding, gates, readout, 4 * np.eye(n_tags) - 4
        return cls(*(param.astype(np.float32) for param in params))

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tags for a batch of sequences, using Viterbi decoding."""
        emissions, _ = self._forward(symbols)
        # Skip Viterbi unless some span could gain more than the cost of switching out of the
        # background tag and back. Otherwise the best path is all background.
        relative = self.transitions - self.transitions[0, 0]
        cum_gain = (
            emissions[:, 1:].max(axis=1) - emissions[:, 0] + relative[1:, 1:].max()
        ).cumsum(0)
        switch_score = (
            relative[0, 1:].max() + relative[1:, 0].max() - relative[1:, 1:].max()
        )
        needs_viterbi = (cum_gain - np.minimum.accumulate(cum_gain.clip(max=0))).max(
            axis=0
        ) + switch_score > 0
        tags = np.zeros(symbols.shape, np.uint8)
        if needs_viterbi.any():
            tags[:, needs_viterbi] = viterbi(
                emissions[:, :, needs_viterbi], self.transitions
            )
        return tags

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the tags' negative log-likelihood, summed over the batch, and its gradient."""
        cache, n_features = [], self.embedding.shape[1]
        emissions, states = self._forward(symbols, cache)
        loss, d_emissions, d_transitions = _crf_gradient(
            emissions, tags, self.transitions
        )

        d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_readout = (d_emissions @ states[1:, :, n_features:].mT).sum(axis=0)
        d_outputs = self.readout[:, :, 1:].mT @ d_emissions
        d_gates, d_hidden, d_cell = [], 0, 0
        recurrent_weights = self.gates[:, :, n_features + 1 :].mT.copy()
        for d_output, (gates, prev_cell, clipped_cell) in zip(
            d_outputs[::-1], reversed(cache)
        ):
            input_gate, forget_gate, output_gate, candidate = _split(gates)
            d_hidden = d_hidden + d_output
            d_cell = d_cell + d_hidden * output_gate * (abs(clipped_cell) < 1)
            gate_grads = (
                d_cell * candidate,
                d_cell * prev_cell,
                d_hidden * clipped_cell,
                d_cell * input_gate,
            )
            d_gates.append(
                np.concatenate(gate_grads, axis=1) * ((abs(gates) < 1) & (gates != 0))
            )
            d_hidden = recurrent_weights @ d_gates[-1]
            d_cell = d_cell * forget_gate

        d_gates = np.stack(d_gates[::-1])
        d_inputs = self.gates[:, :, :n_features].mT @ d_gates
        d_features = (
            (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1).reshape(n_features, -1)
        )
        d_embedding = [
            np.bincount(symbols.ravel(), grad, len(self.embedding))
            for grad in d_features
        ]
        d_weights = (d_gates @ states[:-1].mT).sum(axis=0)
        return loss, Network(
            np.transpose(d_embedding), d_weights, d_readout, d_transitions
        )

    def _forward(self, symbols: np.ndarray, cache: list | None = None) -> Batch:
        """Return the emission scores per step and tag, and each step's inputs in both directions."""
        (n_steps, n_sequences), n_features = symbols.shape, self.embedding.shape[1]
        n_hidden = self.readout.shape[2] - 1
        dtype = self.gates.dtype
        states = np.empty(
            (n_steps + 1, 2, n_features + 1 + n_hidden, n_sequences), dtype
        )
        features = np.ascontiguousarray(self.embedding.take(symbols, axis=0).mT)
        states[:-1, 0, :n_features], states[:-1, 1, :n_features] = (
            features,
            features[::-1],
        )
        states[:, :, n_features], states[0, :, -n_hidden:] = 1, 0

        cell = np.zeros((2, n_hidden, n_sequences), dtype)
        for step in range(n_steps):
            gates = self.gates @ states[step]
            input_gate, forget_gate, output_gate, candidate = _split(gates)
            gates[:, :-n_hidden].clip(0, 1, out=gates[:, :-n_hidden])
            candidate.clip(-1, 1, out=candidate)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            clipped_cell = cell.clip(-1, 1)
            np.multiply(output_gate, clipped_cell, out=states[step + 1, :, -n_hidden:])
            if cache is not None:
                cache.append((gates, prev_cell, clipped_cell))
        scores = self.readout @ states[1:, :, n_features:]
        return scores[:, 0] + scores[::-1, 1], states


def train(
    network: Network, next_batch: Callable[[], Batch], n_steps: int, rate: float
) -> Network:
    """Train with Adam, using gradient clipping and a learning rate that decays to zero."""
    network = Network(*(param.copy() for param in network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        symbols, tags = next_batch()
        grads = network.loss_and_gradient(symbols, tags)[1]
        norm = max(np.sqrt(sum((grad**2).sum() for grad in grads)), symbols.shape[1])
        step_size = rate * min(step / 20, 1, 2 - 2 * step / (n_steps + 1))
        for param, grad, exp_avg, exp_avg_sq in zip(
            network, grads, first_moments, second_moments
        ):
            exp_avg += 0.1 * (grad / norm - exp_avg)
            exp_avg_sq += 0.01 * ((grad / norm) ** 2 - exp_avg_sq)
            param -= (
                step_size * exp_avg / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    path_scores = emissions.copy()
    path_scores[0] += transitions[0][:, None]
    for prev_scores, scores in zip(path_scores, path_scores[1:]):
        scores += (prev_scores[:, None] + transitions[:, :, None]).max(axis=0)
    tags = [np.zeros(path_scores.shape[2], int)]
    for scores in path_scores[::-1]:
        tags.append((scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.array(tags[:0:-1])


def _split(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, -1, gates.shape[2]).swapaxes(0, 1)


def _crf_gradient(
    emissions: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple:
    """Compute the CRF loss and its gradients with the scaled forward-backward algorithm."""
    n_tags = len(transitions)
    pad_width = ((1, 1), (0, 0), (0, 0))
    one_hot = np.pad(tags, pad_width[:2])[:, None] == np.arange(n_tags)[:, None]
    one_hot = one_hot.astype(float)
    scores = np.pad(emissions - emissions.max(axis=1, keepdims=True), pad_width).astype(
        float
    )
    potentials = np.exp(scores)
    exp_transitions = np.exp(transitions, dtype=float)
    potentials[[0, -1]] = one_hot[[0, -1]]

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.ones_like(potentials[:, :1])
    for step in range(1, len(potentials)):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    potentials /= scales
    for step in range(len(potentials) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (potentials[step] * backward[step])

    expected_counts = exp_transitions * (
        forward[:-1] @ (potentials * backward)[1:].mT
    ).sum(axis=0)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    d_emissions = (forward * backward - one_hot)[1:-1].astype(emissions.dtype)
    return loss, d_emissions, expected_counts - observed_counts
