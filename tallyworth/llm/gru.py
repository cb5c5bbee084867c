"""A bidirectional GRU that classifies every byte in a batch of text segments.

Batches are time-major: ``symbols`` has one row per position and one column per segment.
"""

from dataclasses import dataclass

import numpy as np

# Padding symbol for positions past the end of a text. Symbols 0-255 are byte values.
PAD = 256


@dataclass(frozen=True)
class GRUWeights:
    """Weights for one direction. Axis 0 of ``inputs`` and ``recurrent`` is (reset gate, update gate, candidate).

    Attributes:
        inputs: Input-to-hidden weights for each gate and symbol.
        recurrent: Hidden-to-hidden weights for each gate.
        outputs: Projection from the hidden state to the label logits.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    def states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial and per-position hidden states. ``cache`` collects activations for ``gradients``."""
        states = np.zeros(
            (len(symbols) + 1, symbols.shape[1], self.recurrent.shape[1]),
            self.inputs.dtype,
        )
        for step_symbols, prev_state, state in zip(symbols, states, states[1:]):
            gates = self.inputs.take(step_symbols, axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, (reset, update, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=state)
            state *= update
            state += candidate
            if cache is not None:
                cache.append((gates, hidden_proj[2]))
        return states

    def logits(self, states: np.ndarray) -> np.ndarray:
        return self.outputs @ states[1:].transpose(0, 2, 1)

    def gradients(
        self, symbols: np.ndarray, states: np.ndarray, cache: list, d_logits: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate through time, given the gradient of the loss with respect to the logits."""
        d_states = d_logits.transpose(0, 2, 1) @ self.outputs
        d_gates = np.empty((3, *d_states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_prev_state = np.zeros_like(states[0])
        for position in reversed(range(len(symbols))):
            ((reset, update, candidate), hidden_proj), prev_state = (
                cache[position],
                states[position],
            )
            d_state = d_prev_state + d_states[position]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
            d_gates[:, position] = d_hidden_proj = np.stack(
                [d_reset, d_update, d_candidate]
            )
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.T @ d_hidden_proj
            d_prev_state = d_state * update + (
                d_hidden_proj @ self.recurrent.transpose(0, 2, 1)
            ).sum(axis=0)

        hidden_size = states.shape[2]
        flat_idx = (
            symbols.astype(np.int64)[:, :, None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        d_inputs = [
            np.bincount(flat_idx, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_gates
        ]
        return [
            np.reshape(d_inputs, self.inputs.shape),
            d_recurrent,
            (d_logits @ states[1:]).sum(axis=0),
        ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


@dataclass(frozen=True)
class Network:
    forward: GRUWeights
    backward: GRUWeights

    @classmethod
    def untrained(
        cls,
        hidden_size: int,
        num_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "Network":
        def init_weights() -> GRUWeights:
            shapes = (
                (3, PAD + 1, hidden_size),
                (3, hidden_size, hidden_size),
                (num_labels, hidden_size),
            )
            inputs, recurrent, outputs = (
                rng.normal(0, 0.5 / hidden_size**0.5, shape).astype(dtype)
                for shape in shapes
            )
            # Bias the update gate toward the previous state to avoid vanishing gradients early in training.
            inputs[1] += 0.5
            return GRUWeights(inputs, recurrent, outputs)

        return cls(init_weights(), init_weights())

    def parameters(self) -> list[np.ndarray]:
        return [*vars(self.forward).values(), *vars(self.backward).values()]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (positions, labels, segments)."""
        return self._label(
            self.forward.states(symbols), self.backward.states(symbols[::-1])
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean per-byte cross-entropy in ``parameters`` order, given one label per segment."""
        fwd_cache, bwd_cache = [], []
        fwd_states = self.forward.states(symbols, fwd_cache)
        bwd_states = self.backward.states(symbols[::-1], bwd_cache)
        d_logits = self._label(fwd_states, bwd_states)
        byte_mask = symbols != PAD
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (byte_mask / byte_mask.sum())[:, None]
        return [
            *self.forward.gradients(symbols, fwd_states, fwd_cache, d_logits),
            *self.backward.gradients(
                symbols[::-1], bwd_states, bwd_cache, d_logits[::-1]
            ),
        ]

    def _label(self, fwd_states: np.ndarray, bwd_states: np.ndarray) -> np.ndarray:
        return _softmax(
            self.forward.logits(fwd_states) + self.backward.logits(bwd_states)[::-1]
        )
