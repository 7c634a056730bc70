"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that labels every byte in a batch of windows.

Each window is a column of a ``(time, batch)`` array of symbols: byte values, right-padded with ``PAD``.
"""

from typing import NamedTuple

import numpy as np

PAD = 256


def _forward_pass(
    w_input: np.ndarray,
    w_recurrent: np.ndarray,
    symbols: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Run one direction and return the initial hidden state followed by the state after each symbol.

    If ``cache`` is given, the activations needed for backpropagation are appended to it.
    """
    states = np.zeros(
        (len(symbols) + 1, symbols.shape[1], w_recurrent.shape[-1]), w_recurrent.dtype
    )
    for t, step_symbols in enumerate(symbols):
        state, next_state = states[t], states[t + 1]
        input_proj = w_input.take(step_symbols, axis=1)
        hidden_proj = state @ w_recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, state, out=next_state)
        next_state *= gates[0]
        next_state += state
        if cache is not None:
            cache.append((*input_proj, hidden_proj[2]))
    return states


def _backprop_through_time(
    w_recurrent: np.ndarray,
    symbols: np.ndarray,
    states: np.ndarray,
    cache: list,
    state_grads: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through one direction and return the gradients of its input and recurrent weights."""
    update, reset, candidate, hidden_proj = (np.stack(values) for values in zip(*cache))
    d_candidate = update * (1 - candidate**2)
    d_update = (candidate - states[:-1]) * 2 * update * (1 - update)
    d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
    d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

    grads = state_grads.copy()
    carry = 0
    w_transposed = w_recurrent.transpose(0, 2, 1).copy()
    for t in reversed(range(len(symbols))):
        grads[t] += carry
        carry = grads[t] * (1 - update[t]) + (
            grads[t] * d_hidden_proj[t] @ w_transposed
        ).sum(axis=0)

    hidden_size = states.shape[-1]
    flat_indices = (symbols[:, :, None] * hidden_size + np.arange(hidden_size)).ravel()
    input_grads = [
        np.bincount(flat_indices, (grads * d).ravel(), (PAD + 1) * hidden_size)
        for d in (d_update, d_reset, d_candidate)
    ]
    recurrent_grads = states[:-1, None].transpose(0, 1, 3, 2) @ (
        grads[:, None] * d_hidden_proj
    )
    return np.reshape(input_grads, (3, PAD + 1, hidden_size)), recurrent_grads.sum(
        axis=0
    )


class Network(NamedTuple):
    """Parameters of a bidirectional GRU.

    Axis 0 of ``inputs``, ``recurrent`` and ``outputs`` is the direction. Axis 1 of ``inputs`` and ``recurrent`` selects
    the update gate, reset gate or candidate state, in that order.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> "Network":
        """Create a network with random weights.

        ``PAD`` forces the update gate to zero, so it leaves the hidden state unchanged and is never trained.
        """
        w_input = rng.normal(0, 0.2, (2, 3, PAD + 1, hidden_size))
        w_input[:, 0] += np.linspace(-1.5, 0.5, hidden_size)
        w_input[:, 0, PAD] = -1e4
        w_recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        weights = (
            w_input,
            w_recurrent,
            rng.normal(0, 0.2, (2, num_labels, hidden_size)),
            np.zeros((num_labels, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def _forward(
        self, symbols: np.ndarray, caches=(None, None)
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        logits, all_states = self.bias[:, :, None], []
        for direction, step in enumerate((1, -1)):
            all_states.append(
                _forward_pass(
                    self.inputs[direction],
                    self.recurrent[direction],
                    symbols[::step],
                    caches[direction],
                )
            )
            direction_logits = (
                self.outputs[direction]
                @ all_states[direction][1:].reshape(symbols.size, -1).T
            )
            logits = logits + direction_logits.reshape(-1, *symbols.shape)[:, ::step]
        logits -= logits.max(axis=0)
        probs = np.exp(logits, out=logits)
        probs *= (symbols != PAD) / probs.sum(axis=0)
        return probs, all_states

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape ``(label, time, batch)``. They are zero at ``PAD`` positions."""
        return self._forward(symbols)[0]

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss over all bytes, given one label per window."""
        caches, mask = ([], []), symbols != PAD
        logit_grads, all_states = self._forward(symbols, caches)
        logit_grads[labels, :, np.arange(len(labels))] -= mask.T
        logit_grads /= mask.sum()
        direction_grads = []
        for direction, step in enumerate((1, -1)):
            flat_grads = logit_grads[:, ::step].reshape(len(logit_grads), -1)
            states = all_states[direction]
            state_grads = (flat_grads.T @ self.outputs[direction]).reshape(
                states[1:].shape
            )
            gru_grads = _backprop_through_time(
                self.recurrent[direction],
                symbols[::step],
                states,
                caches[direction],
                state_grads,
            )
            direction_grads.append(
                (*gru_grads, flat_grads @ states[1:].reshape(symbols.size, -1))
            )
        return Network(
            *(np.stack(pair) for pair in zip(*direction_grads)),
            logit_grads.sum(axis=(1, 2))[:, None]
        )
