"""A bidirectional GRU layer with attention pooling and a single output.

Inputs have shape ``[position, feature, window]``, which keeps each gate's values contiguous. Both
directions run in the same loop, along an extra axis after the position.
"""

import numpy as np

from cuadre.llm.training import Weights, sigmoid, softmax


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    return {
        "from_input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "from_state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.3, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one logit per window. ``mask[position, window]`` is false for padding."""
    states = _concat_directions(_forward_pass(weights, _stack_directions(inputs), mask))
    return (
        weights["output"] @ _attention_pool(weights, states, mask)[1]
        + weights["output_bias"]
    )


def gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, targets: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean logistic loss with respect to the weights and inputs."""
    stacked_inputs = _stack_directions(inputs)
    tape = []
    states = _concat_directions(_forward_pass(weights, stacked_inputs, mask, tape))
    attention, pooled = _attention_pool(weights, states, mask)
    d_logits = (
        sigmoid(weights["output"] @ pooled + weights["output_bias"]) - targets
    ) / len(targets)

    d_pooled = weights["output"][:, None] * d_logits
    d_attention_scores = attention * ((states - pooled) * d_pooled).sum(1)
    d_states = attention[:, None] * d_pooled
    d_states += d_attention_scores[:, None] * weights["attention"][:, None]
    d_forward, d_backward = np.split(d_states, 2, axis=1)
    d_input_proj, d_state_proj = _backprop_through_time(
        weights, tape, np.stack([d_forward, d_backward[::-1]], 1)
    )

    prev_states = np.stack([step[0] for step in tape])
    d_inputs = weights["from_input"].swapaxes(1, 2) @ d_input_proj
    return {
        "from_input": (d_input_proj @ stacked_inputs.swapaxes(2, 3)).sum(0),
        "from_state": (d_state_proj @ prev_states.swapaxes(2, 3)).sum(0),
        "gate_bias": d_input_proj.sum((0, 3))[..., None],
        "attention": (states * d_attention_scores[:, None]).sum((0, 2)),
        "output": pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_directions(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], 1)


def _concat_directions(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states[:, 0], states[::-1, 1]], 1)


def _forward_pass(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden state after each position, saving activations to ``tape`` for backprop.

    Padded positions leave the state unchanged, so their values affect neither output nor gradient.
    """
    hidden_size = weights["from_state"].shape[2]
    states = np.empty((len(inputs), 2, hidden_size, inputs.shape[3]), inputs.dtype)
    state = np.zeros_like(states[0])
    for position, (step_input, is_padding) in enumerate(
        zip(inputs, _stack_directions(~mask[:, None]))
    ):
        input_proj = weights["from_input"] @ step_input + weights["gate_bias"]
        state_proj = weights["from_state"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        recurrent_term = state_proj[:, -hidden_size:]
        update = np.maximum(update, is_padding)
        candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
        if tape is not None:
            tape.append((state, reset, update, recurrent_term, candidate))
        states[position] = state = update * state + (1 - update) * candidate
    return states


def _backprop_through_time(
    weights: Weights, tape: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate state gradients through time to each gate's input and state projections."""
    d_input_proj, d_state_proj, d_carry = [], [], 0
    for (state, reset, update, recurrent_term, candidate), d_state in zip(
        tape[::-1], d_states[::-1]
    ):
        d_state = d_state + d_carry
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_update = d_state * (state - candidate) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate], 1))
        d_state_proj.append(np.concatenate([d_reset, d_update, d_candidate * reset], 1))
        d_carry = (
            d_state * update + weights["from_state"].swapaxes(1, 2) @ d_state_proj[-1]
        )
    return np.stack(d_input_proj[::-1]), np.stack(d_state_proj[::-1])


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    attention = softmax(np.where(mask, weights["attention"] @ states, -np.inf), axis=0)
    return attention, np.einsum("pw,phw->hw", attention, states)
