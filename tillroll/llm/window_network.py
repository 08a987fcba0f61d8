"""A small network that predicts a masked token's class from the classes on both sides of it.

The neighbours' embeddings are concatenated and pass through one tanh layer. The output is a two-level softmax, first
over groups of classes and then within the true group, so it costs two small products instead of one large one.
Activations are laid out with one column per token, which lets NumPy reduce over classes quickly.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import prod

import numpy as np

from tillroll.llm.spans import parent_indices

N_GROUPS = 32
GROUP_SIZE = 32
N_CLASSES = N_GROUPS * GROUP_SIZE
# The class of the positions before the start and after the end of a text.
PAD_CLASS = N_CLASSES


@dataclass(frozen=True)
class NetworkShape:
    """``reach`` tokens are seen on each side."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 32

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        return {
            "embeddings": (N_CLASSES + 1, self.embedding),
            "hidden": (self.hidden, 2 * self.reach * self.embedding),
            "hidden_bias": (self.hidden, 1),
            "groups": (N_GROUPS, self.hidden),
            "group_bias": (N_GROUPS, 1),
            "members": (N_GROUPS, GROUP_SIZE, self.hidden),
            "member_bias": (N_GROUPS, GROUP_SIZE, 1),
        }

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The layers as views of one vector, in which form they are updated, sent and averaged."""
        parts = np.split(
            flat, np.cumsum([prod(shape) for shape in self.layers.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.layers.items(), parts)
        }


@dataclass(frozen=True)
class WindowNetwork:
    shape: NetworkShape
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """A network that ignores the context and predicts each class by its frequency."""
        parameters = np.zeros(sum(map(prod, shape.layers.values())), np.float32)
        layers = shape.views(parameters)
        random = np.random.default_rng(seed)
        layers["embeddings"][:] = random.normal(0, 0.5, layers["embeddings"].shape)
        layers["hidden"][:] = random.normal(
            0, layers["hidden"].shape[1] ** -0.5, layers["hidden"].shape
        )
        counts = np.maximum(class_counts, 1e-9).reshape(N_GROUPS, GROUP_SIZE, 1)
        layers["member_bias"][:] = np.log(counts)
        layers["group_bias"][:] = np.log(counts.sum(axis=1))
        return cls(shape, parameters)

    def contexts(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per token with the classes around it. The token itself is masked by being left out."""
        reach = self.shape.reach
        at = np.arange(len(classes)) + reach * (parent_indices(offsets) + 1)
        padded = np.full(len(classes) + reach * len(offsets), PAD_CLASS, np.int16)
        padded[at] = classes
        return np.column_stack(
            [padded[at + step] for step in range(-reach, reach + 1) if step]
        )

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """The natural logarithm of each class's probability in its context."""
        step = _ForwardPass(self, contexts, classes)
        result = np.empty(len(classes))
        result[step.order] = step.log_probabilities()
        return result

    def gradient(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The gradient of the mean negative log-probability."""
        gradient = np.zeros_like(self.parameters)
        _ForwardPass(self, contexts, classes).backward(self.shape.views(gradient))
        return gradient / len(classes)


class Adam:
    """Updates a parameter vector in place. (Kingma and Ba, 2015.)"""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._n_steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._n_steps += 1
        # The offset keeps the averages of unused parameters from decaying into slow subnormal numbers.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        rate = (
            self._learning_rate
            * (1 - 0.99**self._n_steps) ** 0.5
            / (1 - 0.9**self._n_steps)
        )
        self._parameters -= rate * self._mean / (np.sqrt(self._square) + 1e-6)


class _ForwardPass:
    """The activations for one batch, whose tokens are sorted by group so that each group is one matrix product."""

    def __init__(
        self, network: WindowNetwork, contexts: np.ndarray, classes: np.ndarray
    ):
        self.order = np.argsort(classes, kind="stable")
        self._layers = layers = network.shape.views(network.parameters)
        self._contexts = contexts.take(self.order, axis=0).astype(np.intp)
        self._tokens = np.arange(len(classes))
        self._group, self._member = np.divmod(classes[self.order], GROUP_SIZE)
        bounds = pairwise(
            np.searchsorted(self._group, np.arange(N_GROUPS + 1)).tolist()
        )
        self._runs = [
            (group, slice(start, stop))
            for group, (start, stop) in enumerate(bounds)
            if start < stop
        ]

        self._inputs = (
            layers["embeddings"].take(self._contexts, axis=0).reshape(len(classes), -1)
        )
        self._hidden = np.tanh(
            layers["hidden"] @ self._inputs.T + layers["hidden_bias"]
        )
        self._of_groups = _softmax(
            layers["groups"] @ self._hidden + layers["group_bias"]
        )
        logits = np.empty((GROUP_SIZE, len(classes)), self._hidden.dtype)
        for group, run in self._runs:
            np.add(
                layers["members"][group] @ self._hidden[:, run],
                layers["member_bias"][group],
                out=logits[:, run],
            )
        self._of_members = _softmax(logits)

    def log_probabilities(self) -> np.ndarray:
        of_group = self._of_groups[self._group, self._tokens]
        of_member = self._of_members[self._member, self._tokens]
        return np.log(of_group) + np.log(of_member)

    def backward(self, gradients: dict[str, np.ndarray]) -> None:
        layers = self._layers
        by_group = self._of_groups
        by_member = self._of_members
        by_group[self._group, self._tokens] -= 1
        by_member[self._member, self._tokens] -= 1
        gradients["groups"][:] = by_group @ self._hidden.T
        gradients["group_bias"][:] = by_group.sum(axis=1, keepdims=True)
        by_hidden = layers["groups"].T @ by_group
        for group, run in self._runs:
            gradients["members"][group] = by_member[:, run] @ self._hidden[:, run].T
            gradients["member_bias"][group] = by_member[:, run].sum(
                axis=1, keepdims=True
            )
            by_hidden[:, run] += layers["members"][group].T @ by_member[:, run]

        by_hidden *= 1 - self._hidden * self._hidden
        gradients["hidden"][:] = by_hidden @ self._inputs
        gradients["hidden_bias"][:] = by_hidden.sum(axis=1, keepdims=True)
        neighbours = self._contexts.T.ravel()
        width = layers["embeddings"].shape[1]
        by_input = layers["hidden"].T @ by_hidden
        for column in range(width):
            gradients["embeddings"][:, column] = np.bincount(
                neighbours, by_input[column::width].ravel(), PAD_CLASS + 1
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Over each column, in place. The floor keeps every probability above zero and clear of subnormal numbers."""
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -40, out=logits), out=logits)
    logits /= logits.sum(axis=0)
    return logits
