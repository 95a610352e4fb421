"""A bidirectional LSTM that labels a page's sequence of blocks as article content or boilerplate.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
Each block is represented by the sum of its tag path embeddings, the mean of its hashed word embeddings, and a
few numeric text and container features. Embeddings are zero-initialized, so unseen names contribute nothing.
"""

import zlib
from collections import Counter
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import hash_words, ranges
from smeltery.llm.descent import Adam, logistic
from smeltery.llm.html.blocks import Block, Element

PATH_SLOTS, PATH_WIDTH = 1 << 15, 12
WORD_SLOTS, WORD_WIDTH = 1 << 10, 4
MEASURES, HIDDEN = 7, 24

# Down-weight words early in training to discourage overfitting to a single site's vocabulary.
_WORD_SCALE = 0.1


class EmbeddingBags(NamedTuple):
    """The embedding table indices and weights that make up each block's weighted sum."""

    blocks: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def sums(self, table: np.ndarray, num_blocks: int) -> np.ndarray:
        return np.array(
            [
                np.bincount(self.blocks, row[self.slots] * self.weights, num_blocks)
                for row in table
            ]
        ).T

    def gradient(self, grad_sums: np.ndarray, num_slots: int) -> np.ndarray:
        rows = [
            np.bincount(self.slots, column[self.blocks] * self.weights, num_slots)
            for column in grad_sums.T
        ]
        return np.array(rows, np.float32)


class Batch:
    """The flattened blocks of several pages. Step ``t`` of a direction indexes each page's ``t``-th block in that order."""

    def __init__(self, pages: Sequence[Sequence[Block]]):
        blocks = list(chain.from_iterable(pages))
        self.size = len(blocks)

        path_keys = [(block.path, block.leaf) for block in blocks]
        slots_by_path = {key: _hash_path_features(*key) for key in set(path_keys)}
        block_indices, _ = ranges(
            np.array([len(slots_by_path[key]) for key in path_keys])
        )
        self.paths = EmbeddingBags(
            block_indices,
            np.concatenate([slots_by_path[key] for key in path_keys]),
            np.ones(len(block_indices)),
        )

        words = hash_words(pa.array([block.text for block in blocks]))
        word_counts = np.diff(words.bounds)
        block_indices = np.repeat(np.arange(self.size), word_counts)
        self.words = EmbeddingBags(
            block_indices,
            (words.hashes % WORD_SLOTS).astype(np.int64),
            _WORD_SCALE / word_counts[block_indices],
        )

        text_features = [
            (block.link_share, block.text[-1] in ".!?。", "©" in block.text)
            for block in blocks
        ]
        container_features = list(chain.from_iterable(map(_container_features, pages)))
        self.measures = np.column_stack(
            [np.tanh(np.log1p(word_counts) - 2.5), text_features, container_features]
        )

        # Sort pages by descending length, so the active pages at each step are a prefix of the previous step's.
        lengths = np.array([len(page) for page in pages])
        order = np.argsort(-lengths, kind="stable")
        ends, lengths = np.cumsum(lengths)[order], lengths[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        self.directions = (
            [
                ends[:count] - lengths[:count] + step
                for step, count in enumerate(active_counts)
            ],
            [ends[:count] - 1 - step for step, count in enumerate(active_counts)],
        )


class BlockLabeller:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        input_size = PATH_WIDTH + WORD_WIDTH + MEASURES + 1
        self.path_table = np.zeros((PATH_WIDTH, PATH_SLOTS), np.float32)
        self.word_table = np.zeros((WORD_WIDTH, WORD_SLOTS), np.float32)
        self.gates = rng.normal(
            0, (input_size + HIDDEN) ** -0.5, (2, input_size + HIDDEN, 4 * HIDDEN)
        )
        self.output = rng.normal(0, 0.2, 2 * HIDDEN + input_size)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.path_table, self.word_table, self.gates, self.output]

    def probabilities(self, pages: Sequence[Sequence[Block]]) -> np.ndarray:
        """Return the probability that each block is article content, flattened in page order."""
        return self._forward(Batch(pages))[0] if any(pages) else np.zeros(0)

    def fit(
        self,
        examples: Sequence[tuple[Sequence[Block], Sequence[float]]],
        steps: int,
        seed: int = 0,
    ) -> None:
        """Train on pages with one label per block: 1 for article content, 0 for boilerplate, NaN if unlabelled."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.parameters, rate=0)
        for step in range(steps):
            pages, labels = zip(
                *(examples[i] for i in rng.integers(len(examples), size=24))
            )
            optimizer.rate = 0.03 * (1 - step / steps)
            optimizer.step(self.gradients(Batch(pages), np.concatenate(labels)))

    def gradients(self, batch: Batch, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the summed cross-entropy loss, in the same order as ``parameters``."""
        probs, features, caches = self._forward(batch)
        errors = np.nan_to_num(probs - labels)
        *grad_states, grad_inputs = np.split(
            np.outer(errors, self.output), [HIDDEN, 2 * HIDDEN], axis=1
        )
        grad_weights = [
            _rnn_backward(*args, grad_inputs)
            for args in zip(self.gates, batch.directions, caches, grad_states)
        ]
        return [
            batch.paths.gradient(grad_inputs[:, :PATH_WIDTH], PATH_SLOTS),
            batch.words.gradient(
                grad_inputs[:, PATH_WIDTH : PATH_WIDTH + WORD_WIDTH], WORD_SLOTS
            ),
            np.array(grad_weights),
            errors @ features,
        ]

    def _forward(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, tuple]:
        embeddings = [
            batch.paths.sums(self.path_table, batch.size),
            batch.words.sums(self.word_table, batch.size),
        ]
        inputs = np.column_stack([*embeddings, batch.measures, np.ones(batch.size)])
        states, caches = zip(
            *(
                _rnn_forward(weights, steps, inputs)
                for weights, steps in zip(self.gates, batch.directions)
            )
        )
        features = np.hstack([*states, inputs])
        return logistic(features @ self.output), features, caches


def _container_features(page: Sequence[Block]) -> list[tuple[float, bool, bool]]:
    """Return, per block, its container's share of the text and whether it contains an ``h1`` or the previous block."""
    text_lengths = Counter()
    title_containers = {block.container for block in page if block.leaf == "h1"}
    for block in page:
        text_lengths[block.container] += len(block.text)
    total = text_lengths.total()
    containers = [block.container for block in page]
    return [
        (text_lengths[curr] / total, curr in title_containers, curr == prev)
        for prev, curr in pairwise([None, *containers])
    ]


def _hash_path_features(path: tuple[Element, ...], leaf: str) -> np.ndarray:
    features = {
        f"leaf {leaf}",
        *(f"in {element.tag}" for element in path),
        *(name for element in path for name in element.names),
    }
    return np.array(
        sorted(zlib.crc32(feature.encode()) % PATH_SLOTS for feature in features)
    )


def _rnn_forward(
    weights: np.ndarray, steps: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Run the LSTM in one direction. Return each block's hidden state and the cached activations of each step."""
    states = np.zeros((len(inputs), HIDDEN))
    cache = []
    state = cell = np.zeros((len(steps[0]), HIDDEN))
    for blocks in steps:
        step_input = np.hstack([inputs[blocks], state[: len(blocks)]])
        prev_cell = cell[: len(blocks)]
        preactivations = (step_input @ weights).reshape(-1, 4, HIDDEN).swapaxes(0, 1)
        (input_gate, forget_gate, output_gate), candidate = logistic(
            preactivations[:3]
        ), np.tanh(preactivations[3])
        cell = forget_gate * prev_cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        states[blocks] = state = output_gate * cell_tanh
        cache.append(
            (
                step_input,
                prev_cell,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                cell_tanh,
            )
        )
    return states, cache


def _rnn_backward(
    weights: np.ndarray,
    steps: list[np.ndarray],
    cache: list[tuple],
    grad_states: np.ndarray,
    grad_inputs: np.ndarray,
) -> np.ndarray:
    """Backpropagate through one direction. Return the gate weight gradient and accumulate into ``grad_inputs``."""
    grad_weights = np.zeros_like(weights)
    grad_next_state, grad_next_cell = np.zeros((2, len(steps[0]), HIDDEN))
    for blocks, (
        step_input,
        prev_cell,
        input_gate,
        forget_gate,
        output_gate,
        candidate,
        cell_tanh,
    ) in zip(reversed(steps), reversed(cache)):
        grad_state = grad_states[blocks] + grad_next_state[: len(blocks)]
        grad_cell = (
            grad_state * output_gate * (1 - cell_tanh**2)
            + grad_next_cell[: len(blocks)]
        )
        grad_preactivations = np.hstack(
            [
                grad_cell * candidate * input_gate * (1 - input_gate),
                grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                grad_state * cell_tanh * output_gate * (1 - output_gate),
                grad_cell * input_gate * (1 - candidate**2),
            ]
        )
        grad_weights += step_input.T @ grad_preactivations
        grad_step_input = grad_preactivations @ weights.T
        grad_inputs[blocks] += grad_step_input[:, :-HIDDEN]
        grad_next_state[: len(blocks)], grad_next_cell[: len(blocks)] = (
            grad_step_input[:, -HIDDEN:],
            grad_cell * forget_gate,
        )
    return grad_weights
