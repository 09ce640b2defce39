"""A small character-level bidirectional LSTM with CRF transitions (BiLSTM-CRF), in NumPy.

To make it cheap enough to run on every character of a corpus, gates are piecewise linear and cell state clipping
replaces tanh. Arrays have shape (step, ..., batch), with one text window per batch element, so each time step is a
single matrix multiplication.
"""

import string
from dataclasses import dataclass

import numpy as np

OUTSIDE_TAG = 0
# The vocabulary is the ASCII characters, followed by these classes for non-ASCII characters, then padding.
_UPPER, _LETTER, _OTHER, PADDING = range(128, 132)
_SYMBOLS = np.array(
    [
        (
            code
            if code < 128
            else (
                _UPPER
                if chr(code).isupper()
                else _LETTER if chr(code).isalpha() else _OTHER
            )
        )
        for code in range(2**16)
    ],
    dtype=np.uint8,
)
# A lookup uses 12 bytes per character, so long texts are encoded in chunks.
_LOOKUP_CHARS = 2**18
_HIDDEN, _EMBEDDING = 12, 10
_ZERO, _ONE = np.float32(0), np.float32(1)
_BATCH = 64
_LEARNING_RATE = 0.03
_MAX_GRADIENT_NORM = 5.0


def encode_chars(text: str) -> np.ndarray:
    """Map each code point to its symbol id in the tagger's vocabulary."""
    chunks = (
        text[i : i + _LOOKUP_CHARS].encode("utf-32-le")
        for i in range(0, len(text) + 1, _LOOKUP_CHARS)
    )
    return np.concatenate(
        [_SYMBOLS.take(np.frombuffer(chunk, np.int32), mode="clip") for chunk in chunks]
    )


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


@dataclass
class CharTagger:
    """BiLSTM-CRF weights. ``cells`` maps each direction's previous hidden state, input and bias to its four gates."""

    embedding: np.ndarray
    cells: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, num_tags: int, rng: np.random.Generator) -> "CharTagger":
        """Initialize a tagger with small random weights, gate biases near 0.5 and a higher forget gate bias."""
        cells = rng.normal(0, 0.1, (2, 4 * _HIDDEN, _HIDDEN + _EMBEDDING + 1))
        cells[:, :, -1] = np.repeat([0.5, 0.8, 0.6, 0.0], _HIDDEN)
        embedding = rng.normal(0, 0.2, (_EMBEDDING, PADDING + 1))
        # Characters of the same class start with similar embeddings, so training generalizes to the rarer ones.
        alphanumerics = (
            string.digits + string.ascii_uppercase + string.ascii_lowercase
        ).encode()
        char_classes = bytes(range(128)).translate(
            bytes.maketrans(alphanumerics, b"0" * 10 + b"A" * 26 + b"a" * 26)
        )
        embedding += rng.normal(0, 0.8, embedding.shape)[
            :, [*char_classes, ord("A"), ord("a"), _OTHER, PADDING]
        ]
        weights = (
            embedding,
            cells,
            rng.normal(0, 0.5, (2, num_tags, _HIDDEN)),
            3 * np.eye(num_tags) - 3,
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores (step, tag, batch) for symbols (step, batch).

        Padding resets the state and scores 0. If ``cache`` is given, activations are appended for backpropagation.
        """
        steps, batch_size = symbols.shape
        dtype = self.cells.dtype
        embedded = self.embedding.take(symbols, axis=1)
        is_text = _stack_bidirectional(symbols != PADDING)[:, :, None].astype(dtype)
        stacked = np.zeros((2, self.cells.shape[2], batch_size), dtype)
        gates = np.empty((2, 4 * _HIDDEN, batch_size), dtype)
        stacked[:, -1] = 1
        hidden = stacked[:, :_HIDDEN]
        inputs = stacked[:, _HIDDEN:-1]
        cell = np.zeros((2, _HIDDEN, batch_size), dtype)
        (input_gate, forget_gate, output_gate, candidate), sigmoid_gates = (
            np.split(gates, 4, axis=1),
            gates[:, : 3 * _HIDDEN],
        )
        scores = np.empty((steps, 2, self.readout.shape[1], batch_size), dtype)
        for step in range(steps):
            inputs[0], inputs[1] = embedded[:, step], embedded[:, -1 - step]
            np.matmul(self.cells, stacked, out=gates)
            sigmoid_gates.clip(_ZERO, _ONE, out=sigmoid_gates)
            candidate.clip(-_ONE, _ONE, out=candidate)
            cell *= forget_gate
            cell += input_gate * candidate
            cell.clip(-_ONE, _ONE, out=cell)
            cell *= is_text[step]
            if cache is not None:
                cache.append((stacked.copy(), gates.copy(), cell.copy()))
            np.multiply(output_gate, cell, out=hidden)
            np.matmul(self.readout, hidden, out=scores[step])
        return scores[:, 0] + scores[::-1, 1]

    def best_tags(self, emissions: np.ndarray, is_text: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags (step, batch) using Viterbi decoding. Padding gets ``OUTSIDE_TAG``."""
        emissions = emissions.copy()
        emissions[:, 1:] -= np.float32(1e4) * ~is_text[:, None]
        for step in range(1, len(emissions)):
            emissions[step] += (
                emissions[step - 1][:, None] + self.transitions[:, :, None]
            ).max(axis=0)
        tags = np.empty(is_text.shape, dtype=np.int8)
        tags[-1] = emissions[-1].argmax(axis=0)
        for step in range(len(emissions) - 2, -1, -1):
            tags[step] = (emissions[step] + self.transitions[:, tags[step + 1]]).argmax(
                axis=0
            )
        return tags

    def _crf_loss(
        self, emissions: np.ndarray, tags: np.ndarray, is_text: np.ndarray
    ) -> tuple:
        """Return the negative log-likelihood of ``tags`` and its gradients for the emissions and transitions."""
        emissions = emissions - emissions.max(axis=1, keepdims=True)
        unary = np.exp(emissions, dtype=float)
        pairwise = np.exp(self.transitions, dtype=float)
        unary[:, 1:] *= is_text[:, None]
        alpha = unary.copy()
        beta = np.ones_like(unary)
        scales = np.empty((len(unary), 1, unary.shape[2]))
        for step in range(len(unary)):
            if step:
                alpha[step] *= pairwise.T @ alpha[step - 1]
            scales[step] = alpha[step].sum(axis=0)
            alpha[step] /= scales[step]
        unary /= scales
        for step in range(len(unary) - 2, -1, -1):
            beta[step] = pairwise @ (unary[step + 1] * beta[step + 1])
        one_hot = (tags[:, None] == np.arange(len(pairwise))[:, None]).astype(float)
        observed_transitions = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
        expected_transitions = pairwise * (alpha[:-1] @ (unary * beta)[1:].mT).sum(
            axis=0
        )
        loss = (
            np.log(scales).sum()
            - (one_hot * emissions).sum()
            - (observed_transitions * self.transitions).sum()
        )
        return (
            loss,
            (alpha * beta - one_hot).astype(emissions.dtype),
            expected_transitions - observed_transitions,
        )

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the total batch loss and each weight array's gradient, using backpropagation through time."""
        cache, is_text = [], symbols != PADDING
        loss, grad_scores, grad_transitions = self._crf_loss(
            self.emissions(symbols, cache), tags, is_text
        )
        stacked, gates, cell = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        prev_cell = np.concatenate([np.zeros_like(cell[:1]), cell[:-1]])
        gate_unclipped = np.abs(gates) < 1
        gate_unclipped[:, :, : 3 * _HIDDEN] &= gates[:, :, : 3 * _HIDDEN] > 0
        grad_gates = (
            np.concatenate([candidate, prev_cell, cell, input_gate], axis=2)
            * gate_unclipped
        )
        cell_unclipped = (
            (np.abs(cell) < 1) & _stack_bidirectional(is_text)[:, :, None]
        ).astype(cell.dtype)

        grad_scores = _stack_bidirectional(grad_scores)
        grad_hidden = self.readout.mT @ grad_scores
        recurrent_weights = self.cells[:, :, :_HIDDEN].mT.copy()
        grad_hidden_next, grad_cell = 0, 0
        for step in range(len(symbols) - 1, -1, -1):
            grad_output = grad_hidden[step] + grad_hidden_next
            grad_cell = (grad_cell + grad_output * output_gate[step]) * cell_unclipped[
                step
            ]
            grad_gates[step] *= np.concatenate(
                [grad_cell, grad_cell, grad_output, grad_cell], axis=1
            )
            grad_hidden_next = recurrent_weights @ grad_gates[step]
            grad_cell = grad_cell * forget_gate[step]

        grad_inputs = self.cells[:, :, _HIDDEN:-1].mT @ grad_gates
        grad_inputs = (grad_inputs[:, 0] + grad_inputs[::-1, 1]).swapaxes(0, 1)
        grad_embedding = np.array(
            [
                np.bincount(symbols.ravel(), row.ravel(), PADDING + 1)
                for row in grad_inputs
            ]
        )
        grad_readout = (grad_scores @ (output_gate * cell).mT).sum(axis=0)
        return loss, [
            grad_embedding,
            (grad_gates @ stacked.mT).sum(axis=0),
            grad_readout,
            grad_transitions,
        ]

    def _mistakes(self, symbols: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """Return the indices of passages whose predicted tags differ from ``tags``."""
        batches = np.array_split(
            np.arange(symbols.shape[1]), symbols.shape[1] // 1000 + 1
        )
        decoded = (
            self.best_tags(
                self.emissions(symbols[:, batch]), symbols[:, batch] != PADDING
            )
            for batch in batches
        )
        return np.flatnonzero(
            (np.concatenate(list(decoded), axis=1) != tags).any(axis=0)
        )

    def fit(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        num_updates: int,
        rng: np.random.Generator,
    ) -> "CharTagger":
        """Train on passages of shape (step, passage) using Adam, with a learning rate that decays to zero.

        Later batches oversample mistagged passages (hard example mining), since rare errors add up over a corpus.
        """
        weights = [self.embedding, self.cells, self.readout, self.transitions]
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        hard_examples = np.empty(0, dtype=int)
        for update in range(1, num_updates + 1):
            if update in (num_updates * tenths // 10 for tenths in (3, 5, 7)):
                hard_examples = np.append(hard_examples, self._mistakes(symbols, tags))
            batch = rng.integers(symbols.shape[1], size=_BATCH)
            if len(hard_examples):
                batch[: _BATCH // 4] = rng.choice(hard_examples, _BATCH // 4)
            gradients = self.loss_and_gradients(symbols[:, batch], tags[:, batch])[1]
            norm = np.sqrt(
                sum(np.square(gradient, dtype=float).sum() for gradient in gradients)
            )
            scale = 1 / max(_BATCH, norm / _MAX_GRADIENT_NORM)
            learning_rate = _LEARNING_RATE * min(
                update / 30, 1, 2 * (1 - update / num_updates)
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (scale * gradient - first_moment)
                second_moment += 0.02 * ((scale * gradient) ** 2 - second_moment)
                weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        return self
