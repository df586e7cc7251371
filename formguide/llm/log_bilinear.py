"""A log-bilinear trigram model trained by noise-contrastive estimation (NCE), following Mnih and Teh (2012).

The two previous words predict a vector. A word's score is the dot product of that vector and its embedding, plus
a bias and its unigram log probability. Word ids are assigned by descending frequency after two special ids.

The softmax is class-factored, following Baltescu and Blunsom (2015): it predicts a range of consecutive ids, then
a word within it. Exact normalisation thus takes about 2 sqrt(V) terms per token, for any number of contexts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np

END = 0
RARE = 1

_STEP_TOKENS = 4_096
_TOKENS_PER_NOISE_DRAW = 64
_NORMALISER_BLOCK = 1_024
_PADDING = -1


@dataclass(frozen=True)
class ModelSettings:
    """Model dimensions and training hyperparameters.

    Each word seen at least ``min_context_count`` times gets its own context embedding, so the model grows with the
    corpus. Other words, including unseen ones, are hashed into ``context_buckets`` additional embeddings.
    """

    output_words: int = 32_768
    min_context_count: int = 5
    context_buckets: int = 16_384
    dimensions: int = 16
    noise_words: int = 16
    learning_rate: float = 0.1
    epochs: int = 1


class LogBilinear:
    """A log-bilinear trigram language model with a class-factored softmax.

    ``weights`` holds the output embeddings (words, then classes), the context embeddings and the projection
    matrix (``mixer``). Supplied weights are used in place, without copying.
    """

    def __init__(
        self,
        settings: ModelSettings,
        unigram: np.ndarray,
        n_contexts: int,
        weights: list[np.ndarray] | None = None,
    ):
        self.settings, self.unigram = settings, unigram
        self._class_size = math.isqrt(len(unigram) - 1) + 1
        self._class_shares = np.add.reduceat(
            unigram, np.arange(0, len(unigram), self._class_size)
        )
        self._classes = len(unigram) + np.arange(len(self._class_shares))
        dim = settings.dimensions
        shapes = [
            (len(unigram) + len(self._classes), dim + 1),
            (n_contexts, dim),
            (2 * dim, dim),
        ]
        self.weights = (
            [np.zeros(shape, np.float32) for shape in shapes]
            if weights is None
            else weights
        )
        self.outputs, self.contexts, self.mixer = self.weights
        if weights is None:
            # Randomly initialise only frequently updated embeddings; the others would retain the initial noise.
            frequent_rows = np.append(np.arange(self._class_size), self._classes)
            self.outputs[frequent_rows, :-1] = np.random.RandomState(0).normal(
                0, 0.1, (len(frequent_rows), dim)
            )
            self.mixer[:] = np.tile(np.eye(dim), (2, 1))
        self._squares = [np.ones(n_rows, np.float32) for n_rows, _ in shapes]

    @staticmethod
    def histories(context_ids: np.ndarray) -> np.ndarray:
        """Return the two context ids preceding each token of complete texts. END also pads the start of each text."""
        previous = np.roll(context_ids, 1)
        return np.stack(
            [np.where(previous == END, END, np.roll(previous, 1)), previous], axis=1
        )

    def train(
        self, histories: np.ndarray, ids: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Adagrad pass, contrasting each token's class and word with unigram noise samples."""
        class_samples, *word_samples = (
            self._draw(*softmax, rng) for softmax in self._choices(ids)
        )
        stride = _STEP_TOKENS // _TOKENS_PER_NOISE_DRAW
        levels = []
        for samples in (
            class_samples,
            [np.concatenate(parts) for parts in zip(*word_samples)],
        ):
            order = rng.permutation(len(samples[0]))
            levels.append(
                zip(
                    *[
                        np.split(part[order], range(stride, len(order), stride))
                        for part in samples
                    ]
                )
            )
        for tokens, targets, noise in filter(
            None, chain.from_iterable(zip_longest(*levels))
        ):
            self._step(
                histories.take(tokens.ravel(), axis=0),
                targets.ravel(),
                noise,
                tokens != _PADDING,
            )

    def log_probabilities(self, histories: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the exactly normalised natural log probability of each token given its history."""
        log_probs = np.zeros(len(ids))
        for tokens, targets, output_rows, priors in self._choices(ids):
            embeddings = self.outputs[output_rows]
            embeddings[:, -1] += np.log(priors)
            for start in range(0, len(tokens), _NORMALISER_BLOCK):
                block = slice(start, start + _NORMALISER_BLOCK)
                _, predicted = self._predict(histories.take(tokens[block], axis=0))
                scores = embeddings @ predicted.T
                scores -= scores.max(axis=0)
                target_scores = scores[targets[block], np.arange(len(predicted))]
                log_probs[tokens[block]] += target_scores - np.log(
                    np.exp(scores, out=scores).sum(axis=0)
                )
        return log_probs

    def _choices(
        self, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (token indices, targets, output rows, priors) for the class softmax, then each within-class softmax."""
        classes, index_in_class = np.divmod(ids, self._class_size)
        yield np.arange(len(ids)), classes, self._classes, self._class_shares
        for i, tokens in enumerate(
            np.split(
                np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))
            )
        ):
            if len(tokens):
                word_ids = np.arange(
                    i * self._class_size,
                    min((i + 1) * self._class_size, len(self.unigram)),
                )
                yield tokens, index_in_class[tokens], word_ids, self.unigram[
                    word_ids
                ] / self._class_shares[i]

    def _draw(
        self,
        tokens: np.ndarray,
        targets: np.ndarray,
        output_rows: np.ndarray,
        priors: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one softmax's shuffled token groups (the last padded), their target rows and per-group noise."""
        padding = np.full(-len(tokens) % _TOKENS_PER_NOISE_DRAW, _PADDING)
        order = np.append(rng.permutation(len(tokens)), padding).reshape(
            -1, _TOKENS_PER_NOISE_DRAW
        )
        noise = rng.choice(
            output_rows, (len(order), self.settings.noise_words), p=priors
        )
        return (
            np.where(order == _PADDING, _PADDING, tokens[order]),
            output_rows[targets[order]],
            noise,
        )

    def _predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predicted vectors with a trailing 1 for the bias."""
        inputs = self.contexts.take(histories, axis=0).reshape(len(histories), -1)
        predicted = np.ones((len(histories), self.outputs.shape[1]), np.float32)
        predicted[:, :-1] = inputs @ self.mixer
        return inputs, predicted

    def _step(
        self,
        histories: np.ndarray,
        ids: np.ndarray,
        noise: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        inputs, predicted = self._predict(histories)
        dim = predicted.shape[1]
        grouped = predicted.reshape(len(noise), -1, dim)
        positives = self.outputs.take(ids, axis=0)
        negatives = self.outputs.take(noise, axis=0)
        grad_pos = (
            (1 - self._chance_of_real(np.einsum("ij,ij->i", predicted, positives)))
            * mask.ravel()
        )[:, None]
        grad_neg = (
            -self._chance_of_real(grouped @ negatives.transpose(0, 2, 1))
            * mask[:, :, None]
        )

        grad_predicted = (
            grad_pos * positives + (grad_neg @ negatives).reshape(-1, dim)
        )[:, :-1]
        grad_outputs = np.concatenate(
            [
                grad_pos * predicted,
                (grad_neg.transpose(0, 2, 1) @ grouped).reshape(-1, dim),
            ]
        )
        grad_contexts = (grad_predicted @ self.mixer.T).reshape(-1, dim - 1)
        updates = [
            (self.outputs, np.concatenate([ids, noise.ravel()]), grad_outputs),
            (self.contexts, histories.ravel(), grad_contexts),
            (
                self.mixer,
                np.arange(len(self.mixer)),
                inputs.T @ grad_predicted / _TOKENS_PER_NOISE_DRAW,
            ),
        ]
        for accumulator, (table, rows, gradients) in zip(self._squares, updates):
            rows, grad_sums = _sum_by_row(rows, gradients)
            accumulator[rows] += (
                np.einsum("ij,ij->i", grad_sums, grad_sums) / grad_sums.shape[1]
            )
            table[rows] += (
                grad_sums
                * (self.settings.learning_rate / np.sqrt(accumulator[rows]))[:, None]
            )

    def _chance_of_real(self, scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (scores - np.float32(np.log(self.settings.noise_words))) / 2
        )


def _sum_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    return unique_rows, np.stack(
        [np.bincount(inverse, column) for column in gradients.T],
        axis=1,
        dtype=np.float32,
    )
