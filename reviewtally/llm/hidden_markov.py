"""A hidden Markov model over integer symbols, with distributed Baum-Welch training (Rabiner, 1989)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_range_ids,
    expand_ranges,
)
from reviewtally.llm.texts import Texts, slices

SYMBOL_DTYPE = np.dtype("<u2")

# Emissions are smoothed toward the global frequencies, with a fixed pseudocount plus a fraction of the state's count.
_PRIOR_TOKENS = 2_000
_PRIOR_SHARE = 0.02


class Sequences(NamedTuple):
    """Sequences packed in time-major order, longest first. Time step `t` is `symbols[steps[t]:steps[t + 1]]`."""

    symbols: np.ndarray
    steps: list[int]
    sequence: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> "Sequences":
        lengths = np.diff(offsets)
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        step_offsets = lengths_to_offsets(batch_sizes)
        sequence_ids = np.argsort(-lengths, kind="stable")[
            expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        return cls(
            symbols[offsets[sequence_ids] + offsets_to_range_ids(step_offsets)].astype(
                np.intp
            ),
            step_offsets.tolist(),
            sequence_ids,
        )


class HiddenMarkov(NamedTuple):
    """Probabilities or expected counts: `start[state]`, `transition[state, next]` and `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each concatenated sequence, marginalized over all state paths."""
        sequences = Sequences.of(symbols, offsets)
        scales = np.concatenate([scale for _, _, scale in self._forward(sequences)])
        return np.bincount(sequences.sequence, np.log10(scales), len(offsets) - 1)

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> "HiddenMarkov":
        """Compute expected start, transition and emission counts with the forward-backward algorithm."""
        sequences = Sequences.of(symbols, offsets)
        forward = list(self._forward(sequences))
        transition_sums = np.zeros(self.transition.shape)
        posterior = np.empty((len(self.start), len(symbols)), self.start.dtype)
        backward_message = posterior[:, :0]
        for start, end in zip(sequences.steps[-2::-1], sequences.steps[::-1]):
            alpha, emission_probs, scale = forward.pop()
            continuing = slice(backward_message.shape[1])
            beta = self.transition @ backward_message
            transition_sums += alpha[:, continuing] @ backward_message.T
            alpha[:, continuing] *= beta
            posterior[:, start:end] = alpha
            emission_probs[:, continuing] *= beta
            backward_message = np.divide(emission_probs, scale, out=emission_probs)
        emission_counts = np.transpose(
            [
                np.bincount(sequences.symbols, state_probs, len(self.emission))
                for state_probs in posterior
            ]
        )
        return HiddenMarkov(
            posterior[:, : sequences.steps[1]].sum(axis=1),
            transition_sums * self.transition,
            emission_counts,
        )

    def _forward(
        self, sequences: Sequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the normalized forward probabilities, emission probabilities and scaling factors per time step.

        States are rows and sequences are columns, so NumPy's inner loops run over the longer axis.
        """
        predicted = self.start[:, None]
        ones = np.ones_like(self.start)
        for start, end in zip(sequences.steps, sequences.steps[1:]):
            emission_probs = self.emission.take(
                sequences.symbols[start:end], axis=0
            ).T.copy()
            alpha = emission_probs * predicted[:, : end - start]
            scale = ones.dot(alpha)
            alpha /= scale
            predicted = self.transition.T.dot(alpha)
            yield alpha, emission_probs, scale


def initial_model(frequencies: np.ndarray, n_states: int) -> HiddenMarkov:
    """Initialize a model with strong self-transitions and randomly perturbed emissions, so that states specialize."""
    emission = frequencies[:, None] * np.random.default_rng(0).lognormal(
        0, 0.5, (len(frequencies), n_states)
    )
    transition = 0.98 * np.eye(n_states) + 0.02 / n_states
    return HiddenMarkov(
        np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
    )


def baum_welch_pass(
    sequences: DataFrame, model: HiddenMarkov, segment_length: int
) -> HiddenMarkov:
    """Run one Baum-Welch iteration over `symbols`, a binary column of non-empty `SYMBOL_DTYPE` arrays.

    Long sequences are split into consecutive segments of `segment_length` symbols and processed as a batch. Each
    task computes partial counts and Spark aggregates them, so the driver collects only one model-sized table.
    """
    n_states = len(model.start)
    state_columns = [f"state_{i}" for i in range(n_states)]
    shape = (1 + n_states + len(model.emission), n_states)
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(
        [param.astype(np.float32) for param in model]
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in slices(batches, 2**19, "symbols"):
            data, offsets = Texts.of(batch["symbols"])
            symbols = data.view(SYMBOL_DTYPE)
            offsets = offsets // SYMBOL_DTYPE.itemsize
            n_segments = -(-np.diff(offsets) // segment_length)
            segment_starts = np.repeat(
                offsets[:-1], n_segments
            ) + segment_length * expand_ranges(np.zeros_like(n_segments), n_segments)
            totals += np.vstack(
                HiddenMarkov(*broadcast_model.value).expected_counts(
                    symbols, np.append(segment_starts, len(symbols))
                )
            )
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(totals[nonzero_rows].T)],
            names=["entry", *state_columns],
        )

    partial_counts = sequences.select("symbols").mapInArrow(
        compute_partial_counts,
        ", ".join(["entry long", *(f"{s} double" for s in state_columns)]),
    )
    entries, *sums = (
        partial_counts.groupBy("entry")
        .agg(*map(F.sum, state_columns))
        .toArrow()
        .columns
    )
    broadcast_model.destroy()
    counts = np.zeros(shape)
    counts[entries.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return _estimate_model(
        HiddenMarkov(counts[0], counts[1 : 1 + n_states], counts[1 + n_states :])
    )


def _estimate_model(counts: HiddenMarkov) -> HiddenMarkov:
    """Normalize expected counts into probabilities, smoothing them so that no text has zero probability."""
    start = counts.start + 0.1
    transition = counts.transition + 0.1
    symbol_counts = counts.emission.sum(axis=1) + 1
    prior = _PRIOR_TOKENS + _PRIOR_SHARE * counts.emission.sum(axis=0)
    emission = counts.emission + np.outer(symbol_counts / symbol_counts.sum(), prior)
    return HiddenMarkov(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )
