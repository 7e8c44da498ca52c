"""Compute exact token counts with a finite-state transducer, without materializing tokens.

Texts are split into fixed-size chunks that are processed in parallel. Each chunk yields a *state map* from
every possible entry state to its exit state and emitted token count. Maps compose associatively, so a
prefix scan gives the cumulative count at the end of every chunk (Mytkowicz, Musuvathi
and Schulte, "Data-parallel finite-state machines", ASPLOS 2014).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallywick.llm.count_transducer import (
    END,
    SPECIAL,
    CountTransducer,
    TransducerState,
    get_special_tokens,
)
from tallywick.llm.tasks import lengths_to_offsets, map_texts

# Replaying this many trailing bytes of the previous chunk almost always gives the correct entry state.
_LOOKBACK_BYTES = 24
_CHUNKS_PER_SCAN = 1 << 14
_STATE_MASK = (1 << 32) - 1


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``n_bytes`` and ``n_tokens`` for each input row.

    Counts match the tokenizers library for a byte-level BPE file, with no tokens added at either end;
    a special token appearing in a text counts as one token. Null and empty texts count 0, duplicate rows
    are counted separately, and texts are never truncated. Empty input returns no rows, and no shuffle
    is needed.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(Path(tokenizer_path).read_text("utf-8"))
    )

    def count_bytes_and_tokens(texts: pa.Array) -> list:
        return [pc.binary_length(texts), broadcast_counter.value.count(texts)]

    return map_texts(docs, count_bytes_and_tokens, "n_bytes long, n_tokens long", keep)


class TokenCounter:
    """Counts tokens in batches of texts. Resets the transducer when it exceeds ``max_transitions`` to bound memory."""

    def __init__(
        self,
        tokenizer_json: str,
        chunk_bytes: int = 96,
        max_transitions: int = 1_300_000,
    ) -> None:
        self._definition = tokenizer_json
        special_patterns = [
            re.escape(token.encode()) for token in get_special_tokens(tokenizer_json)
        ]
        self._special = re.compile(b"|".join(special_patterns) or b"(?!)")
        self._chunk_bytes = chunk_bytes
        self._max_transitions = max_transitions

    @cached_property
    def _machine(self) -> CountTransducer:
        return CountTransducer(self._definition)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, offsets = self._cut(texts)
        totals = [np.zeros(1, np.int64)]
        state = TransducerState()
        for start in range(0, len(chunks), _CHUNKS_PER_SCAN):
            if self._machine.size > self._max_transitions:
                self._machine.forget()
            counts, state = self._scan(chunks[start : start + _CHUNKS_PER_SCAN], state)
            totals.append(totals[-1][-1] + counts)
        return np.diff(np.concatenate(totals)[offsets])

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into chunks padded with ``END``. Return one row per chunk and each text's chunk offsets."""
        marked_texts = [
            self._special.sub(bytes([SPECIAL]), text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        chunk_counts = [len(text) // self._chunk_bytes + 1 for text in marked_texts]
        padded = b"".join(
            text.ljust(n * self._chunk_bytes, bytes([END]))
            for text, n in zip(marked_texts, chunk_counts)
        )
        return np.frombuffer(padded, np.uint8).reshape(
            -1, self._chunk_bytes
        ), lengths_to_offsets(chunk_counts)

    def _scan(
        self, chunks: np.ndarray, initial_state: TransducerState
    ) -> tuple[np.ndarray, TransducerState]:
        """Return the cumulative token count at the end of each chunk, and the final state.

        Uses pointer jumping: each pass composes every map with its successor, doubling the number of
        chunks it spans, and extends the resolved prefixes by that span.
        """
        initial_state_id = self._machine.number(initial_state)
        entries, exits, counts = self._state_maps(chunks, initial_state_id)
        successors = np.searchsorted(entries, exits).clip(max=len(entries) - 1)
        path = np.searchsorted(entries, [initial_state_id])
        prefix_counts = np.zeros(1, np.int64)
        span_counts = counts
        while len(path) < len(chunks):
            path, prefix_counts = np.append(path, successors[path]), np.append(
                prefix_counts, prefix_counts + span_counts[path]
            )
            successors, span_counts = (
                successors[successors],
                span_counts + span_counts[successors],
            )
        path = path[: len(chunks)]
        prefix_counts = prefix_counts[: len(chunks)]
        return (
            prefix_counts + counts[path],
            self._machine.states[exits[path[-1]] & _STATE_MASK],
        )

    def _state_maps(
        self, chunks: np.ndarray, initial_state_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all state maps as sorted entries with their exits and token counts.

        Entries and exits are packed as ``chunk_index << 32 | state_id``. Each map starts with one speculative
        entry state and adds every exit state of the previous map, so it always includes the actual state.
        """
        speculative_states, _ = self._run(
            np.zeros(len(chunks) - 1, np.int64), chunks[:-1, -_LOOKBACK_BYTES:]
        )
        entries = np.arange(len(chunks)) << 32 | np.append(
            initial_state_id, speculative_states
        )
        maps = np.empty((3, 0), np.int64)
        while entries.size:
            states, counts = self._run(entries & _STATE_MASK, chunks[entries >> 32])
            exits = (entries >> 32) + 1 << 32 | states
            maps = np.hstack([maps, [entries, exits, counts]])
            entries = np.setdiff1d(exits[exits >> 32 < len(chunks)], maps[0])
        return tuple(maps[:, np.argsort(maps[0])])

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(chunks.T):
            states, emitted = self._machine.step(states, column)
            counts += emitted
        return states, counts
