"""SentencePiece encoding and decoding, with encoding implemented as a shortest path through a weighted transducer.

The model is compiled into a transducer cascade over the tropical semiring (weights are summed along a path
and the minimum-weight path is selected):

* the *normaliser*, a list of regex replacements;
* the *lexicon*, a trie mapping characters to piece ids, each weighted by its negated score, with a
  byte-fallback arc for out-of-vocabulary characters;
* the *merge filter*, an acceptor over pairs of adjacent pieces.

For a unigram model the filter accepts every pair. BPE does not minimise a sum of scores, but its output is
the unique path on which every adjacent pair equals the BPE encoding of its concatenated text (Berglund, Martens
and van der Merwe, "Constructing a BPE tokenization DFA", 2024), so the filter gives all other pairs infinite
weight. In both cases the ids match those of the sentencepiece library.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.merges import apply_bpe_merges
from tallywick.llm.piece_model import SPACE_SYMBOL, PieceType, SentencePieceModel
from tallywick.llm.tasks import (
    SLICE_BYTES,
    Columns,
    to_binary_array,
    lengths_to_offsets,
    select_with_positional_names,
    iter_balanced_ranges,
    resolve_passthrough_columns,
    to_list_array,
    map_batches,
    map_texts,
    to_byte_buffer,
)
from tallywick.llm.words import WordCache, TokenizedTexts

# Added to the weight of the rarest piece to get the weight of an out-of-vocabulary character.
_FALLBACK_PENALTY = 10.0


def encode_pieces(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns followed by ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if decoding reproduces the text; it is always false for text containing the space
    symbol U+2581. Null and empty texts produce no ids, encoding is deterministic, and there is no length limit.
    Empty input returns no rows. Does not shuffle.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        SentencePieceCodec(Path(model_path).read_bytes())
    )

    def encode(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        return [
            ids,
            pc.list_value_length(ids),
            pc.equal(codec.value.decode(ids), texts),
        ]

    return map_texts(
        docs, encode, "ids array<int>, n_tokens long, round_trips boolean", keep
    )


def decode_pieces(
    df: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the ``ids`` of each row, returning the ``keep`` columns followed by ``text``.

    Null ``ids`` and control pieces decode to the empty string. A null or out-of-vocabulary id is treated as
    the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = df.sparkSession.sparkContext.broadcast(
        SentencePieceCodec(Path(model_path).read_bytes())
    )
    passthrough_cols, schema = resolve_passthrough_columns(df, keep, "text string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in iter_balanced_ranges(
                _list_offsets(batch.columns[-1]), SLICE_BYTES // 4
            ):
                *passthrough_arrays, ids = batch.slice(start, end - start).columns
                yield [*passthrough_arrays, codec.value.decode(ids)]

    return map_batches(
        select_with_positional_names(df, *passthrough_cols, F.col("ids")),
        decode,
        schema,
    )


class LexiconArc(NamedTuple):
    """A weighted lexicon transition from one piece boundary to the next."""

    text: str
    weight: float
    packed_ids: bytes


class SentencePieceCodec:
    """A compiled model that encodes and decodes batches of texts."""

    def __init__(self, model_file: bytes) -> None:
        self._model = SentencePieceModel.parse(model_file)
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids.

        Texts are split between bytes that are never adjacent within a piece, such as at word boundaries. No arc
        spans a split point, so each segment can be encoded once and cached.
        """
        for pattern, replacement in self._normaliser:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        if self._model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = TokenizedTexts.of(
            to_binary_array(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )
        return to_list_array(
            *self._memo.expand(
                words,
                lambda uncached: [
                    self._shortest_path(word.decode()) for word in uncached
                ],
            )
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        vocab_size = len(self._model.pieces)
        id_offsets = _list_offsets(ids)
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= vocab_size),
            self._ids_of[PieceType.UNKNOWN][0],
            flat_ids,
        )
        non_control = np.append(
            np.flatnonzero(~np.isin(flat_ids, self._ids_of[PieceType.CONTROL])),
            len(flat_ids),
        )
        first_positions = non_control[np.searchsorted(non_control, id_offsets[:-1])]
        flat_ids[first_positions[first_positions < id_offsets[1:]]] += vocab_size
        data, byte_offsets = to_byte_buffer(self._surfaces.take(flat_ids))
        text_bytes = to_binary_array(data, byte_offsets[id_offsets]).to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in text_bytes], pa.string()
        )
        return pc.utf8_ltrim(texts, " ") if self._model.squeeze_spaces else texts

    def _shortest_path(self, word: str) -> bytes:
        """Return the packed ids on a word's shortest path through the lexicon and filter, relaxing left to right."""
        lexicon = self._lexicon
        pair_weight = self._merge_filter
        length = len(word)
        distances = [0.0] + [inf] * length
        best_arcs = [LexiconArc("", 0.0, b"")] * (length + 1)
        for start, character in enumerate(word):
            distance = distances[start]
            prev_piece = best_arcs[start][0]
            end = start
            node = lexicon.get(character) or self._fallback(character)
            while node:
                arc, end = node[None], end + 1
                if (
                    arc
                    and (total := distance + arc[1]) < distances[end]
                    and not pair_weight(prev_piece, arc[0])
                ):
                    distances[end], best_arcs[end] = total, arc
                node = end < length and node.get(word[end])
        path = []
        while length:
            path.append(best_arcs[length].packed_ids)
            length -= len(best_arcs[length].text)
        return b"".join(reversed(path))

    @cached_property
    def _normaliser(self) -> list[tuple[str, str]]:
        """Regex replacements that normalise spaces and map the space symbol to a plain space, as in the lexicon."""
        if self._model.squeeze_spaces:
            return [("^ +", ""), ("  +", " "), (SPACE_SYMBOL, " "), (" +$", "")]
        return [(SPACE_SYMBOL, " ")]

    @cached_property
    def _ids_of(self) -> dict[PieceType, list[int]]:
        return {
            kind: [
                i for i, piece in enumerate(self._model.pieces) if piece.kind == kind
            ]
            for kind in PieceType
        }

    @cached_property
    def _arcs(self) -> list[LexiconArc]:
        pieces = ((i, self._model.pieces[i]) for i in self._ids_of[PieceType.NORMAL])
        return [
            LexiconArc(
                p.text.replace(SPACE_SYMBOL, " "), -p.score, array("i", [i]).tobytes()
            )
            for i, p in pieces
        ]

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Mask of the byte pairs that are never adjacent within a piece or a UTF-8 character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for arc in self._arcs for pair in pairwise(arc.text.encode())
        }:
            can_split[pair] = False
        return can_split

    @cached_property
    def _lexicon(self) -> dict:
        """Root of the trie. Each node maps characters to child nodes, and None to the arc ending at that node."""
        root: dict = {}
        for arc in self._arcs:
            node = root[arc.text[0]] = root.get(arc.text[0]) or self._fallback(
                arc.text[0]
            )
            for character in arc.text[1:]:
                node = node.setdefault(character, {None: None})
            node[None] = arc
        return root

    def _fallback(self, character: str) -> dict:
        ids = array("i", [self._byte_ids[byte] for byte in character.encode()])
        return {None: LexiconArc(character, self._fallback_weight, ids.tobytes())}

    @cached_property
    def _fallback_weight(self) -> float:
        return max(arc.weight for arc in self._arcs) + _FALLBACK_PENALTY

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        return {
            int(self._model.pieces[i].text.strip("<>"), 16): i
            for i in self._ids_of[PieceType.BYTE]
        }

    @cached_property
    def _merge_filter(self):
        """Function returning the weight of two adjacent pieces, computed lazily and cached."""
        if not self._model.is_bpe:
            return lambda left, right: 0.0
        weights = {arc.text: arc.weight for arc in self._arcs}
        splits = ((text[:i], text[i:]) for text in weights for i in range(1, len(text)))
        ranks = {
            pair: weights["".join(pair)]
            for pair in splits
            if all(p in weights or len(p) == 1 for p in pair)
        }

        @lru_cache(1 << 18)
        def pair_weight(left: str, right: str) -> float:
            return (
                0.0
                if apply_bpe_merges(left + right, ranks)
                == ([left, right] if left else [right])
                else inf
            )

        return pair_weight

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes indexed by piece id, followed by the variants used at the start of a text."""
        model = self._model
        bytes_by_id = {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        overrides = {PieceType.CONTROL: "", PieceType.UNKNOWN: model.unknown_surface}
        dummy_prefix = SPACE_SYMBOL if model.dummy_prefix else ""
        surfaces = (
            bytes_by_id.get(i)
            or overrides.get(piece.kind, piece.text.removeprefix(prefix))
            .replace(SPACE_SYMBOL, " ")
            .encode()
            for prefix in ("", dummy_prefix)
            for i, piece in enumerate(model.pieces)
        )
        return pa.array(list(surfaces), pa.large_binary())


def _list_offsets(ids: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
