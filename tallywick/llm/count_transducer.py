"""Count byte-level BPE tokens with a deterministic transducer whose transitions emit token counts.

Both the pre-tokenizer and BPE need only bounded lookahead (Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023), so a state stores only the input whose tokens are not yet final. The full
automaton is far too large to build, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import codecs
import json
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallywick.llm.merges import apply_bpe_merges

# Sentinels for end of text and for a special token. These bytes never occur in valid UTF-8.
END, SPECIAL = 0xFE, 0xFF

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_BOUNDARY = None

# Table entry layout, from high to low bits: key (state and input byte), next state, token count.
_STATE_BITS, _COUNT_BITS = 22, 11
_KEY_SHIFT = _STATE_BITS + _COUNT_BITS
_HASH_MULTIPLIER = 2654435761


class TransducerState(NamedTuple):
    """Buffered input that has not been counted yet, with fields ordered from oldest to newest."""

    open_bytes: str = ""
    word_kind: str = ""
    held_characters: str = ""
    partial_character: bytes = b""


def get_special_tokens(tokenizer_json: str) -> list[str]:
    """Return the tokenizer's added tokens, longest first. Raise ``ValueError`` if it cannot be compiled."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only a plain byte-level BPE tokenizer can be compiled")
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


class CountTransducer:
    """A token-counting transducer that caches compiled transitions in a hash table for vectorized lookup.

    States have integer ids, and 0 is the initial state.
    """

    def __init__(self, tokenizer_json: str) -> None:
        byte_decoder = _build_byte_alphabet()
        merges = (
            m.split(" ") if isinstance(m, str) else m
            for m in json.loads(tokenizer_json)["model"]["merges"]
        )
        self._ranks = {
            (a.translate(byte_decoder), b.translate(byte_decoder)): rank
            for rank, (a, b) in enumerate(merges)
        }
        self._token_starts = {
            (a + b)[:length] for a, b in self._ranks for length in range(len(a + b))
        }
        self._token_ends = lru_cache(1 << 16)(self._find_token_ends)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled transitions, invalidating previously returned state ids."""
        self.states = [TransducerState()]
        self.size = 0
        self._numbers = {TransducerState(): 0}
        self._table = np.full(1 << 16, -1)

    def number(self, state: TransducerState) -> int:
        """Return the id of a state, assigning one if the state is new."""
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def step(
        self, state_ids: np.ndarray, input_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one input byte and return the next state ids and emitted token counts."""
        keys = state_ids << 8 | input_bytes
        entries = self._find(keys)
        if (misses := np.flatnonzero(entries < 0)).size:
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in missing_keys.tolist()])
            entries[misses] = compiled[inverse]
            self._store(compiled)
        return (
            entries >> _COUNT_BITS & (1 << _STATE_BITS) - 1,
            entries & (1 << _COUNT_BITS) - 1,
        )

    def _compile(self, key: int) -> int:
        (pending_bytes, kind, held, partial_char), byte = (
            self.states[key >> 8],
            key & 0xFF,
        )
        if byte in (END, SPECIAL):
            segments = [held[:1], _WORD_BOUNDARY, held[1:], _WORD_BOUNDARY]
            kind = ""
            held = ""
        else:
            partial_char += bytes([byte])
            character, consumed = codecs.utf_8_decode(partial_char, "replace")
            segments, kind, held = (
                _pretokenize_step(kind, held, character[-1])
                if character
                else ([], kind, held)
            )
            partial_char = partial_char[consumed:]
        token_count = int(byte == SPECIAL)
        for segment in segments:
            if segment is _WORD_BOUNDARY:
                stable_ends = self._token_ends(pending_bytes)
            else:
                pending_bytes += segment.encode().decode("latin-1")
                stable_ends = self._certain_ends(pending_bytes)
            token_count += stable_ends.bit_count()
            pending_bytes = pending_bytes[stable_ends.bit_length() :]
        next_state_id = self.number(
            TransducerState(pending_bytes, kind, held, partial_char)
        )
        if next_state_id >> _STATE_BITS or token_count >> _COUNT_BITS:
            raise OverflowError(
                "the tokenizer needs more lookahead than the transition table can hold"
            )
        return key << _KEY_SHIFT | next_state_id << _COUNT_BITS | token_count

    def _find_token_ends(self, word: str) -> int:
        """Return a bitmask marking the last byte of each token."""
        end_mask = 0
        for token in reversed(apply_bpe_merges(word, self._ranks)):
            end_mask = (end_mask << 1 | 1) << len(token) - 1
        return end_mask

    def _certain_ends(self, word: str) -> int:
        """Return a bitmask of the token boundaries that stay fixed however the word continues.

        The next byte's token can only start where the remaining suffix is a token prefix. Everything before
        that offset is tokenized as a complete word, so boundaries common to all such offsets are stable.
        """
        stable_ends = -1
        for start in range(len(word) + 1):
            if stable_ends and word[start:] in self._token_starts:
                stable_ends &= self._token_ends(word[:start])
        return stable_ends

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return (keys * _HASH_MULTIPLIER >> 20) + probe & len(self._table) - 1

    def _find(self, keys: np.ndarray) -> np.ndarray:
        entries = self._table.take(self._slots(keys, 0))
        collisions = np.flatnonzero(entries >> _KEY_SHIFT != keys)
        probe = 0
        while (collisions := collisions[entries[collisions] >= 0]).size:
            probe += 1
            entries[collisions] = self._table.take(self._slots(keys[collisions], probe))
            collisions = collisions[
                entries[collisions] >> _KEY_SHIFT != keys[collisions]
            ]
        return entries

    def _store(self, entries: np.ndarray) -> None:
        self.size += len(entries)
        if 3 * self.size > len(self._table):
            entries = np.concatenate([self._table[self._table >= 0], entries])
            self._table = np.full(1 << (4 * self.size).bit_length(), -1)
        probe = 0
        while entries.size:
            slots = self._slots(entries >> _KEY_SHIFT, probe)
            is_free = self._table[slots] < 0
            self._table[slots[is_free]] = entries[is_free]
            entries = entries[self._table[slots] != entries]
            probe = probe + 1


@lru_cache(1 << 16)
def _pretokenize_step(
    kind: str, held: str, character: str
) -> tuple[list[str | None], str, str]:
    """Consume one character and return the emitted text and boundaries, the word's class and the new buffer.

    ``held`` buffers the last whitespace character, which may belong to the next word, or a partial contraction.
    """
    new_kind = _classify_character(character)
    if held.startswith("'"):
        if held + character in _CONTRACTIONS:
            return [held + character, _WORD_BOUNDARY], "", ""
        if any(
            contraction.startswith(held + character) for contraction in _CONTRACTIONS
        ):
            return [], "", held + character
        flushed, kind = (
            (["'", _WORD_BOUNDARY, held[1:]], "letters")
            if held[1:]
            else (["'"], "symbols")
        )
    elif held and new_kind == "space":
        return [held], "", character
    elif held == " ":
        return [_WORD_BOUNDARY, held + character], new_kind, ""
    else:
        flushed = [_WORD_BOUNDARY, held] if held else []
    if new_kind == kind:
        return [*flushed, character], kind, ""
    if new_kind == "space" or character == "'":
        return [*flushed, _WORD_BOUNDARY], "", character
    return [*flushed, _WORD_BOUNDARY, character], new_kind, ""


@cache
def _classify_character(character: str) -> str:
    """Classify a character according to the Unicode version used by the tokenizers library."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    examples = {"letters": "a", "digits": "1", "symbols": "!"}
    matches = (
        kind
        for kind, example in examples.items()
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1
    )
    return next(matches, "space")


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 upward to the non-printable bytes they represent in tokenizer files."""
    printable = set(ByteLevel.alphabet())
    return dict(
        enumerate(
            (byte for byte in range(256) if chr(byte) not in printable), start=256
        )
    )
