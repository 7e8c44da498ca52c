"""The byte-pair encoding (BPE) merge rule, used to compile the tokenizer automata."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from math import inf


def apply_bpe_merges(text: str, ranks: Mapping[tuple[str, str], float]) -> list[str]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no ranked pair remains."""
    symbols = list(text)
    pair_ranks = [ranks.get(pair, inf) for pair in pairwise(symbols)]
    while pair_ranks and (min_rank := min(pair_ranks)) < inf:
        pos = pair_ranks.index(min_rank)
        symbols[pos] = merged = symbols[pos] + symbols.pop(pos + 1)
        del pair_ranks[pos]
        if pos:
            pair_ranks[pos - 1] = ranks.get((symbols[pos - 1], merged), inf)
        if pos < len(pair_ranks):
            pair_ranks[pos] = ranks.get((merged, symbols[pos + 1]), inf)
    return symbols
