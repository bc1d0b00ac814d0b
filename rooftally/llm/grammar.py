"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one shard of token ids.

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces all
frequent pairs at once; where two overlap, the more frequent one takes precedence, as it would in
sequential replacement. Very long shards are processed in chunks, which add their rules to a single
grammar.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np

from rooftally.llm.arrays import lengths_to_offsets, positions_in_runs, run_start_mask

# A rule costs three integers to store and saves one per use.
MIN_PAIR_COUNT = 4
# Stop iterating when a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.02
# Maximum ids to compress or expand at once, since each needs about 50 bytes of working memory.
IDS_PER_PART = 1 << 20
_TABLE_BITS = 20


class Grammar(NamedTuple):
    """A shard of token ids, compressed as a grammar.

    Symbol ``s`` is either the token id ``terminals[s]`` or the pair ``rules[s - len(terminals)]``.
    ``lengths`` holds the number of ids each rule expands to, and ``sequence`` holds the symbols
    that encode the shard.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(
        self, start: int = 0, stop: int | None = None, part_ids: int = IDS_PER_PART
    ) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        symbol_lengths = np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.lengths]
        )
        decoded, chunk_offset = [self.terminals[:0]], 0
        for symbols in _parts(self.sequence, part_ids):
            offsets = chunk_offset + lengths_to_offsets(symbol_lengths.take(symbols))
            end = offsets[-1] if stop is None else min(stop, offsets[-1])
            for low in range(max(start, chunk_offset), end, part_ids):
                decoded.append(
                    self._expand(
                        symbols, offsets, symbol_lengths, low, min(low + part_ids, end)
                    )
                )
            chunk_offset = offsets[-1]
        return np.concatenate(decoded)

    def _expand(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        symbol_lengths: np.ndarray,
        start: int,
        stop: int,
    ) -> np.ndarray:
        """Expand ``symbols``, which begin at ``offsets``, into the ids in ``[start, stop)``."""
        num_terminals = len(self.terminals)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)

        # Each symbol is written at the position of its first id. Its left child then overwrites it.
        symbols = symbols[first:last].astype(np.intp)
        positions = offsets[first:last] - offsets[first]
        expanded = np.empty(offsets[last] - offsets[first], np.intp)
        left, right = self.rules.T.astype(np.intp, order="C")
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= num_terminals)
            rule_ids = symbols.take(nonterminal_idx) - num_terminals
            positions = positions.take(nonterminal_idx)
            left_symbols = left.take(rule_ids)
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left_symbols)]
            )
            symbols = np.concatenate([left_symbols, right.take(rule_ids)])
        return self.terminals.take(
            expanded[start - offsets[first] : stop - offsets[first]]
        )


def compress(
    ids: np.ndarray,
    min_uses: int = MIN_PAIR_COUNT,
    min_gain: float = MIN_GAIN,
    part_ids: int = IDS_PER_PART,
) -> Grammar:
    """Compress ``ids`` losslessly into a grammar."""
    chunks = _parts(ids, part_ids)
    distinct_ids = (np.flatnonzero(np.bincount(chunk)) for chunk in chunks)
    terminals = reduce(np.union1d, distinct_ids).astype(np.uint32)
    id_to_symbol = np.zeros(ids.max(initial=0) + 1, np.uint32)
    id_to_symbol[terminals] = np.arange(len(terminals))
    rules = np.empty((0, 2), np.uint32)
    symbol_lengths = np.ones(len(terminals), np.uint32)
    compressed = []

    for sequence in map(id_to_symbol.take, chunks):
        while len(sequence) >= 2 * min_uses:
            positions, pairs, pair_idx = _select_pairs(
                sequence, len(symbol_lengths), min_uses
            )
            sequence[positions] = len(symbol_lengths) + pair_idx
            sequence = np.delete(sequence, positions + 1)
            rules = np.concatenate([rules, pairs])
            symbol_lengths = np.concatenate(
                [
                    symbol_lengths,
                    symbol_lengths[pairs[:, 0]] + symbol_lengths[pairs[:, 1]],
                ]
            )
            if len(positions) <= min_gain * len(sequence):
                break
        compressed.append(sequence)
    return Grammar(
        terminals, rules, symbol_lengths[len(terminals) :], np.concatenate(compressed)
    )


def _parts(values: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Split ``values`` into one or more consecutive, near-equal chunks of up to ``max_length``."""
    return np.array_split(values, max(-(-len(values) // max_length), 1))


def _select_pairs(
    sequence: np.ndarray, num_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select non-overlapping pairs to replace.

    Return their positions, the distinct pairs, and the index of the pair at each position.
    """
    key_dtype = np.uint32 if num_symbols <= 1 << 16 else np.uint64
    keys = sequence[:-1] * key_dtype(num_symbols) + sequence[1:]
    frequent_keys = _find_frequent_keys(keys, min_uses)

    # Rank increases with frequency. A pair evicted by a hash collision is deferred to a later pass.
    hash_table = np.zeros(1 << _TABLE_BITS, np.int32)
    hash_table[_slots(frequent_keys)] = np.arange(1, len(frequent_keys) + 1)
    keys_by_rank = np.concatenate([np.zeros(1, key_dtype), frequent_keys])
    ranks = hash_table.take(_slots(keys))
    ranks *= keys_by_rank.take(ranks) == keys

    is_local_max = ranks > 0
    is_local_max[1:] &= ranks[1:] >= ranks[:-1]
    is_local_max[:-1] &= ranks[:-1] >= ranks[1:]
    positions = np.flatnonzero(is_local_max)
    # Adjacent pairs tie only within a run of one repeated symbol; take every other pair there.
    if (is_local_max[1:] & is_local_max[:-1]).any():
        positions = positions[
            positions_in_runs(positions - np.arange(len(positions))) & 1 == 0
        ]

    selected_ranks = ranks.take(positions)
    meets_min_uses = (
        np.bincount(selected_ranks, minlength=len(keys_by_rank)) >= min_uses
    )
    keep_mask = meets_min_uses.take(selected_ranks)
    pairs = np.column_stack(
        np.divmod(keys_by_rank[meets_min_uses], key_dtype(num_symbols))
    ).astype(np.uint32)
    return (
        positions[keep_mask],
        pairs,
        (np.cumsum(meets_min_uses) - 1).take(selected_ranks[keep_mask]),
    )


def _find_frequent_keys(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Return the keys that occur at least ``min_count`` times, in ascending order of frequency."""
    sorted_keys = np.sort(keys)
    starts = np.flatnonzero(run_start_mask(sorted_keys))
    counts = np.diff(starts, append=len(sorted_keys))
    frequent_idx = np.flatnonzero(counts >= min_count)
    return sorted_keys[
        starts[frequent_idx[np.argsort(counts[frequent_idx], kind="stable")]]
    ]


def _slots(keys: np.ndarray) -> np.ndarray:
    bits = 8 * keys.itemsize
    return (keys * keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))) >> (
        bits - _TABLE_BITS
    )
