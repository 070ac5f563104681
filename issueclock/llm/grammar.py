"""Re-Pair compression of a sequence of token ids, with random access.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. This
implementation replaces many pairs per round: every occurrence that is more frequent than the two
pairs it overlaps, since sequential Re-Pair would reach it first. It stops when a round creates no
rules. A rare pair never becomes frequent, so a symbol between two rare pairs is finalized and
excluded from later rounds.

The serialized format is little-endian: ``MAGIC``, five unsigned 64-bit integers (bytes per symbol
and the counts of terminals, rules, symbols and tokens), and then the following arrays.

=========  ======  ==============================================================
terminals  uint32  token id of each terminal symbol
rules      symbol  left and right symbol of each rule, numbered after terminals
lengths    uint32  number of tokens each rule expands to
sequence   symbol  compressed text
marks      uint64  token offset of every ``MARK_INTERVAL``-th sequence symbol
=========  ======  ==============================================================
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from issueclock.llm.arrays import (
    lengths_to_offsets,
    factorize,
    pack_keys,
    run_offsets,
    unpack_keys,
)

MAGIC = b"REPAIR01"
MARK_INTERVAL = 256

# A rule takes as much space as four symbols, so it only saves space with five or more uses.
MIN_PAIR_FREQUENCY = 5

_HEADER = struct.Struct("<8s5Q")
# Fibonacci hashing: multiples of 2 ** 64 divided by the golden ratio are evenly distributed.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _storage_dtypes(symbol_bytes: int) -> list[str]:
    return [f"<u{size}" for size in (4, symbol_bytes, 4, symbol_bytes, 8)]


def _replace_pairs(
    symbols: np.ndarray, is_candidate: np.ndarray, next_symbol_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one round in place; return a mask of symbols to keep and the new (left, right) rules.

    ``is_candidate`` marks the symbols that may still form a rule with the following symbol.
    """
    keys = pack_keys(symbols[:-1], symbols[1:])
    hash_bits = len(symbols).bit_length() + 1
    # Count pairs by hash. A collision may select a rarer pair but never produces an incorrect rule.
    buckets = ((keys.view(np.uint64) * _HASH_MULTIPLIER) >> (64 - hash_bits)).view(
        np.int64
    )
    # Non-candidate pairs go to bucket 0, whose count is reset to zero.
    buckets += 1
    buckets *= is_candidate[:-1]
    bucket_counts = np.bincount(buckets).astype(np.int32)
    bucket_counts[0] = 0
    pair_counts = bucket_counts.take(buckets)
    # The hash also breaks ties, so a repeated passage shrinks throughout rather than from one end.
    priority = pack_keys(pair_counts, buckets)
    is_selected = is_candidate[:-1] = pair_counts >= MIN_PAIR_FREQUENCY
    is_selected[1:] &= priority[1:] >= priority[:-1]
    is_selected[:-1] &= priority[:-1] >= priority[1:]
    positions = np.flatnonzero(is_selected)

    # Selected pairs overlap within a run of the same symbol, so keep every other one.
    indices = np.arange(len(positions))
    run_bounds = run_offsets(positions - indices)
    positions = positions.compress(
        ((indices - np.repeat(run_bounds[:-1], np.diff(run_bounds))) & 1) == 0
    )

    pairs, pair_ids = factorize(keys.take(positions))
    is_frequent = np.bincount(pair_ids, minlength=len(pairs)) >= MIN_PAIR_FREQUENCY
    should_replace = is_frequent.take(pair_ids)
    positions = positions.compress(should_replace)
    pair_ids = pair_ids.compress(should_replace)
    symbols[positions] = (next_symbol_id - 1 + np.cumsum(is_frequent)).take(pair_ids)
    is_candidate[positions] = is_candidate.take(positions + 1)
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[positions + 1] = False
    return keep_mask, np.column_stack(unpack_keys(pairs[is_frequent]))


@dataclass(frozen=True)
class Grammar:
    """A compressed token sequence whose fields mirror the serialized format."""

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray
    n_tokens: int

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        terminals, symbols = factorize(ids)
        rules = [np.zeros((0, 2), np.int64)]
        lengths = np.ones(len(terminals), np.int64)
        symbols = symbols.copy()
        positions = np.arange(len(ids), dtype=np.uint32)
        is_candidate = positions + 1 < len(ids)
        final_symbols = np.full(len(ids), -1, symbols.dtype)
        while len(symbols) > MIN_PAIR_FREQUENCY:
            keep_mask, new_rules = _replace_pairs(symbols, is_candidate, len(lengths))
            if not len(new_rules):
                break
            rules.append(new_rules)
            lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
            is_active = is_candidate.copy()
            is_active[1:] |= is_candidate[:-1]
            finalized = np.flatnonzero(keep_mask & ~is_active)
            active = np.flatnonzero(keep_mask & is_active)
            final_symbols[positions.take(finalized)] = symbols.take(finalized)
            symbols = symbols.take(active)
            positions = positions.take(active)
            is_candidate = is_candidate.take(active)
        final_symbols[positions] = symbols
        sequence = final_symbols.compress(final_symbols >= 0)
        marks = lengths_to_offsets(lengths.take(sequence))[:-1:MARK_INTERVAL]
        rule_lengths = lengths[len(terminals) :]
        return cls(terminals, np.vstack(rules), rule_lengths, sequence, marks, len(ids))

    def to_bytes(self) -> bytes:
        symbol_bytes = 2 if len(self.terminals) + len(self.rules) <= 1 << 16 else 4
        counts = len(self.terminals), len(self.rules), len(self.sequence), self.n_tokens
        arrays = self.terminals, self.rules, self.lengths, self.sequence, self.marks
        buffers = (
            array.astype(dtype).tobytes()
            for array, dtype in zip(arrays, _storage_dtypes(symbol_bytes))
        )
        return b"".join([_HEADER.pack(MAGIC, symbol_bytes, *counts), *buffers])

    @classmethod
    def from_bytes(cls, buffer: bytes | memoryview) -> Grammar:
        """Return a zero-copy view of a serialized grammar without decompressing it."""
        if bytes(buffer[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a compressed token sequence")
        _, symbol_bytes, n_terminals, n_rules, n_symbols, n_tokens = (
            _HEADER.unpack_from(buffer)
        )
        counts = (
            n_terminals,
            2 * n_rules,
            n_rules,
            n_symbols,
            -(-n_symbols // MARK_INTERVAL),
        )
        arrays, offset = [], _HEADER.size
        for count, dtype in zip(counts, _storage_dtypes(symbol_bytes)):
            arrays.append(np.frombuffer(buffer, dtype, count, offset))
            offset += arrays[-1].nbytes
        return cls(arrays[0], arrays[1].reshape(-1, 2), *arrays[2:], n_tokens)

    def extract(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only rules that overlap it."""
        stop = self.n_tokens if stop is None else min(stop, self.n_tokens)
        ids = np.empty(max(stop - start, 0), "<u4")
        if not len(ids):
            return ids
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        rule_lefts, rule_rights = self.rules.T.astype(np.int64)
        marks = self.marks.astype(np.int64)
        first_block, last_block = np.searchsorted(marks, [start, stop - 1], "right")
        symbols = self.sequence[
            (first_block - 1) * MARK_INTERVAL : last_block * MARK_INTERVAL
        ].astype(np.int64)
        positions = lengths_to_offsets(lengths.take(symbols))[:-1] + (
            marks[first_block - 1] - start
        )
        while len(symbols):
            if len(ids) < self.n_tokens:
                overlaps_range = (positions < len(ids)) & (
                    positions + lengths.take(symbols) > 0
                )
                symbols = symbols[overlaps_range]
                positions = positions[overlaps_range]
            terminal_idx = np.flatnonzero(symbols < n_terminals)
            ids[positions.take(terminal_idx)] = self.terminals.take(
                symbols.take(terminal_idx)
            )
            nonterminal_idx = np.flatnonzero(symbols >= n_terminals)
            rule_ids = symbols.take(nonterminal_idx) - n_terminals
            positions = positions.take(nonterminal_idx)
            left_symbols = rule_lefts.take(rule_ids)
            symbols = np.concatenate([left_symbols, rule_rights.take(rule_ids)])
            positions = np.concatenate(
                [positions, positions + lengths.take(left_symbols)]
            )
        return ids
