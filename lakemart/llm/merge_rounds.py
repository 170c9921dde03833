"""Vectorized byte-pair encoding (BPE) merges, applied in rounds to a flat array of many words' symbols."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakemart.llm.batches import sizes_to_offsets, segment_positions

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merges: sorted pair keys, their ranks, and the merged symbol for each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    longest_token: int

    @classmethod
    def of(cls, merges: np.ndarray, longest_token: int) -> MergeTable:
        """Build a table from (left, right, merged) rows in rank order. A merge may depend only on earlier merges."""
        left, right, products = merges.T
        ranks = np.arange(len(merges))
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, products, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        # Append a sentinel greater than any key so that binary search always returns a valid index.
        return cls(
            np.append(keys[order], np.iinfo(np.int64).max),
            np.append(order, _NO_MERGE),
            products,
            longest_token,
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair by binary search."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            self.keys[indices] == keys, self.ranks[indices], _NO_MERGE
        ).astype(np.int32)

    def merge(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to words of ``sizes`` symbols each. Return the concatenated tokens and per-word offsets.

        Each round merges the lowest-ranked pairs of every word, recomputes ranks only for the adjacent pairs, and
        removes finished words from the working set.
        """
        symbols = symbols.astype(np.int32)
        word_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        ranks = np.empty(len(symbols), np.int32)
        stale = np.arange(len(symbols))
        token_chunks = [symbols[:0]]
        word_id_chunks = [word_ids[:0]]
        while len(symbols):
            next_pos = np.minimum(stale + 1, len(symbols) - 1)
            is_pair = (next_pos > stale) & (word_ids[next_pos] == word_ids[stale])
            ranks[stale] = np.where(
                is_pair, self.rank(symbols[stale], symbols[next_pos]), _NO_MERGE
            )

            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            lengths = np.diff(starts, append=len(word_ids))
            keep = np.repeat(np.minimum.reduceat(ranks, starts) != _NO_MERGE, lengths)
            token_chunks.append(symbols[~keep])
            word_id_chunks.append(word_ids[~keep])

            merge_positions = self._lowest_pairs(ranks, starts, lengths)
            symbols[merge_positions] = self.products[ranks[merge_positions]]
            keep[merge_positions + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_positions] = is_stale[merge_positions - 1] = True
            symbols = symbols[keep]
            word_ids = word_ids[keep]
            ranks = ranks[keep]
            stale = np.flatnonzero(is_stale[keep])
        token_word_ids = np.concatenate(word_id_chunks)
        tokens = np.concatenate(token_chunks)[np.argsort(token_word_ids, kind="stable")]
        return tokens, sizes_to_offsets(
            np.bincount(token_word_ids, minlength=len(sizes))
        )

    def _lowest_pairs(
        self, ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the start positions of the pairs that can be merged in this round.

        A merge cannot affect a symbol further away than the longest token. A long word is therefore split into blocks
        of that length, and each block merges unless a neighbour has a lower minimum rank. This gives the same tokens
        as merging one rank at a time, in a number of rounds that is nearly independent of the word's length.
        """
        block_size = self.longest_token + 1
        block_counts = -(-lengths // block_size)
        block_index = segment_positions(block_counts)
        block_starts = np.repeat(starts, block_counts) + block_size * block_index
        min_ranks = np.minimum.reduceat(ranks, block_starts)
        skip_block = min_ranks == _NO_MERGE
        same_word = block_index[1:] > 0
        skip_block[1:] |= same_word & (min_ranks[:-1] < min_ranks[1:])
        skip_block[:-1] |= same_word & (min_ranks[1:] < min_ranks[:-1])
        target_ranks = np.repeat(
            np.where(skip_block, -1, min_ranks),
            np.diff(block_starts, append=len(ranks)),
        )
        positions = np.flatnonzero(ranks == target_ranks)

        # Pairs overlap in a run such as "aaaa", so merge every other pair, counting from the start of the run.
        run_start = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
        )
        return positions[
            ((positions - run_start) % 2 == 0)
            & (ranks[run_start - 1] != ranks[run_start])
        ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
