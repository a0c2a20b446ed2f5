"""Cuckoo filters over 64-bit keys: compact sets that allow insertion and deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 200


class CuckooFilter:
    """16-bit fingerprints in buckets of four; a key lives in one of two buckets.

    ``contains`` never misses an inserted key and errs for about one absent key
    in 8,000. A key that finds no room is kept in ``stash``, so inserting never
    fails. Delete only keys that were inserted.
    """

    def __init__(self, capacity: int):
        self.mask = (1 << max(0, int(np.ceil(capacity / (SLOTS * 0.8))) - 1).bit_length()) - 1
        self.table = np.zeros((self.mask + 1, SLOTS), np.uint16)
        self.stash: list[int] = []

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys).astype(np.int64).view(np.uint64)
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = (keys & np.uint64(self.mask)).astype(np.int64)
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints: np.ndarray) -> np.ndarray:
        return (prints.astype(np.int64) * 0x5BD1E995) & self.mask

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        found = ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)
        return found | np.isin(keys, np.array(self.stash, np.int64)) if self.stash else found

    def insert(self, keys: np.ndarray) -> None:
        for key, print_, first, second in zip(np.asarray(keys).tolist(), *map(np.ndarray.tolist, self._places(keys)), strict=True):
            if not (self._put(first, print_) or self._put(second, print_) or self._make_room(first, print_)):
                self.stash.append(key)

    def _put(self, bucket: int, print_: int) -> bool:
        row = self.table[bucket]
        for slot in range(SLOTS):
            if not row[slot]:
                row[slot] = print_
                return True
        return False

    def _make_room(self, bucket: int, print_: int) -> bool:
        """Move fingerprints to their other buckets until one finds room; undo it all if none does."""
        moves = []
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            moves.append((bucket, slot, self.table[bucket, slot].copy()))
            self.table[bucket, slot], print_ = print_, int(self.table[bucket, slot])
            bucket ^= int(self._jump(np.array([print_], np.uint16))[0])
            if self._put(bucket, print_):
                return True
        for bucket, slot, before in reversed(moves):
            self.table[bucket, slot] = before
        return False

    def delete(self, keys: np.ndarray) -> None:
        for key, print_, first, second in zip(np.asarray(keys).tolist(), *map(np.ndarray.tolist, self._places(keys)), strict=True):
            if key in self.stash:
                self.stash.remove(key)
                continue
            for bucket in (first, second):
                slots = np.flatnonzero(self.table[bucket] == print_)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return np.int64([self.mask, *self.stash]).tobytes() + b"|" + self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        out = cls(1)
        out.mask = int(np.frombuffer(data[:8], np.int64)[0])
        size = (out.mask + 1) * SLOTS * 2
        out.stash = np.frombuffer(data[8 : len(data) - size - 1], np.int64).tolist()
        out.table = np.frombuffer(data[len(data) - size :], np.uint16).reshape(-1, SLOTS).copy()
        return out
