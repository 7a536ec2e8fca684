"""A minimal perfect hash table of byte strings, built with the hash-and-displace algorithm."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHashTable:
    """An immutable mapping that stores n keys in exactly n slots, with one probe per lookup.

    Keys are hashed into buckets. For each bucket, largest first, a seed is found that maps all its
    keys to free slots. A single-key bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, values: Mapping[bytes, int]):
        size = max(1, len(values))
        self._size = size
        self._seeds = [0] * size
        self._keys: list[bytes | None] = [None] * size
        buckets: dict[int, list[bytes]] = {}
        for key in values:
            buckets.setdefault(xxh3_64_intdigest(key) % size, []).append(key)

        free_slots = (slot for slot in range(size) if self._keys[slot] is None)
        for bucket, keys in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(keys) == 1:
                slots = [next(free_slots)]
                self._seeds[bucket] = ~slots[0]
            else:
                self._seeds[bucket], slots = self._displace(keys)
            for slot, key in zip(slots, keys):
                self._keys[slot] = key
        self._values = [values.get(key) for key in self._keys]

    def slot(self, key: bytes) -> int:
        """Return the index of the only slot that can hold ``key``."""
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size

    def get(self, key: bytes) -> int | None:
        """Return the value for ``key``, or None if it is not in the table."""
        slot = self.slot(key)
        return self._values[slot] if self._keys[slot] == key else None

    def _displace(self, keys: list[bytes]) -> tuple[int, list[int]]:
        for seed in count(1):
            slots = [xxh3_64_intdigest(key, seed) % self._size for key in keys]
            if len(set(slots)) == len(keys) and all(
                self._keys[slot] is None for slot in slots
            ):
                return seed, slots
