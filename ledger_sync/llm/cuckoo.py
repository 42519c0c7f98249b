"""Per-bucket state of the digest index: a cuckoo filter and the stored keys used to rebuild it on overflow.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). Keys are uniformly distributed 64-bit integers,
and every operation is vectorised over an array of keys.
"""

import numpy as np

_BUCKET_SIZE = 4
_MAX_KICKS = 200
_MIN_SIZE = 64


class CuckooFilter:
    """A cuckoo filter with 16-bit fingerprints and a false positive rate of about 1 in 8,000.

    ``nests`` holds the filter's buckets, with four slots each. A value of 0 marks an empty slot.
    """

    def __init__(self, cells: np.ndarray) -> None:
        self.nests = cells.reshape(-1, _BUCKET_SIZE)

    @classmethod
    def empty(cls, num_buckets: int = _MIN_SIZE) -> "CuckooFilter":
        """Create an empty filter. ``num_buckets`` must be a power of two."""
        return cls(np.zeros(num_buckets * _BUCKET_SIZE, "<u2"))

    @classmethod
    def from_bytes(cls, cells: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(cells, "<u2").copy())

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        query = fingerprints[:, None]
        return (
            (self.nests[buckets] == query)
            | (self.nests[self._other(buckets, fingerprints)] == query)
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert the keys. Return False on overflow, in which case the filter is incomplete and must be rebuilt."""
        if np.count_nonzero(self.nests) + len(keys) > self.nests.size:
            return False
        fingerprints, buckets = self._locate(keys)
        for kick in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket. Any fingerprint it evicts is retried in its alternate bucket.
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self.nests[targets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                (fingerprints[indices] + kick) % _BUCKET_SIZE,
            )
            fingerprints[indices], self.nests[targets, slots] = (
                self.nests[targets, slots],
                fingerprints[indices],
            )
            buckets[indices] = self._other(targets, fingerprints[indices])
            fingerprints, buckets = (
                fingerprints[fingerprints > 0],
                buckets[fingerprints > 0],
            )
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Remove the keys, which must have been inserted previously."""
        fingerprints, buckets = self._locate(keys)
        for _ in range(2 * _BUCKET_SIZE):
            matches = self.nests[buckets] == fingerprints[:, None]
            found = np.flatnonzero(matches.any(axis=1))
            targets, first = np.unique(buckets[found], return_index=True)
            self.nests[targets, matches[found[first]].argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, found[first])
            buckets = np.delete(buckets, found[first])
            buckets = self._other(buckets, fingerprints)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(keys >> 48 & 0xFFFF, 1), keys & len(self.nests) - 1

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (fingerprints * 0x9E3779B1 >> 8 & len(self.nests) - 1)


class RefCountedFilter:
    """A cuckoo filter backed by its sorted ``keys`` and a reference count of live rows per key."""

    def __init__(
        self, cells: bytes = b"", keys: bytes = b"", counts: bytes = b""
    ) -> None:
        self.filter = CuckooFilter.from_bytes(cells) if cells else CuckooFilter.empty()
        self.keys = np.frombuffer(keys, "<i8")
        self.counts = np.frombuffer(counts, "<i8").copy()

    def add(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Increment the counts of sorted, distinct keys. Return those that hit the filter or have multiple rows."""
        is_hit = self.filter.contains(keys)
        # A false positive needs its own fingerprint; otherwise deleting the colliding key would remove it too.
        is_new = ~is_hit
        is_new[is_hit] = ~self._stored(keys[is_hit])
        self.counts[np.searchsorted(self.keys, keys[~is_new])] += counts[~is_new]
        idx = np.searchsorted(self.keys, keys[is_new])
        self.keys, self.counts = np.insert(self.keys, idx, keys[is_new]), np.insert(
            self.counts, idx, counts[is_new]
        )
        inserted = self.filter.insert(keys[is_new])
        while not inserted:
            self.filter = CuckooFilter.empty(2 * len(self.filter.nests))
            inserted = self.filter.insert(self.keys)
        return keys[is_hit | (counts > 1)]

    def remove(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Decrement the counts of distinct live keys, deleting a key from the filter when its count reaches zero."""
        self.counts[np.searchsorted(self.keys, keys)] -= counts
        is_live = self.counts > 0
        self.filter.delete(self.keys[~is_live])
        self.keys, self.counts = self.keys[is_live], self.counts[is_live]

    def _stored(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys, "right") > np.searchsorted(
            self.keys, keys, "left"
        )
