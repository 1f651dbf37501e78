"""A cuckoo filter (Fan et al., 2014) over digests that resizes on overflow."""

from __future__ import annotations

from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_INITIAL_BUCKETS = 64
_EMPTY_SLOT = 0


class CuckooFilter:
    """A membership filter with no false negatives and a false positive rate of about 1 in 8,000.

    Each slot takes two bytes. A digest's 16-bit fingerprint is stored in one of two buckets, and
    either bucket can be derived from the other and the fingerprint. This allows fingerprints to be
    relocated to make room, and to be removed.
    """

    def __init__(self, table: bytes | None = None):
        self._table = array(
            "H", table or bytes(2 * _SLOTS_PER_BUCKET * _INITIAL_BUCKETS)
        )

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, *buckets = self._address(digest)
        return any(fingerprint in self._slots(bucket) for bucket in buckets)

    def add(self, digest: bytes, stored_keys: Collection[bytes]) -> None:
        """Add a digest. It must not be in ``stored_keys``, the digests currently in the filter.

        A fingerprint alone can't be rehashed into a larger table, so on overflow the filter is
        rebuilt from those keys at twice the size.
        """
        inserted = self._place(digest)
        while not inserted:
            self._table = array("H", bytes(4 * len(self._table)))
            inserted = all(map(self._place, [*stored_keys, digest]))

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest.

        Removing a digest that was never added could delete a colliding digest's fingerprint.
        """
        fingerprint, *buckets = self._address(digest)
        if not any(
            self._replace(bucket, fingerprint, _EMPTY_SLOT) for bucket in buckets
        ):
            raise KeyError(digest.hex())

    def _place(self, digest: bytes) -> bool:
        fingerprint, primary_bucket, bucket = self._address(digest)
        if self._replace(primary_bucket, _EMPTY_SLOT, fingerprint):
            return True
        for kick in range(_MAX_KICKS):
            if self._replace(bucket, _EMPTY_SLOT, fingerprint):
                return True
            slot = bucket * _SLOTS_PER_BUCKET + (fingerprint + kick) % _SLOTS_PER_BUCKET
            fingerprint, self._table[slot] = self._table[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def _address(self, digest: bytes) -> tuple[int, int, int]:
        """Return the fingerprint and both candidate buckets.

        These use the digest's trailing bytes, because its leading bytes determine the shard.
        """
        fingerprint = int.from_bytes(digest[-2:], "big") or 1
        bucket = int.from_bytes(digest[-10:-2], "big") % (
            len(self._table) // _SLOTS_PER_BUCKET
        )
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) % (
            len(self._table) // _SLOTS_PER_BUCKET
        )

    def _slots(self, bucket: int) -> array:
        return self._table[
            bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
        ]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._slots(bucket)
        if old in slots:
            self._table[bucket * _SLOTS_PER_BUCKET + slots.index(old)] = new
        return old in slots
