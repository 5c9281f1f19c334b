"""Sets of hashed word shingles of a text."""

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Distinct words whose hash a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 200_000


class WordHashes(dict):
    """Word (lower-cased bytes) to its 64-bit hash, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of ``text`` in order: runs of characters that are not ASCII white space, A-Z lower-cased."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes (non-negative 64-bit integers) of all runs of ``width`` words.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    if not len(words):
        return np.empty(0, np.int64)
    runs = max(1, len(words) - width + 1)
    found = np.zeros(runs, np.uint64)
    for i in range(min(width, len(words))):
        found = mix(found + words[i : i + runs] + np.uint64(0x9E3779B97F4A7C15))
    return np.unique((found >> np.uint64(1)).astype(np.int64))


# Places of a parity map, unless a caller needs more: maps tell sets apart that differ in up to about as many hashes.
PARITY_BITS = 512
# Bounds that every pair of a join is held against are computed in floating point, as decimals cost many times more. This much
# keeps rounding from ruling a pair out.
SLACK = 0.001


def parity_map(hashes: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """Whether an odd number of ``hashes`` falls on each of ``bits`` places (a power of two), packed into 64-bit integers.

    Each hash that only one of two sets holds turns one place over, so the maps of two sets
    differ in no more places than the sets differ in hashes.
    """
    odd = np.bincount(hashes & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def parity_map_of(column: str, bits: int = PARITY_BITS) -> Column:
    """The same as an aggregate over a column of distinct hashes, from built-in functions."""
    bit = f"shiftleft(1L, CAST({column} & 63 AS int))"
    return F.array(*[F.expr(f"bit_xor(IF((shiftright({column}, 6) & {bits // 64 - 1}) = {i}, {bit}, 0L))") for i in range(bits // 64)])


def places_apart(left: str, right: str, bits: int = PARITY_BITS) -> str:
    """SQL for the number of places in which two parity maps differ.

    Use 1,024 places at most in the condition of a join: with 2,048 its generated method passes the 8,000 bytes up to
    which the JVM compiles one, and interpreting it takes about 15 times as long.
    """
    return "(" + " + ".join(f"bit_count({left}[{i}] ^ {right}[{i}])" for i in range(bits // 64)) + ")"
