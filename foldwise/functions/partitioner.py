"""Where producers put a record: the default partition of a key, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The constants of 32-bit MurmurHash2, and the seed that producers use.
MULTIPLIER = 0x5BD1E995
SEED = 0x9747B28C
LOW_32 = 0xFFFFFFFF


def _times(x: Column) -> Column:
    """The product's low 32 bits; both factors are small enough for a long."""
    return (x * F.lit(MULTIPLIER)).bitwiseAND(F.lit(LOW_32))


def _folded(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftright(x, bits))


def _swapped(x: Column) -> Column:
    """The four bytes of a word in reverse order."""
    low = F.shiftleft(x.bitwiseAND(F.lit(0xFF)), 24).bitwiseOR(F.shiftleft(x.bitwiseAND(F.lit(0xFF00)), 8))
    return low.bitwiseOR(F.shiftright(x, 8).bitwiseAND(F.lit(0xFF00))).bitwiseOR(F.shiftright(x, 24))


def murmur2(data: Column) -> Column:
    """The 32-bit MurmurHash2 of a binary column, as an unsigned number in a long."""
    size = F.octet_length(data)
    whole = F.floor(size / 4).cast("int")
    # All words of four bytes, and one more for the bytes left over, filled up with zeros.
    digits = F.transform(F.sequence(F.lit(0), whole), lambda k: F.rpad(F.hex(F.substring(data, k * 4 + 1, F.lit(4))), 8, "0"))
    words = F.transform(F.transform(digits, lambda d: F.conv(d, 16, 10).cast("long")), _swapped)
    mixed = F.transform(F.transform(F.slice(words, F.lit(1), whole), _times), lambda k: _times(_folded(k, 24)))
    start = F.lit(SEED).bitwiseXOR(size.cast("long"))
    summed = F.aggregate(mixed, start, lambda h, k: _times(h).bitwiseXOR(k))
    rest = F.when(size % 4 == 0, summed).otherwise(_times(summed.bitwiseXOR(F.element_at(words, -1))))
    last = F.transform(F.transform(F.array(rest), lambda h: _times(_folded(h, 13))), lambda h: _folded(h, 15))
    return F.element_at(last, 1)


def default_partition(key: Column, partitions: int) -> Column:
    """The partition, of ``partitions``, that a producer gives to a record with this binary key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
