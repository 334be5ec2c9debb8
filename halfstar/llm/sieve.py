"""Bloom filter that avoids shuffling wide rows for a join in which few of them match.

A key table that is too large to broadcast is reduced to a bitmap of key hashes. Rows whose bit is
not set are guaranteed to have no match, so only the remaining rows need to be joined.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from halfstar.operators.frames import store, union_all
from halfstar.operators.lookup import Dimension

BITS_PER_KEY = 32
# Maximum size, in 64-bit words, of the bitmap sent to every task.
MAX_WORDS = 2**21


def bloom_filter_condition(dimension: Dimension, n_keys: int) -> Column:
    """Return a predicate matching all rows with a key in ``dimension``, with few false positives.

    It is always true if the dimension is broadcast anyway, or if its ``n_keys`` keys would saturate
    the largest bitmap. The rows' key columns must have the same types as the dimension's.
    """
    n_words = min(MAX_WORDS, math.ceil((n_keys + 1) * BITS_PER_KEY / 64))
    if dimension.is_small or n_keys > 64 * n_words:
        return lit(True)
    bit_index = pmod(xxhash64(*dimension.keys), lit(64 * n_words)).cast("int")
    bits_df = dimension.frame.select(bit_index.alias("place"))
    bits_df = bits_df.selectExpr(
        "place DIV 64 AS id", "shiftleft(1L, place % 64) AS bits"
    )
    words = union_all([bits_df, dimension.frame.sparkSession.range(n_words)]).groupBy(
        "id"
    )
    words = words.agg(zeroifnull(bit_or("bits")).alias("bits"))
    bitmap_df = words.agg(
        sort_array(collect_list(struct("id", "bits")))["bits"].alias("bitmap")
    )
    return (
        getbit(get(store(bitmap_df).scalar(), shiftright(bit_index, 6)), bit_index % 64)
        == 1
    )
