"""A Bloom filter for dropping rows that cannot match in a join before they are shuffled.

Spark injects a runtime filter only when the other side is a small, filtered scan. This one also handles a large,
low-cardinality side, such as the timestamps of many timelines. All bits of a value are in one word, so a membership
test is one lookup (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, expr

# 256 KB regardless of input size. The false positive rate is about 1% for ten years of half-hourly timestamps.
DEFAULT_NUM_WORDS = 1 << 15
# 8 MB, which holds about eight million values at a false positive rate of about 3%.
MOST_WORDS = 1 << 20
_BITS_PER_VALUE = 4


def estimate_num_words(n_values: int) -> int:
    """Return a filter size that gives a low false positive rate, capped at `MOST_WORDS`."""
    return min(n_values // 3 + 1, MOST_WORDS)


def _word_and_mask(column: str, words: int) -> tuple[Column, Column]:
    hash_sql = f"xxhash64({column})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {58 - 6 * i}) & 63))"
        for i in range(_BITS_PER_VALUE)
    )
    return expr(f"int(pmod({hash_sql}, {words}))"), expr(" | ".join(bit_exprs))


class BloomFilter:
    """Bloom filter over a column or SQL expression, in fixed 64-bit `words`. Overfilling only adds false positives."""

    def __init__(self, df: DataFrame, column: str, words: int = DEFAULT_NUM_WORDS):
        word_index, mask = _word_and_mask(column, words)
        nonzero_words = (
            df.groupBy(word_index.alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        bits = np.zeros(words, np.int64)
        bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = words
        self._bits = df.sparkSession.createDataFrame(pa.table({"bits": [bits]}))

    def might_contain(self, column: str) -> Column:
        """Test membership, with false positives but no false negatives. The type must match the source column's."""
        word_index, mask = _word_and_mask(column, self._words)
        return bitwise_not(self._bits.scalar()[word_index]).bitwiseAND(mask) == 0
