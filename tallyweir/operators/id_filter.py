"""A blocked Bloom filter of ledger IDs, stored as a table so it can scale beyond one machine.

Each ID sets a few bits within one small block, and each block is one row. Building the filter is
an aggregation and probing it is an equi-join. It uses about two bytes per ID and has a false
positive rate of about 1 in 700.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tallyweir.scaling.frames import skew_aware_join
from tallyweir.schema import TXN_KEY

_IDS_PER_BLOCK = 16
_WORD_COLUMNS = [f"word_{word_index}" for word_index in range(4)]


def build_id_filter(ledger: DataFrame) -> DataFrame:
    """Build the filter. Every row stores the block count, `blocks`, so the table is self-contained."""
    num_blocks = ledger.count() // _IDS_PER_BLOCK + 1
    return (
        ledger.groupBy(_block(num_blocks).alias("block"))
        .agg(
            *(
                expr(f"bit_or({_bit_mask_sql(word)}) AS {word}")
                for word in _WORD_COLUMNS
            )
        )
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_id_filter(df: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Add `maybe_stored`. False guarantees the ID was not in the ledger when the filter was built."""
    first_row = id_filter.select("blocks").first()
    with_block = df.withColumn("block", _block(first_row.blocks if first_row else 1))
    all_bits_set = " AND ".join(
        f"({_bit_mask_sql(word)} & ~{word}) = 0" for word in _WORD_COLUMNS
    )
    return skew_aware_join(with_block, id_filter, ["block"]).select(
        *df.columns, expr(f"({all_bits_set}) IS TRUE AS maybe_stored")
    )


def _block(num_blocks: int) -> Column:
    return pmod(xxhash64(*TXN_KEY), num_blocks)


def _bit_mask_sql(word: str) -> str:
    """Return SQL for the mask of the two bits an ID sets in one word of its block."""
    digest = f"xxhash64('{word}', {', '.join(TXN_KEY)})"
    return f"((1L << int({digest} & 63)) | (1L << int({digest} >>> 58)))"
