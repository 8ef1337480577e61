"""A blocked Bloom filter made of built-in functions, which lets a scan skip the rows that cannot find a partner."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from assayflow.llm.scratch import stored

# A bitmap has two 64-bit words for each hash, up to this many. A fuller one only lets more rows through.
MOST_WORDS = 2**21
BITS_PER_HASH = 4
PAGE_WORDS = 2**12


def _word_index_sql(hashed: str, words: int) -> str:
    return f"CAST(pmod(shiftright({hashed}, {6 * BITS_PER_HASH}), {words}) AS int)"


def _bit_mask_sql(hashed: str) -> str:
    places = (
        f"CAST(shiftright({hashed}, {6 * at}) & 63 AS int)"
        for at in range(BITS_PER_HASH)
    )
    return " | ".join(f"shiftleft(1L, {place})" for place in places)


@dataclass(frozen=True)
class Bitmap:
    """A `table` whose one value is an array of so many `words`. Plans get it as a subquery, so they stay small."""

    table: DataFrame
    words: int

    @classmethod
    def of(cls, hashes: DataFrame) -> "Bitmap":
        """The bitmap of a table that has one column, of 64-bit hashes."""
        words = min(max(2 * hashes.count(), 1), MOST_WORDS)
        marks = hashes.toDF("hash").selectExpr(
            f"{_word_index_sql('hash', words)} AS word",
            f"{_bit_mask_sql('hash')} AS bits",
        )
        blank = hashes.sparkSession.range(words).selectExpr("int(id)", "0L")
        filled = marks.union(blank).groupBy("word").agg(bit_or("bits").alias("bits"))
        by_page = filled.groupBy(expr(f"word DIV {PAGE_WORDS}").alias("page"))
        pages = by_page.agg(
            expr("sort_array(collect_list(struct(word, bits))).bits AS bits")
        )
        whole = pages.agg(
            expr("flatten(sort_array(collect_list(struct(page, bits))).bits) AS bits")
        )
        return cls(stored(whole, "bitmap"), words)

    def may_hold(self, hashed: str, bitmap: str = "bitmap") -> str:
        """SQL that is true for every hash of the column `bitmap`, and false for nearly all others."""
        return f"(({_bit_mask_sql(hashed)}) & ~{bitmap}[{_word_index_sql(hashed, self.words)}]) = 0"

    def derive(
        self, rows: DataFrame, name: str, expression: str, bitmap: str = "bitmap"
    ) -> DataFrame:
        """Add a column whose `expression` asks `may_hold` in one place, so that no row gets a copy of the bitmap."""
        return (
            rows.withColumn(bitmap, self.table.scalar())
            .withColumn(name, expr(expression))
            .drop(bitmap)
        )
