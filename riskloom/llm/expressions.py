"""Expression helpers for operators implemented with built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX_SUM_STRIDE = 128
_BINS_PER_DOUBLING = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse the result throughout ``body``.

    Spark would otherwise re-evaluate it per array element in any lambda that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending all values to the JVM in one call. None may contain ``|``."""
    return F.split(F.lit("|".join(map(str, values))), r"\|").cast(
        f"array<{element_type}>"
    )


def indices(count: Column) -> Column:
    """Return the integers 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Compute the exclusive prefix sums of an integer array, using block subtotals for speed."""

    def scan_with_subtotals(values: Column, subtotals: Column) -> Column:
        def prefix_sum_at(_: Column, index: Column) -> Column:
            remainder = index % _PREFIX_SUM_STRIDE
            prior_subtotals = F.slice(
                subtotals, 1, (index / _PREFIX_SUM_STRIDE).cast("int")
            )
            return total(prior_subtotals) + total(
                F.slice(values, index - remainder + 1, remainder)
            )

        return F.transform(values, prefix_sum_at)

    def scan_values(values: Column) -> Column:
        subtotals = F.transform(
            indices((F.size(values) / _PREFIX_SUM_STRIDE).cast("int")),
            lambda block: total(
                F.slice(values, block * _PREFIX_SUM_STRIDE + 1, _PREFIX_SUM_STRIDE)
            ),
        )
        return let(subtotals, lambda bound: scan_with_subtotals(values, bound))

    return let(numbers, scan_values)


def frequency_threshold(counts: DataFrame, limit: int) -> int:
    """Find a ``count`` that at most ``limit`` rows exceed, using a histogram to avoid a full sort."""
    log_bin = F.floor(_BINS_PER_DOUBLING * F.log2("count"))
    histogram = counts.groupBy(log_bin).agg(F.max("count"), F.count("*")).collect()
    cumulative_rows = 0
    for _, max_count, n_rows in sorted(histogram, reverse=True):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return max_count
    return 0
