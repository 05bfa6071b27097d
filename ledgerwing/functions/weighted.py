"""Counts, means and standard deviations over rows that may be pre-aggregated."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerwing.functions.decimals import ratio

_INTEGRAL_DECIMAL = DecimalType(19, 0)


@dataclass(frozen=True)
class WeightedAggregator:
    """Frequency-weighted aggregates of integer values; ``weight`` names the frequency column.

    Without a weight, each method delegates to the built-in Spark aggregate of the same name.
    """

    weight: str | None = None

    def count(self, value: Column | None = None) -> Column:
        """Count all rows, or only those where ``value`` is non-null if it is given."""
        value = F.lit(1) if value is None else value
        return self.count_if(value.isNotNull()) if self.weight else F.count(value)

    def count_if(self, condition: Column) -> Column:
        if not self.weight:
            return F.count_if(condition)
        return F.zeroifnull(F.sum(F.when(condition, F.col(self.weight))))

    def avg(self, value: Column) -> Column:
        return (
            ratio(self._sum(value), self.count(value)) if self.weight else F.avg(value)
        )

    def stddev_samp(self, value: Column) -> Column:
        if not self.weight:
            return F.stddev_samp(value)
        n, total = self.count(value), self._sum(value)
        # Sum squares exactly around the rounded mean to avoid catastrophic cancellation.
        rounded_mean = F.round(self.avg(value)).cast(_INTEGRAL_DECIMAL)
        deviation_sum = total - rounded_mean * n
        sum_of_squares = self._sum(value * value) - rounded_mean * (
            total + deviation_sum
        )
        return F.sqrt(
            ratio(sum_of_squares - ratio(deviation_sum * deviation_sum, n), n - 1)
        )

    def _sum(self, value: Column) -> Column:
        return F.sum(value.cast(_INTEGRAL_DECIMAL) * F.col(self.weight))
