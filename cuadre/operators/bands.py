"""Range joins that match values to bands with inclusive ``low`` and ``high`` bounds.

Bands may have gaps and overlaps, and a null bound matches nothing. A range condition alone would
compare every row with every band, so both sides are binned by magnitude and the bin serves as the
key of a hash join. A band spans at most 351 bins, regardless of its width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    log1p,
    sequence,
    signum,
    struct,
)

_MAGNITUDE = "_magnitude"


def join_bands(
    df: DataFrame, bands_df: DataFrame, value_col: str, how: str = "inner"
) -> DataFrame:
    """Join each row to every band containing ``value_col``. A left join keeps unmatched rows."""
    value = col(value_col)
    condition = (_magnitude_bin(value) == col(_MAGNITUDE)) & value.between(
        col("low"), col("high")
    )
    return df.join(_explode_magnitude_bins(bands_df), condition, how).drop(_MAGNITUDE)


def with_bands(
    df: DataFrame, bands_df: DataFrame, value_col: str, *, valid_on: str | None = None
) -> DataFrame:
    """Add ``bands``, an array of the bands containing ``value_col``, keeping each row exactly once.

    If ``valid_on`` is set, a band must also be valid on the date in that column.
    """

    def matches_band(band: Column) -> Column:
        in_range = col(value_col).between(band["low"], band["high"])
        if valid_on is None:
            return in_range
        as_of_date = col(valid_on)
        return in_range & as_of_date.between(
            band["valid_from"], coalesce(band["valid_to"], as_of_date)
        )

    bands_by_bin_df = (
        _explode_magnitude_bins(bands_df)
        .groupBy(_MAGNITUDE)
        .agg(collect_list(struct(*bands_df.columns)).alias("bands"))
    )
    return (
        df.join(
            bands_by_bin_df, _magnitude_bin(col(value_col)) == col(_MAGNITUDE), "left"
        )
        .withColumn("bands", coalesce(F.filter("bands", matches_band), array()))
        .drop(_MAGNITUDE)
    )


def _magnitude_bin(value: Column) -> Column:
    """Return a log-scale bin index, non-decreasing in ``value``, with bins about 28% wide."""
    double_value = value.cast("double")
    return floor(signum(double_value) * log1p(F.abs(double_value)) * 4)


def _explode_magnitude_bins(bands_df: DataFrame) -> DataFrame:
    bins = sequence(_magnitude_bin(col("low")), _magnitude_bin(col("high")))
    return bands_df.withColumn(_MAGNITUDE, explode(bins))
