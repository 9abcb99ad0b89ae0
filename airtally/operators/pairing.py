"""A salted equi-join that distributes the output of skewed many-to-many keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 128


def generate_pairs(
    df: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all ``left``, ``right`` pairs of ``item`` per key, with sides set by ``is_left``.

    Adaptive query execution splits joins by input size, which ignores output fan-out. Instead,
    each hot key is salted into tiles of about ``tile_rows`` by ``tile_rows`` pairs, and the join is
    partitioned by tile. The salt is a hash of the item, so items should be distinct.
    """
    band_counts = df.groupBy(*keys).agg(
        F.ceil(F.count_if("is_left") / tile_rows).alias("left_bands"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("right_bands"),
    )
    with_band_counts = df.join(
        band_counts.filter("left_bands > 1 OR right_bands > 1"), list(keys), "left"
    )
    join_keys = [*keys, "left_band", "right_band"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_side(side: str, other_side: str) -> DataFrame:
        explode_bands = (
            f"posexplode(array_repeat(0, int(coalesce({other_side}_bands, 1))))"
        )
        salted = with_band_counts.filter(
            F.col("is_left") == (side == "left")
        ).selectExpr(
            *keys,
            f"item AS `{side}`",
            f"int(pmod(xxhash64(item), coalesce({side}_bands, 1))) AS {side}_band",
            f"{explode_bands} AS ({other_side}_band, filler)",
        )
        return salted.drop("filler").repartition(num_partitions, *join_keys)

    return (
        salt_side("left", "right")
        .join(salt_side("right", "left"), join_keys)
        .drop("left_band", "right_band")
    )
