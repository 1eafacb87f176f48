"""Tables between the steps of one operation: stored in the shared folder, or packed into tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.paths import fresh_dir

# A table of keys with this many rows is small enough for every executor.
FEW_KEYS = 100_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all machines share and read it back.

    Later steps start from the files, so nothing is computed twice and a lost
    executor costs only its running tasks.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tiles(df: DataFrame, keys: list[str], spread_by: str, columns: list[str], rows: int) -> DataFrame:
    """Pack the rows of each key into tiles of about ``rows`` rows.

    Returns ``keys``, ``tile`` (from 0 within a key), ``tiles`` (how many the
    key has) and ``members``, an array of structs of ``columns``. Rows are
    dealt to tiles by the hash of ``spread_by``, which should be unique, so a
    key that holds most of the rows gives many tiles of the usual size. ``df``
    is read twice.

    Only keys with several tiles are looked up, at most one for every ``rows``
    rows. While they are few, all executors get them and rows needn't meet by
    key before they are dealt.
    """
    sizes = df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows).alias("tiles"))
    large = stored(sizes.where("tiles > 1"), "large-keys")
    if large.count() <= FEW_KEYS:
        large = F.broadcast(large)
    counted = df.join(large, keys, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = counted.withColumn("tile", F.pmod(F.xxhash64(spread_by), F.col("tiles")))
    return dealt.groupBy(*keys, "tile", "tiles").agg(F.collect_list(F.struct(*columns)).alias("members"))
