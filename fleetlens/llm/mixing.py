"""Mixing a corpus to target weights: raking token counts to several marginals.

A sample of a given size is to have each dimension's target shares (say of
sources, languages and topics). Every value has a factor, a document's
probability is the product of its values' factors or 1, whichever is less, and
the factors of one dimension after the other are corrected until the shares hold
(iterative proportional fitting with an upper bound).

A value with fewer tokens than its target asks for keeps all of them, and the
others share the rest. So a rare source costs the sample nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

LARGEST_PRODUCT = 1e12


def topic_of(text: Column, markers: Mapping[str, str], other: str) -> Column:
    """The topic whose pattern a text matches most often, the first of equals, or ``other`` without a match."""
    ranked = [F.struct(F.regexp_count(text, F.lit(p)).alias("n"), F.lit(-i).alias("i"), F.lit(name).alias("name")) for i, (name, p) in enumerate(markers.items())]
    most = F.array_max(F.array(*ranked))
    return F.when(most["n"] > 0, most["name"]).otherwise(other)


def wanted_tokens(cells: DataFrame, dimension: str, target: Mapping[str, float] | float, size: float) -> DataFrame:
    """``(dimension, wanted)``: how many of the ``size`` tokens of the sample each value is to have.

    A number is an exponent on the present shares: 0 makes all values equal, 1
    changes nothing. A mapping gives relative weights; values it doesn't name
    keep their share. Values with less than their share give all they have.
    """
    own = stored(cells.groupBy(dimension).agg(F.sum("tokens").alias("own")), "marginal")
    if isinstance(target, Mapping):
        named = F.try_element_at(F.create_map(*(F.lit(x) for pair in target.items() for x in pair)), F.col(dimension)).cast("double")
        sums = own.agg(F.sum(F.when(named.isNotNull(), F.col("own"))).alias("own"), F.sum(named).alias("weight")).first()
        share = F.when(named.isNull(), F.col("own")).otherwise(named * F.lit((sums.own or 0) / (sums.weight or 1)))
    else:
        share = F.pow("own", F.lit(float(target)))
    level, before = 0.0, None
    while level != before:
        # Values that have less than this level gives them are set; the others fill the rest of the sample.
        full = F.col("own") <= share * level
        rest = own.agg(F.sum(F.when(full, F.col("own"))).alias("full"), F.sum(F.when(~full, share)).alias("shares")).first()
        before, level = level, (size - (rest.full or 0)) / rest.shares if rest.shares else level
    return own.select(dimension, F.least("own", share * level).alias("wanted"))


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float], keep: float, tolerance: float, max_sweeps: int) -> DataFrame:
    """``cells`` with the ``probability`` of their documents.

    ``reached`` has the shares of the sample that the values of a cell come to, one for each dimension.
    """
    size = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = {name: wanted_tokens(cells, name, target, size) for name, target in targets.items()}
    # The product of a cell's factors, and by how many tokens one of its values missed its target in this sweep.
    raked = cells.withColumn("product", F.lit(float(keep)))
    probability = F.least("product", F.lit(1.0))
    for _ in range(max_sweeps):
        raked = raked.withColumn("missed", F.lit(0.0))
        for name, table in wanted.items():
            had = raked.groupBy(name).agg(F.sum(F.col("tokens") * probability).alias("had")).join(table, name)
            change = had.select(name, (F.col("wanted") / F.col("had")).alias("change"), F.abs(F.col("had") - F.col("wanted")).alias("off"))
            product = F.least(F.col("product") * F.col("change"), F.lit(LARGEST_PRODUCT)).alias("product")
            raked = stored(raked.join(change, name).select(*cells.columns, product, F.greatest("missed", "off").alias("missed")), "raked")
        if (raked.agg(F.max("missed")).first()[0] or 0.0) <= tolerance * size:
            break
    done = raked.select(*cells.columns, probability.alias("probability"))
    total = done.agg(F.sum(F.col("tokens") * F.col("probability"))).first()[0] or 1.0
    told = done
    for name in targets:
        share = F.sum(F.col("tokens") * F.col("probability")) / F.lit(total)
        told = told.join(done.groupBy(name).agg(share.alias(f"{name}_reached")), name)
    return told.select(*cells.columns, "probability", F.array(*(f"{name}_reached" for name in targets)).alias("reached"))


def mix(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    targets: Mapping[str, Mapping[str, float] | float],
    keep: float = 0.6,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 12,
) -> DataFrame:
    """``(doc, <dimensions>, tokens, probability, sampled, reached)`` for every row, with the row itself in the struct ``doc``.

    The expected sample has the share ``keep`` of all tokens. ``dimensions``
    are expressions over ``docs``; null values count as empty text, which is a
    value like any other. Tokens are runs between white space. A document is
    sampled if a hash of its ``doc_id`` (of its text, if it has none) falls
    below its probability, so a repeated run takes the same documents and
    repeated rows share their fate. Documents without tokens weigh nothing:
    they get the probability of their combination, or 1 if the combination has
    no tokens at all. If the targets contradict each other, raking stops after
    ``max_sweeps`` with the shares it has. ``reached`` has the share of the
    expected sample's tokens that the row's value has in each dimension; it is
    null if the combination has no tokens.
    """
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    keys = [F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in dimensions.items()]
    rows = docs.select(F.struct("*").alias("doc"), *keys, tokens.alias("tokens"))
    cells = stored(rows.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "cells")
    chances = stored(rake(cells, {name: targets[name] for name in dimensions}, keep, tolerance, max_sweeps).drop("tokens"), "chances")
    # 53 bits of the hash make a number from 0 up to 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce(F.col("doc.doc_id").cast("long"), F.xxhash64("doc.text"))), 11) / F.lit(float(1 << 53))
    joined = rows.join(chances, list(dimensions), "left").withColumn("probability", F.coalesce("probability", F.lit(1.0)))
    return joined.select("doc", *dimensions, "tokens", "probability", (draw < F.col("probability")).alias("sampled"), "reached")
