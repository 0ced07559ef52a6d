"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.shared import settled

#: Tables of rates up to this size in bytes are broadcast.
BROADCAST_BYTES = 8 << 20


def uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on nothing but the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) * F.lit(2.0**-53)


def poisson_inverse(u: Column, mean: Column) -> Column:
    """The number of copies whose Poisson probability interval holds ``u``.

    Walks the distribution's terms, as logarithms since those of large means are tiny, up to a
    count that is exceeded with a probability below 1e-16.
    """
    terms = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("term"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))
    following = lambda s, k: s["term"] + F.log(mean / k)
    step = lambda s, k: F.when(u < s["below"], s).otherwise(F.struct(
        following(s, k).alias("term"), (s["below"] + F.exp(following(s, k))).alias("below"), (s["n"] + 1).alias("n"),
    ))
    return F.aggregate(F.sequence(F.lit(1), terms), start, step, lambda s: s["n"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, *, source_column: str = "source",
                     temperature: float = 0.7, max_rate: float | None = None) -> DataFrame:
    """Mean number of copies per document of each source: its target share over its share now.

    Without ``weights`` a source's target is its share to the power ``temperature``, which
    lifts small sources. Shares are of documents, and the corpus keeps its expected size
    unless rates are held at a ``max_rate``. A source that ``weights`` does not name gets 0.
    """
    counts = docs.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        target = F.pow(F.col("n").cast("double"), F.lit(temperature))
    else:
        known = [x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))]
        target = F.coalesce(F.element_at(F.create_map(*known), F.col("source")), F.lit(0.0)) if known else F.lit(0.0)
    targets = counts.withColumn("target", target)
    total = targets.agg(F.sum("n").alias("n_all"), F.sum("target").alias("target_all")).first()
    scale = (total["n_all"] or 0) / (total["target_all"] or 1.0)
    rate = F.col("target") * scale / F.col("n")
    return targets.select("source", (rate if max_rate is None else F.least(rate, F.lit(max_rate))).alias("rate"))


def mixed_by_source(
    docs: DataFrame, weights: dict[str, float] | None = None, *, id_column: str = "doc_id",
    source_column: str = "source", temperature: float = 0.7, max_rate: float | None = None, seed: int = 17, salts: int = 64,
) -> DataFrame:
    """Repeat each document a Poisson number of times and deal all copies out at random.

    The count inverts a Poisson distribution whose mean is the source's repetition rate
    (``repetition_rates``) at a number hashed from the id and ``seed``, so it does not depend
    on partitions, order or retries. Documents of a rate near 1 may appear 0, 1 or more
    times. Columns stay as they are; a null source is a source of its own, documents with a
    null or repeated id share one draw.

    The rates are broadcast, so texts are shuffled only once, to be dealt out. A table of rates
    too large for that joins on source and salt: a source that holds most rows is then split
    over ``salts`` keys.
    """
    rates = settled(repetition_rates(docs, weights, source_column=source_column, temperature=temperature, max_rate=max_rate))
    size = rates.agg(F.sum(F.coalesce(F.octet_length(F.col("source").cast("string")), F.lit(0)) + 64)).first()[0] or 0
    small = size <= BROADCAST_BYTES
    salts = 1 if small else salts
    rates = rates.select(
        F.struct("source").alias("__source"), "rate", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("__salt"),
    ).withColumnRenamed("rate", "__rate")
    row = docs.select(F.struct("*").alias("__row"))
    key = F.col("__row")[id_column]
    copies = (
        row.withColumn("__source", F.struct(F.col("__row")[source_column].alias("source")))
        .withColumn("__salt", F.pmod(F.xxhash64(key), F.lit(salts)).cast("int"))
        .join(F.broadcast(rates) if small else rates, ["__source", "__salt"])
        .withColumn("__copies", poisson_inverse(uniform(key, seed), F.col("__rate")))
        .filter("__copies > 0")
        .select("__row", F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy"))
    )
    return (
        copies.withColumn("__place", F.xxhash64(F.lit(seed + 1), key, "__copy"))
        .repartition("__place").sortWithinPartitions("__place")
        .select("__row.*")
    )
