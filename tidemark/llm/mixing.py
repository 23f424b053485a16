"""Mixing sources to target weights by Poisson replication.

A source that should fill a share w of the mixture, and holds a share s of the
corpus, is repeated w / s times on average.  Each document's number of copies
is drawn from a Poisson distribution with that mean: a number between 0 and 1,
hashed from the seed and the document, is looked up in the distribution's
cumulative probabilities.  Documents are drawn independently, so a source of
any size is spread over all tasks.  Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import free_name, saved

#: Mean copies above which a document's draw is the sum of several, so that e^-mean stays a normal number.
LARGEST_MEAN = 16.0


def _uniform(seed: int, *columns: Column) -> Column:
    """A number above 0 and below 1, the same for the same seed and values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def _cumulative(mean: Column) -> Column:
    """P(X <= k) of a Poisson distribution for k = 0, 1, ... until what is left is below one in 2^52.

    For a mean of at most LARGEST_MEAN, 80 terms reach that.
    """
    start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        term = state.term * mean / k
        total = state.total + term
        return F.struct(term.alias("term"), total.alias("total"), F.concat(state.sums, F.array(total)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(80)), start, step, lambda s: s.sums)


def repetition_rates(docs: DataFrame, text_column: str = "text", source_column: str = "source", *,
                     weights: dict[str, float] | None = None, temperature: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """The mean number of copies of every source: ``source`` and ``rate``.

    ``weights`` gives the target share of each source in characters, in any
    scale; sources that it lacks are left out of the mixture.  Without it, the
    target is each source's size to the power ``temperature``, which lifts small
    sources.  ``epochs`` is the mixture's size as a multiple of the corpus.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_column), F.lit(0)).cast("double")).alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(temperature))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights must not be negative")
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        target = F.coalesce(F.element_at(named, F.col("source").cast("string")).cast("double"), F.lit(0.0))
    sizes = saved(sizes.withColumn("target", F.when(F.col("size") > 0, target).otherwise(0.0)), "source_sizes")
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("target").alias("all_target"))
    rate = epochs * (F.col("target") / F.nullif(F.col("all_target"), F.lit(0.0))) * F.col("all_size") / F.nullif(F.col("size"), F.lit(0.0))
    return sizes.join(totals, F.lit(True)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", *,
          seed: int = 0, **target) -> DataFrame:
    """Documents repeated to the target mixture, in an order shuffled over all sources.

    Columns are those of ``docs``; a document occurs as often as drawn, or not
    at all.  The same seed gives the same mixture.  Documents that share id and
    text are drawn alike.  A null source is a source of its own; a source
    without any text gets no copies.
    """
    rates = repetition_rates(docs, text_column, source_column, **target)
    source, draws, sums, copies, copy, order = (free_name(docs, n) for n in ("mixed_source", "draws", "sums", "copies", "copy", "order"))
    pieces = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    lookup = saved(rates.withColumn("pieces", pieces).select(
        F.col("source").alias(source), F.col("pieces").alias(draws), _cumulative(F.col("rate") / F.col("pieces")).alias(sums)), "mixture")
    joined = docs.join(lookup, docs[source_column].eqNullSafe(lookup[source]))
    text_hash = F.xxhash64(text_column)
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col(draws)), F.lit(0),
        lambda n, i: n + F.size(F.filter(F.col(sums), lambda s: s <= _uniform(seed, F.col(id_column), text_hash, i))))
    repeated = joined.withColumn(copies, drawn).withColumn(
        copy, F.explode(F.when(F.col(copies) > 0, F.sequence(F.lit(1), F.col(copies)))))
    place = F.xxhash64(F.lit(seed + 1), F.col(id_column), text_hash, F.col(copy))
    return repeated.withColumn(order, place).repartition(F.col(order)).sortWithinPartitions(order).select(*docs.columns)
