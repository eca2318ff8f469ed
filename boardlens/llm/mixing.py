"""Mix sources to target weights by iterative proportional fitting.

The corpus is summed up into cells, one for every combination of source,
language, topic or whatever dimensions are mixed. Raking multiplies the cells'
token weights, one dimension after the other, until the totals of every
dimension meet their targets. Each document is then drawn as often as its cell's
fitted weight over its actual weight says, times the wanted size of the sample:
3.2 means three copies, and a fourth with probability 0.2. The sample has the
target mix and size, stays representative within every cell, and a rare value is
repeated instead of thinning out all others, but never more than ``max_lift`` times
as often as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.session import stored

#: What documents without a value in a dimension are counted as.
MISSING = "(none)"
#: How often a document is repeated at most, relative to the size of the sample.
MAX_LIFT = 8.0


def number(rows: DataFrame, aggregate: Column) -> Column:
    """An aggregate of a whole table as a constant; 1 where it is NULL or zero, to divide by."""
    return F.lit(float(rows.agg(aggregate).first()[0] or 1))


def cell_weights(docs: DataFrame, dimensions: dict[str, Column], tokens: Column) -> DataFrame:
    """Tokens per cell, as shares of all tokens in ``actual``; documents without tokens weigh nothing."""
    named = [F.coalesce(column.cast("string"), F.lit(MISSING)).alias(name) for name, column in dimensions.items()]
    cells = docs.select(*named, tokens.alias("tokens")).groupBy(*dimensions).agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells.where("tokens > 0"), "mix-cells")
    return cells.select(*dimensions, (F.col("tokens") / number(cells, F.sum("tokens"))).alias("actual"))


def tempered_targets(cells: DataFrame, dimension: str, power: float, max_lift: float = MAX_LIFT) -> DataFrame:
    """Target shares (value, target) that lift small values: actual shares to ``power``, at most ``max_lift`` times the actual."""
    shares = stored(cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("actual").alias("share")), "mix-shares")
    tempered = F.pow("share", F.lit(power))
    tempered = tempered / number(shares, F.sum(tempered))
    return shares.select("value", F.least(tempered, F.lit(max_lift) * F.col("share")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, max_lift: float | None = None) -> DataFrame:
    """Cells with ``fitted`` weights whose totals meet the targets of every dimension.

    No cell gets more than ``max_lift`` times its actual weight; the other cells of its
    values make up for it in the next sweep.

    ``targets`` has a table (value, target) per dimension. Values missing there
    get weight zero, and targets of values that the corpus lacks are shared out
    among the others in proportion. Sweeps go on until the largest deviation of
    any total is below ``tolerance`` or no longer shrinks (targets that
    contradict each other).
    """
    cells = cells.withColumn("fitted", F.col("actual"))
    present = {}
    for name, target in targets.items():
        held = target.join(cells.select(F.col(name).alias("value")).distinct(), "value", "left_semi")
        present[name] = stored(held.withColumn("target", F.col("target") / number(held, F.sum("target"))), "mix-targets")

    def totals(name: str) -> DataFrame:
        sums = cells.groupBy(F.col(name).alias("value")).agg(F.sum("fitted").alias("now"))
        return sums.join(present[name], "value", "left").select("value", "now", F.coalesce("target", F.lit(0.0)).alias("target"))

    last = float("inf")
    while True:
        for name in targets:
            factor = F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(0.0)
            factors = totals(name).select(F.col("value").alias(name), factor.alias("factor"))
            fitted = F.col("fitted") * F.col("factor")
            if max_lift:
                fitted = F.least(fitted, F.lit(max_lift) * F.col("actual"))
            cells = cells.join(factors, name).withColumn("fitted", fitted).drop("factor")
        cells = stored(cells, "mix-fitted")
        gaps = [totals(name).select(F.abs(F.col("now") - F.col("target")).alias("gap")) for name in targets]
        gap = gaps[0]
        for other in gaps[1:]:
            gap = gap.union(other)
        gap = gap.agg(F.max("gap").alias("gap")).first()["gap"] or 0.0
        if gap < tolerance or gap >= last:
            return cells
        last = gap


def expected_copies(
    docs: DataFrame,
    dimensions: dict[str, Column],
    tokens: Column,
    power: float = 0.8,
    targets: dict | None = None,
    size: float = 1.0,
    max_lift: float = MAX_LIFT,
) -> DataFrame:
    """Cells with the ``expected`` number of copies of each of their documents.

    The sample has ``size`` times the tokens of ``docs``. ``targets`` gives the
    target shares of a dimension (value, target); the others get
    :func:`tempered_targets`. No document is expected more than ``max_lift * size`` times.
    """
    cells = cell_weights(docs, dimensions, tokens)
    wanted = {name: (targets or {}).get(name) or tempered_targets(cells, name, power, max_lift) for name in dimensions}
    return rake(cells, wanted, max_lift=max_lift).select(*dimensions, (F.lit(size) * F.col("fitted") / F.col("actual")).alias("expected"))


def copies(expected: Column, *identity: Column, seed: int = 17) -> Column:
    """A reproducible draw of whole copies: the whole part of ``expected``, and one more with the rest as probability.

    Equal identities get the same number.
    """
    random = F.shiftrightunsigned(F.xxhash64(*identity, F.lit(seed)), 11) / F.lit(float(2**53))
    return F.ceil(expected - random).cast("int")


def with_expected(docs: DataFrame, dimensions: dict[str, Column], cells: DataFrame) -> DataFrame:
    """``docs`` with their columns in ``document`` and their cell's ``expected`` copies (cells without tokens: 1).

    The struct keeps columns apart whose names are also those of dimensions.
    """
    document = F.struct(*[docs[c] for c in docs.columns]).alias("document")
    named = [F.coalesce(column.cast("string"), F.lit(MISSING)).alias(name) for name, column in dimensions.items()]
    joined = docs.select(document, *named).join(cells, list(dimensions), "left")
    return joined.withColumn("expected", F.coalesce("expected", F.lit(1.0)))


def sample_mix(
    docs: DataFrame,
    dimensions: dict[str, Column],
    tokens: Column,
    power: float = 0.8,
    text_col: str = "text",
    size: float = 1.0,
) -> DataFrame:
    """Draw documents so that the token shares of every dimension meet their targets; all columns stay.

    The sample has about ``size`` times the tokens of ``docs``; documents of rare
    values come several times. Equal texts with equal ids share their fate.
    """
    mixed = with_expected(docs, dimensions, expected_copies(docs, dimensions, tokens, power, size=size))
    number = copies(F.col("expected"), F.col("document.doc_id"), F.col(f"document.{text_col}"))
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), number))).select("document.*")
