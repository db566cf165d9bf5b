"""Row selection over expensive derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated once on the computed columns.

    A plain filter on a column derived by stacked projections is pushed below
    them by the optimizer, which substitutes every reference with its
    definition; for decoded JSON that repeats the parse for each reference.
    Emitting the row from an outer generator and testing the generated value
    keeps the selection above the projections, so each derived column is
    computed once.  (A plain ``explode`` would not do: the optimizer infers a
    non-null filter on its input and pushes that down instead.)
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))
    rows = df.select(F.explode_outer(packed).alias("_row"))
    return rows.filter(F.col("_row").isNotNull()).select("_row.*")
