"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _literal(value, kind: str) -> str:
    if value is None:
        return f"CAST(NULL AS {kind})"
    if kind == "timestamp":
        return f"timestamp_micros({value})"
    if isinstance(value, list):
        return f"CAST(array({', '.join(_literal(v, kind[6:-1]) for v in value)}) AS {kind})"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"CAST('{text}' AS {kind})"


def join_per_date(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small``, which has one row per run date or landing.

    ``small`` is collected (its size is bounded by the calendar) and put into the plan as
    constant rows.  Spark then knows its size and broadcasts it by itself, and nothing is
    cached, so a later query sees what has landed since.  Times travel as microseconds,
    independent of the session's time zone.
    """
    kinds = dict(small.dtypes)
    rows = small.select(*[F.unix_micros(c).alias(c) if k == "timestamp" else F.col(c) for c, k in kinds.items()]).collect()
    if not rows:
        return big.join(small.sparkSession.createDataFrame([], small.schema), on=on, how=how)
    values = ", ".join("(" + ", ".join(_literal(v, k) for v, k in zip(row, kinds.values())) + ")" for row in rows)
    names = ", ".join(f"`{c}`" for c in kinds)
    return big.join(small.sparkSession.sql(f"SELECT * FROM VALUES {values} AS t({names})"), on=on, how=how)


def explode_days(df: DataFrame, days: list[str], name: str = "ds") -> DataFrame:
    """One copy of every row per run date in ``days``, stamped in column ``name``.

    ``days`` is a list of calendar dates, bounded by the length of the history,
    so it travels inside the plan as a literal array; no join is needed.
    """
    if not days:
        return df.withColumn(name, F.lit(None).cast("string")).where(F.lit(False))
    return df.withColumn(name, F.explode(F.array(*[F.lit(d) for d in days])))
