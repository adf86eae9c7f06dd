"""Tell columns by their values, to catch a batch whose columns are shifted against its target's.

Loads match columns by position, so two exchanged text columns would load
unnoticed.  Each column gets a small histogram of what its values look like and
of the values themselves; a batch column that looks much more like another
column of the target than like its own is suspect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import value_text
from tidemill.operators.shape import SchemaMismatch

BUCKETS = 256
MARGIN = 0.2            # by which another column must be more alike than the own one, of 1
RANGES = ("[0-9]", "[a-z]", "[A-Z]")
SIGNS = ("/", "-", ".", ":", "_", " ")


def _look(text: Column) -> Column:
    """The length of a text and the kinds of characters in it."""
    classes = [*[text.rlike(c) for c in RANGES], F.octet_length(text) > F.length(text), *[F.contains(text, F.lit(c)) for c in SIGNS]]
    return F.concat_ws("", F.least(F.length(text), F.lit(64)), *[F.when(c, F.lit(f"|{i}")) for i, c in enumerate(classes)])


def column_profiles(df: DataFrame) -> list[dict]:
    """For each column the share of values in each bucket, by look and by value; empty for a column of nulls.

    The table is read once, and counts of at most ``2 * BUCKETS`` buckets a column reach the driver.
    """
    texts = [F.struct(F.lit(i).alias("column"), value_text(F.col(f"`{f.name}`"), f.dataType).alias("text")) for i, f in enumerate(df.schema.fields)]
    values = df.select(F.explode(F.array(*texts)).alias("v")).select("v.*").where(F.col("text").isNotNull())
    # one number for the column, look or value, and the bucket
    places = [F.pmod(F.xxhash64(c), F.lit(BUCKETS)) + (2 * F.col("column") + kind) * BUCKETS for kind, c in enumerate((_look(F.col("text")), F.col("text")))]
    counts = values.select(F.explode(F.array(*places)).alias("place")).groupBy("place").count().collect()
    profiles = [{} for _ in df.columns]
    for r in counts:
        column, place = divmod(r["place"], 2 * BUCKETS)
        profiles[column][divmod(place, BUCKETS)] = r["count"]
    totals = [sum(n for (kind, _), n in p.items() if kind == 0) for p in profiles]
    return [{place: n / total for place, n in p.items()} for p, total in zip(profiles, totals)]


def likeness(a: dict, b: dict) -> float:
    """The share, 0 to 1, that two profiles have in common."""
    return sum(min(share, b.get(place, 0)) for place, share in a.items()) / 2


def shifted_columns(batch: list[dict], target: list[dict]) -> list[int]:
    """Positions of batch columns whose values belong to another column of the target.

    Both sides come from :func:`column_profiles`.  A column without values on either side is never suspect.
    """
    suspects = []
    for i, (mine, own) in enumerate(zip(batch, target)):
        others = [likeness(mine, other) for j, other in enumerate(target) if j != i and other]
        if mine and own and others and max(others) > likeness(mine, own) + MARGIN:
            suspects.append(i)
    return suspects


def require_own_columns(batch: DataFrame, target: DataFrame) -> None:
    """Stop a load whose columns are shifted against what its target already holds, naming them."""
    found = shifted_columns(column_profiles(batch), column_profiles(target))
    if found:
        raise SchemaMismatch(f"the values of {[batch.columns[i] for i in found]} belong to other columns of the target; nothing was written")
