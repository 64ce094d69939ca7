"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has two long columns, whatever their names.  Returns ``id,
    component`` for each id that is linked to a smaller one; all other ids are
    their own component.  Links whose end is null or which join an id to
    itself are ignored.

    Large-star and small-star steps alternate: each id hands its neighbours to
    the smallest of them until every component is a star around its smallest
    id.  The smallest neighbour is found by an aggregate that combines before
    the shuffle, and is stored before it is joined back, so that adaptive execution
    can split the join of an id with very many links.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("low")).where("id > low").distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return pairs.select("id", F.col("low").alias("component"))
        before = now
        both = pairs.union(pairs.select("low", "id"))
        least = stored(both.groupBy("id").agg(F.least(F.min("low"), F.col("id")).alias("least")), "least_links")
        large = both.join(least, "id").where("low > id").select(F.col("low").alias("id"), F.col("least").alias("low"))
        least = stored(large.groupBy("id").agg(F.min("low").alias("least")), "least_links")
        small = large.join(least, "id").select(
            F.when(F.col("low") == F.col("least"), F.col("id")).otherwise(F.col("low")).alias("id"),
            F.col("least").alias("low"),
        )
        pairs = stored(small.distinct(), "links")
