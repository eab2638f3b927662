"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from folio.llm.scratch import stored


def components(edges: DataFrame) -> DataFrame:
    """id and label, the smallest id that it is connected with, for all ids in edges (a, b).

    Each turn, every id links itself and all around it to the smallest id among them. Stars around
    their smallest id stay as they are, and the turns end once only such stars are left; long
    chains shrink fast. Links are stored each turn, which bounds the plan.
    """
    ends = lambda table: table.agg(F.count("*"), F.sum(F.xxhash64("id", "label").cast("decimal(38,0)"))).first()
    links = stored(edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("label")).distinct(), "links")
    before = ends(links.where("id != label"))
    while True:
        around = links.union(links.select("label", "id")).toDF("id", "other")
        least = around.groupBy("id").agg(F.least("id", F.min("other")).alias("label"))
        links = stored(around.join(least, "id").select(F.explode(F.array("id", "other")).alias("id"), "label").distinct(), "links")
        now = ends(links.where("id != label"))
        if now == before:
            return links
        before = now
