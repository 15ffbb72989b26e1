"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` rows of each label: (id, text, label).

    ``docs`` has id and text, ``labels`` has id and label. The choice follows a hash of the id, so it
    does not depend on partitioning. It is made on ids alone; texts are joined to it afterwards. Rows
    with a null id or label are left out.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (labels.where("id is not null and label is not null").select("id", "label").distinct()
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place"))
    return docs.join(F.broadcast(chosen), "id")
