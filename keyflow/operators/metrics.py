"""Side metrics computed in the same pass as a job, through ``Observation``.

An ``Observation`` is filled by the first action on the observed DataFrame and keeps
that value afterwards, so, unlike an accumulator, reruns and later actions never count
twice. Its value is only available after an action, so these helpers run the action
themselves (writing the job's result) and return the result together with the metrics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def observe(df: DataFrame, name: str, metrics: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach aggregate ``metrics`` to ``df``; they are filled by the first action on it."""
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in metrics.items()]), obs


def watched_value_metrics(col: str, watched: Sequence[str]) -> dict[str, Column]:
    """One metric per watched value: how many rows have ``col`` exactly equal to it."""
    return {f"watch_{i}": F.count_if(F.col(col) == F.lit(w)) for i, w in enumerate(watched)}


def write_and_observe(
    df: DataFrame,
    path: str,
    name: str,
    metrics: Mapping[str, Column],
    format: str = "parquet",
) -> tuple[DataFrame, dict[str, object]]:
    """Write ``df`` once to ``path`` while computing ``metrics``; return (written rows, metrics)."""
    observed, obs = observe(df, name, metrics)
    observed.write.mode("errorifexists").format(format).save(path)
    spark: SparkSession = df.sparkSession
    return spark.read.format(format).load(path), dict(obs.get)
