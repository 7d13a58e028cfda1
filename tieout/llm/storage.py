"""Intermediate tables of the corpus operators, written once to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tieout.session import new_run_dir

#: A word: a run of characters other than space and the five ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder and read it back.

    Later steps then start from shared files: they never repeat the work behind
    ``df`` and survive the loss of an executor.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
