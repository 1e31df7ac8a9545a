"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the columns of the table documents. The last
one returns the pieces of the packed sequences. Every stage's result is written as Parquet and read again by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import jobs
from tidepool.llm.layout import shared_folder

STAGES = [
    ("quality classifier", jobs.keep_good_documents),
    ("near-duplicate removal", jobs.keep_first_of_near_duplicates),
    ("passage removal", jobs.drop_repeated_passages),
    ("packing", jobs.pack_kept_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table documents in the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
