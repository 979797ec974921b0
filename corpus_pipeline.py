"""The training-corpus pipeline: documents in, encoded clean documents out.

Each stage's result is stored as Parquet and read again as the next stage's documents, so a run
can be watched stage by stage and a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.llm import bpe, decontamination, language, secrets, simhash
from weft.llm.frames import written

STAGES = [
    ("identify-language", language.identified_stage),
    ("near-duplicates", simhash.deduplicate_stage),
    ("decontaminate", decontamination.decontaminate_stage),
    ("redact-secrets", secrets.redact_stage),
    ("encode", bpe.encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
