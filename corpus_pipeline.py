"""Pipeline from raw documents to training token IDs: filter, deduplicate, decontaminate, mask and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.llm import stages
from tallywick.llm.inputs import read_table
from tallywick.sources.folder import Folder
from tallywick.sources.scratch import materialize, resolve_working_folder

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("pseudonyms", stages.mask_personal_data),
    ("sentencepiece", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage in order on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized to shared storage, so losing an executor recomputes at most part
    of one stage. Intermediate output is deleted as soon as the next stage has been written.
    """
    folder = Folder(spark, resolve_working_folder(spark))
    docs_df = read_table(spark, sf_dir, "documents")
    previous_stage = None
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir), f"{folder.path}/{name}")
        if previous_stage:
            folder.remove(previous_stage)
        previous_stage = name
    return docs_df
