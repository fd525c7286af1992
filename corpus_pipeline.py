"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage consumes the full output of the previous one. Stage output is written to the shared
directory and read back, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from stitchwork.llm import jobs
from stitchwork.sources.folders import create_scratch_dir

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near_dedup", jobs.without_near_duplicates),
    ("substring_dedup", jobs.without_repeated_passages),
    ("decontamination", jobs.without_benchmark_text),
    ("mixing", jobs.mixed_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the ``documents`` table in ``sf_dir``.

    The result has the input columns plus ``domain``, ``rate`` and ``copy``. Each intermediate
    table is deleted as soon as the next one has been written.
    """
    docs_df = jobs.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        docs_df = stage_dir.store(stage(spark, docs_df, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs_df
