"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other input tables. It preserves the input columns, including any extra ones, and returns an empty
DataFrame for empty input. Null text is treated as empty, and text is evaluated without truncation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.jaccard import drop_near_duplicates
from tallymill.llm.mixing import apply_mix
from tallymill.llm.queries import plan_production_mix, read_table
from tallymill.llm.secret_scan import redacted_text
from tallymill.llm.toxicity import drop_toxic, fit_toxicity_model
from tallymill.session import build_session
from tallymill.sources.scratch import Scratch, releasing_tables


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on `labels`. No-op without labels."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles. Empty texts are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. Other rows are unchanged."""
    redacted = redacted_text()
    redacted_length = length(redacted).cast(docs.schema["n_chars"].dataType)
    return docs.withColumns(
        {
            "text": coalesce(redacted, "text"),
            "n_chars": coalesce(redacted_length, "n_chars"),
        }
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so every source, including null, meets its target weight."""
    return apply_mix(docs, plan_production_mix(docs))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, releasing each stage's output once the next is saved."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        with releasing_tables(spark, "stage"):
            docs = scratch.save(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "inputs", help="folder of documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
