"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, benchmark decontamination and tokenization.

Each stage consumes the full output of the previous stage. Outputs are materialized as Parquet in shared storage,
so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, treats null text as empty, and returns no rows for empty input. Rows
are keyed by both id and text, so dropping a row with a null or duplicate id does not affect other texts. The filter
stages preserve all input columns, regardless of their names.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm.corpus import read_table
from spokehouse.llm.decontamination import decontaminate
from spokehouse.llm.queries import default_vocabulary, token_round_trip, training_labels
from spokehouse.llm.simhash import drop_near_duplicates
from spokehouse.llm.toxicity import drop_toxic
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import build_session
from spokehouse.sources.files import FileSystemClient


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold for their language, including a null language.

    Exact duplicates are kept or dropped together.
    """
    return drop_toxic(
        docs, read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster, breaking ties by the smallest text hash.

    Null ids sort last. All texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with no benchmark item, including empty ones. Exact duplicates are kept or dropped together."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, token ids, token count, and digests of the token ids and the decoded text."""
    return token_round_trip(docs, default_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final output is retained in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as persist_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def write_stages(spark: SparkSession, data_dir: str, target: str) -> dict[str, str]:
    """Run the same stages as `run`, write each output under `target`, and return the output paths by stage name.

    A stage is complete once its `<stage>.done` marker points to its output directory. Reruns skip completed stages,
    so an interrupted run resumes without reading partial output. Use a different target for different input.
    """
    fs = FileSystemClient(spark)
    docs = read_table(spark, data_dir, "documents")
    output_paths = {}
    for name, stage in STAGES:
        marker_path = f"{target}/{name}.done"
        if not fs.exists(marker_path):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with scratch_space(spark):
                stage(spark, docs, data_dir).write.parquet(f"{target}/{attempt_dir}")
            fs.write_text(marker_path, attempt_dir)
        output_paths[name] = f"{target}/{fs.read_text(marker_path)}"
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--target", required=True, help="folder for the result of each stage"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    for name, output_path in write_stages(spark, options.data, options.target).items():
        print(name, spark.read.parquet(output_path).count(), output_path, sep="\t")


if __name__ == "__main__":
    main()
