"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
including any extra ones. Null and empty texts pass through every stage and produce no tokens. Rows
with a null id are filtered for toxicity and tokenized, but are excluded from all comparisons. Rows
with the same id and text are treated as one document and are kept or dropped together. Empty input
produces empty output. Long texts are not split, so each must fit in a single task's memory.

Stage order matters because each stage sees the text as modified by earlier ones. Line deduplication
strips the lines that a multi-line near-duplicate shares with its original, so the remainder is no
longer detected as a near-duplicate. Use ``NEAR_DEDUP_FIRST_STAGES`` to drop such documents entirely.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.llm.decontamination import remove_contaminated_documents
from crewtally.llm.line_dedup import remove_repeated_lines
from crewtally.llm.near_dedup import remove_near_duplicates
from crewtally.llm.queries import (
    read_table,
    tokenize_documents,
    train_toxicity_model_with_holdout,
)
from crewtally.llm.support.batches import small_batches, configure_arrow_batch_size
from crewtally.session import build_session
from crewtally.sources.scratch import materialize_as_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    configure_arrow_batch_size(spark)
    return train_toxicity_model_with_holdout(docs, sf_dir).without_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier line sequences, dropping documents that contain nothing else."""
    deduplicated = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle similarity)."""
    configure_arrow_batch_size(spark)
    return remove_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    configure_arrow_batch_size(spark)
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    configure_arrow_batch_size(spark)
    return tokenize_documents(docs)


STAGES: list[Stage] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]
NEAR_DEDUP_FIRST_STAGES = [STAGES[0], STAGES[2], STAGES[1], *STAGES[3:]]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for _, stage in stages:
            docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of documents, labels and benchmark, as <name>.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--near-copies-first", action="store_true", help="before lines are cut"
    )
    options = parser.parse_args()
    order = NEAR_DEDUP_FIRST_STAGES if options.near_copies_first else STAGES
    run(build_session("corpus-pipeline"), options.data, order).write.parquet(
        options.output
    )
