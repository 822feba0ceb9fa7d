"""Prepare raw documents for training: quality filtering, language filtering, near-deduplication and sequence packing.

Each stage receives the previous stage's full output and trains its model on that data. Filtering stages only drop rows;
they preserve all input columns, including extra ones. Every stage returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py --tables TABLES --output OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from editscreen.llm import language, packing, quality, simhash
from editscreen.llm.queries import chunk_with_checksums, read_corpus_table
from editscreen.session import build_session
from editscreen.sources.folders import publish_table
from editscreen.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by a quality classifier co-trained on the ``labels`` table.

    Null text counts as blank, and null metadata is treated as a regular value. Long texts are not truncated, and
    duplicate rows get the same result.
    """
    return quality.filter_by_quality(
        docs, quality.co_train(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently assigned to one of the corpus languages.

    Rows with null text are dropped. Rows without a ``lang`` are classified but excluded from training. Long texts are
    not truncated, and duplicate rows get the same result.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and blank texts are duplicates of each other. Long texts are not truncated, and identical rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every document, then pack the chunks into 2,048-token sequences.

    Null text yields only the end token, long texts are split into multiple chunks, and duplicate rows are each packed.
    """
    return packing.pack_sequences(chunk_with_checksums(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and publish one row of token ids per sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="where the result is published as a new version"
    )
    args = parser.parse_args()
    publish_table(
        packing.assemble_sequences(run(build_session(), args.tables)), args.output
    )


if __name__ == "__main__":
    main()
