"""Test that operators that materialize or number rows return the same results when tasks fail midway and retry."""

import pytest
from pyspark import TaskContext

from editscreen.llm import warc
from editscreen.llm.conversations import repair_conversations, build_repair_report
from editscreen.llm.cross_entropy import NgramSettings, cross_entropy_difference
from editscreen.llm.packing import pack_sequences
from editscreen.llm.simhash import near_duplicate_groups
from editscreen.llm.substrings import remove_repeated_passages
from editscreen.sources.scratch import temporary_folder
from tests.llm import corpus
from tests.support import assert_same_rows


def scores(documents):
    return cross_entropy_difference(
        documents, documents.filter("doc_id < 9"), NgramSettings(block_bytes=2000)
    )


def places(documents):
    return pack_sequences(
        documents.selectExpr("doc_id", "0 AS piece", "n_chars AS length"), capacity=1000
    )


def records(documents):
    spark = documents.sparkSession
    pages_df = documents.selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    archive_dir = warc.write_archives(pages_df, temporary_folder(spark))
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "record_type", "payload", "problem"
    )


def repairs(documents):
    turns_df = documents.selectExpr(
        "doc_id % 3 AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    )
    return build_repair_report(repair_conversations(turns_df, segment_turns=4))


@pytest.mark.parametrize(
    "operator",
    [scores, places, records, repairs, near_duplicate_groups, remove_repeated_passages],
)
def test_results_are_unchanged_after_task_retries(spark, operator):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this stands for a lost executor")
            yield batch[len(batch) // 2 :]

    documents = corpus.make_documents_df(
        spark,
        [(n, corpus.generate_text(n % 25, 10 + 3 * (n % 25))) for n in range(40)],
        2,
    )
    flaky_df = documents.mapInArrow(fail_on_first_attempt, documents.schema)
    assert_same_rows(operator(flaky_df), operator(documents).collect())
