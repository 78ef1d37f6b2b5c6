"""Tests for invariants shared by all text jobs."""

import inspect

import pytest

from caremarts.llm import jobs
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    PAGES_SCHEMA,
    with_conflicting_columns,
    write_corpus,
)
from tests.tables import create_df

JOBS = [job for _, job in inspect.getmembers(jobs) if inspect.getmodule(job) is jobs]
JVM_ONLY_JOBS = [
    jobs.personal_data,
    jobs.url_verdicts,
    jobs.exact_copies,
    jobs.source_mix,
]


@pytest.fixture(
    scope="module", params=[0, len(EDGE_CASE_DOCUMENTS)], ids=["empty", "odd"]
)
def corpus(request, spark, tmp_path_factory):
    rows = EDGE_CASE_DOCUMENTS[: request.param]
    tables = {
        "documents": create_df(spark, rows, DOCUMENTS_SCHEMA),
        "labels": create_df(
            spark, [(row[0], n % 2, n % 2) for n, row in enumerate(rows)], LABELS_SCHEMA
        ),
        "pages": create_df(
            spark,
            [(doc_id, source, text) for doc_id, text, _, source in rows],
            PAGES_SCHEMA,
        ),
    }
    tables_with_conflicts = {
        name: with_conflicting_columns(df) for name, df in tables.items()
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables_with_conflicts), [
        row[0] for row in rows
    ]


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_row_per_input_row(spark, corpus, job, capsys):
    corpus_dir, expected_ids = corpus
    result = job(spark, corpus_dir)
    assert sorted((row[0] for row in result.collect()), key=str) == sorted(
        expected_ids, key=str
    )

    result.explain()
    plan = capsys.readouterr().out
    forbidden_operators = ["Cartesian", "NestedLoop"] + [
        "Python",
        "Arrow",
        "Pandas",
    ] * (job in JVM_ONLY_JOBS)
    assert not [operator for operator in forbidden_operators if operator in plan]
