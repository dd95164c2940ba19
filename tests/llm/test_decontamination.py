"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import re

import pytest

from roomair.llm.corpus import read_table
from roomair.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    find_contamination,
)
from roomair.llm.queries import benchmark_contamination
from tests.llm.samples import random_text, table, sorted_rows, with_edge_case_rows

ITEM_COLUMNS = ("item_id", "text")
QUESTION_TEMPLATE = "{} walks {} {} to school and {} walks {} {} more than {}. How far does {} walk in {} days?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "km", "Sue", 2, "km", "Tom", "Sue", 5
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "Name the largest moon of Saturn."),
    (3, "17 + 4 * 9 - 12 / 3 + 8 - 1 + 20 - 6 + 11 = ?"),
    (4, random_text(1, 40)),
    (5, random_text(1, 40)),
    (6, "Yes or no?"),
    (7, "一只青蛙有四条腿请问三只青蛙一共有多少条腿"),
    (None, random_text(2, 12)),
    (8, None),
    (9, ""),
]
COPIED, REWORKED = (True, False), (False, True)
CONTAMINATED_TEXTS = {
    f"{random_text(3, 50)} {ORIGINAL_QUESTION} {random_text(4, 50)}": (1, *COPIED),
    ORIGINAL_QUESTION.lower().replace(" ", " \n| "): (1, *COPIED),
    ORIGINAL_QUESTION.upper(): (1, *COPIED),
    QUESTION_TEMPLATE.format(
        "Émile", "1,200.5", "miles", "Ana", "seven", "miles", "Émile", "Ana", 12
    ): (1, *REWORKED),
    " ".join(
        QUESTION_TEMPLATE.format(a, 8, "m", b, 9, "m", a, b, 4)
        for a, b in (("Al", "Bo"), ("Cy", "Di"))
    ): (1, *REWORKED),
    "Quiz: name the largest moon of Saturn!": (2, *COPIED),
    "so 17+4*9-12/3+8-1+20-6+11": (3, *COPIED),
    f"{random_text(5, 80_000)} {' '.join(random_text(1, 40).split()[7:17])}": (
        4,
        *COPIED,
    ),
    "题目：一只青蛙有四条腿，请问三只青蛙一共有多少条腿？": (7, *COPIED),
    random_text(2, 12): (None, *COPIED),
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Al", 8, "miles", "Bo", 9, "miles", "Cy", "Bo", 4),
    QUESTION_TEMPLATE.format("Al", 8, "miles", "Al", 9, "miles", "Al", "Al", 4),
    QUESTION_TEMPLATE.format("Al", 8, "miles", "Bo", 9, "hours", "Al", "Bo", 4),
    QUESTION_TEMPLATE.format(1, "Al", "miles", 2, "Bo", "miles", 1, 2, "Cy"),
    "Name the largest moon of Jupiter. Yes or no?",
    "1 2 3 4 5 6 7 8 9 10 11 12",
    " ".join(random_text(1, 40).split()[:9]),
    " ".join(random_text(1, 40).split()[9:18]),
]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("matching", [MatchingConfig(), MatchingConfig(filter_words=1)])
def test_detects_copies_and_consistent_substitutions_regardless_of_filter_size(
    spark, matching
):
    rows = [
        *with_edge_case_rows([*CONTAMINATED_TEXTS, *CLEAN_TEXTS]),
        (None, ORIGINAL_QUESTION.upper()),
        (10**12, ORIGINAL_QUESTION.upper()),
    ]
    result = find_contamination(
        table(spark, rows), table(spark, BENCHMARK_ITEMS, ITEM_COLUMNS), matching
    ).selectExpr(
        "doc_id",
        "contaminated",
        "item_id",
        "n_copied_windows > 0",
        "n_reworked_windows > 0",
    )
    expected = [
        (
            doc_id,
            text in CONTAMINATED_TEXTS,
            *CONTAMINATED_TEXTS.get(text, (None, False, False)),
        )
        for doc_id, text in rows
    ]
    assert sorted_rows(result) == sorted_rows(expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = with_edge_case_rows(CLEAN_TEXTS)
    documents = table(
        spark, [*clean_rows, (0, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION)]
    )
    decontaminated = drop_contaminated(
        documents, table(spark, BENCHMARK_ITEMS, ITEM_COLUMNS)
    )
    assert decontaminated.columns == documents.columns
    assert sorted_rows(decontaminated.select("doc_id", "text")) == sorted_rows(
        clean_rows
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, BENCHMARK_ITEMS, ITEM_COLUMNS)
        ).collect()
        == []
    )
    result = find_contamination(
        table(spark, [(1, ORIGINAL_QUESTION)]), table(spark, [], ITEM_COLUMNS)
    )
    assert sorted_rows(result) == [(1, False, None, 0, 0)]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, test_data
):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row.text.lower()))

    items = [
        normalize_text(item)
        for item in read_table(spark, test_data / "sf0.01", "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize_text(row)
        for row in read_table(spark, test_data / "sf0.01", "documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    result = benchmark_contamination(spark, test_data / "sf0.01").select(
        "doc_id", "contaminated"
    )
    assert dict(result.collect()) == expected
