"""Benchmark contamination tests: verbatim matches, re-parameterised matches and near misses. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tallymill.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tallymill.llm.queries import benchmark_contamination
from tallymill.sources.tables import create_small_dataframe
from tests.llm.corpus import create_documents_df, generate_prose, read_table_rows, words

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and then lends {b} a basket of {m} pears. "
    "How far does {a} walk on the way back home, and how many pears does {b} carry?"
)
RENDERED_QUESTION = QUESTION_TEMPLATE.format(a="Nora", b="Ivo", n=3, m=12, unit="miles")
PASSAGE = generate_prose("passage", 50)
ROUTE_QUESTION = "Did Ada ride from Lund to Oslo in 9 hours, or did Bo sail to Riga before May ended?"
PLAIN_WORDS = words("plain", 24)
RACE_TEMPLATE = (
    "{a} runs {n} miles and {b} runs {m} miles. How many miles do {a} and {b} run?"
)
PEARS_TEMPLATE = (
    "{a} has {n} pears and gives {m} of them to {b}. How many pears does {a} have left?"
)
FENCE_TEMPLATE = (
    "If {a} paints {n} boards of the fence, what is left for {b} once {a} stops?"
)
MEAN_TEMPLATE = "Find the mean value of {}."
BENCHMARK_ITEMS = [
    (1, RENDERED_QUESTION),
    (2, PASSAGE),
    (3, "name the longest river anywhere"),
    (4, "2 3 5 7 11 13 17 19 23 29"),
    (5, "yes or no"),
    (6, None),
    (7, ""),
    (None, generate_prose("nameless", 20)),
    (8, "小明有三个苹果他又买了五个现在一共有几个苹果"),
    (9, ROUTE_QUESTION),
    (10, " ".join(PLAIN_WORDS)),
    (11, RACE_TEMPLATE.format(a="Nora", b="Ivo", n=3, m=5)),
    (12, MEAN_TEMPLATE.format(list(range(40, 56)))),
    (13, PEARS_TEMPLATE.format(a="Nora", b="Ivo", n=12, m=3)),
    (14, FENCE_TEMPLATE.format(a="Anna Lena", b="Jean-Luc", n="two hundred")),
    (1, RENDERED_QUESTION),
]

# Case name -> (text to embed in a document, expected `item_id`, expected `reparameterised`).
CONTAMINATED_CASES = {
    "verbatim": (RENDERED_QUESTION, 1, False),
    "new slots": (
        QUESTION_TEMPLATE.format(a="Omar", b="Lea", n="4.5", m="nine", unit="km"),
        1,
        True,
    ),
    "swapped names": (
        QUESTION_TEMPLATE.format(a="Ivo", b="Nora", n=3, m=12, unit="miles"),
        1,
        True,
    ),
    "mostly slots": (RACE_TEMPLATE.format(a="Omar", b="Lea", n=4, m=7), 11, True),
    "mostly slots, verbatim": (
        RACE_TEMPLATE.format(a="Nora", b="Ivo", n=3, m=5),
        11,
        False,
    ),
    "new list in a question": (MEAN_TEMPLATE.format(list(range(70, 86))), 12, True),
    "longer name": (PEARS_TEMPLATE.format(a="Mary Ann", b="Lea", n=25, m=4), 13, True),
    "longer number": (
        PEARS_TEMPLATE.format(a="Omar", b="Lea", n=25, m="twenty-one"),
        13,
        True,
    ),
    "fraction": (PEARS_TEMPLATE.format(a="Omar", b="Lea", n=25, m="1/2"), 13, True),
    "fraction in lower case": (
        PEARS_TEMPLATE.format(a="Nora", b="Ivo", n=8, m="1/2").lower(),
        13,
        True,
    ),
    "longer name after a capital": (
        "So " + PEARS_TEMPLATE.format(a="Li Na", b="Lea", n=9, m=4),
        13,
        True,
    ),
    "verbatim after a capital": (
        "So " + PEARS_TEMPLATE.format(a="Nora", b="Ivo", n=12, m=3),
        13,
        False,
    ),
    "shorter values": (FENCE_TEMPLATE.format(a="Omar", b="Lea", n=7), 14, True),
    "same long values": (
        FENCE_TEMPLATE.format(a="Anna Lena", b="Jean Luc", n="two hundred"),
        14,
        False,
    ),
    "upper case": (PASSAGE.upper(), 2, False),
    "lower case": (RENDERED_QUESTION.lower(), 1, False),
    "title case": (PASSAGE.title(), 2, False),
    "many names in lower case": (ROUTE_QUESTION.lower(), 9, False),
    "mixed case": (
        " ".join(w if n % 3 else w.title() for n, w in enumerate(PLAIN_WORDS)),
        10,
        False,
    ),
    "new number in upper case": (
        ROUTE_QUESTION.replace("9 hours", "two days").upper(),
        9,
        True,
    ),
    "respaced": (PASSAGE.replace(".", " !").replace(" ", "\n "), 2, False),
    "thirteen words": (" ".join(PASSAGE.split()[11:24]), 2, False),
    "word put in": (PASSAGE.replace(". ", " indeed. "), 2, False),
    "short item": ("Name the longest river, anywhere!", 3, False),
    "same numbers": ("2, 3, 5, 7, 11, 13, 17, 19, 23, 29", 4, False),
    "item without id": (generate_prose("nameless", 20), None, False),
    "unspaced script": (
        "题目：小明有三个苹果，他又买了五个，现在一共有几个苹果？",
        8,
        False,
    ),
    "end of a long text": (
        generate_prose("long", 100_000) + " " + RENDERED_QUESTION,
        1,
        False,
    ),
}
CLEAN_CASES = {
    "unrelated": generate_prose("unrelated"),
    "twelve words": " ".join(PASSAGE.split()[11:23]),
    "names merged": QUESTION_TEMPLATE.format(a="Omar", b="Omar", n=4, m=9, unit="km"),
    "name split": QUESTION_TEMPLATE.replace("{a}", "Omar", 1).format(
        a="Tea", b="Lea", n=4, m=9, unit="km"
    ),
    "mostly slots, names merged": RACE_TEMPLATE.format(a="Omar", b="Omar", n=4, m=7),
    "list without its question": str(list(range(70, 86))),
    "longer names merged": PEARS_TEMPLATE.format(a="Mary Ann", b="Mary Ann", n=25, m=4),
    "longer name split": PEARS_TEMPLATE.replace("{a}", "Mary Ann", 1).format(
        a="Li Na", b="Lea", n=9, m=4
    ),
    "other numbers": "1 2 3 4 5 6 7 8 9 10 11 12",
    "common phrase": "yes or no",
}


def embed_in_filler(name, text):
    return " ".join([*words(name, 30), text, *words(name + "'", 30)])


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.fixture(scope="module")
def docs(spark):
    case_texts = {
        name: text for name, (text, *_) in CONTAMINATED_CASES.items()
    } | CLEAN_CASES
    rows = [(name, embed_in_filler(name, text)) for name, text in case_texts.items()]
    return create_small_dataframe(
        spark, [*rows, ("null", None), ("empty", "")], "doc_id string, text string"
    )


@pytest.fixture(scope="module")
def flags(docs, benchmark):
    return {row.doc_id: row for row in flag_contaminated(docs, benchmark).collect()}


@pytest.mark.parametrize("name", CONTAMINATED_CASES)
def test_flags_contaminated_document(flags, name):
    row = flags[name]
    assert (row.contaminated, row.n_items) == (True, 1)
    assert (row.item_id, row.reparameterised) == CONTAMINATED_CASES[name][1:]


def test_matched_words_includes_slot_heavy_windows(flags):
    assert flags["mostly slots"].matched_words == 17
    assert flags["new list in a question"].matched_words == 21


def test_matches_full_item_when_slot_values_differ_in_length(flags):
    names = ["longer name", "longer number", "fraction", "shorter values"]
    assert [flags[name].matched_words for name in names] == [18, 18, 18, 20]


@pytest.mark.parametrize("name", [*CLEAN_CASES, "null", "empty"])
def test_does_not_flag_clean_document(flags, name):
    assert flags[name][1:] == (False, 0, False, None, 0)


@pytest.mark.parametrize("limit", [1, 50_000])
def test_scans_documents_once_when_benchmark_exceeds_broadcast_limit(
    spark, docs, benchmark, limit
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_df = docs.mapInArrow(count_rows, docs.schema)
    leaks = find_leaks(
        instrumented_df, benchmark, OverlapConfig(broadcast_bytes=limit)
    ).collect()
    assert sorted(row.doc_id for row in leaks) == sorted(CONTAMINATED_CASES)
    assert all(
        (row.item_id, row.reparameterised) == CONTAMINATED_CASES[row.doc_id][1:]
        for row in leaks
    )
    assert rows_scanned.value == docs.count()


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, benchmark):
    rows = [
        (1, RENDERED_QUESTION),
        (1, RENDERED_QUESTION),
        (2, "fine"),
        (2, "fine"),
        (None, RENDERED_QUESTION),
        (3, None),
    ]
    extra_columns = {
        name: F.lit(name) for name in ("key", "item_id", "start", "values", "width")
    }
    clean_df = drop_contaminated(
        create_documents_df(spark, rows).withColumns(extra_columns), benchmark
    )
    assert sorted(clean_df.collect()) == [
        (*row, *extra_columns) for row in (rows[2], rows[3], rows[5])
    ]


def test_handles_empty_tables(spark, benchmark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, RENDERED_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )
    assert flag_contaminated(create_documents_df(spark, []), benchmark).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, larger_sample):
    items = [row["text"].upper() for row in read_table_rows(larger_sample, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"].upper() for item in items)
        for row in read_table_rows(larger_sample, "documents")
    }
    actual = benchmark_contamination(spark, larger_sample).collect()
    assert {row.doc_id: row.contaminated for row in actual} == expected
    assert any(expected.values())
