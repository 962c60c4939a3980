"""Test detection of verbatim and re-parameterised benchmark items. The questions and people are fictional."""

import random
import re

from docketry.llm import decontamination, queries
from tests.llm.corpus import (
    documents,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support import read_rows, collect_rows

QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the market and buys {5} pears for {1}. Later {2} walks back home and gives "
    "the rest to {3}. How far did {0} walk in total?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", "Ann", 12, 5, "miles")
ARITHMETIC_ITEM = "Calculate 17 + 4 * 91 - 3 + 250 / 5 - 66 + 8 * 12 + 1"
SHORT_ITEM = "what do honey bees eat"


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def find_and_flag_leaks(docs_df, items_df):
    return decontamination.flag_leaks(
        docs_df, decontamination.find_leaks(docs_df, items_df)
    )


def test_classifies_benchmark_item_variants(spark):
    cases = [
        (BENCHMARK_ITEM, [0], False),
        (BENCHMARK_ITEM.lower().replace(" ", " \n "), [0], False),
        (BENCHMARK_ITEM.upper().replace(".", "!!"), [0], False),
        (BENCHMARK_ITEM.title(), [0], False),
        (" ".join(BENCHMARK_ITEM.split()[:13]), [0], False),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", "Raj", "Zoë", "Raj", "1,200.5", "seven", "km"
            ),
            [0],
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Zoë", "Raj", "Lee", "Eva", 12, 5, "miles"),
            [],
            False,
        ),
        (" ".join(BENCHMARK_ITEM.split()[:12]), [], False),
        (ARITHMETIC_ITEM, [1], False),
        (re.sub(r"\d+", "3", ARITHMETIC_ITEM), [], False),
        ("What do honey bees eat?", [2], False),
        ("what do honey bees drink", [], False),
        ("Too short!", [3], False),
        ("too long", [], False),
        ("do honey bees eat", [], False),
    ]
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, rng.randint(100, 130))} {text} {random_text(rng, 9)}"
        for text, _, _ in cases
    ]
    result_df = find_and_flag_leaks(
        documents(spark, enumerate(texts)),
        benchmark(
            spark, BENCHMARK_ITEM, ARITHMETIC_ITEM, SHORT_ITEM, "too short", "", None
        ),
    )
    actual = [
        (row.contaminated, row.item_ids, row.reparameterised)
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (bool(item_ids), item_ids, reparameterised)
        for _, item_ids, reparameterised in cases
    ]


def test_detects_items_made_mostly_of_template_slots(spark):
    items = [
        "John Smith drives 60 miles in 2 hours. Mary Jones drives 90 miles in 3 hours. Who is faster?",
        "Convert 12 miles 300 yards into kilometers and meters.",
        "Who wrote Moby Dick?",
        "What is 15% of 80 dollars?",
    ]
    cases = {
        "Omar Reyes drives 75 km in 4 minutes. Ada King drives 110 km in 5 minutes. Who is faster?": [
            0
        ],
        "Convert 7 miles 45 yards into kilometers and meters.": [1],
        "Convert 3 pounds 9 ounces into kilograms and grams.": [1],
        "Who wrote Moby Dick?": [2],
        "who wrote moby dick": [2],
        "What is 35% of 120 euros?": [3],
        "the man who wrote Oliver Twist": [],
        "Omar Reyes 75 km 4 minutes Ada King 110 km 5 minutes": [],
        "Total " + " ".join(map(str, range(100, 140))): [],
    }
    docs_df = documents(
        spark,
        [
            (n, f"some words before. {text} and some after")
            for n, text in enumerate(cases)
        ],
    )
    assert collect_sorted_tuples(
        find_and_flag_leaks(docs_df, benchmark(spark, *items, ARITHMETIC_ITEM)),
        "doc_id",
        "item_ids",
    ) == list(enumerate(cases.values()))


def contains_item(text: str, item: str) -> bool:
    """Check whether the text contains the item by brute-force template matching at every token offset.

    Both inputs must contain only plain words, numbers, capitalised names and units.
    """

    def to_template(tokens, mask_names=True):
        def normalise_token(token):
            if token.isdigit() or token in decontamination.UNITS:
                return token.isdigit()
            return "<name>" if mask_names and token.istitle() else token.lower()

        return list(map(normalise_token, tokens))

    text_tokens = text.split()
    item_tokens = item.split()
    covered_positions = set()
    ngram_size = max(size for size in (1, 2, 4, 8) if size <= len(item_tokens))
    for offset in range(-len(item_tokens), len(text_tokens)):
        matched_positions = set()
        for start in range(max(-offset, 0), len(item_tokens) - ngram_size + 1):
            window = to_template(
                text_tokens[start + offset : start + offset + ngram_size]
            )
            item_ngram = item_tokens[start : start + ngram_size]
            if window in (
                to_template(item_ngram),
                to_template(item_ngram, mask_names=False),
            ):
                matched_positions.update(range(start, start + ngram_size))
        pairs = {
            (item_tokens[position], text_tokens[position + offset])
            for position in matched_positions
        }
        slot_bindings = {
            (old, new) for old, new in pairs if to_template([old]) != [old]
        }
        is_consistent = min(
            len({pair[side] for pair in slot_bindings}) for side in (0, 1)
        ) >= 0.8 * len(slot_bindings)
        is_anchored = sum(
            old == new and not old.isdigit() for old, new in pairs
        ) >= 3 or all(a == b for a, b in pairs)
        if (
            is_consistent
            and is_anchored
            and (len(item_tokens) >= 8 or len(matched_positions) == len(item_tokens))
        ):
            covered_positions |= matched_positions
    return (
        len(covered_positions) >= 13 or len(covered_positions) / len(item_tokens) >= 0.7
    )


def test_template_detection_matches_brute_force(spark):
    rng = random.Random(0)
    vocabs = [
        random_text(rng, 12).split(),
        "Ann Bob Eva Raj Zoë".split(),
        "1 7 12 40 365".split(),
        "km kg hours".split(),
    ]
    vocab_by_token = {token: vocab for vocab in vocabs for token in vocab}

    def sample_tokens(n_tokens):
        return [
            rng.choice(vocab) for vocab in rng.choices(vocabs, [3, 1, 2, 1], k=n_tokens)
        ]

    def mutate_item(item):
        mutation_rate = rng.choice([0, 0.2, 0.6])
        suffix = item[rng.choice([0, 0, 1, 4]) :]
        return [
            (
                rng.choice(vocab_by_token[token])
                if token not in vocabs[0] and rng.random() < mutation_rate
                else token
            )
            for token in suffix
        ]

    items = [sample_tokens(n_tokens) for n_tokens in (2, 3, 5, 7, 8, 9, 12, 16, 25)]
    texts = [
        " ".join(
            sample_tokens(rng.randrange(5))
            + mutate_item(rng.choice(items))
            + sample_tokens(3)
        )
        for _ in range(300)
    ]
    items = list(map(" ".join, items))
    expected = [
        [item_id for item_id, item in enumerate(items) if contains_item(text, item)]
        for text in texts
    ]
    actual = (
        find_and_flag_leaks(
            documents(spark, enumerate(texts)), benchmark(spark, *items)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_ids for row in actual] == expected
    assert (
        50 < sum(row.contaminated for row in actual) < 250
        and sum(row.reparameterised for row in actual) > 15
    )


def test_query_matches_substring_search(spark, sample_dir):
    def normalise_text(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        row["item_id"]: normalise_text(row["text"])
        for row in read_rows(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalise_text(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["item_ids"]
        for row in collect_rows(queries.benchmark_leaks(spark, sample_dir))
    } == expected


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(random.Random(1), 200_000)} {BENCHMARK_ITEM}"
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, "clean"),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (4, long_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    items_df = spark.createDataFrame(
        [(7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)],
        "item_id long, text string",
    )
    leaks_df = decontamination.find_leaks(docs_df, with_clashing_columns(items_df))
    assert collect_sorted_tuples(
        decontamination.flag_leaks(docs_df, leaks_df), "doc_id", "item_ids", "coverage"
    ) == [
        (1, [], 0.0),
        (2, [], 0.0),
        (3, [7], 1.0),
        (3, [7], 1.0),
        (3, [], 0.0),
        (4, [7], 1.0),
        (None, [7], 1.0),
        (None, [], 0.0),
    ]
    clean_df = decontamination.drop_leaks(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean"),
        (None, "clean"),
    ]


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEM)])
    assert collect_sorted_tuples(
        find_and_flag_leaks(docs_df, benchmark(spark)), "doc_id", "contaminated"
    ) == [(1, False)]
    assert find_and_flag_leaks(
        docs_df.limit(0), benchmark(spark, BENCHMARK_ITEM)
    ).isEmpty()
