"""Tests for join key discovery, spelling suggestions and association rules against reference results."""

import random
from collections import Counter, defaultdict

import pytest

from tallyweave.operators.associations import association_rules, frequent_word_sets
from tallyweave.operators.key_discovery import find_join_key_candidates
from tallyweave.operators.spelling import spelling_suggestions
from tallyweave.queries import discovery
from tallyweave.sources.tables import read_table
from tests.support import collect_multiset, count_words, split_words, make_lines_df


def test_finds_expected_foreign_key_candidates(spark):
    long_text = "x" * 40
    order_rows = [(1, "1", 1.0), (1, long_text, 1.0), (3, long_text + "y", None)]
    person_rows = [(1, long_text), (2, None), (None, None), (2**32 + 3, "3")]
    orders = spark.createDataFrame(order_rows, "c int, n string, p double")
    people = spark.createDataFrame(person_rows, "`i.d` long, name string")
    assert collect_multiset(
        find_join_key_candidates({"o": orders, "p": people, "none": orders.select("p")})
    ) == Counter(
        [
            ("o.c", "p.i.d", 1, 1 / 2, 2, True),
            ("p.i.d", "o.c", 1, 1 / 3, 1, False),
            ("o.n", "p.name", 1, 1 / 3, 1, True),
            ("p.name", "o.n", 1, 1 / 2, 1, True),
        ]
    )


def is_one_prefix_edit_apart(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left != right and (
        right in (left[1:], left[1::-1] + left[2:]) or right[1:] in (left, left[1:])
    )


def reference_suggestions(counts: dict[str, int]) -> Counter:
    rows = Counter()
    frequent_words = [word for word in counts if counts[word] >= 10]
    for word, count in counts.items():
        if candidates := [
            term
            for term in frequent_words
            if counts[term] >= 10 * count and is_one_prefix_edit_apart(word, term)
        ]:
            suggestion = min(
                candidates, key=lambda term: (-counts[term], term.encode())
            )
            rows[word, count, len(candidates), suggestion, counts[suggestion]] += 1
    return rows


def test_spelling_candidates_are_counted_once_for_every_edit_type(spark, either_size):
    rng = random.Random(0)
    spellings = [
        "".join(rng.choices("aab😀～", k=rng.randint(1, 5))) for _ in range(900)
    ]
    spellings += [
        f"{'x' * 1_500}{middle}{'y' * 1_500}"
        for middle in ("", "a", "b", "ab", "ba", "x", "abc")
    ]
    counts = {word: rng.choice([1, 1, 2, 10, 19, 20, 200]) for word in spellings}
    counts_df = spark.createDataFrame(list(counts.items()), "word string, cnt long")
    assert collect_multiset(spelling_suggestions(counts_df)) == reference_suggestions(
        counts
    )


def reference_rules(lines: list[str | None]) -> dict[tuple, tuple]:
    inverted_index = defaultdict(set)
    for line_id, line in enumerate(lines):
        for word in split_words(line):
            inverted_index[word].add(line_id)
    indexed_line_ids = set().union(*inverted_index.values())
    min_support = max(10, len(indexed_line_ids) / 1000)
    supports = {}

    def extend_itemset(itemset: tuple, line_ids: set, candidates: list[str]) -> None:
        frequent_words = [
            word
            for word in candidates
            if len(line_ids & inverted_index[word]) >= min_support
        ]
        for i, word in enumerate(frequent_words):
            supports[*itemset, word] = len(line_ids & inverted_index[word])
            extend_itemset(
                (*itemset, word),
                line_ids & inverted_index[word],
                frequent_words[i + 1 :],
            )

    extend_itemset((), indexed_line_ids, sorted(inverted_index, key=str.encode))
    rules = {}
    for itemset, support in supports.items():
        for consequent in itemset:
            antecedent = tuple(item for item in itemset if item != consequent)
            if antecedent and (confidence := support / supports[antecedent]) >= 0.5:
                lift = (
                    confidence * len(indexed_line_ids) / len(inverted_index[consequent])
                )
                rules[" ".join(antecedent), consequent] = pytest.approx(
                    (support, confidence, lift)
                )
    return rules


def test_itemset_size_is_unbounded_and_thresholds_are_inclusive(spark):
    lines = (
        ["e d c b a a", "a x"] * 11
        + ["p q"] * 10
        + [f"w{i}" for i in range(10_968)]
        + [None, " "]
    )
    itemsets = frequent_word_sets(make_lines_df(spark, lines))
    assert itemsets.count() == 2**5 - 1 + 2
    rules = {row[:2]: row[2:] for row in association_rules(itemsets).collect()}
    assert rules == reference_rules(lines) and rules["a", "x"] == (11, 0.5, 500)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_spelling_and_association_queries_match_reference(
    request, spark, data_root, tables
):
    data_dir = (
        str(data_root / "sf0.001")
        if tables == "sample"
        else request.getfixturevalue(f"{tables}_dir")
    )
    if tables == "awkward":
        request.getfixturevalue("as_if_large")
    lines = [row.line for row in read_table(spark, data_dir, "text_lines").collect()]
    assert collect_multiset(
        discovery.spelling_suggestions(spark, data_dir)
    ) == reference_suggestions(count_words(lines))
    rules = discovery.word_association_rules(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in rules} == reference_rules(lines) and len(
        rules
    ) == len(set(rules))
