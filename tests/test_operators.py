"""Test generic operators against brute-force results, with key skew and many partitions."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casetally.errors import InputError
from casetally.functions.similarity import similarity
from casetally.operators.classify import classify
from casetally.operators.columns import move_after, require_columns
from casetally.operators.components import connected_components
from casetally.operators.hierarchy import find_roots, sum_descendants
from casetally.operators.inference import with_inferred_types
from casetally.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    first_per_key,
    lookup,
)
from casetally.operators.ordered import (
    with_running_aggregates,
    split_by_range,
    with_row_number,
    with_rank,
)
from casetally.operators.percentiles import exact_percentiles
from casetally.operators.similarity_join import best_matches, single_edit_edges
from casetally.settings import STANDARD_TAGS
from tests.support.compare import assert_same_rows, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def events(spark, rng):
    keys = ["hot"] * 12 + [None] * 5 + list("abcdefg")
    values = [None] * 12 + [1, 1, 1, 2, 3]
    rows = [
        (rng.choice(keys), step, rng.choice(values))
        for step in rng.sample(range(900), 900)
    ]
    return make_df(spark, "key step value", rows)


@pytest.mark.parametrize("keys", [["key"], ["key", "value"]])
def test_running_aggregates_match_window_functions(events, keys):
    window = (
        Window.partitionBy(*keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_step = F.when(F.col("step") < 30, F.col("step"))
    expected_df = events.select(
        "*",
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.last("value", True).over(window),
        F.last(sparse_step, True).over(window),
    )
    latest_columns = {"before": "value", "far_before": sparse_step}
    result_df = with_running_aggregates(
        events, keys, ["step"], totals={"total": "value"}, latest=latest_columns
    )
    assert_same_rows(result_df, collect_rows(expected_df))


def test_row_number_and_rank_match_window_functions(events):
    window = Window.partitionBy("key")
    numbered_df = events.select("*", F.row_number().over(window.orderBy("step")))
    assert_same_rows(
        with_row_number(events, ["key"], ["step"]), collect_rows(numbered_df)
    )

    numbered_df = events.select("*", F.col("step") + 1)
    assert_same_rows(with_row_number(events, [], ["step"]), collect_rows(numbered_df))

    non_null_df = events.dropna(subset="value")
    ranked_df = non_null_df.select("*", F.rank().over(window.orderBy(F.desc("value"))))
    assert_same_rows(
        with_rank(non_null_df, ["key"], "value", "rank", "step"),
        collect_rows(ranked_df),
    )


@pytest.mark.parametrize("condition", ["true", "value IS NULL", "false"])
def test_range_splits_are_complete_disjoint_and_ordered(events, condition):
    df = events.filter(condition)
    splits = [collect_rows(split_df) for split_df in split_by_range(df, "value", 3)]
    assert_same_rows(df, [row for split in splits for row in split])
    values = [
        value for split in splits for value in sorted(row[2] or 0 for row in split)
    ]
    assert len(splits) == 3 and values == sorted(values)


@pytest.mark.parametrize("max_bin_rows", [10, 1_000_000])
def test_percentiles_match_numpy(spark, rng, max_bin_rows):
    groups = {
        "long tail": [
            rng.lognormvariate(0, 3) * rng.choice([1, 1, -1]) for _ in range(2_000)
        ],
        "crowded": [
            1000 + rng.random() * 10 ** -rng.randint(1, 9) for _ in range(2_000)
        ],
        "ties": [float(rng.choice([0, -0.0, 1, 7])) for _ in range(501)],
        "few": [1.0, 2.0, 3.0, 4.0, 10.0],
        "extreme": [-1e300, 5e-324, 1e300],
        None: [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key value", rows)
    result_df = exact_percentiles(df, ["key"], "value", [50, 90, 99], max_bin_rows)
    assert_same_rows(
        result_df.select("key", "value_count", "average", "tp50", "tp90", "tp99"),
        [
            (k, len(v), np.mean(v), *np.percentile(v, [50, 90, 99]))
            for k, v in groups.items()
        ],
    )


def test_lookup_keeps_first_row_with_null_value_and_matches_null_keys(spark):
    lookup_df = make_df(
        spark, "key step value", [("a", 2, "late"), ("a", 1, None), (None, 3, "x")]
    )
    keys_df = make_df(spark, "key", [("a",), ("a",), (None,), ("",)])
    joined_df = lookup(keys_df, first_per_key(lookup_df, ["key"], "step"), ["key"])
    assert_same_rows(
        joined_df, [("a", 1, None), ("a", 1, None), (None, 3, "x"), ("", None, None)]
    )


def test_table_above_row_threshold_is_not_broadcast(events):
    assert broadcast_if_small(events, BROADCAST_ROWS + 1) is events
    assert broadcast_if_small(events, BROADCAST_ROWS) is not events


@pytest.fixture
def parents(rng):
    """Return a node-to-parent mapping for a test hierarchy.

    It has a 40-node chain, a separate root, cycles of length 1, 2 and 11, and random descendants.
    """
    parent_map = {0: None, 40: None, 41: 41, 42: 43, 43: 42}
    parent_map |= {node: node - 1 for node in range(1, 40)}
    parent_map |= {44 + i: 44 + (i + 1) % 11 for i in range(11)}
    parent_map |= {
        node: rng.choice([node - 1, rng.randrange(node)]) for node in range(55, 200)
    }
    shuffled_ids = dict(enumerate(rng.sample(range(200), 200))) | {None: None}
    return {
        shuffled_ids[node]: shuffled_ids[parent] for node, parent in parent_map.items()
    }


def path_to_root(parents, node):
    path = [node]
    while parents[path[-1]] not in (None, *path):
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("broadcast_rows", [0, BROADCAST_ROWS])
def test_find_roots_returns_root_and_depth(spark, parents, monkeypatch, broadcast_rows):
    monkeypatch.setattr("casetally.operators.joins.BROADCAST_ROWS", broadcast_rows)
    paths = [path_to_root(parents, node) for node in parents]
    expected = [
        (
            (path[0], path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (path[0], None, None)
        )
        for path in paths
    ]
    assert_same_rows(
        find_roots(make_df(spark, "node parent", parents.items())), expected
    )


@pytest.mark.parametrize(
    "small", [None, {1: None, 2: 1}, {1: None, 2: 1, 3: 2, 4: 3}, {5: 5}]
)
def test_sum_descendants_counts_each_node_once_with_cycles(spark, parents, small):
    parents = small or parents
    edges_df = make_df(
        spark, "node parent weight", [(n, p, n * n) for n, p in parents.items()]
    )
    expected = [
        (
            ancestor,
            sum(
                node * node
                for node in parents
                if ancestor in path_to_root(parents, node)[1:]
            ),
        )
        for ancestor in set(parents.values()) - {None}
    ]
    assert_same_rows(sum_descendants(edges_df, ["weight"]), expected)


def expected_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def test_connected_components_on_long_chain_and_random_graph(spark, rng):
    edges = [(node, node + 1) for node in range(100)] + [(7, 7), (8, 7)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    assert_same_rows(
        connected_components(make_df(spark, "a b", edges)),
        expected_connected_components(edges),
    )


def test_single_edit_edges_match_levenshtein_components(spark, rng):
    words = {"".join(rng.choices("ab1:👍", k=rng.randint(3, 6))) for _ in range(250)}
    expected_edges_df = make_df(spark, "a b", combinations(words, 2)).filter(
        "levenshtein(a, b) = 1"
    )
    edges = collect_rows(single_edit_edges(make_df(spark, "word", zip(words)), "word"))
    assert sorted(expected_connected_components(edges)) == sorted(
        expected_connected_components(collect_rows(expected_edges_df))
    )


def test_single_edit_edges_avoid_quadratic_cost_on_long_words(spark, rng):
    word = "".join(rng.choices("abcdé", k=50_000))
    words = [word, word[:777] + word[778:], word[:100] + "xx" + word[102:]]
    edges = collect_rows(single_edit_edges(make_df(spark, "word", zip(words)), "word"))
    assert list(map(set, edges)) == [set(words[:2])]


@pytest.mark.parametrize(
    ("few", "least"), [(0, 0.8), (20, 0.8), (150, 0.8), (1_000, 0.8), (0, 0.5)]
)
def test_best_matches_equal_brute_force_results(spark, rng, few, least):
    def generate_keyed_strings(count):
        keys = rng.choices(["hot"] * 9 + [None], k=count)
        return {
            (key, "".join(rng.choices("abé", k=rng.randint(1, 13)))) for key in keys
        }

    texts = generate_keyed_strings(150)
    entries = generate_keyed_strings(250)
    expected = []
    for key, value in texts:
        candidates = sorted(entry for entry_key, entry in entries if entry_key == key)
        best_match = max(candidates, key=lambda entry: similarity(value, entry))
        if similarity(value, best_match) >= least:
            expected.append((key, value, best_match, similarity(value, best_match)))
    input_dfs = make_df(spark, "key text", texts), make_df(spark, "key entry", entries)
    assert_same_rows(best_matches(*input_dfs, ["key"], least, few=few), expected)


def test_classification_rules(spark):
    expected = [
        (None, "Blanks", "blank"),
        ("   ", "Blanks", "blank"),
        ("review_needed", "#Review_needed", "bare"),
        ("tool not used", "#Tool_not_used", "bare"),
        ("tool_eror1234", "#Tool_error", "bare"),
        ("tool_eror12345", "Other comments", "other"),
        ("###TOOL_USED_CONFIRMATION", "#Tool_used_confirmation", "prefix"),
        ("#Tool_used_incorrect_prompts again", "#Tool_used_incorrect_prompt", "prefix"),
        ("#Tool_error #Review_needed", "#Tool_error", "prefix"),
        ("note  #Tool_error", "#Tool_error", "token"),
        ("note  #Tool_error \n #TOOL_ERROR", "#Tool_error", "token"),
        ("#Tool_eror  #Tool_error", "#Tool_error", "phrase"),
        ("note #Tool_error", "Other comments", "other"),
        ("note  #Tool_error  #Review_needed", "Other comments", "other"),
        ("#Tool_eror: see log", "#Tool_error", "phrase"),
        ("#Tool_eror 1234567890", "Other comments", "other"),
        ("# Tool_error", "Other comments", "other"),
        ("N/A", "Other comments", "other"),
        ("word " * 50_000 + " #Tool_error", "#Tool_error", "token"),
        ("#" + "word " * 50_000, "Other comments", "other"),
    ]
    comments_df = make_df(spark, "comment", [row[:1] for row in expected])
    result_df = classify(comments_df, "comment", STANDARD_TAGS, 0.8, "it")
    assert_same_rows(result_df.select("comment", "it.label", "it.rule_name"), expected)


def test_classify_prefers_longest_prefix_match(spark):
    comments_df = make_df(spark, "comment", [("#ab_cd!",), ("#ab_c",)])
    labels_df = classify(comments_df, "comment", ["#Ab", "#Ab_cd"], 0.8, "it").select(
        "it.label"
    )
    assert collect_rows(labels_df) == [("#Ab_cd",), ("#Ab",)]


def test_type_inference(spark):
    rows = [("TRUE", "+7", str(2**63), " 1", None), (None, "-08", "1e3", "2", None)]
    df = spark.createDataFrame(
        rows, "a string, `b.c` string, d string, e string, f string"
    )
    typed_df = with_inferred_types(df, df.columns)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "boolean",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_rows(typed_df) == [
        (True, 7, 2.0**63, " 1", None),
        (None, -8, 1000.0, "2", None),
    ]


def test_column_helpers(events):
    assert move_after(events, "value", "key").columns == ["key", "value", "step"]
    with pytest.raises(InputError, match="the events: gap, site"):
        require_columns(events, ["gap", "key", "site"], "the events")
