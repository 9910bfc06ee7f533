from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import avg, col

from headsign.llm import crowds, queries
from headsign.llm.crowds import link_similar_sets
from headsign.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.compare import assert_same_rows, find_connected_groups, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_query_matches_sql,
    documents,
    mutate_text,
    generate_text,
    make_shingles,
    table,
    split_words,
)


def find_similar_groups(sets):
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    return find_connected_groups(range(len(sets)), edges)


def test_groups_match_all_pairs_comparison(spark):
    words = generate_text(1, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 8)
    ]
    threshold_cases = [
        generate_text(2, 54),
        generate_text(2, 44),
        generate_text(3, 54),
        generate_text(3, 43),
    ]
    cluster = [mutate_text(generate_text(4, 120), 1 + n % 6, n) for n in range(150)]
    shared_prefix = [
        f"{generate_text(5, 80)} {generate_text(100 + n, 4 + n % 30)}"
        for n in range(90)
    ]
    long_texts = [
        generate_text(6, 40_000),
        mutate_text(generate_text(6, 40_000), 300, 0),
    ]
    case_variants = ["Two Words", "two\n\tWORDS", "Été", "été"]
    texts = [
        *sliding_windows,
        *threshold_cases,
        *cluster,
        *shared_prefix,
        *long_texts,
        *case_variants,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [cluster[0]] * 200
    random.Random(0).shuffle(texts)

    sets = [make_shingles(split_words(ascii_lower(text or "")), 5) for text in texts]
    expected = [
        (n, len(sets[n]), min(g), n == min(g))
        for g in find_similar_groups(sets)
        for n in g
    ]
    groups_df = group_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(groups_df.drop("text_hash")) == sorted(expected)


def test_cluster_split_across_tasks_preserves_connected_components(spark):
    rng, sets = random.Random(0), []
    for base in (range(60), range(25, 85), range(100, 104)):
        for _ in range(130):
            subset = rng.sample(base, len(base) - rng.randint(0, len(base) // 5))
            sets.append({*subset, *rng.sample(range(1000, 1030), rng.randint(0, 9))})
    # These sets are similar to each other, but connect to the most typical set only transitively.
    sets += [set(range(-step, 60 - step)) for step in range(5, 60, 5)]
    sets_df = table(
        spark, enumerate(map(list, sets)), "node bigint, items array<bigint>"
    )
    edges = collect_sorted_rows(
        link_similar_sets(sets_df, Fraction(4, 5), block_weight=20_000)
    )
    assert find_connected_groups(range(len(sets)), edges) == find_similar_groups(sets)
    assert len(edges) < 8 * len(sets)


def test_pages_sharing_a_template_are_not_reprocessed(spark, monkeypatch):
    def link_tiles_spy(members, threshold):
        row_counts.append(members.count())
        return original_link_tiles(members, threshold)

    row_counts = []
    original_link_tiles = crowds._link_tiles
    monkeypatch.setattr(crowds, "_link_tiles", link_tiles_spy)
    sets = [
        {*range(-100, 0), *range(100 * n, 100 * n + 10 + n % 16)} for n in range(400)
    ]
    sets_df = table(
        spark, enumerate(map(list, sets)), "node bigint, items array<bigint>"
    )
    edges = collect_sorted_rows(
        link_similar_sets(sets_df, Fraction(4, 5), block_weight=20_000)
    )
    assert find_connected_groups(range(len(sets)), edges) == find_similar_groups(sets)
    assert sum(row_counts) < len(sets)


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_jaccard_estimates_are_corrected_for_hash_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    sketch, rows = minhash.sketcher(), []
    for num_shared in (0, 50, 80, 100):
        for words in (generate_text(seed, 100).encode().split() for seed in range(40)):
            num_exclusive = (100 - num_shared) // 2
            subsets = words[num_exclusive:], words[: 100 - num_exclusive]
            rows.append(
                [num_shared, *(sketch(b" ".join(subset))[2] for subset in subsets)]
            )
    assert len(rows[0][1]) == 4 * bits
    pairs_df = table(spark, rows, "shared int, a array<bigint>, b array<bigint>")
    means_df = pairs_df.groupBy("shared").agg(avg(minhash.estimate(col("a"), col("b"))))
    assert [mean for _, mean in collect_sorted_rows(means_df)] == pytest.approx(
        [0, 0.5, 0.8, 1], abs=0.03
    )


def test_filter_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 9)
    retained_rows = [(1, text), (1, text), (None, other_text), (None, None), (4, None)]
    docs = documents(
        spark, [*retained_rows, *[(2, mutate_text(text, 1, 0))] * 2, (None, text)]
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(result, "doc_id", "text", "kept"),
        [(*row, "extra") for row in retained_rows],
    )


def test_empty_corpus_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, folders):
    assert_query_matches_sql(
        spark, queries.near_duplicate_groups, folders["larger_sample"]
    )
