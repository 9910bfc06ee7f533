from __future__ import annotations

from fractions import Fraction

import pyarrow.parquet as pq
import regex

from headsign.llm import queries
from headsign.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    index_items,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    mutate_text,
    generate_text,
    make_shingles,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingles(text):
    return make_shingles(extract_terms(text), 5)


def probes(text):
    return set().union(
        *(make_shingles(extract_terms(text), width) for width in range(1, 6))
    )


def units(text):
    """Return the shingle set of the full text, followed by one for each 13-term passage."""
    return [
        shingles(text),
        *(
            make_shingles(passage, 5)
            for passage in make_shingles(extract_terms(text), 13)
        ),
    ]


def test_find_leaks_matches_brute_force(spark):
    items = [
        generate_text(size, size) for size in (5, 6, 9, 14, 19, 20, 35, 36, 70, 400)
    ]
    truncated = [
        " ".join(item.split()[:-drop_count])
        for item in items
        for drop_count in (1, 2, 3, 4, 6, 7, 13, 14)
    ]
    mutated = [
        mutate_text(item, edit_count, edit_count)
        for item in items
        for edit_count in (1, 2, 3)
    ]
    reformatted = [item.upper().replace(" ", ",\n") for item in items]
    texts = [
        f"{generate_text(-1, 30)} {text} {generate_text(-2, 9)}"
        for text in (*truncated, *mutated, *reformatted)
    ]
    texts += [
        f"{generate_text(-3, 50_000)} {items[1]}. {items[6]}",
        *items,
        *EDGE_CASE_TEXTS,
    ]
    items = list(enumerate([*items, *EDGE_CASE_TEXTS]))

    item_shingles = [
        (item_id, units(text)) for item_id, text in items if shingles(text)
    ]
    doc_ngrams = enumerate(map(probes, texts))
    pairs = [
        (n, i, [len(ngrams & s) / len(s) for s in shingle_sets])
        for n, ngrams in doc_ngrams
        for i, shingle_sets in item_shingles
    ]
    expected = [
        (n, item_id, containments[0])
        for n, item_id, containments in pairs
        if max(containments) >= 0.8
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)), table(spark, items * 2, ITEMS_SCHEMA)
    )
    assert_same_rows(collect_sorted_rows(leaks.drop("text_hash")), expected)


def test_finds_passage_at_any_offset_in_item(spark):
    item = "\n".join(generate_text(n, 6) for n in range(10, 20))
    words = item.split()
    passages = [
        words[start : start + size] for size in (11, 13) for start in range(61 - size)
    ]
    rows = [
        (n, f"{generate_text(-1, 9)} {' '.join(passage)} {generate_text(-2, 9)}")
        for n, passage in enumerate(passages)
    ]
    leaks = find_leaks(
        documents(spark, rows * 2), table(spark, [(7, item)], ITEMS_SCHEMA)
    )
    expected = [
        (n, 7, 9 / 56) for n, passage in enumerate(passages) if len(passage) == 13
    ]
    assert_same_rows(collect_sorted_rows(leaks.drop("text_hash")), expected)


def test_finds_item_shorter_than_shingle_width(spark, tmp_path):
    items = [generate_text(size, size) for size in (1, 2, 3, 4, 20)]
    templates = [
        f"{{}} {generate_text(50, 30)}",
        f"{generate_text(51, 9)} {{}}, {generate_text(52, 9)}",
        "an {}",
    ]
    texts = [template.format(item.upper()) for item in items for template in templates]
    near_misses = [item.replace(" ", " and ") for item in items[1:]] + [f"{items[0]}s"]
    docs = documents(spark, enumerate(texts + near_misses))
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    leaks = find_leaks(docs, benchmark).drop("text_hash")
    assert collect_sorted_rows(leaks) == [
        (n, n // len(templates), 1.0) for n in range(len(texts))
    ]
    for name, df in (("documents", docs), ("benchmark", benchmark)):
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    assert_query_matches_sql(spark, queries.benchmark_leaks, str(tmp_path))


def test_drop_contaminated_handles_duplicate_and_null_ids(spark):
    item = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    contaminated_rows = [(n, f"{n} {item}") for n in range(300)] + [
        (0, f"0 {item}"),
        (None, item),
    ]
    docs = documents(
        spark, [*contaminated_rows, (0, clean_text), (None, clean_text), (-1, None)]
    )
    result = drop_contaminated(docs, table(spark, [(None, item)], ITEMS_SCHEMA))
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, clean_text),
        (-1, None),
        (0, clean_text),
    ]


def test_flags_document_containing_entire_benchmark(spark):
    items = [generate_text(n, 30) for n in range(3000)]
    docs = documents(spark, [(1, "\n".join(items))])
    flagged = flag_contaminated(docs, table(spark, enumerate(items), ITEMS_SCHEMA))
    assert collect_sorted_rows(flagged) == [(1, True, 3000, 1.0)]


def test_index_excludes_shingles_shared_by_all_items(spark):
    rows = [(n, [-3, -2, -1, *range(10 * n, 10 * n + 9)]) for n in range(200)]
    index = index_items(
        table(spark, rows, "item bigint, hashes array<bigint>"), Fraction(4, 5)
    )
    expected = [(n, 10 * n + k, 3) for n in range(200) for k in range(5)]
    assert collect_sorted_rows(index, "item", "hash", "least_hits") == expected


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, generate_text(1, 9))])
    items = table(spark, [(1, generate_text(1, 9))], ITEMS_SCHEMA)
    assert collect_sorted_rows(flag_contaminated(docs, items.limit(0))) == [
        (1, False, 0, 0.0)
    ]
    assert flag_contaminated(docs.limit(0), items).isEmpty()


def test_query_matches_reference_sql(spark, folders):
    assert_query_matches_sql(spark, queries.benchmark_leaks, folders["larger_sample"])
