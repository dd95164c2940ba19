import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from roomair.llm.corpus import read_table
from roomair.llm.queries import simhash_groups
from roomair.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.samples import random_text, table, sorted_rows, with_edge_case_rows


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_clusters(rows):
    doc_fingerprints = [
        (doc_id, fingerprint((text or "").encode())) for doc_id, text in rows
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 2
        ),
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        )
        yield doc_id, fp, min(member_ids, default=None)


@given(st.text("aAÉé \n\t\x0b\x1c\u00a0", max_size=40))
def test_fingerprint_bits_are_set_by_strict_majority_of_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a"))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = [
        bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    ]
    assert fingerprint(text.encode()) == sum(1 << bit for bit in majority_bits)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_are_within_radius_and_preserve_connected_components(spark, radius):
    rng = random.Random(radius)
    bit_masks = [-(2**63), *(1 << bit for bit in range(0, 63, 4))]
    fingerprints = {
        sum(mask for mask in bit_masks if rng.random() < 0.5)
        for _ in range(600 // (1 + radius) ** 2 + 30)
    }
    edges = link_fingerprints(
        spark.createDataFrame(list(zip(fingerprints)), "fingerprint long"), radius
    ).collect()
    pairs_within_radius = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    }
    assert bool(pairs_within_radius) == bool(radius)
    assert len(set(edges)) == len(edges)
    assert set(map(tuple, edges)) <= pairs_within_radius
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, pairs_within_radius
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_grouping_and_deduplication_match_brute_force_on_edge_case_rows(spark, capsys):
    long_text = random_text(1, 8000)
    near_duplicates = (
        [random_text(2, 80)] * 40
        + [random_text(2, 80).upper()]
        + [f"{long_text} {random_text(n, n)}" for n in range(12)]
    )
    rows = [
        *with_edge_case_rows([*near_duplicates, random_text(3, 100_000)]),
        (None, random_text(2, 80)),
    ]
    documents = table(spark, rows)
    expected = list(brute_force_clusters(rows))
    assert len({fp for _, fp, min_doc_id in expected if min_doc_id == 41}) > 1

    result = near_duplicate_groups(documents).collect()
    assert sorted_rows(
        (doc_id, fp % 2**64, min_doc_id) for doc_id, fp, min_doc_id in result
    ) == sorted_rows(expected)

    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    deduplicated.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out)) == 1
    expected_representatives = {
        (doc_id, fp) for doc_id, fp, min_doc_id in expected if doc_id == min_doc_id
    }
    actual_representatives = [
        (row.doc_id, fingerprint((row.text or "").encode()))
        for row in deduplicated.collect()
    ]
    assert sorted_rows(actual_representatives) == sorted_rows(expected_representatives)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, test_data):
    rows = (
        read_table(spark, test_data / "sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", min_doc_id)
        for doc_id, fp, min_doc_id in brute_force_clusters(rows)
    ]
    assert sorted_rows(simhash_groups(spark, test_data / "sf0.01")) == sorted_rows(
        expected
    )
