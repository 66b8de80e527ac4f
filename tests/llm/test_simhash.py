"""Tests that SimHash fingerprints and connected components match a brute-force, all-pairs reference."""

import random
from itertools import combinations

import pytest

from shelfshift.llm.components import component_roots
from shelfshift.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    mark_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_overlapping_documents, generate_text


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def compute_components(spark, fingerprints, max_distance, **options):
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    roots = dict(component_roots(hamming_links(df, max_distance, **options)).collect())
    return {value: roots.get(value, value) for value in fingerprints}


def test_fingerprints_and_components_match_brute_force(spark):
    long_text = generate_text(7, 3000)
    docs = generate_overlapping_documents(1, 80) + [
        (2000 + n, f"{long_text} {generate_text(n, 8 * n)}") for n in range(12)
    ]
    docs += [(3000, long_text.encode().upper().decode()), (3001, "a b " * 70_000 + "c")]
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    rows = (
        mark_near_duplicates(documents(spark, docs))
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )

    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    components = {row.doc_id: row.component_id for row in rows}
    assert components == brute_force.connected_components(fingerprints, 4)
    assert (
        len(
            {
                fingerprints[doc_id]
                for doc_id, component_id in components.items()
                if component_id == 2000
            }
        )
        > 2
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 2048), (1, 2048), (4, 2048), (4, 3), (7, 2048)]
)
def test_components_of_clustered_fingerprints_match_brute_force(
    spark, distance, tile_rows
):
    rng = random.Random(distance)
    fingerprints = [0, -1, 2**63 - 1]
    while len(fingerprints) < 300:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            to_signed_int64(
                rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
            )
        )
    expected = brute_force.connected_components(
        {value: value for value in fingerprints}, distance
    )
    assert (
        compute_components(spark, set(fingerprints), distance, tile_rows=tile_rows)
        == expected
    )


def test_links_pairs_at_hamming_distance_four_but_not_five_across_segments(spark):
    rng, expected = random.Random(0), {}
    segment_boundaries = [
        0,
        1,
        10,
        11,
        12,
        13,
        23,
        24,
        25,
        26,
        36,
        37,
        38,
        39,
        49,
        50,
        51,
        52,
        62,
        63,
    ]
    for bits in [
        *combinations(segment_boundaries, 4),
        *combinations(segment_boundaries[::2], 5),
    ]:
        value = rng.getrandbits(64)
        pair = to_signed_int64(value), to_signed_int64(
            value ^ sum(1 << bit for bit in bits)
        )
        expected |= {
            fingerprint: min(pair) if len(bits) == 4 else fingerprint
            for fingerprint in pair
        }
    assert compute_components(spark, expected, 4) == expected


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [
        sum((value >> bit & 1) << 6 * bit for bit in range(11)) for value in range(2048)
    ]
    edges_df = hamming_links(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        4,
    )
    assert 2047 <= edges_df.count() < 10 * 2048


def test_component_root_is_smallest_node_in_path_and_star_graphs(
    spark, many_partitions
):
    path = random.Random(1).sample(range(100, 400), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (2000, node) for node in range(1000, 1500)
    ]
    roots = dict(
        component_roots(spark.createDataFrame(edges, "node long, other long")).collect()
    )
    assert roots == dict.fromkeys(range(101, 400), 100) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in (1, 2, 3))
    docs = [
        (4, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (2, text_b),
        (None, text_c),
        (None, text_c),
        (8, ""),
        (7, None),
    ]
    rows = drop_near_duplicates(documents(spark, docs)).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(2, text_a), (2, text_b), (None, text_c), (7, None)], key=repr
    )
