from itertools import combinations
from random import Random

import numpy as np
import pytest
import regex
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.results import final_plan, rows
from tillhouse.frames import literal_frame
from tillhouse.llm import golay
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    compute_lsh_keys,
    find_near_duplicate_groups,
)


def simhash(text: str | None) -> int:
    lowered = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(texts, max_distance=2):
    fingerprints, groups = list(map(simhash, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] != groups[b]:
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return list(zip(range(len(texts)), fingerprints, groups, strict=True))


def test_each_word_has_one_or_six_nearby_codewords():
    indices = golay.nearby_indices(np.arange(1 << 11))
    assert sorted(len(set(row)) for row in indices.tolist()) == [1] * 277 + [6] * 1771


def test_fingerprints_within_hamming_distance_two_share_lsh_key():
    flip_masks = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a + 1)], np.uint64
    )
    for fingerprint in np.random.default_rng(0).integers(
        1 << 64, size=200, dtype=np.uint64
    ):
        keys = compute_lsh_keys(
            np.append(fingerprint, fingerprint ^ flip_masks).view(np.int64), 2
        )
        assert np.isin(keys, keys[0]).any(axis=1).all()


def test_fingerprints_at_hamming_distance_five_share_lsh_key():
    rng = Random(0)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(5000)], np.uint64)
    flip_masks = np.uint64(
        [sum(1 << n for n in rng.sample(range(64), 5)) for _ in fingerprints]
    )
    keys, flipped_keys = (
        compute_lsh_keys(arr.view(np.int64), 5)
        for arr in (fingerprints, fingerprints ^ flip_masks)
    )
    assert (keys[:, :, None] == flipped_keys[:, None, :]).any(axis=(1, 2)).all()


@pytest.mark.parametrize(("max_distance", "slice_rows"), [(2, 1024), (2, 2), (4, 16)])
def test_near_duplicate_groups_match_brute_force(spark, max_distance, slice_rows):
    rng, texts = Random(3), EDGE_CASE_TEXTS * 2
    for _ in range(4):
        text = prose(rng, 200)
        for _ in range(40):
            texts.append(text := apply_random_edits(rng, text, 1))
    rng.shuffle(texts)
    options = {"max_distance": max_distance, "slice_rows": slice_rows}
    actual = rows(find_near_duplicate_groups(make_documents(spark, texts), **options))
    expected = brute_force_groups(texts, max_distance)
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ] == expected
    assert (
        len({group for *_, group in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 20
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_slicing_skewed_buckets_preserves_connected_components(spark, max_distance):
    def find_components(edges):
        components = {
            fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints
        }
        for a, b in edges:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
        return set(components.values())

    rng = Random(5)
    bits = [-(1 << 63), *(1 << bit for bit in range(0, 63, 3))]
    fingerprints = {sum(rng.sample(bits, rng.randint(1, 6))) for _ in range(150)}
    pairs = combinations(fingerprints, 2)
    expected_edges = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    df = literal_frame(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(df, max_distance, slice_rows=2).distinct()
    assert find_components(rows(edges)) == find_components(expected_edges)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = prose(Random(4), 200_000)
    input_rows = [
        (None, "a b c"),
        (5, "A  b c"),
        (5, "A  b c"),
        (6, "a b c"),
        (None, "alone"),
    ]
    input_rows += [(7, None), (8, ""), (9, long_text), (10, long_text + " more")]
    docs = with_conflicting_columns(make_documents_with_ids(spark, input_rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        (5, "A  b c"),
        (7, None),
        (9, long_text),
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(make_documents(spark, []))) == []


def test_group_min_ids_are_not_broadcast(spark):
    groups_df = find_near_duplicate_groups(
        make_documents(spark, ["a b c", "d e f", "a b c"])
    )
    assert sorted(row.component_id for row in groups_df.collect()) == [0, 0, 1]
    assert "Broadcast" not in final_plan(groups_df)
