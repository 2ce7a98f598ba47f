from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from fieldlake.llm import linking
from fieldlake.llm.dart_minhash import Shingles, compute_signatures
from fieldlake.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from fieldlake.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_words,
    collect_sorted_by_id,
    generate_text,
    windows,
    words_of,
)
from tests.rows import values


def weights(text):
    words = words_of(ascii_lower(text))
    counts = Counter(windows(words, 5) or [tuple(words)])
    return Counter({shingle: 1 + math.log(n) for shingle, n in counts.items()})


def similarity(left, right):
    return sum((left & right).values()) / sum((left | right).values())


def brute_force_clusters(texts):
    shingles, cluster_ids = list(map(weights, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        low, high = sorted((cluster_ids[left], cluster_ids[right]))
        if low != high and similarity(shingles[left], shingles[right]) >= 0.8:
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def test_signature_match_rate_approximates_weighted_jaccard():
    base = generate_text(60, 1)
    texts = [
        base,
        replace_words(base, 9),
        replace_words(base, 9, 30, 50),
        f"{base} {base} {base}",
        generate_text(60, 2),
    ]
    signatures = compute_signatures(Shingles(Texts(pa.array(texts)), 5), 4000)
    for text, signature in zip(texts, signatures):
        expected = similarity(weights(base), weights(text))
        assert (signature == signatures[0]).mean() == pytest.approx(expected, abs=0.03)
        assert (
            signature == compute_signatures(Shingles(Texts(pa.array([text])), 5), 4000)
        ).all()


@pytest.mark.parametrize("block_rows", [4, 256])
def test_clusters_match_brute_force(spark, block_rows):
    rng = random.Random(7)
    base = generate_text(120, 1)
    chain_base = generate_text(200, 2)
    short = generate_text(9, 3)
    variants = [
        replace_words(base, *rng.sample(range(120), rng.randint(1, 4)))
        for _ in range(60)
    ]
    edit_chain = [
        replace_words(chain_base, *range(0, step * 20, 10)) for step in range(9)
    ]
    threshold_pair = [short, short.rpartition(" ")[0]]
    others = [
        chain_base.upper(),
        "two words",
        "two  words",
        "words two",
        generate_text(120, 4),
        *EDGE_CASE_TEXTS,
    ]
    texts = [*variants, *edit_chain, *threshold_pair, *others, *[variants[0]] * 10]
    rng.shuffle(texts)

    clusters_df = duplicate_classes(
        documents(spark, texts), MatchConfig(block_rows=block_rows)
    )
    expected = brute_force_clusters(texts)
    assert [row.class_id for row in collect_sorted_by_id(clusters_df)] == expected
    assert 20 < len(set(expected)) < 70


def test_shared_passage_or_original_avoids_quadratic_comparisons(spark, monkeypatch):
    passage = generate_text(85, "passage")
    original = generate_text(100, "original")
    non_duplicates = [f"{passage} {generate_text(15, i)}" for i in range(300)]
    # Each variant is a near-duplicate of the original, but rarely of another variant.
    edit_positions = random.Random(5).sample(list(combinations(range(100), 2)), 300)
    variants = [
        replace_words(original, *pair).replace("edit", f"v{n}")
        for n, pair in enumerate(edit_positions)
    ]
    texts = [*non_duplicates, replace_words(non_duplicates[7], 90), *variants, original]

    tile_row_counts = []
    link_tiles = linking._link_tiles

    def spy_link_tiles(tiles_df, similarity_measure):
        tile_row_counts.append(
            tiles_df.count() if dict(tiles_df.dtypes)["payload"] == "string" else 0
        )
        return link_tiles(tiles_df, similarity_measure)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    actual = collect_sorted_by_id(
        duplicate_classes(documents(spark, texts), MatchConfig(block_rows=10))
    )
    assert [row.class_id for row in actual] == [*range(300), 7, *[301] * 301]
    assert sum(tile_row_counts) < 3 * len(texts)


def test_dedup_keeps_one_row_per_cluster_and_id_and_all_null_ids(spark):
    text = generate_text(100, 1)
    other = generate_text(100, 2)
    rows = [
        (5, text),
        (3, replace_words(text, 7)),
        (8, other),
        (8, other),
        (9, "b"),
        (9, "a"),
    ]
    ids, texts = zip(*rows, (None, text), (None, text))
    deduped_df = drop_near_duplicates(documents(spark, texts, doc_id=ids))
    assert values(deduped_df, "doc_id", "text") == [
        (None, text),
        (None, text),
        *rows[1::2],
    ]
