from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from fieldlake.llm.mixing import (
    mix_sources,
    materialise_mixture,
    compute_source_targets,
)
from tests.llm.corpus import documents, generate_text, words_of
from tests.rows import collect_all_values

WEIGHTS = {"books": 5, "web": 2, None: 1}
BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    sources = ["books"] * 30 + ["web"] * 150 + [None] * 25 + ["unwanted"] * 5
    texts = [generate_text(rng.randrange(40), i) for i in range(len(sources))]
    df = documents(
        spark, [None, generate_text(300, "long"), *texts[2:]], source=sources
    )
    return df.union(df.filter("doc_id = 40"))


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, WEIGHTS, block_words=BLOCK_WORDS)


@pytest.fixture(scope="module")
def stream(docs, mixture):
    return materialise_mixture(docs, mixture).orderBy("slot", "place").collect()


@pytest.mark.parametrize(
    ("sizes", "total", "targets"),
    [
        ((100, 100, 100), 160, (100, 40, 20)),
        ((10, 100, 100), 170, (20, 100, 50)),
        ((10, 40, 100), 170, (20, 80, 70)),
        ((0, 10, 10), 900, (0, 20, 20)),
    ],
)
def test_source_shortfall_is_redistributed(sizes, total, targets):
    actual = compute_source_targets(
        dict(zip(WEIGHTS, sizes)), WEIGHTS, total, max_repeats=2
    )
    assert tuple(actual.values()) == pytest.approx(targets)


def test_each_source_meets_target_by_sampling_rows_evenly(docs, mixture):
    sizes, by_source = Counter(), defaultdict(list)
    for row in docs.collect():
        sizes[row.source] += len(words_of(row.text))
    for row in mixture.documents.collect():
        by_source[row.source].append(row)

    assert sum(map(len, by_source.values())) == docs.count()
    for source, target in compute_source_targets(
        sizes, WEIGHTS, sizes.total(), 2
    ).items():
        rows = by_source[source]
        repeats = [row.taken / row.size for row in rows if row.size]
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], target)
        }
        assert sum(row.taken for row in rows) == round(target)
        assert max(repeats) <= min(2, min(repeats) + 1)


def test_blocks_are_full_and_sources_are_interleaved_proportionally(stream):
    blocks = defaultdict(list)
    for piece in stream:
        assert piece.place == sum(previous.n_words for previous in blocks[piece.slot])
        blocks[piece.slot].append(piece)
    block_sources = [pieces[0].source for pieces in blocks.values()]

    running_counts = Counter()
    total_counts = Counter(block_sources)
    for source, pieces in zip(block_sources, blocks.values()):
        running_counts[source] += 1
        is_last = running_counts[source] == total_counts[source]
        assert {piece.source for piece in pieces} == {source}
        assert is_last or sum(piece.n_words for piece in pieces) == BLOCK_WORDS
        assert (
            abs(
                running_counts[source]
                - running_counts.total() * total_counts[source] / len(block_sources)
            )
            <= 3
        )


def test_materialised_pieces_match_document_word_ranges(docs, mixture, stream):
    words_by_id = {row.doc_id: words_of(row.text) for row in docs.collect()}
    assert len(stream) == mixture.pieces.count()
    for piece in stream:
        assert (
            words_of(piece.text)
            == words_by_id[piece.doc_id][piece.first_word :][: piece.n_words]
        )


def test_mixture_depends_on_seed_but_not_partitioning(docs, mixture):
    def collect_pieces(seed):
        mixed = mix_sources(
            docs.repartition(5), WEIGHTS, block_words=BLOCK_WORDS, seed=seed
        )
        return collect_all_values(mixed.pieces)

    assert collect_pieces(0) == collect_all_values(mixture.pieces) != collect_pieces(1)


def test_duplicate_rows_are_spread_across_mixture(spark):
    ids = [*range(1, 201), *[0] * 100]
    docs = documents(
        spark,
        [generate_text(8, doc_id) for doc_id in ids],
        doc_id=ids,
        source=["web"] * 300,
    )
    pieces = mix_sources(docs, {"web": 1}).pieces.orderBy("slot", "place").collect()
    output_ids = [piece.doc_id for piece in pieces]
    assert sorted(output_ids) == sorted(ids)
    assert all(
        15 < output_ids[start : start + 100].count(0) < 50 for start in (0, 100, 200)
    )
