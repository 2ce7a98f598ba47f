from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from fieldlake.llm.arrays import to_list_array, counts_to_offsets
from fieldlake.llm.findings import attach_findings, select_keyed_texts
from fieldlake.llm.lookups import _build_lookup_requests, look_up_levels
from fieldlake.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    words_of,
)


def make_short_word_probe(level):
    def probe(texts):
        words = texts.words()
        return (
            words.hashes,
            np.where(words.ends - words.starts < 4, level, 0),
            words.counts,
        )

    return probe


def collect_lookup_levels(docs, levels_by_word, **lookup_options):
    keys = Texts(pa.array([" ".join(levels_by_word)])).words().hashes.view(np.int64)
    table = pa.table(
        {"key": keys, "level": pa.array(levels_by_word.values(), pa.int32())}
    )
    findings = look_up_levels(
        docs,
        docs.sparkSession.createDataFrame(table).repartition(3),
        make_short_word_probe(60),
        lambda levels, counts: {
            "levels": to_list_array(levels.astype(np.int32), counts_to_offsets(counts))
        },
        "levels array<int>",
        **lookup_options,
    )
    return [row.levels for row in collect_sorted_by_id(attach_findings(docs, findings))]


@pytest.mark.parametrize("batch_rows, portion_keys", [(2, 100), (10_000, 500_000)])
def test_lookup_resolves_every_word_for_any_batch_and_chunk_size(
    spark, batch_rows, portion_keys
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    texts = [*(generate_text(40, i % 25) for i in range(30)), *EDGE_CASE_TEXTS]
    words = sorted({word for text in texts for word in words_of(text)})
    levels_by_word = {word: 1 + i % 7 for i, word in enumerate(words[::2])}

    actual = collect_lookup_levels(
        documents(session, texts), levels_by_word, portion_keys=portion_keys
    )
    assert actual == [
        [
            60 if len(word.encode()) < 4 else levels_by_word.get(word, 0)
            for word in words_of(text)
        ]
        for text in texts
    ]


def test_handles_duplicate_rows_texts_without_lookups_and_empty_tables(spark):
    docs = documents(spark, ["a b", "a b", None], doc_id=[1, 1, 2])
    assert collect_lookup_levels(docs, {}) == [[60, 60], [60, 60], []]
    assert collect_lookup_levels(docs.limit(0), {"word": 3}) == []


def test_lookup_requests_are_deduplicated_per_chunk(spark):
    texts_df = select_keyed_texts(documents(spark, ["unheard " * 500] * 40)).coalesce(1)
    requests_df = _build_lookup_requests(
        texts_df, make_short_word_probe(1), n_ranges=64, portion_keys=500_000
    )
    assert [len(row.marks) for row in requests_df.dropna(subset="marks").collect()] == [
        4
    ]
