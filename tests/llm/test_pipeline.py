"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

import re
from collections import Counter

import numpy as np

import corpus_pipeline
from faultline.llm.jobs import read_table
from faultline.llm.tables import store
from tests.helpers import group_by_key, make_df
from tests.llm.brute_force import (
    components,
    id_bytes,
    mix_targets,
    simhash,
    token_ids,
    split_words,
)
from tests.llm.samples import stored_rows


def words_by_source(rows):
    word_counts = group_by_key((row.source, len(split_words(row.text))) for row in rows)
    return {source: sum(counts) for source, counts in word_counts.items()}


def packed_documents(segments):
    sorted_segments = sorted(segments, key=lambda segment: segment.start)
    docs = group_by_key(
        ((segment.doc_offset, segment.doc_id), segment.input_ids)
        for segment in sorted_segments
    )
    return Counter((doc_id, b"".join(parts)) for (_, doc_id), parts in docs.items())


def test_each_stage_on_sample_corpus(spark, near_copies_dir):
    results = [read_table(spark, near_copies_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], near_copies_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, exact_deduped, near_deduped, mixed, segments = (
        sorted(result.collect()) for result in results
    )

    retained_ids = {row.doc_id for row in filtered}
    ids_by_label = group_by_key(
        stored_rows(near_copies_dir, "labels", "quality", "doc_id")
    )
    retention_rates = {
        label: np.mean([n in retained_ids for n in ids])
        for label, ids in ids_by_label.items()
    }
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1

    first_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", row.text): row for row in reversed(filtered)
    }
    assert len(exact_deduped) < len(filtered) and exact_deduped == sorted(
        first_by_text.values()
    )

    component_ids = components(
        {row.doc_id: simhash(row.text) for row in exact_deduped}, 3
    )
    assert len(near_deduped) < len(exact_deduped)
    assert near_deduped == [
        row for row in exact_deduped if component_ids[row.doc_id] == row.doc_id
    ]

    sampled_words = words_by_source(mixed)
    max_doc_words = max(len(split_words(row.text)) for row in near_deduped)
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    for source, target in mix_targets(words_by_source(near_deduped)).items():
        assert abs(sampled_words[source] - target) <= max_doc_words

    expected = Counter((row.doc_id, id_bytes(token_ids(row.text, 1))) for row in mixed)
    assert packed_documents(segments) == expected


def write_documents(folder, docs_df):
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = make_df(
        docs_df.sparkSession, [(3, 1), (None, None)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_handles_edge_case_documents(spark, odd_docs, tmp_path):
    segments = corpus_pipeline.run(spark, write_documents(tmp_path, odd_docs)).collect()
    copies = {
        doc_id: count for (doc_id, _), count in packed_documents(segments).items()
    }
    # The two short documents with a null source are far below their target, so they hit the cap.
    assert copies == {3: 3, None: 3, 6: 1, 7: 1, 8: 1}


def test_handles_empty_input(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, no_docs)).isEmpty()
