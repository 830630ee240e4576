from collections import Counter
from pathlib import Path

import corpus_pipeline
from plumbline.llm.frames import store
from plumbline.scratch import new_scratch_path, released_afterwards
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, split_on_whitespace
from tests.llm.test_simhash import brute_force_clusters, reference_simhash
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.support import make_df, collect_sorted_rows


def test_each_stage_transforms_previous_stage_output(spark, awkward_dir):
    tables = [spark.read.parquet(f"{awkward_dir}/documents.parquet")]
    original_conf = spark.conf.getAll
    for _, stage in corpus_pipeline.STAGES:
        tables.append(store(stage(spark, tables[-1], awkward_dir)))
    assert spark.conf.getAll == original_conf
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, identified, simhash_deduped, substring_deduped, mixed, packed = (
        table.collect() for table in tables
    )

    rejected = Counter(raw) - Counter(identified)
    assert {None, "", "12 34 ... 56!"} <= {row.text for row in rejected}
    assert all(
        len(split_on_whitespace(row.text)) < 10 for row in rejected
    ) and not Counter(identified) - Counter(raw)

    clusters = brute_force_clusters(
        [reference_simhash(row.text) for row in identified], 3
    )
    assert sorted(
        min(clusters[reference_simhash(row.text)]) for row in simhash_deduped
    ) == sorted(set(map(min, clusters.values())))
    assert set(simhash_deduped) < set(identified)

    expected_words = brute_force_dedup([row.text for row in simhash_deduped], 35)
    assert sorted(split_on_whitespace(row.text) for row in substring_deduped) == sorted(
        filter(None, expected_words)
    )
    assert {301, 302} <= {
        row.doc_id for row in set(substring_deduped) - set(simhash_deduped)
    }
    assert all(row.n_chars == len(row.text) for row in substring_deduped)

    assert set(mixed) <= set(substring_deduped) and set(Counter(mixed).values()) == {
        1,
        2,
    }
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_handles_empty_input_and_retains_only_stage_outputs(spark, empty_dir):
    with released_afterwards(spark):
        scratch_dir = Path(
            new_scratch_path(spark, "unused").removeprefix("file:")
        ).parent
        assert collect_sorted_rows(corpus_pipeline.run(spark, empty_dir)) == []
        assert len(list(scratch_dir.iterdir())) == len(corpus_pipeline.STAGES)


def test_drops_texts_in_unlabelled_languages(spark):
    rows = [(n, generate_text(40, n), "en") for n in range(60)] + [
        (60, generate_text(40, 60)),
        (61, generate_text(40, 61, "ru")),
    ]
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, make_df(DOCUMENTS_SCHEMA, rows), ""
    )
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count("identify(")
        == 1
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(61)]


def test_drops_only_texts_without_letters_when_corpus_is_unlabelled(spark):
    documents = make_df(
        DOCUMENTS_SCHEMA, [(1, generate_text(9, 1)), (2, "42"), (3, None)]
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_identified_languages(spark, documents, ""), "doc_id"
    ) == [(1,)]
