import random
from collections import Counter

import pytest

from plumbline.llm import queries
from plumbline.llm.equivalent_sql import REPEATED_PASSAGES_SQL
from plumbline.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    DifferenceCover,
    select_difference_cover,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    duckdb_documents,
    sort_rows,
    generate_text,
    make_texts_df,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(texts: list[str], window: int) -> list[list[str]]:
    documents = [split_on_whitespace(text) for text in texts]
    ngram_counts = Counter(
        tuple(words[pos : pos + window])
        for words in documents
        for pos in range(len(words) - window + 1)
    )
    deduplicated = []
    for words in documents:
        duplicate_starts = [
            pos
            for pos in range(len(words))
            if ngram_counts[tuple(words[pos : pos + window])] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduplicated


def get_deduplicated_words(
    texts: list[str], window: int, cover: DifferenceCover | None = None
) -> list[list[str]]:
    deduplicated_df = remove_repeated_passages(make_texts_df(texts), window, cover)
    return [
        split_on_whitespace(text)
        for _, text in collect_sorted_rows(
            deduplicated_df, "document.doc_id", "kept_text"
        )
    ]


def test_repeated_passages_query_matches_sql(spark, corpus):
    expected = duckdb_documents(corpus.folder).sql(REPEATED_PASSAGES_SQL).fetchall()
    assert collect_sorted_rows(
        queries.repeated_passages(spark, corpus.folder)
    ) == sort_rows(expected)


def test_removes_only_full_window_duplicates_at_every_offset_pair():
    texts = []
    for first_offset in range(21):
        for second_offset in range(21):
            for length in (34, 35):
                passage = [
                    f"p{first_offset}.{second_offset}.{length}.{n}"
                    for n in range(length)
                ]
                for offset in (first_offset, second_offset):
                    texts.append(
                        " ".join(
                            [f"f{len(texts)}"] * offset
                            + passage
                            + [f"e{len(texts)}"] * (offset % 3)
                        )
                    )
    deduplicated = get_deduplicated_words(texts, 35)
    assert deduplicated == brute_force_dedup(texts, 35)
    assert (
        sum(
            len(split_on_whitespace(text)) - len(words)
            for text, words in zip(texts, deduplicated)
        )
        == 21 * 21 * 2 * 35
    )


@pytest.mark.parametrize(
    "window, cover",
    [(1, None), (8, None), (13, DIFFERENCE_COVERS[3]), (14, DIFFERENCE_COVERS[1])],
)
def test_dedup_matches_brute_force_on_two_word_vocabulary(window, cover):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(150)))
        for _ in range(2 + window**2 // 4)
    ]
    assert get_deduplicated_words(texts, window, cover) == brute_force_dedup(
        texts, window
    )


def test_removes_duplicates_within_a_document_and_preserves_remaining_whitespace():
    deduplicated_df = remove_repeated_passages(
        make_texts_df(["Title\n\na b c  middle\ta\nb c\nEnd ", "la " * 4, "lo " * 3]), 3
    )
    assert collect_sorted_rows(
        deduplicated_df,
        "document.doc_id",
        "kept_text",
        "n_words",
        "n_removed",
        "removed_spans",
    ) == [
        (0, "Title\n\nmiddle\tEnd ", 9, 6, [(1, 4), (5, 8)]),
        (1, "", 4, 4, [(0, 4)]),
        (2, "lo lo lo ", 3, 0, []),
    ]


def test_removes_every_occurrence_of_a_high_frequency_passage():
    shared_passage = generate_text(40, -1)
    texts = [
        f"{generate_text(40, n)} own{n} {shared_passage if n % 3 == 0 else ''}"
        for n in range(3000)
    ]
    assert get_deduplicated_words(texts, 35) == [
        split_on_whitespace(text)[:41] for text in texts
    ]


def test_selects_and_validates_difference_covers():
    assert select_difference_cover(35).period == 21
    with pytest.raises(ValueError):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError):
        remove_repeated_passages(make_texts_df(["a"]), 5, DIFFERENCE_COVERS[2])
