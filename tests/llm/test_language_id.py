import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from plumbline.llm import language_id, queries
from plumbline.llm import lattice as lattice_module
from plumbline.llm.frames import resolve_tokenizer_path
from plumbline.llm.language_id import (
    UNIFORM_SMOOTHING_WEIGHT,
    LatticeBuilder,
    train_language_identifier,
)
from plumbline.llm.lattice import Lattice, PieceTrie
from plumbline.llm.recipe import SENTENCEPIECE_MODEL_FILE
from tests.llm.corpus import generate_text, make_texts_df, write_documents
from tests.support import make_df, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
PIECE_IDS = {
    piece: piece_id
    for piece_id, piece in enumerate(
        LatticeBuilder(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))._trie.pieces
    )
}


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_language_of_held_out_documents(spark, corpus):
    predictions = queries.predicted_languages(spark, corpus.folder).collect()
    id_counts = Counter(row["doc_id"] for row in corpus.rows)
    assert Counter(row.doc_id for row in predictions) == id_counts
    documents_by_id = {
        row["doc_id"]: row for row in corpus.rows if id_counts[row["doc_id"]] == 1
    }
    is_correct = []
    for doc_id, held_out, lang, score in predictions:
        assert held_out == is_held_out(doc_id) and 0 <= score <= 1
        if document := documents_by_id.get(doc_id):
            assert (
                (lang == "und")
                == (score == 0)
                == (not any(c.isalpha() for c in document["text"] or ""))
            )
            if (
                held_out
                and document["lang"]
                and len((document["text"] or "").split()) > 10
            ):
                is_correct.append(lang == document["lang"])
    assert not corpus.rows or np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, generate_text(30, n, "de"), "secret" if is_held_out(n) else "de")
        for n in range(30)
    ]
    predictions_df = queries.predicted_languages(spark, write_documents(tmp_path, rows))
    assert {row.lang_pred for row in predictions_df.collect()} == {"de"}


def test_trains_on_sample_and_learns_out_of_vocabulary_scripts():
    rows = [
        (generate_text(20, n, lang), lang) for n in range(300) for lang in ("en", "ru")
    ] + [("ᚠᚢᚦ ᚨᚱᚲ", "runic")]
    model = train_language_identifier(
        make_df(LABELLED_SCHEMA, rows),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        documents_per_language=20,
    )
    texts = [
        generate_text(5, -1).upper(),
        generate_text(20, -1) + " " + generate_text(4000, -1, "ru"),
        "ᚲᚠ",
    ]
    predictions_df = model.predict(make_texts_df(texts))
    assert collect_sorted_rows(predictions_df, "document.doc_id", "lang_pred") == [
        (0, "en"),
        (1, "ru"),
        (2, "runic"),
    ]


def test_unseen_languages_and_gibberish_are_scored_as_unknown():
    rows = [
        (generate_text(40, n, lang), lang) for n in range(50) for lang in ("en", "de")
    ]
    model = train_language_identifier(
        make_df(LABELLED_SCHEMA, rows), resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    texts = [
        generate_text(5, -1),
        generate_text(3000, -1, "de"),
        generate_text(30, -1, "ru"),
        generate_text(30, -1, "fr"),
        "xqzj kvwp " * 9,
        None,
    ]
    known_probs = collect_sorted_rows(
        model.predict(make_texts_df(texts)), "document.doc_id", "known"
    )
    assert [probability for _, probability in known_probs] == pytest.approx(
        [1, 1, 0, 0, 0, 0], abs=1e-6
    )


@pytest.mark.parametrize("languages_per_block", [1, 64])
def test_breaks_language_ties_alphabetically(monkeypatch, languages_per_block):
    monkeypatch.setattr(language_id, "LANGUAGES_PER_BLOCK", languages_per_block)
    duplicate_texts_df = make_df(
        LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")]
    )
    model = train_language_identifier(
        duplicate_texts_df,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        iterations=1,
    )
    assert collect_sorted_rows(
        model.predict(make_texts_df(["same"])), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_distinguishes_hundreds_of_languages():
    words = [
        piece.decode() for piece in PIECE_IDS if re.fullmatch(rb" [a-z]{5,}", piece)
    ]
    rows = [("".join(words[3 * n : 3 * n + 3]), f"language {n}") for n in range(600)]
    training_df = make_df(LABELLED_SCHEMA, rows).coalesce(1)
    predictions_df = train_language_identifier(
        training_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), iterations=1
    ).predict(training_df)
    assert (
        predictions_df.filter("lang_pred = document.lang AND score > 0.99").count()
        == 600
    )


def reference_forward_backward(
    text: str, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's log-likelihood and expected piece counts, using byte-level forward-backward on the full text."""
    data = f" {text.lower()}".encode()
    spans = (
        (start, end)
        for start in range(len(data))
        for end in range(start + 1, min(start + 48, len(data)) + 1)
    )
    edges = [
        (start, end, PIECE_IDS[data[start:end]])
        for start, end in spans
        if data[start:end] in PIECE_IDS
    ]
    forward, backward = np.full((2, len(data) + 1, log_probs.shape[1]), -np.inf)
    forward[0], backward[-1], expected_counts = 0, 0, np.zeros(log_probs.shape)
    for start, end, piece in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_probs[piece])
    for start, end, piece in reversed(edges):
        backward[start] = np.logaddexp(
            backward[start], backward[end] + log_probs[piece]
        )
        expected_counts[piece] += np.exp(
            forward[start] + log_probs[piece] + backward[end] - forward[-1]
        )
    return forward[-1], expected_counts


@pytest.mark.parametrize("languages_per_block", [2, 64])
def test_training_and_scoring_match_reference_forward_backward(
    monkeypatch, languages_per_block
):
    monkeypatch.setattr(language_id, "LANGUAGES_PER_BLOCK", languages_per_block)
    doc_counts = {"a": 3, "b": 5, "c": 4}
    rows = [
        (generate_text(60, f"{lang}{n}"), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    log_probs = np.full((len(PIECE_IDS), len(doc_counts)), -np.log(len(PIECE_IDS)))
    for _ in range(2):
        expected_counts = sum(
            reference_forward_backward(text, log_probs)[1]
            * [lang == label for label in doc_counts]
            for text, lang in rows
        )
        log_probs = np.log(
            (1 - UNIFORM_SMOOTHING_WEIGHT)
            * expected_counts
            / expected_counts.sum(axis=0)
            + UNIFORM_SMOOTHING_WEIGHT / len(PIECE_IDS)
        )
    texts = [generate_text(n % 4 + 1, n).title() for n in range(20)] + [
        generate_text(1200, 0).replace(" ", "")
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        log_joint = reference_forward_backward(text, log_probs)[0] + np.log(
            [*doc_counts.values()]
        )
        score = np.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
        expected.append(
            (doc_id, "abc"[log_joint.argmax()], pytest.approx(score, abs=1e-4))
        )
    model = train_language_identifier(
        make_df(LABELLED_SCHEMA, rows),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        iterations=2,
    )
    assert (
        collect_sorted_rows(
            model.predict(make_texts_df(texts)), "document.doc_id", "lang_pred", "score"
        )
        == expected
    )
    assert min(score.expected for *_, score in expected) < 0.7


@pytest.mark.parametrize("length", [1, 15, 16, 17, 500, 5000])
def test_streaming_log_likelihoods_match_full_lattice(monkeypatch, length):
    monkeypatch.setattr(lattice_module, "_SLAB_CELLS", 10_000)
    trie = PieceTrie([b"ab", b"ba", b"aba", b"bb", b"abbab", b"b" * 20])
    rng = np.random.default_rng(length)
    log_probs = rng.uniform(-15, -1, (len(trie.pieces), 2))
    segment = rng.choice(list(b"ab"), length, p=[0.2, 0.8]).astype(np.uint8).tobytes()
    expected = Lattice(trie, [segment]).log_likelihoods(log_probs)[0]
    assert lattice_module.streaming_log_likelihoods(
        trie, segment, log_probs
    ) == pytest.approx(expected)


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie([b"ab", b"ba", b"aba", b"bb", b"abbab"])
    log_probs = np.random.default_rng(0).normal(-3, 1, (len(trie.pieces), 2))
    segments = [b"ababbab", b"a", b"\xffbbb", b"abba"]

    def list_segmentations(suffix: bytes) -> list[list[int]]:
        prefixes = [
            (n, piece)
            for n, piece in enumerate(trie.pieces)
            if suffix.startswith(piece)
        ]
        return (
            [
                [n, *tail]
                for n, piece in prefixes
                for tail in list_segmentations(suffix[len(piece) :])
            ]
            if suffix
            else [[]]
        )

    likelihoods = np.zeros((len(segments), 2))
    expected_counts = np.zeros(len(trie.pieces))
    for n, segment in enumerate(segments):
        likelihoods[n] = sum(
            np.exp(log_probs[path].sum(axis=0)) for path in list_segmentations(segment)
        )
        for path in list_segmentations(segment):
            np.add.at(
                expected_counts,
                path,
                math.exp(log_probs[path, 0].sum()) / likelihoods[n, 0],
            )
    lattice = Lattice(trie, segments)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert np.bincount(
        lattice.pieces,
        lattice.edge_shares(log_probs[lattice.pieces, 0]),
        len(expected_counts),
    ) == pytest.approx(expected_counts)
