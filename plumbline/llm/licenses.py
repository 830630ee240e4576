"""Detect the licenses declared in texts from notice phrases and SPDX identifier tags."""

import re
from collections.abc import Collection, Iterator, Mapping
from itertools import permutations, product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.llm.frames import map_text_batches, text_bytes
from plumbline.llm.license_expressions import (
    family,
    is_permitted,
    extract_licenses,
    to_postfix,
)

# Spelling variants of the Creative Commons attribution licenses and their additional conditions.
_CC_ATTRIBUTION_PHRASES = (
    "cc by",
    "cc attribution",
    "creative commons attribution",
    "creative commons by",
)
_CC_CONDITION_PHRASES = {
    "nc": ("nc", "noncommercial", "non commercial"),
    "nd": (
        "nd",
        "noderivs",
        "noderivatives",
        "no derivs",
        "no derivatives",
        "no derivative works",
    ),
    "sa": ("sa", "sharealike", "share alike"),
}


def _creative_commons_notices() -> dict[str, str]:
    """Map every spelling and ordering of CC BY with up to two additional conditions to its license family."""
    return {
        " ".join(spelling): "-".join(["cc-by", *sorted(conditions)])
        for count in range(3)
        for conditions in permutations(_CC_CONDITION_PHRASES, count)
        for spelling in product(
            _CC_ATTRIBUTION_PHRASES, *map(_CC_CONDITION_PHRASES.get, conditions)
        )
    }


# Label for a text that reserves all rights and grants none.
PROPRIETARY_LICENSE = "proprietary"

# Maps each license notice phrase to its license family.
LICENSE_NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    **_creative_commons_notices(),
    "cc0 1 0": "cc0",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": PROPRIETARY_LICENSE,
}

# License families that require at most attribution.
PERMISSIVE_LICENSES = frozenset(
    {"0bsd", "apache", "bsd", "cc-by", "cc0", "isc", "mit", "unlicense", "zlib"}
)

SPDX_TAG = "spdx license identifier"

# Confidence that a text declares license terms, by match type.
TAG_EVIDENCE = 1.0
NOTICE_EVIDENCE = 0.75
MALFORMED_TAG_EVIDENCE = 0.25

# A word is a run of ASCII letters, digits and non-ASCII bytes.
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 0x20 for byte in range(256)
).lower()
# A tag's expression extends to the end of the line or to the closing delimiter of a comment or string.
_TAG_VALUE_PATTERN = re.compile(rb"[ \t]*:([-A-Za-z0-9.+:() \t]*)")

_SCHEMA = (
    "doc_id bigint, n_words bigint, notices array<struct<word:bigint, phrase:string, label:string>>, "
    "tags array<struct<word:bigint, expression:string, well_formed:boolean>>, labels array<string>, "
    "expression string, permitted boolean, score double"
)


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    allowed: Collection[str] = PERMISSIVE_LICENSES,
) -> DataFrame:
    """Scan each row's full ``text`` for licenses in one pass with no shuffle, ignoring ASCII case and punctuation.

    * ``doc_id``, ``n_words``;
    * ``notices`` and ``tags``: all matches, including overlapping ones, with the zero-based index of their first word;
    * ``labels``: the matched license families, deduplicated and sorted;
    * ``expression``: all detected license terms, joined by ``and``. If several notices start at the same word, the
      longest is used. "All rights reserved" applies only if no other license is found;
    * ``permitted``: whether the ``allowed`` licenses satisfy that expression; null if there are no terms;
    * ``score``: the highest confidence that the text declares terms, from 0 for no match to 1 for a well-formed tag.

    A null or empty text has no words and no matches. A malformed tag is reported but contributes no terms. Duplicate
    rows and null ids are scanned like any other row, and columns other than ``doc_id`` and ``text`` are ignored. A long
    text needs roughly 10 times its size in memory. Empty input returns no rows.
    """
    scanner = LicenseScanner(notices, allowed)

    def scan_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], *zip(*map(scanner.scan, batch["text"].to_pylist()))]

    return map_text_batches(
        documents.select("doc_id", text_bytes()), scan_batch, _SCHEMA
    )


class LicenseScanner:
    """Matches all phrases with one Aho-Corasick automaton, so scan cost doesn't grow with the number of phrases."""

    def __init__(self, notices: Mapping[str, str], allowed: Collection[str]):
        if invalid_labels := [
            label for label in notices.values() if to_postfix(label) != [label]
        ]:
            raise ValueError(
                f"labels must be lower-case licence identifiers: {invalid_labels}"
            )
        self._labels = dict(notices)
        self._allowed = frozenset(name.lower() for name in allowed)
        self._automaton = ahocorasick.Automaton()
        for phrase in [*notices, SPDX_TAG]:
            normalized = _normalize_text(phrase.encode())
            self._automaton.add_word(normalized, (phrase, normalized.count(" ") - 1))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        """Scan one text and return the ``scan_licenses`` output columns that follow ``doc_id``."""
        normalized = _normalize_text(text)
        matches = sorted(self._phrases(normalized))
        notices = [
            (position, phrase, self._labels[phrase])
            for position, _, phrase in matches
            if phrase != SPDX_TAG
        ]
        tags = list(
            _extract_spdx_tags(
                text,
                [
                    (position, length)
                    for position, length, phrase in matches
                    if phrase == SPDX_TAG
                ],
            )
        )
        parsed = {expression: to_postfix(expression) for _, expression in tags}
        valid_expressions = {
            expression.lower(): postfix
            for expression, postfix in parsed.items()
            if postfix
        }

        labels = {label for _, _, label in notices}
        labels.update(
            family(name)
            for postfix in valid_expressions.values()
            for name in extract_licenses(postfix)
        )
        longest_match_labels = {position: label for position, _, label in notices}
        terms = {
            f"({value})" if len(postfix) > 1 else postfix[0]
            for value, postfix in valid_expressions.items()
        }
        terms.update(longest_match_labels.values())
        expression = (
            " and ".join(sorted(terms - {PROPRIETARY_LICENSE} or terms)) or None
        )
        permitted = (
            is_permitted(to_postfix(expression), self._allowed) if expression else None
        )
        score = max(
            TAG_EVIDENCE * bool(valid_expressions),
            NOTICE_EVIDENCE * bool(notices),
            MALFORMED_TAG_EVIDENCE * bool(tags),
        )
        tag_records = [
            (position, value, parsed[value] is not None) for position, value in tags
        ]
        return (
            normalized.count(" ") - 1,
            notices,
            tag_records,
            sorted(labels),
            expression,
            permitted,
            score,
        )

    def _phrases(self, normalized: str) -> Iterator[tuple[int, int, str]]:
        """Yield the first word's index, the word count and the phrase for each match."""
        prev_end, words_before = 0, 0
        for end, (phrase, length) in self._automaton.iter(normalized):
            words_before += normalized.count(" ", prev_end, end)
            prev_end = end
            yield words_before - length, length, phrase


def _normalize_text(text: bytes) -> str:
    """Return the lowercased words, separated and surrounded by single spaces. Each byte decodes to one character."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


def _extract_spdx_tags(
    text: bytes, matches: list[tuple[int, int]]
) -> Iterator[tuple[int, str]]:
    """Yield the first word's index and the expression for each ``SPDX_TAG`` match that is followed by a colon."""
    if not matches:
        return
    boundary_indices = {
        index
        for position, length in matches
        for index in (position, position + length - 1)
    }
    indexed_words = zip(range(max(boundary_indices) + 1), _WORD_PATTERN.finditer(text))
    spans = {
        index: word.span() for index, word in indexed_words if index in boundary_indices
    }
    end_offsets = [spans[position][0] for position, _ in matches[1:]] + [len(text)]
    for (position, length), end_offset in zip(matches, end_offsets):
        if value_match := _TAG_VALUE_PATTERN.match(
            text, spans[position + length - 1][1], end_offset
        ):
            yield position, value_match[1].decode().strip(" \t.-")
