"""Small synthetic corpora for tests."""

import hashlib
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEMS_SCHEMA = "item_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document key_id key_hash n_bytes n_tokens n_words n_removed kept_text cut score lang_pred prediction language "
    "fingerprint component_id root repeat size pool lot marks drawn_for target taken piece length ids offset "
    "sequence_id held_out labels sketch block key word count words hash place first spans pieces n_hit item_ids "
    "item_id term weight rank query_no found runs kept longest collapsed_text"
).split()

SYLLABLES = {
    "en": "th he in er an re on ing ed st wh ly".split(),
    "de": "sch ung keit ein ge ü ä ß pf tz ver ch".split(),
    "fr": "eau é è oi que ier eux ç ment ai ou ê".split(),
    "ru": "пр ов ст ни ка ть ло ра ен ый же щи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "Two words",
    "12 34 ... 56!",
    "  leading and   trailing  \r\n\r\n",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul line\u2028 \u00a0 \nend",
    "ÉCOLE École İstanbul STRASSE ǅ K",
    "<s> </s> <unk> <0x41> a<|endoftext|>b  <|endoftext|> ▁ ▁▁mark",
    "梦 𝔘𝔫𝔦 🙂👩\u200d👩\u200d👧 ᚠᚢᚦ � e\u0301",
    "it's they're I'LL don't. can't, 's",
    " " * 40 + "indented" + "=" * 70 + "\t\t",
    "a" * 3000,
]


def generate_text(n_words: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_texts_df(texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of texts, using each list index as the ``doc_id``."""
    return make_df("doc_id bigint, text string", list(enumerate(texts)))


def make_edge_case_rows() -> list[tuple]:
    """Build typical documents plus edge cases: nulls in every column, a very long text, duplicate texts, rows and IDs."""
    languages = list(SYLLABLES)
    sources = ["web", "web", "Books", "forum", "édition", "news", None]
    rows = [
        (
            n,
            generate_text(30 + n * 7 % 200, n, languages[n % 4]),
            languages[n % 4],
            sources[n % 7],
        )
        for n in range(120)
    ]
    rows += [(200 + n, text, "en", "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    passage = generate_text(60, 900)
    rows += [
        (300, generate_text(40_000, 300) + " MIT License", "en", "Books"),
        (
            301,
            f"{generate_text(50, 301)}\n{passage}\n{generate_text(50, 302)}",
            "en",
            "forum",
        ),
        (302, f"{passage.replace(' ', '  ')} {generate_text(300, 303)}", "en", "news"),
        (303, rows[8][1], "en", "forum"),
        (304, rows[28][1] + " more", None, None),
        (
            305,
            f"Under CC BY-NC 4.0 or the Apache License. {generate_text(40, 305)} cc by cc by",
            "en",
            "web",
        ),
        (-7, generate_text(80, 306, "de"), "de", "web"),
        (2**63 - 1, generate_text(80, 307, "fr"), "fr", "web"),
        (None, generate_text(90, 308), "en", "news"),
        (None, generate_text(70, 309, "ru"), "ru", "news"),
        (None, None, None, None),
        (9, generate_text(75, 310), "en", "web"),
        rows[10],
        rows[10],
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def make_edge_case_items() -> list[tuple]:
    """Build benchmark items of varied lengths from ``make_edge_case_rows`` texts, with null IDs and duplicate IDs and rows."""
    long_text_words = generate_text(40_000, 300).split()
    items = [
        (2, ", ".join(generate_text(60, 900).split()[5:40]).upper()),
        (10, " ".join(generate_text(60, 900).split()[30:50])),
        (10, " ".join(long_text_words[250:800])),
        (11, " ".join(long_text_words[-7:]) + " mit-license!"),
        (None, " ".join(generate_text(90, 308).split()[:10])),
        *[(12, generate_text(30 + 70, 10, "fr")[:120])] * 2,
    ]
    return items + [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]


def write_documents(folder: Path, rows: list[tuple]) -> str:
    """Write the ``documents`` and edge-case ``benchmark`` tables, adding columns that collide with operator internals."""
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, rows),
        "benchmark": make_arrow_table(ITEMS_SCHEMA, make_edge_case_items()),
    }
    for table_name, table in tables.items():
        for name in [
            name
            for name in (*CONFLICTING_COLUMNS, "dotted.name")
            if name not in table.column_names
        ]:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def duckdb_documents(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.register(
        "documents",
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"]),
    )
    return connection


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
