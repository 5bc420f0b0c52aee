"""Small test tables. All posts, lines and model outputs here are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import (
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
    processors,
)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_METADATA = pa.struct({"site": _TEXT, "url": _TEXT, "tags": pa.list_(_TEXT)})
SCHEMAS = {
    "upstream_posts": {
        "seq": _LONG,
        "id": _TEXT,
        "text": _TEXT,
        "source": _TEXT,
        "created": pa.date32(),
        "metadata": _METADATA,
    },
    "arriving_posts": {
        "record_no": _LONG,
        "arrived_at": _TIME,
        "id": _TEXT,
        "text": _TEXT,
        "created": pa.date32(),
    },
    "raw_lines": {"line_no": _LONG, "file_name": _TEXT, "line": _TEXT},
    "stored_examples": {
        "id": _TEXT,
        "text": _TEXT,
        "folder": _TEXT,
        "file_name": _TEXT,
    },
    "documents": {"doc_id": _LONG, "text": _TEXT, "lang": _TEXT, "source": _TEXT},
    "eval_questions": {"question_id": _LONG, "text": _TEXT},
    "model_outputs": {
        "output_id": _LONG,
        "question_id": _LONG,
        "model_name": _TEXT,
        "prompt": _TEXT,
        "response": _TEXT,
        "generated_at": _TIME,
    },
    "tokenizer_vocab": {"token_id": _LONG, "token": _TEXT},
    "tokenizer_merges": {
        "merge_rank": _LONG,
        "left_token": _TEXT,
        "right_token": _TEXT,
    },
}

MIDNIGHT = datetime(2025, 2, 1, tzinfo=timezone.utc)


def words(n: int, separator: str = " ") -> str:
    """Return a text of ``n`` words."""
    return separator.join(["w"] * n)


# (seq, id, text) records covering the edge cases of every preparation rule.
EDGE_RECORDS = [
    (1, "1", words(8)),
    (2, "2", words(7)),
    (3, "3", words(394)),
    (4, "4", words(395)),
    (5, "5", None),
    (6, "5", words(10)),
    (7, "6", ""),
    (8, "7", "   "),
    (9, "8", "\n\t"),
    (10, "2", words(20)),
    (11, "9", words(8, "\n")),
    (12, "10", words(5, "  ")),
    (13, "11", "  " + words(8) + " \n"),
    (14, "12", words(8, "\u00a0")),
    (15, None, words(8)),
    (16, None, words(9)),
    (17, "13", words(8)),
]

TEXTS = [text for _, _, text in EDGE_RECORDS] + [
    "a" * 50,
    "a" * 51,
    "\u3000" + "a" * 50 + "\x1c ",
    "  " + "b" * 700,
    "🎉" * 601,
    "\ufeff\u200b\u180e",
    'quote " backslash \\ slash / bell \x07 nul \x00 delete \x7f and\r\nbreaks\u2028\x85 é e\u0301',
    "\U0001f389 sorts after " + words(9),
    "～ sorts before " + words(9),
    words(2000),
]
IDS = [None, "", " ", "0", "00", "7", " 7", "7 ", "a", "A", "null", "é", "🎉"]
SITES = [None, "", "big.example", "big.example", "small.example"]

# Deliberately malformed and unusual JSON Lines.
LINES = [
    '{"id": 219, "text": "numeric id", "created": "2024-12-31"}',
    '{"created": null, "text": null, "id": null}',
    '{"ID": "1", "text": "wrong case", "created": "x"}',
    '{"id": "1", "extra": {"text": "nested", "created": "x"}}',
    '{"id": "2", "text": "caf\\u00e9 \\ud83c\\udf89 café"}',
    '{"id": true, "text": [1,2], "created": {"a":1}, "views": 1, "score": 1, "never": null}',
    '{"id": "3", "text": "t", "created": "c", "views": -9223372036854775808, "score": 1.0}',
    '{"id": "3", "text": "t", "created": "c", "ratio": 1e3, "tags": [], "open": false}',
    ' \t{"id": "4", "text": "padded line", "created": "c"}\t ',
    "{}",
    "",
    " \t ",
    "null",
    "42",
    '"text"',
    "[]",
    "id,text,created",
    '{"id": "5", "text": "cut off',
    '{"id": "5", "text": "no closing brace"',
    '{"id": "5", "text": "t", "created": "c"} trailing',
    '{"id": "5", "text": "t", "created": "c"},',
    '{"id": "5", "text": "t", "created": "c"}]',
    '{"id": "5", "text": "t", "created": "c"}], "tags": [',
    '{"id": "5", "text": "t", "created": "c"}, {}], "tags": [1',
    '{"id": "5", "text": "t", "created": "c"}}',
    '{"id": "5", "text": "t", "created": "c",}',
    '{"id": "5", "text": "t", "created": "c"}{"id": "6", "text": "t", "created": "c"}',
    '{"id": "5", "text": "t", "created": "c"},{"id": "6", "text": "t", "created": "c"}',
    '[{"id": "5", "text": "t", "created": "c"}]',
    "{'id': '5', 'text': 'single quotes', 'created': 'c'}",
    '{"id": "5", "text": "bare\ttab", "created": "c"}',
    '{"id": "5", "text": "t", "created": "c", "extra": "bad \\x escape"}',
]

# Merges that overlap, produce out-of-vocabulary tokens, or rank ahead of their component merges.
MERGES = [
    ("ab", "c"),
    ("a", "a"),
    ("b", "c"),
    ("a", "b"),
    ("aa", "aa"),
    ("🎉", "🎉"),
    ("w", "x"),
]
VOCABULARY = {
    "<unk>": 0,
    "a": 1,
    "b": 2,
    "c": 3,
    "aa": 4,
    "ab": 5,
    "bc": 6,
    "w": 7,
    "🎉🎉": 2**40,
}

# Vocabulary of the synthetic pretrained tokenizer, ordered by token id.
MODEL_PIECES = ["<unk>", "<s>", "</s>", "▁", "a", "b", "w", "▁w", "aa"]


def create_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow so tests avoid starting a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(_create_arrow_table(rows, schema))


def _create_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows to one Parquet file with the named table's schema, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(rows, pa.schema(SCHEMAS[table_name])), path)
    return str(path)


def write_posts(path: Path, records: list[tuple]) -> str:
    """Write ``(seq, id, text)`` records as an ``upstream_posts`` file, and return its path."""
    posts = [(*record, "export", date(2024, 12, 31), None) for record in records]
    return write_table(path, "upstream_posts", posts)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_tokenizer_file(path: Path, template: str = "<s> $A </s>") -> str:
    """Write a tiny ``tokenizer.json`` that puts ``marks`` around a text, and return its path."""
    vocab = {token: token_id for token_id, token in enumerate(MODEL_PIECES)}
    tokenizer = Tokenizer(
        models.BPE(vocab, [("▁", "w"), ("a", "a")], unk_token="<unk>")
    )
    tokenizer.normalizer = normalizers.NFKC()
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    tokenizer.decoder = decoders.Metaspace()
    special_tokens = [(token, vocab[token]) for token in ("<s>", "</s>")]
    tokenizer.post_processor = processors.TemplateProcessing(
        template, special_tokens=special_tokens
    )
    tokenizer.save(str(path))
    return str(path)


def make_null_tables() -> dict[str, list[tuple]]:
    """Build tables in which every nullable column is null."""
    return {
        "upstream_posts": [(seq, None, None, None, None, None) for seq in range(3)],
        "arriving_posts": [(1, MIDNIGHT, None, None, None)] * 2,
        "raw_lines": [(1, "only.jsonl", "")],
        "stored_examples": [(None, None, "train", "f"), (None, None, "val", "f")],
        "documents": [(1, None, None, None)],
        "eval_questions": [(1, None)],
        "model_outputs": [(1, None, None, None, None, None)],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables of edge-case rows, skewed so that about a third of the posts share one id."""
    choice = random.Random(7).choice
    dates = [None, date(1999, 1, 2), date(2024, 12, 31)]
    timestamps = [
        MIDNIGHT + timedelta(hours=hours, microseconds=-1) for hours in range(0, 96, 8)
    ]

    def random_id() -> str | None:
        return choice(["0", choice(IDS), str(choice(range(150)))])

    def random_metadata() -> dict | None:
        return choice(
            [None, *[{"site": site, "url": None, "tags": None} for site in SITES]]
        )

    positions = [-(2**63), -5, *range(0, 3600, 3), 2**53, 2**53 + 1, 2**63 - 1]
    random.Random(7).shuffle(positions)
    arrivals = [
        (n, choice(timestamps), random_id(), choice(TEXTS), choice(dates))
        for n in range(200)
    ]
    arrivals += [
        (n, choice(timestamps), f"new-{n % 20}", choice(TEXTS), None)
        for n in range(200, 260)
    ]
    lines = LINES + [
        json.dumps(
            {"id": random_id(), "text": choice(TEXTS), "created": "c"},
            ensure_ascii=n % 2 == 0,
        )
        for n in range(150)
    ]
    file_names = ["a.jsonl", "a.jsonl", "007", "_hidden", "../up", "b c+d%20*é.1", ""]
    prompts = [None, "", "Q:", "🎉 Q:"]
    responses = [None, "", "Q:", "q: other", "Q: short", "🎉 Q:" + "🎉" * 250]
    model_names = [None, "base", "tuned", "Tuned", "served"]
    outputs = [
        (
            n,
            choice([None, *range(40)]),
            choice(model_names),
            choice(prompts),
            choice(responses),
            generated_at,
        )
        for n in range(400)
        for generated_at in [choice([None, *timestamps[:2]])]
    ]
    folders = ["train", "train", "train", "val", "test", "Train", "feed"]
    return {
        "upstream_posts": [
            (
                seq,
                random_id(),
                choice(TEXTS),
                "export",
                choice(dates),
                random_metadata(),
            )
            for seq in positions
        ],
        "arriving_posts": arrivals + arrivals[::9],
        "raw_lines": [
            (n * 2, choice(file_names), line)
            for n, line in enumerate(lines + lines[:5])
        ],
        "stored_examples": [
            (random_id(), choice(TEXTS), choice(folders), "f") for _ in range(120)
        ],
        "documents": [
            (n, text, choice([None, "en"]), None) for n, text in enumerate(TEXTS)
        ],
        "eval_questions": list(enumerate([*TEXTS, "{text} 100% %s"])),
        "model_outputs": outputs + outputs[::7],
        "tokenizer_vocab": [
            (token_id, token) for token, token_id in VOCABULARY.items()
        ],
        "tokenizer_merges": [(rank * 10, *pair) for rank, pair in enumerate(MERGES)][
            ::-1
        ],
    }
