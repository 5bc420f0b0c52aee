"""Tests for strict JSON Lines parsing, using synthetic valid and malformed lines."""

import pytest

from tests import by_hand
from tests.comparing import list_data_files, read_json_objects, collect_sorted_rows
from tests.made_up import LINES, words, write_tables
from threshline.operators.raw_lines import infer_fields, parse_lines
from threshline.plans.validate import quarantine_bad_lines
from threshline.queries import ingestion, preparing
from threshline.sources.jsonl import read_jsonl

JSON_LITERALS = [
    "12345678.5",
    "1e3",
    "-0",
    "0",
    "1e999",
    "-1E999",
    "1.10",
    "1.1",
    "[" * 1100 + "1.0" + "]" * 1100,
    '[1.0,  "a,]\\"" , {"id": 2}]',
    '{ "id" : 1.50, "text": "\\u00e9" }',
]


@pytest.fixture
def over_lines(spark, tmp_path):
    """Return a helper that writes lines to a ``raw_lines`` table and runs a query on it."""

    def run_query(query, lines):
        rows = [(line_no, "a.jsonl", line) for line_no, line in enumerate(lines)]
        return query(spark, write_tables(tmp_path, raw_lines=rows))

    return run_query


@pytest.mark.parametrize(
    "query",
    [
        ingestion.read_raw_jsonl,
        preparing.prepare_raw_jsonl,
        preparing.prepare_raw_in_file_order,
    ],
)
def test_id_literal_formatting_is_preserved(over_lines, query):
    prefix = f'{{"🎉": {{"id": 9.0}}, "text": "\\"id\\": 8.0, {words(9)}", "id": 7.0, "i\\u0064" :\t'
    lines = [
        f"{prefix}{literal} }}" for literal in [*JSON_LITERALS, '"2.0"', '"[a\\nb"']
    ]
    actual = collect_sorted_rows(over_lines(query, lines), "id")
    assert actual == sorted((key,) for key in [*JSON_LITERALS, "2.0", "[a\nb"])


def test_deep_nesting_is_valid_but_trailing_object_is_malformed(over_lines):
    prefix = '{"id":"f","text":"t","created":"c"'
    nested = prefix + ',"deep":' + "[" * 1100 + "]" * 1100 + "}"
    malformed = [
        prefix + '},{"_threshline_mark":1}',
        nested.replace("[]", "[x]"),
        nested + ",{}",
    ]
    lines = [nested, *malformed, nested[:-9], f"[{nested}]"]
    actual = collect_sorted_rows(over_lines(ingestion.read_raw_jsonl, lines))
    assert actual == [(None, None, None)] * 5 + [("f", "t", "c")]
    rejected_df = over_lines(ingestion.validate_raw_jsonl, lines)
    assert collect_sorted_rows(rejected_df, "line_no", "reason") == [
        (n, "malformed") for n in range(1, 6)
    ]
    assert ("deep", "array", 1) in collect_sorted_rows(
        over_lines(ingestion.infer_raw_schema, lines)
    )


def test_escape_sequences_in_keys_are_decoded(over_lines):
    line = r'{"a\u0022 b": 1, "c\\u0022 d": "1", "e\\": [], " \" ": true}'
    assert collect_sorted_rows(
        over_lines(ingestion.infer_raw_schema, [line]), "field", "data_type"
    ) == [
        (' " ', "boolean"),
        ('a" b', "bigint"),
        ("c\\u0022 d", "string"),
        ("e\\", "array"),
    ]


def test_malformed_line_does_not_affect_adjacent_lines(spark, tmp_path):
    lines = [
        '{"id":219,"text":"a"}',
        '{"id":"1","text":"cut',
        " \t",
        '{"id":"x","text":null}',
    ]
    (tmp_path / "raw.jsonl").write_text("\r\n".join(lines))
    actual = collect_sorted_rows(read_jsonl(spark, str(tmp_path)))
    assert actual == [(None, None, None), ("219", "a", None), ("x", None, None)]


def test_schema_can_be_inferred(spark, tmp_path):
    (tmp_path / "raw.jsonl").write_text('{"id":219,"text":"a"}\n')
    inferred_df = read_jsonl(spark, str(tmp_path), schema=None)
    assert inferred_df.dtypes == [("id", "bigint"), ("text", "string")]


def test_very_long_values_are_parsed(spark):
    line_expr = """concat('{"id":', repeat('9', 2000), ',"text":"', repeat('a', 21000000 + id), '"}')"""
    parsed_df = parse_lines(spark.range(1).selectExpr(f"{line_expr} AS line"))
    assert collect_sorted_rows(parsed_df.selectExpr("length(id)", "length(text)")) == [
        (2000, 21_000_000)
    ]


def test_types_are_inferred_from_literal_syntax(frame):
    lines = [
        '{"whole": 1, "digits": "1", "mixed": 1, "wide": 9223372036854775808, "word": "true"}',
        '{"whole": -2, "digits": "{}", "mixed": [], "exponent": 1e2, "huge": 1e999, "point": 2.0}',
        '{"twice": "a", "twice": 1, "inner": {"a": 1, "a": 2}, "say \\"hi\\" ": "", "": null}',
    ]
    assert collect_sorted_rows(
        infer_fields(frame([(line,) for line in lines], "line string"))
    ) == [
        ("", "string", 0),
        ("digits", "string", 2),
        ("exponent", "double", 1),
        ("huge", "double", 1),
        ("inner", "struct", 1),
        ("mixed", "string", 2),
        ("point", "double", 1),
        ('say "hi" ', "string", 1),
        ("twice", "bigint", 1),
        ("whole", "bigint", 2),
        ("wide", "double", 1),
        ("word", "string", 1),
    ]


def test_every_line_is_accepted_unchanged_or_quarantined(frame, tmp_path):
    quarantine_bad_lines(
        frame([(line,) for line in LINES], "line string"), str(tmp_path)
    )
    accepted_text = "".join(
        path.read_text("utf-8") for path in list_data_files(tmp_path / "accepted")
    )
    accepted = accepted_text.split("\n")[:-1]
    rejected = [record["line"] for record in read_json_objects(tmp_path / "quarantine")]
    required_fields = {"id", "text", "created"}
    valid_lines = [
        line
        for line in LINES
        if required_fields <= set(by_hand.json_object(line) or ())
    ]
    assert sorted(accepted) == sorted(valid_lines)
    assert sorted(accepted + rejected) == sorted(LINES)
