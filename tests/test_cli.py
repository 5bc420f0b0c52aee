"""End-to-end tests for the CLI commands."""

import gzip
import json

import pytest

from tests import made_up
from tests.comparing import (
    list_data_files,
    read_json_objects,
    published,
    collect_sorted_rows,
)
from threshline.cli import main


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Provide a CLI runner that resolves ``@name`` to a table and ``/name`` to a temporary path."""

    def resolve_arg(arg: str) -> str:
        if arg.startswith("@"):
            return f"{awkward_dir}/{arg[1:]}.parquet"
        return f"{tmp_path}{arg}" if arg.startswith("/") else arg

    return lambda command, *literal_args: main(
        [*map(resolve_arg, command.split()), *literal_args]
    )


@pytest.fixture
def inbox(tmp_path):
    arrivals = made_up.make_edge_case_tables()["arriving_posts"]
    made_up.write_table(tmp_path / "inbox" / "1.parquet", "arriving_posts", arrivals)


def test_options_are_passed_to_job(run, tmp_path):
    options = "--min-tokens 11 --max-tokens 13 --weights 0 1 0 --seed 1 --keys site id"
    run(f"prepare @upstream_posts /out {options} --template", "<{text}>")
    examples = read_json_objects(tmp_path / "out" / "val")
    assert {example["total_tokens"] for example in examples} == {11, 13}
    assert all(
        example["formatted_text"] == f"<{example['text']}>" for example in examples
    )
    assert len({(example["site"], example["id"]) for example in examples}) == len(
        examples
    )
    assert not read_json_objects(tmp_path / "out" / "train")

    run(f"funnel @upstream_posts /foretold {options}")
    assert read_json_objects(tmp_path / "foretold") == read_json_objects(
        tmp_path / "out" / "stats"
    )


def test_commands_process_landed_data(run, tmp_path, capsys):
    run("ingest @upstream_posts /raw --cap 40")
    run("manifest /raw /manifest")
    run("validate /raw /checked")
    run("prepare-raw /raw /out")
    assert read_json_objects(tmp_path / "out" / "stats")[0] == {
        "metric": "01_total_raw",
        "value": 40,
    }
    run("repair-splits /out")
    assert not read_json_objects(
        tmp_path / "out" / "stats"
    ), "counters belong to one version"
    run("infer-schema /raw")
    run("trace /out @upstream_posts /traced")
    assert (
        sum(entry["n_lines"] for entry in read_json_objects(tmp_path / "manifest"))
        == 40
    )
    assert len(read_json_objects(tmp_path / "checked" / "accepted")) == 40
    assert "|created|string|" in capsys.readouterr().out.replace(" ", "")
    assert "id_and_text" in {
        row["matched_by"] for row in read_json_objects(tmp_path / "traced")
    }


def test_infer_schema_saves_all_fields(run, tmp_path):
    (tmp_path / "raw.jsonl").write_text(json.dumps({f"key {n}": n for n in range(150)}))
    run("infer-schema /raw.jsonl --output /fields")
    assert len(read_json_objects(tmp_path / "fields")) == 150


def test_republished_dataset_lists_current_and_superseded_paths(run, tmp_path, capsys):
    run("prepare @upstream_posts /out")
    (previous_path,) = published(tmp_path / "out")
    run("republish @upstream_posts /out --weights 0 0 1 --output /changes")
    changes = read_json_objects(tmp_path / "changes")
    assert {(row["new_split"], row["text_changed"]) for row in changes} == {
        ("test", False)
    }
    run("published /out")
    run("superseded /out")
    assert capsys.readouterr().out.split() == [
        *map(str, published(tmp_path / "out")),
        str(previous_path),
    ]


def test_prepare_raw_can_deduplicate_in_file_order(run, tmp_path):
    (tmp_path / "raw").mkdir()
    for file_name, n_words in {"10.jsonl": 8, "9.jsonl": 20}.items():
        post = {"id": "1", "text": made_up.words(n_words), "created": file_name}
        (tmp_path / "raw" / file_name).write_text(json.dumps(post))
    run("prepare-raw /raw /out --order-by seq --carry created --weights 1 0 0")
    assert [
        row["created"] for row in read_json_objects(tmp_path / "out" / "train")
    ] == ["9.jsonl"]


def test_pipeline_converts_downloaded_shards_to_token_ids(
    spark, run, tmp_path, tokenizer_file
):
    for site, n_words in {"a": 30, "b": 40}.items():
        post = {
            "text": made_up.words(n_words),
            "created": "2016-01-12T18:45:19.963",
            "more": 1,
        }
        lines = [
            json.dumps({"id": n, **post, "metadata": {"site": site}})
            for n in range(n_words)
        ]
        shard_path = tmp_path / "download" / site / "00000.jsonl.gz"
        shard_path.parent.mkdir(parents=True)
        shard_path.write_bytes(gzip.compress("\n".join(lines).encode()))

    run("import /download /corpus")
    run("prepare-capped /corpus /dataset --cap 65 --weights 1 0 0")
    run("audit-splits /dataset /audit")
    run("build-split-feed /dataset /feed --tokenizer", tokenizer_file)
    train_rows = read_json_objects(tmp_path / "dataset" / "train")
    assert {row["created"] for row in train_rows} == {"2016-01-12"}
    assert [
        row["n_examples"] for row in read_json_objects(tmp_path / "audit" / "sizes")
    ] == [35, 0, 0]
    feed_df = spark.read.parquet(*map(str, published(tmp_path / "feed")))
    token_counts = dict(collect_sorted_rows(feed_df, "id", "n_tokens"))
    assert token_counts == {str(n): 32 if n < 30 else 42 for n in range(35)}


def test_create_and_merge(run, inbox, tmp_path):
    run("create-table @upstream_posts /table")
    run("merge /inbox /table")
    run("merge /inbox /table")
    assert len({path.parent for path in list_data_files(tmp_path / "table")}) == 2


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("shard @upstream_posts /out --target-mib 0.1", "shards"),
        ("prepare-capped @upstream_posts /out --cap 200", "test"),
        ("ingest-and-prepare @upstream_posts /raw /out", "train"),
        ("report @upstream_posts /out --whitespace unicode", "lengths"),
        ("select-texts @upstream_posts /out", ""),
        (
            "build-feed @upstream_posts /out --tokenizer @tokenizer_merges @tokenizer_vocab",
            "",
        ),
        ("compare-responses @eval_questions @model_outputs /out", "side_by_side"),
        ("stream-ingest /inbox /out --max-files 1", ""),
        ("stream-progress /inbox /out", ""),
        ("stream-prepare /inbox /out", "train"),
        ("stream-funnel /inbox /out", "_commits"),
        ("stream-texts /inbox /out --cap 5", ""),
    ],
)
def test_command_writes_its_output(run, inbox, tmp_path, line, written):
    run(line)
    assert sum(
        path.stat().st_size for path in list_data_files(tmp_path / "out" / written)
    )


def test_queries_can_be_listed_and_run(run, awkward_dir, tmp_path, capsys):
    run("list-queries")
    assert "split_distribution" in capsys.readouterr().out
    run("query --output /out split_distribution", awkward_dir)
    assert len(read_json_objects(tmp_path / "out")) == 3
    with pytest.raises(SystemExit):
        run("query no_such_query", awkward_dir)
