"""Test snapshot file reading and validation. All documents, valid or invalid, are synthetic."""

import os
from datetime import datetime

import pytest

from queuelens.sources.snapshot_files import validate_files, read_snapshot_folder

TIMESTAMP_FIELD = '"timestamp": "2026-01-01T00:00:00"'


def document(fields: str) -> str:
    return f"{{{TIMESTAMP_FIELD}, {fields}}}"


def entry(fields: str) -> str:
    return document(f'"entries": [{{{fields}}}]')


VALID_DOCUMENT = document('"entries": []')
CONTENTS_BY_ERROR = {
    None: [
        f" \n{VALID_DOCUMENT}\r\n",
        document('"entries": null, "total_prs": null, "branch": null'),
        document(
            '"entries": [null, {"ci_status": {"ci_started_at": "soon", "checks": [null]}}]'
        ),
        document(
            '"extra": {"branch": 1, "timestamp": [], "entries": "x"}, "Branch": 2, "damage": 3, "items": 4'
        ),
        document('"branch": "a", "branch": "b"'),
        document(f'"total_prs": {2**63 - 1}'),
        entry(r'"pr_title": "\"author\": 1 \ud83d\udc33"'),
        entry('"ci_status": {"ci_started_at": ""}'),
    ],
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        *("\f", "\N{NO-BREAK SPACE}", "null", "7", '"text"', "[]"),
        *(
            f"[{VALID_DOCUMENT}]",
            VALID_DOCUMENT[:-1],
            "\N{BYTE ORDER MARK}" + VALID_DOCUMENT,
        ),
        *(
            VALID_DOCUMENT + suffix
            for suffix in (
                " x",
                VALID_DOCUMENT,
                f",{VALID_DOCUMENT}",
                "]}",
                ',{"total_prs":0}]}',
                "}",
                "\x00",
            )
        ),
        VALID_DOCUMENT.replace('"', "'"),
        *map(
            document,
            (
                '"x": NaN',
                '"x": [1,]',
                '"x": 01',
                '"x": "a\tb"',
                r'"x": "\q"',
                "x: 1",
                '"x": 1 /* */',
            ),
        ),
        *(
            document(f'"total_prs": {value}')
            for value in ('"1"', '""', "1.0", "1e2", "true", "[]", 2**63)
        ),
        *(
            document(f'"repository": {value}')
            for value in ("1", "1.5", "false", "{}", '["a"]')
        ),
        *(
            document(f'"entries": {value}')
            for value in ('"none"', '""', "{}", "[1]", "[[]]", '[""]')
        ),
        document(r'"\u0062ranch": 1'),
        '{"timestamp": 20260101}',
        '{"branch": 1}',
        *map(
            entry,
            (
                '"commit": "abc"',
                '"commit": {"sha": 123}',
                '"ci_status": []',
                '"pr_number": "7"',
            ),
        ),
        entry('"ci_status": {"checks": [{}, {"details_url": {}}]}'),
    ],
    "no_timestamp": [
        "{}",
        '{"timestamp": null}',
        '{"timestamp": ""}',
        '{"Timestamp": "2026-01-01T00:00:00"}',
    ],
    "bad_timestamp": [
        '{"timestamp": " "}',
        '{"timestamp": "null"}',
        '{"timestamp": "2026-02-30T00:00:00"}',
    ],
    "bad_ci_start": [entry('"ci_status": {"ci_started_at": "soon"}')],
}


@pytest.mark.parametrize("reason", CONTENTS_BY_ERROR)
def test_validation_assigns_expected_skip_reason(spark, reason):
    files_df = spark.createDataFrame(
        [(content,) for content in CONTENTS_BY_ERROR[reason]], "content STRING"
    )
    assert dict(
        validate_files(files_df).select("content", "reason").collect()
    ) == dict.fromkeys(CONTENTS_BY_ERROR[reason], reason)


def test_strings_are_decoded_without_truncation(spark):
    long_title = "é" * 300_000
    content = entry(rf'"pr_title": "{long_title}", "author": "\ud83d\udc33\n"')
    files_df = spark.createDataFrame([(content,)], "content STRING")
    decoded = validate_files(files_df).first().document.entries[0]
    assert (decoded.pr_title, decoded.author, decoded.state) == (
        long_title,
        "🐳\n",
        None,
    )


def test_folder_read_includes_zero_byte_files_and_hidden_folders(spark, tmp_path):
    contents = {
        "a b+c/merge_queue_é%20.json": "{}",
        "a b+c/merge_queue_ +%.json": "",
        "merge_queue_ (1).json": "x",
    }
    contents |= {
        ".github/merge_queue_1.json": "dot",
        "a/_infra/b/merge_queue_1.json": "underscore",
    }
    for name, content in (contents | {"notes.log": "no snapshot"}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (86_400.5, 86_400.5))
    modified_at = datetime(1970, 1, 2, microsecond=500_000)
    assert sorted(
        map(tuple, read_snapshot_folder(spark, str(tmp_path)).collect())
    ) == sorted(
        (f"file:{tmp_path}/{name}", modified_at, text)
        for name, text in contents.items()
    )


def test_small_file_listing_does_not_trigger_broadcast(spark, tmp_path, capsys):
    (tmp_path / "merge_queue_1.json").write_text("{}")
    files_df = read_snapshot_folder(spark, str(tmp_path))
    files_df.join(files_df, "file_path").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_snapshot_folder(spark, str(tmp_path / "missing"))
