"""Tests for reading submissions and writing outputs, checked against Python's csv module. All data is synthetic."""

import csv
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    HEADER,
    format_csv_cell,
    make_csv_file,
    make_csv_line,
    make_df,
    make_raw_row,
    upload_files,
)
from tests.measuring import stages_run
from tillgate import zones
from tillgate.operators.validation import validate
from tillgate.schemas import STORED_COLUMNS
from tillgate.sources.csv_outputs import read_output, read_outputs, write_row_outputs
from tillgate.sources.objects import ObjectStore, list_objects, open_store
from tillgate.sources.submissions import filter_zone_files, parse_bodies, read_files

CELLS = st.text('ab ,"\\\t#;é\uffff\ufeff\U0001f600', max_size=5)
RECORDS = st.lists(
    st.lists(st.tuples(CELLS, st.booleans()), min_size=2, max_size=14),
    min_size=10,
    max_size=25,
)


def as_line(record) -> str:
    return ",".join(format_csv_cell(cell, quoted) for cell, quoted in record)


def read_landing_files(spark, root: Path):
    store = open_store(spark, str(root))
    return read_files(
        store,
        filter_zone_files(list_objects(spark, store, zones.LANDING)),
        zones.LANDING,
    )


def pieces(output_dir: Path) -> list[list[dict]]:
    rows_by_part = []
    for path in sorted(output_dir.iterdir()):
        with path.open(newline="", encoding="utf-8") as stream:
            reader = csv.DictReader(stream)
            assert tuple(reader.fieldnames) == STORED_COLUMNS
            rows_by_part.append(list(reader))
    return rows_by_part


def write(spark, root: Path, rows: list[dict], **options) -> None:
    validated_df = validate(make_df(spark, "raw_transactions", rows))
    write_row_outputs(
        open_store(spark, str(root)),
        validated_df,
        validated_df.select("file_id").distinct(),
        **options,
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(RECORDS, st.sampled_from(["\n", "\r\n", "\n\r\n"]))
def test_parses_fields_of_any_correctly_quoted_record(spark, records, line_end):
    body = line_end.join([HEADER, *map(as_line, records)])
    rows_df = parse_bodies(
        spark.createDataFrame([("f", body)], "file_id string, body string")
    ).rows
    expected = [
        ([cell or None for cell, _ in record] + [None] * 12)[:12] for record in records
    ]
    assert [list(row)[2:] for row in rows_df.orderBy("line_no").collect()] == expected


@pytest.mark.parametrize("split_bytes", [4099, 16_384, 1_000_000])
def test_reads_each_line_once_and_in_order_across_input_splits(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    lines = [
        make_csv_line(id=str(n), merchant_city="é" * (n % 7 * 800)) for n in range(25)
    ]
    upload_files(
        tmp_path,
        {"7_1.csv": "\ufeff\n" + "\r\n".join([HEADER, *lines[:9], "", *lines[9:]])},
    )
    rows = read_landing_files(spark, tmp_path).rows.orderBy("line_no").collect()
    assert [(row.id, row.merchant_city or "") for row in rows] == [
        (str(n), "é" * (n % 7 * 800)) for n in range(25)
    ]
    assert len({row.line_no for row in rows}) == 25


def test_skips_malformed_files_and_reads_valid_files(spark, tmp_path):
    malformed = {
        "empty": "",
        "binary": bytes(range(255, 10, -1)) * 40,
        "headless": make_csv_line(),
        "blank": f" \n{HEADER}",
    }
    valid = {
        "bare": HEADER,
        "_hidden": make_csv_file(make_csv_line()),
        "latin": make_csv_file(make_csv_line(zip="é")).encode("latin-1"),
    }
    upload_files(tmp_path, malformed | valid)
    files_df, rows_df = read_landing_files(spark, tmp_path)
    assert {row.file_id for row in files_df.collect()} == set(valid)
    assert {row.file_id: row.zip for row in rows_df.collect()} == {
        "_hidden": "12345.0",
        "latin": "�",
    }


def test_reads_many_small_files_with_few_tasks(spark, tmp_path):
    upload_files(
        tmp_path,
        {f"7_{n}.csv": make_csv_file(make_csv_line(id=str(n))) for n in range(300)},
    )
    stages = []
    with stages_run(spark, stages):
        rows = read_landing_files(spark, tmp_path).rows.collect()
    assert sorted((int(row.id), row.file_id) for row in rows) == [
        (n, f"7_{n}.csv") for n in range(300)
    ]
    assert sum(stage.numCompleteTasks() for stage in stages) < 20


def test_direct_fetch_and_file_scan_return_same_rows(spark, tmp_path):
    line = make_csv_line(merchant_city='é, "x"')
    bodies = [
        "",
        HEADER,
        line,
        f" \n{HEADER}",
        f"\ufeff\ufeff{HEADER}",
        f"\ufeff\r\n\n{HEADER.upper()}\r\n{line}\r",
    ]
    bodies += [
        make_csv_file(line, "\r\r", "a\rb", "", line),
        make_csv_file(line, "é").encode("latin-1"),
        make_csv_file(*[line] * 50),
    ]
    uploads = {f"_{n} [*].gz": body for n, body in enumerate(bodies)}
    upload_files(tmp_path, uploads)

    def read_and_collect(file_ids: list[str]) -> list[list]:
        files_df = spark.createDataFrame(
            [(file_id,) for file_id in file_ids], "file_id string"
        )
        parsed = read_files(
            open_store(spark, str(tmp_path)), files_df, zones.LANDING, whole_bytes=2000
        )
        return [sorted(df.collect()) for df in parsed]

    scan_result = read_and_collect(list(uploads))
    assert list(map(len, scan_result)) == [5, 57]
    assert (
        read_and_collect([*uploads, *uploads, *[f"missing_{n}.csv" for n in range(40)]])
        == scan_result
    )


def test_persistent_read_error_skips_only_the_failing_small_file(
    spark, tmp_path, monkeypatch
):
    def read_or_fail(store, key):
        if key.endswith("7_0.csv"):
            raise OSError("failing on purpose")
        return store.open(key).read()

    upload_files(
        tmp_path,
        {f"7_{n}.csv": make_csv_file(make_csv_line(id=str(n))) for n in range(40)},
    )
    monkeypatch.setattr(ObjectStore, "read", read_or_fail)
    files_df, rows_df = read_landing_files(spark, tmp_path)
    assert files_df.count() == 39
    assert sorted(int(row.id) for row in rows_df.collect()) == list(range(1, 40))


def test_record_with_thousands_of_fields_is_truncated_to_twelve(spark, tmp_path):
    upload_files(
        tmp_path,
        {
            "7_1.csv": make_csv_file(
                make_csv_line(id="1") + "," * 30_000, make_csv_line(id="2")
            )
        },
    )
    assert sorted(
        (row.id, row.mcc) for row in read_landing_files(spark, tmp_path).rows.collect()
    ) == [("1", "5000"), ("2", "5000")]


def test_outputs_preserve_commas_quotes_and_spaces(spark, tmp_path):
    city = ' Port "Big", \\East '
    file_id = "_7_[1] 100%.csv"
    write(
        spark,
        tmp_path,
        [
            make_raw_row(file_id, merchant_city=city),
            make_raw_row(file_id + ".bak", merchant_city="Other"),
        ],
    )
    assert [
        [row["merchant_city"] for row in part]
        for part in pieces(tmp_path / zones.VALID / file_id)
    ] == [[city]]
    assert pieces(tmp_path / zones.REJECT / file_id) == [[]]
    assert [
        row.merchant_city
        for row in read_output(spark, str(tmp_path), zones.VALID, file_id).collect()
    ] == [city]


def test_reads_many_output_files_with_few_tasks(spark, tmp_path):
    texts = [
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '""',
        'a"b',
        " , ",
        "\\",
        '\\"',
        "#",
        "NULL",
        "NaN",
        "\ufeffa",
        "\uffff",
        "",
    ]
    cities = {f"{'_.7'[n % 3]}_{n}.csv": texts[n % len(texts)] for n in range(150)}
    write(
        spark,
        tmp_path,
        [
            make_raw_row(file_id, id=city, merchant_city=city)
            for file_id, city in cities.items()
        ],
    )
    stages = []
    with stages_run(spark, stages):
        rows = read_outputs(spark, str(tmp_path), zones.VALID).collect()
    expected = [
        (file_id, city or None, city or None, 5.0) for file_id, city in cities.items()
    ]
    assert sorted(
        (row.file_id, row.id, row.merchant_city, row.amount) for row in rows
    ) == sorted(expected)
    assert sum(stage.numCompleteTasks() for stage in stages) < 20
    assert read_outputs(spark, str(tmp_path), zones.REJECT).collect() == []


def test_large_output_is_split_into_parts_and_overwrite_clears_stale_rows(
    spark, tmp_path
):
    write(
        spark,
        tmp_path,
        [make_raw_row(line_no=n, id=str(n), amount="n/a") for n in range(1, 8)],
        piece_lines=3,
    )
    reject_dir = tmp_path / zones.REJECT / "7_1.csv"
    assert [[row["id"] for row in part] for part in pieces(reject_dir)] == [
        ["1", "2"],
        ["3", "4", "5"],
        ["6", "7"],
    ]
    write(spark, tmp_path, [make_raw_row()], piece_lines=3)
    assert pieces(reject_dir) == [[], [], []]


def test_path_unsafe_keys_do_not_collide_or_escape_root(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "root"))
    keys = [
        "in/../../x",
        "in//x",
        "in/./x",
        "in/x",
        "in/" + "\U0001f600" * 120 + ".",
        f"in/{'y' * 300}/x",
    ]
    keys += ["in/x/inside", "in/z/inside", "in/z"]
    for key in keys:
        store.write(key, [key.encode()])
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    listed_objects = filter_zone_files(
        list_objects(spark, store, "in/"), "in/"
    ).collect()
    assert sorted(row.object_key for row in listed_objects) == sorted(keys)
    assert [store.open(key).read().decode() for key in keys] == keys


def test_keys_with_conflicting_paths_stay_distinct_in_new_zone(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "root"))
    keys = [
        "in/a/x",
        "in/a/x/x",
        "in/a/x/y/x",
        "in/b/x/x",
        "in/b/x",
        "in/../../x",
        "in//x",
        f"in/{'y' * 300}/x",
    ]
    for key in keys * 2:
        store.write(key, [key.encode()], new_zone=True)
    assert sorted(
        row.object_key
        for row in filter_zone_files(list_objects(spark, store), "").collect()
    ) == sorted(keys)
    assert [store.read(key).decode() for key in keys] == keys
