"""Test CSV export loading against Python's CSV reader. Malformed records are synthetic."""

import csv
import io
import random
import re
from decimal import Decimal

import pytest

from cohortmill.jobs.exports import ExportTable, csv_export_load, csv_type_inference
from cohortmill.sinks.versions import VersionedTable
from cohortmill.sources.csv import read_records, split_records
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.faults import stopping_at
from tests.support.tables import create_df, write_tables

EDGE_CASE_FILES = {
    "empty.csv": "",
    "blank.csv": "\r\n\n",
    "header-only.csv": "token_id,region",
    "quotes.csv": 'title,region,x\r\n"a, ""b""\r\n\r\nc\\",NA,x\r\n\r\n"",null,\r\n """",,\r\n',
    "one-column.csv": '\ntitle\n""\n \n😀\n',
    "counts.csv": "token_id,is_active\n1\n2,TRUE\n3,false,\n,\n",
    "ids.csv": 'token_id\n-007\n9223372036854775807\n9223372036854775808\n1.0\n 1\n"1\n"\n١\n',
    "costs.csv": 'product_cost,is_active\n-1.5,\n1.234,\n"12,50",\n1e3,\n.5,\n2,maybe\n',
    "huge-cost.csv": "shipping_cost\n9999999999999999.99\n10000000000000000\n",
    "long.csv": 'title\n"' + '""x,\n' * 20_000 + '"',
}


def parse_csv_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def cast_record(record):
    """Cast a record keyed by column name to typed values, or return None if it is invalid."""

    def parse_number(column, pattern, converter, limit):
        if not record.get(column):
            return None
        if (
            not re.fullmatch(pattern, record[column], re.ASCII)
            or abs(converter(record[column])) >= limit
        ):
            raise ValueError(column)
        return converter(record[column])

    try:
        costs = [
            parse_number(
                column,
                r"-?\d+(\.\d\d?)?",
                lambda text: Decimal(text) + Decimal("0.00"),
                10**16,
            )
            for column in ("product_cost", "shipping_cost")
        ]
        text_values = [
            record.get(column) or None for column in ("region", "asin", "title")
        ]
        is_active = {"true": True, "false": False, "": None}[
            record.get("is_active", "").lower()
        ]
        return (
            parse_number("token_id", r"-?\d+", int, 2**63),
            *text_values,
            *costs,
            is_active,
        )
    except (KeyError, ValueError):
        return None


def infer_column_type(values):
    type_patterns = {
        "bigint": r"-?\d{1,18}",
        "double": r"-?\d+(\.\d+)?",
        "boolean": "(?i)true|false",
    }
    for dtype, pattern in type_patterns.items():
        if values and all(re.fullmatch(pattern, value, re.ASCII) for value in values):
            return dtype
    return "string" if values else None


@pytest.fixture(scope="module")
def files(sample_data):
    sample_files = fetch_sql_rows(
        sample_data / "sf0.01", "SELECT file_name, csv_text FROM listing_export"
    )
    return {**dict(sample_files), **EDGE_CASE_FILES}


@pytest.fixture(scope="module")
def source(files, tmp_path_factory):
    rows = [(name, "2024-03-02", text) for name, text in files.items()]
    return write_tables(tmp_path_factory.mktemp("exports"), listing_export=rows)


def test_every_record_is_either_loaded_or_quarantined(spark, files, source, tmp_path):
    accepted, rejected = [], []
    for name, text in files.items():
        header, *records = parse_csv_records(text) or [[]]
        for record_no, record in enumerate(records, start=1):
            values = (
                cast_record(dict(zip(header, record)))
                if len(record) == len(header)
                else None
            )
            if values:
                accepted.append((name, *values))
            else:
                rejected.append((name, record_no))

    assert_same_rows(csv_export_load(spark, source, str(tmp_path)), accepted)
    quarantined_df = ExportTable(spark, str(tmp_path)).rejected()
    assert_same_rows(quarantined_df.select("file_name", "record_no"), rejected)


def test_types_are_inferred_per_file_and_column(spark, files, source):
    expected = []
    for name, text in files.items():
        header, *records = parse_csv_records(text) or [[]]
        for position, column in enumerate(header):
            values = [
                record[position] for record in records if len(record) == len(header)
            ]
            non_empty_values = [value for value in values if value]
            counts = len(non_empty_values), values.count("")
            expected.append(
                (
                    name,
                    position + 1,
                    column,
                    infer_column_type(non_empty_values),
                    *counts,
                )
            )
    assert_same_rows(csv_type_inference(spark, source), expected)


def test_split_records_round_trips_random_fields(spark):
    rng = random.Random(0)
    csv_files, expected = [], []
    for name in map(str, range(200)):
        records = [
            [
                "".join(rng.choices('a,"\n\r\\ é', k=rng.randrange(5)))
                for _ in range(field_count)
            ]
            for field_count in rng.choices(range(1, 5), k=4)
        ]
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            records
        )
        csv_files.append(
            (name, rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue())
        )
        expected += [
            (name, record_no, record) for record_no, record in enumerate(records)
        ]
    records_df = split_records(
        create_df(spark, "file_name string, csv_text string", csv_files)
    )
    assert_same_rows(records_df.select("file_name", "record_no", "fields"), expected)


def test_load_folder_ingests_each_file_once_after_interruption(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table = ExportTable(spark, str(tmp_path / "table"))
    input_dir.mkdir()
    (input_dir / "first file.csv").write_text(
        "token_id,is_active\n1,true\nx,maybe\n2\n"
    )
    (input_dir / "notes.txt").write_text("token_id\n99\n")
    with stopping_at(
        VersionedTable, "write", lambda sink, *_: sink.folder.endswith("ledger")
    ):
        table.load_folder(str(input_dir))
    assert table.accepted().isEmpty()

    table.load_folder(str(input_dir))
    (input_dir / "second.csv").write_text("region,token_id\nNA,3")
    table.load_folder(str(input_dir))

    loaded_df = table.accepted().select("file_name", "token_id", "region")
    assert_same_rows(loaded_df, [("first file.csv", 1, None), ("second.csv", 3, "NA")])
    assert_same_rows(
        table.rejected().select("record", "reason"),
        [("x,maybe", "bad_token_id,bad_is_active"), ("2", "field_count")],
    )


def test_reused_file_name_is_quarantined_and_duplicate_is_skipped(spark, tmp_path):
    table = ExportTable(spark, str(tmp_path / "table"))
    for folder, token_id in [("first", 1), ("copy", 1), ("other", 2), ("other", 2)]:
        if not (tmp_path / folder).exists():
            (tmp_path / folder).mkdir()
            (tmp_path / folder / "export.csv").write_text(f"token_id\n{token_id}\n")
        table.load_folder(str(tmp_path / folder))
    assert_same_rows(table.accepted().select("token_id"), [(1,)])
    quarantined_df = table.rejected().select("record", "reason")
    assert_same_rows(
        quarantined_df, [("token_id", "name_reused"), ("2", "name_reused")]
    )


def test_read_records_handles_files_split_across_partitions(
    sliced_spark, files, tmp_path
):
    unescaped_quotes_csv = 'a,b\n5" nail,x\n"p\n\nq","r\ns"\n7" bolt,"t\nu"\nlast,one'
    csv_files = {
        **files,
        "a [1]+{b} 100%.csv": unescaped_quotes_csv,
        "marked.csv": '\ufeff"a\nb",c\n1,2\n',
    }
    for name, text in csv_files.items():
        (tmp_path / name).write_bytes(text.encode())
    session = sliced_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records_df = read_records(session, [str(tmp_path / name) for name in csv_files])
    expected = [
        (name, record_no, record)
        for name, text in csv_files.items()
        for record_no, record in enumerate(parse_csv_records(text.lstrip("\ufeff")))
    ]
    assert_same_rows(records_df.select("file_name", "record_no", "fields"), expected)
