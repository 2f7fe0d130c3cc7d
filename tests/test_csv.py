"""Tests for CSV loading and export. All data, including the malformed lines, is synthetic."""

import csv
import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadtrail.jobs.export import export_tables
from leadtrail.jobs.load import (
    REJECTED_LINES_TABLE,
    RejectedLinesError,
    audit_deliveries,
    load_delivery,
)
from leadtrail.jobs.refresh import full_refresh
from leadtrail.operators import funnel
from leadtrail.sources.archives import read_bundles, restore_bundles
from leadtrail.sources.catalog import RAW_CUSTOMERS, RAW_MARKETING, RAW_PRODUCTS
from leadtrail.sources.csv_files import read_csv, write_csv
from leadtrail.sources.deliveries import PRODUCT_DELIVERY, parse_lines, read_lines
from leadtrail.sources.tables import table_path
from tests.awkward import EDGE_CASE_STRINGS
from tests.builders import (
    archive_rows,
    at,
    customer,
    create_dataframe,
    to_decimal,
    product,
    store,
)
from tests.comparison import assert_rows, records, collect_sorted_tuples
from tests.failures import stopping_after

HEADER = "event_ts,customer_id,product_family,event_type,amount"
NOON = "2024-02-29 12:00:00"
VALID_LINE = f"{NOON},C1,loan,applied,100"


def write_csv_files(directory: Path, **files: list[str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.csv").write_bytes("\n".join(lines).encode())
    return str(directory)


def parse_product_lines(spark, lines):
    archive_df = create_dataframe(
        spark, PRODUCT_DELIVERY.archive, archive_rows({"file": lines})
    )
    return {
        row["line_text"]: row for row in records(parse_lines(archive_df, RAW_PRODUCTS))
    }


def test_parsing_valid_lines_preserves_exact_values(skewed_spark):
    long_text = 'x""' * 20_000
    expected = {
        f"{NOON}, c1 ,loan,applied,\r": (" c1 ", None),
        f'"{NOON}","a,""b""","loan","applied",""': ('a,"b"', None),
        f"{NOON},\\,loan,applied,-0.000000001": ("\\", to_decimal("-1e-9")),
        f"{NOON},ñ,loan,applied,{'9' * 29}.5": ("ñ", to_decimal("9" * 29 + ".5")),
        f'{NOON},"{long_text}",loan,applied,007': ('x"' * 20_000, 7),
    }
    for line, row in parse_product_lines(skewed_spark, expected).items():
        record = row["record"]
        assert row["fault"] is None and record["event_ts"] == at(NOON)
        assert (record["customer_id"], record["amount"]) == expected[line]


def test_invalid_line_reports_first_validation_error(spark):
    bad_times = [
        "2025-02-29 12:00:00",
        "2025-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2025-01-01",
    ]
    bad_amounts = ["1e3", "NaN", '"0,25"', " 1", "1.", ".5", "0.1234567891", "9" * 30]
    expected = {
        f"{NOON},C1,loan,applied": "wrong_field_count",
        f"{VALID_LINE},": "wrong_field_count",
        f'{NOON},C1,loan,applied,"100': "wrong_field_count",
        "never,,loan,applied": "wrong_field_count",
        'never,"",loan,applied,1': "missing_required",
        HEADER: "bad_value",
        **{f"{time},C1,loan,applied,1": "bad_value" for time in bad_times},
        **{f"{NOON},C1,loan,applied,{amount}": "bad_value" for amount in bad_amounts},
    }
    assert {
        line: row["fault"] for line, row in parse_product_lines(spark, expected).items()
    } == expected


@pytest.mark.parametrize("split_bytes", [50, 9000, 2**27])
def test_line_numbers_and_header_checks_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    body = [
        f"{VALID_LINE}{number}\r" if number % 7 else ""
        for number in range(min(split_bytes, 2000))
    ]
    files = {
        "a b+c%": [HEADER, *body, VALID_LINE],
        "headless": [VALID_LINE, *[HEADER] * 9],
    }
    input_dir = write_csv_files(
        tmp_path, **files, marked=["\ufeff" + HEADER, *body, VALID_LINE]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    actual = collect_sorted_tuples(read_lines(session, input_dir, RAW_PRODUCTS))
    assert [(Path(name).stem, *rest) for name, *rest in actual] == [
        (name, line_number, line, name != "headless")
        for name, lines in (files | {"marked": [HEADER, *body, VALID_LINE]}).items()
        for line_number, line in enumerate(lines, start=1)
    ]


def test_quarantine_records_source_file_and_line_for_any_bundle_size(spark, tmp_path):
    files = {
        "2025/03 a,b.csv": [HEADER, *[""] * 100_004, VALID_LINE, "cut short\r"],
        "marked.csv": ["\ufeff" + HEADER, VALID_LINE],
    }
    archive_dir = store(tmp_path / "archive", product_csv_lines=archive_rows(files))
    for lines_per_bundle in (30_000, 10**6):
        bundle_dir = str(tmp_path / f"bundles{lines_per_bundle}")
        raw_dir = str(tmp_path / "raw")
        restore_bundles(
            spark, PRODUCT_DELIVERY, archive_dir, bundle_dir, lines_per_bundle
        )
        load_delivery(spark, PRODUCT_DELIVERY, bundle_dir, raw_dir, read=read_bundles)
        assert RAW_PRODUCTS.read(spark, raw_dir).count() == 1
        assert_rows(
            PRODUCT_DELIVERY.quarantine.read(spark, raw_dir),
            [
                ("2025/03 a,b.csv", 100_007, "cut short\r", "wrong_field_count"),
                ("marked.csv", 1, "\ufeff" + HEADER, "bad_header"),
                ("marked.csv", 2, VALID_LINE, "bad_header"),
            ],
        )


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path / "in",
        sound=[HEADER + "\r", VALID_LINE + "\r", "\r", VALID_LINE + "\r", ""],
        mixed=[HEADER, "cut short", VALID_LINE],
        headless=[VALID_LINE, HEADER],
    )
    (tmp_path / "in" / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINE}".encode())
    )
    raw_dir = str(tmp_path / "raw")
    for _ in range(2):
        load_delivery(spark, PRODUCT_DELIVERY, input_dir, raw_dir)

    assert_rows(
        RAW_PRODUCTS.read(spark, raw_dir),
        [(at(NOON), "C1", "loan", "applied", 100)] * 4,
    )
    quarantined = collect_sorted_tuples(
        PRODUCT_DELIVERY.quarantine.read(spark, raw_dir)
    )
    assert [(Path(name).name, *rest) for name, *rest in quarantined] == [
        ("headless.csv", 1, VALID_LINE, "bad_header"),
        ("headless.csv", 2, HEADER, "bad_header"),
        ("mixed.csv", 2, "cut short", "wrong_field_count"),
    ]


def test_failed_strict_load_preserves_existing_table(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    load_delivery(
        spark,
        PRODUCT_DELIVERY,
        write_csv_files(tmp_path / "a", x=[HEADER, VALID_LINE]),
        raw_dir,
        True,
    )
    invalid_dir = write_csv_files(
        tmp_path / "b", x=[HEADER, VALID_LINE, VALID_LINE, "cut short"]
    )
    with pytest.raises(RejectedLinesError, match="1 product lines"):
        load_delivery(spark, PRODUCT_DELIVERY, invalid_dir, raw_dir, strict=True)
    assert RAW_PRODUCTS.read(spark, raw_dir).count() == 1


def test_full_refresh_recovers_from_failure_during_mart_build(spark, tmp_path):
    lead = f"{NOON},C1,X,seo,web,mobile,lead,2"
    input_dir = write_csv_files(
        tmp_path / "in",
        raw_customers=[",".join(RAW_CUSTOMERS.columns), "C1,2024-02-01,60+,AD,mass"],
        raw_marketing_events=[",".join(RAW_MARKETING.columns), lead],
        raw_product_events=[HEADER, f"{NOON},C1,account,opened,", "cut short"],
    )
    output_dirs = [str(tmp_path / subdir) for subdir in ("raw", "mart", "evidence")]
    with stopping_after(funnel, "funnel_kpis_daily"):
        full_refresh(spark, input_dir, *output_dirs)
    assert_rows(full_refresh(spark, input_dir, *output_dirs), [("X", 1, 1, 1.0, 2, 1)])


def test_table_has_expected_schema_when_no_rows_load(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    load_delivery(
        spark,
        PRODUCT_DELIVERY,
        write_csv_files(tmp_path / "in", x=[VALID_LINE]),
        raw_dir,
    )
    stored_df = spark.read.parquet(RAW_PRODUCTS.path(raw_dir))
    assert stored_df.isEmpty() and stored_df.schema == RAW_PRODUCTS.schema.toNullable()


def test_events_are_partitioned_by_date_and_sorted_within_files(
    spark, sample, tmp_path
):
    october_df = RAW_PRODUCTS.read(spark, sample).filter("event_ts < '2024-11-01'")
    RAW_PRODUCTS.write(october_df, str(tmp_path))
    files = list(tmp_path.glob("*/*/event_date=*/*.parquet"))
    assert len(files) > 20
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        keys = [(row["product_family"], row["event_type"]) for row in rows]
        assert keys == sorted(keys)
        assert {f"event_date={row['event_ts']:%Y-%m-%d}" for row in rows} == {
            file.parts[-2]
        }


def test_edge_case_strings_round_trip_through_csv(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        "a\r\nb",
        "\r",
        '"',
        '""',
        "#x",
        "\x00",
        " padded ",
        None,
    ]
    df = create_dataframe(
        spark, RAW_CUSTOMERS, [customer(text, segment=text) for text in texts]
    )
    write_csv(df, str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), RAW_CUSTOMERS.schema), collect_sorted_tuples(df)
    )


def test_export_overwrites_previous_output_in_delivery_format(
    skewed_spark, awkward, tmp_path
):
    events = [
        product(f"{NOON}.999", "C1", "loan applied", amount)
        for amount in (0, "1e-9", None)
    ]
    for source_dir in (awkward, store(tmp_path / "raw", raw_product_events=events)):
        export_tables(
            skewed_spark, source_dir, [RAW_PRODUCTS.name], str(tmp_path / "out")
        )

    (file,) = (tmp_path / "out" / RAW_PRODUCTS.name).glob("*.csv")
    header, *lines = csv.reader(file.read_text().splitlines())
    assert header == RAW_PRODUCTS.columns
    assert lines == [
        [NOON, "C1", "loan", "applied", x] for x in ("0.000000000", "0.000000001", "")
    ]


def test_export_rejects_unknown_table(spark, tmp_path):
    with pytest.raises(ValueError, match="no such table: dim_weather"):
        export_tables(spark, str(tmp_path), ["dim_weather"], str(tmp_path))


def test_audit_writes_rejected_lines(spark, tmp_path):
    lines = archive_rows({"x.csv": ["not a header", VALID_LINE, "cut short"]})
    audit_deliveries(
        spark, store(tmp_path / "in", product_csv_lines=lines), str(tmp_path)
    )
    assert_rows(
        spark.read.parquet(table_path(str(tmp_path), REJECTED_LINES_TABLE)),
        [("product", "x.csv", 3, "wrong_field_count", "cut short")],
    )
