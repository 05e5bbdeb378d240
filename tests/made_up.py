"""Synthetic test data. All names, IDs and amounts are fictional, and many values are intentionally malformed."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import (
    GENERAL,
    INVESTIGATOR_COLUMNS,
    COLUMN_ALIASES,
    OWNERSHIP,
    PAYER_ID,
    PAYER_NAME,
    PAYER_STATE,
    RESEARCH,
    Dataset,
)
from tallyhouse.plans import silver

# Short names for the columns that tests set most often.
ALIASES = {
    "id": "record_id",
    "year": "program_year",
    "date": "date_of_payment",
    "amount": "total_amount_of_payment_usdollars",
    "nature": "nature_of_payment_or_transfer_of_value",
    "form": "form_of_payment_or_transfer_of_value",
    "person": "covered_recipient_profile_id",
    "npi": "covered_recipient_npi",
    "specialty": "covered_recipient_specialty_1",
    "hospital": "teaching_hospital_id",
    "payer": PAYER_NAME,
    "disputed": "dispute_status_for_publication",
    "change": "change_type",
}

_DEFAULT_VALUES = {
    "year": "2024",
    "date": "03/05/2024",
    "amount": "10.00",
    "nature": "Gift",
    "person": "1",
    "payer": "Zorvex Inc.",
    "change": "NEW",
}

_SCHEMAS = {
    **{
        dataset.table: pa.schema(
            [(name, pa.string()) for name in dataset.columns]
            + [("_ingest_timestamp", pa.timestamp("us"))]
            + [("_ingest_source_file", pa.string()), ("_ingest_run_id", pa.string())]
        )
        for dataset in (GENERAL, RESEARCH, OWNERSHIP)
    },
    "source_lines": pa.schema(
        {"file_name": "string", "line_no": "int64", "line_text": "string"}
    ),
    "landed_lines": pa.schema(
        {"file_name": "string", "line_no": "int64", "line_text": "string"}
    ),
    "delivery_lines": pa.schema(
        {"file_name": "string", "line_no": "int64", "line_text": "string"}
    ),
    "manufacturer_crosswalk": pa.schema(
        {"entry_id": "int64", "manufacturer_name": "string", "parent_name": "string"}
    ),
    "peer_manufacturers": pa.schema({"manufacturer_name": "string"}),
    "lineitem": pa.schema(
        {
            "l_orderkey": "int64",
            "l_linenumber": "int32",
            "l_partkey": "int64",
            "l_suppkey": "int64",
            "l_returnflag": "string",
            "l_discount": "double",
        }
    ),
    "orders": pa.schema({"o_orderkey": "int64"}),
    "customer": pa.schema({"c_acctbal": "double"}),
}


def record(day: int = 1, **values) -> dict:
    """Build a bronze row ingested on the given day of January 2026."""
    lineage = {
        "_ingest_timestamp": datetime(2026, 1, day),
        "_ingest_source_file": f"file-{day}",
        "_ingest_run_id": f"load-{day}",
    }
    return {
        ALIASES.get(name, name): value
        for name, value in (lineage | _DEFAULT_VALUES | values).items()
    }


def make_bronze_df(
    spark: SparkSession, rows: Iterable[dict], dataset: Dataset = GENERAL
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), _SCHEMAS[dataset.table])
    )


def make_conformed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return silver.conform(make_bronze_df(spark, rows), "GENERAL")


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return silver.get_current_payments(silver.cleanse(make_conformed_df(spark, rows)))


def extract_name(dataset: Dataset, year: int = 2024, edition: int = 1) -> str:
    return f"OP_DTL_{dataset.code}_PGYR{year}_P{edition:08d}_01012026.csv"


def make_csv_text(
    columns: Sequence[str], rows: Iterable[dict], quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n", quoting=quoting)
    writer.writerow([name.title() for name in columns])
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def make_line_rows(files: Mapping[str, str]) -> list[dict]:
    """Convert file contents to shuffled line table rows, one per line."""
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n")[:-1], start=1)
    ]
    random.Random(0).shuffle(lines)
    return lines


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), _SCHEMAS[table_name]), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to the folder as Parquet, leaving unspecified tables empty."""
    for name in _SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_valid_publication(first_id: int = 0, **values) -> dict[str, str]:
    """Build general and research extracts of 1000 records each that pass every quality gate."""
    return {
        extract_name(dataset): make_csv_text(
            dataset.columns,
            [
                record(id=f"{dataset.code}-{first_id + n}", **values)
                for n in range(1000)
            ],
        )
        for dataset in (GENERAL, RESEARCH)
    }


def make_empty_tables() -> dict[str, list[dict]]:
    """Build line tables that each contain a single header-only file."""
    lines = make_line_rows({extract_name(GENERAL): make_csv_text(GENERAL.columns, [])})
    return dict.fromkeys(["source_lines", "landed_lines", "delivery_lines"], lines)


# Keep cardinality low so that ties and collisions are frequent.
_PAYERS = (
    *(
        "Zorvex Inc.",
        " zorvex USA, LLC ",
        "Zorvex, LLC.",
        "Zrovex",
        "Zorvéx Ltd",
        "Zorvex Inc Co",
    ),
    *("Quill Co., Inc.", "Quil", 'Ash "and" Elm\nCorp', "A", "B", "", " ", None),
    *["Zorvex Inc.", "Quill LP"] * 10,
)
_RECIPIENT_IDS = (
    *map(str, range(1, 30)),
    *["1", "2"] * 10,
    " 1 ",
    "",
    None,
    None,
    None,
)
_AMOUNTS = (
    *(
        "",
        " ",
        "N/A",
        "1,234.50",
        "$5",
        None,
        "0",
        "-7.005",
        " 2.345 ",
        "1.25E3",
        ".5",
        "+8.",
        "٣",
        "90000",
    ),
    *("99999999999999999.99", "1234567890123456.78", *["100", "100.00", "25.50"] * 10),
)
_DATES = (
    *(
        "2024-02-03",
        "2/3/2024",
        "02/30/2024",
        " 03/01/2024",
        "01/01/0000",
        None,
        "01/15/2014",
        "02/29/2024",
    ),
    *[
        "03/28/2024",
        "03/31/2024",
        "04/01/2024",
        "04/29/2024",
        "06/29/2024",
        "06/30/2024",
        "12/31/2024",
    ]
    * 3,
    *("01/02/2025", "03/31/2025"),
)
_FLAGS = ("Yes", "No", "No", " y ", "N", "maybe", None)
_DIRTY_VALUES = {
    "year": (
        *["2024", "2024", "2025"] * 5,
        " 2024",
        "FY24",
        "2025.9",
        "99999999999",
        "é" * 300,
        None,
    ),
    "date": _DATES,
    "amount": _AMOUNTS,
    "number_of_payments_included_in_total_amount": ("1", "1", "3.7", "-1", "n/a", None),
    "nature": (
        *["Consulting Fee"] * 8,
        " Honoraria ",
        "consulting fee",
        "Honoraria\t",
        "Gift",
        "  ",
        None,
    ),
    "form": ("Cash", " Cash", "CASH", "", None),
    "person": _RECIPIENT_IDS,
    "covered_recipient_type": ("Physician", " Physician", "", None),
    "npi": (*map(str, range(900, 990)), *[None] * 400, " "),
    "covered_recipient_first_name": ("Ana", " Émile ", "", None),
    "covered_recipient_last_name": (
        'O\'Neil, "Jr"',
        "Back\\slash\\",
        "Tab\t",
        "#1",
        "😀",
        "￮",
        None,
    ),
    "specialty": (*["Heart"] * 8, "heart", "Eyes", " ", None),
    "recipient_city": ("Two\nLines", "Plain", None),
    "recipient_state": ("TX", "tx", " TX", None),
    "hospital": (None, None, None, "1", " "),
    "teaching_hospital_name": (None, "General, North"),
    "payer": _PAYERS,
    PAYER_ID: (*map(str, range(60)), " 1", "", *[None] * 600),
    PAYER_STATE: ("PA", "", None),
    "related_product_indicator": _FLAGS,
    "disputed": _FLAGS,
    "delay_in_publication_indicator": _FLAGS,
    "change": (*["NEW", "CHANGED"] * 6, "DELETE", "Delete", "DELETE ", None),
    "study_id": ("S-1", " S-2 ", None),
    "name_of_study": ('Arm "B",\n\nphase 2', " ", None),
    **dict.fromkeys(INVESTIGATOR_COLUMNS, _RECIPIENT_IDS),
    "physician_profile_id": _RECIPIENT_IDS,
    "total_amount_invested_usdollars": _AMOUNTS,
    "value_of_interest": _AMOUNTS,
}
_INGEST_TIMESTAMPS = {
    "f": datetime(2025, 6, 30, 2),
    "a": datetime(2026, 6, 30, 23, 59, 59, 999999),
    "e": datetime(2026, 7, 1),
    "b": datetime(2026, 7, 1),
    "c": datetime(2026, 7, 1, 16),
    "d": datetime(2090, 1, 1),
}


def make_dirty_rows(count: int, seed: int, ids: int = 900) -> list[dict]:
    """Generate dirty bronze rows, including exact duplicates and near-duplicates that differ in one column."""
    rng = random.Random(seed)
    rows: list[dict] = []
    while len(rows) < count:
        if rows and rng.random() < 0.25:
            name = rng.choice(list(_DIRTY_VALUES))
            rows.append(
                rng.choice(rows)
                | {ALIASES.get(name, name): rng.choice(_DIRTY_VALUES[name])}
            )
            continue
        run_id = rng.choice(list(_INGEST_TIMESTAMPS))
        record_id = (
            str(rng.randrange(ids))
            if rng.random() < 0.98
            else rng.choice([None, "", " 7"])
        )
        lineage = {
            "_ingest_timestamp": _INGEST_TIMESTAMPS[run_id],
            "_ingest_run_id": run_id,
            "_ingest_source_file": f"{run_id}.csv",
        }
        values = {name: rng.choice(options) for name, options in _DIRTY_VALUES.items()}
        rows.append(record(id=record_id, **values, **lineage))
    return rows


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate dirty rows for every table in a data folder."""
    general_csv = make_csv_text(GENERAL.columns, make_dirty_rows(150, seed + 3))
    reordered_columns = [*reversed(RESEARCH.columns[:-1]), "surplus", "record_id"]
    source_files = {
        extract_name(GENERAL): general_csv
        + 'too,"few\nfields"\n\n'
        + general_csv.split("\n")[0]
        + ",\nEnd of extract\n\n",
        extract_name(GENERAL, 2023): make_csv_text(GENERAL.columns, []),
        extract_name(RESEARCH, 2025): make_csv_text(
            reordered_columns, make_dirty_rows(60, seed + 4), csv.QUOTE_ALL
        )
        + " \n",
        extract_name(RESEARCH): "Record_ID, Program_Year\n1,2,3\n",
        extract_name(OWNERSHIP): make_csv_text(
            OWNERSHIP.columns, make_dirty_rows(20, seed + 5)
        ),
        extract_name(GENERAL) + ".tmp": 'an open " quote\n',
        "_notes é.txt": "\n",
    }
    landed_files = {
        extract_name(GENERAL): general_csv,
        extract_name(GENERAL, 2023): source_files[extract_name(GENERAL, 2023)],
        extract_name(RESEARCH): "Record_ID, Program_Year\n4,5,6\n",
        extract_name(RESEARCH, 2020): "withdrawn\n",
        "other [1].txt": "left alone\n",
    }
    aliased_csv = general_csv.replace(
        PAYER_STATE.title(), COLUMN_ALIASES[PAYER_STATE], 1
    )
    misquoted_csv = 'Record_ID,Size,Note,,size,_ingest_run_id\n7,5" é,"a\n8,b,c,,,\nd",,,x\n9,"cut,\nof\n'
    delivery_files = {
        extract_name(GENERAL): "\ufeff" + aliased_csv.replace("\n", "\r\n") + "\r\n",
        extract_name(GENERAL, 2025): misquoted_csv,
        extract_name(
            RESEARCH
        ): f'Record_ID|{PAYER_STATE}|{PAYER_NAME}\n1|"P|A"|"Big "Al" Ltd"\n2,PA,Quill\n',
        extract_name(OWNERSHIP): "\ufeff"
        + source_files[extract_name(OWNERSHIP)].partition("\n")[2]
        + "too,few\n",
        extract_name(OWNERSHIP, 2025): "\n",
    }
    parent_links = [
        ("Zorvex", "Gone"),
        ("zorvex inc", "Quill LP"),
        ("Quill", "H1"),
        ("Quill", " "),
        (None, "H1"),
    ]
    parent_links += [(f"H{level}", f"H{level + 1}") for level in range(1, 12)]
    parent_links += [
        ("A", "Quil"),
        ("Quil", "Zrovex"),
        ("Zrovex", "M"),
        ("M", "Quil"),
        ("B", "B Ltd"),
    ]
    peers = (" ZORVEX inc. ", "Quill LP", "Quill LP", "", None)
    line_items = [
        (1, 1, 1, 1, "A", 0.08),
        (1, 1, None, 1, "R", float("nan")),
        *[(9, None, 1, 1, None, None)] * 2,
    ]
    return {
        GENERAL.table: make_dirty_rows(1200, seed),
        RESEARCH.table: make_dirty_rows(300, seed + 1),
        OWNERSHIP.table: make_dirty_rows(150, seed + 2, ids=60),
        "source_lines": make_line_rows(source_files),
        "landed_lines": make_line_rows(landed_files),
        "delivery_lines": make_line_rows(delivery_files),
        "manufacturer_crosswalk": [
            {"entry_id": entry_id, "manufacturer_name": name, "parent_name": parent}
            for entry_id, (name, parent) in enumerate(parent_links)
        ],
        "peer_manufacturers": [{"manufacturer_name": name} for name in peers],
        "lineitem": [
            dict(zip(_SCHEMAS["lineitem"].names, item, strict=True))
            for item in line_items
        ],
        "orders": [{"o_orderkey": 1}],
        "customer": [
            {"c_acctbal": balance} for balance in (-1.0, float("nan"), None, 0.0)
        ],
    }
