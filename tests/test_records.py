"""Tests for delimited file parsing against Python's csv module, on synthetic files including corrupt ones."""

import csv
import io
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.sources import folders
from tallyhouse.sources.delimited import read_delimited, write_delimited
from tallyhouse.sources.dialect import Dialect
from tallyhouse.sources.folders import open_folder
from tallyhouse.sources.records import (
    RecordReader,
    read_file_headers,
    read_first_records,
    read_records,
)
from tests import made_up
from tests.support import collect_multiset, get_executed_plan, make_df

COLUMNS = ["a", "b", "c"]


@pytest.fixture(params=["files", "line table"])
def lines_of(request, spark, tmp_path, monkeypatch, configure):
    """Return a function that loads files as lines, with tiny blocks and splits so records cross their boundaries."""
    monkeypatch.setattr(folders, "BLOCK_LINES", 3)
    configure({"spark.sql.files.maxPartitionBytes": "1500"})

    def read_lines(files):
        if request.param == "files":
            return open_folder(
                spark, made_up.write_files(tmp_path / "files", files)
            ).lines()
        path = made_up.write_table(
            tmp_path / "lines.parquet", "source_lines", made_up.make_line_rows(files)
        )
        return open_folder(spark, path).lines()

    return read_lines


def make_random_records(
    rng: random.Random, header: list[str], count: int
) -> list[tuple[list[str], str]]:
    """Return the header followed by random records, each as a (fields, CSV text) pair."""
    tokens = [
        "x",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\\",
        '\\"',
        "#",
        "\t",
        "\0",
        '",',
        ',"',
        "\n" * 8,
    ]

    def make_field():
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    def make_record(fields):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="\n", quoting=quoting).writerow(fields)
        return fields, buffer.getvalue()[:-1]

    widths = [len(header) + rng.choice([0, 0, 0, 0, -1, 1, 2]) for _ in range(count)]
    return [
        make_record(header),
        *(make_record([make_field() for _ in range(width)]) for width in widths),
    ]


def serialize_records(records) -> str:
    return "\n" + "".join(text + "\n" * (1 + len(text) % 2) for _, text in records)


def test_records_round_trip(lines_of):
    rng = random.Random(1)
    headers = {"same": "A,b,C", "moved": "c,x,a,y,b", "narrow": "b,a", "twice": "a,A,c"}
    files = {
        name: make_random_records(rng, header.split(","), 300)
        for name, header in headers.items()
    }

    expected = Counter()
    for name, ((header, _), *records) in files.items():
        for fields, text in records:
            is_corrupt = len(fields) != len(header)
            values = (
                {}
                if is_corrupt
                else dict(
                    reversed(list(zip(map(str.lower, header), fields, strict=True)))
                )
            )
            expected[
                name,
                text,
                is_corrupt,
                *(values.get(column) or None for column in COLUMNS),
            ] += 1

    records = read_records(
        lines_of({name: serialize_records(records) for name, records in files.items()}),
        COLUMNS,
    )
    assert (
        collect_multiset(records, "file_name", "record_text", "is_corrupt", "fields.*")
        == expected
    )


@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect("|", "'")], ids=["published", "another"]
)
def test_unescaped_quotes_and_multiline_fields_match_python_csv(lines_of, dialect):
    fields = [
        '5" disk',
        'a"b"',
        'ends"',
        "",
        "plain",
        '""',
        '"Big "Al" Smith"',
        '"ab" ',
        '",x"',
        '"lone\rreturn"',
    ]
    fields += [
        '"two\nlines, more, words"',
        '"\nwrapped\n"',
        '"a\n\n""b""\n1,2,3\nc"',
        '"x\r\ny"',
    ]
    rng = random.Random(4)
    body = "".join(
        ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n"])
        for _ in range(1000)
    )
    text = f"a,b,c\n{body}".replace(",", dialect.delimiter).replace('"', dialect.quote)
    _, *expected = csv.reader(
        io.StringIO(text, newline=""),
        delimiter=dialect.delimiter,
        quotechar=dialect.quote,
    )
    records = read_records(lines_of({"file": text}), COLUMNS, dialect)
    assert collect_multiset(records, "fields.*") == Counter(
        tuple(value or None for value in row) for row in expected
    )


def test_malformed_quotes_parse_identically_in_short_and_long_records(lines_of):
    text = "a,b,c\n" + "".join(
        f'"Big "Al" Smith","ab" ,{"x" * length}\n' for length in (1, 30_000)
    )
    records = read_records(lines_of({"file": text}), COLUMNS)
    assert collect_multiset(records, "fields.a", "fields.b") == {
        ('Big Al" Smith"', "ab "): 2
    }


def test_file_truncated_inside_quotes_yields_one_corrupt_record(lines_of):
    truncated = '2,"two visits,\n\n\n\nsecond o'
    records = read_records(lines_of({"file": f"a,b\n1,fine\n{truncated}\n\n"}))
    assert collect_multiset(records, "record_text", "is_corrupt") == {
        ("1,fine", False): 1,
        (truncated, True): 1,
    }


def test_headerless_files_use_declared_schema(lines_of):
    text = '\ufeff"a\nb",2.345,01/31/2024\r\nc,,\nd,N/A,\ne,1\n'
    reader = RecordReader(lines_of({"file": text}), Dialect(header=False), COLUMNS)
    records = reader.parse(
        reader.whole_records(), COLUMNS, {"b": "decimal(18, 2)", "c": "date"}
    )
    assert collect_multiset(records, "is_corrupt", "fields.*") == {
        (False, "a\nb", Decimal("2.35"), date(2024, 1, 31)): 1,
        (False, "c", None, None): 1,
        (True, None, None, None): 2,
    }


def test_reads_latin_1_encoded_file(spark, tmp_path):
    (tmp_path / "file").write_bytes('Né;b\n"é\nß";2\n'.encode("latin-1"))
    records = read_records(
        open_folder(spark, str(tmp_path)).lines(),
        ["né"],
        Dialect(";", encoding="ISO-8859-1"),
    )
    assert collect_multiset(records, "fields.*") == {("é\nß",): 1}


def test_malformed_quoting_affects_only_its_own_record(lines_of):
    files = {
        "stray": 'a,b\n1,5" disk\n2,"two\nlines"\n3,plain\n',
        "never closed": 'a,b\n4,"cut short\n' + "5,fine\n" * 7,
        "windows": '﻿A,B\r\n6,"in\r\nside"\r\n\r\n7,\r\n',
    }
    records = read_records(lines_of(files), ["a", "b"])
    assert collect_multiset(records.where("is_corrupt"), "record_text") == {
        ('4,"cut short',): 1
    }
    assert collect_multiset(records.where("not is_corrupt"), "fields.*") == {
        ("1", '5" disk'): 1,
        ("2", "two\nlines"): 1,
        ("3", "plain"): 1,
        ("5", "fine"): 7,
        ("6", "in\r\nside"): 1,
        ("7", None): 1,
    }


def test_truncated_records_are_not_merged_with_adjacent_records(lines_of):
    is_corrupt = {
        'cut,"short': True,
        "plain,x": False,
        'long,"first\n\nlast"': False,
        'stray,5" disk': False,
    }
    texts = random.Random(3).choices(list(is_corrupt), weights=[2, 5, 2, 1], k=600)
    records = read_records(
        lines_of({"file": "a,b\n" + "".join(f"{text}\n" for text in texts)})
    )
    assert collect_multiset(records, "record_text", "is_corrupt") == Counter(
        (text, is_corrupt[text]) for text in texts
    )


def test_very_long_field_is_preserved_and_very_wide_record_is_flagged_corrupt(
    spark, tmp_path
):
    long_field = "word " * 100_000 + "\n" * 10_000 + "end"
    commas = "," * 30_000
    path = made_up.write_files(tmp_path, {"file": f'a,b\n1,"{long_field}"\n{commas}\n'})
    records = read_records(open_folder(spark, path).lines(), ["b"])
    assert collect_multiset(records, "is_corrupt", "fields.b") == {
        (False, long_field): 1,
        (True, None): 1,
    }


def test_read_first_records_limits_by_records_not_lines(lines_of):
    rng = random.Random(2)
    files = {
        "long": make_random_records(rng, COLUMNS, 200),
        "short": make_random_records(rng, COLUMNS, 3),
    }
    first_records = read_first_records(
        lines_of({name: serialize_records(records) for name, records in files.items()}),
        120,
    )
    expected = [
        (name, record_no, text)
        for name in files
        for record_no, (_, text) in enumerate(files[name][:121])
    ]
    assert collect_multiset(first_records) == Counter(expected)


def test_header_names_are_unquoted_and_lower_cased_but_not_trimmed(lines_of):
    headers = read_file_headers(
        lines_of({"file": '\n"Id, ""new""", Year,,\n1\n', "empty": "\n"})
    )
    assert [(row.file_name, row.header) for row in headers.collect()] == [
        ("file", ['id, "new"', " year", "", ""])
    ]


def test_single_line_records_are_parsed_once_without_shuffle(lines_of):
    records = read_records(
        lines_of({"file": 'a,b\n1,2\n3,"4\n5"\n'}), ["a", "b"]
    ).where("fields.a != fields.b")
    plan = get_executed_plan(records)
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_multiline_record_fragments_are_flagged_corrupt_without_join(lines_of):
    reader = RecordReader(
        lines_of({"file": 'a,b,c\n1,2,3\n4,5,"six\n\nand, then\nend"\n'}),
        declared=COLUMNS,
    )
    lines = reader.lines_as_records()
    assert "Join" not in get_executed_plan(lines)
    assert collect_multiset(
        reader.parse(lines, COLUMNS).where("not is_corrupt"), "record_text"
    ) == {("1,2,3",): 1}


def test_records_are_unchanged_with_broadcast_disabled(lines_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = read_records(lines_of({"file": 'a,b\n1,2\n3,"4\n5"\n'}), ["b"]).select(
        "fields.b"
    )
    assert "Broadcast" not in get_executed_plan(records)
    assert collect_multiset(records) == {("2",): 1, ("4\n5",): 1}


def test_exports_round_trip_and_reject_header_mismatch(spark, tmp_path):
    df = make_df(
        spark,
        [(1, ' padded, "quoted"\n\\ é\t'), (2, None), (None, "#3")],
        "id int, text string",
    )
    path = str(tmp_path / "export")
    write_delimited(df, path)
    assert collect_multiset(read_delimited(spark, path, df.schema)) == collect_multiset(
        df
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_delimited(spark, path, "text string, id string").collect()
