"""Compare the CSV reader with Python's csv module across split sizes. All files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from crowdtone.session import overridden
from crowdtone.sources import csv_archive
from crowdtone.sources.csv_archive import FIELDS, read_archive_csv
from tests.comparison import collect_sorted_tuples

EDGE_CASE_FILES = [
    "",
    "id,body\n",
    "\n\r\nid,body\n\na,b\n\r\n\nc,d",
    '"body","extra","id"\r\n"say ""hi"",\r\n\r\nbye",x,a\r\n"","",""\r\n',
    'id,title,body\nshort\nlong,1,2,3,4\n , , \n""\n',
    'id,body\na,5" disk\nb,back\\"slash\nc,"closed"tail"\nd,"ends in\\"\n',
    'id,body\na,"looks,like\nb,a record\n""c"",""too"""\nd,e\n',
    'ID, body,timestamp\na,b,c\n#d,"\r",f\n',
    "\ufeffid,body\na,b\n",
    'id,body\na,"' + 'a long ""line""\n' * 3000 + '"\nb,c\n',
]


def random_file(seed):
    rng = random.Random(seed)
    header = rng.sample([*FIELDS.values(), "extra"], 7)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(header)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "é", "🚀"]
    for _ in range(40):
        num_fields = rng.randrange(5, 9)
        lengths = [rng.randrange(8) for _ in range(num_fields)]
        writer.writerow("".join(rng.choices(tokens, k=length)) for length in lengths)
    return buffer.getvalue()


def parse_expected_rows(file_name, text):
    rows = filter(
        None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    )
    header = next(rows, [])
    for record_no, row in enumerate(rows, 1):
        record = dict(zip(header, row))
        yield (
            file_name,
            record_no,
            *(record.get(field) or None for field in FIELDS.values()),
        )


@pytest.fixture(params=["whole", "as lines"])
def either_way(request, monkeypatch):
    if request.param == "as lines":
        monkeypatch.setattr("crowdtone.sources.csv_archive._SMALL_FILE_BYTES", 0)


@pytest.mark.parametrize("split_bytes", [2**27, 211])
def test_records_do_not_depend_on_splits(spark, tmp_path, either_way, split_bytes):
    texts = [*EDGE_CASE_FILES, *map(random_file, range(4))]
    files = {f"{index:02d}.csv": text for index, text in enumerate(texts)}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        records = read_archive_csv(spark, str(tmp_path), "_metadata.file_name")
    assert collect_sorted_tuples(records) == [
        row for file in files.items() for row in parse_expected_rows(*file)
    ]


def test_unclosed_quote_raises_when_record_exceeds_size_limit(spark, tmp_path):
    (tmp_path / "open.csv").write_text('id,body\na,b\nc,"open\n' + "d,e\n" * 500)
    assert read_archive_csv(spark, str(tmp_path)).count() == 2
    with pytest.raises(ValueError, match="record 2 of .*open.csv"):
        read_archive_csv(spark, str(tmp_path), max_record_bytes=1_000)


def test_malformed_files_parse_identically_in_both_read_modes(
    spark, tmp_path, either_way
):
    # Deliberately malformed input: unclosed quotes, a misplaced BOM and a Latin-1 byte.
    bodies = [b'"open\n', b'"open\r\n\r\n', b"\xef\xbb\xbfa\n\r\r\n\r", b"caf\xe9\n"]
    for index, body in enumerate(bodies):
        (tmp_path / f"{index}.csv").write_bytes(b"id\n" + body)
    records = read_archive_csv(spark, str(tmp_path)).orderBy("file", "record_no")
    ids = [row.id for row in records.collect()]
    assert ids == ["open", "open\r\n", "\ufeffa", "\r", "caf\ufffd"]


@pytest.mark.parametrize("key", ["NULL", "'shared'"])
def test_skips_files_with_null_or_duplicate_keys(spark, tmp_path, either_way, key):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text(f"id\n{name}\n")
    records = read_archive_csv(
        spark, str(tmp_path), f"if(_metadata.file_name < 'c', {key}, 'own')"
    )
    assert collect_sorted_tuples(records, "file", "id") == [("own", "c")]


def test_small_files_are_packed_into_one_partition(spark, tmp_path):
    for index in range(40):
        (tmp_path / f"{index}.csv").write_text("id\na\n")
    settings = {
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with overridden(spark, settings):
        records = read_archive_csv(spark, str(tmp_path))
    assert max(map(len, records.rdd.glom().collect())) == 40


def test_only_large_or_compressed_files_are_read_as_lines(spark, tmp_path, monkeypatch):
    files_read_as_lines = []
    original_parser = csv_archive._records_of_lines

    def spy_parser(lines, max_record_bytes):
        files_read_as_lines.extend(
            collect_sorted_tuples(lines.select("file").distinct())
        )
        return original_parser(lines, max_record_bytes)

    monkeypatch.setattr(csv_archive, "_records_of_lines", spy_parser)
    large_csv = "id,body\n" + f'a,"{"x" * 5000}\ny"\n' * 250
    files = {
        "large.csv": large_csv,
        "packed.csv.gz": random_file(0),
        "small.csv": random_file(1),
    }
    for name, text in files.items():
        data = gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        (tmp_path / name).write_bytes(data)
    records = read_archive_csv(spark, str(tmp_path), "_metadata.file_name")
    assert collect_sorted_tuples(records) == [
        row for file in files.items() for row in parse_expected_rows(*file)
    ]
    assert files_read_as_lines == [("large.csv",), ("packed.csv.gz",)]
