"""CSV dialect tests. All garbled and malformed input is synthetic."""

import random

import pytest

from starmart.plans.staging_load import (
    REJECTED_FILES,
    load_csv_folder,
    load_landed_files,
)
from starmart.schemas import STAGING
from starmart.sources.csv_files import (
    MalformedCsv,
    explaining_malformed_csv,
    read_csv,
    write_csv,
)
from starmart.sources.layer import Layer
from tests import sample_shop
from tests.helpers import collect_sorted_rows, settings, create_df

TRANSLATION_TABLE = STAGING["category_translation"]


def reference_parse_csv(content):
    """A file's records, read one character at a time. A record that ends inside quotes is None."""
    records = []
    fields = []
    value = None
    in_quotes = False
    pos = 0
    while pos < len(content):
        token = content[pos : pos + 2]
        if token != ('""' if in_quotes else "\r\n"):
            token = content[pos]
        pos += len(token)
        if token == '"':
            in_quotes, value = not in_quotes, value or ""
        elif in_quotes or token not in (",", "\n", "\r\n"):
            value = (value or "") + token[0]
        elif token == ",":
            fields, value = [*fields, value], None
        else:
            records = [*records, [*fields, value]]
            fields = []
            value = None
    if fields or value is not None:
        records.append(None if in_quotes else [*fields, value])
    return records


def random_csv_content(rng):
    tokens = [
        "a",
        "é",
        " ",
        "\\",
        '""',
        '"x,"',
        '"\n"',
        '"\r\n"',
        '""""',
        "",
        "",
        "\r",
        '"',
        ",",
    ]
    weights = [5] * (len(tokens) - 2) + [1, 1]
    records = [
        ",".join("".join(rng.choices(tokens, weights, k=2)) for _ in range(2))
        for _ in range(rng.randint(0, 4))
    ]
    return rng.choice(["\n", "\r\n"]).join(records) + rng.choice(
        ["", "\n", "\r\n", "\n\n"]
    )


def test_each_landed_file_loads_atomically(spark, tmp_path):
    rng = random.Random(2)
    files = [
        (file_id, TRANSLATION_TABLE.name, random_csv_content(rng))
        for file_id in range(1500)
    ]
    files.append(
        (1500, TRANSLATION_TABLE.name, 'h\n"' + 'long ""text"",\n' * 20_000 + '",end')
    )
    expected_records, expected_rejections = [], []
    for file_id, _, content in files:
        records = list(enumerate(reference_parse_csv(content)))
        malformed_indices = [
            index
            for index, fields in records
            if fields is None or (index and len(fields) != 2)
        ]
        if malformed_indices:
            expected_rejections.append((file_id, malformed_indices[0]))
        else:
            expected_records += [
                (file_id, index, fields) for index, fields in records[1:]
            ]

    landed_df = create_df(
        spark, files, "file_id bigint, table_name string, content string"
    )
    records = load_landed_files(Layer(spark, str(tmp_path)), landed_df)
    published = Layer(spark, str(tmp_path))
    assert (
        collect_sorted_rows(records, "file_id", "record_number", "fields")
        == expected_records
    )
    assert (
        collect_sorted_rows(published[REJECTED_FILES], "file_id", "first_bad_record")
        == expected_rejections
    )
    assert published[TRANSLATION_TABLE.name].count() == len(expected_records) > 500


@pytest.mark.parametrize("line_ends", [[], ["\n", "\r\n", "\r", "\n\n", "\x00"]])
def test_text_round_trips_across_split_boundaries(spark, tmp_path, line_ends):
    rng = random.Random(3)
    tokens = [
        "",
        " ",
        "\t",
        '"',
        ",",
        "\\",
        "#",
        "NULL",
        "\\N",
        "\ufeff",
        "\U0001f4e6",
        *line_ends,
    ]
    values = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(300)),
    ]
    pairs = [tuple(rng.choices(values, k=2)) for _ in range(600)]
    pairs += [
        (None, None),
        tuple(TRANSLATION_TABLE.columns),
        ("x", "".join(["words", *line_ends]) * 600),
    ]
    df = create_df(spark, pairs, TRANSLATION_TABLE.schema).coalesce(2)
    write_csv(df, f"{tmp_path}/pairs")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert collect_sorted_rows(
            read_csv(spark, f"{tmp_path}/pairs", TRANSLATION_TABLE)
        ) == collect_sorted_rows(df)


@pytest.mark.parametrize("header", ["\ufeffany,names", 'one "odd\nheader"'])
def test_skips_header_without_validation_and_handles_crlf(spark, tmp_path, header):
    path = tmp_path / "pairs.csv"
    path.write_bytes(f'{header}\r\na,\r\n"",b'.encode())
    assert collect_sorted_rows(read_csv(spark, str(path), TRANSLATION_TABLE)) == [
        ("", "b"),
        ("a", None),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("h,h\na,b,c\n", "3 fields, not 2"),
        ("h,h\na,b\n\nc,d\n", "1 fields, not 2"),
        ('h,h\na,"b\nc,d\n', "ends inside quotes"),
    ],
)
def test_malformed_csv_error_includes_file_name(spark, tmp_path, content, complaint):
    path = tmp_path / "pairs.csv"
    path.write_text(content)
    with pytest.raises(
        MalformedCsv, match=f"pairs.csv.*{complaint}"
    ), explaining_malformed_csv():
        read_csv(spark, str(path), TRANSLATION_TABLE).collect()


def test_failed_load_leaves_staging_unchanged(spark, tmp_path):
    root = f"{tmp_path}/staging"
    load_csv_folder(Layer(spark, root), sample_shop.write_csv_files(tmp_path / "good"))
    extra_records = {"sellers": ["s6,1,2,3"], "orders": ["o8,too,short"]}
    with pytest.raises(MalformedCsv, match="orders.csv"):
        load_csv_folder(
            Layer(spark, root),
            sample_shop.write_csv_files(tmp_path / "bad", **extra_records),
        )
    assert collect_sorted_rows(Layer(spark, root)["sellers"]) == collect_sorted_rows(
        sample_shop.staging(spark)["sellers"]
    )
