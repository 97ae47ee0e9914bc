"""Build test variants of an export directory. All edge-case and corrupt values are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.schemas import STAGING

FILES = [
    *(f"raw_{table}" for table in STAGING),
    "order_updates",
    "product_updates",
    "csv_files",
]

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "x" * 101,
    "Ü",
    "u\u0308",
    "\U0001f4e6",
    "\uffee",
    "NULL",
    "unknown",
]
EDGE_CASE_INTEGERS = [
    *(None, "", " 2 ", "+3", "-1", "001"),
    *("12.0", "32767", "70000", "1e3", "\t5", "\u0663"),
]
EDGE_CASE_NUMBERS = [
    *(None, "", "0", "-5.005", " 7.5 ", "1.", ".5", "12,90", "NaN", "1e2", "123456789"),
    *("99999999.99", "99999999.995", "0.004999999999999999", "0.1234567890123456789"),
]
EDGE_CASE_PURCHASE_TIMESTAMPS = [
    *(
        None,
        "",
        "2017",
        "2018-02-30",
        "2018-06-01 24:00:00",
        "01/06/2018",
        "2018-06-01 10:00",
    ),
    *(
        "2017-10-15 00:30:00",
        "2018-06-30T23:59:59",
        " 2018-07-01 ",
        "2015-12-31",
        "2019-01-01",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *EDGE_CASE_PURCHASE_TIMESTAMPS,
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31 23:59:59",
]
EDGE_CASE_FILES = [
    None,
    "",
    "\n",
    'a,"b',
    "a,b\r\n1,2\r\n\r\n",
    'h\n"x\r\ny",""\n"""",a"b,"c\r',
]

EDGE_CASE_VALUES = {
    None: EDGE_CASE_STRINGS,
    "smallint": EDGE_CASE_INTEGERS,
    "int": EDGE_CASE_INTEGERS,
    "number": EDGE_CASE_NUMBERS,
    "money": EDGE_CASE_NUMBERS,
    "time": EDGE_CASE_TIMESTAMPS,
}

# Columns to skew by assigning a single value to about a third of the rows.
SKEWED_COLUMNS = {
    "raw_order_items": ["product_id", "seller_id"],
    "raw_customers": ["customer_unique_id", "customer_zip_code_prefix"],
    "raw_order_payments": ["order_id"],
    "raw_order_reviews": ["order_id"],
    "raw_geolocation": ["geolocation_zip_code_prefix"],
    "csv_files": ["content"],
}


def transform_exports(source, target, transform):
    """Copy the exports, passing each file's name and rows through ``transform``."""
    for name in FILES:
        table = pq.read_table(Path(source, f"{name}.parquet"))
        transformed = pa.Table.from_pylist(
            transform(name, table.to_pylist()), table.schema
        )
        pq.write_table(transformed, Path(target, f"{name}.parquet"))
    return str(target)


def _get_edge_case_values(name):
    if name == "csv_files":
        return {
            "table_name": ["category_translation", *EDGE_CASE_STRINGS[:3]],
            "content": EDGE_CASE_FILES,
        }
    table = STAGING[name.removeprefix("raw_").replace("_updates", "s")]
    values = {field.name: EDGE_CASE_VALUES[field.reads_as] for field in table.fields}
    if table.name == "orders":
        values["order_purchase_timestamp"] = EDGE_CASE_PURCHASE_TIMESTAMPS
    return values


def roughened(name, rows):
    """Inject key skew, edge-case values (about 1 in 30 cells) and, where allowed, duplicates."""
    edge_case_values = _get_edge_case_values(name)
    result = []
    duplicates = [] if name == "csv_files" else rows[::20]
    for index, original in enumerate(rows + duplicates):
        # Duplicates of an update must stay identical, so they share a random seed.
        rng = random.Random(f"{name}{original.get('update_id', index)}")
        row = dict(original)
        for column in SKEWED_COLUMNS.get(name, []):
            if rng.random() < 1 / 3:
                row[column] = rows[0][column]
        for column, values in edge_case_values.items():
            if rng.random() < 1 / 30:
                row[column] = rng.choice(values)
        result.append(row)
    return result
