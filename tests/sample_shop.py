"""Synthetic shop data, small enough to compute the expected warehouse tables by hand.

The tables are CSV without a header: an empty field is null and "" is the empty string.
"""

from datetime import datetime
from pathlib import Path

from starmart.schemas import ORDER_UPDATES_SCHEMA, STAGING
from tests.helpers import create_df

RECORDS = {
    "customers": [
        "c2,u1,20000,porto alto,RJ",
        "c1,u1,01001,são bento,SP",
        "c3,u2,30000,vila nova,MG",
        'c4,"",40000,lagoa,BA',
    ],
    "orders": [
        "o1,c1,delivered,2016-01-10 10:00:00,,,,",
        "o2,c2,delivered,2018-01-15 11:00:00,,,,",
        "o3,c3,delivered,2017-02-01 00:00:00,,,,",
        "o4,c3,delivered,2018-02-28 23:59:59,,,,",
        "o5,c3,canceled,2018-01-20 09:00:00,,,,",
        "o6,c4,delivered,2018-01-21 09:00:00,,,,",
        "o7,c1,delivered,,,,,",
    ],
    "order_items": [
        "o1,1,p1,s1,,100.00,10.00",
        "o1,2,p2,s2,,100.00,5.00",
        "o2,1,p1,s3,,150.00,0.00",
        "o2,2,p3,s4,,74.495,1.00",
        "o3,1,p1,s5,,0.00,2.00",
        "o4,1,p2,s5,,30.00,3.00",
        "o5,1,p1,s4,,999.00,9.00",
        "o6,1,p1,s1,,10.00,1.00",
        "o7,1,p1,s1,,10.00,1.00",
        "o1,3,p9,s1,,junk,1.00",
        'o1,4,p1,s1,,"",1.00',
        "o1,5,p1,s1,,10.00,",
    ],
    "order_payments": [
        "o1,1,voucher,1,60.00",
        "o1,2,voucher,1,60.00",
        "o1,3,credit_card,3,95.00",
        "o2,1,credit_card,2,112.75",
        "o2,2,bank_slip,1,112.75",
        "o3,1,voucher,,",
        'o5,1,"",1,1008.00',
    ],
    "order_reviews": [],
    "products": [
        "p1,livros,10,100,1,500,20,5,15",
        'p2,jogos,10,100,2,"",20,5,15',
        'p3,"",,,,,,,',
    ],
    "sellers": [
        "s1,01001,são bento,SP",
        "s2,13010,campo largo,SP",
        "s3,11010,serra azul,SP",
        "s4,18010,rio claro,SP",
        "s5,,,",
    ],
    "geolocation": [],
    "category_translation": ["livros,books"],
}


def _parse_record(record):
    return [field.strip('"') if field else None for field in record.split(",")]


def create_staging_df(spark, table_name, records):
    """Create a DataFrame from CSV records using the staging table's schema."""
    return create_df(spark, map(_parse_record, records), STAGING[table_name].schema)


def staging(spark, **extra_records):
    """Return the sample staging DataFrames by table name, appending any extra records."""
    return {
        name: create_staging_df(
            spark, name, RECORDS[name] + extra_records.get(name, [])
        )
        for name in STAGING
    }


def write_csv_files(output_dir, **extra_records):
    """Write the sample staging tables as CSV files, appending any extra records."""
    Path(output_dir).mkdir(exist_ok=True)
    for name, table in STAGING.items():
        lines = [",".join(table.columns), *RECORDS[name], *extra_records.get(name, [])]
        Path(output_dir, f"{name}.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(output_dir)


def create_order_updates_df(spark, *updates):
    """Create a DataFrame of order updates from (update_id, day in January 2019, CSV record)."""
    rows = [
        (
            update_id,
            datetime(2019, 1, day),
            datetime(2019, 2, 1),
            *_parse_record(record),
        )
        for update_id, day, record in updates
    ]
    return create_df(spark, rows, ORDER_UPDATES_SCHEMA)
