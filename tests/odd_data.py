"""Generate a small version of every input table in which about a third of the values are edge cases.

All data, including the corrupted text, is synthetic. Streaming tables are split across several files with
unordered rows, amounts have low cardinality to force ranking ties, and one order is a bulk order.
"""

import csv
import io
import random
from decimal import Decimal

from tallyhouse.operators.pairs import BASKET_LIMIT
from tallyhouse.sources.records import CUSTOMERS, LINES, PRODUCTS
from tests.rows import (
    at,
    make_csv_file_row,
    customer,
    write_input_files,
    fact,
    line,
    product,
)

BAD_INTEGERS = [
    None,
    "",
    " ",
    "x",
    "1.0",
    "1e2",
    "\t3",
    "3\n",
    "٣",
    "1 2",
    "--1",
    "+",
    "9223372036854775808",
]
BAD_PRICES = [None, "", "1.", ".5", "1,50", "$2", "1e3", "12345678", "1.1234567", "NaN"]
PRICES = ["0", "1", " 2.5 ", "+1.005", "-0.125", "0.004999", "9999999.999999", "007.10"]
BAD_DATES = [
    None,
    "",
    "2019-2-29",
    "2020-13-01",
    " 2020-01-05",
    "2020-01-05 10:00:00",
    "2020-01",
    "0000-01-01",
]
EDGE_DATES = [
    "0001-01-01",
    "2014-12-31",
    "2015-1-1",
    "2020-2-29",
    "2026-12-31",
    "2027-01-01",
    "2020-01-05\n",
]
EDGE_DATE_IDS = [
    0,
    -20200101,
    20200230,
    20201301,
    20141231,
    20150101,
    20200629,
    20200630,
    20261231,
    20270101,
]
LABELS = [
    None,
    "",
    "a",
    "A",
    "A ",
    "É",
    "￮",
    "😀" * 6,
    'say "hi", twice\nor\r\nmore',
    "long " * 40,
]
PRODUCT_IDS = ["A", "a", "A ", "B", "C", "D", "E", "É", "￮", "😀", "P" * 30, "F"]
NUM_FILES = 3


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def integer(self, max_value):
        template = self.choice(["{}", "{}", " {} ", "00{}", "+{}"])
        return self.mostly(template.format(self.randint(0, max_value)), BAD_INTEGERS)

    def labels(self, *columns):
        return {
            column: self.mostly(self.choice("aA"), LABELS, 0.6) for column in columns
        }

    def moment(self):
        return at(
            hours=12 * self.randint(0, 12), microseconds=self.choice([-1, 0, 0, 1])
        )

    def customer(self, line_no, max_customer_id):
        return customer(
            line_no,
            self.integer(max_customer_id),
            stay_in_current_city_years=self.mostly(
                self.integer(2), ["4+", "+4+", "1+2", "2147483648"], 0.3
            ),
            marital_status=self.integer(1),
            arrived_at=self.moment(),
            **self.labels("gender", "age", "occupation", "city_category"),
        )

    def product(self, line_no):
        return product(
            line_no,
            self.mostly(self.choice(PRODUCT_IDS[:-1]), [None, ""]),
            price=self.mostly(self.choice(PRICES), BAD_PRICES, 0.2),
            store_id=self.integer(5),
            supplier_id=self.integer(7),
            **self.labels("product_category", "store_name", "supplier_name"),
        )

    def line(self, line_no):
        order_date = f"2020-{self.randint(1, 12)}-{self.randint(1, 28):02}"
        return line(
            line_no,
            self.integer(45),
            self.mostly(self.choice(PRODUCT_IDS), [None, ""]),
            order_id=self.mostly(self.integer(150), ["7"], 0.4),
            order_date=self.mostly(order_date, BAD_DATES + EDGE_DATES, 0.2),
            quantity=self.mostly(
                self.integer(3),
                ["-1", "-3", "9", "10", "-10", "2147483647", "2147483648"],
                0.2,
            ),
            arrived_at=self.moment(),
        )

    def fact(self, sales_id):
        date_id = (
            self.choice([2016, 2017, 2020, 2020, 2021]) * 10000
            + self.randint(1, 12) * 100
            + self.randint(1, 6)
        )
        return fact(
            sales_id,
            self.choice([None, None, "0.00", "1.00", "1.00", "-1.00", "0.07", "32.00"]),
            self.choice(PRODUCT_IDS),
            self.mostly(date_id, EDGE_DATE_IDS),
            customer_id=self.randint(0, 32),
            store_id=self.randint(0, 4),
            supplier_id=self.randint(0, 6),
            order_id=self.mostly(self.randint(0, 200), [7, 7, 7, 7, None], 0.45),
            quantity=self.choice([None, 0, 1, 1, -1, 2147483647]),
            unit_price=self.choice(
                [None, Decimal("1.00"), Decimal("1.00"), Decimal("99999999.99")]
            ),
        )

    def csv_text(self, record_type, rows):
        columns = [*zip(record_type.csv_header, record_type.fields), ("", "line_no")]
        self.shuffle(columns)
        header = [name for name, _ in columns]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
        )
        writer.writerows([[], header])
        for row in rows:
            record = [row[field] for _, field in columns]
            writer.writerow(
                self.mostly(
                    record,
                    [[], [""], header, record[:-1], record[:2], [*record, "more"]],
                    0.25,
                )
            )
        return buffer.getvalue().rstrip(self.choice(["", "\r\n"]))


def write(directory, seed: int = 0) -> str:
    generator = _RandomDataGenerator(seed)
    num_rows = 4 * BASKET_LIMIT
    lines = [generator.line(line_no) for line_no in range(-5, num_rows)]
    lines += [
        row
        | {"line_no": row["line_no"] + 2 * num_rows, "arrived_at": generator.moment()}
        for row in lines[:40]
    ]
    customer_arrivals = [generator.customer(line_no, 42) for line_no in range(60)]
    streaming_tables = {
        "transaction_feed": lines,
        "customer_arrivals": customer_arrivals + customer_arrivals[:15],
        "sales_fact": [generator.fact(3 * i) for i in range(num_rows)],
        "csv_files": _generate_csv_files(generator),
    }
    for table_name, rows in streaming_tables.items():
        generator.shuffle(rows)
        for file_index in range(NUM_FILES):
            write_input_files(directory, **{table_name: rows[file_index::NUM_FILES]})

    numeric_columns = ("stay_in_current_city_years", "marital_status")
    write_input_files(
        directory,
        customer_master=[
            generator.customer(line_no, 24) for line_no in range(70, 0, -1)
        ],
        product_master=[generator.product(line_no) for line_no in range(70, 0, -1)],
        customer_dim=[
            generator.customer(0, 0)
            | {"customer_id": key}
            | {name: generator.choice([None, 0, 1]) for name in numeric_columns}
            for key in range(5, 30)
        ],
        product_dim=[
            {"product_id": key} | generator.labels("product_category")
            for key in PRODUCT_IDS[1:]
        ],
        store_dim=[
            {"store_id": key} | generator.labels("store_name") for key in range(4)
        ],
        supplier_dim=[
            {"supplier_id": key} | generator.labels("supplier_name") for key in range(6)
        ],
    )
    product_updates = [
        generator.product(line_no) | {"arrived_at": generator.moment()}
        for line_no in range(90)
    ]
    product_updates[::2] = [
        row | {"product_id": generator.choice("AAAF")} for row in product_updates[::2]
    ]
    for file_index in range(NUM_FILES):
        write_input_files(
            directory,
            product_arrivals=product_updates[file_index::NUM_FILES]
            + product_updates[:5],
        )
    return str(directory)


def _generate_csv_files(generator: _RandomDataGenerator) -> list[dict]:
    row_factories = (
        (CUSTOMERS, lambda line_no: generator.customer(line_no, 35)),
        (PRODUCTS, generator.product),
        (LINES, generator.line),
    )
    files = [("notes", "a,b\n1,2\n")]
    for record_type, make_row in row_factories:
        texts = [
            generator.csv_text(
                record_type, [make_row(line_no) for line_no in range(40)]
            )
            for _ in range(4)
        ]
        headers = [
            ",".join(record_type.csv_header),
            ",".join(record_type.csv_header[1:]) + "\n1",
        ]
        malformed_texts = [None, "", "\r\n\n", texts[0].lower(), *headers]
        files += [
            (record_type.name, text) for text in [*texts, texts[0], *malformed_texts]
        ]
    return [
        make_csv_file_row(file_id, file_kind, text)
        for file_id, (file_kind, text) in enumerate(files)
    ]
