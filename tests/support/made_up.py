"""Generate small listing tables with far more data quality issues than real data.

All data is synthetic test data, including the corrupt lines and the values that resemble code or
configuration.
"""

import csv
import datetime
import io
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabwright.sources.listings import (
    LABELLED_LISTING_SCHEMA,
    LISTING_SCHEMA,
    NUMBER_COLUMNS,
    TABLE_SCHEMAS,
)

_AMENITIES = [
    "Wifi",
    "wifi",
    "TV, cable",
    '55\\" screen',
    "Caf\\u00e9",
    "温泉",
    "🏊",
    "",
]
_AMENITIES += [f"Extra {i}" for i in range(60)]

# Maps each string column to (typical values, edge cases).
_TEXT_VALUES = {
    "host_since": (
        [f"20{year}-0{month}-15" for year in range(10, 23) for month in (1, 4, 8)],
        [
            "2019-02-30",
            "31/12/2018",
            "2024-01-01",
            " 2020-01-01",
            "2020-1-1",
            "0000-01-01",
            None,
        ],
    ),
    "host_response_time": (
        [
            "within an hour",
            "within a few hours",
            "within a day",
            "a few days or more",
            None,
        ],
        [" within an hour", "Within a day", "", "\u00a0"],
    ),
    "host_response_rate": (
        [f"{rate}%" for rate in range(60, 101)],
        [
            "95%%",
            "x%",
            "66,7%",
            "90 %",
            "%",
            "1e2",
            "-.5%",
            "1e999%",
            "NaN%",
            "7d%",
            "5% ",
            None,
        ],
    ),
    "host_acceptance_rate": (
        [f"{rate}%" for rate in range(0, 101, 3)],
        ["\t5%", "+3.%", None],
    ),
    "host_is_superhost": (["t", "f", "f"], [None]),
    "host_verifications": (
        [
            "['email', 'phone']",
            "['phone']",
            "['work_email']",
            '["phone", "work_email"]',
        ],
        [
            "[]",
            "email;phone",
            "['phone', 'phone']",
            "['email', 'pho",
            " [ 'email' ] ",
            None,
        ],
    ),
    "host_has_profile_pic": (["t", "t", "f"], ["T", "t ", None]),
    "host_identity_verified": (["t", "f"], [None]),
    "property_type": (
        ["Flat", "House", "Château", "町家"],
        ["flat", "～", "😀", "", None],
    ),
    "room_type": (
        ["Entire home/apt", "Private room", "Shared room", "Hotel room"],
        ["private room", "\t", "It's a `tent`.\\", "${spark.master}", None],
    ),
    "bathrooms_text": (
        ["1 bath", "2.5 baths", "1.5 shared baths", "1 private bath"],
        [
            "Half-bath",
            "2 Shared baths",
            "1,5 baths",
            "-3. private, shared",
            " \n\u3000",
            None,
        ],
    ),
    "has_availability": (["t"], ["t"]),
    "first_review": (["2020-01-15", "2021-06-01"], [None]),
    "last_review": ([None], [None]),
    "license": (
        ["Exempt", "A-1", "B-2"],
        [
            '"quoted", too',
            "back\\slash\\",
            "two\r\nlines\n",
            "  padded ",
            "N/A",
            "",
            "x" * 5000,
        ],
    ),
    "instant_bookable": (["t", "f"], ["t"]),
}
_EDGE_CASE_LISTS = [
    "[]",
    '["Wifi", "Kit',
    "{Wifi}",
    "list(range(3))",
    "['Wifi', 'Wifi']",
    "",
    None,
]


def generate_listing(rng, listing_id):
    """Generate one listing. A shared latent size factor makes its numeric columns correlated."""
    latent_size = rng.gauss(0, 1)
    row = {"id": listing_id, "host_id": rng.choice([1, 1, 1, None, *range(2, 8)])}
    for index, column in enumerate(NUMBER_COLUMNS):
        value = 4 + latent_size * (index % 5) / 4 + rng.gauss(0, 1)
        row[column] = value if index % 3 == 2 else float(int(value))
        if rng.random() < 0.01:
            row[column] = rng.choice([None, math.nan])
    row["maximum_maximum_nights"] = (
        2147483647.0 if rng.random() < 0.01 else 365.0 + int(latent_size)
    )
    row["number_of_reviews_l30d"] = 0.1
    for column, (typical_values, edge_cases) in _TEXT_VALUES.items():
        row[column] = rng.choice(edge_cases if rng.random() < 0.2 else typical_values)
    amenities = rng.sample(_AMENITIES, max(1, int(8 + 3 * latent_size)))
    row["amenities"] = "[" + ", ".join(f'"{amenity}"' for amenity in amenities) + "]"
    if rng.random() < 0.1:
        row["amenities"] = rng.choice(_EDGE_CASE_LISTS)
    return row | {"expensive": int(latent_size + rng.gauss(0, 1) > 0.3)}


def format_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\r", " ").replace("\n", " ")


def write_rows(rows, schema, path):
    """Write a list of dicts to a single Parquet file with the given Spark schema."""
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(output_dir, seed=7):
    rng = random.Random(seed)
    ids = iter(rng.sample(range(-1000, 2**40), 2000))
    train_rows = [generate_listing(rng, next(ids)) for _ in range(400)]
    train_rows += [
        row | {"id": next(ids), "expensive": 1 - row["expensive"]}
        for row in train_rows[:23]
    ]
    score_rows = [generate_listing(rng, next(ids)) for _ in range(120)]
    for row, edge_case in zip(score_rows, ["yes", None, None], strict=False):
        row |= {"instant_bookable": edge_case, "room_type": "Yurt"}
    tables = {
        "train_listings": train_rows,
        "score_listings": score_rows,
        "listing_feed": _generate_feed(
            rng, [row["id"] for row in score_rows[:40]] + [next(ids), next(ids)]
        ),
        "run_predictions": _generate_predictions(rng, train_rows),
        "model_terms": _generate_terms(rng),
        "train_csv_lines": _generate_csv_lines(rng, ids, LABELLED_LISTING_SCHEMA.names),
        "score_csv_lines": _generate_csv_lines(rng, ids, LISTING_SCHEMA.names),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(rows, TABLE_SCHEMAS[name], output_dir / f"{name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(_generate_orders(rng)), output_dir / "orders.parquet"
    )
    name = "train_export_lines"
    write_rows(
        _generate_export_lines(rng, ids),
        TABLE_SCHEMAS[name],
        output_dir / f"{name}.parquet",
    )


def _generate_timestamp(rng):
    return datetime.datetime(2023, 6, rng.randint(1, 4), rng.choice([0, 12, 23]), 59)


def _generate_feed(rng, ids):
    events = [
        generate_listing(rng, rng.choice([ids[0], *rng.sample(ids, 2)]))
        | {
            "event_id": event_id,
            "scraped_at": _generate_timestamp(rng),
            "received_at": _generate_timestamp(rng),
        }
        for event_id in range(150)
    ]
    return events + events[:10] + events[:1] * 60


def _generate_predictions(rng, train_rows):
    def score_from_label(row):
        return rng.random() * 0.7 + row["expensive"] * 0.3

    base_scores = {row["id"]: score_from_label(row) for row in train_rows}
    runs = {
        "run_a": (train_rows[:300], lambda row: base_scores[row["id"]]),
        "run_b": (
            train_rows[20:],
            lambda row: base_scores[row["id"]] + rng.choice([0, 1e-9, 1e-3]),
        ),
        "ties": (
            train_rows,
            lambda row: rng.choice([0.0, -0.0, 0.07, 0.29, 0.5, 0.57, 1.0]),
        ),
        "strays": (train_rows[:200], lambda row: score_from_label(row) * 3 - 1),
        "narrow": (train_rows[:200], lambda row: 0.4 + score_from_label(row) * 1e-12),
        "one_class": (
            [row for row in train_rows[:40] if row["expensive"]],
            lambda row: 7.0,
        ),
        "no_values": (train_rows[:5], lambda row: None),
        "no_labels": ([{"id": -5000}], lambda row: 0.5),
    }
    rows = [
        {
            "id": row["id"],
            "expensive": (
                rng.choice([None, math.nan]) if rng.random() < 0.03 else predict(row)
            ),
            "run_name": name,
            "scored_at": _generate_timestamp(rng),
        }
        for name, (listings, predict) in runs.items()
        for row in listings
    ]
    return [*rows, *rows[::9], *rows[:1] * 200, rows[0] | {"id": -5001}]


def _generate_terms(rng):
    models = {
        "logistic_small": ["beds", "maximum_maximum_nights", "intercept"],
        "logistic_wide": [*NUMBER_COLUMNS, "intercept"],
        "linear_small": ["bedrooms", "latitude"],
        "linear_constant": ["intercept"],
    }
    return [
        {
            "model_name": name,
            "kind": name.split("_")[0],
            "term": term,
            "weight": rng.gauss(0, 0.001 if term == "maximum_maximum_nights" else 0.1),
            "fill_value": 3.0,
        }
        for name, terms in models.items()
        for term in terms
    ]


def _generate_csv_lines(rng, ids, columns):
    def make_line(**overrides):
        row = generate_listing(rng, next(ids)) | overrides
        return format_csv_line(row[column] for column in columns)

    lines = [make_line() for _ in range(150)]
    lines += [lines[0], lines[0], "", " ", lines[1] + ",1", lines[2].rpartition(",")[0]]
    lines += [
        make_line(license="@").replace("@", value)
        for value in ('"open', '"a"b', '"NULL"', '""')
    ]
    lines += [
        make_line(id=value)
        for value in ("", "1.0", "9223372036854775808", "+7", "-8", " 9")
    ]
    lines += [
        make_line(beds=value)
        for value in ("two", "1e999", " 2", "2d", "0x1", "1E2", ".5", "#N/A")
    ]
    lines += [
        make_line(host_id="1.5", beds="two"),
        make_line(expensive=2),
        make_line(expensive=""),
    ]
    file_names = ["a.csv", "001", "b c+d%20=é.csv"]
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for index, file_name in enumerate(file_names)
        for line_no, line in enumerate(
            [",".join(columns), *lines[index :: len(file_names)]], start=1
        )
    ]
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]


def _generate_export_lines(rng, ids):
    columns = LABELLED_LISTING_SCHEMA.names
    descriptions = [
        "plain",
        "two\r\nlines",
        '\n\n"quoted"\n#',
        f"a\n{','.join(columns)}\nb",
        "a\uffffb\u2028",
    ]
    overrides = [{}] * 12 + [
        {"expensive": 2},
        {"minimum_nights": "two"},
        {"id": 10**17 + 1},
        {"beds": "NA"},
    ]
    file_specs = {
        "usual.csv": (columns, "\n", csv.QUOTE_MINIMAL, 30),
        "sorted.csv": (
            sorted([*columns, "description", "postcode"]),
            "\r\n",
            csv.QUOTE_MINIMAL,
            30,
        ),
        "all quoted.csv": (
            ["floor", *columns[::-1], "district_group"],
            "\r\n",
            csv.QUOTE_ALL,
            30,
        ),
        "no beds.csv": (
            [column for column in columns if column != "beds"],
            "\n",
            csv.QUOTE_MINIMAL,
            3,
        ),
        "only a header.csv": (columns, "\n", csv.QUOTE_MINIMAL, 0),
    }
    rows = []
    for file_name, (header, line_ending, quoting, row_count) in file_specs.items():
        buffer = io.StringIO()
        buffer.write("\ufeff" * (line_ending == "\r\n"))
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerow(header)
        for _ in range(row_count):
            extra_fields = {
                "description": rng.choice(descriptions),
                "postcode": rng.choice(["0123", "1A"]),
            }
            row = (
                generate_listing(rng, next(ids))
                | extra_fields
                | {"floor": 2}
                | rng.choice(overrides)
            )
            writer.writerow(map(row.get, header))
            buffer.write(line_ending * (rng.random() < 0.2))
        for line_no, line in enumerate(buffer.getvalue().split("\n")[:-1], start=1):
            rows.append({"file_name": file_name, "line_no": line_no, "line_text": line})
    rng.shuffle(rows)
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]


def _generate_orders(rng):
    return [
        {
            "o_orderkey": key,
            "o_totalprice": rng.choice(
                [None, math.nan, math.inf, *[rng.uniform(1e3, 5e5)] * 9]
            ),
            "o_orderdate": rng.choice(
                [None, _generate_timestamp(rng), datetime.datetime(2023, 7, 3, 23, 59)]
            ),
            "o_orderpriority": rng.choice(
                ["1-URGENT", "5-LOW", "about 2.5", "none", None]
            ),
            "o_orderstatus": rng.choice(["F", "f", "O", "O ", None]),
        }
        for key in range(200)
    ]
