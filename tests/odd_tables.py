"""Small tables of edge-case rows. All values, including corrupt ones, are synthetic test data."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadrisk.schema import FEATURES, INJURY_COLUMNS, KEY, SOURCE_COLUMNS, TIME

CATEGORIES = [
    *(
        "A",
        "A",
        "A",
        "B",
        "B",
        "a",
        "A ",
        " ",
        "UNKNOWN",
        "null",
        "NA",
        None,
        "",
        "NULL",
        "nan",
    ),
    *(
        "it's",
        'say "when"',
        "back\\slash",
        "x,y",
        "line\nfeed",
        "${env:HOME}",
        "__THIS__",
    ),
    *("VÍA", "VÍA", "Ａ", "\U0001f6a7", "2ND_STOP/GO"),
]
NUMBERS = [
    *("1", "2", "2", "3", "30", "30.0", " 30 ", "63", "70"),
    *("0", "-0", "+5", "2.5e1", None, "NaN"),
]
BAD_NUMBERS = [
    "1d",
    "2,5",
    "NAN",
    "Infinity",
    "1e999",
    "0x10",
    "3\n",
    " ",
    "٣",
    "9" * 400,
]
GOOD_DATES = [
    *(
        "2021-01-01",
        "2020-12-31T23:59:59.999999",
        " 2021-01-31 23:59:59 ",
        "2024-02-29T00:00:00.1",
    ),
    *("2021-05-05T05:05:05.000001", "1500-01-01", "2031-12-31T23:59:59.999999"),
]
BAD_DATES = [
    *(
        "2023-02-30T10:15:00.000",
        "2023-1-1",
        "2023-01-01T24:00:00",
        "2023-01-01T10:15:60",
        "2023",
    ),
    *("2023-01-01T10:15:00Z", "2023-01-01T10:15", "2023-01-01T10:15:00.1234567"),
    *("0000-01-01", "null"),
]
MISSING_VALUES = [None, "", "nan", "NaN", "NULL"]
PUBLISHED_DATES = ["2024-12-31", "2023-06-01", "2025-01-01", None, "soon"]


def _make_crash(rng: random.Random, index: int) -> dict:
    crash_time = datetime(2021, 1, 1) + timedelta(
        days=rng.randrange(1500), hours=rng.randrange(24)
    )
    row = {name: rng.choice(NUMBERS) for name in SOURCE_COLUMNS}
    row |= {name: rng.choice(["0"] * 58 + ["1", None]) for name in INJURY_COLUMNS}
    use_common_category = index % 3 == 0
    row |= {
        name: rng.choice(["A"] if use_common_category else CATEGORIES)
        for name in FEATURES.categorical
    }
    row |= {"work_zone_i": None, "hit_and_run_i": rng.choice(["Y", "N", None])}
    row["alignment"] = "FLAT"
    # The only predictive signal in the data: most crashes at these speed limits are severe.
    if row["posted_speed_limit"] in ("63", "70") and rng.random() < 0.9:
        row["injuries_fatal"] = "1"
    row[KEY] = f"{index:04x}"
    # About a third of the crashes share the timestamp at the split boundary.
    row[TIME] = rng.choice(
        ["2025-06-01T12:00:00", crash_time.isoformat(), crash_time.isoformat(" ")]
    )
    note = rng.choice([*CATEGORIES, "cr\r\nlf", "lone\rcr", "#hash", '"', "x" * 5000])
    return row | {
        "street_name": "S",
        "report_note": note,
        "published_on": rng.choice(PUBLISHED_DATES),
    }


def _make_crashes(rng: random.Random, count: int) -> list[dict]:
    rows = [_make_crash(rng, index) for index in range(count)]
    edge_cases = [{TIME: date} for date in GOOD_DATES + BAD_DATES + MISSING_VALUES]
    edge_cases += [{"num_units": number} for number in BAD_NUMBERS]
    edge_cases += [
        {KEY: key}
        for key in [*MISSING_VALUES, "00AB", "00ab ", "null", "it's", "\U0001f6a7"]
    ]
    rows += [
        _make_crash(rng, count + n) | edge_case
        for n, edge_case in enumerate(edge_cases)
    ]
    amendments = [
        {},
        {"report_note": "only the note differs"},
        {"work_zone_i": "NULL"},
        {"work_zone_i": "Y"},
        {"crash_hour": "two"},
        {TIME: "2020-01-01"},
        {TIME: "never"},
    ] * 4
    for row, amendment in zip(rows[:], amendments):
        rows.append(row | amendment | {"published_on": rng.choice(PUBLISHED_DATES)})
    return rows + [rows[40]] * (count // 2)


def _children(
    rng: random.Random, crashes: list[dict], flag_column: str, flag_values: list
) -> list[dict]:
    keys = [row[KEY] for row in crashes] + ["orphan"]
    return [
        {
            KEY: rng.choice(keys),
            TIME: rng.choice(GOOD_DATES + BAD_DATES[:2] + MISSING_VALUES[:2]),
            flag_column: rng.choice(flag_values),
            "published_on": rng.choice(PUBLISHED_DATES),
        }
        for _ in range(2 * len(crashes))
    ]


def _responses(rng: random.Random) -> list[dict]:
    def make_page(size: int, **extra_fields: object) -> str:
        ids = [*"abcdefghijklmnopqrstuvwxyz", *MISSING_VALUES]
        records = [
            {
                KEY: rng.choice(ids),
                "person_id": rng.choice(ids),
                "note": rng.choice(CATEGORIES),
            }
            for _ in range(size)
        ]
        return json.dumps(
            [record | extra_fields for record in records], indent=rng.choice([None, 1])
        )

    nested = {"location": {"z": [1, 2.5, "é\n"], "a": None}, "n": 7, "flag": True}
    invalid_bodies = [
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        "[{'a':1}]",
        '[{"a":1},]',
        "<html>",
    ]
    invalid_bodies += [
        make_page(3) + " trailing",
        make_page(3) + "]",
        make_page(3) + ",[]",
        make_page(3)[:-9],
        None,
    ]
    responses_by_run = {
        (1, "crashes"): [
            *((0, 200, body) for body in invalid_bodies),
            (
                0,
                200,
                make_page(
                    20,
                    **nested,
                    **{"Note": "case", "a.b`c": "dotted", TIME: "2022-01-01"},
                ),
            ),
            (0, 200, make_page(5)),
            (20, 503, "[]"),
            (20, None, make_page(2)),
            (20, 200, make_page(21, late_key="lost")),
            (30, 200, make_page(1)),
            (40, 200, make_page(3)),
            (60, 200, make_page(20)),
            (-20, 200, make_page(1)),
        ],
        (1, "people"): [
            (0, 200, make_page(20)),
            (20, 200, make_page(20)),
            (40, 200, " [ ] "),
        ],
        (1, "vehicles"): [(0, 200, "[]"), (20, 200, make_page(4))],
        (2, "crashes"): [(0, 200, make_page(20)), (40, 200, make_page(3))],
        (2, "people"): [(0, 200, make_page(20)), (20, 200, make_page(20))],
        (2, "vehicles"): [(0, 429, "{}")],
        (3, "crashes"): [
            (0, 200, json.dumps([{"only": None}] * 19 + [{}])),
            (20, 200, make_page(2)),
        ],
        (3, "people"): [(0, 200, "[{}, {}]")],
        (3, "vehicles"): [
            (0, 200, make_page(2, **{"": "x", "Crash_Date": "y", "${env:HOME}": "z"}))
        ],
        (3, "odd set/+%"): [(0, 200, make_page(20)), (20, 200, make_page(19))],
    }
    rows = [
        (*run_key, *response)
        for run_key, responses in responses_by_run.items()
        for response in responses
    ]
    columns = ("run_id", "dataset", "page_offset", "http_status", "body")
    return [
        {
            "page_id": page_id,
            "fetched_at": datetime(2026, 1, 1),
            **dict(zip(columns, response)),
        }
        for page_id, response in enumerate(rows)
    ]


def _make_snapshot_tables(
    rng: random.Random, raw_tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    crashes = raw_tables["crashes_raw"]
    amended = [
        row | {"road_defect": "NEW", "num_units": None} for row in crashes[60:80]
    ]
    without_alignment = [
        {k: v for k, v in row.items() if k != "alignment"} for row in crashes[:90]
    ]
    snapshots = [
        ("crashes_raw_3", "crashes", 1, True, False, without_alignment),
        ("crashes_raw_1", "crashes", 2, True, False, crashes[20:120] + crashes[20:30]),
        (
            "crashes_raw_2",
            "crashes",
            2,
            True,
            False,
            crashes[:60] + amended + crashes[90:],
        ),
        ("crashes_raw_9", "crashes", 9, False, False, crashes[:5]),
        ("crashes_sample", "crashes", 9, True, True, crashes[:5]),
        ("vehicles_sample", "vehicles", 1, True, True, raw_tables["vehicles_raw"]),
        ("people_raw_1", "people", 1, True, False, raw_tables["people_raw"]),
        ("permits_raw_1", "permits", 1, False, False, crashes[:5]),
    ]
    index, files = [], []
    for name, dataset, day, is_complete, is_sample, rows in snapshots:
        flags = {"is_complete": is_complete, "is_sample": is_sample}
        entry = {
            "snapshot_name": name,
            "dataset": dataset,
            "modified_at": datetime(2026, 1, day),
        }
        index.append(entry | flags)
        header = [rng.choice([column, f" {column.upper()} "]) for column in rows[0]]
        for start in range(0, len(rows) + 50, 50):
            buffer = io.StringIO()
            csv.writer(buffer).writerows(
                [header, *(r.values() for r in rows[start : start + 50])]
            )
            text = buffer.getvalue() + ("" if is_complete else 'cut,"off')
            files.append(
                {"file_id": len(files), "snapshot_name": name, "csv_text": text}
            )
    return {"snapshot_index": index, "snapshot_files": files}


def _make_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    slots = [
        {"slot_name": f"num__{name}", "feature": name, "category": "", "fill": 2.0}
        | {"center": 2.0, "spread": rng.choice([1.0, 3.0, 7.0])}
        for name in FEATURES.numeric
    ]
    for name in FEATURES.categorical[:-1]:
        levels = rng.sample(sorted({level for level in CATEGORIES if level}), 9)
        slots += [
            {"slot_name": f"cat__{name}_{level}", "feature": name, "category": level}
            | {"fill": float(level == levels[0]), "center": 0.0, "spread": 1.0}
            for level in levels
        ]
    for slot, slot_no in zip(slots, rng.sample(range(1000), len(slots))):
        slot["slot_no"] = slot_no
        slot["coefficient"] = rng.choice([0.0, 1e-10, 0.13, -0.13, 0.071, -0.29])
        slot["importance"] = rng.choice([0.0, 1e-12, 0.013, 0.013, 0.07])
    nodes = []
    for tree_no, internal_nodes in enumerate(
        [(), (0,), (0, 2, 5, 11), (0, 1, 2, 3, 6)] * 2
    ):
        for node_no in sorted(
            {0, *(2 * n + side for n in internal_nodes for side in (1, 2))}
        ):
            slot = rng.choice(rng.choice([slots, slots[:9]]))
            node_value = (
                rng.choice([0.0, 0.5, 1.0])
                if node_no in internal_nodes
                else rng.uniform(-1, 1)
            )
            node_keys = {
                "node_id": len(nodes),
                "tree_no": 3 * tree_no,
                "node_no": node_no,
            }
            split_slot = slot["slot_name"] if node_no in internal_nodes else ""
            nodes.append(
                node_keys
                | {
                    "is_leaf": not split_slot,
                    "slot_name": split_slot,
                    "amount": node_value,
                }
            )
    return {"model_slots": slots, "model_trees": nodes}


def _make_requests(rng: random.Random) -> list[dict]:
    numbers = [2.0, 2.0, 1.0, 3.0, 0.5, -4.0, 9.0, None, math.nan]
    rows = [
        {"request_id": n, "requested_at": datetime(2026, 1, 1) + timedelta(hours=7 * n)}
        | {name: rng.choice(numbers) for name in FEATURES.numeric}
        | {name: rng.choice(CATEGORIES) for name in FEATURES.categorical}
        for n in range(60)
    ]
    rows[0] |= dict.fromkeys(FEATURES.columns)
    rows[1] |= dict.fromkeys(FEATURES.numeric, 2.0) | dict.fromkeys(
        FEATURES.categorical, "new"
    )
    rows[2] |= dict.fromkeys(FEATURES.numeric, 1e6)
    rows[3] |= dict.fromkeys(FEATURES.numeric, -1e6)
    return rows + rows[:10] + [rows[5]] * 30


def _make_candidate_tables(rng: random.Random) -> dict[str, list[dict]]:
    probabilities = [0.0, 0.1, 0.2, 0.5, 0.7, 0.7000000000000002, 1.0, None]
    tied_cases = [(rng.randrange(2), rng.choice(probabilities)) for _ in range(60)]
    cases_by_candidate = {
        1: tied_cases,
        2: tied_cases,
        3: [(rng.randrange(2), rng.random()) for _ in range(200)],
        4: [(0, rng.random()) for _ in range(9)],
        5: [(1, 0.05), (1, 0.4)],
        6: [(1, None), (0, None)],
        7: [(rng.randrange(2), 0.5) for _ in range(20)],
        99: [(1, 0.9), (0, 0.1)],
    }
    scores = [
        {
            "case_id": case_id,
            "candidate_id": candidate_id,
            "label": label,
            "probability": probability,
        }
        for candidate_id, cases in cases_by_candidate.items()
        for case_id, (label, probability) in enumerate(cases)
    ]
    candidates = [
        {
            "candidate_id": n,
            "model_name": f"model {n}",
            "hyperparameters": '{"c": null}',
        }
        for n in range(1, 9)
    ]
    return {
        "candidate_scores": scores + scores[130:150],
        "model_candidates": candidates,
    }


def make_edge_case_tables(
    crash_count: int = 300, seed: int = 7
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    crashes = _make_crashes(rng, crash_count)
    raw_tables = {
        "crashes_raw": crashes,
        "vehicles_raw": _children(rng, crashes, "towed_i", ["Y", "N", "y", "Y ", None]),
        "people_raw": _children(
            rng, crashes, "person_type", ["DRIVER", "CO-DRIVER", "", None]
        ),
    }
    tables = {"api_pages": _responses(rng), "scoring_requests": _make_requests(rng)}
    return (
        raw_tables
        | tables
        | _make_snapshot_tables(rng, raw_tables)
        | _make_model_tables(rng)
        | _make_candidate_tables(rng)
    )


def write_tables(
    tables: dict[str, list[dict]], output_dir: Path, schema_dir: str
) -> str:
    """Write each table as Parquet, using the schema of the same-named table in ``schema_dir``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
