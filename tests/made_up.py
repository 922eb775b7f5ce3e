"""Input tables for tests. All data is synthetic, including the malformed CSV lines."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickspark.schema import CLICK_COLUMNS
from clickspark.sources.logs import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}

HOT_IP = 4_294_967_295
FIRST_DAY = dt.datetime(2017, 11, 6)
SCORING_START = dt.datetime(2017, 11, 10, 4)


def make_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def append_input_file(data_dir, table, rows):
    """Append rows to an input table as a new Parquet file and return the data directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table, rows), table_dir / f"part-{part_no:03d}.parquet"
    )
    return str(data_dir)


def clicks(n, id_column, start, hours, seed, null_share=0.0):
    """Generate clicks in arrival order, skewed so that about a third come from one visitor.

    The label probability depends on app and channel.
    """
    rng, rows, next_id = random.Random(seed), [], -50
    for second in sorted(rng.randrange(hours * 3600) for _ in range(n)):
        is_hot = rng.random() < 1 / 3
        row = {
            "ip": HOT_IP if is_hot else rng.randrange(12),
            "app": rng.choice([0, 0, 0, 1, 2, 3, 4, 65_535]),
            "device": 0 if is_hot else rng.randrange(2),
            "os": 0 if is_hot else rng.randrange(2),
            "channel": rng.randrange(6) + second // 100_000,
            "click_time": start
            + dt.timedelta(seconds=second - second % rng.choice([1, 900])),
        }
        log_odds = -4.5 + 4.5 * (row["app"] in (1, 4)) + 1.5 * (row["channel"] % 3 == 0)
        row["is_attributed"] = int(rng.random() < 1 / (1 + math.exp(-log_odds)))
        if null_share:
            row = _corrupt_row(row, rows, rng, null_share)
        next_id += rng.choice([1, 1, 7, 10**9])
        rows.append({**row, id_column: next_id})
    return rows


def make_labelled_clicks(n, seed=1, null_share=0.0):
    return clicks(n, "row_id", FIRST_DAY, 97, seed, null_share)


def scoring_clicks(n, seed=2, null_share=0.0):
    return clicks(n, "click_id", SCORING_START, 11, seed, null_share)


def make_updates(log, n, seed=3):
    """Generate shuffled resends, relabels, corrections and late clicks, with some duplicates."""
    rng, rows = random.Random(seed), []
    for update_id in range(n):
        row = dict(rng.choice(log[::4]))
        other = rng.choice(log)
        for column in rng.sample(
            [*CLICK_COLUMNS, "is_attributed"], rng.choice([0, 1, 1, 7])
        ):
            row[column] = other[column]
        row["row_id"] += rng.choice([0, 0, 3])
        rows.append({**row, "update_id": update_id, "sent_at": SCORING_START})
    rows += rng.sample(rows, n // 10)
    rng.shuffle(rows)
    return rows


def make_csv_lines(rows, extra_column, seed=4):
    """Render rows as lines of CSV files with different headers, mixing in assorted bad lines."""
    rng = random.Random(seed)
    required = [*CLICK_COLUMNS, extra_column]
    headers = [required, ["note", *required[::-1], "ip"], required[1:], required]
    half, lines = len(rows) // 2, []
    for file_id, file_rows in enumerate([rows[:half], rows[half:], rows[:3], []]):
        header = headers[file_id]
        texts = ["  ", ",".join(header)]
        for index, row in enumerate(file_rows):
            row = {**row, "click_id": index, "note": '"a ""made-up"", nöte"'}
            fields = ["" if row[name] is None else str(row[name]) for name in header]
            texts.append(",".join(fields))
            if rng.random() < 0.1:
                invalid = [
                    None,
                    "",
                    texts[1],
                    texts[-1] + ",7",
                    '"' + texts[-1],
                    texts[-1][:9],
                ]
                texts.append(
                    rng.choice(
                        [*invalid, texts[-1], " , ".join(fields), "-" + texts[-1]]
                    )
                )
        lines += [{"file_id": 9 - file_id, "line_text": text} for text in texts]
    lines.append({"file_id": 0, "line_text": None})
    return [{**line, "line_id": 3 * index} for index, line in enumerate(lines)]


def format_click_times_as_iso(rows):
    return [
        {**row, "click_time": (time := row["click_time"]) and time.isoformat()}
        for row in rows
    ]


def model_nodes(n_trees=9, seed=5):
    """Generate nodes for random trees of varying depth. The last tree is a single leaf."""
    rng, nodes = random.Random(seed), []

    def add_subtree(tree_no, node_no):
        is_leaf = (
            tree_no == n_trees or node_no >= 8 or node_no > 1 and rng.random() < 0.2
        )
        features = ["ip", "app", "device", "os", "channel", "hour", "minute"]
        nodes.append(
            {
                "tree_no": tree_no,
                "node_no": node_no,
                "kind": "leaf" if is_leaf else rng.choice(["number", "category"]),
                "feature": "" if is_leaf else rng.choice(features),
                "threshold": rng.choice([0.0, 2.5, 4.0, 10.0]),
                "left_values": rng.sample([*range(10), 65_535], rng.randrange(6)),
                "null_left": rng.random() < 0.5,
                "leaf_value": rng.randrange(-64, 64) / 64 if is_leaf else 0.0,
            }
        )
        if not is_leaf:
            add_subtree(tree_no, 2 * node_no)
            add_subtree(tree_no, 2 * node_no + 1)

    for tree_no in range(1, n_trees + 1):
        add_subtree(tree_no, 1)
    return nodes


def stored_models(seed=6):
    """Generate tables for a calibrated staged model and a pooled model, with random bin splits."""
    rng = random.Random(seed)
    tables = {"stored_models": [], "stored_bins": [], "stored_nodes": []}
    schemes = {
        "staged": ("user_clicks_this_quarter_count", [-1.25, -0.75], [0.1, 0.2, 0.7]),
        "pooled": ("next_click_sec", [], []),
    }
    for model_id, (scheme, (numeric_feature, edges, values)) in enumerate(
        schemes.items()
    ):
        metadata = {
            "scheme": scheme,
            "best_iteration": 3,
            "map_edges": edges,
            "map_values": values,
        }
        points = {"app": [3, 1, *range(200, 300), 4], numeric_feature: [1, 2, 900]}
        tables["stored_models"].append({"model_id": model_id, **metadata})
        for feature, kind in [("app", "category"), (numeric_feature, "number")]:
            bins = {"feature": feature, "kind": kind, "points": points[feature]}
            tables["stored_bins"].append({"model_id": model_id, **bins})
        for tree_no, node_no in itertools.product(range(1, 5), range(1, 8)):
            node = {
                "feature": "",
                "left_bins": [],
                "leaf_value": rng.randrange(-4, 4) / 4,
            }
            if node_no < 4:
                left = rng.sample([0, 1, 2, 3, 98, 99], 3)
                node = {
                    "feature": rng.choice(list(points)),
                    "left_bins": left,
                    "leaf_value": 0,
                }
            node_key = {"model_id": model_id, "tree_no": tree_no, "node_no": node_no}
            tables["stored_nodes"].append(node_key | node)
    return tables


def write_tables(data_dir, labelled, scoring):
    """Write every input table, shuffling its rows across two files."""
    tables = {
        "labelled_log": labelled,
        "scoring_log": scoring,
        "labelled_updates": make_updates(labelled, len(labelled) // 5),
        "labelled_csv": make_csv_lines(labelled, "is_attributed"),
        "scoring_csv": make_csv_lines(scoring, "click_id"),
        "later_csv": make_csv_lines(format_click_times_as_iso(scoring), "click_id"),
        "model_nodes": model_nodes(),
        **stored_models(),
    }
    for table, rows in tables.items():
        shuffled = random.Random(table).sample(rows, len(rows))
        append_input_file(data_dir, table, shuffled[::2])
        append_input_file(data_dir, table, shuffled[1::2])
    return str(data_dir)


def write_edge_case_tables(data_dir, n=1500):
    labelled = make_labelled_clicks(n, null_share=0.04)
    scoring = scoring_clicks(300, null_share=0.04)
    for row in scoring:
        if row["click_time"] and row["click_time"] < SCORING_START:
            row["click_time"] = SCORING_START
    # One timestamp in New York's DST gap and one before the Unix epoch.
    labelled[10]["click_time"] = dt.datetime(2017, 3, 12, 2, 30)
    labelled[20]["click_time"] = dt.datetime(1969, 12, 7, 23, 59, 59, 500_000)
    return write_tables(data_dir, labelled, scoring)


def _corrupt_row(row, previous_rows, rng, null_share):
    if previous_rows and rng.random() < 0.15:
        return previous_rows[-1]
    if rng.random() < 0.15:
        row["click_time"] -= dt.timedelta(
            seconds=rng.choice([0.25, 7, 900, 3600, 31 * 86_400])
        )
    return {
        name: None if rng.random() < null_share else value
        for name, value in row.items()
    }
