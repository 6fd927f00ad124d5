"""A random release generated from a small ID space to make otherwise rare collisions common.

IDs repeat within and across tables, descriptions share IDs with definitions, the hierarchy has
cycles, and any value may be null. The text is synthetic and deliberately malformed.
"""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta, timezone

from termloom.model import CONCEPTS, FAMILIES, MEMBERS, RELATIONSHIPS, SOURCE_TABLES
from tests.support.small_release import ACC, DEF, FSN, GB, ISA, PREF, SYN, US

_CONCEPT_IDS = [str(number) for number in range(1, 56)] + [
    "007",
    "Å",
    "\U0001d7d8",
    "\uff10",
]
_WORDS = ["blå", "Rød", "skrue", "BOLT", "ring", "3", "æ", "\U0001d4b6x"]
_EDGE_CASE_TERMS = [
    "",
    " ",
    "NA",
    "null",
    '"x',
    "a\\b",
    "(",
    "x (y) z",
    "e\u0301  \u00a0",
    "--",
    "x ()",
]
_EDGE_CASE_NUMBERS = ["+1", "-0", "x", "1.0", " 1", "\uff11"]
_ROW_COUNTS = {
    "concept_int": 75,
    "concept_no": 14,
    "description_no_no": 65,
    "description_en_int": 220,
    "description_en_no": 35,
    "definition_en_int": 70,
    "language_en_int": 400,
    "language_en_no": 110,
    "language_nb_no": 200,
    "language_nn_no": 130,
    "relationship_int": 190,
    "relationship_no": 30,
}
_START_TIME = datetime(2025, 7, 29, tzinfo=timezone.utc)


def _generate_term(rng, max_words):
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_TERMS)
    return rng.choice([" ", " ", ", ", "-"]).join(
        rng.choices(_WORDS, k=rng.randint(1, max_words))
    )


def _generate_row(rng, table):
    if table.family is CONCEPTS:
        row = {"id": rng.choice(_CONCEPT_IDS)}
    elif table.family is MEMBERS:
        row = {
            "id": f"m{rng.randrange(500)}",
            "refset_id": rng.choice([GB, GB, US, US, US, "777", "nb"]),
            "referenced_component_id": f"t{rng.randrange(125)}",
            "acceptability_id": rng.choice([PREF, PREF, PREF, ACC, ACC, "999"]),
        }
    elif table.family is RELATIONSHIPS:
        child, parent = sorted(
            rng.choices(_CONCEPT_IDS, k=2), reverse=rng.random() < 0.8
        )
        type_id = rng.choice([ISA, ISA, ISA, "1", "2"])
        row = {
            "id": f"r{rng.randrange(300)}",
            "source_id": child,
            "destination_id": (
                parent if type_id == ISA else rng.choice(["3", "3", "3", parent])
            ),
            "relationship_group": rng.choice("0001"),
            "type_id": type_id,
            "characteristic_type_id": "800",
        }
    else:
        is_description = table.name.startswith("description")
        type_id = rng.choice(
            [FSN] * 3 + [SYN] * 6 + [DEF, ISA] if is_description else [DEF] * 6 + [SYN]
        )
        semantic_tag = (
            rng.choice([" (part)", " (Part)", " (tool)", ""]) if type_id == FSN else ""
        )
        row = {
            "id": f"t{rng.randrange(120)}",
            "concept_id": rng.choice(_CONCEPT_IDS),
            "language_code": rng.choice([table.language] * 8 + ["no", "en", "NO"]),
            "type_id": type_id,
            "term": _generate_term(rng, 3 if is_description else 12) + semantic_tag,
        }
    row["active"] = rng.choice([1] * 12 + [0, 0, 2])
    row_with_nulls = {
        name: None if rng.random() < 0.03 else value for name, value in row.items()
    }
    return {"source_table": table.name, **row_with_nulls}


def _generate_rows(rng, table):
    rows = [
        {
            **_generate_row(rng, table),
            "effective_time": rng.choice([20240101, 20250101, None]),
        }
        for _ in range(_ROW_COUNTS.get(table.name, 45))
    ]
    return rows + rng.sample(rows, 3)


def _generate_changes(rng):
    weights = [_ROW_COUNTS.get(table.name, 45) + 100 for table in SOURCE_TABLES]
    changes = [
        {
            **_generate_row(rng, table),
            "delta_id": delta_id,
            "changed_at": _START_TIME
            + timedelta(hours=12 * rng.choice([*range(9), 130, 400])),
        }
        for delta_id, table in enumerate(rng.choices(SOURCE_TABLES, weights, k=330))
    ]
    return changes + rng.sample(changes, 40)


def _generate_requests(rng):
    def generate_id_filter():
        candidate_ids = [*_CONCEPT_IDS, "", " 5", "x"]
        return ",".join(rng.choices(candidate_ids, k=rng.choice([1, 2, 2, 3, 6])))

    options = [
        (generate_id_filter(), rng.choice([None, None, 0, 1, 2, -1, 2**62]))
        for _ in range(22)
    ]
    options += [
        (None, None),
        ("", 0),
        (None, 3),
        ("", -4),
        (None, -(2**63)),
        (None, 2**63 - 1),
    ]
    return [
        {"request_id": request_id, "id_filter": id_filter, "concept_limit": limit}
        for request_id, (id_filter, limit) in enumerate([*options, (",", None)])
    ]


def _generate_release_files(rng):
    paths = [(t, f"p {t.package}/Snapshot/a/b/x{t.pattern}.txt") for t in SOURCE_TABLES]
    misplaced_table = SOURCE_TABLES[0]
    paths += [
        (misplaced_table, f"p/Full/a/{misplaced_table.pattern}.txt"),
        (misplaced_table, f"p/Snapshot/{misplaced_table.pattern}.txt"),
    ]
    files, lines = [], []
    for file_id, (table, path) in enumerate(paths):
        columns = rng.sample(
            [*table.family.columns, "note"], len(table.family.columns) + 1
        )
        header = re.sub("_(.)", lambda match: match[1].upper(), "\t".join(columns))
        line_ending = rng.choice(["", "\r"])
        files.append(
            {"file_id": file_id, "file_path": path, "header_line": header + line_ending}
        )
        for _ in range(0 if file_id == 6 else 30):
            row = _generate_row(rng, table)
            row["active"] = rng.choice([row["active"]] * 12 + _EDGE_CASE_NUMBERS)
            fields = [
                "" if row.get(name) is None else str(row[name]) for name in columns
            ]
            fields = rng.choice(
                [fields] * 12 + [fields[:-2], [*fields, "more"], [], ["", ""]]
            )
            text = "\t".join(fields) + line_ending
            lines.append({"line_id": len(lines), "file_id": file_id, "line_text": text})
    lines.append(
        {"line_id": len(lines), "file_id": 99, "line_text": "of an unknown file"}
    )
    return {"release_files": files, "release_lines": lines}


def _generate_searches(rng):
    return [
        {
            "search_id": search_id,
            "lc": rng.choice(["nb", "nb", "nn", "en-GB", "en-US", "777", "sv", None]),
            "search_text": rng.choice(
                [_generate_term(rng, 4)] * 3 + [f"ny {_generate_term(rng, 1)}", None]
            ),
            "chosen_concept_id": rng.choice([*_CONCEPT_IDS, *[None] * 9]),
        }
        for search_id in range(300)
    ]


def generate_tables(seed):
    """Generate all tables of a data folder, deterministically for a given seed."""
    rng = random.Random(seed)
    snapshot = {
        family.name: [
            row
            for t in SOURCE_TABLES
            if t.family is family
            for row in _generate_rows(rng, t)
        ]
        for family in FAMILIES
    }
    feed = {
        "delta_rows": _generate_changes(rng),
        "extract_requests": _generate_requests(rng),
    }
    return {
        **snapshot,
        **feed,
        **_generate_release_files(rng),
        "search_log": _generate_searches(rng),
    }
