"""A hand-written, fully synthetic release with one row per merge rule."""

from __future__ import annotations

from pathlib import Path

from termloom.model import FAMILIES, MEMBERS, SOURCE_TABLES

FSN = "900000000000003001"
SYN = "900000000000013009"
DEF = "900000000000550004"
GB = "900000000000508004"
US = "900000000000509007"
PREF = "900000000000548007"
ACC = "900000000000549004"
ISA = "116680003"

ROWS = {
    "concept_int": [
        ("9", 1),  # sorts last lexicographically
        ("10", 1),
        ("20", 1),  # inactivated by the extension
        ("30", 0),  # reactivated by the extension
        ("40", 1),  # has no Norwegian description
        ("50", 1),  # its only Norwegian description is inactive
    ],
    "concept_no": [("20", 0), ("30", 1), ("100", 1)],
    "description_no_no": [
        ("n1", 1, "10", "no", FSN, "blå skrue (del)"),
        ("n2", 1, "10", "no", SYN, "blå skrue"),  # in Nynorsk, only in the GP refset
        ("n3", 1, "9", "no", SYN, '"3 tommer'),
        ("n4", 1, "20", "no", SYN, "utgått ring"),  # its concept is inactive
        (
            "n5",
            1,
            "30",
            "no",
            SYN,
            "uten medlem",
        ),  # has no refset member, but makes 30 eligible
        ("n6", 0, "50", "sv", SYN, "inaktiv"),  # inactive and invalid
        ("n7", 1, "100", "no", SYN, "NA"),
        ("n8", 1, "10", "no", DEF, "feil fil"),  # a definition in the description table
    ],
    "description_en_int": [
        ("e1", 1, "10", "en", FSN, "Blue screw (part)"),
        ("e2", 1, "10", "en", SYN, "Old wording"),  # overridden
        (
            "e3",
            1,
            "9",
            "en",
            SYN,
            "Three inch",
        ),  # the extension overrides its only refset member
        ("e4", 1, "40", "en", SYN, "Untranslated"),
        ("e5", 1, "20", "en", SYN, "Retired ring"),
        ("e6", 1, "30", "en", SYN, "Withdrawn"),  # inactivated by the extension
    ],
    "description_en_no": [
        ("e2", 1, "10", "en", SYN, "New wording"),
        ("e6", 0, "30", "en", SYN, "Withdrawn"),
        ("e7", 1, "100", "en", SYN, "Local bolt"),
    ],
    "definition_no_no": [
        ("d1", 1, "10", "no", DEF, "En blå skrue."),
        ("d2", 1, "20", "no", DEF, "En utgått ring."),
    ],
    "definition_en_int": [
        ("d3", 1, "10", "en", DEF, "A blue screw."),
        ("d4", 1, "9", "en", DEF, "Old definition."),
    ],
    "definition_en_no": [("d4", 1, "9", "en", DEF, "New definition.")],
    "language_nb_no": [
        ("b1", 1, "701", "n1", PREF),
        ("b2", 1, "701", "n2", ACC),
        ("b3", 1, "701", "n3", PREF),
        ("b4", 1, "701", "n4", PREF),
        ("b5", 1, "701", "n6", PREF),
        ("b6", 1, "701", "n7", PREF),
        ("b7", 1, "701", "d1", PREF),
        ("b8", 1, "701", "d2", PREF),
        ("b9", 1, "701", "zz", PREF),  # dangling reference
        ("b10", 1, "701", "n8", PREF),
    ],
    "language_nb_gp_no": [
        ("g1", 1, "702", "n2", PREF),
        ("g2", 1, "702", "d1", PREF),
        ("g3", 0, "702", "n1", PREF),
        ("g4", 1, "702", "n7", PREF),
        ("g5", 1, "702", "n7", ACC),  # a second member for the same description
    ],
    "language_nn_no": [
        ("y1", 1, "703", "n3", "999"),  # invalid but retained
        ("y2", 0, "703", "n1", PREF),
    ],
    "language_nn_gp_no": [("h1", 1, "704", "n2", ACC), ("h2", 1, "704", "d1", ACC)],
    "language_en_int": [
        ("i1", 1, GB, "e1", PREF),
        ("i2", 1, US, "e1", PREF),
        ("i3", 1, US, "e2", ACC),  # the extension overrides its description
        ("i4", 1, US, "e3", PREF),  # overridden
        ("i5", 1, US, "e4", PREF),
        ("i6", 1, US, "e5", PREF),
        ("i7", 1, US, "e6", PREF),
        ("i8", 1, US, "d3", PREF),
        ("i9", 1, US, "d4", PREF),
    ],
    "language_en_no": [
        ("i4", 1, US, "e3", ACC),  # references a description in the base package
        ("x1", 1, GB, "e2", PREF),
        ("x2", 1, "777", "e7", PREF),  # a refset without a label
        ("x3", 1, GB, "d4", PREF),
    ],
    "relationship_int": [
        ("r1", 1, "10", "9", "0", ISA, "800"),  # both endpoints are eligible
        ("r2", 1, "10", "40", "1", "555", "800"),  # only the source is eligible
        ("r3", 1, "20", "9", "0", ISA, "800"),  # only the destination is eligible
        ("r4", 1, "40", "50", "0", ISA, "800"),  # neither endpoint is eligible
        ("r5", 1, "30", "9", "0", ISA, "800"),  # inactivated by the extension
        ("r6", 2, "10", "30", "0", ISA, "800"),  # passes validation but is not active
    ],
    "relationship_no": [
        ("r5", 0, "30", "9", "0", ISA, "800"),
        ("r7", 1, "100", "10", "0", ISA, "800"),
    ],
}

_FAMILY_HEADERS = {
    "concepts": [],
    "descriptions": ["conceptId", "languageCode", "typeId", "term"],
    "definitions": ["conceptId", "languageCode", "typeId", "term"],
    "language_members": ["refsetId", "referencedComponentId", "acceptabilityId"],
    "relationships": [
        "sourceId",
        "destinationId",
        "relationshipGroup",
        "typeId",
        "characteristicTypeId",
    ],
}


def build_tables():
    """Return the release as the five tables of a data folder."""
    return {
        family.name: [
            {"source_table": table.name, **dict(zip(family.columns, row))}
            for table in SOURCE_TABLES
            if table.family is family
            for row in ROWS[table.name]
        ]
        for family in FAMILIES
    }


def write_files(root):
    """Write the release as 16 tab-separated files, and return each table's path.

    Base rows have a later ``effectiveTime`` than extension rows; this must not affect the merge.
    """
    paths = {}
    for table in SOURCE_TABLES:
        subdir = "Refset/Language" if table.family is MEMBERS else "Terminology"
        path = Path(
            root, f"{table.package} package/Snapshot/{subdir}/x_{table.pattern}_1.txt"
        )
        effective_time = "20250601" if table.package == "base" else "20250101"
        lines = [
            [
                "id",
                "effectiveTime",
                "active",
                "moduleId",
                *_FAMILY_HEADERS[table.family.name],
            ]
        ]
        lines += [
            [key, effective_time, str(active), "0", *rest]
            for key, active, *rest in ROWS[table.name]
        ]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join("\t".join(line) + "\n" for line in lines).encode())
        paths[table.name] = path
    return paths
