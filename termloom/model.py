"""The release data model: tables, columns, codes and allowed values.

A release is delivered as 16 *source tables* in two packages, an international *base* and a
Norwegian *extension*. Source tables with the same schema form a *family*, and each family is held
in one DataFrame whose ``source_table`` column records where a row came from.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

FULL_NAME = "fsn"
SYNONYM = "synonym"
DEFINITION = "definition"
NAME_TYPES = (FULL_NAME, SYNONYM)

PREFERRED = "tilrådd"
ACCEPTABLE = "akseptabel"

IS_A = "Is a (attribute)"

NORWEGIAN = "no"
ENGLISH = "en"

BOKMAL = "nb"
NYNORSK = "nn"
BRITISH = "en-GB"
AMERICAN = "en-US"
NORWEGIAN_DIALECTS = (BOKMAL, NYNORSK)
ENGLISH_DIALECTS = (BRITISH, AMERICAN)

BASE = "base"
EXTENSION = "extension"

# Release format codes and the labels they are published under.
TEXT_TYPE_LABELS = {
    "900000000000003001": FULL_NAME,
    "900000000000013009": SYNONYM,
    "900000000000550004": DEFINITION,
}
REFSET_LABELS = {
    "900000000000508004": BRITISH,
    "900000000000509007": AMERICAN,
}
ACCEPTABILITY_LABELS = {
    "900000000000548007": PREFERRED,
    "900000000000549004": ACCEPTABLE,
}
RELATIONSHIP_TYPE_LABELS = {
    "116680003": IS_A,
}


@dataclass(frozen=True, eq=False)
class TableFamily:
    """The schema shared by a group of source tables.

    Attributes:
        name: The name of the table that stores the family.
        columns: The columns that are required in every file and retained by the release job.
        optional_columns: Additional columns, kept when a file has them.
        labels: A code-to-label mapping for each coded column.
        allowed: The valid values of columns after decoding, in the order they are checked.
    """

    name: str
    columns: tuple[str, ...]
    optional_columns: tuple[str, ...] = ("effective_time",)
    labels: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str | int, ...]] = field(default_factory=dict)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """All columns of the family's stored table."""
        return ("source_table", *self.columns, *self.optional_columns)


def _text_family(name: str) -> TableFamily:
    return TableFamily(
        name,
        ("id", "active", "concept_id", "language_code", "type_id", "term"),
        labels={"type_id": TEXT_TYPE_LABELS},
        allowed={
            "active": (0, 1),
            "language_code": (NORWEGIAN, ENGLISH),
            "type_id": (FULL_NAME, SYNONYM, DEFINITION),
        },
    )


CONCEPTS = TableFamily(
    "concepts",
    ("id", "active"),
    optional_columns=("effective_time", "definition_status_id"),
    allowed={"active": (0, 1)},
)
DESCRIPTIONS = _text_family("descriptions")
DEFINITIONS = _text_family("definitions")
MEMBERS = TableFamily(
    "language_members",
    ("id", "active", "refset_id", "referenced_component_id", "acceptability_id"),
    labels={"refset_id": REFSET_LABELS, "acceptability_id": ACCEPTABILITY_LABELS},
    allowed={"active": (0, 1), "acceptability_id": (PREFERRED, ACCEPTABLE)},
)
RELATIONSHIPS = TableFamily(
    "relationships",
    (
        "id",
        "active",
        "source_id",
        "destination_id",
        "relationship_group",
        "type_id",
        "characteristic_type_id",
    ),
    labels={"type_id": RELATIONSHIP_TYPE_LABELS},
)

FAMILIES = (CONCEPTS, DESCRIPTIONS, DEFINITIONS, MEMBERS, RELATIONSHIPS)
TEXT_FAMILIES = (DESCRIPTIONS, DEFINITIONS)


@dataclass(frozen=True)
class SourceTable:
    """One input file of a release.

    Attributes:
        name: The value of ``source_table`` in its rows.
        pattern: The substring that identifies its file path.
        family: The family that defines its schema.
        package: ``BASE`` or ``EXTENSION``.
        language: The language of its text or members, regardless of the values in its rows.
        dialect: The Norwegian dialect that its members apply to.
        gp: Whether its members are the general practitioners' list for that dialect.
    """

    name: str
    pattern: str
    family: TableFamily
    package: str
    language: str | None = None
    dialect: str | None = None
    gp: bool = False


# The snapshot files of both packages, each with the path substring that identifies it.
SOURCE_TABLES = (
    SourceTable("concept_no", "Concept_Snapshot_NO", CONCEPTS, EXTENSION),
    SourceTable("concept_int", "Concept_Snapshot_INT", CONCEPTS, BASE),
    SourceTable(
        "description_no_no", "Description_Snapshot-no_NO", DESCRIPTIONS, EXTENSION, "no"
    ),
    SourceTable(
        "description_en_no", "Description_Snapshot-en_NO", DESCRIPTIONS, EXTENSION, "en"
    ),
    SourceTable(
        "description_en_int", "Description_Snapshot-en_INT", DESCRIPTIONS, BASE, "en"
    ),
    SourceTable(
        "definition_no_no", "Definition_Snapshot-no_NO", DEFINITIONS, EXTENSION, "no"
    ),
    SourceTable(
        "definition_en_no", "Definition_Snapshot-en_NO", DEFINITIONS, EXTENSION, "en"
    ),
    SourceTable(
        "definition_en_int", "Definition_Snapshot-en_INT", DEFINITIONS, BASE, "en"
    ),
    SourceTable(
        "language_nb_no", "LanguageSnapshot-nb_NO", MEMBERS, EXTENSION, "no", "nb"
    ),
    SourceTable(
        "language_nb_gp_no",
        "LanguageSnapshot-nb-gp_NO",
        MEMBERS,
        EXTENSION,
        "no",
        "nb",
        gp=True,
    ),
    SourceTable(
        "language_nn_no", "LanguageSnapshot-nn_NO", MEMBERS, EXTENSION, "no", "nn"
    ),
    SourceTable(
        "language_nn_gp_no",
        "LanguageSnapshot-nn-gp_NO",
        MEMBERS,
        EXTENSION,
        "no",
        "nn",
        gp=True,
    ),
    SourceTable("language_en_no", "LanguageSnapshot-en_NO", MEMBERS, EXTENSION, "en"),
    SourceTable("language_en_int", "LanguageSnapshot-en_INT", MEMBERS, BASE, "en"),
    SourceTable(
        "relationship_no", "_Relationship_Snapshot_NO", RELATIONSHIPS, EXTENSION
    ),
    SourceTable("relationship_int", "_Relationship_Snapshot_INT", RELATIONSHIPS, BASE),
)

# Maps each base table to the extension table that overrides its rows.
EXTENSION_BY_BASE = {
    base: extension
    for base in SOURCE_TABLES
    for extension in SOURCE_TABLES
    if (base.package, extension.package) == (BASE, EXTENSION)
    and (base.family, base.language) == (extension.family, extension.language)
}

# The columns of a table that can hold rows from any family.
ROW_COLUMNS = (
    "source_table",
    *dict.fromkeys(c for family in FAMILIES for c in family.columns),
)

# Every other column is a string; identifiers in particular are never treated as numbers.
_COLUMN_TYPES = {
    "active": "bigint",
    "effective_time": "bigint",
    "delta_id": "bigint",
    "changed_at": "timestamp",
    "request_id": "bigint",
    "concept_limit": "bigint",
    "file_id": "bigint",
    "line_id": "bigint",
    "search_id": "bigint",
}


def column_type(column: str) -> str:
    """Return the Spark SQL type of an input column."""
    return _COLUMN_TYPES.get(column, "string")


def schema_of(columns: Iterable[str]) -> str:
    """Return the DDL schema for the given input columns."""
    return ", ".join(f"{column} {column_type(column)}" for column in columns)


def source_tables(**filters: object) -> list[SourceTable]:
    """Return the source tables that match all attribute filters, such as ``language=ENGLISH``."""
    return [
        table
        for table in SOURCE_TABLES
        if all(
            getattr(table, attribute) == value for attribute, value in filters.items()
        )
    ]
