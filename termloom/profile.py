"""Per-release configuration: file path patterns and code-to-label mappings."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from termloom.model import FAMILIES, SOURCE_TABLES, TableFamily, SourceTable

Labels = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class Profile:
    """Configuration for reading a release. Omitted settings use the defaults.

    Attributes:
        path_pattern: A regular expression that a candidate file's relative path must fully match.
        file_patterns: Per source table, a path substring that identifies its single candidate file.
        labels: Code-to-label mappings by family and column, which extend or override the defaults.
            Map a code to itself to leave it undecoded.
    """

    path_pattern: str = r"[^/]*/Snapshot/[^/]*/.*\.txt"
    file_patterns: Mapping[str, str] = field(default_factory=dict)
    labels: Mapping[str, Labels] = field(default_factory=dict)

    def __post_init__(self) -> None:
        reserved = ("id", "active")
        columns = {
            f"{f.name}.{c}" for f in FAMILIES for c in f.columns if c not in reserved
        }
        invalid_keys = {
            f"{name}.{c}" for name, labels in self.labels.items() for c in labels
        } - columns
        invalid_keys |= self.file_patterns.keys() - {
            table.name for table in SOURCE_TABLES
        }
        if invalid_keys:
            raise ValueError(f"a profile cannot set {', '.join(sorted(invalid_keys))}")
        # Decoding must be idempotent because decoded tables may be stored and decoded again.
        for mapping in (
            mapping
            for family in FAMILIES
            for mapping in self.labels_of(family).values()
        ):
            if any(mapping.get(label, label) != label for label in mapping.values()):
                raise ValueError("a label must not be a code that has another label")

    def pattern_of(self, table: SourceTable) -> str:
        """Return the path substring that identifies a source table's file."""
        return self.file_patterns.get(table.name, table.pattern)

    def is_candidate(self, path: str) -> bool:
        """Return whether a relative path fully matches ``path_pattern``."""
        return re.fullmatch(self.path_pattern, path, re.DOTALL) is not None

    def labels_of(self, family: TableFamily) -> Labels:
        """Return a family's code-to-label mappings by column, with profile overrides applied."""
        overrides = self.labels.get(family.name, {})
        return {
            c: {**family.labels.get(c, {}), **overrides.get(c, {})}
            for c in {**family.labels, **overrides}
        }


DEFAULT_PROFILE = Profile()
