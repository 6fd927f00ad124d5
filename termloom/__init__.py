"""Spark jobs that merge, flatten, validate and maintain clinical terminology releases."""

from termloom.plans.edition import Edition, read_edition, resolve_release
from termloom.plans.flatten import FlatRelease, denormalize
from termloom.plans.publish import (
    load_release,
    process_release,
    publish_release,
    read_published,
)
from termloom.plans.validation import InvalidReleaseError
from termloom.profile import Profile
from termloom.release import Release
from termloom.sources.folder import read_release
from termloom.sources.store import TableStore
from termloom.sources.tables import read_snapshot, write_snapshot

__all__ = [
    "Edition",
    "FlatRelease",
    "InvalidReleaseError",
    "Profile",
    "Release",
    "TableStore",
    "denormalize",
    "load_release",
    "process_release",
    "publish_release",
    "read_edition",
    "read_published",
    "read_release",
    "read_snapshot",
    "resolve_release",
    "write_snapshot",
]
