"""The main job: publish a loaded release or a release directory as four flat tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from termloom.model import CONCEPTS, DESCRIPTIONS
from termloom.operators.staging import stage
from termloom.plans import validation
from termloom.plans.edition import resolve_release
from termloom.plans.flatten import FlatRelease, denormalize
from termloom.plans.resolve import IdFilter, coverage_counts
from termloom.profile import DEFAULT_PROFILE, Profile
from termloom.release import Release
from termloom.sources.delivery import accepted_rows
from termloom.sources.folder import (
    LOCATION_COLUMNS,
    ReleaseFolder,
    locate,
    read_release,
)
from termloom.sources.store import TableStore, Version, read_stored_release

logger = logging.getLogger(__name__)

COVERAGE_REPORT = "coverage"
INVALID_ROWS_REPORT = "invalid_rows"


def log_coverage(coverage: DataFrame) -> None:
    """Log the single-row result of ``coverage_counts``."""
    logger.info("%d active, %d translated and %d eligible concepts", *coverage.first())


def log_invalid_rows(invalid_rows: DataFrame) -> None:
    """Log one warning per source table and failed rule (a few dozen warnings at most)."""
    counts = invalid_rows.groupBy("source_table", "failed_column").count().collect()
    for table, column, count in sorted(counts):
        logger.warning("%s has %d row(s) with an invalid %s", table, count, column)


def read_and_validate(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    strict: bool = False,
    profile: Profile = DEFAULT_PROFILE,
) -> tuple[Release, dict[str, DataFrame]]:
    """Read a release and return its five tables, including invalid rows, and validation reports.

    The ``invalid_rows`` report lists each row's file and line so the data provider can fix it.

    Raises:
        InvalidReleaseError: If strict validation fails. It runs even if ``validate`` is false.
    """
    if not (validate or strict):
        return read_release(spark, input_dir, profile), {}
    folder = ReleaseFolder(spark, input_dir, profile)
    files = folder.snapshot_files()
    parsed = folder.parse(files, with_places=True)
    failures = validation.invalid_rows(
        accepted_rows(parsed, *LOCATION_COLUMNS, profile=profile), *LOCATION_COLUMNS
    )
    invalid_rows = stage(locate(failures, parsed, files))
    if strict:
        validation.raise_if_invalid(invalid_rows)
    log_invalid_rows(invalid_rows)
    return accepted_rows(parsed, profile=profile), {INVALID_ROWS_REPORT: invalid_rows}


def load_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    strict: bool = False,
    profile: Profile = DEFAULT_PROFILE,
) -> Release:
    """Decode and store the output of ``read_and_validate``, and return the five stored tables."""
    release, reports = read_and_validate(
        spark, input_dir, validate=validate, strict=strict, profile=profile
    )
    store = TableStore(spark, output_dir)
    store.publish({**validation.decode_release(release).by_name(), **reports})
    return read_stored_release(store, profile)


def write_release(
    flat_release: FlatRelease,
    store: TableStore,
    reports: Mapping[str, DataFrame] | None = None,
) -> Version:
    """Publish the four tables and any reports as one version, replacing the previous one."""
    return store.publish({**flat_release._asdict(), **(reports or {})})


def read_published(store: TableStore) -> FlatRelease:
    """Read the four tables of the latest published release."""
    latest_version = store.latest()
    return FlatRelease(
        *(store.read(name, latest_version) for name in FlatRelease._fields)
    )


def publish_release(
    release: Release,
    store: TableStore,
    *,
    id_filter: IdFilter | None = None,
    limit: int | None = None,
    validate: bool = True,
    strict: bool = False,
) -> FlatRelease:
    """Validate, merge, flatten and publish a loaded release, and return the stored tables.

    The ``coverage`` and ``invalid_rows`` reports are stored alongside them. Both cover the whole
    release, regardless of ``id_filter`` and ``limit``.

    Args:
        release: The five tables with their raw codes.
        store: The output store. A rerun replaces the previous result, even after an interruption.
        id_filter: Publish only these concepts. Unknown and ineligible ids are ignored.
        limit: Number of concepts to keep after filtering, in lexicographic id order. A negative
            value drops that many from the end. ``None`` and 0 keep all.
        validate: Whether to check for invalid rows. Does not affect the four output tables.
        strict: Reject a release with any invalid row, even if ``validate`` is false.

    Raises:
        InvalidReleaseError: If strict validation fails. Raised before anything is written.
    """
    if strict:
        validation.require_valid(release)
    reports = {
        COVERAGE_REPORT: coverage_counts(release[CONCEPTS], release[DESCRIPTIONS])
    }
    if validate:
        invalid_rows = validation.invalid_rows(release)
        # If strict validation passed, the report is known to be empty, so skip the second scan.
        reports[INVALID_ROWS_REPORT] = (
            invalid_rows.filter("false") if strict else invalid_rows
        )

    write_release(
        denormalize(resolve_release(release, id_filter, limit)), store, reports
    )

    log_coverage(store.read(COVERAGE_REPORT))
    if validate:
        log_invalid_rows(store.read(INVALID_ROWS_REPORT))
    return read_published(store)


def process_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    id_filter: IdFilter | None = None,
    limit: int | None = None,
    validate: bool = True,
    strict: bool = False,
    profile: Profile = DEFAULT_PROFILE,
) -> FlatRelease:
    """Read both unpacked packages in ``input_dir`` with ``profile`` and run ``publish_release``."""
    return publish_release(
        read_release(spark, input_dir, profile),
        TableStore(spark, output_dir),
        id_filter=id_filter,
        limit=limit,
        validate=validate,
        strict=strict,
    )
