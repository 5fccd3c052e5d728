"""Build metadata stored with each fact, so that later jobs can reuse its settings and lineage."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.schemas import TableSpec
from repcadence.session import create_local_df
from repcadence.settings import Settings
from repcadence.sources.tables import SourceTables, TablesAsOf
from repcadence.sources.warehouse import Markers, StoredTable

_LINEAGE_KEYS = ("build", "entered_before", "folded_lines")


def monthly_metadata(settings: Settings, tiered: bool) -> Markers:
    """Return metadata recording a monthly fact's settings and whether its tiers are assigned."""
    return {"settings": settings.to_json(), "tiered": tiered}


def weekly_metadata(settings: Settings, daily_table: StoredTable) -> Markers:
    """Return metadata identifying a weekly fact's inputs. The fact is stale once they differ."""
    weekly_settings = {
        name: value for name, value in settings.to_json().items() if name != "tiers"
    }
    return {"settings": weekly_settings, "daily_version": daily_table.version().number}


def new_build_metadata() -> Markers:
    """Return a new build ID for an independently updated fact, marking it out of sync with others."""
    return {"build": uuid.uuid4().hex}


def source_metadata(sources: SourceTables) -> Markers:
    """Return source metadata for a full rebuild. With no cutoff, all booked lines are included."""
    cutoff = sources.cutoff.isoformat() if sources.cutoff else None
    return {
        **new_build_metadata(),
        "entered_before": cutoff,
        "sources": sources.edition(),
    }


def lineage_metadata(fact: StoredTable) -> Markers:
    """Return the metadata that two facts share as long as they cover the same events."""
    metadata = fact.marks()
    return {name: metadata.get(name) for name in _LINEAGE_KEYS}


def is_up_to_date(daily_table: StoredTable, sources: SourceTables) -> bool:
    """Return whether the source version is known and matches the one recorded on the daily fact."""
    source_version = sources.edition()
    return source_version is not None and has_metadata(
        daily_table, {"sources": source_version}
    )


def is_built(fact: StoredTable) -> bool:
    """Return whether a job has populated the fact. A new warehouse's facts have no metadata."""
    return bool(fact.marks())


def has_metadata(table: StoredTable, metadata: Markers) -> bool:
    """Return whether the table's current version has all of the given metadata entries."""
    return metadata.items() <= table.marks().items()


def get_published_settings(fact: StoredTable) -> Settings:
    """Return the settings that a stored weekly or monthly fact was built with."""
    metadata = fact.marks()
    if "settings" not in metadata:
        raise FileNotFoundError(
            f"{fact.spec.name} has not been built; run a refresh first"
        )
    return Settings.from_json(metadata["settings"])


def get_published_cutoff(fact: StoredTable) -> datetime | None:
    """Return the exclusive entry-time cutoff for a stored fact's booked lines, if it has one."""
    cutoff = fact.marks().get("entered_before")
    return datetime.fromisoformat(cutoff) if cutoff else None


def merged_lines_table(fact: StoredTable) -> StoredTable:
    """Return the table that tracks the lines merged into a fact after its cutoff.

    Each row's ``folded_lines`` is the cumulative line count after the merge that added it.
    """
    columns = {"order_line_id": "bigint", "folded_lines": "bigint"}
    return fact.warehouse.table(
        TableSpec("feed", f"folded_into_{fact.spec.name}", columns)
    )


def read_merged_lines(fact: StoredTable) -> DataFrame:
    """Read the merged lines the fact has published, excluding any left by an interrupted merge."""
    table = merged_lines_table(fact)
    published_count = fact.marks().get("folded_lines")
    if not published_count:
        return create_local_df(fact.warehouse.spark, [], table.spec.ddl)
    return table.read().where(F.col("folded_lines") <= published_count)


def get_source_snapshot(fact: StoredTable, sources: SourceTables) -> SourceTables:
    """Return the subset of ``sources`` that a stored fact reflects."""
    cutoff = get_published_cutoff(fact)
    return TablesAsOf(sources, cutoff, read_merged_lines(fact)) if cutoff else sources


def is_tiered(monthly_table: StoredTable) -> bool:
    return has_metadata(monthly_table, {"tiered": True})
