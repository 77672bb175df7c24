"""The control table, which configures what to ingest so that no source is hard-coded."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame

from tillstone.operators.frames import select_by_normalized_name
from tillstone.schemas import INGEST_CONTROL
from tillstone.sources.lake import folder_name

LoadKind = Literal["full", "incremental", "stream"]


@dataclass(frozen=True)
class IngestSetting:
    """One row of the control table."""

    table_name: str
    source_type: str
    source_object: str
    watermark_column: str | None
    target_path: str
    load_type: str
    is_active: bool

    def skip_reason(self, kind: LoadKind) -> str | None:
        """Return the reason a load of this kind skips the setting, or None if it is eligible."""
        if not self.is_active:
            return "inactive"
        if self.source_type != "CSV":
            return "unsupported_source_type"
        if kind == "full" and self.load_type != "Full":
            return "unsupported_load_type"
        if kind == "incremental" and self.watermark_column is None:
            return "no_watermark_column"
        return None


def read_settings(control_df: DataFrame) -> list[IngestSetting]:
    """Return the distinct settings in deterministic order. `control_df` may come from the extracts or a database."""
    settings_df = select_by_normalized_name(
        control_df, INGEST_CONTROL.names, "the control table"
    )
    return sorted(
        (IngestSetting(*row) for row in settings_df.distinct().collect()), key=repr
    )


def chosen(settings: Iterable[IngestSetting], kind: LoadKind) -> list[IngestSetting]:
    return [setting for setting in settings if setting.skip_reason(kind) is None]


def skipped(settings: Iterable[IngestSetting], kind: LoadKind) -> list[dict[str, Any]]:
    """Return the skipped settings with their `reason`, for the job's report."""
    return [
        {**asdict(setting), "reason": reason}
        for setting in settings
        if (reason := setting.skip_reason(kind))
    ]


def group_by_target(
    settings: Iterable[IngestSetting],
) -> dict[str, list[IngestSetting]]:
    """Group settings by target Bronze table, so each table has a single writer. 'a/b' and 'a/b/' are the same table."""
    groups: dict[str, list[IngestSetting]] = {}
    for setting in settings:
        groups.setdefault(folder_name(setting.target_path), []).append(setting)
    return {group[0].target_path: group for group in groups.values()}


def get_source_objects(settings: Iterable[IngestSetting]) -> list[str]:
    return sorted({setting.source_object for setting in settings})
