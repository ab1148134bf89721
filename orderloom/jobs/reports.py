"""Define and write a job's small, human-readable report tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from orderloom.sources.exports import ExportFolder

Source = TypeVar("Source")


@dataclass(frozen=True)
class ReportSet(Generic[Source]):
    """Reports built from the same source and written to the same output subfolder."""

    folder: str
    reports: Mapping[str, Callable[[Source], DataFrame]]

    def export_name(self, report_name: str) -> str:
        """Return the export name for a report."""
        return f"{self.folder}/{report_name}"

    @property
    def export_names(self) -> tuple[str, ...]:
        """The export names of all reports."""
        return tuple(map(self.export_name, self.reports))

    def write(self, source: Source, exports: ExportFolder) -> dict[str, DataFrame]:
        """Write all reports concurrently, then read them back and return them keyed by report name."""
        builders = {
            self.export_name(name): partial(build_report, source)
            for name, build_report in self.reports.items()
        }
        return dict(
            zip(self.reports, exports.write_all(builders).values(), strict=True)
        )
