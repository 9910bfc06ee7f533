"""Table commit log: one numbered marker file lists each version's loads; the latest is current."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from headsign.files import Folder

# Labels with the same prefix before this separator, such as a stream's micro-batches, form a
# series. Only the latest label of a series is retained.
SERIES_SEPARATOR = "#"


@dataclass(frozen=True)
class TablePart:
    """A load's folder in the table, or the path of adopted files, with statistics on its rows.

    ``least`` and ``greatest`` are the min and max of the table's locator. Dates are in epoch days.
    """

    folder: str
    adopted: bool = False
    least: int | None = None
    greatest: int | None = None
    last_id: int | None = None
    last_poll_day: int | None = None
    has_untimed: bool | None = None

    def overlaps(self, min_value: int | None, max_value: int | None) -> bool:
        if self.adopted or None in (self.least, min_value):
            return self.adopted
        return self.least <= max_value and min_value <= self.greatest


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its parts, oldest first, and the folder of each labelled load."""

    number: int = 0
    parts: Sequence[TablePart] = ()
    labels: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def newest(cls, log_dir: Folder) -> TableVersion:
        """Return the latest version.

        Version numbers are contiguous, so an exponential search avoids listing the directory.
        """
        upper_bound = 1
        while log_dir.has(_version_filename(upper_bound)):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda number: not log_dir.has(_version_filename(number)),
        )
        if first_missing == 1:
            return cls()
        metadata = json.loads(log_dir.read_text(_version_filename(first_missing - 1)))
        return cls(
            first_missing - 1,
            [TablePart(**part) for part in metadata["parts"]],
            metadata["labels"],
        )

    def after(
        self,
        part: TablePart,
        retained_parts: Sequence[TablePart],
        label: str | None = None,
    ) -> TableVersion:
        """Build the next version from ``retained_parts`` and the new ``part``."""
        labels = dict(self.labels)
        if label:
            series_prefix = label.partition(SERIES_SEPARATOR)[0] + SERIES_SEPARATOR
            labels = {
                name: folder
                for name, folder in labels.items()
                if not name.startswith(series_prefix)
            }
            labels[label] = part.folder
        return TableVersion(self.number + 1, [*retained_parts, part], labels)

    def publish(self, log_dir: Folder) -> bool:
        """Commit this version. Return False if another writer already committed its number."""
        return log_dir.claim(_version_filename(self.number), json.dumps(asdict(self)))


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"
