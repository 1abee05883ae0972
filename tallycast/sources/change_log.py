"""Track which months of silver have changed, so that marts can re-aggregate only those months."""

from collections.abc import Collection
from dataclasses import dataclass

from tallycast.sources.folders import Folder
from tallycast.sources.table import Table

_OFFSET_FILE = "_changes_seen"


@dataclass(frozen=True)
class ChangeLog:
    """Write-ahead log of changed month indices. Entries are numbered from 1; an empty entry means all months.

    Jobs write the entry before modifying silver, so a crash can leave an extra entry but never an unlogged change.
    """

    folder: Folder

    def latest(self) -> int:
        """Return the offset of the latest entry, or 0 if silver was never written."""
        return self.folder.count()

    def announce(self, months: Collection[int] = ()) -> None:
        """Append an entry for the months that are about to change. Defaults to all months."""
        self.folder.write_note(
            str(self.latest() + 1), " ".join(map(str, sorted(months)))
        )

    def unseen_by(self, mart: Table) -> set[int] | None:
        """Return the months logged since the mart's committed offset, or None if it needs a full rebuild."""
        last_offset = mart.folder.read_note(_OFFSET_FILE)
        if not last_offset:
            return None
        entries = [
            self.folder.read_note(str(offset))
            for offset in range(int(last_offset) + 1, self.latest() + 1)
        ]
        return (
            {int(month) for entry in entries for month in entry.split()}
            if all(entries)
            else None
        )

    def mark_seen_by(self, mart: Table) -> None:
        """Mark the mart as up to date by committing the latest offset to its folder."""
        mart.folder.write_note(_OFFSET_FILE, str(self.latest()))
