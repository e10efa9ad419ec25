"""Maintain a total order over a feed's rows in a warehouse, across staged and file loads.

Staged rows are ordered by their own ``load_seq``. A file load sorts after every staged row the
warehouse has seen so far, pending or loaded, and before any with a higher ``load_seq``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from quadrangle.operators.merge import MIN_SEQUENCE
from quadrangle.sources.storage import StoragePath


@dataclass(frozen=True)
class LoadPosition:
    """The staged ``load_seq`` high-water mark and a counter incremented with each log entry."""

    after_seq: int = MIN_SEQUENCE
    load_no: int = 0


class LoadOrder:
    """A feed's load position log, one file per entry in ``folder``. Only the latest is read."""

    def __init__(self, folder: StoragePath):
        self._folder = folder

    def latest(self) -> LoadPosition:
        entry = self._folder.last("*.json")
        return LoadPosition(**entry.read_json()) if entry else LoadPosition()

    def enter(self, position: LoadPosition) -> LoadPosition:
        (self._folder / f"{position.load_no:09d}.json").write_json(asdict(position))
        return position

    def note_staged(self, last_seq: int | None) -> None:
        """Advance the staged high-water mark to ``last_seq`` if it is higher."""
        latest = self.latest()
        if last_seq is not None and last_seq > latest.after_seq:
            self.enter(LoadPosition(last_seq, latest.load_no + 1))

    def place_files(self) -> LoadPosition:
        """Allocate a position for a file load, after all rows received so far."""
        latest = self.latest()
        return self.enter(LoadPosition(latest.after_seq, latest.load_no + 1))
