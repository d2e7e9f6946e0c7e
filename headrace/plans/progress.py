"""Load checkpoints, stored as one small JSON file per batch."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from headrace.sources.reader import Options, Positions
from headrace.storage.folders import Location


@dataclass(frozen=True)
class LoadCheckpoint:
    """The progress of a load. Saved after all of a batch's other writes, which marks the batch as committed."""

    layout: str
    """Signature of the destination settings that must not change between runs."""
    batch: int | None = None
    accepted: int = 0
    """Cumulative count of accepted rows. For snapshot loads, covers only the latest snapshot."""
    rejected: int = 0
    positions: Positions = field(default_factory=dict)
    options: Options = field(default_factory=dict)

    @classmethod
    def restore(cls, folder: Location, layout: str) -> LoadCheckpoint:
        """Return the latest checkpoint, or a new one if none exists. Raise ``ValueError`` on a layout mismatch."""
        batch_ids = [
            int(name.removesuffix(".json"))
            for name in folder.names()
            if name.endswith(".json")
        ]
        checkpoint = (
            cls(**json.loads((folder / f"{max(batch_ids)}.json").read_text()))
            if batch_ids
            else cls(layout)
        )
        if checkpoint.layout != layout:
            raise ValueError(
                f"{folder.path} belongs to a load of [{checkpoint.layout}]; use a new destination for [{layout}]"
            )
        return checkpoint

    def save(self, folder: Location) -> None:
        (folder / f"{self.batch}.json").create_text(json.dumps(asdict(self)))
