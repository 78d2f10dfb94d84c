"""User-configurable training options, saved alongside each model."""

from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from botsieve.domain import AS_OF, FOLDS


@dataclass(frozen=True)
class TrainingOptions:
    """Reference date for ages, cross-validation fold count and feature standardisation options."""

    as_of: date = AS_OF
    folds: int = FOLDS
    centre: bool = True
    scale: bool = True

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("cross validation needs at least two folds")

    def to_json(self) -> dict[str, Any]:
        """Return the options as a JSON-serialisable dict."""
        return {**asdict(self), "as_of": self.as_of.isoformat()}

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "TrainingOptions":
        """Deserialise options from the output of :meth:`to_json`."""
        return cls(**{**data, "as_of": date.fromisoformat(data["as_of"])})
