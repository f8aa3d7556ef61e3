"""Deployment-specific warehouse settings."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any


@dataclass(frozen=True)
class Settings:
    """Load parameters, persisted with the published warehouse for use in later merges.

    Attributes:
        loaded_at: Effective start of the initial versions, in UTC and whole seconds. It is part of
            the surrogate keys, so it is passed in rather than read from the clock: task retries
            and reruns must produce the same keys.
        mail_domain: Appended to email usernames in the extract; staged addresses must end with it.
        phone_prefix: Replaces the first group of a phone number; staged numbers must start with it.
        first_year: First year of the time dimension, and therefore of the fact table.
        last_year: Last year of the time dimension, and therefore of the fact table.
    """

    loaded_at: datetime = datetime(2026, 1, 1)
    mail_domain: str = "hr.test"
    phone_prefix: str = "+359"
    first_year: int = 1995
    last_year: int = 2024

    def to_json(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        return {**asdict(self), "loaded_at": self.loaded_at.isoformat()}

    @classmethod
    def from_json(cls, values: dict[str, Any]) -> Settings:
        """Create settings from the output of :meth:`to_json`."""
        return cls(
            **{**values, "loaded_at": datetime.fromisoformat(values["loaded_at"])}
        )


DEFAULT_SETTINGS = Settings()
