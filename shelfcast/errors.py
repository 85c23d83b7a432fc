"""Non-retryable errors caused by the data or the configuration."""


class ShelfcastError(Exception):
    """Base class for all shelfcast errors."""


class SourceError(ShelfcastError):
    """A source is missing or lacks required columns."""


class DataQualityError(ShelfcastError):
    """A data quality check failed and nothing was published. `reason` is a short, stable error code."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


class InsufficientDataError(ShelfcastError):
    """The history is too short or too uniform to build folds, assign tiers or fit a model."""


class MissingArtifactError(ShelfcastError):
    """A table, model or bundle expected from an upstream job is missing."""
