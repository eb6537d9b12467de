"""Exceptions for expected job failures."""


class SkillmillError(Exception):
    """Base class for all errors raised by this package."""


class ConfigurationError(SkillmillError):
    """The Spark session is missing a setting required by the job."""


class CorruptArchiveError(SkillmillError):
    """An archive could not be fully read during a strict load."""

    def __init__(self, message: str, archive: int | str | None = None):
        super().__init__(message)
        self.archive = archive


class SchemaMismatchError(SkillmillError, ValueError):
    """The target table's columns do not match the schema the job needs to write."""


class InvalidLinkError(SkillmillError):
    """A link refers to a missing or incomplete vacancy during a strict load."""


class MissingStageError(SkillmillError):
    """A stage is disabled but has no persisted output from an earlier run."""


class NoLinksError(SkillmillError):
    """The searches returned no vacancies, so there is nothing to load."""
